"""Ingestion jobs: typed tables from the raw line tables, and the lines set aside.

Every job takes a Spark session and the folder holding the raw tables
(``sample_bed``, ``panel_bed``, ``genome_fasta``, ``sample_manifest``,
``sample_reads``, ``documents``). Those that set lines aside write both kinds in
one pass; the others return a DataFrame without acting on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoframe.plans.sql_common import (
    BED6_RECORDS_SQL,
    DEFAULT_CHROMOSOMES_SQL,
    REGION_RECORDS_SQL,
)
from genoframe.sources import bed, fs, genome, manifest, reads, tables, text


def sample_bed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load_table(spark, tables_dir, tables.SAMPLE_BED)


def panel_bed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load_table(spark, tables_dir, tables.PANEL_BED)


def fragments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid BED6 records of all sample BED files."""
    return bed.bed6_records(sample_bed_lines(spark, tables_dir))


def targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid BED6 records of all panel BED files."""
    return bed.bed6_records(panel_bed_lines(spark, tables_dir))


def genome_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered lower-case lines of the default chromosomes."""
    return genome.read_genome(tables.load_table(spark, tables_dir, tables.GENOME_FASTA))


def set_apart(parsed: DataFrame, name: str, output_dir: str | None) -> DataFrame:
    """Write parsed lines to ``output_dir``, valid and invalid ones apart, and return the valid ones."""
    path = f"{output_dir or fs.scratch_dir(parsed.sparkSession, name)}/lines"
    bed.write_parsed(parsed, path)
    return bed.read_parsed(parsed, path)


def read_bed6(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """A typed interval table of the sample BED files, written to ``output_dir`` with the malformed lines beside it."""
    return set_apart(bed.parse_bed6(sample_bed_lines(spark, tables_dir)), "bed6", output_dir).select(*bed.RECORD_COLUMNS)


BED6_RECORDS_OF_SAMPLES_SQL = BED6_RECORDS_SQL.format(table="sample_bed")


def bed_line_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sample or panel BED line that is not a BED6 record, with the reason."""
    parts = [
        bed.bed6_rejects(tables.load_table(spark, tables_dir, name)).select(F.lit(name).alias("source"), "*")
        for name in (tables.SAMPLE_BED, tables.PANEL_BED)
    ]
    return parts[0].unionByName(parts[1])


INVALID_BED6_LINES_SQL = """
SELECT source, bed_path, line_no, line,
       CASE WHEN len(f) < 6 THEN 'too_few_fields' ELSE 'bad_number' END AS reason
FROM (SELECT 'sample_bed' AS source, bed_path, line_no, line, string_split(line, chr(9)) AS f FROM sample_bed
      UNION ALL
      SELECT 'panel_bed', bed_path, line_no, line, string_split(line, chr(9)) FROM panel_bed)
WHERE NOT (len(f) >= 6
  AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL)
"""


def sample_regions(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Region lines of the sample BED files; lines that are none are written beside them, with the reason."""
    return set_apart(bed.parse_regions(sample_bed_lines(spark, tables_dir)), "regions", output_dir).select(*bed.REGION_COLUMNS)


def read_regions(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Sample BED lines as regions: chromosome, start, end, source file and line position."""
    return sample_regions(spark, tables_dir, output_dir).select("bed_path", F.col("line_no").alias("ordinal"), "chrom", "start_pos", "end_pos")


SAMPLE_REGIONS_SQL = f"""
SELECT bed_path, line_no AS ordinal, chrom, start_pos, end_pos
FROM ({REGION_RECORDS_SQL.format(table="sample_bed")})
"""


def read_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (sample id, BED path) pairs of the sample sheet."""
    return manifest.read_manifest(tables.load_table(spark, tables_dir, tables.SAMPLE_MANIFEST))


MANIFEST_PAIRS_SQL = """
SELECT DISTINCT sample_uuid AS sample_id, bed_file_path_selected_sample AS bed_path
FROM sample_manifest WHERE bed_file_path_selected_sample IS NOT NULL
"""


def chromosome_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which default chromosomes have a genome file."""
    return genome.chromosome_files(tables.load_table(spark, tables_dir, tables.GENOME_FASTA))


PRESENT_CHROMOSOMES_SQL = f"""
SELECT DISTINCT regexp_replace(file_name, '\\.fa$', '') AS chrom, file_name FROM genome_fasta
WHERE file_name IN (SELECT c || '.fa' FROM (SELECT unnest([{DEFAULT_CHROMOSOMES_SQL[1:-1]}]) AS c))
"""


def read_genome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered lower-case base lines of the default chromosomes."""
    return genome_lines(spark, tables_dir)


NUMBERED_GENOME_LINES_SQL = f"""
SELECT chrom, (row_number() OVER (PARTITION BY chrom ORDER BY line_no) - 1)::BIGINT AS line_no,
       lower(line) AS bases
FROM (SELECT regexp_replace(file_name, '\\.fa$', '') AS chrom, line_no, line FROM genome_fasta
      WHERE file_name IN (SELECT c || '.fa' FROM (SELECT unnest([{DEFAULT_CHROMOSOMES_SQL[1:-1]}]) AS c))
        AND NOT contains(line, '>'))
"""


def genome_line_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chromosome: whether its file is wrapped at 50 bases per line."""
    return genome.genome_line_check(genome_lines(spark, tables_dir))


GENOME_WRAPPING_SQL = f"""
WITH g AS ({NUMBERED_GENOME_LINES_SQL}),
s AS (SELECT chrom, count(*)::BIGINT AS n_lines, sum(length(bases))::BIGINT AS length,
             arg_max(length(bases), line_no)::BIGINT AS last_width,
             max(line_no) AS last_no,
             count(*) FILTER (length(bases) <> 50) AS n_short
      FROM g GROUP BY chrom),
bad AS (SELECT g.chrom, count(*) AS n_bad FROM g JOIN s USING (chrom)
        WHERE g.line_no < s.last_no AND length(g.bases) <> 50 GROUP BY g.chrom)
SELECT chrom, n_lines, length, last_width,
       (coalesce(n_bad, 0) = 0 AND last_width BETWEEN 1 AND 50) AS valid
FROM s LEFT JOIN bad USING (chrom)
"""


def read_sample_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every sample's read file, labelled with the sample."""
    lines = tables.load_table(spark, tables_dir, tables.SAMPLE_READS)
    return reads.read_sample_lines(lines).select("sample_id", "line_no", "line")


SAMPLE_READ_LINES_SQL = """
SELECT regexp_replace(file_name, '\\.fa$', '') AS sample_id, line_no, line FROM sample_reads
"""


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.document_lines(tables.load_table(spark, tables_dir, tables.DOCUMENTS).select("doc_id", "text"))


def read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document split into lines, empty lines included."""
    return document_lines(spark, tables_dir)


DOCUMENT_LINES_SQL = """
SELECT doc_id, (ordinality - 1)::BIGINT AS line_no, line
FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line,
             generate_subscripts(string_split(text, chr(10)), 1) AS ordinality
      FROM documents WHERE text IS NOT NULL)
"""
