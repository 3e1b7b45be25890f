"""Read-file jobs: line classes, lengths, duplicates, delivery order and FASTQ records.

A sample is a read file ``<sample_id>.fa``; marker lines are those that
:func:`genoframe.functions.text.is_marker` flags, every other line is kept as
sequence, empty lines included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoframe.functions.text import SHORT_READ_LENGTH, is_marker
from genoframe.operators import reads as rd
from genoframe.operators.ordering import running_extreme
from genoframe.plans.sql_common import SEQUENCE_LINES_SQL
from genoframe.sources import reads, tables

MOTIF = "GAATTC"


def _lines(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    return reads.sample_lines(tables.load_table(spark, tables_dir, tables.SAMPLE_READS), extra)


def _kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reads.sequence_lines(_lines(spark, tables_dir))


def reads_containing_motif(spark: SparkSession, tables_dir: str, motif: str = MOTIF) -> DataFrame:
    """Per sample, kept lines and those containing the motif (forward strand, any case)."""
    return _kept(spark, tables_dir).groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(F.upper("line").contains(motif)).alias("n_with_motif")
    )


MOTIF_LINES_SQL = f"""
SELECT sample_id, count(*)::BIGINT AS n_lines, (count(*) FILTER (contains(upper(line), 'GAATTC')))::BIGINT AS n_with_motif
FROM ({SEQUENCE_LINES_SQL}) GROUP BY sample_id
"""


def read_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample, how many kept lines have each length."""
    return _kept(spark, tables_dir).groupBy("sample_id", F.length("line").cast("long").alias("length")).agg(
        F.count(F.lit(1)).alias("n")
    )


READ_LENGTHS_SQL = f"""
SELECT sample_id, length(line)::BIGINT AS length, count(*)::BIGINT AS n FROM ({SEQUENCE_LINES_SQL}) GROUP BY 1, 2
"""


def sample_read_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per read file: all lines, marker lines, empty and sequence lines, long lines and bases."""
    lines = _lines(spark, tables_dir)
    marker = is_marker(F.col("line"))
    n = F.length("line")
    return lines.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(marker).alias("n_marker"),
        F.count_if(~marker & (n == 0)).alias("n_empty"),
        F.count_if(~marker & (n > 0)).alias("n_sequence"),
        F.count_if(~marker & (n > SHORT_READ_LENGTH)).alias("n_long"),
        F.coalesce(F.sum(F.when(~marker, n)), F.lit(0)).cast("long").alias("n_bases"),
    )


READ_SUMMARY_SQL = """
WITH l AS (SELECT regexp_replace(file_name, '\\.fa$', '') AS sample_id, line,
                  regexp_matches(line, '^(?:[@+;!~]|[\\x00-\\x20]*>)') AS marker FROM sample_reads)
SELECT sample_id, count(*)::BIGINT AS n_lines, (count(*) FILTER (marker))::BIGINT AS n_marker,
       (count(*) FILTER (NOT marker AND length(line) = 0))::BIGINT AS n_empty,
       (count(*) FILTER (NOT marker AND length(line) > 0))::BIGINT AS n_sequence,
       (count(*) FILTER (NOT marker AND length(line) > 150))::BIGINT AS n_long,
       coalesce(sum(length(line)) FILTER (NOT marker), 0)::BIGINT AS n_bases
FROM l GROUP BY sample_id
"""


def out_of_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per read file, lines that landed after a later line of the same file, and the landing span.

    The earliest landing time of all later lines is a suffix minimum, computed
    as a blocked scan so that no task holds a whole file.
    """
    lines = tables.load_table(spark, tables_dir, tables.SAMPLE_READS).select("file_name", "line_no", "landed_at")
    later = running_extreme(
        lines, ["file_name"], "line_no", "landed_at", how="min", out="_later", descending=True, exclusive=True
    )
    return later.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("_later") < F.col("landed_at")).alias("n_overtaken"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )


OVERTAKEN_LINES_SQL = """
WITH l AS (SELECT file_name, line_no, landed_at,
                  min(landed_at) OVER (PARTITION BY file_name ORDER BY line_no DESC
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS later
           FROM sample_reads)
SELECT file_name, count(*)::BIGINT AS n_lines, (count(*) FILTER (later < landed_at))::BIGINT AS n_overtaken,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM l GROUP BY file_name
"""


def duplicate_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample, upper-cased sequence lines seen in two or more lines."""
    kept = _kept(spark, tables_dir).where(F.length("line") > 0)
    return (
        kept.groupBy("sample_id", F.upper("line").alias("sequence"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
    )


DUPLICATE_READS_SQL = f"""
SELECT sample_id, upper(line) AS sequence, count(*)::BIGINT AS n FROM ({SEQUENCE_LINES_SQL})
WHERE length(line) > 0 GROUP BY 1, 2 HAVING count(*) >= 2
"""


def parse_fastq_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per read: sample, header line, format, name, bases and qualities."""
    return rd.parse_records(_lines(spark, tables_dir))


def fastq_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample: FASTQ reads and bases, mean Phred quality, and shares of bases at Q20 and Q30."""
    records = rd.parse_records(_lines(spark, tables_dir)).where(F.col("format") == "fastq")
    values = records.select("sample_id", rd.quality_values(F.col("quality")).alias("_q"))
    at_least = lambda least: F.size(F.filter("_q", lambda q: q >= least))
    per_read = values.select(
        "sample_id",
        F.size("_q").cast("long").alias("n"),
        F.aggregate("_q", F.lit(0).cast("long"), lambda total, q: total + q).alias("total"),
        at_least(20).alias("q20"),
        at_least(30).alias("q30"),
    )
    n_bases = F.sum("n")
    share = lambda part: F.when(n_bases > 0, F.sum(part) / n_bases)
    return per_read.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("n_reads"),
        n_bases.alias("n_bases"),
        share("total").alias("mean_quality"),
        share("q20").alias("q20_share"),
        share("q30").alias("q30_share"),
    )
