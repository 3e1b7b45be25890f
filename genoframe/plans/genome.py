"""Genome jobs: base composition, gaps of unknown bases and motif sites.

A chromosome's sequence is its file's lines without those containing ``>``,
joined in line order; position 1 is its first base. Absolute line offsets are
a blocked running sum of line lengths, so no assumption on wrapping is made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoframe.functions.text import count_char
from genoframe.operators import intervals as iv
from genoframe.operators.ordering import number_rows, running_sums
from genoframe.operators.seeds import PIECE, genome_pieces
from genoframe.plans.sql_common import DEFAULT_CHROMOSOMES_SQL
from genoframe.sources import genome, tables

MOTIF = "GAATTC"
LOWER_CASE = "abcdefghijklmnopqrstuvwxyz"


def _raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept lines as written, with dense ``line_no`` and absolute ``offset`` (bases before the line)."""
    kept = genome.kept_genome_lines(tables.load_table(spark, tables_dir, tables.GENOME_FASTA))
    dense = number_rows(kept, ["chrom"], "raw_line_no", out="line_no").withColumn("width", F.length("line").cast("long"))
    summed = running_sums(dense, ["chrom"], "line_no", ["width"])
    return summed.withColumn("offset", F.col("width_cum") - F.col("width")).drop("width_cum", "raw_line_no")


def genome_base_composition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chromosome: length, counts of A, C, G, T and N in either case, other characters, lower-case letters."""
    kept = genome.kept_genome_lines(tables.load_table(spark, tables_dir, tables.GENOME_FASTA))
    line = F.col("line")
    counts = kept.groupBy("chrom").agg(
        F.sum(F.length(line)).cast("long").alias("length"),
        *[F.sum(count_char(line, b + b.upper())).cast("long").alias(b) for b in "acgtn"],
        F.sum(count_char(line, LOWER_CASE)).cast("long").alias("masked"),
    )
    return counts.withColumn("other", F.col("length") - sum(F.col(b) for b in "acgtn")).select(
        "chrom", "length", "a", "c", "g", "t", "n", "other", "masked"
    )


GENOME_COMPOSITION_SQL = f"""
WITH l AS (SELECT regexp_replace(file_name, '\\.fa$', '') AS chrom, line FROM genome_fasta
           WHERE file_name IN (SELECT c || '.fa' FROM (SELECT unnest([{DEFAULT_CHROMOSOMES_SQL[1:-1]}]) AS c))
             AND NOT contains(line, '>'))
SELECT chrom, sum(length(line))::BIGINT AS length,
       sum(length(line) - length(regexp_replace(line, '[aA]', '', 'g')))::BIGINT AS a,
       sum(length(line) - length(regexp_replace(line, '[cC]', '', 'g')))::BIGINT AS c,
       sum(length(line) - length(regexp_replace(line, '[gG]', '', 'g')))::BIGINT AS g,
       sum(length(line) - length(regexp_replace(line, '[tT]', '', 'g')))::BIGINT AS t,
       sum(length(line) - length(regexp_replace(line, '[nN]', '', 'g')))::BIGINT AS n,
       sum(length(regexp_replace(line, '[aAcCgGtTnN]', '', 'g')))::BIGINT AS other,
       sum(length(line) - length(regexp_replace(line, '[a-z]', '', 'g')))::BIGINT AS masked
FROM l GROUP BY chrom
"""


def _runs_in_line(line: F.Column, unit: str) -> F.Column:
    """Array of (start, end), 1-based within the line, of maximal runs of ``unit`` characters."""
    tokens = F.regexp_extract_all(line, F.lit(f"([{unit}]+|[^{unit}]+)"), 1)
    ends = F.aggregate(
        tokens,
        F.array().cast("array<long>"),
        lambda acc, t: F.concat(acc, F.array(F.coalesce(F.try_element_at(acc, F.lit(-1)), F.lit(0)) + F.length(t))),
    )
    spans = F.arrays_zip(tokens.alias("t"), ends.alias("e"))
    runs = F.filter(spans, lambda x: x["t"].rlike(f"^[{unit}]"))
    return F.transform(
        runs, lambda x: F.struct((x["e"] - F.length(x["t"]) + 1).alias("s"), x["e"].alias("e"))
    )


def genome_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximal runs of N (either case) as 1-based closed intervals, across line breaks."""
    lines = _raw_lines(spark, tables_dir)
    runs = lines.select("chrom", "offset", F.explode(_runs_in_line(F.col("line"), "Nn")).alias("r")).select(
        "chrom",
        (F.col("offset") + F.col("r.s")).alias("start_pos"),
        (F.col("offset") + F.col("r.e")).alias("end_pos"),
    )
    return iv.depth_segments(runs, ["chrom"]).select(
        "chrom", F.col("seg_start").alias("gap_start"), F.col("seg_end").alias("gap_end")
    )


GENOME_GAPS_SQL = f"""
WITH l AS (SELECT regexp_replace(file_name, '\\.fa$', '') AS chrom, line_no, line FROM genome_fasta
           WHERE file_name IN (SELECT c || '.fa' FROM (SELECT unnest([{DEFAULT_CHROMOSOMES_SQL[1:-1]}]) AS c))
             AND NOT contains(line, '>')),
s AS (SELECT chrom, string_agg(line, '' ORDER BY line_no) AS seq FROM l GROUP BY chrom),
p AS (SELECT chrom, i FROM (SELECT chrom, seq, unnest(generate_series(1, length(seq))) AS i FROM s)
      WHERE substr(seq, i, 1) IN ('N', 'n')),
g AS (SELECT chrom, i, i - row_number() OVER (PARTITION BY chrom ORDER BY i) AS grp FROM p)
SELECT chrom, min(i)::BIGINT AS gap_start, max(i)::BIGINT AS gap_end FROM g GROUP BY chrom, grp
"""


def _has_border(motif: str) -> bool:
    return any(motif[:i] == motif[-i:] for i in range(1, len(motif)))


def genome_motif_sites(spark: SparkSession, tables_dir: str, motif: str = MOTIF) -> DataFrame:
    """Every 1-based position where the motif starts, any case, forward strand, across line breaks.

    The genome is searched in pieces that go on into the next one by all but
    one of the motif's bases, however short its lines are. A motif that
    cannot overlap itself (GAATTC cannot) is found by splitting on it;
    otherwise every window is tested.
    """
    m = motif.upper()
    kept = genome.kept_genome_lines(tables.load_table(spark, tables_dir, tables.GENOME_FASTA))
    lines = kept.select("chrom", F.col("raw_line_no").alias("line_no"), F.upper("line").alias("bases"))
    joined = genome_pieces(lines, len(m) - 1, PIECE).select("chrom", F.col("start").alias("offset"), F.col("bases").alias("_t"))
    if not _has_border(m):
        pieces = F.split(F.col("_t"), m, -1)
        starts = F.aggregate(
            F.slice(pieces, 1, F.size(pieces) - 1),
            F.array().cast("array<long>"),
            lambda acc, p: F.concat(
                acc,
                F.array(
                    F.coalesce(F.try_element_at(acc, F.lit(-1)) + len(m), F.lit(1)) + F.length(p)
                ),
            ),
        )
        sites = joined.select("chrom", "offset", F.explode(starts).alias("_i"))
    else:
        windows = F.sequence(F.lit(1), F.greatest(F.length("_t"), F.lit(1)))
        sites = joined.select("chrom", "offset", "_t", F.explode(windows).alias("_i")).where(
            F.col("_t").substr(F.col("_i"), F.lit(len(m))) == m
        )
    return sites.where(F.col("_i") <= PIECE).select(
        "chrom", (F.col("offset") + F.col("_i")).alias("pos")
    )


MOTIF_SITES_SQL = f"""
WITH l AS (SELECT regexp_replace(file_name, '\\.fa$', '') AS chrom, line_no, line FROM genome_fasta
           WHERE file_name IN (SELECT c || '.fa' FROM (SELECT unnest([{DEFAULT_CHROMOSOMES_SQL[1:-1]}]) AS c))
             AND NOT contains(line, '>')),
s AS (SELECT chrom, upper(string_agg(line, '' ORDER BY line_no)) AS seq FROM l GROUP BY chrom)
SELECT chrom, i::BIGINT AS pos FROM (SELECT chrom, seq, unnest(generate_series(1, length(seq))) AS i FROM s)
WHERE substr(seq, i, 6) = 'GAATTC'
"""
