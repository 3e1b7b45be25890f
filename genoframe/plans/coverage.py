"""Coverage reports of a deep capture run: what to sequence again, and how well each panel is covered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoframe.operators import coverage
from genoframe.plans.ingest import targets
from genoframe.plans.sql_common import BED6_RECORDS_SQL
from genoframe.sources import bed, tables

LOW_DEPTH = 20


def _deep_files_and_fragments(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The capture run's BED files, those without a valid line included, and its fragments."""
    lines = tables.load_table(spark, tables_dir, tables.DEEP_BED)
    return lines.select("bed_path").distinct(), bed.bed6_records(lines).select("bed_path", "chrom", "start_pos", "end_pos")


def low_coverage_stretches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per BED file, the stretches of targets that fewer than 20 fragments cover, to be sequenced again."""
    files, fragments = _deep_files_and_fragments(spark, tables_dir)
    found = coverage.low_coverage(fragments, targets(spark, tables_dir).select("chrom", "start_pos", "end_pos"), files, LOW_DEPTH)
    return found.select("bed_path", "chrom", "start_pos", "end_pos", "min_depth")


def target_coverage_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per BED file and panel, how deeply the panel's target bases are covered."""
    files, fragments = _deep_files_and_fragments(spark, tables_dir)
    panels = targets(spark, tables_dir).select(F.col("bed_path").alias("panel_path"), "chrom", "start_pos", "end_pos")
    return coverage.panel_coverage(fragments, panels, files)


# Every target position of every file with its depth, one row each.
DEPTH_BY_POSITION_SQL = f"""
WITH t AS (SELECT DISTINCT bed_path AS panel_path, chrom, unnest(generate_series(greatest(start_pos, 1), end_pos)) AS pos
           FROM ({BED6_RECORDS_SQL.format(table="panel_bed")}) WHERE greatest(start_pos, 1) <= end_pos),
d AS (SELECT bed_path, chrom, pos, count(*) AS depth
      FROM (SELECT bed_path, chrom, unnest(generate_series(greatest(start_pos, 1), end_pos)) AS pos
            FROM ({BED6_RECORDS_SQL.format(table="deep_bed")}) WHERE greatest(start_pos, 1) <= end_pos) GROUP BY ALL),
f AS (SELECT DISTINCT bed_path FROM deep_bed)
SELECT f.bed_path, t.panel_path, t.chrom, t.pos, coalesce(d.depth, 0) AS depth
FROM f CROSS JOIN t LEFT JOIN d ON d.bed_path = f.bed_path AND d.chrom = t.chrom AND d.pos = t.pos
"""

PANEL_DEPTHS_SQL = f"""
SELECT bed_path, panel_path, count(*)::BIGINT AS target_bases, avg(depth)::DOUBLE AS mean_depth,
       count(*) FILTER (depth >= 1)::BIGINT AS bases_1x, count(*) FILTER (depth >= 20)::BIGINT AS bases_20x,
       count(*) FILTER (depth >= 100)::BIGINT AS bases_100x
FROM ({DEPTH_BY_POSITION_SQL}) GROUP BY ALL
"""

LOW_STRETCHES_SQL = f"""
SELECT bed_path, chrom, min(pos)::BIGINT AS start_pos, max(pos)::BIGINT AS end_pos, min(depth)::BIGINT AS min_depth
FROM (SELECT *, pos - row_number() OVER (PARTITION BY bed_path, chrom ORDER BY pos) AS run
      FROM (SELECT DISTINCT bed_path, chrom, pos, depth FROM ({DEPTH_BY_POSITION_SQL}) WHERE depth < 20))
GROUP BY bed_path, chrom, run
"""
