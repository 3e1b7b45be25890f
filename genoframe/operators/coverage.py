"""Depth of coverage under targets, uncovered positions included.

One sweep takes two kinds of events: fragments that begin or end, and targets
that do. Between two events nothing changes, so a stretch of equal depth is one
row however long it is, and positions that no fragment covers are seen too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoframe.operators.intervals import coverage_runs, depth_segments, overlap_pairs
from genoframe.operators.ordering import next_position, running_sums


def _edges(df: DataFrame, keys: list[str], fragments: int, targets: int) -> DataFrame:
    """``(*keys, pos, fragments, targets)``: how both counts change where an interval begins and after it ends."""
    start = F.greatest("start_pos", F.lit(1))
    change = lambda pos, sign: F.struct(pos.alias("pos"), *[F.lit(sign * n).cast("long").alias(c) for c, n in (("fragments", fragments), ("targets", targets))])
    return df.where(start <= F.col("end_pos")).select(*keys, F.inline(F.array(change(start, 1), change(F.col("end_pos") + 1, -1))))


def low_coverage(fragments: DataFrame, targets: DataFrame, files: DataFrame, below: int) -> DataFrame:
    """``bed_path, chrom, start_pos, end_pos, min_depth``: longest runs of target positions with a depth under ``below``.

    ``fragments`` carry ``bed_path, chrom, start_pos, end_pos``, ``targets`` no
    path; each file in ``files`` (``bed_path``) is held against all targets.
    Touching and overlapping targets are one. The names of the targets'
    chromosomes are listed on Spark's driver.
    """
    runs = coverage_runs(targets, ["chrom"])
    names = [r[0] for r in targets.where("chrom is not null").select("chrom").distinct().collect()]
    wanted = files.select("bed_path", F.explode(F.array(*[F.lit(n) for n in names]).cast("array<string>")).alias("chrom"))
    keys = ["bed_path", "chrom"]
    edges = _edges(fragments, keys, 1, 0).unionAll(_edges(wanted.join(runs, "chrom"), keys, 0, 1))
    changes = edges.groupBy(*keys, "pos").agg(F.sum("fragments").alias("fragments"), F.sum("targets").alias("targets"))
    swept = next_position(running_sums(changes, keys, "pos", ["fragments", "targets"]), keys, "pos")
    low = (F.col("targets_cum") > 0) & (F.col("fragments_cum") < below)
    # Rows of one run have equally many others before them.
    numbered = running_sums(swept.withColumn("other", (~low).cast("long")), keys, "pos", ["other"])
    return numbered.where(low).groupBy(*keys, "other_cum").agg(
        F.min("pos").alias("start_pos"), (F.max("next_pos") - 1).alias("end_pos"), F.min("fragments_cum").alias("min_depth")
    ).drop("other_cum")


def panel_coverage(fragments: DataFrame, targets: DataFrame, files: DataFrame, at_least: tuple[int, ...] = (1, 20, 100)) -> DataFrame:
    """One row per file and panel: ``target_bases, mean_depth`` and ``bases_<n>x`` for each depth in ``at_least``.

    ``targets`` carry ``panel_path``. A base counts once for a panel however many
    of its targets cover it. Panels without a base have no row. The panels' names
    and sizes are listed on Spark's driver.
    """
    runs = coverage_runs(targets, ["panel_path", "chrom"])
    length = lambda start, end: F.col(end) - F.col(start) + 1
    panels = runs.groupBy("panel_path").agg(F.sum(length("start_pos", "end_pos")).alias("target_bases")).collect()
    listed = [F.struct(F.lit(p).alias("panel_path"), F.lit(n).cast("long").alias("target_bases")) for p, n in panels]
    if not listed:
        listed = [F.lit(None).cast("struct<panel_path:string,target_bases:long>")]
    wanted = files.select("bed_path", F.inline(F.array(*listed))).where("target_bases > 0")
    depths = depth_segments(fragments, ["bed_path", "chrom"]).withColumnsRenamed({"seg_start": "start_pos", "seg_end": "end_pos"})
    shared = F.least("end_pos", "b_end_pos") - F.greatest("start_pos", "b_start_pos") + 1
    under = overlap_pairs(depths, runs).select("bed_path", F.col("b_panel_path").alias("panel_path"), "depth", shared.alias("n"))
    names = [f"bases_{d}x" for d in at_least]
    found = under.groupBy("bed_path", "panel_path").agg(
        F.sum(F.col("n") * F.col("depth")).alias("_total"), *[F.sum(F.when(F.col("depth") >= d, F.col("n"))).alias(c) for c, d in zip(names, at_least)]
    )
    zero = lambda c: F.coalesce(F.col(c), F.lit(0).cast("long"))
    return wanted.join(found, ["bed_path", "panel_path"], "left").select(
        "bed_path", "panel_path", "target_bases", (zero("_total") / F.col("target_bases")).alias("mean_depth"), *[zero(c).alias(c) for c in names]
    )
