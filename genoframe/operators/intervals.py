"""Interval operators: grid binning, overlap joins and per-interval reductions.

Spark has no range join, so overlap joins are equi-joins on
``(chrom, level, cell)`` with the closed-interval overlap test as a residual
condition. Levels are grids of ever wider cells; an interval's own level is the
lowest whose cells are at least as wide as itself, where it touches two cells at
most. A pair meets at the higher of its two own levels, in the cell that holds
the larger start, so it is emitted once. A chromosome-long target therefore
costs a few rows and not one for every thousand bases.

B, the target side, is copied to all levels from its own upwards; A only to its
own and to higher ones that some target of the chromosome has as its own. Pass
the smaller table as B. Results never depend on ``bin_size``, the narrowest
cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoframe.functions.bed import floor_div, overlaps

# Narrowest cells of the overlap join; most fragments and targets fit in one or two.
JOIN_BIN_SIZE = 1000
# Each level's cells are so many times wider than those below; the top level has a single cell.
LEVEL_FACTOR, TOP_LEVEL = 32, 5


def bin_intervals(df: DataFrame, bin_size: int = 100, out: str = "bin") -> DataFrame:
    """One row per grid cell ``floor(start/g) .. floor(end/g)`` an interval touches.

    Inverted intervals (start > end) give no rows.
    """
    lo, hi = floor_div(F.col("start_pos"), bin_size), floor_div(F.col("end_pos"), bin_size)
    return df.where(F.col("start_pos") <= F.col("end_pos")).withColumn(out, F.explode(F.sequence(lo, hi)))


def _own_level(start: Column, end: Column, bin_size: int) -> Column:
    """The lowest level whose cells are wider than ``end - start``."""
    span = F.try_subtract(end, start)
    level = F.lit(TOP_LEVEL)
    for i in reversed(range(TOP_LEVEL)):
        level = F.when(span < bin_size * LEVEL_FACTOR**i, i).otherwise(level)
    return level


def _cells(start: Column, end: Column, level: Column, bin_size: int) -> Column:
    return F.sequence(_cell(start, level, bin_size), _cell(end, level, bin_size))


def _cell(pos: Column, level: Column, bin_size: int) -> Column:
    widths = F.array(*[F.lit(bin_size * LEVEL_FACTOR**i).cast("long") for i in range(TOP_LEVEL)])
    return F.when(level < TOP_LEVEL, floor_div(pos, F.get(widths, level))).otherwise(F.lit(0).cast("long"))


def _celled(a: DataFrame, b: DataFrame, bin_size: int, how: str) -> tuple[DataFrame, DataFrame, Column]:
    """Both sides copied to their cells, and the condition under which two copies are an overlap.

    B's columns get the prefix ``b_``; the cells are in ``_level, _cell`` and
    ``_b_level, _b_cell``.
    """
    start, end = F.col("b_start_pos"), F.col("b_end_pos")
    valid = b.where(F.col("start_pos") <= F.col("end_pos")).select(*[F.col(c).alias(f"b_{c}") for c in b.columns])
    own = valid.withColumn("_b_own", _own_level(start, end, bin_size))
    b_cells = own.withColumn("_b_level", F.explode(F.sequence("_b_own", F.lit(TOP_LEVEL)))).withColumn(
        "_b_cell", F.explode(_cells(start, end, F.col("_b_level"), bin_size))
    )
    levels = own.groupBy(F.col("b_chrom").alias("_chrom")).agg(F.collect_set("_b_own").alias("_owned"))
    levels = levels.select("_chrom", "_owned", F.explode(F.sequence(F.array_min("_owned"), F.lit(TOP_LEVEL))).alias("_level"))

    start, end = F.col("start_pos"), F.col("end_pos")
    a_own = (a.where(start <= end) if how == "inner" else a).withColumn("_own", _own_level(start, end, bin_size))
    wanted = (F.col("_level") == F.col("_own")) | ((F.col("_level") > F.col("_own")) & F.array_contains("_owned", F.col("_level")))
    # A few rows for each chromosome.
    placed = a_own.join(F.broadcast(levels), (F.col("chrom") == F.col("_chrom")) & (start <= end) & wanted, how)
    cells = F.when(F.col("_level").isNotNull(), _cells(start, end, F.col("_level"), bin_size))
    a_cells = placed.withColumn("_cell", F.explode(cells) if how == "inner" else F.explode_outer(cells)).drop("_chrom", "_owned")
    meet = (
        (F.col("chrom") == F.col("b_chrom"))
        & (F.col("_level") == F.col("_b_level"))
        & (F.col("_cell") == F.col("_b_cell"))
        & overlaps(start, end, F.col("b_start_pos"), F.col("b_end_pos"))
    )
    return a_cells, b_cells, meet


def overlap_pairs(
    a: DataFrame,
    b: DataFrame,
    bin_size: int = JOIN_BIN_SIZE,
    how: str = "inner",
) -> DataFrame:
    """Every overlapping pair of an A row and a B row, each pair once.

    Both inputs carry ``chrom, start_pos, end_pos``. The result has all A
    columns and all B columns prefixed ``b_``. With ``how="left"`` an A row
    without a partner keeps null B columns; it may then appear once per cell it
    touches, so callers reduce by an A key.
    """
    a_cells, b_cells, meet = _celled(a, b, bin_size, how)
    once = (F.col("_level") == F.greatest("_own", "_b_own")) & (
        F.col("_cell") == _cell(F.greatest("start_pos", "b_start_pos"), F.col("_level"), bin_size)
    )
    return a_cells.join(b_cells, meet & once, how).drop("_own", "_level", "_cell", "_b_own", "_b_level", "_b_cell")


def overlapping(
    a: DataFrame,
    b: DataFrame,
    bin_size: int = JOIN_BIN_SIZE,
) -> DataFrame:
    """A rows that overlap at least one B row (a semi join).

    A row is returned once per grid cell in which it has a partner, so callers
    de-duplicate by an A key; only B's coordinates are read.
    """
    a_cells, b_cells, meet = _celled(a, b.select("chrom", "start_pos", "end_pos"), bin_size, "inner")
    return a_cells.join(b_cells, meet, "left_semi").drop("_own", "_level", "_cell")


def distinct_intervals(df: DataFrame) -> DataFrame:
    """Distinct BED6 intervals over all six columns."""
    return df.select("chrom", "start_pos", "end_pos", "name", "score", "strand").distinct()


def intersect(a: DataFrame, b: DataFrame, bin_size: int = JOIN_BIN_SIZE) -> DataFrame:
    """Distinct A intervals overlapping at least one B interval, whole and unclipped."""
    return distinct_intervals(overlapping(a, b, bin_size))


def merge_intervals(df: DataFrame, keys: list[str]) -> DataFrame:
    """Merge overlapping intervals per ``keys`` into disjoint ``(start_pos, end_pos, n_fragments)``.

    Intervals sharing a position join, transitively; touching ones stay apart.
    Starts and ends are counted per position before any shuffle, so a pile-up
    of identical fragments is one row, and the running depth is a blocked scan
    (:func:`genoframe.operators.ordering.running_sums`). A position with a start
    or an end lies in exactly one merged interval, which opens where no earlier
    interval reaches.
    """
    from genoframe.operators.ordering import running_sums

    valid = df.where(F.col("start_pos") <= F.col("end_pos"))
    starts = valid.select(*keys, F.col("start_pos").alias("pos"), F.lit(1).alias("d"), F.lit(1).alias("n"))
    ends = valid.select(*keys, F.col("end_pos").alias("pos"), F.lit(-1).alias("d"), F.lit(0).alias("n"))
    events = starts.unionByName(ends).groupBy(*keys, "pos").agg(F.sum("d").alias("d"), F.sum("n").alias("n"))
    depth = running_sums(events, keys, "pos", ["d"])
    opened = depth.withColumn("opens", (F.col("d_cum") == F.col("d")).cast("long"))
    return running_sums(opened, keys, "pos", ["opens"]).groupBy(*keys, "opens_cum").agg(
        F.min("pos").alias("start_pos"), F.max("pos").alias("end_pos"), F.sum("n").alias("n_fragments")
    ).drop("opens_cum")


def depth_segments(df: DataFrame, keys: list[str]) -> DataFrame:
    """Maximal runs of equal non-zero coverage depth: ``(*keys, seg_start, seg_end, depth)``.

    Each interval covers ``max(start, 1) .. end``. Depth changes by +1 at a
    start and -1 after an end; positions where the changes cancel are dropped,
    so consecutive runs always differ in depth.
    """
    from genoframe.operators.ordering import next_position, running_sums

    s = F.greatest(F.col("start_pos"), F.lit(1))
    valid = df.where(s <= F.col("end_pos"))
    ups = valid.select(*keys, s.alias("pos"), F.lit(1).alias("d"))
    downs = valid.select(*keys, (F.col("end_pos") + 1).alias("pos"), F.lit(-1).alias("d"))
    events = ups.unionByName(downs).groupBy(*keys, "pos").agg(F.sum("d").cast("long").alias("d")).where(F.col("d") != 0)
    depth = next_position(running_sums(events, keys, "pos", ["d"]), keys, "pos")
    return depth.where(F.col("d_cum") > 0).select(
        *keys,
        F.col("pos").alias("seg_start"),
        (F.col("next_pos") - 1).alias("seg_end"),
        F.col("d_cum").alias("depth"),
    )


def _neighbour(
    points: DataFrame, targets: DataFrame, point_col: str, target_col: str, how: str
) -> DataFrame:
    """For each distinct ``(chrom, point)``, the nearest target coordinate strictly before
    (``how="max"``, target ends) or strictly after (``how="min"``, target starts), and how
    many targets have it.

    A blocked running max (or min, scanning down) that leaves out the point itself
    finds the neighbour without holding a chromosome in one task.
    """
    from genoframe.operators.ordering import running_extreme

    coords = targets.groupBy("chrom", F.col(target_col).alias("coord")).agg(F.count(F.lit(1)).alias("n_coord"))
    marks = coords.select("chrom", F.col("coord").alias("_k"), F.col("coord").alias("_v"), F.lit(False).alias("_asked"))
    asks = points.select("chrom", F.col(point_col).alias("_k"), F.lit(None).cast("long").alias("_v"), F.lit(True).alias("_asked"))
    merged = marks.unionByName(asks).groupBy("chrom", "_k").agg(F.max("_v").alias("_v"), F.max("_asked").alias("_asked"))
    scanned = running_extreme(merged, ["chrom"], "_k", "_v", how=how, out="near", descending=(how == "min"), exclusive=True)
    found = scanned.where("_asked").select("chrom", F.col("_k").alias(point_col), "near")
    return found.join(coords.withColumnRenamed("coord", "near"), ["chrom", "near"], "left")


def closest(fragments: DataFrame, targets: DataFrame, keys: list[str]) -> DataFrame:
    """Distance from each fragment to the nearest target on its chromosome, and the ties.

    Distance is 0 when they share a position, else the gap between the facing
    ends (adjacent intervals are 1 apart). Inverted intervals take no part;
    fragments on a chromosome without targets give no row.
    """
    a = fragments.where(F.col("start_pos") <= F.col("end_pos")).select(*keys, "chrom", "start_pos", "end_pos")
    b = targets.where(F.col("start_pos") <= F.col("end_pos")).select("chrom", "start_pos", "end_pos")
    overlaps_n = overlap_pairs(a, b).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_overlap"))
    left = _neighbour(a, b, "start_pos", "end_pos", "max").select(
        "chrom", "start_pos", F.col("near").alias("left_end"), F.col("n_coord").alias("n_left")
    )
    right = _neighbour(a, b, "end_pos", "start_pos", "min").select(
        "chrom", "end_pos", F.col("near").alias("right_start"), F.col("n_coord").alias("n_right")
    )
    joined = a.join(left, ["chrom", "start_pos"], "left").join(right, ["chrom", "end_pos"], "left").join(
        overlaps_n, keys, "left"
    )
    dl = F.col("start_pos") - F.col("left_end")
    dr = F.col("right_start") - F.col("end_pos")
    far = F.least(dl, dr)
    distance = F.when(F.col("n_overlap") > 0, F.lit(0)).otherwise(far)
    tied = F.when(F.col("n_overlap") > 0, F.col("n_overlap")).otherwise(
        F.when(dl == far, F.col("n_left")).otherwise(0) + F.when(dr == far, F.col("n_right")).otherwise(0)
    )
    return joined.select(*keys, distance.cast("long").alias("distance"), tied.cast("long").alias("n_tied")).where(
        F.col("distance").isNotNull()
    )


def coverage_runs(df: DataFrame, keys: list[str]) -> DataFrame:
    """Maximal runs of covered positions per ``keys``: ``(*keys, start_pos, end_pos)``.

    Each interval covers ``max(start, 1) .. end``; touching and overlapping
    intervals join into one run.
    """
    from genoframe.operators.ordering import running_sums

    s = F.greatest(F.col("start_pos"), F.lit(1))
    valid = df.where(s <= F.col("end_pos"))
    ups = valid.select(*keys, s.alias("pos"), F.lit(1).alias("d"))
    downs = valid.select(*keys, (F.col("end_pos") + 1).alias("pos"), F.lit(-1).alias("d"))
    events = ups.unionByName(downs).groupBy(*keys, "pos").agg(F.sum("d").cast("long").alias("d")).where(F.col("d") != 0)
    depth = running_sums(events, keys, "pos", ["d"])
    flagged = depth.withColumn("opens", ((F.col("d_cum") - F.col("d") == 0) & (F.col("d_cum") > 0)).cast("long"))
    runs = running_sums(flagged, keys, "pos", ["opens"])
    return runs.groupBy(*keys, "opens_cum").agg(
        F.min("pos").alias("start_pos"), (F.max("pos") - 1).alias("end_pos")
    ).drop("opens_cum")


# Cell size for matching coverage runs to the segment starts they contain.
SEGMENT_BIN = 4096


def covered_segments(runs: DataFrame, owner: str) -> DataFrame:
    """Cut the genome at every run boundary; ``(owner, chrom, seg_start, w)`` for each segment an owner covers.

    Every run is a union of whole segments, so two owners' overlap is the
    total length of the segments both cover.
    """
    from genoframe.operators.ordering import next_position

    cuts = runs.select("chrom", F.col("start_pos").alias("pos")).unionByName(
        runs.select("chrom", (F.col("end_pos") + 1).alias("pos"))
    ).distinct()
    segs = next_position(cuts, ["chrom"], "pos").where(F.col("next_pos").isNotNull()).select(
        "chrom", F.col("pos").alias("seg_start"), (F.col("next_pos") - F.col("pos")).alias("w"),
        floor_div(F.col("pos"), SEGMENT_BIN).alias("_bin"),
    )
    cells = runs.withColumn(
        "_bin", F.explode(F.sequence(floor_div(F.col("start_pos"), SEGMENT_BIN), floor_div(F.col("end_pos"), SEGMENT_BIN)))
    )
    joined = cells.join(segs, ["chrom", "_bin"]).where(
        (F.col("seg_start") >= F.col("start_pos")) & (F.col("seg_start") <= F.col("end_pos"))
    )
    return joined.select(owner, "chrom", "seg_start", "w")
