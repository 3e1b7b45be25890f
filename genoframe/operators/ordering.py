"""Distributed numbering and running sums over ordered keys.

A window over a whole group sends the group to one task. These operators split
each group into blocks of a bounded number of order values, work inside each
block with a window, and carry block totals across with a window over the much
smaller table of blocks. Every task therefore sees a bounded slice of a group,
however large the group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genoframe.functions.bed import floor_div
from genoframe.sources.fs import checkpointed

DEFAULT_BLOCK = 1 << 16


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    out: str = "position",
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``out``: the 0-based rank of each row within ``keys`` by ``order_col``.

    ``order_col`` must be a long that is unique within a group (a line
    position, for instance); gaps are allowed and ranks have none.
    """
    keys = list(keys)
    blocked = df.withColumn("_block", floor_div(F.col(order_col), block))
    sizes = blocked.groupBy(*keys, "_block").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_block", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*keys, "_block").orderBy(order_col)
    ranked = blocked.withColumn("_rank", F.row_number().over(inside) - 1)
    return (
        ranked.join(offsets, keys + ["_block"])
        .withColumn(out, F.col("_offset") + F.col("_rank"))
        .drop("_block", "_offset", "_rank")
    )


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    pos_col: str,
    value_cols: Sequence[str],
    block: int = DEFAULT_BLOCK,
    suffix: str = "_cum",
) -> DataFrame:
    """Add inclusive running sums of ``value_cols`` within ``keys`` by ``pos_col``.

    ``pos_col`` must be unique within a group (pre-aggregate events per position
    first). Blocks are ranges of ``block`` positions, so a block never holds more
    than ``block`` rows.
    """
    keys = list(keys)
    value_cols = list(value_cols)
    blocked = df.withColumn("_block", floor_div(F.col(pos_col), block))
    totals = blocked.groupBy(*keys, "_block").agg(*[F.sum(c).alias(f"_t_{c}") for c in value_cols])
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        "_block",
        *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in value_cols],
    )
    inside = Window.partitionBy(*keys, "_block").orderBy(pos_col).rowsBetween(Window.unboundedPreceding, 0)
    summed = blocked.select(
        "*", *[F.sum(c).over(inside).alias(f"_r_{c}") for c in value_cols]
    )
    out = summed.join(offsets, keys + ["_block"])
    for c in value_cols:
        out = out.withColumn(f"{c}{suffix}", F.col(f"_o_{c}") + F.col(f"_r_{c}"))
    return out.drop("_block", *[f"_o_{c}" for c in value_cols], *[f"_r_{c}" for c in value_cols])


def next_position(
    df: DataFrame,
    keys: Sequence[str],
    pos_col: str,
    out: str = "next_pos",
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``out``: the next larger ``pos_col`` in the same group, null for the last.

    Inside a block it is a ``lead``; the last row of a block takes the first
    position of the next non-empty block.
    """
    keys = list(keys)
    blocked = df.withColumn("_block", floor_div(F.col(pos_col), block))
    firsts = blocked.groupBy(*keys, "_block").agg(F.min(pos_col).alias("_first"))
    after = Window.partitionBy(*keys).orderBy("_block")
    following = firsts.select(*keys, "_block", F.lead("_first").over(after).alias("_next_block_first"))
    inside = Window.partitionBy(*keys, "_block").orderBy(pos_col)
    return (
        blocked.withColumn("_lead", F.lead(pos_col).over(inside))
        .join(following, keys + ["_block"])
        .withColumn(out, F.coalesce(F.col("_lead"), F.col("_next_block_first")))
        .drop("_block", "_lead", "_next_block_first")
    )


def global_rank(df: DataFrame, order_cols: Sequence, out: str = "rank") -> DataFrame:
    """Add ``out``: the 1-based position of each row in a total order.

    The rows are sorted over range partitions and written once to the session's
    checkpoint folder, each with its place. A row's rank is the number of rows
    in earlier partitions plus its position in its own, both taken from what was
    written: sorting again could draw the partitions elsewhere. Ties must be
    broken by ``order_cols`` for the ranks to be repeatable.
    """
    placed = checkpointed(df.orderBy(*order_cols).withColumn("_place", F.monotonically_increasing_id()))
    # The upper bits of a place number its partition, the lower 33 the row in it.
    ordered = placed.withColumn("_part", F.shiftright("_place", 33))
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_offset"))
    # One row for each partition.
    ranked = ordered.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(out, F.col("_offset") + F.col("_place")).drop("_part", "_place", "_offset")


def running_extreme(
    df: DataFrame,
    keys: Sequence[str],
    pos_col: str,
    value_col: str,
    how: str = "min",
    out: str | None = None,
    descending: bool = False,
    exclusive: bool = False,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add the running min or max of ``value_col`` within ``keys`` along ``pos_col``.

    ``descending`` runs from the largest position down; ``exclusive`` leaves
    the current row out. Positions must be unique within a group.
    """
    keys = list(keys)
    out = out or f"{value_col}_{how}"
    agg = F.min if how == "min" else F.max
    blocked = df.withColumn("_block", floor_div(F.col(pos_col), block))
    totals = blocked.groupBy(*keys, "_block").agg(agg(value_col).alias("_t"))
    order = F.col("_block").desc() if descending else F.col("_block")
    before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_block", agg("_t").over(before).alias("_o"))
    inner_order = F.col(pos_col).desc() if descending else F.col(pos_col)
    last = -1 if exclusive else 0
    inside = Window.partitionBy(*keys, "_block").orderBy(inner_order).rowsBetween(Window.unboundedPreceding, last)
    pick = F.least if how == "min" else F.greatest
    return (
        blocked.withColumn("_r", agg(value_col).over(inside))
        .join(offsets, keys + ["_block"])
        .withColumn(out, pick(F.col("_o"), F.col("_r")))
        .drop("_block", "_o", "_r")
    )
