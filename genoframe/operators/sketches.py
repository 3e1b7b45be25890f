"""Bounded-memory frequency sketches.

:func:`heavy_hitters` keeps a Misra-Gries summary of at most ``capacity``
counters per group. Each task folds its rows into one summary per group,
Arrow batch by Arrow batch, so its memory is bounded by the capacity and the
batch size; the per-task summaries are then merged per group. Misra-Gries
summaries stay valid under merging: every estimate is below the true count by
at most ``T / (capacity + 1)``, where ``T`` is the group's total, and never
above it. Merging runs in two levels (buckets of tasks, then the group), so
no Python worker holds more than a bounded number of summaries.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoframe.operators.windows import PART_CHARS, window_counter

# Python workers may not have this package installed: ship this module's
# functions with the tasks instead of importing them there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# Buckets of task summaries merged before the final merge per group.
MERGE_FANIN = 64


def _prune(counts: pd.Series, capacity: int) -> pd.Series:
    """Misra-Gries reduction: subtract the (capacity+1)-th largest count, keep positives."""
    if len(counts) <= capacity:
        return counts
    cut = np.partition(counts.to_numpy(), len(counts) - capacity - 1)[len(counts) - capacity - 1]
    reduced = counts - cut
    return reduced[reduced > 0]


def _fold(group: str, item: str, capacity: int):
    def run(batches):
        summaries: dict[str, pd.Series] = {}
        totals: dict[str, int] = {}
        for pdf in batches:
            for key, part in pdf.groupby(group, sort=False):
                batch = part[item].value_counts()
                totals[key] = totals.get(key, 0) + int(len(part))
                merged = batch if key not in summaries else summaries[key].add(batch, fill_value=0)
                summaries[key] = _prune(merged, capacity)
        for key, summary in summaries.items():
            yield pd.DataFrame(
                {
                    group: key,
                    item: summary.index.astype(str),
                    "_c": summary.to_numpy().astype(np.int64),
                    "_t": np.int64(totals[key]),
                }
            )
        if totals:
            yield pd.DataFrame({group: list(totals), item: None, "_c": np.int64(0), "_t": [np.int64(t) for t in totals.values()]})

    return run


def _merge_partial(group: str, item: str, capacity: int):
    """Merge summaries into one summary of the same shape (counters plus a total row)."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        key = pdf[group].iloc[0]
        total = int(pdf.loc[pdf[item].isna(), "_t"].sum())
        counters = _prune(pdf[pdf[item].notna()].groupby(item)["_c"].sum(), capacity)
        body = pd.DataFrame(
            {group: key, item: counters.index.astype(str), "_c": counters.to_numpy().astype(np.int64), "_t": np.int64(0)}
        )
        tail = pd.DataFrame({group: [key], item: [None], "_c": [np.int64(0)], "_t": [np.int64(total)]})
        return pd.concat([body, tail], ignore_index=True)

    return run


def _merge(group: str, item: str, capacity: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        total = int(pdf.loc[pdf[item].isna(), "_t"].sum())
        counters = pdf[pdf[item].notna()].groupby(item)["_c"].sum()
        summary = _prune(counters, capacity)
        return pd.DataFrame(
            {
                group: pdf[group].iloc[0],
                item: summary.index.astype(str),
                "n_est": summary.to_numpy().astype(np.int64),
                "total": np.int64(total),
            }
        )

    return run


def _fold_windows(group: str, item: str, capacity: int, k: int):
    """One summary for a bounded part of a group's lines, whose windows are the items."""
    counter = window_counter(k, True, 0)

    def run(keys: tuple[pa.Scalar, ...], lines: pa.Table) -> pa.Table:
        counted = counter(keys, lines)
        windows, n = counted.column("kmer"), counted.column("n").to_numpy()
        summary = _prune(pd.Series(n), capacity)
        size = len(summary)
        return pa.table(
            {
                group: pa.repeat(keys[0], size + 1),
                item: pa.concat_arrays([*windows.take(summary.index.to_numpy()).chunks, pa.nulls(1, pa.string())]),
                "_c": pa.array(np.append(summary.to_numpy(), 0), pa.int64()),
                "_t": pa.array(np.append(np.zeros(size, np.int64), n.sum()), pa.int64()),
            }
        )

    return run


def heavy_hitters(
    df: DataFrame, group: str, item: str, capacity: int, min_share: float, k: int | None = None
) -> DataFrame:
    """Items whose estimated count is at least ``min_share`` of their group's total.

    Returns ``(group, item, n_est, total)``. With ``capacity + 1 >= 1/e``,
    every item of true share ``min_share + e`` or more is returned and no item
    of true share below ``min_share`` is. With ``k``, the items are the windows
    of ``k`` characters of the upper-cased lines in ``item``, which are summed
    up where they are counted and never become rows.
    """
    schema_fold = f"{group} string, {item} string, _c long, _t long"
    if k is None:
        folded = df.select(group, item).mapInPandas(_fold(group, item, capacity), schema_fold)
    else:
        lines = df.select(group, F.upper(item).alias("_line")).where("_line != ''")
        parts = lines.groupBy(group).agg(F.ceil(F.sum(F.length("_line")) / PART_CHARS).alias("_parts"))
        dealt = lines.join(F.broadcast(parts), group).select(group, (F.monotonically_increasing_id() % F.col("_parts")).alias("_part"), "_line")
        folded = dealt.groupBy(group, "_part").applyInArrow(_fold_windows(group, item, capacity, k), schema_fold)
    # Merge the per-task summaries in buckets of tasks first, so no merge group
    # holds more than MERGE_FANIN summaries' worth of counters per group.
    bucketed = folded.withColumn("_bucket", F.pmod(F.spark_partition_id(), F.lit(MERGE_FANIN)))
    partial = bucketed.groupBy(group, "_bucket").applyInPandas(_merge_partial(group, item, capacity), schema_fold)
    merged = partial.groupBy(group).applyInPandas(
        _merge(group, item, capacity), f"{group} string, {item} string, n_est long, total long"
    )
    return merged.where(F.col("n_est") >= F.lit(min_share) * F.col("total"))
