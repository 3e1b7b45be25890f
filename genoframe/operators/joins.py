"""Spreading small inputs before steps that multiply rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Tasks per core wanted before a step that multiplies rows (k-mer windows).
SPREAD_FACTOR = 4


def spread(df: DataFrame, factor: int = SPREAD_FACTOR) -> DataFrame:
    """Spread ``df`` over enough partitions to keep every core busy in the next step.

    A small file stored as one Parquet row group scans as a single task, and
    a step that turns each line into a hundred k-mers would then run on one
    core. A plain scan is asked for its partition count (which plans but runs
    nothing) and repartitioned round-robin only when it has fewer than
    ``factor`` times the default parallelism, so a large, already split input
    is left alone. An input behind a shuffle has no partition count until it
    runs (adaptive execution may coalesce it to a few tasks), so it is always
    repartitioned; that shuffles the input lines once, a small cost next to
    the exploded rows.
    """
    target = df.sparkSession.sparkContext.defaultParallelism * factor
    plan = df._jdf.queryExecution().executedPlan().toString()
    if "Exchange" in plan or "AdaptiveSparkPlan" in plan:
        return df.repartition(target)
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
