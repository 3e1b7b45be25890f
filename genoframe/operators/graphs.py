"""Compacting the k-mer overlap graph into unitigs.

Nodes are k-mers; ``x -> y`` is an edge when x's last k-1 characters equal y's
first k-1. An edge lies inside a unitig exactly when its (k-1)-mer ends one
node and starts one node, so internal edges are found by grouping on the
(k-1)-mer and never by listing all pairs around a busy (k-1)-mer. Internal
edges form simple paths and simple cycles; paths are ranked by pointer
jumping (each round doubles the distance every node can see, so rounds grow
with the logarithm of the longest unitig), and each cycle is cut in front of
its smallest k-mer. Every round is checkpointed to the session's checkpoint
directory to keep lineage short.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoframe.sources.fs import checkpointed


def internal_links(nodes: DataFrame, k: int) -> DataFrame:
    """``(kmer, succ)``: each node's unique successor when the edge is internal."""
    pre = F.col("kmer").substr(F.lit(1), F.lit(k - 1))
    suf = F.col("kmer").substr(F.lit(2), F.lit(k - 1))
    starts = nodes.groupBy(pre.alias("m")).agg(F.count(F.lit(1)).alias("n_starts"), F.min("kmer").alias("succ"))
    ends = nodes.groupBy(suf.alias("m")).agg(F.count(F.lit(1)).alias("n_ends"), F.min("kmer").alias("kmer"))
    return (
        ends.join(starts, "m")
        .where((F.col("n_starts") == 1) & (F.col("n_ends") == 1))
        .select("kmer", "succ")
    )


def _jump_to_tail(nodes: DataFrame) -> tuple[DataFrame, int]:
    """``(kmer, nxt, d, tail)`` after pointer jumping until only cycle nodes still have ``nxt``."""
    state = checkpointed(
        nodes.select(
            "kmer",
            F.col("succ").alias("nxt"),
            F.when(F.col("succ").isNotNull(), 1).otherwise(0).cast("long").alias("d"),
            F.coalesce("succ", "kmer").alias("tail"),
        )
    )
    open_before = state.where(F.col("nxt").isNotNull()).count()
    while open_before:
        other = state.select(
            F.col("kmer").alias("nxt"), F.col("nxt").alias("_n2"), F.col("d").alias("_d2"), F.col("tail").alias("_t2")
        )
        step = state.join(other, "nxt", "left")
        state = checkpointed(
            step.select(
                "kmer",
                F.when(F.col("nxt").isNotNull(), F.col("_n2")).alias("nxt"),
                (F.col("d") + F.coalesce(F.col("_d2"), F.lit(0))).alias("d"),
                F.when(F.col("nxt").isNotNull(), F.col("_t2")).otherwise(F.col("tail")).alias("tail"),
            )
        )
        open_now = state.where(F.col("nxt").isNotNull()).count()
        if open_now == open_before:
            break
        open_before = open_now
    return state, open_before


def _cycle_minimum(cycle: DataFrame, rounds: int) -> DataFrame:
    """``(kmer, mn)``: the smallest k-mer of each node's cycle."""
    state = checkpointed(cycle.select("kmer", F.col("succ").alias("nxt"), F.least("kmer", "succ").alias("mn")))
    for _ in range(rounds):
        other = state.select(F.col("kmer").alias("nxt"), F.col("nxt").alias("_n2"), F.col("mn").alias("_m2"))
        state = checkpointed(
            state.join(other, "nxt").select("kmer", F.col("_n2").alias("nxt"), F.least("mn", "_m2").alias("mn"))
        )
    return state.select("kmer", "mn")


def unitigs(nodes: DataFrame, k: int) -> DataFrame:
    """``(first_kmer, unitig, n_kmers)`` for the maximal unbranched paths of the node set."""
    nodes = nodes.select("kmer").distinct()
    links = internal_links(nodes, k)
    graph = checkpointed(nodes.join(links, "kmer", "left"))
    state, open_nodes = _jump_to_tail(graph)
    if open_nodes:
        in_cycle = graph.join(state.where(F.col("nxt").isNotNull()).select("kmer"), "kmer", "left_semi")
        rounds = max(1, math.ceil(math.log2(open_nodes)) + 1)
        mins = _cycle_minimum(in_cycle, rounds)
        cut = graph.join(mins, "kmer", "left").select(
            "kmer", F.when(F.col("succ") == F.col("mn"), F.lit(None)).otherwise(F.col("succ")).alias("succ")
        )
        state, _ = _jump_to_tail(cut)
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("d")).alias("o"), F.col("kmer").alias("kmer"))))
    grouped = state.groupBy("tail").agg(ordered.alias("_path"), F.count(F.lit(1)).alias("n_kmers"))
    first = F.col("_path")[0]["kmer"]
    tails = F.array_join(F.transform(F.col("_path"), lambda p: p["kmer"].substr(F.lit(k), F.lit(1))), "")
    return grouped.select(
        first.alias("first_kmer"),
        F.concat(first.substr(F.lit(1), F.lit(k - 1)), tails).alias("unitig"),
        "n_kmers",
    )
