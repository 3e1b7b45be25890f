"""Groups of near-duplicate documents by the Jaccard similarity of their word shingles.

1. Every set of shingles is cut into parts such that similar sets must share a
   part (``shingles.part_keys``). Sets that share none with another set have no
   partner and take no further part. A second cut into other parts leaves few
   that share one by chance.
2. The shingles of the others are put in one global order, the rarest first. Two
   similar sets share a shingle within the first few, so the sets that share
   one there, directly or through others, form a cluster.
3. The sets of a cluster are joined through a prefix tree (``prefix_tree``),
   which counts every link and ties the sets into groups without listing pairs.
   A large cluster is cut into blocks, and each pair of blocks is joined.

Equal sets are one set throughout, so exact copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genoframe.llm.components import components
from genoframe.llm.prefix_tree import linked_groups
from genoframe.llm.shingles import part_keys, set_hash, shingle_set
from genoframe.llm.text import dropped, written

# Ways to cut sets into parts. Similar sets share a part in each; few others do so twice.
CUTS = 2
# Up to this many ids (16 MB) are sent to every task; beyond that, tables are joined by shuffling.
BROADCAST_IDS = 1 << 21
# Shingles of a block of a large cluster.
BLOCK_SHINGLES = 1 << 22
PART = 500


def parts_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of all batches, a few at a time, so that little of their shingles is held at once."""
    for batch in batches:
        for start in range(0, len(batch), PART):
            yield batch.iloc[start : start + PART]


def hashed_sets(docs: DataFrame, n_words: int, doc_id: str, text: str) -> DataFrame:
    """``id, n, set``: each document's number of shingles and the hash of its set, its own id for an empty one."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = (shingle_set(t, n_words) for t in batch)
            yield pd.DataFrame([(len(s), set_hash(s)) for s in sets], columns=["n", "set"], dtype=np.int64)

    made = docs.select(F.col(doc_id).alias("id"), F.pandas_udf(run, "n long, set long")(F.col(text)).alias("_s"))
    return made.select("id", "_s.n", F.when(F.col("_s.n") > 0, F.col("_s.set")).otherwise(F.col("id")).alias("set"))


def sets_with_a_partner(docs: DataFrame, n_words: int, percent: int, text: str, cut: int = 0) -> DataFrame:
    """``set``: the sets that share a key with another set.

    Of the sets of a part that share a key, only the first takes it along; the
    others have their partner. So a key that very many sets share stays small.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for part in parts_of(batches):
            keys, sets = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for t in part["text"]:
                shingles = shingle_set(t, n_words)
                if not len(shingles) or (own := set_hash(shingles)) in seen:
                    continue
                if len(seen) < 1 << 20:
                    seen.add(own)
                keys.append(np.unique(part_keys(shingles, percent, cut)))
                sets.append(np.full(len(keys[-1]), own))
            keys, sets = np.concatenate(keys), np.concatenate(sets)
            order = np.argsort(keys, kind="stable")
            keys, sets = keys[order].view(np.int64), sets[order]
            first = np.ones(len(keys) + 1, bool)
            first[1:-1] = keys[1:] != keys[:-1]
            paired = np.unique(sets[~(first[:-1] & first[1:])])
            first = first[:-1]
            yield pd.DataFrame({"key": keys[first], "set": sets[first], "paired": False})
            yield pd.DataFrame({"key": paired, "set": paired, "paired": True})

    keys = docs.select(F.col(text).alias("text")).mapInPandas(run, "key long, set long, paired boolean")
    order = Window.partitionBy("key").orderBy("set")
    beside = keys.select("set", "paired", F.lag("set").over(order).alias("before"), F.lead("set").over(order).alias("after"))
    return beside.where("paired or before != set or after != set").select("set").distinct()


def shingle_rows(docs: DataFrame, n_words: int) -> DataFrame:
    """``id, n, shingle`` for all shingles of documents with ``id`` and ``text``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts_of(batches):
            sets = [shingle_set(t, n_words) for t in part["text"]]
            n = np.array([len(s) for s in sets], np.int64)
            shingles = np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)
            yield pd.DataFrame({"id": np.repeat(part["id"].to_numpy(), n), "n": np.repeat(n, n), "shingle": shingles})

    return docs.select("id", "text").mapInPandas(run, "id long, n long, shingle long")


def sized_hint(ids: DataFrame) -> DataFrame:
    """``ids``, a written table of single numbers, to be broadcast in a join if it is small enough."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def link_clusters(ordered: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """``node, component, links`` for the sets of ``ordered`` (``id, n, copies, shingles``) that have a link."""
    members = ordered.join(clusters, F.col("id") == F.col("node")).select("component", "id", "n", "copies", "shingles")
    weights = members.groupBy("component").agg(F.sum(F.size("shingles")).alias("_w"))
    parted = members.join(weights, "component").withColumn("_blocks", F.ceil(F.col("_w") / BLOCK_SHINGLES))
    own = F.pmod(F.xxhash64("id"), F.col("_blocks"))
    dealt = parted.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))

    def run(key: tuple, cluster: pd.DataFrame) -> pd.DataFrame:
        ids, sets = cluster["id"].to_numpy(), [np.asarray(s, np.int64) for s in cluster["shingles"]]
        # Pairs within a block are linked where the block meets itself.
        side = cluster["_own"].to_numpy() if key[1] != key[2] else None
        groups, links = linked_groups(sets, cluster["n"].to_numpy(), percent, cluster["copies"].to_numpy(), side)
        first = pd.Series(ids).groupby(groups).transform("min").to_numpy()
        split = np.full(len(ids), cluster["_blocks"].iloc[0] > 1)
        return pd.DataFrame({"node": ids, "component": first, "links": links, "split": split})

    pair = [F.least("_own", "_other").alias("_i"), F.greatest("_own", "_other").alias("_j")]
    found = dealt.groupBy("component", *pair).applyInPandas(run, "node long, component long, links long, split boolean")
    found = written(found, "groups")
    # Blocks of one cluster each know only some of its links.
    parts = found.where("split and node != component").select(F.col("node").alias("a"), F.col("component").alias("b"))
    whole = found.where("not split").select("node", "component", "links")
    if parts.isEmpty():
        return whole
    links = found.where("split").groupBy("node").agg(F.sum("links").alias("links"))
    return whole.unionByName(components(parts).join(links, "node"))


def near_duplicate_groups(
    docs: DataFrame, n_words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``n_links``.

    Two documents are linked when ``100 * shared >= percent * union`` for their
    sets of distinct shingles of ``n_words`` words; a text with fewer words is
    one shingle. ``component_id`` is the smallest id that a document reaches
    over links, itself included; ``n_links`` is the number of other documents
    that it is linked with, equal ones among them. A text that is null or has no words is linked
    with nothing. Repeated rows are kept, and ids are whole numbers.
    """
    sets = written(hashed_sets(docs, n_words, doc_id, text), "sets")
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    first = sets.where("n > 0").groupBy("n", "set").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    partnered, some = None, texts
    for cut in range(CUTS):
        partners = first.join(sets_with_a_partner(some, n_words, percent, "text", cut), "set")
        partnered = written(partners.select(F.col("first").alias("id"), "copies"), "partnered")
        some = texts.join(sized_hint(partnered.select("id")), "id", "left_semi")
    rows = written(shingle_rows(some, n_words), "shingles")
    shared = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("df"), F.min("id").alias("_a"), F.max("id").alias("_b")).where("_a < _b")
    rarest = F.sort_array(F.collect_set(F.struct("df", "shingle")))
    ordered = rows.join(shared, "shingle").groupBy("id", "n").agg(rarest.alias("_o"))
    # Of two similar sets each has a shared shingle among its rarest n - ceil(percent * n / 100) + 1;
    # those that no other set has come first and are no longer listed.
    within = F.size("_o") + F.lit(1) - F.ceil(F.col("n") * percent / 100)
    ordered = ordered.withColumn("_within", within.cast("int")).where("_within > 0")
    ordered = written(ordered.select("id", "n", "_within", F.transform("_o", lambda o: o["shingle"]).alias("shingles")), "ordered")
    early = ordered.select("id", F.explode(F.slice("shingles", F.lit(1), F.col("_within"))).alias("shingle"))
    hubs = early.groupBy("shingle").agg(F.min("id").alias("b"), F.max("id").alias("_b")).where("b < _b")
    clusters = components(early.join(hubs, "shingle").select(F.col("id").alias("a"), "b"))
    copied = ordered.join(sized_hint(partnered.where("copies > 1")), "id", "left").withColumn("copies", F.coalesce("copies", F.lit(1)))
    groups = written(link_clusters(copied, clusters, percent), "linked")
    dropped(rows, ordered)
    labelled = first.join(groups, F.col("first") == F.col("node"), "left").select(
        "n", "set", F.coalesce("component", "first").alias("component_id"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    return sets.join(labelled, ["n", "set"], "left").select(
        F.col("id").alias(doc_id),
        F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
