"""The tree of shared beginnings of conversations, for caching prompts and sharing their cost.

Every distinct run of first turns is a node. Conversations are sorted by the
digests of their turns and cut into shards, so that those that begin alike lie
together and the most common beginning is spread over many shards. A shard
writes its tree as balanced parentheses: a node's subtree ends where its
parenthesis closes, and sums over subtrees are differences of running sums.

Only the nodes on a shard's first and last conversation can have members in
other shards. They form its spine. The spines of all shards, two conversations
for each, are merged, and what hangs on them is added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoframe.llm.text import text_or_empty, written

DIGEST = 16
# Turns of a shard.
SHARD_TURNS = 1 << 19
BLOCK = 64
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE = "key binary, parent_key binary, conv_id long, parent_conv_id long, depth long, chars long, " + ", ".join(f"{c} long" for c in COUNTS)


class Parentheses:
    """Balanced parentheses, ``True`` where one opens.

    The excess is how many are open after each. A tree over blocks of it holds
    their least excess, so that a search skips the blocks it stays above.
    """

    def __init__(self, opens: np.ndarray):
        self.excess = np.cumsum(np.where(opens, 1, -1))
        self.blocks = 1 << (-(-len(opens) // BLOCK)).bit_length()
        padded = np.full(self.blocks * BLOCK, -2)
        padded[: len(opens)] = self.excess
        self.least = np.concatenate((np.zeros(self.blocks, np.int64), padded.reshape(-1, BLOCK).min(axis=1)))
        for k in range(self.blocks - 1, 0, -1):
            self.least[k] = min(self.least[2 * k], self.least[2 * k + 1])
        self.excess = padded

    def closing(self, at: np.ndarray) -> np.ndarray:
        """Where the parentheses that open at ``at`` close."""
        below, out = self.excess[at] - 1, at + 1

        def within_block(some: np.ndarray) -> np.ndarray:
            """Move on to the end of the block or the place; those that are still above."""
            while len(some):
                some = some[self.excess[out[some]] > below[some]]
                out[some] += 1
                ended = out[some] % BLOCK == 0
                if ended.any():
                    yield_later.append(some[ended])
                some = some[~ended]
            return some

        yield_later: list[np.ndarray] = []
        new_block = out % BLOCK == 0
        within_block(np.flatnonzero(~new_block))
        left = np.concatenate([np.flatnonzero(new_block), *yield_later])
        node = out[left] // BLOCK + self.blocks
        above = np.flatnonzero(self.least[node] > below[left])
        while len(above):
            # On to the largest subtree that begins right behind this one.
            node[above] += 1
            node[above] //= node[above] & -node[above]
            above = above[self.least[node[above]] > below[left[above]]]
        while len(inner := np.flatnonzero(node < self.blocks)):
            node[inner] *= 2
            node[inner] += self.least[node[inner]] > below[left[inner]]
        out[left] = (node - self.blocks) * BLOCK
        within_block(left)
        return out


def range_minima(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The least of ``values[low:high]`` for each pair."""
    levels = [values]
    while len(levels[-1]) > 1 << (len(levels) - 1):
        step = 1 << (len(levels) - 1)
        levels.append(np.minimum(levels[-1][:-step], levels[-1][step:]))
    level = np.log2(high - low).astype(int)
    out = np.empty(len(low), values.dtype)
    for k in np.unique(level):
        some = level == k
        out[some] = np.minimum(levels[k][low[some]], levels[k][high[some] - (1 << k)])
    return out


def shared_turns(digests: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many first turns each conversation shares with the one before."""
    most = np.minimum(lengths, np.concatenate(([0], lengths[:-1])))
    owner = np.repeat(np.arange(len(lengths)), most)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(most) - most, most)
    before = np.concatenate(([0], starts[:-1]))
    differ = (digests[starts[owner] + at] != digests[before[owner] + at]).any(axis=1)
    np.minimum.at(most, owner[differ], at[differ])
    return most


def joined(ids: np.ndarray) -> str:
    return ",".join(map(str, ids.tolist()))


def shard_nodes(ids: np.ndarray, paths: list[bytes], chars: np.ndarray) -> tuple[pd.DataFrame, list[tuple]]:
    """The nodes of sorted conversations, and the ids that end on the spine: ``key``, the first id, all as text.

    ``paths`` are their turns' digests, ``chars`` the lengths of all turns in
    order. Nodes off the spine are final and have an ``ends_sha256``. Those on it have a
    ``key``, the digest of their path, and count only what hangs on them here.
    """
    lengths = np.array([len(p) // DIGEST for p in paths], np.int64)
    starts = np.cumsum(lengths) - lengths
    shared = shared_turns(np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2), starts, lengths)
    new = lengths - shared
    end = np.cumsum(new)
    owner = np.repeat(np.arange(len(ids)), new)
    depth = np.concatenate(([0], np.arange(len(owner)) - np.repeat(end - new, new) + shared[owner] + 1))
    n = len(depth)
    last_chars = np.concatenate(([0], chars[starts[owner] + depth[1:] - 1]))

    closed = np.concatenate(([0], lengths[:-1])) - shared
    runs = np.concatenate(([1], np.column_stack((closed, new)).ravel(), [lengths[-1] + 1]))
    opens = np.repeat(np.arange(len(runs)) % 2 == 0, runs)
    at = np.flatnonzero(opens)
    close = Parentheses(opens).closing(at)
    behind = np.arange(n) + (close - at + 1) // 2
    leaf = np.concatenate(([0], np.cumsum(opens[:-1] & ~opens[1:])))
    low, high = np.searchsorted(end, np.arange(n)), np.searchsorted(end, behind)
    n_convs, first = high - low, range_minima(ids, low, high)
    saved = np.concatenate(([0], np.cumsum((n_convs - 1) * last_chars)))
    by_depth = np.sort(depth * n + np.arange(n))
    parent = by_depth[np.searchsorted(by_depth, (depth - 1) * n + np.arange(n)) - 1] % n
    parent[0] = -1

    spine = (np.arange(n) <= end[0]) | (behind > end[-1])
    keys = np.full(n, None, object)
    for conv in {0, len(ids) - 1}:
        digest, path = hashlib.md5(), paths[conv]
        on_path = np.flatnonzero(spine & (low <= conv) & (conv < high))
        for node in on_path[np.argsort(depth[on_path])]:
            if depth[node]:
                digest.update(path[(depth[node] - 1) * DIGEST : depth[node] * DIGEST])
            keys[node] = digest.digest()
    hanging = np.flatnonzero(~spine & spine[parent])
    on_spine = lambda values: np.where(spine, np.bincount(parent[hanging], values[hanging], n), values).astype(np.int64)
    leaves = leaf[close] - leaf[at]
    nodes = pd.DataFrame({
        "key": keys, "parent_key": np.where(parent >= 0, keys[parent], None), "conv_id": first,
        "parent_conv_id": pd.array(first[parent], "Int64"), "depth": depth, "chars": last_chars, "n_convs": n_convs,
        "n_children": np.where(spine, np.bincount(parent[hanging], minlength=n), np.bincount(parent[1:], minlength=n)),
        "n_leaves": on_spine(leaves), "saved_tokens": on_spine(saved[behind] - saved[:-1]),
    })
    ended = np.searchsorted(end, np.arange(n), "right")
    empty = hashlib.sha256().hexdigest()
    nodes["ends_sha256"] = [
        None if s else hashlib.sha256(joined(ids[a:b]).encode()).hexdigest() if b > a else empty for s, a, b in zip(spine, low, ended)
    ]
    return nodes, [(keys[i], int(ids[low[i]]), joined(ids[low[i] : ended[i]])) for i in np.flatnonzero(spine & (ended > low))]


def merged_spines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Totals of the spine nodes of all shards, whose parts ``key`` has brought together."""
    nodes = pd.concat(batches, ignore_index=True)
    if not len(nodes):
        return
    number = {k: i for i, k in enumerate(nodes["key"])}
    parent = np.array([-1 if p is None else number[p] for p in nodes["parent_key"]])
    depth = nodes["depth"].to_numpy()
    sums = {c: nodes[c].to_numpy().copy() for c in COUNTS}
    sums["n_children"] += np.bincount(parent[parent >= 0], minlength=len(nodes))
    sums["n_leaves"] += sums["n_children"] == 0
    sums["saved_tokens"] += (sums["n_convs"] - 1) * nodes["chars"].to_numpy()
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        if depth[level[0]]:
            for c in ("n_leaves", "saved_tokens"):
                np.add.at(sums[c], parent[level], sums[c][level])
    first = nodes["conv_id"].to_numpy()
    yield nodes.assign(**sums, parent_conv_id=pd.array(np.where(parent >= 0, first[parent], 0), "Int64")).assign(
        parent_conv_id=lambda d: d["parent_conv_id"].mask(pd.Series(parent < 0))
    )


def digests_of_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``key, ends_sha256`` from rows in the order of their ids; a node's ids never meet in memory."""
    key, digest = None, None
    for batch in batches:
        for k, ids in zip(batch["key"], batch["ids"]):
            if k != key:
                if key is not None:
                    yield pd.DataFrame({"key": [key], "ends_sha256": [digest.hexdigest()]})
                key, digest = k, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
    if key is not None:
        yield pd.DataFrame({"key": [key], "ends_sha256": [digest.hexdigest()]})


def conversation_paths(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """``conv_id, path, chars``: the digests of a conversation's turns one after the other, and the turns' lengths."""
    said, who = text_or_empty(text), text_or_empty(role)
    digest = F.md5(F.concat(F.length(who).cast("string"), F.lit(":"), who, said).cast("binary"))
    listed = F.sort_array(F.collect_list(F.struct(F.col(turn).alias("turn"), who.alias("role"), digest.alias("digest"), F.length(said).cast("long").alias("chars"))))
    grouped = turns.groupBy(F.col(conv_id).alias("conv_id")).agg(listed.alias("_t"))
    return grouped.select("conv_id", F.unhex(F.array_join("_t.digest", "")).alias("path"), F.col("_t.chars").alias("chars"))


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row for each distinct run of first turns, the empty one included.

    ``conv_id`` is the smallest id of the conversations that begin so (with
    ``depth``, the number of turns, it names the node), ``parent_conv_id`` that
    of the run one turn shorter, null at the root. ``n_convs`` counts these
    conversations, ``n_children`` the different next turns, ``n_leaves`` the
    nodes of the subtree without any. ``saved_tokens`` is what caching saves:
    over the subtree, the characters of each node's last text for every
    conversation but one. ``ends_sha256`` digests the ids of the conversations
    that end here, ascending and joined by commas.

    Turns are equal if role and text are; null counts as empty. They are in
    order of ``turn``, null first, those with equal numbers by role and a digest
    of the text; repeated rows are repeated turns. ``conversations`` lists ids that
    count even without turns. No conversations give no rows. Each conversation's
    digests (16 bytes a turn) are held by one task.
    """
    paths = conversation_paths(turns, conv_id, turn, role, text)
    if conversations is not None:
        ids = conversations.select(F.col(conv_id).alias("conv_id")).distinct()
        paths = ids.join(paths, "conv_id", "left").select(
            "conv_id", F.coalesce("path", F.lit(b"")).alias("path"), F.coalesce("chars", F.array().cast("array<long>")).alias("chars")
        )
    paths = written(paths, "paths")
    total = paths.agg(F.sum(F.size("chars") + 1)).first()[0] or 0

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def nodes_of(parts: list[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            part = pd.concat(parts)
            chars = np.concatenate([np.zeros(0, np.int64), *part["chars"]])
            nodes, ends = shard_nodes(part["conv_id"].to_numpy(), list(part["path"]), chars)
            yield nodes.assign(ids=None)
            yield pd.DataFrame(ends, columns=["key", "conv_id", "ids"]).assign(**{c: None for c in nodes if c not in ("key", "conv_id")})

        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += int(batch["chars"].map(len).sum()) + len(batch)
            if size > 2 * SHARD_TURNS:
                yield from nodes_of(held)
                held, size = [], 0
        if size:
            yield from nodes_of(held)

    sorted_paths = paths.repartitionByRange(total // SHARD_TURNS + 1, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = written(sorted_paths.mapInPandas(run, f"{NODE}, ends_sha256 string, ids string"), "nodes")
    parts = nodes.where("key is not null and ids is null").groupBy("key", "parent_key", "depth", "chars")
    parts = parts.agg(F.min("conv_id").alias("conv_id"), F.lit(None).cast("long").alias("parent_conv_id"), *[F.sum(c).alias(c) for c in COUNTS])
    # Two conversations for each shard.
    columns = [f.split()[0] for f in NODE.split(", ")]
    spines = written(parts.select(columns).coalesce(1).mapInPandas(merged_spines, NODE), "spines")
    ends = nodes.where("ids is not null").select("key", "conv_id", "ids").repartition("key").sortWithinPartitions("key", "conv_id")
    ends = ends.mapInPandas(digests_of_ends, "key binary, ends_sha256 string")
    shown = ["conv_id", "depth", "parent_conv_id", *COUNTS, "ends_sha256"]
    joints = spines.join(ends, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256))).select(shown)
    above = spines.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_above"))
    others = nodes.where("key is null").join(above, "parent_key", "left").withColumn("parent_conv_id", F.coalesce("_above", "parent_conv_id"))
    return joints.unionAll(others.select(shown))
