"""The tree of shared beginnings against plain counting."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from genoframe.llm import conversation_trie
from genoframe.llm.conversation_trie import Parentheses, prefix_trie


def expected(talks):
    """``talks`` maps ids to lists of (role, text)."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for c in sorted(talks):
        path = tuple(talks[c])
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
            if d:
                children[path[: d - 1]].add(path[:d])
        ends[path].append(c)

    def totals(node):
        below = [totals(c) for c in children[node]]
        own = (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        return sum(b[0] for b in below) or 1, own + sum(b[1] for b in below)

    rows = set()
    for node, held in members.items():
        digest = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        parent = members[node[:-1]][0] if node else None
        rows.add((held[0], len(node), parent, len(held), len(children[node]), *totals(node), digest))
    return rows


def made_up_talks(seed, n=300):
    """Random turns; many conversations repeat others, go on from them or end early."""
    rnd = random.Random(seed)
    turn = lambda: (rnd.choice(["user", "assistant", ""]), rnd.choice("abcdé") * rnd.randint(0, 3))
    talks = {}
    for i in rnd.sample(range(10 * n), n):
        old = list(rnd.choice(list(talks.values()))) if talks and rnd.random() < 0.8 else []
        talks[i] = old[: rnd.randint(0, len(old) + 2)] + [turn() for _ in range(rnd.randint(0, 3))]
    talks[10 * n] = [("user", "deep")] * 150
    talks[10 * n + 1] = [("user", "deep")] * 149 + [("user", "end")]
    return talks


@pytest.mark.parametrize("shard_turns", [1 << 19, 40])
def test_tree_matches_plain_counting(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", shard_turns)
    talks = made_up_talks(shard_turns)
    rows = [(c, 10 * i if i else None, r or None, t or None, 0) for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int").repartition(4)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = prefix_trie(turns, ids).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == expected(talks)


def test_one_conversation_held_by_very_many(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", 64)
    talks = {i: [("user", "hi"), ("assistant", "hello")][: 2 if i % 9 else 1] for i in range(900)}
    rows = [(c, i, r, t) for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    got = prefix_trie(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert set(map(tuple, got)) == expected(talks)


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_parentheses_close():
    rnd = random.Random(1)
    for size in (1, 5, 63, 64, 500, 3000):
        opens, depth, left = [], 0, size
        while left or depth:
            up = left and (not depth or rnd.random() < (0.5 if size < 3000 else 0.8))
            opens.append(bool(up))
            depth, left = depth + (1 if up else -1), left - bool(up)
        stack, closing = [], {}
        for i, up in enumerate(opens):
            if up:
                stack.append(i)
            else:
                closing[stack.pop()] = i
        at = np.flatnonzero(opens)
        assert Parentheses(np.array(opens)).closing(at).tolist() == [closing[i] for i in at]
