"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from genoframe.llm.near_duplicates import near_duplicate_groups
from genoframe.llm.prefix_tree import linked_groups
from genoframe.llm.shingles import part_keys, shingle_set

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, n):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def groups_of(sets, percent):
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def links_of(sets, percent):
    linked = lambda a, b: a and b and 100 * len(a & b) >= percent * len(a | b)
    return [sum(1 for j, b in enumerate(sets) if i != j and linked(a, b)) for i, a in enumerate(sets)]


def made_up_texts(seed, n=220):
    """Random words in which texts are copied with a few changes, share a passage, or are odd."""
    rnd = random.Random(seed)
    word = lambda: rnd.choice("abcdefgh") + rnd.choice("xyzé") * rnd.randint(1, 3)
    passage = [word() for _ in range(12)]
    texts = ["", None, "  \n", "one", "one ", "ONE", "one two", "One\ttwo", "é É", "x" * 30000, "a b " * 3000]
    while len(texts) < n:
        if rnd.random() < 0.6:
            words = (texts[rnd.randrange(len(texts))] or "x").split(" ")[:400]
            for _ in range(rnd.randint(0, 1 + len(words) // 25)):
                words[rnd.randrange(len(words))] = word()
        else:
            words = [word() for _ in range(rnd.randint(1, 150))]
            if rnd.random() < 0.5:
                words[3:3] = passage
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("n_words,percent", [(3, 90), (5, 80), (1, 60)])
def test_groups_match_all_pairs(spark, n_words, percent):
    texts = made_up_texts(percent)
    rows = [(7 * i, t, "source") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, set string").repartition(5)
    got = {r["doc_id"]: r for r in near_duplicate_groups(docs, n_words, percent).collect()}
    sets = [shingles(t, n_words) for t in texts]
    assert {k: r["n_shingles"] for k, r in got.items()} == {7 * i: len(s) for i, s in enumerate(sets)}
    assert [got[7 * i]["component_id"] for i in range(len(texts))] == [7 * g for g in groups_of(sets, percent)]
    assert [got[7 * i]["n_links"] for i in range(len(texts))] == links_of(sets, percent)


def test_large_clusters_are_joined_in_blocks(spark, monkeypatch):
    from genoframe.llm import near_duplicates

    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 300)
    texts = made_up_texts(4, 90)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in near_duplicate_groups(docs, 3, 90).collect()}
    sets = [shingles(t, 3) for t in texts]
    assert [got[i]["component_id"] for i in range(len(texts))] == groups_of(sets, 90)
    assert [got[i]["n_links"] for i in range(len(texts))] == links_of(sets, 90)


def test_repeated_rows_and_an_empty_table(spark):
    rows = [(3, "a b c d"), (3, "a b c d"), (2, "A b c d"), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(tuple(r) for r in near_duplicate_groups(docs, 3, 90).collect())
    assert got == [(2, 2, 2, 2), (3, 2, 2, 2), (3, 2, 2, 2), (9, 0, 9, 0)]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_similar_sets_share_a_key():
    rnd = np.random.default_rng(5)
    for percent in (60, 80, 90):
        for size in [*range(1, 60), 300, 3000]:
            a = rnd.integers(0, 1 << 63, size).astype(np.uint64)
            # The most that two sets of these sizes may differ.
            swapped = max(k for k in range(size + 1) if 100 * (size - k) >= percent * (size + k))
            b = np.concatenate((a[swapped:], rnd.integers(0, 1 << 63, swapped).astype(np.uint64)))
            grown = np.concatenate((a, rnd.integers(0, 1 << 63, (100 - percent) * size // percent).astype(np.uint64)))
            for other in (b, grown):
                assert np.isin(part_keys(np.sort(a), percent), part_keys(np.sort(other), percent)).any()


def test_tree_join_matches_all_pairs():
    rnd = random.Random(3)
    for _ in range(60):
        base = [set(rnd.sample(range(60), rnd.randint(0, 40))) for _ in range(4)]
        sets = [{x for x in rnd.choice(base) if rnd.random() < 0.95} | set(rnd.sample(range(60, 90), rnd.randint(0, 2))) for _ in range(25)]
        sets = [s or {99} for s in sets]
        groups, links = linked_groups([np.array(sorted(s)) for s in sets], np.array([len(s) for s in sets]), 80)
        got = groups.tolist()
        first = {g: got.index(g) for g in got}
        assert [first[g] for g in got] == groups_of(sets, 80)
        assert links.tolist() == links_of(sets, 80)


def test_words_are_parted_by_ascii_white_space_only():
    assert len(shingle_set("a b c\x0bd\x1fe", 1)) == 3
    assert (shingle_set("The End", 1) == shingle_set("the end", 1)).all()
