"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest

from genoframe.llm import spelling
from genoframe.llm.spelling import group_variants, letter_runs


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(words):
    n = {w: c for w, c in Counter(w for w in words if w and len(w) >= 5).items() if c >= 3}
    form, rows = {}, {}
    for w in n:
        beside = sorted((x for x in n if near(w, x)), key=lambda x: (-n[x], x))
        form[w] = beside[0] if beside and n[beside[0]] >= 2 * n[w] else None
        rows[w] = len(beside)
    root = lambda w: w if form[w] is None else root(form[w])
    return {w: (w, form[w], root(w), n[w], rows[w], form[w] and n[form[w]]) for w in n}


def made_up_words(seed):
    rnd = random.Random(seed)
    base = ["".join(rnd.choices("abcé", k=rnd.randint(5, 9))) for _ in range(60)] + ["x" * 300, "aaaaa", "aaaaaa", "aaaaaaa"]
    words = []
    for w in base:
        words += [w] * rnd.randint(3, 60)
        for _ in range(4):
            i = rnd.randrange(len(w))
            words += [w[:i] + rnd.choice(["", "a", "é", "bé"]) + w[i + 1 :]] * rnd.randint(1, 12)
    return words + ["", None, "abc", "日本語日本"] + ["日本語日本語"] * 3


@pytest.mark.parametrize("index_words", [4096, 20])
def test_variants_match_all_pairs(spark, monkeypatch, index_words):
    monkeypatch.setattr(spelling, "INDEX_WORDS", index_words)
    words = made_up_words(index_words)
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n int").repartition(3)
    got = {r.word: tuple(r) for r in group_variants(table).collect()}
    assert got == expected(words)


def test_no_words(spark):
    table = spark.createDataFrame([(None,), ("rare words",)], "word string")
    assert group_variants(table).count() == 0
    assert group_variants(table.limit(0)).columns == ["word", "form", "root", "n", "n_near", "form_n"]


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([("It's ÉTÉ, n0w-Été",), (None,), ("",)], "text string")
    assert [r[0] for r in docs.select(letter_runs("text")).collect()] == [["it", "s", "ÉtÉ", "n", "w", "Été"], [], []]
