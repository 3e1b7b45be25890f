"""Spelling variants: words that differ by one letter from a much more frequent word.

Two words are near when one inserted, deleted or replaced letter tells them
apart. Such words share their first or their second half, so a word meets only
those with an equal half. Where they meet, an index holds a set of words for
every letter at every position, one bit for each word. A word is compared with
all of them at once, letter by letter: one set of bits keeps the words without a
difference so far, others those with one, whose later letters stand where they
did, one place further or one place back.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoframe.llm.text import text_or_empty, written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NOT_A_LETTER = r"[^A-Za-zÀ-ÿ]+"
# Words that one index holds. A half that more words share is dealt to several.
INDEX_WORDS = 4096


def letter_runs(text: str, least: int = 1) -> Column:
    """The runs of letters of a text with ``least`` letters or more, A-Z as a-z."""
    runs = F.split(F.translate(text_or_empty(text), UPPER, LOWER), NOT_A_LETTER)
    return F.filter(runs, lambda r: F.length(r) >= least)


def bit_rows(row: np.ndarray, bit: np.ndarray, n_rows: int, n_bits: int) -> np.ndarray:
    """Sets of bits, one in each row and an empty one at the end."""
    held = np.zeros((n_rows + 1, -(-n_bits // 64) * 64), bool)
    held[row, bit] = True
    return np.packbits(held, axis=1, bitorder="little").view(np.uint64)


def near_words(block: pd.DataFrame) -> pd.DataFrame:
    """For each word of a block the number of near words in its index and the most frequent of them.

    ``block`` has ``key, word, n, short, back, indexed``: words are compared
    where they have the same ``key``, a half of ``short`` letters' worth of
    word, which is the word's own length or one less. ``back`` marks second
    halves; there, words that share the first half as well are left out, as
    they meet by that one.
    """
    index = block[block["indexed"]].sort_values(["n", "word"], ascending=[False, True])
    keys, key_of = np.unique(block["key"], return_inverse=True)
    n = len(index)
    out = {"word": [], "n_near": [], "form_n": [], "form": []}
    if not n:
        return pd.DataFrame(out)
    words, counts = index["word"].to_numpy(), index["n"].to_numpy()
    lengths = np.array([len(w) for w in words])
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    owner = np.repeat(np.arange(n), lengths)
    at = np.arange(len(letters)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    codes, row = np.unique(at << 32 | letters, return_inverse=True)
    having = bit_rows(row, owner, len(codes), n)
    long = bit_rows(lengths, np.arange(n), int(lengths.max()) + 2, n)
    together = bit_rows(np.searchsorted(keys, index["key"]), np.arange(n), len(keys), n)

    def with_letter(position: int, letter: np.ndarray) -> np.ndarray:
        code = position << 32 | letter
        found = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
        return having[np.where((codes[found] == code) & (position >= 0), found, len(codes))]

    asked = np.array([len(w) for w in block["word"]])
    for size in np.unique(asked):
        some = np.flatnonzero(asked == size)
        part = block.iloc[some]
        text = np.frombuffer("".join(part["word"]).encode("utf-32-le"), np.uint32).astype(np.int64).reshape(-1, size)
        short, back = part["short"].to_numpy(), part["back"].to_numpy()
        same = together[key_of[some]]
        met = np.where((back & (short < 2))[:, None], same, np.uint64(0))
        replaced, longer, shorter = np.zeros_like(same), np.zeros_like(same), np.zeros_like(same)
        for i in range(size):
            here = with_letter(i, text[:, i])
            replaced = (replaced & here) | (same & ~here)
            longer = (longer | same) & with_letter(i + 1, text[:, i])
            shorter = (shorter & with_letter(i - 1, text[:, i])) | same
            same = same & here
            half = back & (short // 2 == i + 1)
            met[half] = same[half]
        size_of = lambda k: long[min(k, len(long) - 1)]
        equal = (short == size)[:, None]
        near = np.where(equal, (replaced & size_of(size)) | ((longer | same) & size_of(size + 1)), shorter & size_of(size - 1)) & ~met
        total = np.bitwise_count(near).sum(axis=1)
        hit = np.flatnonzero(total)
        first = (near[hit] != 0).argmax(axis=1)
        bits = near[hit, first]
        best = first * 64 + np.bitwise_count((bits & (~bits + np.uint64(1))) - np.uint64(1))
        out["word"].append(part["word"].to_numpy()[hit])
        out["n_near"].append(total[hit].astype(np.int64))
        out["form_n"].append(counts[best])
        out["form"].append(words[best])
    return pd.DataFrame({k: np.concatenate(v) for k, v in out.items()})


def followed(links: DataFrame) -> DataFrame:
    """``word, root``: where the chain of ``word, form`` from each word ends. Every round doubles the steps taken."""
    ends = written(links.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = written(ends.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_m")), "roots")
        if moved.where("_m").isEmpty():
            return moved.drop("_m")
        ends = moved.drop("_m")


def group_variants(words: DataFrame, word: str = "word", least_letters: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """One row per word: ``word, form, root, n, n_near, form_n``.

    ``words`` has a row for each occurrence. Words count from ``least_letters``
    letters and ``least_count`` occurrences (``n``). ``n_near`` is the number of
    near words; the most frequent of them, of equal ones the first by code point,
    is the ``form`` of a word if it is at least ``ratio`` times as frequent,
    ``form_n`` its count. ``root`` ends the chain of forms, the word itself
    without one. Null words are left out; words of any length and script count.
    """
    known = words.select(F.col(word).alias("word")).where(F.length("word") >= least_letters)
    known = written(known.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count), "words")

    def half(short: Column, back: bool) -> Column:
        first = F.floor(short / 2).cast("int")
        part = F.substring("word", F.length("word") - (short - first) + 1, short - first) if back else F.substring("word", F.lit(1), first)
        return F.struct(F.xxhash64(short, F.lit(back), part).alias("key"), short.alias("short"), F.lit(back).alias("back"))

    size = F.length("word")
    halves = known.select("word", "n", F.inline(F.array(*[half(s, b) for s in (size, size - 1) for b in (False, True)])))
    crowded = written(halves.groupBy("key").count().where(F.col("count") > INDEX_WORDS), "crowded")
    parts = F.coalesce(F.ceil(F.col("count") / INDEX_WORDS), F.lit(1))
    dealt = halves.join(crowded, "key", "left").select("*", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("_i"), parts.alias("_parts"))
    blocks = 4 * known.count() // INDEX_WORDS * 2 + 1
    block = F.when(F.col("_parts") == 1, F.pmod("key", F.lit(blocks))).otherwise(F.xxhash64("key", "_i"))
    rows = dealt.select(block.alias("_block"), "key", "word", "n", "short", "back", (F.pmod(F.xxhash64("word"), F.col("_parts")) == F.col("_i")).alias("indexed"))
    found = rows.groupBy("_block").applyInPandas(near_words, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("_f"))
    formed = -F.col("_f.less") >= ratio * F.col("n")
    joined = known.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(formed, F.col("_f.form")).alias("form"), F.when(formed, -F.col("_f.less")).alias("form_n")
    )
    joined = written(joined, "variants")
    roots = followed(joined.where("form is not null"))
    return joined.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
