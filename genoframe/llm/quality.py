"""Quality rules: counts of repetition and symbols, and a target-against-corpus score.

The score compares two multinomials over hashed words and word pairs: one of
trusted documents, one of the whole corpus. A document's score is the mean log
ratio of its own words and pairs, so its length does not matter. Text that is
common in the corpus but foreign to trusted documents scores far below zero.
Each language weighs as much in the corpus counts as among trusted documents, so
a language is not taken for bad text because few of its documents are trusted.
A language without any trusted document is judged by the shapes of its words: every
run of letters counts as one letter and every number as one digit, which leaves
marks, symbols and their mixture with words, and these are compared over all languages.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoframe.llm.text import let, text_or_empty, words_of, written

BUCKETS = 1 << 16
SYMBOLS = "#*$%&|<>"
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
# Added to both counts of a bucket: rare words say little.
PRIOR = 5.0
TRUSTED_DOCUMENTS = 20000


def runs_of(hashes: Column, shorter: Column, n: int) -> Column:
    """A hash of every run of ``n`` words in order, from the words' hashes and those of the runs one word shorter."""
    count = F.greatest(F.size(hashes) - (n - 1), F.lit(0))
    return F.zip_with(F.slice(shorter, F.lit(1), count), F.slice(hashes, F.lit(n), count), lambda a, b: F.xxhash64(a, b))


def repeated_words(runs: Column, n: int) -> Column:
    """How many words lie in runs of ``n`` words that occur more than once; ``runs`` from ``runs_of``."""
    placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def again(s: Column) -> Column:
        twin = lambda x, i: (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"])
        return F.sort_array(F.transform(F.filter(s, lambda x, i: F.coalesce(twin(x, i), F.lit(False))), lambda x: x["i"]))

    covered = lambda p: F.transform(p, lambda x, i: F.least(F.lit(n), F.coalesce(F.get(p, i + 1) - x, F.lit(n))))
    total = F.aggregate(let(let(placed, again), covered), F.lit(0), lambda a, x: a + x)
    return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(total)


def text_counts(text: Column, words: Column, triples: Column) -> dict[str, Column]:
    plain = text
    for s in SYMBOLS:
        plain = F.replace(plain, F.lit(s), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.rlike(x, F.lit(r"[^\x20\x09-\x0D]")))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.length(text) - F.length(plain),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": let(triples, lambda r: repeated_words(r, 3)),
    }
    return {name: c.cast("long") for name, c in counts.items()}


def with_runs(words: Column, body) -> Column:
    """``body`` of the hashes of single words and of word pairs."""
    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda one: let(runs_of(one, one, 2), lambda two: body(one, two)))


def bucket(gram: Column) -> Column:
    return gram.bitwiseAND(BUCKETS - 1).cast("int")


def target_weights(docs: DataFrame, trusted: DataFrame, doc_id: str, text: str, lang: str | None) -> list[float]:
    """Each bucket's log ratio of target to corpus.

    The corpus counts cover all documents, each language scaled to its share of
    the target. ``trusted`` has one column of ids, at
    most ``TRUSTED_DOCUMENTS`` of which, those that hash lowest, make the target.
    """
    ids = trusted.toDF("_id").where("_id is not null").distinct().orderBy(F.xxhash64("_id"), "_id").limit(TRUSTED_DOCUMENTS)
    language = F.coalesce(F.col(lang), F.lit("")) if lang else F.lit("")
    flagged = docs.select(doc_id, text, language.alias("_lang")).join(F.broadcast(ids), F.col(doc_id) == F.col("_id"), "left")
    grams = flagged.select(
        "_lang", F.col("_id").isNotNull().cast("int").alias("_t"), F.explode(with_runs(words_of(text_or_empty(text)), F.concat)).alias("gram")
    )
    counts = grams.groupBy("_lang", bucket(F.col("gram")).alias("at")).agg(F.count(F.lit(1)).alias("n"), F.sum("_t").alias("t"))
    counts = written(counts, "grams")
    shares = counts.groupBy("_lang").agg((F.sum("t") / F.sum("n")).alias("share"))
    scaled = counts.join(F.broadcast(shares), "_lang").groupBy("at").agg(F.sum(F.col("n") * F.col("share")), F.sum("t"))
    weights = [0.0] * BUCKETS
    for at, expected, t in scaled.collect():
        weights[at] = math.log((t + PRIOR) / (expected + PRIOR))
    return weights


def shapes_of(text: Column) -> Column:
    """A text with every run of letters as ``a`` and every run of digits as ``0``."""
    return F.regexp_replace(F.regexp_replace(text, r"[\p{L}\p{M}]+", "a"), r"\p{N}+", "0")


def languages_to_judge_by_shape(docs: DataFrame, trusted: DataFrame, doc_id: str, lang: str) -> list[str]:
    """Languages none of whose documents is trusted, if others have some. They are names, so few."""
    known = docs.join(trusted.toDF("_id").distinct(), F.col(doc_id) == F.col("_id"), "left")
    found = known.groupBy(F.coalesce(F.col(lang), F.lit(""))).agg(F.count("_id")).collect()
    return [name for name, n in found if not n] if any(n for _, n in found) else []


def judge_quality(
    docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = -0.1, lang: str | None = None
) -> DataFrame:
    """``docs`` with the counts, ``base_failed``, ``score`` and ``kept``.

    ``n_words``, ``word_chars`` (their characters), ``n_symbols``, ``n_dup_lines``
    (lines with a word that repeat an earlier line) and ``n_repeat_words`` (words
    in three-word runs that occur again). A document fails the base rules with
    fewer than 50 words or with more than half of its words repeated; it is kept
    if it passes them and scores at least ``threshold``. A null text counts as
    empty: it scores 0 and fails. Without trusted documents all scores are 0.
    ``lang`` names the column of languages; without it all texts count as one.
    A language without trusted documents is judged by the shapes of its words.
    Repeated rows are judged each.
    """
    by_shape = languages_to_judge_by_shape(docs, trusted, doc_id, lang) if lang else []
    own = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "score", "kept"]
    kept_columns = [c for c in docs.columns if c not in own]

    def scored(some: DataFrame, weights: Column, shapes: bool) -> DataFrame:
        total = lambda grams: F.aggregate(grams, F.lit(0.0), lambda a, g: a + F.get(weights, bucket(g)))
        score = lambda one, two: (total(one) + total(two)) / F.greatest(F.size(one) + F.size(two), F.lit(1))

        def measured(words: Column) -> Column:
            def struct(one: Column, two: Column) -> Column:
                counts = text_counts(text_or_empty(text), words, runs_of(one, two, 3))
                value = with_runs(words_of(shapes_of(text_or_empty(text))), score) if shapes else score(one, two)
                return F.struct(*[c.alias(k) for k, c in counts.items()], value.alias("score"))

            return with_runs(words, struct)

        return some.select(*kept_columns, let(words_of(text_or_empty(text)), measured).alias("_q")).select(*kept_columns, "_q.*")

    def weights_of(some: DataFrame, language: str | None) -> Column:
        listed = ",".join(f"{w:.4f}" for w in target_weights(some, trusted, doc_id, text, language))
        # Spark computes this once, when it plans the query.
        return F.split(F.lit(listed), ",").cast("array<double>")

    if by_shape:
        alone = F.coalesce(F.col(lang), F.lit("")).isin(by_shape)
        shaped = weights_of(docs.withColumn(text, shapes_of(F.col(text))), None)
        judged = scored(docs.where(~alone), weights_of(docs, lang), False).unionByName(scored(docs.where(alone), shaped, True))
    else:
        judged = scored(docs, weights_of(docs, lang), False)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))
