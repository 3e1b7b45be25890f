"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Labels of toxic text are rare and clean text is seldom labelled at all, so the
classifier never takes a text as clean. It is fitted to a positive-unlabelled
risk: the loss of confirmed toxic texts as toxic, weighted by the class prior,
and the loss of unlabelled texts as clean, less the part that toxic texts among
them must cause. That difference can't truly be negative; where it gets there,
the fit has begun to learn single texts by heart and takes a step back instead.

A text is described by the starts of its words, as shares of all its words, so
its length does not matter and inflected or compound words count as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoframe.llm.shingles import BASE, INVERSE, U, mix, powers, remembered

# Features: word starts of these many bytes, hashed to so many buckets.
STARTS, BUCKET_BITS = (3, 4, 5, 6, 7, 8, 10), 20
# Added to a text's number of words, so that one word does not decide a short text.
DAMPING = 20
STEPS, RATE, DECAY = 200, 0.1, 1e-4
# Longer texts are read in pieces that end with a word.
PIECE = 1 << 20


def word_starts(text: str | None) -> tuple[np.ndarray, int]:
    """Buckets of the starts of all words of a text, A-Z taken as a-z, and the number of its words.

    Words are parted by everything in ASCII but letters and digits.
    """
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    lower = raw + (((raw >= 65) & (raw <= 90)) * np.uint8(32))
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = ((lower >= 97) & (lower <= 122)) | ((lower >= 48) & (lower <= 57)) | (lower >= 128)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    n = 1 << len(raw).bit_length()
    sums = np.zeros(len(raw) + 1, U)
    np.cumsum((lower + U(1)) * remembered(powers, BASE, n)[: len(raw)], out=sums[1:])
    shift = remembered(powers, INVERSE, n)
    found = []
    for k in STARTS:
        at = starts[lengths >= k]
        found.append(mix((sums[at + k] - sums[at]) * shift[at] + U(k)) >> U(64 - BUCKET_BITS))
    return np.concatenate(found).astype(np.int64), len(starts)


def fit(toxic: list[tuple[np.ndarray, int]], unlabelled: list[tuple[np.ndarray, int]], prior: float) -> tuple[np.ndarray, float]:
    """Weights of the buckets and a constant, from the ``word_starts`` of both kinds of text.

    Only buckets that at least two toxic texts have, and more often than the unlabelled, get a weight.
    """
    texts = toxic + unlabelled
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    if not toxic or not unlabelled:
        return weights, -np.inf
    held = lambda some: np.bincount(np.concatenate([np.unique(b) for b, _ in some]), minlength=len(weights))
    own, other = held(toxic), held(unlabelled)
    chosen = np.flatnonzero((own >= 2) & (own / len(toxic) > 1.5 * other / len(unlabelled)))
    number = np.full(len(weights), -1)
    number[chosen] = np.arange(len(chosen))
    column = np.concatenate([number[b] for b, _ in texts])
    row = np.repeat(np.arange(len(texts)), [len(b) for b, _ in texts])
    value = np.repeat([100.0 / (n + DAMPING) for _, n in texts], [len(b) for b, _ in texts])[column >= 0]
    row, column = row[column >= 0], column[column >= 0]
    is_toxic = np.arange(len(texts)) < len(toxic)
    share = np.where(is_toxic, prior / len(toxic), 1 / len(unlabelled))
    w, c = np.zeros(len(chosen)), float(np.log(prior / (1 - prior)))
    first, second = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, STEPS + 1):
        z = np.bincount(row, value * w[column], len(texts)) + c
        p = 1 / (1 + np.exp(-z))
        as_clean = np.logaddexp(0, z) * share
        rest = as_clean[~is_toxic].sum() - as_clean[is_toxic].sum()
        # Slopes of the loss as toxic, and of what is left of the loss as clean.
        slope = np.where(is_toxic, (p - 1) * share, 0.0)
        clean = np.where(is_toxic, -p, p) * share
        slope = slope + clean if rest >= 0 else -clean
        gradient = np.append(np.bincount(column, value * slope[row], len(w)) + DECAY * w, slope.sum())
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        move = RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        w, c = w - move[:-1], c - move[-1]
    weights[chosen] = w
    return weights, c


def in_pieces(text: str | None) -> Iterator[str]:
    """A text in pieces of about ``PIECE`` characters, cut at spaces; a word without end is cut where it is."""
    text, start = text or "", 0
    while len(text) - start > 2 * PIECE:
        end = text.find(" ", start + PIECE, start + 2 * PIECE)
        end = start + PIECE if end < 0 else end
        yield text[start:end]
        start = end
    yield text[start:]


def scores_of(texts: list[str | None], weights: np.ndarray, constant: float) -> np.ndarray:
    """The probability that each text is toxic."""
    z = np.full(len(texts), constant)
    for i, text in enumerate(texts):
        total, n_words = 0.0, 0
        for buckets, n in map(word_starts, in_pieces(text)):
            total, n_words = total + float(weights[buckets].sum()), n_words + n
        z[i] += 100.0 * total / (n_words + DAMPING)
    return np.where(z == -np.inf, 0.0, 1 / (1 + np.exp(-np.clip(z, -700, 700))))


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    training: Column | None = None,
    prior: float | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    toxic_texts: int = 3000,
    unlabelled_texts: int = 6000,
    longest: int = 20000,
) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is toxic.

    ``labels`` has the ids and ``toxic`` (1 for a confirmed toxic text); an id
    may be labelled again. ``training`` is a condition on the id that documents
    must meet to be learned from. The fit sees at most ``toxic_texts`` confirmed
    toxic texts and ``unlabelled_texts`` of all texts, drawn by a hash, of up
    to ``longest`` characters each; every text is scored whole. ``prior`` is
    the share of toxic texts, by default that among the labelled ones.

    A null or empty text gets the score of a text without any telling word.
    Without confirmed toxic texts all scores are 0. Repeated rows are scored
    each, and a column named ``score`` is replaced.
    """
    learned = F.lit(True) if training is None else training
    known = labels.where(learned).where("toxic is not null")
    n, n_toxic = known.agg(F.count(F.lit(1)), F.count_if(F.col("toxic") == 1)).first()
    usable = docs.where(learned & (F.length(text) <= longest)).select(doc_id, text)

    def sample(df: DataFrame, by: list[str], rows: int, n: int) -> DataFrame:
        """``n`` rows of about ``rows``. A few times as many are drawn by hash, so that no task sorts more."""
        drawn = F.xxhash64(*by)
        return df.where(F.pmod(drawn, F.lit(rows // (4 * n) + 1)) == 0).orderBy(drawn, *by).limit(n)

    read = lambda df, rows, n: [word_starts(r[0]) for r in sample(df, [doc_id, text], rows, n).select(text).toLocalIterator()]
    ids = sample(known.where("toxic = 1").select(doc_id).distinct(), [doc_id], n_toxic, toxic_texts)
    toxic = read(usable.join(F.broadcast(ids), doc_id, "left_semi"), 0, toxic_texts)
    share = prior if prior is not None else min(max(n_toxic / n, 0.001), 0.999) if n else 0.5
    weights, constant = fit(toxic, read(usable, docs.count(), unlabelled_texts) if toxic else [], share)
    telling = np.flatnonzero(weights)
    values = weights[telling]

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        dense = np.zeros(1 << BUCKET_BITS, np.float32)
        dense[telling] = values
        for batch in batches:
            yield pd.Series(scores_of(list(batch), dense, constant))

    return docs.withColumn("score", F.pandas_udf(run, "double")(F.col(text)))
