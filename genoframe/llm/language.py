"""The language of a text by cross-parsing against labelled reference texts.

A suffix automaton of each language's reference text gives, from any position
of a text, the longest piece that also occurs in the reference. Read from left
to right, the text falls into such pieces; the fewer pieces it takes, the more
the text is like the reference. The count of pieces times the bits that name a
place in the reference, divided by the text's length, estimates the entropy of
the text given the language; the lowest estimate wins.

Texts are parsed many at a time: texts are cut into strips that advance
together, one character a step, through a transition table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
STRIP, LANES = 512, 8192
# Characters that the automata tell apart; all others count as one.
ALPHABET = 62


class Reference(NamedTuple):
    """``tables[i]`` maps ``state + character`` to twice the next state, plus 1 where a new piece starts."""

    languages: list[str]
    letters: np.ndarray
    tables: list[np.ndarray]
    bits: np.ndarray
    width: int


def codes_of(text: str, letters: np.ndarray) -> np.ndarray:
    """Codes of the lower-cased letters; any run of other characters is one 0."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = letters[np.minimum(points, len(letters) - 1)]
    keep = codes != 0
    keep[1:] |= codes[:-1] != 0
    return codes[keep]


def suffix_automaton(codes: np.ndarray, width: int) -> np.ndarray:
    """Transitions of the automaton of all substrings of ``codes``, -1 where there is none."""
    step, link, length = [{}], [-1], [0]
    last = 0
    for c in codes.tolist():
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in step[p]:
            step[p][c] = new
            p = link[p]
        if p >= 0:
            q = step[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                twin = len(step)
                step.append(dict(step[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and step[p].get(c) == q:
                    step[p][c] = twin
                    p = link[p]
                link[q] = link[new] = twin
        last = new
    table = np.full((len(step), width), -1, np.int64)
    for s, out in enumerate(step):
        table[s, list(out)] = list(out.values())
    return table


def parsing_table(codes: np.ndarray, width: int) -> np.ndarray:
    """The automaton as one lookup per character, with a last column that stands still."""
    step = suffix_automaton(codes, width - 1)
    fresh = np.maximum(step[0], 0)
    table = np.where(step >= 0, 2 * step * width, 2 * fresh * width + 1)
    still = 2 * width * np.arange(len(step))[:, None]
    return np.concatenate((table, still), axis=1).astype(np.int32).ravel()


def learn(labelled: dict[str, list[str]], reference_chars: int) -> Reference:
    """Automata of up to ``reference_chars`` letters and gaps for each language."""
    languages = sorted(labelled)
    seen = Counter(c for texts in labelled.values() for t in texts for c in t.lower() if c.isalpha() and ord(c) < 0xFFFF)
    letters = np.zeros(0x10000, np.uint8)
    letters[[i for i in range(0xFFFF) if chr(i).isalpha()]] = ALPHABET + 1
    letters[-1] = ALPHABET + 1
    for code, (c, _) in enumerate(sorted(seen.items(), key=lambda x: (-x[1], x[0]))[:ALPHABET], 1):
        letters[ord(c)] = code
    width = ALPHABET + 3
    texts = [codes_of(" ".join(labelled[k]), letters)[:reference_chars] for k in languages]
    bits = np.array([np.log2(max(2, len(t))) for t in texts])
    return Reference(languages, letters, [parsing_table(t, width) for t in texts], bits, width)


def count_pieces(codes: list[np.ndarray], ref: Reference) -> np.ndarray:
    """How many pieces each text falls into, by language. Texts are parsed whole, in strips of ``STRIP``."""
    strips = np.array([-(-len(c) // STRIP) for c in codes])
    lanes = np.full(int(strips.sum()) * STRIP, ref.width - 1, np.int32)
    first = np.concatenate(([0], np.cumsum(strips)))
    for c, at in zip(codes, first):
        lanes[at * STRIP : at * STRIP + len(c)] = c
    lanes = lanes.reshape(-1, STRIP)
    pieces = np.zeros((len(lanes), len(ref.tables)), np.int64)
    for at in range(0, len(lanes), LANES):
        steps = np.ascontiguousarray(lanes[at : at + LANES].T)
        for k, table in enumerate(ref.tables):
            state = np.zeros(steps.shape[1], np.int32)
            new = np.ones(steps.shape[1], np.int32)
            for chars in steps:
                state >>= 1
                state += chars
                state = table.take(state)
                new += state & 1
            pieces[at : at + LANES, k] = new
    total = np.concatenate((np.zeros((1, len(ref.tables)), np.int64), np.cumsum(pieces, axis=0)))
    return total[first[1:]] - total[first[:-1]]


def classify(texts: list[str | None], ref: Reference) -> tuple[list[str], np.ndarray]:
    """The language and the score of each text.

    The score is 1 less the entropy estimate of the best language over that of
    the second best: 0 when they tie, near 1 when only one explains the text.
    With one language learned it is 1.
    """
    codes = [codes_of(t or "", ref.letters) for t in texts]
    has_letter = np.array([any(map(str.isalpha, t or "")) for t in texts], bool)
    names, score = [UNDETERMINED] * len(texts), np.zeros(len(texts))
    if not ref.languages or not len(texts):
        return names, score
    entropy = count_pieces(codes, ref) * ref.bits / np.maximum(1, [len(c) for c in codes])[:, None]
    best = entropy.argmin(axis=1)
    ranked = np.sort(entropy, axis=1)
    if len(ref.languages) > 1:
        score = np.where(has_letter, 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1e-9), 0.0)
    else:
        score = has_letter.astype(float)
    return [ref.languages[b] if ok else UNDETERMINED for b, ok in zip(best, has_letter)], score


def labelled_sample(docs: DataFrame, doc_id: str, text: str, lang: str, per_language: int, chars: int) -> dict[str, list[str]]:
    """The first ``chars`` characters of up to ``per_language`` texts of each language, those whose ids hash lowest.

    Of an id that is repeated, one text is taken.
    """
    usable = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    lowest = Window.partitionBy(lang).orderBy(F.xxhash64(doc_id), doc_id)
    chosen = usable.select(doc_id, lang).withColumn("_n", F.row_number().over(lowest)).where(F.col("_n") <= per_language)
    ids = [r[0] for r in chosen.select(doc_id).distinct().collect()]
    found: dict[str, list[str]] = {}
    first = F.min(F.substring(text, 1, chars)).alias("text")
    for r in sorted(usable.where(F.col(doc_id).isin(ids)).groupBy(lang, doc_id).agg(first).collect()):
        found.setdefault(r[0], []).append(r[2])
    return found


def identify_languages(
    docs: DataFrame,
    training: Column,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    per_language: int = 60,
    reference_chars: int = 30000,
) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, learned from the labelled rows where ``training`` holds.

    At most ``per_language`` texts of each language are read for its reference,
    and at most ``reference_chars`` of their characters are used. Predictions
    read nothing but the text. A text without a letter, or null, is ``und``
    with score 0; so is every text when there is nothing to learn from. Equal
    estimates go to the first language by name. Repeated rows are kept, columns
    named like the new ones are replaced, and texts of any length are read whole.
    """
    ref = learn(labelled_sample(docs.where(training), doc_id, text, lang, per_language, reference_chars), reference_chars)
    # As a plain tuple, which workers can read without this package.
    shared = docs.sparkSession.sparkContext.broadcast(tuple(ref))

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        learned = Reference(*shared.value)
        for batch in batches:
            texts, names, scores = batch.tolist(), [], []
            start, size = 0, 0
            for i, t in enumerate(texts, 1):
                size += len(t or "") + STRIP
                if size > LANES * STRIP or i == len(texts):
                    n, s = classify(texts[start:i], learned)
                    names += n
                    scores.append(s)
                    start, size = i, 0
            yield pd.DataFrame({"lang_pred": names, "score": np.concatenate([np.zeros(0), *scores])})

    # Called so, it runs once for each text, even where a filter and a column both use what it returns.
    predicted = F.pandas_udf(predict, "lang_pred string, score double").asNondeterministic()(F.col(text))
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.withColumn("_p", predicted).select(*kept, "_p.lang_pred", "_p.score")
