"""Tokens of whole documents, attributed to their sections.

A document is encoded once, so tokens are those that a model would see. The
bytes behind each token give its span, and sections are intervals over the same
bytes. A token that crosses a boundary goes by an explicit rule: ``first`` gives
it to the section in which it begins, ``share`` divides it by bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoding(path: str):
    """A byte-level vocabulary from a file of tokens (base64) and ranks; with it, each token's length in bytes."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), lengths


def lines_of(text: str) -> np.ndarray:
    """``start`` and ``end`` in characters of each line, its line end included. A text has at least one line."""
    ends = np.cumsum([len(x) + 1 for x in text.split("\n")])
    ends[-1] -= 1
    return np.stack((np.concatenate(([0], ends[:-1])), ends), axis=1)


def byte_offsets(text: str, places: np.ndarray) -> np.ndarray:
    """The places of a text, in characters, as places in its UTF-8 bytes."""
    raw = text.encode()
    if len(raw) == len(text):
        return places
    starts = np.flatnonzero((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)
    return np.append(starts, len(raw))[places]


def tokens_between(ends: np.ndarray, bounds: np.ndarray, rule: str) -> np.ndarray:
    """Tokens from ``bounds[:, 0]`` to ``bounds[:, 1]``; ``ends`` are the places where the tokens end."""
    ends = np.concatenate(([0], ends))
    if rule == "first":
        before = np.searchsorted(ends[:-1], bounds).astype(float)
    elif rule == "share":
        before = np.interp(bounds, ends, np.arange(len(ends)))
    else:
        raise ValueError(f"no such rule: {rule}")
    return before[:, 1] - before[:, 0]


def count_section_tokens(
    docs: DataFrame,
    vocabulary: str,
    sections: Callable[[str], np.ndarray] = lines_of,
    rule: str = "first",
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per section of each document: its id, ``section`` from 0, ``start``, ``end`` and ``n_tokens``.

    ``sections`` gives the bounds in characters; they may overlap or leave gaps,
    and each counts what lies in it. Where sections cover a text without
    overlap, their counts add up to the tokens of the document. A null text
    counts as empty: one section without tokens. Repeated rows are counted each.
    The vocabulary file must lie at its path on every executor.
    """

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding, lengths = load_encoding(vocabulary)
        for batch in batches:
            rows = []
            for t in batch:
                t = t or ""
                bounds = np.asarray(sections(t), np.int64).reshape(-1, 2)
                ends = np.cumsum(lengths[np.array(encoding.encode_ordinary(t), np.int64)])
                n = tokens_between(ends, byte_offsets(t, bounds), rule)
                rows.append([{"start": s, "end": e, "n_tokens": k} for (s, e), k in zip(bounds.tolist(), n.tolist())])
            yield pd.Series(rows)

    counted = F.pandas_udf(run, "array<struct<start:long,end:long,n_tokens:double>>")(F.col(text))
    return docs.select(F.col(doc_id), F.posexplode(counted).alias("section", "_s")).select(
        doc_id, "section", "_s.start", "_s.end", "_s.n_tokens"
    )
