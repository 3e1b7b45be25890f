"""Subword encoding and decoding with a merge-type SentencePiece vocabulary.

A text is split into units where no piece of the vocabulary reaches across: in
front of spaces, between words and marks, around digits. In each unit the
adjacent pairs of symbols wait in an agenda ordered by score; the best pair
that still stands is merged, and its new neighbours join the agenda, until no
pair is a piece. The new units of each Arrow batch are compared with the
sentencepiece library's own encoding of them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# Units whose encoding a task remembers; it starts afresh beyond that.
REMEMBERED = 1 << 18
PART = 200
# Up to this length a search through the agenda is faster than a heap.
SHORT, NO_PIECE = 64, 1 << 40


class Vocabulary(NamedTuple):
    """``ranks`` orders pieces by falling score, so that the lowest merges first; ``bytes`` has the piece of each byte."""

    ids: dict[str, int]
    ranks: dict[str, int]
    bytes: list[int]
    unit: str


def load_vocabulary(path: str) -> Vocabulary:
    """The pieces of a model file of the merge type that neither normalises text nor drops white space."""
    lib = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = [i for i in range(lib.get_piece_size()) if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i) or lib.is_byte(i))]
    ids = {lib.id_to_piece(i): i for i in plain}
    ranks = {lib.id_to_piece(i): r for r, i in enumerate(sorted(plain, key=lambda i: -lib.get_score(i)))}
    return Vocabulary(ids, ranks, [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)], unit_pattern(ids))


class PieceEncoder:
    """Encodes like the sentencepiece library does with the model file at ``path``."""

    def __init__(self, path: str, vocabulary: Vocabulary):
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        self.ids, self.ranks, self.bytes, unit = vocabulary
        self.unit = re.compile(unit)
        # The ids of each unit, as decimal numbers joined by commas.
        self.known: dict[str, str] = {}
        self.unchecked: list[str] = []

    def merge(self, unit: str) -> list[int]:
        """The ids of one unit."""
        symbols = self.merge_short(unit) if len(unit) <= SHORT else self.merge_long(unit)
        ids, out = self.ids, []
        for s in symbols:
            if s in ids:
                out.append(ids[s])
            elif s:
                out += [self.bytes[b] for b in s.encode()]
        return out

    def merge_short(self, unit: str) -> list[str]:
        """The agenda of a short unit is a list of its pairs' ranks in text order, searched for the lowest."""
        ranks, symbols = self.ranks, list(unit)
        agenda = [ranks.get(a + b, NO_PIECE) for a, b in zip(unit, unit[1:])]
        while agenda and (best := min(agenda)) != NO_PIECE:
            i = agenda.index(best)
            merged = symbols[i] + symbols.pop(i + 1)
            symbols[i] = merged
            del agenda[i]
            if i:
                agenda[i - 1] = ranks.get(symbols[i - 1] + merged, NO_PIECE)
            if i < len(agenda):
                agenda[i] = ranks.get(merged + symbols[i + 1], NO_PIECE)
        return symbols

    def merge_long(self, unit: str) -> list[str]:
        """As ``merge_short``, with a heap of ``rank * n + position``; merged symbols leave empty ones behind."""
        ranks, symbols = self.ranks, list(unit)
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        # The rank of each symbol's pair with the next one, by which the agenda's old entries are told apart.
        pair = [ranks.get(a + b, -1) for a, b in zip(unit, unit[1:])]
        pair.append(-1)
        agenda = [r * n + i for i, r in enumerate(pair) if r >= 0]
        heapify(agenda)
        while agenda:
            rank, i = divmod(heappop(agenda), n)
            if pair[i] != rank:
                continue
            j = after[i]
            merged = symbols[i] = symbols[i] + symbols[j]
            symbols[j], pair[j] = "", -1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                pair[i] = r = ranks.get(merged + symbols[k], -1)
                if r >= 0:
                    heappush(agenda, r * n + i)
            else:
                pair[i] = -1
            h = before[i]
            if h >= 0:
                pair[h] = r = ranks.get(symbols[h] + merged, -1)
                if r >= 0:
                    heappush(agenda, r * n + h)
        return symbols

    def check(self) -> None:
        """Compare the units that are new since the last check with the library, one a line."""
        lines = [u.replace(SPACE, " ") for u in self.unchecked]
        line_end = str(self.bytes[10])
        own = ",".join([str(self.ids[SPACE]), line_end, *(f"{self.known[u]},{line_end}" for u in self.unchecked)])
        if lines and self.library.encode("\n" + "\n".join(lines) + "\n", num_threads=1) != numbers(own):
            raise ValueError("the sentencepiece library encodes these texts differently")
        self.unchecked = []

    def encode_batch(self, texts: list[str]) -> list[str]:
        """The ids of each text, as decimal numbers joined by commas."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known, out = self.known, []
        for text in texts:
            units = self.unit.findall(SPACE + text.replace(" ", SPACE)) if text else []
            for u in units:
                if u not in known:
                    known[u] = ",".join(map(str, self.merge(u)))
                    self.unchecked.append(u)
            out.append(",".join([known[u] for u in units]))
        self.check()
        return out


def numbers(written: str) -> list[int]:
    return list(map(int, written.split(","))) if written else []


def unit_pattern(pieces) -> str:
    """A pattern for the stretches of text that pieces never cross.

    Characters that follow each other in some piece belong together. Full stops
    and all marks tied to them form one group, characters tied to no other are
    alone, and the rest (the letters) stay together. A group may have spaces in
    front.
    """
    tied: dict[str, set[str]] = {}
    for p in pieces:
        for a, b in zip(p, p[1:]):
            tied.setdefault(a, set()).add(b)
            tied.setdefault(b, set()).add(a)
    if "\n" in tied or any(SPACE in p.lstrip(SPACE) for p in pieces):
        raise ValueError("this vocabulary has pieces that reach across lines or words")
    marks, queue = {"."}, ["."]
    while queue:
        new = tied.get(queue.pop(), set()) - marks - {SPACE}
        marks |= new
        queue += new
    alone = {chr(i) for i in range(128)} - tied.keys()
    if "a" in marks:
        marks = set()
    group = lambda chars: "".join(map(re.escape, sorted(chars)))
    marked = f"{SPACE}*[{group(marks)}]+|" if marks else ""
    return f"{marked}{SPACE}*[^{group(marks | alone)}{SPACE}]+|[{group(alone)}]|{SPACE}+"


def parts_of(batches: Iterator[pd.Series]) -> Iterator[list[str]]:
    """The texts of all batches, ``PART`` at a time, so that few are held as numbers at once."""
    for batch in batches:
        for start in range(0, len(batch), PART):
            yield [t or "" for t in batch.iloc[start : start + PART]]


def encode_documents(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids``, the pieces of each whole text, and ``decoded``, the text they stand for.

    A null or empty text has no ids and decodes to an empty text. Begin and end
    marks are not added, and columns named like the new ones are replaced. The model file must lie at ``model_path`` on the
    driver and on every executor.
    """

    vocabulary = load_vocabulary(model_path)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = PieceEncoder(model_path, vocabulary)
        for texts in parts_of(batches):
            ids = [numbers(w) for w in encoder.encode_batch(texts)]
            decoded = [encoder.library.decode(i) if i else "" for i in ids]
            yield pd.DataFrame({"ids": [np.array(i, np.int32) for i in ids], "decoded": decoded})

    made = F.pandas_udf(run, "ids array<int>, decoded string")(F.col(text))
    return docs.withColumn("_m", made).select(*[c for c in docs.columns if c not in ("ids", "decoded")], "_m.ids", "_m.decoded")


def digest_encodings(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` and the SHA-256 digests of the ids and of the decoded text.

    As ``encode_documents``, without moving the ids out of the Python workers.
    """

    vocabulary = load_vocabulary(model_path)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = PieceEncoder(model_path, vocabulary)
        for texts in parts_of(batches):
            rows = []
            for written in encoder.encode_batch(texts):
                ids = numbers(written)
                decoded = encoder.library.decode(ids) if ids else ""
                rows.append((len(ids), hashlib.sha256(written.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    made = F.pandas_udf(run, "n_tokens long, ids_sha256 string, decoded_sha256 string")(F.col(text))
    kept = [c for c in docs.columns if c not in ("n_tokens", "ids_sha256", "decoded_sha256")]
    return docs.withColumn("_m", made).select(*kept, "_m.n_tokens", "_m.ids_sha256", "_m.decoded_sha256")
