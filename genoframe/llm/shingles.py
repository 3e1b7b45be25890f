"""Hashed word shingles of texts, and keys that similar sets must share.

Runs on plain texts inside Spark's tasks. Words, shingles and sets are 64-bit
hashes.
"""

from __future__ import annotations

from math import exp, isqrt

import numpy as np

U = np.uint64
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
# Results of ``powers``, ``size_levels`` and ``level_parts`` by their arguments. (Functions in an
# lru_cache can't be sent to workers by value.)
REMEMBERED: dict = {}


def remembered(function, *args):
    key = (function.__name__, *args)
    if key not in REMEMBERED:
        REMEMBERED[key] = function(*args)
    return REMEMBERED[key]


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, U)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word, A-Z taken as a-z. Words are parted by spaces and the control characters 9 to 13."""
    raw = np.frombuffer(text.encode(), np.uint8)
    if not len(raw):
        return np.zeros(0, U)
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = (raw != 32) & ((raw < 9) | (raw > 13))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    lower = raw + (((raw >= 65) & (raw <= 90)) * np.uint8(32))
    n = 1 << len(raw).bit_length()
    # Sums of byte * BASE**place; dividing by BASE**start makes a word's hash the same wherever it stands.
    sums = np.zeros(len(raw) + 1, U)
    np.cumsum((lower + U(1)) * remembered(powers, BASE, n)[: len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * remembered(powers, INVERSE, n)[starts] + (ends - starts).astype(U))


def shingle_set(text: str | None, n_words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``n_words`` words; a shorter text is one run."""
    words = word_hashes(text or "")
    if not len(words):
        return words
    run = min(n_words, len(words))
    out = np.zeros(len(words) - run + 1, U)
    for i in range(run):
        out = mix(out * U(BASE) + words[i : i + len(out)])
    out.sort()
    return out[np.concatenate(([True], out[1:] != out[:-1]))]


def set_hash(shingles: np.ndarray) -> int:
    """One signed 64-bit hash of a set."""
    return int(mix(np.add.reduce(mix(shingles), keepdims=True)).view(np.int64)[0])


def size_levels(percent: int, upto: int) -> list[int]:
    """The largest size of each level: sets of a level can be similar only to those of the same or the next one."""
    tops, low = [], 1
    while low <= upto:
        tops.append(max(low, 100 * low // percent))
        low = tops[-1] + 1
    return tops


def level_parts(percent: int, top: int) -> tuple[np.ndarray, int]:
    """Where the parts of a level begin in the range of hashes, and how many of them may be empty.

    Two similar sets, the smaller of this level, differ in at most ``d`` hashes,
    so of ``d + 1 + spare`` parts more than ``spare`` are equal: at least one
    that is not empty, if no more than ``spare`` are.
    """
    d = (100 - percent) * top // percent
    spare = 0
    for _ in range(8 if d else 0):
        empty = (d + 1 + spare) * exp(-top * percent / 100 / (d + 1 + spare))
        spare = 1 + int(empty) + 3 * isqrt(int(empty) + 1)
    n = d + 1 + spare
    return np.array([(i << 64) // n for i in range(n)], U), spare


def part_keys(shingles: np.ndarray, percent: int, cut: int = 0) -> np.ndarray:
    """Keys of a set, at least one of which every set with that similarity shares.

    Each ``cut`` parts the hashes in another way; similar sets share a key in all of them.
    """
    if cut:
        shingles = np.sort(mix(shingles + U(cut)))
    tops = remembered(size_levels, percent, 1 << (len(shingles) + 1).bit_length())
    own = int(np.searchsorted(tops, len(shingles)))
    sums = np.zeros(len(shingles) + 1, U)
    np.cumsum(mix(shingles), out=sums[1:])
    keys = []
    for level in range(max(0, own - 1), own + 1):
        starts, spare = remembered(level_parts, percent, tops[level])
        bounds = np.append(np.searchsorted(shingles, starts), len(shingles))
        key = mix(sums[bounds[1:]] - sums[bounds[:-1]] + mix(np.arange(len(starts), dtype=U) + U(level << 40)))
        filled = bounds[1:] > bounds[:-1]
        keys.append(key[filled] if len(starts) - np.count_nonzero(filled) <= spare else key)
    return np.concatenate(keys)
