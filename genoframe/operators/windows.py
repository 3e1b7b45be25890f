"""Counting the K-character windows of text lines, group by group, with NumPy.

A row for every window costs far more than the window itself. Here Spark deals
the *lines* out by group, and one task counts all windows of a group at once:
each window becomes an integer (its characters read as digits), equal integers
are counted, and only distinct windows become rows. A group larger than
``PART_CHARS`` is counted in parts, and Spark adds up the parts' counts, so no
task ever holds more than that many characters of a group.

Parts of a long DNA sequence share most of their windows, so adding them up
would cost more than counting. Windows of A, C, G and T alone are therefore
counted in a table with a place for each possible one, through which a group of
any length streams (:func:`letter_counts`).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Python workers may not have this package installed: ship this module's
# functions with the tasks instead of importing them there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Characters of a group that one task counts at once.
PART_CHARS = 1 << 23

# Longest windows that have a table of all 4**k of them.
TABLE_K = 12

# Rows of a batch that a task returns.
BATCH_ROWS = 1 << 20


def _symbols(lines: pa.Array) -> tuple[np.ndarray, np.ndarray, str | None]:
    """All characters of the lines as numbers, where each line starts and the last ends, and the text unless it is ASCII."""
    offsets = np.frombuffer(lines.buffers()[1], np.int32)[lines.offset : lines.offset + len(lines) + 1].astype(np.int64)
    data = np.frombuffer(lines.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    if not len(data) or data.max() < 128:
        return data, offsets, None
    # A character starts at every byte that continues none.
    before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    text = data.tobytes().decode()
    return np.frombuffer(text.encode("utf-32-le"), np.uint32), before[offsets], text


def _ranks(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct symbols in order, and the place of each symbol among them."""
    if symbols.dtype != np.uint8:
        return np.unique(symbols, return_inverse=True)
    found = np.bincount(symbols, minlength=256) > 0
    return np.flatnonzero(found).astype(np.uint8), (np.cumsum(found) - 1)[symbols]


def _window_codes(digits: np.ndarray, base: int, k: int) -> np.ndarray:
    """A number for the window at each place; equal windows have equal numbers."""
    n = len(digits) - k + 1
    codes, size = digits[:n].copy(), base
    for j in range(1, k):
        if size * base >= 1 << 62:
            found, codes = np.unique(codes, return_inverse=True)
            codes, size = codes.astype(np.int64), len(found)
        codes *= base
        codes += digits[j : n + j]
        size *= base
    return codes


def _fixed_strings(letters: np.ndarray) -> pa.Array:
    """A string for each row of a matrix of ASCII letters."""
    n, k = letters.shape
    ends = np.arange(n + 1, dtype=np.int32) * np.int32(k)
    return pa.StringArray.from_buffers(n, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(letters)))


def _spelt(codes: np.ndarray, letters: np.ndarray, k: int) -> pa.Array:
    """The windows that numbers in base ``len(letters)`` stand for."""
    text = np.empty((len(codes), k), np.uint8)
    for j in range(k - 1, -1, -1):
        rest = codes // len(letters)
        text[:, j] = letters[codes - rest * len(letters)]
        codes = rest
    return _fixed_strings(text)


def _inside_lines(offsets: np.ndarray, k: int, n: int) -> np.ndarray:
    """Whether the window at each of ``n`` places ends in the line that it starts in."""
    inside = np.ones(n, bool)
    for j in range(1, k):
        crossing = offsets[1:-1] - j
        inside[crossing[(crossing >= 0) & (crossing < n)]] = False
    return inside


def _distinct_windows(lines: pa.Array, k: int, above: int) -> tuple[pa.Array, np.ndarray]:
    """The distinct windows of lines of at least ``k`` characters that occur more than ``above`` times, and how often."""
    symbols, offsets, text = _symbols(lines)
    if not len(symbols):
        return pa.array([], pa.string()), np.zeros(0, np.int64)
    letters, digits = _ranks(symbols)
    codes = _window_codes(digits.astype(np.int64, copy=False), len(letters), k)
    inside = _inside_lines(offsets, k, len(codes))
    if text is None and len(letters) ** k < 1 << 62:
        codes = np.sort(codes[inside])
        first = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
        counts = np.diff(first, append=len(codes))
        return _spelt(codes[first[counts > above]], letters, k), counts[counts > above]
    starts = np.flatnonzero(inside)
    _, first, counts = np.unique(codes[starts], return_index=True, return_counts=True)
    first, counts = starts[first[counts > above]], counts[counts > above]
    if text is not None:
        return pa.array([text[i : i + k] for i in first.tolist()], pa.string()), counts
    return _fixed_strings(np.lib.stride_tricks.sliding_window_view(symbols, k)[first]), counts


def _letter_table(lines: pa.Array, k: int, weights: np.ndarray | None = None) -> np.ndarray:
    """How often each of the ``4**k`` windows of A, C, G and T occurs, a line's windows counting ``weights`` times."""
    offsets = np.frombuffer(lines.buffers()[1], np.int32)[lines.offset : lines.offset + len(lines) + 1].astype(np.int64)
    data = np.frombuffer(lines.buffers()[2], np.uint8)[offsets[0] : offsets[-1]] if offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    n = len(data) - k + 1
    if n < 1:
        return np.zeros(4**k, np.int64)
    digit = np.full(256, 4, np.uint8)
    digit[np.frombuffer(b"ACGT", np.uint8)] = np.arange(4)
    digits = digit[data]
    keep = _inside_lines(offsets - offsets[0], k, n)
    if digits.max() == 4:
        others = np.concatenate([[0], np.cumsum(digits == 4)])
        keep &= others[k:] == others[:-k]
    codes = np.zeros(n, np.int32)
    for j in range(k):
        codes <<= 2
        codes |= digits[j : n + j] & 3
    if weights is None:
        return np.bincount(codes[keep], minlength=4**k)
    return np.bincount(codes[keep], np.repeat(weights, np.diff(offsets))[:n][keep], 4**k).astype(np.int64)


def _letter_counter(k: int, above: int, by: list[str], weighted: bool):
    def count(keys: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(4**k, np.int64)
        for batch in batches:
            total += _letter_table(batch.column("_line"), k, batch.column("_weight").to_numpy() if weighted else None)
        found = np.flatnonzero(total > above)
        for i in range(0, len(found), BATCH_ROWS):
            codes = found[i : i + BATCH_ROWS]
            columns = {name: pa.repeat(key, len(codes)) for name, key in zip(by, keys)}
            windows = _spelt(codes, np.frombuffer(b"ACGT", np.uint8), k)
            yield pa.RecordBatch.from_pydict({**columns, "kmer": windows, "n": pa.array(total[codes], pa.int64())})

    return count


def letter_counts(lines: DataFrame, k: int, by: Sequence[str], above: int = 0) -> DataFrame:
    """``(*by, kmer, n)``: the windows of A, C, G and T alone in the upper-case lines ``_line``.

    The windows of a line count ``_weight`` times if there is such a column.
    A group streams through one task, whose memory depends only on ``k``.
    """
    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in lines.select(*by).schema)
    counter = _letter_counter(k, above, list(by), "_weight" in lines.columns)
    return lines.groupBy(*by).applyInArrow(counter, f"{names}, kmer string, n long")


def window_counter(k: int, keep_short: bool, above: int):
    """Counts the windows of one group's upper-case lines ``_line``."""

    def count(keys: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        lines = group.column("_line")
        lines = pa.concat_arrays(lines.chunks) if lines.num_chunks != 1 else lines.chunk(0)
        length = pc.utf8_length(lines)
        windows, n = _distinct_windows(lines.filter(pc.greater_equal(length, k)), k, above)
        if keep_short:
            short = pc.value_counts(lines.filter(pc.less(length, k)))
            short = short.filter(pc.greater(short.field(1), above))
            windows, n = pa.concat_arrays([windows, short.field(0)]), np.concatenate([n, short.field(1).to_numpy(zero_copy_only=False)])
        by = [name for name in group.column_names if name != "_line"]
        columns = {name: pa.repeat(key, len(n)) for name, key in zip(by, keys)}
        return pa.table({**columns, "kmer": windows, "n": pa.array(n, pa.int64())})

    return count


def window_counts(
    lines: DataFrame, k: int, by: Sequence[str], line: str = "line", keep_short: bool = True, above: int = 0
) -> DataFrame:
    """``(*by, kmer, n)``: how often each window of ``k`` characters occurs in a group's upper-cased lines.

    A non-empty line shorter than ``k`` counts as one window unless
    ``keep_short`` is off. Only counts larger than ``above`` are returned.
    """
    by = list(by)
    text = F.upper(line)
    kept = lines.select(*by, text.alias("_line")).where(F.length("_line") >= (1 if keep_short else k))
    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "_line")
    # One row for each group that is counted in parts.
    parts = kept.groupBy(*by).agg(F.ceil(F.sum(F.length("_line")) / PART_CHARS).alias("_parts")).where("_parts > 1")
    small = kept.join(F.broadcast(parts), by, "left_anti")
    # Windows take many times the room of their lines, so partitions must not be merged by the lines' size.
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    whole = small.repartition(tasks, *by).groupBy(*by).applyInArrow(window_counter(k, keep_short, above), f"{names}, kmer string, n long")
    large = kept.join(F.broadcast(parts), by)
    if k <= TABLE_K:
        whole = whole.unionByName(letter_counts(large.select(*by, "_line"), k, by, above))
        large = large.where(F.col("_line").rlike("[^ACGT]") | (F.length("_line") < k))
    dealt = large.select(*by, (F.monotonically_increasing_id() % F.col("_parts")).alias("_part"), "_line")
    partial = dealt.repartition(tasks, *by, "_part").groupBy(*by, "_part").applyInArrow(window_counter(k, keep_short, 0), f"{names}, _part long, kmer string, n long")
    if k <= TABLE_K:
        partial = partial.where(F.col("kmer").rlike("[^ACGT]") | (F.length("kmer") < k))
    return whole.unionByName(partial.groupBy(*by, "kmer").agg(F.sum("n").alias("n")).where(F.col("n") > above))


def weighted_window_counts(lines: DataFrame, k: int, by: Sequence[str], line: str, weight: str) -> DataFrame:
    """``(*by, kmer, n)``: full windows of the upper-cased lines, those of a line counting ``weight`` times.

    For DNA cut into short lines. Windows with other letters than A, C, G and T
    are counted apart, partition by partition and for each weight.
    """
    by = list(by)
    kept = lines.select(*by, F.upper(line).alias("_line"), F.col(weight).alias("_weight")).where(F.length("_line") >= k)
    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "_line")
    others = (kept.where(F.col("_line").rlike("[^ACGT]")) if k <= TABLE_K else kept).withColumn("_part", F.spark_partition_id())
    counts = others.select(*by, "_weight", "_part", "_line").groupBy(*by, "_weight", "_part").applyInArrow(
        window_counter(k, False, 0), f"{names}, _part int, kmer string, n long"
    )
    counts = counts.where(F.col("kmer").rlike("[^ACGT]")) if k <= TABLE_K else counts
    counts = counts.groupBy(*by, "kmer").agg(F.sum(F.col("n") * F.col("_weight")).cast("long").alias("n"))
    return counts.unionByName(letter_counts(kept, k, by)) if k <= TABLE_K else counts


def total_window_counts(lines: DataFrame, k: int, line: str = "line") -> DataFrame:
    """``(kmer, n)``: the windows of all lines together, counted in as many groups as there are cores."""
    groups = lines.sparkSession.sparkContext.defaultParallelism
    dealt = lines.select((F.monotonically_increasing_id() % groups).alias("_group"), line)
    return window_counts(dealt, k, ["_group"], line).groupBy("kmer").agg(F.sum("n").alias("n"))
