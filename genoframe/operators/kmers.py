"""k-mer operators over sequence lines.

Each kept line is upper-cased and yields every length-K window starting at
positions 1..len-K+1, overlapping windows included. A non-empty line shorter
than K yields itself once; an empty line yields nothing; every character
counts, ``N`` included, and reverse complements are not merged. Windows never
cross from one line to the next.

Counting deals the lines out by group and counts all windows of a group at once
(:func:`genoframe.operators.windows.window_counts`), so lines cross the network
and not their windows. :func:`explode_kmers` is for jobs that need every window
as a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genoframe.functions.text import SHORT_READ_LENGTH, is_marker
from genoframe.operators.joins import spread
from genoframe.operators.windows import total_window_counts, window_counts

K = 11

# Window starts per piece of a long line (see explode_kmers).
WINDOW_CHUNK = 1024


def keep_sequence_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Drop marker lines (headers, separators, comments, marked quality lines)."""
    return df.where(~is_marker(F.col(line)))


def short_fragments(df: DataFrame, max_length: int | None = SHORT_READ_LENGTH, line: str = "line") -> DataFrame:
    """Keep lines of at most ``max_length`` characters (all lines when ``None``)."""
    if max_length is None:
        return df
    return df.where(F.length(line) <= max_length)


def cut_lines(df: DataFrame, k: int, by: Sequence[str], line: str = "line", sizes: Sequence[int] = (1 << 20, 1 << 16)) -> DataFrame:
    """Lines cut into pieces that hold each of their windows once, none with more window starts than the last of ``sizes``.

    Cutting walks a line from its start for every piece, so long lines are
    first cut into a few large pieces.
    """
    for size in sizes:
        last = F.call_function("div", F.greatest(F.length(line) - k, F.lit(0)), F.lit(size))
        parts = df.select(*by, line, F.explode(F.sequence(F.lit(0), last)).alias("_j"))
        df = parts.select(*by, F.col(line).substr((F.col("_j") * size + 1).cast("int"), F.lit(size + k - 1)).alias(line))
    return df


def explode_kmers(
    df: DataFrame,
    k: int = K,
    by: Sequence[str] = ("sample_id",),
    line: str = "line",
    keep_short: bool = True,
    chunk: int = WINDOW_CHUNK,
    spread_input: bool = True,
) -> DataFrame:
    """``(*by, kmer)``: one row per window of every non-empty line.

    Spark's ``substring`` walks a string from its start, so windows of a long
    line are not cut from the whole line: the line is first cut into pieces
    holding ``chunk`` window starts each (overlapping by K-1 characters), and
    windows are cut from the pieces. Work per line is then linear in its
    length instead of quadratic. An input with too few partitions for the
    cluster is spread first (:func:`genoframe.operators.joins.spread`).
    """
    if k < 1:
        raise ValueError(f"k must be >= 1, got {k}")
    s = F.upper(F.col(line))
    n = F.length(s)
    kept = df.where(n > 0) if keep_short else df.where(n >= k)
    if spread_input:
        kept = spread(kept.select(*by, F.col(line)))
    n_windows = F.greatest(n - k + 1, F.lit(1))
    pieces = kept.select(
        *by,
        s.alias("_s"),
        n_windows.alias("_w"),
        F.explode(F.sequence(F.lit(0), F.call_function("div", n_windows - 1, F.lit(chunk)))).alias("_j"),
    ).select(
        *by,
        F.col("_s").substr(F.col("_j") * chunk + 1, F.lit(chunk + k - 1)).alias("_p"),
        F.least(F.lit(chunk), F.col("_w") - F.col("_j") * chunk).alias("_m"),
    )
    windows = pieces.select(*by, "_p", F.explode(F.sequence(F.lit(1), F.col("_m"))).alias("_i"))
    return windows.select(*by, F.col("_p").substr(F.col("_i"), F.lit(k)).alias("kmer"))


def kmer_frequencies(kmers: DataFrame, by: Sequence[str] = ("sample_id",)) -> DataFrame:
    """``(*by, kmer, n)``: occurrences of every k-mer per group."""
    return kmers.groupBy(*by, "kmer").agg(F.count(F.lit(1)).alias("n"))


def frequent_kmers(counts: DataFrame, threshold: int) -> DataFrame:
    """Keep counts strictly above ``threshold``."""
    return counts.where(F.col("n") > threshold)


def count_kmers(
    lines: DataFrame,
    k: int = K,
    threshold: int = 0,
    max_length: int | None = None,
    by: Sequence[str] = ("sample_id",),
    line: str = "line",
) -> DataFrame:
    """Per-group k-mer counts above ``threshold`` from raw read lines.

    Marker lines are dropped first; with ``max_length`` only lines that short
    are kept. All groups are counted in one job.
    """
    kept = short_fragments(keep_sequence_lines(lines, line), max_length, line)
    return window_counts(kept, k, by, line, above=threshold)


def kmer_spectrum(counts: DataFrame, by: Sequence[str] = ("sample_id",)) -> DataFrame:
    """``(*by, multiplicity, n_kmers)``: how many distinct k-mers occur m times."""
    return counts.groupBy(*by, F.col("n").alias("multiplicity")).agg(F.count(F.lit(1)).alias("n_kmers"))


def top_kmers(counts: DataFrame, top: int = 20, by: Sequence[str] = ("sample_id",)) -> DataFrame:
    """The ``top`` most frequent k-mers per group, ties broken by k-mer text.

    The rank filter lets Spark keep only the leading rows of each group in
    every partition before the shuffle, so no task sorts a whole group.
    """
    w = Window.partitionBy(*by).orderBy(F.col("n").desc(), F.col("kmer"))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top).select(
        *by, F.col("rank").cast("long").alias("rank"), "kmer", "n"
    )


def cross_sample_counts(counts: DataFrame, sample: str = "sample_id") -> DataFrame:
    """``(kmer, n_total, n_samples)`` over per-sample counts."""
    return counts.groupBy("kmer").agg(
        F.sum("n").cast("long").alias("n_total"), F.count(F.lit(1)).alias("n_samples")
    )


def sample_specific(counts: DataFrame, threshold: int = 2, sample: str = "sample_id") -> DataFrame:
    """k-mers present in exactly one sample, with that sample's count above ``threshold``."""
    per_kmer = counts.groupBy("kmer").agg(
        F.count(F.lit(1)).alias("_samples"), F.first(sample).alias(sample), F.first("n").alias("n")
    )
    return per_kmer.where((F.col("_samples") == 1) & (F.col("n") > threshold)).select(sample, "kmer", "n")
