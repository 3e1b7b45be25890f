"""Counting windows group by group, in one part and in several."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from genoframe.operators import kmers as km
from genoframe.operators import sequences as sq
from genoframe.operators import windows
from genoframe.operators.sketches import heavy_hitters

# Made-up lines: bases, characters of several bytes, and lines shorter than a window.
LINES = [("a", "ACGTACGTNNACGT"), ("a", "acgtacg"), ("a", "AC"), ("a", ""), ("b", "ACGéé😀ACGéé"), ("b", "AC"), ("b", "AC"), (None, "TTTTTT")]


def expected(k):
    found = Counter()
    for sample, line in LINES:
        text = line.upper()
        found.update((sample, text[i : i + k]) for i in range(max(len(text) - k + 1, 1)) if text)
    return dict(found)


@pytest.mark.parametrize("part_chars", [windows.PART_CHARS, 5])
@pytest.mark.parametrize("k", [3, 40])
def test_windows_are_counted_whole_and_in_parts(spark, monkeypatch, part_chars, k):
    monkeypatch.setattr(windows, "PART_CHARS", part_chars)
    df = spark.createDataFrame(LINES, "sample_id string, line string")
    rows = windows.window_counts(df, k, ["sample_id"]).collect()
    assert {(r["sample_id"], r["kmer"]): r["n"] for r in rows} == expected(k)
    assert len(rows) == len(expected(k))


def test_counting_makes_no_row_for_each_window(spark):
    df = spark.createDataFrame(LINES, "sample_id string, line string")
    assert "Generate" not in km.count_kmers(df, 3)._jdf.queryExecution().optimizedPlan().toString()


def test_weighted_windows_with_and_without_other_letters(spark):
    rows = [("a", "ACGTNACGT", 3), ("a", "acgt", 1), ("b", "NNNNN", 2), ("b", "AC", 5)]
    df = spark.createDataFrame(rows, "sample_id string, line string, depth long")
    for k in (3, 13):
        found = Counter()
        for sample, line, depth in rows:
            for i in range(len(line) - k + 1):
                found[sample, line.upper()[i : i + k]] += depth
        got = windows.weighted_window_counts(df, k, ["sample_id"], "line", "depth").collect()
        assert sorted((r["sample_id"], r["kmer"], r["n"]) for r in got) == sorted((*key, n) for key, n in found.items())


def test_region_windows_are_not_rows(spark):
    regions = spark.createDataFrame([("a", "chr1", 1, 120)], "sample_id string, chrom string, start_pos long, end_pos long")
    genome = spark.createDataFrame([("chr1", i, "acgtn" * 10) for i in range(3)], "chrom string, line_no long, bases string")
    counts = sq.region_kmer_counts(regions, genome, 11, ["sample_id"])
    assert counts.agg({"n": "sum"}).first()[0] == 110
    assert "explode(sequence(1" not in counts._jdf.queryExecution().optimizedPlan().toString()


def test_cut_lines_hold_each_window_once(spark):
    lines = ["", "AC", "ACG", "ACGTTGCAACGTACGTTTGACA"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    pieces = [r["line"] for r in km.cut_lines(df, 3, [], sizes=(8, 4)).collect()]
    assert max(map(len, pieces)) == 6
    cut = lambda texts: Counter(t[i : i + 3] for t in texts for i in range(max(len(t) - 2, 1)))
    assert cut(pieces) == cut(lines)


def test_windows_of_all_lines_together(spark, monkeypatch):
    monkeypatch.setattr(windows, "PART_CHARS", 5)
    df = spark.createDataFrame(LINES, "sample_id string, line string")
    found = Counter()
    for (_, window), n in expected(3).items():
        found[window] += n
    totals = windows.total_window_counts(df, 3)
    assert {r["kmer"]: r["n"] for r in totals.collect()} == found
    assert "Generate" not in totals._jdf.queryExecution().optimizedPlan().toString()


def test_heavy_windows_from_lines(spark):
    df = spark.createDataFrame([("a", "AAAAAAAAAAAAcgt"), ("a", "AC"), ("b", "")], "sample_id string, line string")
    rows = heavy_hitters(df, "sample_id", "line", 100, 0.5, k=3).collect()
    assert [(r["sample_id"], r["line"], r["n_est"], r["total"]) for r in rows] == [("a", "AAA", 10, 14)]


def test_small_groups_are_counted_in_many_tasks(spark):
    # Lines so short that adaptive execution would hand them all to one task.
    lines = spark.createDataFrame([(i, "ACGTACGT") for i in range(40)], "sample int, line string")
    counts = windows.window_counts(lines, 3, ["sample"])
    assert counts.select(F.spark_partition_id()).distinct().count() > 4
