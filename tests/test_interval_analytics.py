"""Interval analytics against reference SQL, and merging and depth on made-up cases."""

import pytest

from oracle import assert_same_rows, duck_for
from genoframe.operators import intervals as iv
from genoframe.plans import intervals

CASES = [
    (intervals.target_fragment_counts, intervals.TARGET_FRAGMENT_COUNTS_SQL),
    (intervals.uncovered_targets, intervals.UNCOVERED_TARGETS_SQL),
    (intervals.on_target_rate, intervals.ON_TARGET_RATE_SQL),
    (intervals.fragment_target_annotation, intervals.FRAGMENT_TARGET_NAMES_SQL),
    (intervals.window_fragment_counts, intervals.WINDOW_FRAGMENT_COUNTS_SQL),
    (intervals.hotspot_bins, intervals.HOTSPOT_BINS_SQL),
    (intervals.convert_to_standard_bed, intervals.STANDARD_BED_LINES_SQL),
    (intervals.fragment_length_histogram, intervals.FRAGMENT_LENGTHS_SQL),
    (intervals.duplicate_fragments, intervals.DUPLICATE_FRAGMENTS_SQL),
    (intervals.chromosome_fragment_counts, intervals.CHROMOSOME_FRAGMENT_COUNTS_SQL),
    (intervals.merge_intervals, intervals.MERGED_FRAGMENTS_SQL),
    (intervals.depth_segments, intervals.DEPTH_RUNS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), duck_for(tables_dir), sql)


def _frags(spark, rows):
    return spark.createDataFrame(
        [("f", i, "chr1", s, e) for i, (s, e) in enumerate(rows)],
        "bed_path string, line_no long, chrom string, start_pos long, end_pos long",
    )


@pytest.mark.parametrize(
    "rows,want",
    [
        ([(1, 10), (11, 20)], [(1, 10, 1), (11, 20, 1)]),
        ([(1, 10), (10, 20)], [(1, 20, 2)]),
        ([(1, 10), (1, 10), (3, 4)], [(1, 10, 3)]),
        ([(5, 1), (2, 3)], [(2, 3, 1)]),
        ([(-5, 0), (0, 2)], [(-5, 2, 2)]),
    ],
)
def test_merge_cases(spark, rows, want):
    got = iv.merge_intervals(_frags(spark, rows), ["bed_path", "chrom"]).collect()
    assert sorted((r["start_pos"], r["end_pos"], r["n_fragments"]) for r in got) == sorted(want)


def test_depth_across_blocks(spark):
    rows = [(1, 100), (50, 150), (151, 200), (70_000, 140_000)]
    got = iv.depth_segments(_frags(spark, rows), ["chrom"]).collect()
    segs = sorted((r["seg_start"], r["seg_end"], r["depth"]) for r in got)
    assert segs == [(1, 49, 1), (50, 100, 2), (101, 200, 1), (70_000, 140_000, 1)]


def test_approx_quantiles_within_rank_bounds(spark, small_dir):
    from genoframe.plans.ingest import fragments

    lengths = {}
    for r in fragments(spark, small_dir).collect():
        if r["start_pos"] <= r["end_pos"]:
            lengths.setdefault(r["bed_path"], []).append(r["end_pos"] - r["start_pos"] + 1)
    got = {r["bed_path"]: r for r in intervals.approx_fragment_length_quantiles(spark, small_dir).collect()}
    assert set(got) == set(lengths)
    for path, values in lengths.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(values) if v == got[path][col]]
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)
