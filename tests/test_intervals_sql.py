"""Interval jobs against their reference SQL, plus hand-worked overlap cases."""

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, broadcasts, duck_for
from genoframe.operators import intervals as iv
from genoframe.plans import intervals

CASES = [
    (intervals.interval_intersect, intervals.FRAGMENTS_OVERLAPPING_TARGETS_SQL),
    (intervals.intersection_lines, intervals.INTERSECTION_LINES_SQL),
    (intervals.overlap_pairs, intervals.FRAGMENT_TARGET_PAIRS_SQL),
    (intervals.bin_intervals, intervals.FRAGMENT_GRID_CELLS_SQL),
    (intervals.sorted_regions, intervals.REGION_RANKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), duck_for(tables_dir), sql)


def _bed(spark, rows):
    return spark.createDataFrame(
        [(f"f{i}", i, c, s, e, "n", e - s, st) for i, (c, s, e, st) in enumerate(rows)],
        "bed_path string, line_no long, chrom string, start_pos long, end_pos long, name string, score long, strand string",
    )


@pytest.mark.parametrize(
    "a,b,hit",
    [
        (("chr1", 10, 20, "+"), ("chr1", 20, 30, "+"), True),
        (("chr1", 10, 20, "+"), ("chr1", 21, 30, "+"), False),
        (("chr1", 10, 20, "+"), ("chr2", 10, 20, "+"), False),
        (("chr1", 10, 20, "+"), ("chr1", 15, 16, "-"), True),
        (("chr1", 95, 305, "+"), ("chr1", 99, 301, "+"), True),
        (("chr1", 20, 10, "+"), ("chr1", 5, 30, "+"), False),
        (("chr1", -50, 3, "+"), ("chr1", 1, 1, "+"), True),
    ],
)
@pytest.mark.parametrize("bin_size", [1, 100, 100_000])
def test_overlap_cases(spark, a, b, hit, bin_size):
    pairs = iv.overlap_pairs(_bed(spark, [a]), _bed(spark, [b]), bin_size=bin_size)
    assert pairs.count() == (1 if hit else 0)
    semi = iv.intersect(_bed(spark, [a, a]), _bed(spark, [b]), bin_size=bin_size)
    assert semi.count() == (1 if hit else 0)


def test_pairs_do_not_depend_on_bin_size(spark, small_dir):
    from genoframe.plans.ingest import fragments, targets

    a, b = fragments(spark, small_dir), targets(spark, small_dir)
    counts = {g: iv.overlap_pairs(a, b, bin_size=g).count() for g in (3, 100, 1000, 10**7)}
    assert len(set(counts.values())) == 1, counts
    with broadcasts(spark, False):
        assert iv.overlap_pairs(a, b).count() == counts[100]


def test_no_python_or_cartesian_in_plan(spark, small_dir):
    plan = intervals.interval_intersect(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "ArrowEvalPython"):
        assert bad not in plan
    assert F is not None
