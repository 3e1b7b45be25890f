"""Nearest panel target of each fragment, against the pairwise definition."""

import pytest

from oracle import assert_same_rows, duck_for
from genoframe.operators import intervals as iv
from genoframe.plans import intervals


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same_rows(intervals.closest_target(spark, d), duck_for(d), intervals.CLOSEST_TARGET_SQL)


def test_cases(spark):
    frags = spark.createDataFrame(
        [("f", 0, "chr1", 10, 20), ("f", 1, "chr1", 31, 40), ("f", 2, "chr2", 5, 6), ("f", 3, "chr1", 50, 40)],
        "bed_path string, line_no long, chrom string, start_pos long, end_pos long",
    )
    targets = spark.createDataFrame(
        [("chr1", 1, 9), ("chr1", 21, 25), ("chr1", 21, 30), ("chr1", 40, 45)],
        "chrom string, start_pos long, end_pos long",
    )
    got = {r["line_no"]: (r["distance"], r["n_tied"]) for r in iv.closest(frags, targets, ["bed_path", "line_no"]).collect()}
    assert got == {0: (1, 3), 1: (0, 1)}
