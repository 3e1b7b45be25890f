"""Coverage under targets against counting every position."""

from genoframe.operators.coverage import low_coverage, panel_coverage
from genoframe.plans import coverage
from oracle import assert_same_rows, duck_for

FRAGMENT = "bed_path string, chrom string, start_pos long, end_pos long"


def test_stretches_and_metrics_match_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        con = duck_for(folder)
        assert assert_same_rows(coverage.low_coverage_stretches(spark, folder), con, coverage.LOW_STRETCHES_SQL)
        assert assert_same_rows(coverage.target_coverage_metrics(spark, folder), con, coverage.PANEL_DEPTHS_SQL)


def test_touching_targets_and_files_without_fragments(spark):
    fragments = spark.createDataFrame([("a", "1", 3, 6), ("a", "1", 5, 8), ("a", "1", 9, 4), ("a", "2", -5, 2)], FRAGMENT)
    targets = spark.createDataFrame([("1", 1, 5), ("1", 6, 10), ("1", 8, 9), ("1", 12, 12), ("2", 0, 3)], "chrom string, start_pos long, end_pos long")
    files = spark.createDataFrame([("a",), ("b",)], "bed_path string")
    got = {tuple(r) for r in low_coverage(fragments, targets, files, 2).collect()}
    assert got == {
        ("a", "1", 1, 4, 0), ("a", "1", 7, 10, 0), ("a", "1", 12, 12, 0), ("a", "2", 1, 3, 0),
        ("b", "1", 1, 10, 0), ("b", "1", 12, 12, 0), ("b", "2", 1, 3, 0),
    }
    panels = targets.selectExpr("'p' AS panel_path", "*")
    got = {tuple(r) for r in panel_coverage(fragments, panels, files, (1, 2)).collect()}
    assert got == {("a", "p", 14, 10 / 14, 8, 2), ("b", "p", 14, 0.0, 0, 0)}
    assert panel_coverage(fragments, panels.limit(0), files).count() == 0
    assert low_coverage(fragments, targets.limit(0), files, 2).count() == 0
