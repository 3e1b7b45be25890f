"""Overlaps, merging and nearest targets with very long intervals and very large coordinates."""

from genoframe.operators import intervals as iv

COLUMNS = "id long, chrom string, start_pos long, end_pos long"
HUGE = 5 * 10**18


def test_long_targets_take_few_rows_and_meet_every_fragment(spark):
    fragments = [(0, "chr1", 5, 90), (1, "chr1", 10**6, 10**6 + 40_000), (2, "chr1", 1, HUGE), (3, "chr2", 1, HUGE), (4, "chr1", 9, 3)]
    targets = [(0, "chr1", 1, 248_956_422), (1, "chr1", 50, 60), (2, "chr1", -HUGE, HUGE), (3, "chr1", 10**6 + 39_999, 2 * 10**6)]
    a, b = spark.createDataFrame(fragments, COLUMNS), spark.createDataFrame(targets, COLUMNS)
    want = sorted(
        (i, j) for i, c, s, e in fragments for j, d, t, f in targets if c == d and s <= e and max(s, t) <= min(e, f)
    )
    assert sorted((r["id"], r["b_id"]) for r in iv.overlap_pairs(a, b).collect()) == want
    assert {r["id"] for r in iv.overlapping(a, b).collect()} == {i for i, _ in want}
    left = {(r["id"], r["b_id"]) for r in iv.overlap_pairs(a, b, how="left").collect()}
    assert {p for p in left if p[1] is not None} == set(want) and {i for i, _ in left} == {0, 1, 2, 3, 4}
    assert iv._celled(a, b, iv.JOIN_BIN_SIZE, "inner")[1].count() <= 4 * 2 * (iv.TOP_LEVEL + 1)


def test_large_coordinates_merge_and_have_neighbours(spark):
    a = spark.createDataFrame([(0, "c", HUGE, HUGE + 5), (1, "c", HUGE + 5, HUGE + 9), (2, "c", HUGE + 10, HUGE + 11)], COLUMNS)
    merged = sorted(tuple(r) for r in iv.merge_intervals(a, ["chrom"]).collect())
    assert merged == [("c", HUGE, HUGE + 9, 2), ("c", HUGE + 10, HUGE + 11, 1)]
    b = spark.createDataFrame([(0, "c", HUGE - 9, HUGE - 4), (1, "c", HUGE + 15, HUGE + 20)], COLUMNS)
    assert sorted(tuple(r) for r in iv.closest(a, b, ["id"]).collect()) == [(0, 4, 1), (1, 6, 1), (2, 4, 1)]
