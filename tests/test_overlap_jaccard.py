"""Pairwise similarity of sample BED files by covered positions."""

import pytest

from oracle import assert_same_rows, duck_for
from genoframe.plans import intervals


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same_rows(intervals.sample_overlap_jaccard(spark, d), duck_for(d), intervals.COVERED_POSITION_JACCARD_SQL)


def test_long_fragments_are_not_cut_at_every_other_fragment(spark, tmp_path, monkeypatch):
    line = "chr1\t{}\t{}\tread\t{}\t+"
    rows = [(f"bed/{i % 3}.bed", i, line.format(i * 100 + 1, i * 100 + 40 + i % 3 * 30, 39)) for i in range(600)]
    rows += [("bed/3.bed", 0, line.format(1, 60_000, 59_999)), ("bed/4.bed", 0, line.format(20_000, 50_000, 30_000))]
    rows += [("bed/4.bed", 1, line.format(55_001, 55_050, 49)), ("bed/2.bed", 900, line.format(70_000, 90_000, 20_000))]
    spark.createDataFrame(rows, "bed_path string, line_no long, line string").coalesce(1).write.parquet(str(tmp_path / "sample_bed.parquet"))
    counted = []
    cut = intervals.iv.covered_segments
    monkeypatch.setattr(intervals.iv, "covered_segments", lambda *a: (counted.append(cut(*a).count()), cut(*a))[1])
    found = {(r[0][4], r[1][4]): r[2] for r in intervals.sample_overlap_jaccard(spark, str(tmp_path)).collect()}
    covered = {}
    for path, _, text in rows:
        start, end = map(int, text.split("\t")[1:3])
        covered.setdefault(path[4], set()).update(range(start, end + 1))
    names = sorted(covered)
    pairs = {(a, b): len(covered[a] & covered[b]) for a in names for b in names if a < b}
    assert found == {pair: n for pair, n in pairs.items() if n}
    assert counted[0] < 1000
