"""Sequence extraction: reference SQL on the tables and hand-worked genome cases."""

import pytest
from pyspark.sql import functions as F
from genoframe.operators import sequences as sq


UNIT = "ACGTTGCAAC"


@pytest.fixture(scope="module")
def genome(spark):
    seq = (UNIT * 12).lower()
    lines = [seq[0:50], seq[50:100], seq[100:120]]
    return spark.createDataFrame([("chr1", i, b) for i, b in enumerate(lines)], "chrom string, line_no long, bases string")


CASES_BY_HAND = [
    (1, 4, "acgt"),
    (49, 52, "acac"),
    (47, 50, "caac"),
    (0, 4, "acgt"),
    (91, 100, "acgttgcaac"),
    (101, 110, "acgttgcaac"),
    (115, 130, "tgcaac"),
    (200, 210, None),
    (10, 5, None),
    (-3, 0, ""),
    (1, 120, (UNIT * 12).lower()),
]


@pytest.mark.parametrize("chunk_lines", [1, 2, 200])
def test_extraction_cases(spark, genome, chunk_lines):
    regions = spark.createDataFrame(
        [("r", i, "chr1", s, e) for i, (s, e, _) in enumerate(CASES_BY_HAND)],
        "bed_path string, line_no long, chrom string, start_pos long, end_pos long",
    )
    got = {r["line_no"]: r["bases"] for r in sq.extract_sequences(regions, genome, chunk_lines=chunk_lines).collect()}
    want = {i: w for i, (_, _, w) in enumerate(CASES_BY_HAND) if w is not None}
    assert got == want


def test_repeated_regions_stay_separate(spark, genome):
    regions = spark.createDataFrame([("r", 0, "chr1", 1, 4), ("r", 1, "chr1", 1, 4)], "bed_path string, line_no long, chrom string, start_pos long, end_pos long")
    assert sq.extract_sequences(regions, genome).count() == 2


def test_bad_wrapping_fails(spark):
    bad = spark.createDataFrame([("chr1", 0, "a" * 50), ("chr1", 1, "a" * 49), ("chr1", 2, "a" * 50)], "chrom string, line_no long, bases string")
    regions = spark.createDataFrame([("r", 0, "chr1", 1, 4)], "bed_path string, line_no long, chrom string, start_pos long, end_pos long")
    with pytest.raises(Exception, match="wrapped"):
        sq.extract_sequences(regions, bad).collect()
    assert F is not None


def test_long_regions_come_from_blocks_and_compose_alike(spark):
    lines = ["ACGTN" * 10, "GGCCA" * 10, "nnact" * 10, "TTTTC" * 10, "ggg"]
    genome = spark.createDataFrame([("chr1", i, b.lower()) for i, b in enumerate(lines)], "chrom string, line_no bigint, bases string")
    text = "".join(lines).lower()
    spans = [(s, e) for s in (-3, 1, 50, 51, 101, 203) for e in (-1, 1, 50, 100, 149, 203, 900)]
    regions = spark.createDataFrame([(i, "chr1", s, e) for i, (s, e) in enumerate(spans)], "id int, chrom string, start_pos bigint, end_pos bigint")
    bases = {i: text[max(s, 1) - 1 : max(e, 0)] for i, (s, e) in enumerate(spans) if s <= e}
    found = sq.extract_sequences(regions, genome, chunk_lines=1)
    assert {r["id"]: r["bases"] for r in found.collect()} == bases
    composed = {r["id"]: (r["length"], r["gc"], r["n_count"]) for r in sq.region_composition(regions, genome).collect()}
    assert composed == {i: (len(b), b.count("g") + b.count("c"), b.count("n")) for i, b in bases.items()}
