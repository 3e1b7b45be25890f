"""Ranks of large inputs, stranded distances, deep profiles and case-control k-mers."""

import pytest
from oracle import assert_same_rows, duck_for
from pyspark.sql import functions as F

from genoframe.operators.intervals import overlap_pairs
from genoframe.operators.ordering import global_rank
from genoframe.operators.reads import parse_records
from genoframe.plans import intervals, kmers


def test_ranks_of_three_million_rows_in_random_order(spark):
    n = 3_000_000
    rows = spark.range(n).select(F.xxhash64("id").alias("key"), F.repeat(F.lit("x"), 40).alias("extra"), "id")
    got = global_rank(rows, ["key"]).agg(F.count("*"), F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(got) == (n, n, 1, n)


@pytest.mark.parametrize(
    "job,sql",
    [
        (intervals.closest_target_strand, intervals.CLOSEST_TARGET_STRAND_SQL),
        (kmers.case_control_kmers, kmers.CASE_CONTROL_KMERS_SQL),
    ],
)
def test_matches_sql(spark, small_dir, job, sql):
    assert assert_same_rows(job(spark, small_dir), duck_for(small_dir), sql) > 0


def test_long_fragment_on_a_chromosome_without_targets(spark):
    schema = "chrom string, start_pos long, end_pos long"
    a = spark.createDataFrame([("chr1", 1, 10), ("chr9", 1, 10**15)], schema)
    b = spark.createDataFrame([("chr1", 5, 6)], schema)
    got = sorted((r.chrom, r.b_start_pos) for r in overlap_pairs(a, b, how="left").collect())
    assert got == [("chr1", 5), ("chr9", None)]


def test_wrapped_fasta_records_are_whole(spark):
    # Made-up reads: a record over three lines, one without bases, and a FASTQ record.
    lines = [">one", "ACGT", "AC", "G", ">none", "@q", "ACG", "+", "III", " >two", "TT"]
    rows = spark.createDataFrame([("s", i, x) for i, x in enumerate(lines)], "sample_id string, line_no long, line string")
    got = sorted((r["name"], r["sequence"]) for r in parse_records(rows).collect())
    assert got == [("one", "ACGTACG"), ("q", "ACG"), ("two", "TT")]
