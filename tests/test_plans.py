"""Physical plans of the lazy jobs: no cross products, no row-at-a-time Python, pruned scans."""

import inspect

import pytest

from genoframe.plans import  ingest, kmers, text

# Jobs whose plans legitimately run Python over Arrow batches (NumPy partial
# products and Misra-Gries summaries).
ARROW_JOBS = {"sample_kmer_jaccard", "sample_overlap_jaccard", "heavy_kmers_approx"}
# Jobs that checkpoint or act while building their plan.
EAGER_JOBS = {"kmer_unitigs"}


def test_top_kmers_limit_before_shuffle(spark, small_dir):
    plan = kmers.top_kmers(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = ingest.chromosome_files(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<file_name:string>" in plan
    assert "PushedFilters: [In(file_name" in plan or "PushedFilters: [IsNotNull(file_name), In(file_name" in plan
