"""A stored catalogue of small summaries, one for each sample, from which any group of samples is estimated.

A summary is a HyperLogLog sketch of a sample's distinct 11-mers. Sketches
merge, and merging one twice changes nothing, so a new sample is added without
reading earlier reads again, and donors, batches or whole cohorts are estimated
from the catalogue alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoframe.functions.text import SHORT_READ_LENGTH
from genoframe.operators import kmers as km
from genoframe.plans.kmers import read_lines_of
from genoframe.plans.sql_common import SHORT_READ_KMERS_SQL
from genoframe.sources import fs, tables

# 2^16 registers: a standard error of about 0.4 %, in 64 KB a sample.
PRECISION = 16
SCHEMA = "sample_id string, sketch binary"


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """``sample_id, sketch``; empty where no catalogue has been written."""
    return spark.read.schema(SCHEMA).parquet(path) if fs.exists(spark, path) else spark.createDataFrame([], SCHEMA)


def add_samples(lines: DataFrame, path: str) -> None:
    """Add the samples of ``lines`` (``sample_id, line``) that the catalogue at ``path`` doesn't have.

    Lines of catalogued samples are filtered out in the scan. Their ids are
    listed on Spark's driver.
    """
    done = [r[0] for r in read_catalogue(lines.sparkSession, path).select("sample_id").distinct().collect()]
    new = km.short_fragments(km.keep_sequence_lines(lines.where(~F.col("sample_id").isin(done))), SHORT_READ_LENGTH)
    # Repeats change no sketch, so each distinct k-mer is sketched once.
    kmers = km.window_counts(new, km.K, ["sample_id"])
    sketches = kmers.groupBy("sample_id").agg(F.hll_sketch_agg("kmer", PRECISION).alias("sketch"))
    sketches.write.mode("append").parquet(path)


def estimated(catalogue: DataFrame, groups: DataFrame, group: str) -> DataFrame:
    """``group, distinct_est`` for groups of samples (``group, sample_id``); samples without a sketch add nothing."""
    merged = groups.distinct().join(catalogue, "sample_id").groupBy(group).agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select(group, F.hll_sketch_estimate("sketch").cast("double").alias("distinct_est"))


def catalogue_of(spark: SparkSession, tables_dir: str, path: str | None) -> DataFrame:
    path = path or f"{fs.scratch_dir(spark, 'catalogue')}/sketches"
    add_samples(read_lines_of(spark, tables_dir), path)
    return read_catalogue(spark, path)


def donor_distinct_kmers(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Estimated number of distinct 11-mers per donor, merged from the catalogue at ``path`` after adding new samples."""
    sheet = tables.load_table(spark, tables_dir, tables.SAMPLE_MANIFEST)
    return estimated(catalogue_of(spark, tables_dir, path), sheet.select("donor_id", F.col("sample_uuid").alias("sample_id")), "donor_id")


def approx_distinct_kmers(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Estimated number of distinct 11-mers per sample, from the catalogue at ``path`` after adding new samples."""
    catalogue = catalogue_of(spark, tables_dir, path)
    samples = catalogue.select(F.col("sample_id").alias("sample"), "sample_id")
    return estimated(catalogue, samples, "sample").withColumnRenamed("sample", "sample_id")


DONOR_KMERS_EXACT_SQL = f"""
SELECT donor_id, count(DISTINCT kmer)::DOUBLE AS distinct_kmers
FROM ({SHORT_READ_KMERS_SQL}) k JOIN (SELECT DISTINCT donor_id, sample_uuid FROM sample_manifest) m ON m.sample_uuid = k.sample_id
GROUP BY donor_id
"""
