"""Fixed-length k-mer profiles of samples, as MLlib feature vectors.

A profile counts every window of length ``k`` made only of A, C, G and T and
divides by the sample's total, giving ``4**k`` frequencies in base-4 order
(AAAA, AAAC, ...). Counting is a distributed aggregate; each sample's vector
is then assembled from at most ``4**k`` entries.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoframe.operators import kmers as km

PROFILE_K = 4


def kmer_profiles(lines: DataFrame, k: int = PROFILE_K, sample: str = "sample_id") -> DataFrame:
    """``(sample, n_kmers, features)``: normalised ``4**k``-dimensional k-mer frequency vectors."""
    windows = km.window_counts(lines, k, [sample]).where(F.col("kmer").rlike(f"^[ACGT]{{{k}}}$"))
    code = F.conv(F.translate("kmer", "ACGT", "0123"), 4, 10).cast("int")
    counts = windows.groupBy(sample, code.alias("_idx")).agg(F.sum("n").alias("_n"))
    per_sample = counts.groupBy(sample).agg(
        F.map_from_entries(F.collect_list(F.struct("_idx", "_n"))).alias("_m"), F.sum("_n").alias("n_kmers")
    )
    dense = F.transform(
        F.sequence(F.lit(0), F.lit(4**k - 1)),
        lambda i: F.coalesce(F.element_at(F.col("_m"), i), F.lit(0)).cast("double") / F.col("n_kmers"),
    )
    return per_sample.select(sample, F.col("n_kmers").cast("long").alias("n_kmers"), array_to_vector(dense).alias("features"))
