"""Clustering and classification on k-mer profiles."""

import random

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Observation
from pyspark.sql import functions as F

from genoframe.operators.profiles import kmer_profiles
from genoframe.plans import learning


def test_profiles_are_normalised(spark):
    lines = spark.createDataFrame([("s", "ACGTACGTN"), ("s", "AAAAA")], "sample_id string, line string")
    row = kmer_profiles(lines).collect()[0]
    assert row["n_kmers"] == 5 + 2
    assert abs(sum(row["features"].toArray()) - 1.0) < 1e-9
    assert row["features"][0] == 2 / 7


def test_kmeans_on_tables(spark, small_dir):
    rows = learning.sample_kmer_kmeans(spark, small_dir).collect()
    assert rows and len({r["sample_id"] for r in rows}) == len(rows)
    assert all(0 <= r["cluster"] < learning.CLUSTERS and r["distance"] >= 0 for r in rows)


def _made_up_profiles(spark, n, seed):
    # Made-up profiles for the test: cases lean to feature 0, controls to feature 1.
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        case = i % 2 == 0
        v = [rng.random() * 0.1 for _ in range(8)]
        v[0 if case else 1] += 1.0
        rows.append((f"s{seed}_{i}", "case" if case else "control", v))
    df = spark.createDataFrame(rows, "sample_id string, phenotype string, v array<double>")
    return df.select("sample_id", "phenotype", array_to_vector("v").alias("features"))


def test_classifier_held_out_accuracy(spark):
    train = _made_up_profiles(spark, 40, 1)
    test = _made_up_profiles(spark, 20, 2)
    labels = train.select("sample_id", "phenotype").unionByName(
        test.select("sample_id", F.lit(None).cast("string").alias("phenotype"))
    )
    profiles = train.select("sample_id", "features").unionByName(test.select("sample_id", "features"))
    pred = learning.fit_and_predict(profiles, labels)
    truth = {r["sample_id"]: r["phenotype"] for r in test.collect()}
    got = {r["sample_id"]: r["predicted"] for r in pred.collect() if r["sample_id"] in truth}
    accuracy = sum(got[s] == truth[s] for s in truth) / len(truth)
    assert accuracy >= 0.9


def test_classifier_after_an_observed_metric(spark):
    rows = Observation("rows")
    spark.range(3).observe(rows, F.count(F.lit(1)).alias("n")).count()
    profiles = _made_up_profiles(spark, 10, 3)
    assert len(learning.fit_and_predict(profiles.select("sample_id", "features"), profiles.select("sample_id", "phenotype")).collect()) == 10


def test_classifier_on_tables(spark, small_dir):
    rows = learning.phenotype_classifier(spark, small_dir).collect()
    assert rows and all(0.0 <= r["p_case"] <= 1.0 for r in rows)
    assert {r["predicted"] for r in rows} <= {"case", "control"}
