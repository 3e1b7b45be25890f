"""Sample-level learning on k-mer profiles: clustering and a case/control classifier.

Profiles are normalised 4-mer frequencies of each sample's kept short read
lines (:mod:`genoframe.operators.profiles`). Both jobs use Spark MLlib, whose
training passes aggregate over the distributed rows.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoframe.functions.text import SHORT_READ_LENGTH
from genoframe.operators import kmers as km
from genoframe.operators.profiles import kmer_profiles
from genoframe.plans.kmers import read_lines_of
from genoframe.sources import fs, tables

CLUSTERS = 3
SEED = 7
CASE, CONTROL = "case", "control"


def sample_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile for each sample, written once: training and prediction both read them, and the reads are counted only here."""
    kept = km.short_fragments(km.keep_sequence_lines(read_lines_of(spark, tables_dir)), SHORT_READ_LENGTH)
    return fs.checkpointed(kmer_profiles(kept))


def cluster_profiles(profiles: DataFrame, clusters: int = CLUSTERS, seed: int = SEED) -> DataFrame:
    """``(sample_id, cluster, distance)``: k-means cluster and distance to its centre."""
    n = profiles.count()
    model = KMeans(k=max(1, min(clusters, n)), seed=seed, featuresCol="features").fit(profiles)
    centres = [c.tolist() for c in model.clusterCenters()]
    spark = profiles.sparkSession
    centre_df = spark.createDataFrame([(i, c) for i, c in enumerate(centres)], "prediction int, centre array<double>")
    scored = model.transform(profiles).join(F.broadcast(centre_df), "prediction")
    distance = F.sqrt(
        F.aggregate(
            F.zip_with(vector_to_array("features"), F.col("centre"), lambda x, y: (x - y) * (x - y)),
            F.lit(0.0),
            lambda acc, v: acc + v,
        )
    )
    return scored.select("sample_id", F.col("prediction").alias("cluster"), distance.alias("distance"))


def sample_kmer_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster samples by normalised 4-mer profiles, to spot batches or contamination."""
    return cluster_profiles(sample_profiles(spark, tables_dir))


def fit_and_predict(profiles: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on labelled samples, predict every sample.

    ``labels`` is ``(sample_id, phenotype)`` with 'case', 'control' or null.
    Returns ``(sample_id, phenotype, predicted, p_case)``.

    A fitted model keeps a training summary that holds the session, which can't
    be sent to tasks once the session has observed a metric. The model is
    therefore saved in the session's checkpoint folder and read back without it.
    """
    data = profiles.join(labels, "sample_id", "left")
    train = data.where(F.col("phenotype").isin(CASE, CONTROL)).withColumn(
        "label", (F.col("phenotype") == CASE).cast("double")
    )
    saved = f"{fs.scratch_dir(profiles.sparkSession, 'classifier')}/model"
    LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100).fit(train).save(saved)
    model = LogisticRegressionModel.load(saved)
    scored = model.transform(data)
    p_case = vector_to_array("probability")[1]
    return scored.select(
        "sample_id",
        "phenotype",
        F.when(F.col("prediction") == 1.0, F.lit(CASE)).otherwise(F.lit(CONTROL)).alias("predicted"),
        p_case.alias("p_case"),
    )


def phenotype_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn case versus control from k-mer profiles and manifest labels; predict every sample.

    A sample's label is the phenotype of its manifest rows (ids as written);
    an id whose rows disagree or carry no phenotype is left unlabelled.
    """
    m = tables.load_table(spark, tables_dir, tables.SAMPLE_MANIFEST)
    labels = m.groupBy(F.col("sample_uuid").alias("sample_id")).agg(
        F.collect_set("phenotype").alias("_p")
    ).select("sample_id", F.when(F.size("_p") == 1, F.col("_p")[0]).alias("phenotype"))
    return fit_and_predict(sample_profiles(spark, tables_dir), labels)
