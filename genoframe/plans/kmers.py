"""k-mer jobs over the samples' read files.

A sample is a read file ``<sample_id>.fa``. Marker lines are dropped (see
:func:`genoframe.functions.text.is_marker`); short-read jobs also drop lines
longer than 150 characters. K is 11.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoframe.functions.text import SHORT_READ_LENGTH
from genoframe.operators import kmers as km
from genoframe.operators import similarity as sim
from genoframe.operators.sketches import heavy_hitters
from genoframe.operators.windows import window_counts
from genoframe.plans.sql_common import SHORT_READ_KMER_COUNTS_SQL, SHORT_READ_KMERS_SQL
from genoframe.sources import fs, reads, tables

THRESHOLD = 2


def read_lines_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reads.sample_lines(tables.load_table(spark, tables_dir, tables.SAMPLE_READS))


def short_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sequence lines of at most 150 characters."""
    return km.short_fragments(km.keep_sequence_lines(read_lines_of(spark, tables_dir)), SHORT_READ_LENGTH)


def short_read_counts(spark: SparkSession, tables_dir: str, k: int = km.K) -> DataFrame:
    """``(sample_id, kmer, n)`` with no threshold."""
    return km.count_kmers(read_lines_of(spark, tables_dir), k, max_length=SHORT_READ_LENGTH)


def kmer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-sample 11-mer counts of short read lines, kept when seen more than twice."""
    return frequent_kmers_of(read_lines_of(spark, tables_dir))


def frequent_kmers_of(lines: DataFrame) -> DataFrame:
    """11-mer counts per ``sample_id`` of short lines, kept when seen more than twice."""
    return km.count_kmers(lines, k=km.K, threshold=THRESHOLD, max_length=SHORT_READ_LENGTH)


FREQUENT_SHORT_READ_KMERS_SQL = f"SELECT * FROM ({SHORT_READ_KMER_COUNTS_SQL}) WHERE n > 2"


def kmer_spectrum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample, how many distinct 11-mers occur once, twice, and so on."""
    return km.kmer_spectrum(short_read_counts(spark, tables_dir))


KMER_SPECTRUM_SQL = f"""
SELECT sample_id, n AS multiplicity, count(*)::BIGINT AS n_kmers
FROM ({SHORT_READ_KMER_COUNTS_SQL}) GROUP BY 1, 2
"""


def top_kmers(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """Per sample, the 20 most frequent 11-mers."""
    return km.top_kmers(short_read_counts(spark, tables_dir), top)


TOP_KMERS_SQL = f"""
SELECT sample_id, rank, kmer, n FROM (
  SELECT sample_id, kmer, n,
         (row_number() OVER (PARTITION BY sample_id ORDER BY n DESC, kmer COLLATE "C"))::BIGINT AS rank
  FROM ({SHORT_READ_KMER_COUNTS_SQL})) WHERE rank <= 20
"""


def cross_sample_kmer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort-wide 11-mer totals and sample counts, for k-mers in two or more samples."""
    return km.cross_sample_counts(short_read_counts(spark, tables_dir)).where(F.col("n_samples") >= 2)


CROSS_SAMPLE_KMERS_SQL = f"""
SELECT kmer, sum(n)::BIGINT AS n_total, count(*)::BIGINT AS n_samples
FROM ({SHORT_READ_KMER_COUNTS_SQL}) GROUP BY kmer HAVING count(*) >= 2
"""


def sample_specific_kmers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent 11-mers found in exactly one sample.

    Samples are numbered while k-mers are counted and compared, as an id would
    take more room than its k-mer.
    """
    lines = read_lines_of(spark, tables_dir)
    samples = fs.checkpointed(sim.sample_index(lines, "sample_id"))
    numbered = lines.join(F.broadcast(samples), lines["sample_id"].eqNullSafe(samples["sample_id"])).select("_idx", "line")
    counts = km.count_kmers(numbered, max_length=SHORT_READ_LENGTH, by=["_idx"])
    found = km.sample_specific(counts, THRESHOLD, "_idx")
    return found.join(F.broadcast(samples), "_idx").select("sample_id", "kmer", "n")


SAMPLE_SPECIFIC_KMERS_SQL = f"""
WITH c AS ({SHORT_READ_KMER_COUNTS_SQL})
SELECT sample_id, kmer, n FROM c
WHERE n > 2 AND kmer IN (SELECT kmer FROM c GROUP BY kmer HAVING count(*) = 1)
"""


def donor_kmer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent 11-mers per donor, pooling each of the donor's samples once.

    Lines get their donor before they are counted, so only k-mers frequent in a
    donor become rows.
    """
    m = tables.load_table(spark, tables_dir, tables.SAMPLE_MANIFEST)
    donors = m.select(F.col("donor_id"), F.col("sample_uuid").alias("sample_id")).distinct()
    lines = read_lines_of(spark, tables_dir).join(donors, "sample_id")
    return km.count_kmers(lines, threshold=THRESHOLD, max_length=SHORT_READ_LENGTH, by=["donor_id"])


DONOR_KMERS_SQL = f"""
WITH d AS (SELECT DISTINCT donor_id, sample_uuid AS sample_id FROM sample_manifest)
SELECT donor_id, kmer, sum(n)::BIGINT AS n
FROM ({SHORT_READ_KMER_COUNTS_SQL}) c JOIN d USING (sample_id)
GROUP BY donor_id, kmer HAVING sum(n) > 2
"""


def case_control_kmers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every 11-mer of A, C, G and T, how many case and control samples contain it, and the chi-square of the two.

    Samples without a phenotype, or with both, take no part.
    """
    m = tables.load_table(spark, tables_dir, tables.SAMPLE_MANIFEST).where(F.col("phenotype").isin("case", "control"))
    labels = (
        m.groupBy(F.col("sample_uuid").alias("sample_id"))
        .agg(F.min("phenotype").alias("phenotype"), F.max("phenotype").alias("_other"))
        .where("phenotype = _other")
        .select("sample_id", (F.col("phenotype") == "case").cast("long").alias("is_case"))
    )
    lines = read_lines_of(spark, tables_dir)
    cases, samples = lines.select("sample_id").distinct().join(labels, "sample_id").agg(F.sum("is_case"), F.count(F.lit(1))).first()
    cases = cases or 0
    found = window_counts(km.keep_sequence_lines(lines), km.K, ["sample_id"], keep_short=False).where(~F.col("kmer").rlike("[^ACGT]"))
    counts = found.join(labels, "sample_id").groupBy("kmer").agg(F.sum("is_case").alias("a"), F.count(F.lit(1)).alias("n"))
    a, b, n = F.col("a").cast("double"), F.col("b").cast("double"), F.col("n").cast("double")
    # Both factors change sign when the labels are swapped, and the square doesn't.
    difference = a * (samples - cases - b) - b * (cases - a)
    divisor = F.lit(float(cases * (samples - cases))) * n * (samples - n)
    return counts.withColumn("b", F.col("n") - F.col("a")).select(
        "kmer",
        F.col("a").alias("case_samples"),
        F.col("b").alias("control_samples"),
        F.when(divisor != 0, samples * difference * difference / divisor).alias("chi_square"),
    )


CASE_CONTROL_KMERS_SQL = r"""
WITH l AS (SELECT sample_uuid AS sample_id, min(phenotype) AS p FROM sample_manifest WHERE phenotype IN ('case', 'control')
           GROUP BY 1 HAVING count(DISTINCT phenotype) = 1),
r AS (SELECT regexp_replace(file_name, '\.fa$', '') AS sample_id, upper(line) AS s FROM sample_reads
      WHERE NOT regexp_matches(line, '^[@+;!~]') AND NOT regexp_matches(line, '^[\x00-\x20]*>')),
z AS (SELECT count(*) FILTER (p = 'case')::DOUBLE AS cases, count(*) FILTER (p = 'control')::DOUBLE AS controls
      FROM l WHERE sample_id IN (SELECT regexp_replace(file_name, '\.fa$', '') FROM sample_reads)),
k AS (SELECT DISTINCT sample_id, substr(s, i, 11) AS kmer
      FROM (SELECT sample_id, s, unnest(generate_series(1, length(s) - 10)) AS i FROM r WHERE length(s) >= 11)),
c AS (SELECT kmer, count(*) FILTER (p = 'case') AS a, count(*) FILTER (p = 'control') AS b
      FROM k JOIN l USING (sample_id) WHERE NOT regexp_matches(kmer, '[^ACGT]') GROUP BY 1)
SELECT kmer, c.a::BIGINT AS case_samples, c.b::BIGINT AS control_samples,
       CASE WHEN z.cases * z.controls * (c.a + c.b) * (z.cases + z.controls - c.a - c.b) <> 0
            THEN (z.cases + z.controls) * pow(c.a * (z.controls - c.b) - c.b * (z.cases - c.a), 2)
                 / (z.cases * z.controls * (c.a + c.b) * (z.cases + z.controls - c.a - c.b)) END AS chi_square
FROM c, z
"""


def sample_kmer_jaccard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact Jaccard similarity of every pair of samples sharing an 11-mer."""
    counts = short_read_counts(spark, tables_dir).select("sample_id", "kmer")
    samples = read_lines_of(spark, tables_dir).select("sample_id")
    pairs = sim.pairwise_intersections(counts, "sample_id", ["kmer"], samples=samples)
    sizes = counts.groupBy("sample_id").agg(F.count(F.lit(1)).alias("size"))
    return sim.jaccard_from_sizes(pairs, sizes, "sample_id")


SAMPLE_KMER_JACCARD_SQL = f"""
WITH s AS (SELECT DISTINCT sample_id, kmer FROM ({SHORT_READ_KMERS_SQL})),
z AS (SELECT sample_id, count(*) AS size FROM s GROUP BY 1),
i AS (SELECT a.sample_id AS sample_a, b.sample_id AS sample_b, count(*) AS inter
      FROM s a JOIN s b ON a.kmer = b.kmer AND a.sample_id < b.sample_id GROUP BY 1, 2)
SELECT sample_a, sample_b, inter::BIGINT AS intersection, (za.size + zb.size - inter)::BIGINT AS union_size,
       inter / (za.size + zb.size - inter) AS jaccard
FROM i JOIN z za ON za.sample_id = sample_a JOIN z zb ON zb.sample_id = sample_b
"""

# Misra-Gries counters per sample: estimates are low by under 1/2001 of the total.
HEAVY_CAPACITY = 2000
HEAVY_REPORT_SHARE = 0.0005


def heavy_kmers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample, 11-mers making up at least 0.1% of its occurrences, from bounded summaries.

    Reported when the estimate reaches 0.05% of the sample's total: every
    k-mer of true share 0.1% or more clears that bar, and none of true share
    below 0.05% can.
    """
    lines = short_lines(spark, tables_dir).select("sample_id", F.col("line").alias("kmer"))
    found = heavy_hitters(lines, "sample_id", "kmer", HEAVY_CAPACITY, HEAVY_REPORT_SHARE, km.K)
    return found.select("sample_id", "kmer", "n_est")


# Sketch size of the bottom-k MinHash: standard error under 0.008.
MINHASH_K = 4096
MINHASH_REPORT = 0.15


def minhash_sample_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated Jaccard of samples' 11-mer sets from bottom-k sketches, for related samples."""
    kmers = short_read_counts(spark, tables_dir).select("sample_id", "kmer")
    sketches = sim.bottom_k_sketches(kmers, "sample_id", "kmer", MINHASH_K)
    return sim.bottom_k_similarity(sketches, "sample_id", MINHASH_K, MINHASH_REPORT)


def solid_kmers(spark: SparkSession, tables_dir: str, k: int = km.K, threshold: int = THRESHOLD) -> DataFrame:
    """Cohort k-mers of exactly ``k`` A/C/G/T characters seen more than ``threshold`` times in all."""
    counts = km.total_window_counts(short_lines(spark, tables_dir).where(F.upper("line").rlike(f"[ACGT]{{{k}}}")), k)
    return counts.where((F.col("n") > threshold) & F.col("kmer").rlike(f"^[ACGT]{{{k}}}$")).select("kmer")


def kmer_unitigs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cohort's solid 11-mers compacted into unitigs of the k-mer overlap graph."""
    from genoframe.operators.graphs import unitigs

    return unitigs(solid_kmers(spark, tables_dir), km.K)
