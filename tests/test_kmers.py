"""k-mer jobs: reference SQL, hand-worked cases and the approximate jobs' bounds."""

import collections

import pytest

from oracle import assert_same_rows, duck_for
from genoframe.operators import kmers as km
from genoframe.plans import catalogue, kmers

CASES = [
    (kmers.kmer_counts, kmers.FREQUENT_SHORT_READ_KMERS_SQL),
    (kmers.kmer_spectrum, kmers.KMER_SPECTRUM_SQL),
    (kmers.top_kmers, kmers.TOP_KMERS_SQL),
    (kmers.cross_sample_kmer_counts, kmers.CROSS_SAMPLE_KMERS_SQL),
    (kmers.sample_specific_kmers, kmers.SAMPLE_SPECIFIC_KMERS_SQL),
    (kmers.donor_kmer_counts, kmers.DONOR_KMERS_SQL),
    (kmers.sample_kmer_jaccard, kmers.SAMPLE_KMER_JACCARD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), duck_for(tables_dir), sql)


def _counts(spark, lines, k=3, threshold=0, max_length=None):
    df = spark.createDataFrame([("s", x) for x in lines], "sample_id string, line string")
    return {r["kmer"]: r["n"] for r in km.count_kmers(df, k, threshold, max_length).collect()}


@pytest.mark.parametrize(
    "lines,threshold,max_length,want",
    [
        (["acGTA"], 0, None, {"ACG": 1, "CGT": 1, "GTA": 1}),
        (["AAAA"], 1, None, {"AAA": 2}),
        (["AAAA"], 2, None, {}),
        (["AC", "GT"], 0, None, {"AC": 1, "GT": 1}),
        ([""], 0, None, {}),
        ([">h", "@r", "+", ";c", "!q", "~q", "\t>h"], 0, None, {}),
        ([" @A"], 0, None, {" @A": 1}),
        (["A" * 150, "C" * 151], 0, 150, {"AAA": 148}),
    ],
)
def test_kmer_rules(spark, lines, threshold, max_length, want):
    assert _counts(spark, lines, 3, threshold, max_length) == want


def test_long_lines_match_python(spark):
    import random

    rng = random.Random(7)
    lines = ["".join(rng.choice("ACGTN") for _ in range(n)) for n in (1, 5, 11, 12, 1023, 1034, 1035, 5000)]
    want = collections.Counter()
    for s in lines:
        if len(s) < 11:
            want[s] += 1
        else:
            want.update(s[i : i + 11] for i in range(len(s) - 10))
    assert _counts(spark, lines, 11) == dict(want)


def _exact_sets(spark, tables_dir):
    rows = kmers.short_read_counts(spark, tables_dir).collect()
    sets = collections.defaultdict(collections.Counter)
    for r in rows:
        sets[r["sample_id"]][r["kmer"]] = r["n"]
    return sets


def test_approx_distinct_within_two_percent(spark, small_dir):
    sets = _exact_sets(spark, small_dir)
    est = {r["sample_id"]: r["distinct_est"] for r in catalogue.approx_distinct_kmers(spark, small_dir).collect()}
    assert set(est) == set(sets)
    for s, counts in sets.items():
        assert abs(est[s] - len(counts)) <= 0.02 * len(counts)


def test_heavy_kmers_bounds(spark, small_dir):
    sets = _exact_sets(spark, small_dir)
    got = {(r["sample_id"], r["kmer"]): r["n_est"] for r in kmers.heavy_kmers_approx(spark, small_dir).collect()}
    for s, counts in sets.items():
        total = sum(counts.values())
        for x, c in counts.items():
            if c >= 0.001 * total:
                assert (s, x) in got
            if (s, x) in got:
                assert c >= 0.0005 * total
                assert abs(got[(s, x)] - c) <= 0.0005 * total


def test_minhash_bounds(spark, small_dir):
    sets = _exact_sets(spark, small_dir)
    got = {(r["sample_a"], r["sample_b"]): r["jaccard_est"] for r in kmers.minhash_sample_similarity(spark, small_dir).collect()}
    names = sorted(sets)
    for i, a in enumerate(names):
        for b in names[i + 1 :]:
            inter = len(set(sets[a]) & set(sets[b]))
            j = inter / len(set(sets[a]) | set(sets[b]))
            if j >= 0.2:
                assert (a, b) in got
            if (a, b) in got:
                assert j >= 0.1
                assert abs(got[(a, b)] - j) <= 0.05


def test_specific_kmers_are_aggregated_without_sample_ids(spark, small_dir):
    plan = kmers.sample_specific_kmers(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan
