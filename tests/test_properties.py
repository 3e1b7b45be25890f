"""Property tests: results equal plain Python definitions, whatever the tuning parameters."""

import collections

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from oracle import broadcasts

from genoframe.operators import intervals as iv
from genoframe.operators import kmers as km
from genoframe.operators import sequences as sq

BLANKS = "".join(chr(c) for c in range(33))


def _is_marker(line):
    return (line != "" and line[0] in "@+;!~") or line.lstrip(BLANKS).startswith(">")


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

intervals = st.lists(
    st.tuples(st.sampled_from(["chr1", "chr2"]), st.integers(-20, 400), st.integers(-20, 400)), min_size=1, max_size=25
)


@SETTINGS
@given(a=intervals, b=intervals, bin_size=st.sampled_from([1, 7, 64, 1000]), shuffled=st.booleans())
def test_overlap_pairs_equal_brute_force(spark, a, b, bin_size, shuffled):
    schema = "bed_path string, line_no long, chrom string, start_pos long, end_pos long"
    da = spark.createDataFrame([("a", i, c, s, e) for i, (c, s, e) in enumerate(a)], schema)
    db = spark.createDataFrame([("b", i, c, s, e) for i, (c, s, e) in enumerate(b)], schema)
    with broadcasts(spark, not shuffled):
        got = sorted((r["line_no"], r["b_line_no"]) for r in iv.overlap_pairs(da, db, bin_size=bin_size).collect())
    want = sorted(
        (i, j)
        for i, (ca, sa, ea) in enumerate(a)
        for j, (cb, sb, eb) in enumerate(b)
        if ca == cb and max(sa, sb) <= min(ea, eb)
    )
    assert got == want


@SETTINGS
@given(
    seq=st.text(alphabet="ACGTNacgtn", min_size=1, max_size=700),
    regions=st.lists(st.tuples(st.integers(-10, 800), st.integers(-10, 800)), min_size=1, max_size=15),
    chunk_lines=st.sampled_from([1, 3, 200]),
)
def test_extraction_equals_slicing(spark, seq, regions, chunk_lines):
    lines = [seq[i : i + 50] for i in range(0, len(seq), 50)]
    genome = spark.createDataFrame([("chr1", i, x.lower()) for i, x in enumerate(lines)], "chrom string, line_no long, bases string")
    df = spark.createDataFrame(
        [("r", i, "chr1", s, e) for i, (s, e) in enumerate(regions)],
        "bed_path string, line_no long, chrom string, start_pos long, end_pos long",
    )
    got = {r["line_no"]: r["bases"] for r in sq.extract_sequences(df, genome, chunk_lines=chunk_lines).collect()}
    want = {}
    for i, (s, e) in enumerate(regions):
        lo = max(s, 1)
        if s <= e and lo <= len(seq):
            want[i] = seq.lower()[lo - 1 : min(e, len(seq))]
    assert got == want


@SETTINGS
@given(
    lines=st.lists(st.text(alphabet="ACGTN@+>; ", max_size=40), min_size=1, max_size=20),
    k=st.integers(1, 6),
    chunk=st.sampled_from([1, 4, 1024]),
)
def test_kmer_counts_equal_counter(spark, lines, k, chunk):
    df = spark.createDataFrame([("s", x) for x in lines], "sample_id string, line string")
    kept = km.keep_sequence_lines(df)
    got = {r["kmer"]: r["n"] for r in km.kmer_frequencies(km.explode_kmers(kept, k, chunk=chunk)).collect()}
    want = collections.Counter()
    for x in lines:
        if _is_marker(x):
            continue
        u = x.upper()
        if not u:
            continue
        if len(u) < k:
            want[u] += 1
        else:
            want.update(u[i : i + k] for i in range(len(u) - k + 1))
    assert got == dict(want)
