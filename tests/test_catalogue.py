"""The catalogue of sketches: estimates, and adding samples without earlier reads."""

from genoframe.plans import catalogue
from genoframe.plans.kmers import read_lines_of
from oracle import duck_for


def test_donors_within_two_percent(spark, medium_dir):
    got = {r.donor_id: r.distinct_est for r in catalogue.donor_distinct_kmers(spark, medium_dir).collect()}
    want = dict(duck_for(medium_dir).execute(catalogue.DONOR_KMERS_EXACT_SQL).fetchall())
    assert got.keys() == want.keys()
    assert all(abs(got[d] - n) <= 0.02 * n for d, n in want.items())


def test_a_new_sample_needs_no_earlier_reads(spark, small_dir, tmp_path):
    path = str(tmp_path / "sketches")
    lines = read_lines_of(spark, small_dir)
    ids = sorted(r[0] for r in lines.select("sample_id").distinct().collect())
    catalogue.add_samples(lines.where(lines.sample_id != ids[0]), path)
    before = {r.sample_id: bytes(r.sketch) for r in catalogue.read_catalogue(spark, path).collect()}
    # Only the new sample's reads are at hand.
    catalogue.add_samples(lines.where(lines.sample_id == ids[0]), path)
    after = {r.sample_id: bytes(r.sketch) for r in catalogue.read_catalogue(spark, path).collect()}
    assert before.items() <= after.items() and after.keys() - before.keys() == {ids[0]}
    catalogue.add_samples(lines, path)
    assert catalogue.read_catalogue(spark, path).count() == len(after)
