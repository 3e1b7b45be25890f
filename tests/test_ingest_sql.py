"""Ingestion and text jobs against their reference SQL on the small and odd tables."""

import pytest

from oracle import assert_same_rows, duck_for
from genoframe.plans import ingest, text
from genoframe.sources import bed

CASES = [
    (ingest.read_bed6, ingest.BED6_RECORDS_OF_SAMPLES_SQL),
    (ingest.bed_line_errors, ingest.INVALID_BED6_LINES_SQL),
    (ingest.read_regions, ingest.SAMPLE_REGIONS_SQL),
    (ingest.read_manifest, ingest.MANIFEST_PAIRS_SQL),
    (ingest.chromosome_files, ingest.PRESENT_CHROMOSOMES_SQL),
    (ingest.read_genome, ingest.NUMBERED_GENOME_LINES_SQL),
    (ingest.genome_line_check, ingest.GENOME_WRAPPING_SQL),
    (ingest.read_sample_lines, ingest.SAMPLE_READ_LINES_SQL),
    (ingest.read_lines, ingest.DOCUMENT_LINES_SQL),
    (text.line_match_counts, text.LINES_WITH_A_AND_B_SQL),
    (text.lines_containing, text.LICENSE_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), duck_for(tables_dir), sql)


def test_lines_are_set_aside_with_reasons(spark, small_dir, tmp_path):
    valid = ingest.read_regions(spark, small_dir, str(tmp_path)).count()
    parsed = bed.parse_regions(ingest.sample_bed_lines(spark, small_dir))
    aside = bed.read_parsed(parsed, str(tmp_path / "lines"), valid=False)
    assert aside.where("reason is null").count() == 0
    assert valid + aside.count() == ingest.sample_bed_lines(spark, small_dir).count()
    assert bed.write_parsed(parsed, str(tmp_path / "again")) == {"valid": valid, "set_aside": aside.count()}
