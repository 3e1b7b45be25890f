"""Read-file, genome and sample-sheet jobs against reference SQL and made-up records."""

import pytest
from genoframe.operators import reads as rd
from genoframe.plans import genome, reads


def test_parse_records(spark):
    # Made-up read file lines for the test: a FASTQ record, a repeated header,
    # a quality line starting with '@', a FASTA record and a comment.
    lines = ["@r1", "ACGT", "+", "IIII", "@r2", "@r2", "GG", "+r2", "@#", ";note", " >r3", "TTTA", ""]
    df = spark.createDataFrame([("s", i * 2, x) for i, x in enumerate(lines)], "sample_id string, line_no long, line string")
    got = sorted((r["name"], r["format"], r["sequence"], r["quality"]) for r in rd.parse_records(df).collect())
    assert got == [("r1", "fastq", "ACGT", "IIII"), ("r2", "fastq", "GG", "@#"), ("r3", "fasta", "TTTA", None)]


def test_quality_summary_runs(spark, small_dir):
    rows = reads.fastq_quality_summary(spark, small_dir).collect()
    assert rows and all(r["n_reads"] > 0 for r in rows)
    for r in rows:
        if r["n_bases"]:
            assert 0 <= r["q20_share"] <= 1 and r["mean_quality"] >= 0


def test_motif_sites_across_short_and_blank_lines(spark, tmp_path):
    # A made-up chromosome of which some lines are empty or shorter than the motif.
    text = "ccGAATTCgaattcGAATTGAATTCx" * 3
    cuts = [0, 3, 3, 4, 5, 9, 30, 31, 33, 33, 50, len(text)]
    rows = [("chr1.fa", 0, ">chr1")] + [("chr1.fa", 2 * i + 1, text[a:b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    spark.createDataFrame(rows, "file_name string, line_no long, line string").write.parquet(str(tmp_path / "genome_fasta.parquet"))
    for motif in ("GAATTC", "TT", "AA", "GAATTCG"):
        want = {i + 1 for i in range(len(text)) if text[i : i + len(motif)].upper() == motif}
        assert {r.pos for r in genome.genome_motif_sites(spark, str(tmp_path), motif).collect()} == want


def test_quality_summary_of_hand_worked_records(spark, tmp_path):
    # Made-up records: "!" is quality 0, "5" 20, "?" 30 and "I" 40.
    lines = ["@a", "ACGT", "+", "!5?I", "@b", "AC", "+", "II", ">c", "ACGT"]
    rows = [("s.fa", i, line) for i, line in enumerate(lines)] + [("t.fa", 0, ">d"), ("t.fa", 1, "AC")]
    spark.createDataFrame(rows, "file_name string, line_no long, line string").write.parquet(str(tmp_path / "sample_reads.parquet"))
    got = [tuple(r) for r in reads.fastq_quality_summary(spark, str(tmp_path)).collect()]
    assert got == [("s", 2, 6, 170 / 6, 5 / 6, 4 / 6)]
