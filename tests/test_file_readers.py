"""Readers of text files: exact line numbers across splits, genome folders, manifests, read files."""

import os
import tempfile

import pytest

from genoframe.sources import genome, reads


def _folder():
    return tempfile.mkdtemp(prefix="genoframe-files-")


def test_genome_folder(spark):
    d = _folder()
    # Made-up genome files for the test; chrUn is outside the default list.
    with open(os.path.join(d, "chr2.fa"), "w") as f:
        f.write(">chr2 made up\n" + "ACGTA" * 10 + "\n" + "ccg\n")
    with open(os.path.join(d, "chrUn.fa"), "w") as f:
        f.write(">chrUn\nAAAA\n")
    lines = genome.read_genome_files(spark, d)
    got = sorted((r["chrom"], r["line_no"], r["bases"]) for r in genome.read_genome(lines).collect())
    assert got == [("chr2", 0, "acgta" * 10), ("chr2", 1, "ccg")]


def test_sample_read_files(spark):
    d = _folder()
    for s in ("s1", "s2"):
        with open(os.path.join(d, f"{s}.fa"), "w") as f:
            f.write(f">{s}\nACGT\n")
    got = sorted((r["sample_id"], r["line_no"], r["line"]) for r in reads.read_sample_files(spark, d, ["s1", "s2"]).collect())
    assert got == [("s1", 0, ">s1"), ("s1", 1, "ACGT"), ("s2", 0, ">s2"), ("s2", 1, "ACGT")]
    with pytest.raises(FileNotFoundError):
        reads.read_sample_files(spark, d, ["s1", "missing"])
