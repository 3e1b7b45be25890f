"""Read-file operators: FASTQ and FASTA records from numbered lines.

A FASTQ record is four consecutive lines: a header starting with ``@``, the
bases, a separator starting with ``+``, and a quality line as long as the
bases. A FASTA record is a header starting with ``>`` (after leading blanks)
followed by lines that are not markers, which together are its bases. Lines are first given dense
positions per file (gaps in ``line_no`` closed), then each record is found by
equi-joins on ``(file, position + i)``, so no task holds a whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoframe.functions.text import is_marker
from genoframe.operators.ordering import number_rows, running_extreme

# Offset of Phred quality characters (Sanger / Illumina 1.8+).
PHRED_OFFSET = 33


def parse_records(lines: DataFrame, key: str = "sample_id") -> DataFrame:
    """``(key, line_no, format, name, sequence, quality)``, one row per read."""
    dense = number_rows(lines.select(key, "line_no", "line"), [key], "line_no", out="pos")

    def shifted(i: int, name: str) -> DataFrame:
        return dense.select(key, (F.col("pos") - i).alias("pos"), F.col("line").alias(name))

    heads = dense.where(F.col("line").startswith("@") | F.col("line").rlike(r"^[\x00-\x20]*>"))
    marked = dense.withColumn("_marker", F.when(is_marker(F.col("line")), F.col("pos")))
    owned = running_extreme(marked, [key], "pos", "_marker", "max", out="_head").where("_marker is null and _head is not null")
    # Lines behind a marker of any kind; only those behind a FASTA header are its bases.
    headers = dense.where(F.col("line").rlike(r"^[\x00-\x20]*>")).select(key, F.col("pos").alias("_head"))
    wrapped = owned.join(headers, [key, "_head"], "left_semi").groupBy(key, F.col("_head").alias("pos"))
    bases = wrapped.agg(F.sort_array(F.collect_list(F.struct(F.col("pos").alias("p"), "line"))).alias("_lines")).select(
        key, "pos", F.array_join(F.transform("_lines", lambda x: x["line"]), "").alias("bases")
    )
    rec = (
        heads.join(bases, [key, "pos"], "left")
        .join(shifted(1, "l1"), [key, "pos"], "left")
        .join(shifted(2, "l2"), [key, "pos"], "left")
        .join(shifted(3, "l3"), [key, "pos"], "left")
    )
    fastq = (
        F.col("line").startswith("@")
        & F.col("l2").startswith("+")
        & F.col("l1").isNotNull()
        & (F.length("l3") == F.length("l1"))
    )
    fasta = F.col("line").rlike(r"^[\x00-\x20]*>") & F.col("bases").isNotNull()
    name = F.regexp_replace(F.col("line"), r"^[\x00-\x20]*[@>]", "")
    return rec.where(fastq | fasta).select(
        key,
        "line_no",
        F.when(fastq, F.lit("fastq")).otherwise(F.lit("fasta")).alias("format"),
        name.alias("name"),
        F.when(fastq, F.col("l1")).otherwise(F.col("bases")).alias("sequence"),
        F.when(fastq, F.col("l3")).alias("quality"),
    )


def quality_values(quality) -> F.Column:
    """Phred scores of a quality string, as an array of ints."""
    return F.transform(F.array_remove(F.split(quality, ""), ""), lambda c: F.ascii(c) - PHRED_OFFSET)
