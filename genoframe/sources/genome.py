"""Genome readers: one FASTA file per chromosome, stored as lines.

The chromosome is taken from the file name (``chr7.fa`` is ``chr7``), never
from the header. Lines containing ``>`` are dropped, the rest are numbered
from 0 in file order and lower-cased. Only the default chromosome names are
loaded unless a caller passes its own list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoframe.functions.text import strip_suffix
from genoframe.operators.ordering import number_rows

# The default chromosome names: chr1 to chr22, then chrX and chrY.
DEFAULT_CHROMOSOMES: tuple[str, ...] = tuple(f"chr{i}" for i in range(1, 23)) + ("chrX", "chrY")

FASTA_SUFFIX = ".fa"
LINE_WIDTH = 50


def _genome_file_names(chroms: Sequence[str]) -> list[str]:
    return [c + FASTA_SUFFIX for c in chroms]


def chromosome_files(genome_lines: DataFrame, chroms: Sequence[str] = DEFAULT_CHROMOSOMES) -> DataFrame:
    """Which of ``chroms`` have a genome file: ``(chrom, file_name)``."""
    return (
        genome_lines.where(F.col("file_name").isin(_genome_file_names(chroms)))
        .select("file_name")
        .distinct()
        .select(strip_suffix(F.col("file_name"), FASTA_SUFFIX).alias("chrom"), "file_name")
    )


def kept_genome_lines(genome_lines: DataFrame, chroms: Sequence[str] = DEFAULT_CHROMOSOMES) -> DataFrame:
    """Sequence lines of the listed chromosome files, as written: ``(chrom, raw_line_no, line)``."""
    return genome_lines.where(
        F.col("file_name").isin(_genome_file_names(chroms)) & ~F.col("line").contains(">")
    ).select(
        strip_suffix(F.col("file_name"), FASTA_SUFFIX).alias("chrom"),
        F.col("line_no").alias("raw_line_no"),
        "line",
    )


def read_genome(genome_lines: DataFrame, chroms: Sequence[str] = DEFAULT_CHROMOSOMES) -> DataFrame:
    """Numbered lower-case genome lines ``(chrom, line_no, bases)``.

    ``line_no`` is the 0-based rank of a line among its file's kept lines.
    """
    kept = kept_genome_lines(genome_lines, chroms)
    return number_rows(kept, ["chrom"], "raw_line_no", out="line_no").select(
        "chrom", "line_no", F.lower("line").alias("bases")
    )


def genome_line_check(genome: DataFrame, line_width: int = LINE_WIDTH) -> DataFrame:
    """Per chromosome: line count, length, last line width and whether wrapping is uniform.

    ``valid`` holds when every line but the last has ``line_width`` characters
    and the last has 1 to ``line_width``. Sequence extraction relies on it.
    """
    width = F.length("bases")
    return genome.groupBy("chrom").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(width).cast("long").alias("length"),
        F.max_by(width, F.col("line_no")).cast("long").alias("last_width"),
        F.count_if(width != line_width).alias("_n_short"),
    ).select(
        "chrom",
        "n_lines",
        "length",
        "last_width",
        (
            (F.col("last_width") >= 1)
            & (F.col("last_width") <= line_width)
            & ((F.col("_n_short") == 0) | ((F.col("_n_short") == 1) & (F.col("last_width") != line_width)))
        ).alias("valid"),
    )


def read_genome_files(
    spark: SparkSession, genome_dir: str, chroms: Sequence[str] = DEFAULT_CHROMOSOMES
) -> DataFrame:
    """Read ``<genome_dir>/<chrom>.fa`` text files as genome lines ``(file_name, line_no, line)``.

    Chromosomes without a file are skipped.
    """
    from genoframe.sources.fs import list_files
    from genoframe.sources.text import read_text_files

    wanted = set(_genome_file_names(chroms))
    paths = [p for p in list_files(spark, genome_dir) if p.rsplit("/", 1)[-1] in wanted]
    if not paths:
        return spark.createDataFrame([], "file_name string, line_no bigint, line string")
    lines = read_text_files(spark, paths)
    return lines.select(F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"), "line_no", "line")
