"""BED readers: typed BED6 records, BED3 regions, and the lines set aside.

Input is a DataFrame of lines ``(bed_path, line_no, line)``, as read from
Parquet or from text files with :func:`genoframe.sources.text.read_text_files`.

A line is a BED6 record when, split on tabs, it has at least six fields and
fields 2, 3 and 5 are strict base-10 integers within 64 bits. Chromosome, name
and strand are kept as written; extra fields are ignored. A line is a region
when it has at least three fields and fields 2 and 3 are such integers.
Nothing is trimmed, case-folded or clipped: inverted intervals and start 0 are
kept as written, and the operators decide what they mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from genoframe.functions.bed import (
    BAD_NUMBER,
    TOO_FEW_FIELDS,
    field,
    parse_integer,
    tab_fields,
)

RECORD_COLUMNS = ["bed_path", "line_no", "chrom", "start_pos", "end_pos", "name", "score", "strand"]
REGION_COLUMNS = ["bed_path", "line_no", "chrom", "start_pos", "end_pos"]
REJECT_COLUMNS = ["bed_path", "line_no", "line", "reason"]


def parse_bed6(lines: DataFrame) -> DataFrame:
    """All lines with their parsed BED6 fields and ``reason`` (null when valid)."""
    f = tab_fields(F.col("line"))
    start, end, score = parse_integer(field(f, 1)), parse_integer(field(f, 2)), parse_integer(field(f, 4))
    reason = (
        F.when(F.size(f) < 6, F.lit(TOO_FEW_FIELDS))
        .when(start.isNull() | end.isNull() | score.isNull(), F.lit(BAD_NUMBER))
    )
    return lines.select(
        "bed_path",
        "line_no",
        "line",
        field(f, 0).alias("chrom"),
        start.alias("start_pos"),
        end.alias("end_pos"),
        field(f, 3).alias("name"),
        score.alias("score"),
        field(f, 5).alias("strand"),
        reason.alias("reason"),
    )


def bed6_records(lines: DataFrame) -> DataFrame:
    """Valid BED6 lines as typed intervals, one row per line (repeats stay)."""
    return parse_bed6(lines).where(F.col("reason").isNull()).select(*RECORD_COLUMNS)


def bed6_rejects(lines: DataFrame) -> DataFrame:
    """Lines that are not BED6 records, with path, position, text and reason."""
    return parse_bed6(lines).where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def parse_regions(lines: DataFrame) -> DataFrame:
    """All lines with region fields and ``reason`` (null when valid as BED3)."""
    f = tab_fields(F.col("line"))
    start, end = parse_integer(field(f, 1)), parse_integer(field(f, 2))
    reason = (
        F.when(F.size(f) < 3, F.lit(TOO_FEW_FIELDS))
        .when(start.isNull() | end.isNull(), F.lit(BAD_NUMBER))
    )
    return lines.select(
        "bed_path",
        "line_no",
        "line",
        field(f, 0).alias("chrom"),
        start.alias("start_pos"),
        end.alias("end_pos"),
        reason.alias("reason"),
    )


def region_records(lines: DataFrame) -> DataFrame:
    """Valid region lines: ``bed_path, line_no, chrom, start_pos, end_pos``."""
    return (
        parse_regions(lines)
        .where(F.col("reason").isNull())
        .select(*REGION_COLUMNS)
    )


def region_rejects(lines: DataFrame) -> DataFrame:
    """Lines that are not regions, with path, position, text and reason."""
    return parse_regions(lines).where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def write_parsed(parsed: DataFrame, path: str) -> dict[str, int]:
    """Write parsed lines in one pass, the valid ones under ``valid=true`` and the others, with the reason, under ``valid=false``.

    Returns how many are ``valid`` and how many ``set_aside``, counted on the way.
    """
    counts, valid = Observation(), F.col("reason").isNull()
    watched = parsed.withColumn("valid", valid).observe(counts, F.count_if(valid).alias("valid"), F.count_if(~valid).alias("set_aside"))
    watched.write.partitionBy("valid").parquet(path)
    return counts.get


def read_parsed(parsed: DataFrame, path: str, valid: bool = True) -> DataFrame:
    """The valid lines that ``write_parsed`` made of ``parsed``, or those set aside."""
    schema = parsed.withColumn("valid", F.lit(True)).schema
    return parsed.sparkSession.read.schema(schema).parquet(path).where(F.col("valid") == valid).drop("valid")


def read_bed_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read BED text files into lines ``(bed_path, line_no, line)``."""
    from genoframe.sources.text import read_text_files

    return read_text_files(spark, paths).withColumnRenamed("path", "bed_path")
