"""Text line jobs: counting and finding lines that contain literals."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoframe.plans.ingest import document_lines


def conditional_counts(lines: DataFrame, needles: Mapping[str, str], line: str = "line") -> DataFrame:
    """One row: for each output name, the number of lines containing its literal.

    All counts come from one pass with partial aggregation.
    """
    return lines.agg(*[F.count_if(F.col(line).contains(n)).alias(name) for name, n in needles.items()])


def lines_with(lines: DataFrame, needle: str, line: str = "line") -> DataFrame:
    """Lines containing a literal, case-sensitively, with no pattern syntax."""
    return lines.where(F.col(line).contains(needle))


def line_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of document lines containing 'a' and number containing 'b'."""
    return conditional_counts(document_lines(spark, tables_dir), {"lines_with_a": "a", "lines_with_b": "b"})


LINES_WITH_A_AND_B_SQL = """
SELECT (count(*) FILTER (contains(line, 'a')))::BIGINT AS lines_with_a,
       (count(*) FILTER (contains(line, 'b')))::BIGINT AS lines_with_b
FROM (SELECT unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL)
"""


def lines_containing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document lines containing the literal 'License'."""
    return lines_with(document_lines(spark, tables_dir), "License")


LICENSE_LINES_SQL = """
SELECT doc_id, (i - 1)::BIGINT AS line_no, line
FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line,
             generate_subscripts(string_split(text, chr(10)), 1) AS i
      FROM documents WHERE text IS NOT NULL)
WHERE contains(line, 'License')
"""
