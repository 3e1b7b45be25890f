"""Column expressions for text and sequence lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A marker line of a FASTA or FASTQ file: it starts with @, +, ;, ! or ~, or
# it starts with > once leading characters of code 0-32 are removed.
MARKER_PATTERN = r"^(?:[@+;!~]|[\x00-\x20]*>)"

# Lines at most this long count as short reads.
SHORT_READ_LENGTH = 150


def is_marker(line: Column) -> Column:
    """True for FASTA/FASTQ header, separator, quality-marker and comment lines.

    Lines are classified by their first characters only, so a FASTQ quality
    line that starts with another character counts as sequence.
    """
    return line.rlike(MARKER_PATTERN)


def split_lines(text: Column) -> Column:
    """Split a text on the newline character; every piece is a line, empty ones too."""
    return F.split(text, "\n", -1)


def strip_suffix(name: Column, suffix: str) -> Column:
    """The name without a trailing suffix (unchanged when it lacks one)."""
    return F.when(
        name.endswith(suffix), name.substr(F.lit(1), F.length(name) - F.lit(len(suffix)))
    ).otherwise(name)


def count_char(text: Column, chars: str) -> Column:
    """Number of characters of ``text`` that are in ``chars``."""
    return F.length(text) - F.length(F.translate(text, chars, ""))
