"""Column expressions for BED lines: field splitting, strict integer parsing,
interval overlap and grid arithmetic.

Coordinates are 1-based and closed at both ends: an interval ``[start, end]``
holds ``end - start + 1`` positions, and two intervals that share an endpoint
overlap. Strand never takes part in a comparison.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A base-10 integer: optional sign, digits, nothing else (no spaces, commas or
# a trailing line terminator, hence \A and \z rather than ^ and $).
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# The six BED6 columns, in file order.
BED6_COLUMNS = ("chrom", "start_pos", "end_pos", "name", "score", "strand")

# Reasons a line is not a BED6 record.
TOO_FEW_FIELDS = "too_few_fields"
BAD_NUMBER = "bad_number"


def tab_fields(line: Column) -> Column:
    """Split a line on tab characters, keeping empty trailing fields."""
    return F.split(line, "\t", -1)


def field(fields: Column, index: int) -> Column:
    """0-based field of a split line; null past the end instead of an error."""
    return F.get(fields, index)


def parse_integer(text: Column) -> Column:
    """The value of a strict base-10 integer within 64 bits, else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def floor_div(value: Column, divisor: int | Column) -> Column:
    """Exact floor division of a long column by a positive divisor."""
    if isinstance(divisor, int):
        if divisor < 1:
            raise ValueError(f"divisor must be >= 1, got {divisor}")
        divisor = F.lit(divisor).cast("long")
    return F.call_function("div", value, divisor) - F.when(value % divisor < 0, 1).otherwise(0)


def overlaps(start1: Column, end1: Column, start2: Column, end2: Column) -> Column:
    """Closed-interval overlap: the larger start is at most the smaller end.

    An inverted interval (start > end) overlaps nothing, because the larger
    start is then above its own end, which bounds the smaller end.
    """
    return F.greatest(start1, start2) <= F.least(end1, end2)


def tuple_line(*cols: Column) -> Column:
    """Render values as ``(a,b,c)``, the tuple form of the interval writer."""
    return F.concat(F.lit("("), F.concat_ws(",", *[c.cast("string") for c in cols]), F.lit(")"))
