"""Strict integer parsing of text fields as column expressions.

A field is a valid integer when, after trimming spaces, tabs and carriage
returns at both ends, it is an optional ``+`` or ``-`` sign followed by ASCII
digits, and its value fits a signed 64-bit integer.  Leading zeros and a ``+``
sign do not change the value.  Everything else (empty fields, inner spaces,
decimals, exponents, hex, digit separators, non-ASCII digits, overflow) is
invalid.  The check is a regular expression plus an overflow-safe cast, so it
runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRIMMED_CHARS = " \t\r"
"""Characters trimmed from both ends of a field: space, tab, carriage return."""

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
"""An optional sign followed by ASCII digits, and nothing else, not even a line feed."""


def trim_field(field: Column) -> Column:
    return F.trim(field, F.lit(TRIMMED_CHARS))


def parse_long(field: Column) -> Column:
    """The BIGINT value of a text field, or NULL when it is not a valid integer."""
    t = trim_field(field)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def edge_fields(line: Column) -> Column:
    """At most three comma-separated fields: the two ends and the unparsed rest."""
    return F.split(line, ",", 3)


def parse_edge_line(line: str | Column = "line") -> list[Column]:
    """Columns ``good``, ``src``, ``dst`` and ``extra`` parsed from an edge-list line.

    A line is good when it has at least two comma-separated fields and the
    first two are valid integers; fields after the second are ignored.
    ``extra`` is true for a good line with more than two fields.
    """
    line = F.col(line) if isinstance(line, str) else line
    fields = edge_fields(line)
    src = parse_long(F.element_at(fields, 1))
    dst = F.when(F.size(fields) >= 2, parse_long(F.element_at(fields, 2)))
    good = F.coalesce(src.isNotNull() & dst.isNotNull(), F.lit(False))
    return [
        good.alias("good"),
        F.when(good, src).alias("src"),
        F.when(good, dst).alias("dst"),
        (good & (F.size(fields) > 2)).alias("extra"),
    ]


def parse_item_line(line: str | Column = "line") -> list[Column]:
    """Columns ``good`` and ``item`` parsed from a one-integer-per-line stream line."""
    line = F.col(line) if isinstance(line, str) else line
    item = parse_long(line)
    return [F.coalesce(item.isNotNull(), F.lit(False)).alias("good"), item.alias("item")]
