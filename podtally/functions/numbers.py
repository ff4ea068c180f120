"""Coercion of textual byte-range bounds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_whitespace

# An optional minus sign followed by digits, after trimming.
WHOLE_NUMBER = r"^-?\d+$"

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def whole_number(text: Column) -> Column:
    """``''`` gives null; otherwise the trimmed text must be an optional
    ``-`` and digits, which gives that integer.  Anything else (``12.9``,
    ``12.0``, ``n/a``, or digits beyond 64 bits) gives null."""
    trimmed = strip_whitespace(text)
    return F.when(trimmed.rlike(WHOLE_NUMBER), trimmed.try_cast("long"))


def whole_number_invalid(text: Column) -> Column:
    """True when the text is not ``''``/null and is not a whole number."""
    return (F.coalesce(text, F.lit("")) != "") & whole_number(text).isNull()


def outside_int32(value: Column) -> Column:
    """True when a non-null long does not fit a signed 32-bit int."""
    return value.isNotNull() & ~value.between(INT32_MIN, INT32_MAX)
