"""Strict number parsing: a value must be written as a plain decimal number.

``try_cast`` alone accepts surrounding blanks and exponents; the patterns below
state exactly which texts count as numbers, and ``try_cast`` then rejects values
that overflow the type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
PADDED_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*\z"


def parse_long(c: Column) -> Column:
    """Signed decimal integer that fits 64 bits, else null."""
    return F.regexp_extract(c, INTEGER_TEXT, 0).try_cast("bigint")


def parse_int(c: Column) -> Column:
    """Signed decimal integer that fits 32 bits, else null."""
    return F.regexp_extract(c, INTEGER_TEXT, 0).try_cast("int")


def parse_decimal(c: Column, allow_padding: bool = False) -> Column:
    """Finite decimal number such as 4, 4.0, 3.5 or .5, as a double; else null.

    With ``allow_padding`` surrounding white space is accepted too.
    """
    pattern = PADDED_DECIMAL_TEXT if allow_padding else DECIMAL_TEXT
    value = F.trim(c).try_cast("double") if allow_padding else c.try_cast("double")
    ok = c.rlike(pattern) & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(ok, value)
