"""Strict text-to-number parsing and character stripping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_PATTERN = r"^[+-]?[0-9]+\z"


def parse_int32(col: Column) -> Column:
    """An optional sign and digits, once trimmed of spaces, within 32-bit range; else null."""
    t = F.trim(col)
    return F.when(t.rlike(_INT_PATTERN), t.try_cast("int"))


def parse_int8(col: Column) -> Column:
    """Like ``parse_int32`` but the value must fit in -128..127."""
    v = parse_int32(col)
    return F.when(v.between(-128, 127), v.cast("tinyint"))


def strip_chars(col: Column, chars: str) -> Column:
    """Remove every leading and trailing character found in ``chars``."""
    return F.btrim(col, F.lit(chars))


def drop_trailing_cr(col: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(col, "\r\\z", "")
