"""Raw comma-delimited deliveries: splitting, typed loading and line validation.

A delivery is a table of text lines (line_id, source_file, line). Nothing is
quoted, so every comma splits, also inside quotes. Parsing is strict and
never fails a job: a field that does not fit its column becomes null, and
validation names the first reason a line does not fit the layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadrisk.functions.geo import parse_decimal
from roadrisk.functions.text import drop_trailing_cr, parse_int8, parse_int32
from roadrisk.schemas import ACCIDENT_COLUMNS, STREET_COLUMNS


def fields(line: Column) -> Column:
    """The line without one trailing carriage return, split on every comma (empty fields kept)."""
    return F.split(drop_trailing_cr(line), ",", -1)


def field_at(arr: Column, i: int) -> Column:
    """Field ``i`` (0-based), or null when the line is shorter; empty text is null."""
    v = F.get(arr, i)
    return F.when(v != "", v)


def _typed(raw: Column, dtype: T.DataType, decimal_cols: bool) -> Column:
    if isinstance(dtype, T.IntegerType):
        return parse_int32(raw)
    if isinstance(dtype, T.ByteType):
        return parse_int8(raw)
    if isinstance(dtype, T.DoubleType) and decimal_cols:
        return parse_decimal(raw)
    return raw


def typed_fields(arr: str, columns: list[tuple[str, T.DataType]]) -> list[Column]:
    """The fields of array column ``arr`` as the typed columns of a layout."""
    return [_typed(field_at(F.col(arr), i), t, True).cast(t).alias(n) for i, (n, t) in enumerate(columns)]


def parse_lines(lines: DataFrame, columns: list[tuple[str, T.DataType]], keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows from raw lines with the fixed layout ``columns``.

    Lines empty after removing one trailing carriage return are skipped;
    every other line (stray headers included) gives one row. Missing fields
    are null, extra fields are ignored, empty fields are null. Strings keep
    their exact text; integers must be an optional sign and digits within
    range once trimmed of spaces; doubles must be finite decimal numbers.
    """
    body = drop_trailing_cr(F.col("line"))
    arr = F.split(body, ",", -1)
    return lines.where(body != "").select(*keep, arr.alias("_f")).select(*keep, *typed_fields("_f", columns))


def parse_accident_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 20-column accident table from raw accident lines."""
    return parse_lines(lines, ACCIDENT_COLUMNS, keep)


def parse_street_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 11-column street table from raw street lines."""
    return parse_lines(lines, STREET_COLUMNS, keep)


def _bad_int(arr: Column, i: int, small: bool = False) -> Column:
    v = F.get(arr, i)
    parsed = parse_int8(v) if small else parse_int32(v)
    return (v != "") & parsed.isNull()


def _bad_decimal(arr: Column, i: int) -> Column:
    v = F.get(arr, i)
    return (v != "") & parse_decimal(v).isNull()


def accident_line_status(lines: DataFrame) -> DataFrame:
    """Each raw accident line with its status: blank, header, field_count, bad_number or ok.

    Integers are checked at positions 3 and 8-15, decimals at 4 and 5; dates,
    times and category texts are not judged.
    """
    body = drop_trailing_cr(F.col("line"))
    arr = F.split(body, ",", -1)
    bad_number = _bad_decimal(arr, 4) | _bad_decimal(arr, 5) | _bad_int(arr, 3)
    for i in range(8, 16):
        bad_number = bad_number | _bad_int(arr, i)
    status = (F.when(body.rlike(r"^\s*\z"), "blank")
              .when(F.lower(F.trim(F.get(arr, 0))) == "accidentdate", "header")
              .when(F.size(arr) != len(ACCIDENT_COLUMNS), "field_count")
              .when(bad_number, "bad_number")
              .otherwise("ok"))
    return lines.withColumn("status", status)


def street_line_status(lines: DataFrame) -> DataFrame:
    """Each raw street line with its status: blank, header, field_count, bad_coordinate, bad_number or ok."""
    body = drop_trailing_cr(F.col("line"))
    arr = F.split(body, ",", -1)
    bad_coord = F.lit(False)
    for i in range(4):
        bad_coord = bad_coord | parse_decimal(F.get(arr, i)).isNull()
    bad_number = _bad_int(arr, 4) | _bad_int(arr, 5) | _bad_int(arr, 6) | _bad_int(arr, 8) | _bad_int(arr, 10, True)
    status = (F.when(body.rlike(r"^\s*\z"), "blank")
              .when(F.lower(F.trim(F.get(arr, 0))) == "startx", "header")
              .when(F.size(arr) != len(STREET_COLUMNS), "field_count")
              .when(bad_coord, "bad_coordinate")
              .when(bad_number, "bad_number")
              .otherwise("ok"))
    return lines.withColumn("status", status)


def field_scan(lines: DataFrame, collapse_empty: bool = False) -> DataFrame:
    """One row per field of each line: line_id, position, token.

    With ``collapse_empty`` empty fields vanish and later fields shift left,
    the way a whitespace-style tokenizer reads the line.
    """
    arr = fields(F.col("line"))
    if collapse_empty:
        arr = F.filter(arr, lambda x: x != "")
    return lines.select("line_id", F.posexplode(arr).alias("position", "token")).select(
        "line_id", F.col("position").cast("int").alias("position"), "token")
