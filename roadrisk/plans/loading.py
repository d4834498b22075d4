"""Loading, validating and profiling the raw deliveries, and reducing the collision feed.

Loads replace the whole contents of their named table on every run, so later
jobs can read the table by name. Profile reports are written as text lines
``key<TAB>n`` sorted by key in byte order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadrisk.functions.text import parse_int32
from roadrisk.operators.sinks import replace_table, table_location, write_key_count_report
from roadrisk.schemas import ACCIDENT_COLUMNS, COLLISION_NAMES, STREET_COLUMNS
from roadrisk.sources import delimited, tables
from roadrisk.sources.files import read_lines

ACCIDENT_TABLE = "accident"
STREET_TABLE = "street"


def accident_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw accident delivery into table ``accident``, replacing its contents."""
    rows = delimited.parse_accident_lines(tables.collision_lines(spark, data_dir))
    return replace_table(rows, ACCIDENT_TABLE)


def street_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw street delivery into table ``street``, replacing its contents."""
    rows = delimited.parse_street_lines(tables.segment_lines(spark, data_dir))
    return replace_table(rows, STREET_TABLE)


def _validate_and_load(status: DataFrame, name: str, parse) -> DataFrame:
    """Save every line's status once, load the 'ok' lines into ``name`` and quarantine the rest."""
    judged = replace_table(status.select("line_id", "source_file", "line", "status"), f"{name}_line_status")
    replace_table(judged.where(F.col("status") != "ok"), f"{name}_quarantine")
    replace_table(parse(judged.where(F.col("status") == "ok")), name)
    return judged.select("line_id", "source_file", "status")


def accident_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge each raw accident line; load the good ones and quarantine the others."""
    status = delimited.accident_line_status(tables.collision_lines(spark, data_dir))
    return _validate_and_load(status, ACCIDENT_TABLE, delimited.parse_accident_lines)


def street_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge each raw street line; load the good ones and quarantine the others."""
    status = delimited.street_line_status(tables.segment_lines(spark, data_dir))
    return _validate_and_load(status, STREET_TABLE, delimited.parse_street_lines)


def delivery_accounts(lines: DataFrame, columns: list[tuple[str, T.DataType]]) -> DataFrame:
    """Per source_file: its lines, those loaded, those with too few or too many fields, and unreadable numbers."""
    body = delimited.drop_trailing_cr(F.col("line"))
    fields = F.size("_f")
    unreadable = sum((F.when((F.get("_f", F.lit(i)) != "") & F.col(name).isNull(), 1).otherwise(0)
                      for i, (name, kind) in enumerate(columns) if not isinstance(kind, T.StringType)), F.lit(0))
    typed = lines.withColumn("_f", delimited.fields(F.col("line"))).select(
        "source_file", "_f", (body != "").alias("_loaded"), *delimited.typed_fields("_f", columns))
    return typed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("_loaded").alias("loaded"),
        F.count_if(F.col("_loaded") & (fields < len(columns))).alias("short_lines"),
        F.count_if(F.col("_loaded") & (fields > len(columns))).alias("long_lines"),
        F.sum(unreadable).cast("long").alias("unreadable"))


def load_delivery_files(spark: SparkSession, accident_path: str, street_path: str) -> DataFrame:
    """Load the text files of both deliveries into tables ``accident`` and ``street``; account for every line."""
    accounts = []
    for dataset, path, columns in ((ACCIDENT_TABLE, accident_path, ACCIDENT_COLUMNS), (STREET_TABLE, street_path, STREET_COLUMNS)):
        lines = read_lines(spark, path)
        replace_table(delimited.parse_lines(lines, columns), dataset)
        accounts.append(delivery_accounts(lines, columns).select(F.lit(dataset).alias("dataset"), "*"))
    return accounts[0].unionByName(accounts[1])


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line of both deliveries, blank and malformed ones included."""
    a = tables.collision_lines(spark, data_dir).agg(F.count(F.lit(1)).alias("tot_rows"))
    s = tables.segment_lines(spark, data_dir).agg(F.count(F.lit(1)).alias("tot_rows"))
    return (a.select(F.lit("accident").alias("dataset"), F.col("tot_rows").cast("long"))
            .unionByName(s.select(F.lit("street").alias("dataset"), F.col("tot_rows").cast("long"))))


def raw_field_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw accident lines as numbered fields, empty fields kept in place."""
    return delimited.field_scan(tables.collision_lines(spark, data_dir))


def raw_field_scan_collapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw accident lines as numbered fields, empty fields dropped and later ones shifted left."""
    return delimited.field_scan(tables.collision_lines(spark, data_dir), collapse_empty=True)


def accident_line_profile(lines: DataFrame, collapse_empty: bool = False) -> DataFrame:
    """Key counts of raw accident lines in one pass.

    Each line adds to 'tot_rows'; a present, non-empty field adds to a key:
    position 0 the text after its last '/', position 2 the field itself,
    positions 16-19 the field prefixed by v1factor_, v2factor_, v1type_,
    v2type_. Years and boroughs share one key space.
    """
    arr = delimited.fields(F.col("line"))
    if collapse_empty:
        arr = F.filter(arr, lambda x: x != "")

    def present(i):
        v = F.get(F.col("_f"), i)
        return F.when(v != "", v)

    keys = F.array_compact(F.array(
        F.lit("tot_rows"),
        F.substring_index(present(0), "/", -1),
        present(2),
        F.concat(F.lit("v1factor_"), present(16)),
        F.concat(F.lit("v2factor_"), present(17)),
        F.concat(F.lit("v1type_"), present(18)),
        F.concat(F.lit("v2type_"), present(19)),
    ))
    return (lines.select(arr.alias("_f")).select(F.explode(keys).alias("key"))
            .groupBy("key").agg(F.count(F.lit(1)).cast("long").alias("n")))


def street_line_profile(lines: DataFrame) -> DataFrame:
    """Key counts and extremes of raw street lines in one pass.

    Usage class (position 7) and word rating (position 9) share one key
    space; length (4) and width (6) give length_min/max and width_min/max
    from values that parse as integers, absent when none does.
    """
    f = lines.select(delimited.fields(F.col("line")).alias("_f"))

    def at(i):
        return F.get(F.col("_f"), i)

    def entry(key, value=None):
        # Entries with a value are measured, the others counted.
        return F.struct(F.lit(value is not None).alias("measured"), key.alias("key"),
                        (F.lit(None).cast("int") if value is None else value).alias("v"))

    entries = F.explode(F.array(entry(F.lit("tot_rows")), entry(at(7)), entry(at(9)),
                                entry(F.lit("length"), parse_int32(at(4))), entry(F.lit("width"), parse_int32(at(6)))))
    found = (f.select(entries.alias("e")).where(F.col("e.key") != "").groupBy("e.measured", "e.key")
             .agg(F.count(F.lit(1)).alias("n"), F.min("e.v").cast("long").alias("low"), F.max("e.v").cast("long").alias("high")))
    lines_out = F.when(F.col("measured"), F.array(
        F.struct(F.concat("key", F.lit("_min")).alias("key"), F.col("low").alias("n")),
        F.struct(F.concat("key", F.lit("_max")).alias("key"), F.col("high").alias("n")),
    )).otherwise(F.array(F.struct("key", "n")))
    return found.select(F.explode(lines_out).alias("o")).select("o.key", "o.n").where(F.col("n").isNotNull())


def _report(df: DataFrame, name: str) -> DataFrame:
    """Write the sorted key/count text report for ``df`` and return ``df``."""
    df = df.persist()
    write_key_count_report(df, table_location(df.sparkSession, f"reports/{name}"))
    return df


def accident_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw accident delivery and write the sorted report."""
    return _report(accident_line_profile(tables.collision_lines(spark, data_dir)), "accident_profile")


def accident_profile_report_collapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw accident delivery with empty fields dropped, and write the sorted report."""
    return _report(accident_line_profile(tables.collision_lines(spark, data_dir), collapse_empty=True),
                   "accident_profile_collapsed")


def street_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw street delivery and write the sorted report."""
    return _report(street_line_profile(tables.segment_lines(spark, data_dir)), "street_profile")


def latest_records(collisions: DataFrame) -> DataFrame:
    """One row per collision_id: a whole row with its greatest received_at.

    ``max_by`` keeps whole rows together and is partially aggregated on the
    map side, so an id re-sent many times costs one row per partition in the
    shuffle.
    """
    others = [c for c in COLLISION_NAMES if c != "collision_id"]
    packed = F.struct(*[F.col(c) for c in others])
    best = collisions.groupBy("collision_id").agg(F.max_by(packed, F.col("received_at")).alias("r"))
    return best.select("collision_id", *[F.col(f"r.{c}").alias(c) for c in others])


def collision_latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the collision feed to its current rows and save them as table ``collision_latest``."""
    return replace_table(latest_records(tables.collisions(spark, data_dir)), "collision_latest")


_DEC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _sql_fields(col: str = "line") -> str:
    return f"string_split(regexp_replace({col}, '\\r$', ''), ',')"


def _sql_int(v: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({v}), '[+-]?[0-9]+') THEN try_cast(trim({v}) AS INTEGER) END"


ROW_COUNTS_SQL = """
SELECT 'accident' AS dataset, count(*)::BIGINT AS tot_rows FROM collision_lines
UNION ALL SELECT 'street', count(*)::BIGINT FROM segment_lines
"""

RAW_FIELD_SCAN_SQL = f"""
SELECT line_id, CAST(generate_subscripts(f, 1) - 1 AS INTEGER) AS position, unnest(f) AS token
FROM (SELECT line_id, {_sql_fields()} AS f FROM collision_lines)
"""

RAW_FIELD_SCAN_COLLAPSED_SQL = f"""
SELECT line_id, CAST(generate_subscripts(f, 1) - 1 AS INTEGER) AS position, unnest(f) AS token
FROM (SELECT line_id, list_filter({_sql_fields()}, lambda x: x <> '') AS f FROM collision_lines)
"""


def _profile_sql(collapse: bool) -> str:
    f = _sql_fields()
    if collapse:
        f = f"list_filter({f}, lambda x: x <> '')"
    return f"""
WITH l AS (SELECT {f} AS f FROM collision_lines),
k AS (
  SELECT 'tot_rows' AS key FROM l
  UNION ALL SELECT split_part(f[1], '/', -1) FROM l WHERE len(f) >= 1 AND f[1] <> ''
  UNION ALL SELECT f[3] FROM l WHERE len(f) >= 3 AND f[3] <> ''
  UNION ALL SELECT 'v1factor_' || f[17] FROM l WHERE len(f) >= 17 AND f[17] <> ''
  UNION ALL SELECT 'v2factor_' || f[18] FROM l WHERE len(f) >= 18 AND f[18] <> ''
  UNION ALL SELECT 'v1type_' || f[19] FROM l WHERE len(f) >= 19 AND f[19] <> ''
  UNION ALL SELECT 'v2type_' || f[20] FROM l WHERE len(f) >= 20 AND f[20] <> '')
SELECT key, count(*)::BIGINT AS n FROM k GROUP BY key"""


ACCIDENT_PROFILE_REPORT_SQL = _profile_sql(False)
ACCIDENT_PROFILE_REPORT_COLLAPSED_SQL = _profile_sql(True)

STREET_PROFILE_REPORT_SQL = f"""
WITH l AS (SELECT {_sql_fields()} AS f FROM segment_lines),
v AS (SELECT f[8] AS u, f[10] AS w, {_sql_int('f[5]')} AS len, {_sql_int('f[7]')} AS wid FROM l),
k AS (SELECT 'tot_rows' AS key FROM v
      UNION ALL SELECT u FROM v WHERE u IS NOT NULL AND u <> ''
      UNION ALL SELECT w FROM v WHERE w IS NOT NULL AND w <> ''),
c AS (SELECT key, count(*)::BIGINT AS n FROM k GROUP BY key),
e AS (SELECT 'length_min' AS key, min(len)::BIGINT AS n FROM v UNION ALL SELECT 'length_max', max(len) FROM v
      UNION ALL SELECT 'width_min', min(wid) FROM v UNION ALL SELECT 'width_max', max(wid) FROM v)
SELECT * FROM c UNION ALL SELECT * FROM e WHERE n IS NOT NULL"""


def _load_sql(table: str, columns, coords_text: bool) -> str:
    sel = []
    for i, (n, t) in enumerate(columns):
        v = f"nullif(f[{i + 1}], '')"
        if t.typeName() == "integer":
            sel.append(f"{_sql_int(v)} AS {n}")
        elif t.typeName() == "byte":
            sel.append(f"CAST(CASE WHEN {_sql_int(v)} BETWEEN -128 AND 127 THEN {_sql_int(v)} END AS TINYINT) AS {n}")
        elif t.typeName() == "double":
            sel.append(f"CASE WHEN regexp_full_match(trim({v}), '{_DEC}') AND isfinite(try_cast(trim({v}) AS DOUBLE)) "
                       f"THEN try_cast(trim({v}) AS DOUBLE) END AS {n}")
        else:
            sel.append(f"{v} AS {n}")
    return (f"SELECT {', '.join(sel)} FROM (SELECT {_sql_fields()} AS f FROM {table} "
            f"WHERE regexp_replace(line, '\\r$', '') <> '')")


ACCIDENT_TABLE_LOAD_SQL = _load_sql("collision_lines", ACCIDENT_COLUMNS, False)
STREET_TABLE_LOAD_SQL = _load_sql("segment_lines", STREET_COLUMNS, True)


def _status_sql(table: str, width: int, header: str, ints: list[int], decs: list[int],
                coords: list[int], small: list[int]) -> str:
    bad_num = " OR ".join(
        [f"(f[{i + 1}] IS NOT NULL AND f[{i + 1}] <> '' AND {_sql_int(f'f[{i + 1}]')} IS NULL)" for i in ints]
        + [f"(f[{i + 1}] IS NOT NULL AND f[{i + 1}] <> '' AND NOT coalesce({_sql_int(f'f[{i + 1}]')} BETWEEN -128 AND 127, false))"
           for i in small]
        + [f"(f[{i + 1}] IS NOT NULL AND f[{i + 1}] <> '' AND NOT coalesce(regexp_full_match(trim(f[{i + 1}]), '{_DEC}') "
           f"AND isfinite(try_cast(trim(f[{i + 1}]) AS DOUBLE)), false))" for i in decs]) or "false"
    bad_coord = " OR ".join(
        f"NOT coalesce(regexp_full_match(trim(f[{i + 1}]), '{_DEC}') AND isfinite(try_cast(trim(f[{i + 1}]) AS DOUBLE)), false)"
        for i in coords) or "false"
    return f"""
SELECT line_id, source_file, CASE
  WHEN regexp_full_match(b, '\\s*') THEN 'blank'
  WHEN lower(trim(f[1])) = '{header}' THEN 'header'
  WHEN len(f) <> {width} THEN 'field_count'
  WHEN {bad_coord} THEN 'bad_coordinate'
  WHEN {bad_num} THEN 'bad_number'
  ELSE 'ok' END AS status
FROM (SELECT line_id, source_file, regexp_replace(line, '\\r$', '') AS b,
             string_split(regexp_replace(line, '\\r$', ''), ',') AS f FROM {table})"""


ACCIDENT_LINE_VALIDATION_SQL = _status_sql("collision_lines", 20, "accidentdate",
                                           [3] + list(range(8, 16)), [4, 5], [], [])
STREET_LINE_VALIDATION_SQL = _status_sql("segment_lines", 11, "startx", [4, 5, 6, 8], [], [0, 1, 2, 3], [10])

