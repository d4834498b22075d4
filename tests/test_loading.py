"""Raw-line parsing, validation and feed reduction on made-up lines."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from roadrisk.operators.indexing import dense_index
from roadrisk.plans import loading, profile
from roadrisk.sources import delimited
from roadrisk.sources.files import read_lines

LINES = "line_id long, source_file string, line string"


def test_accident_line_status(spark):
    # Made-up delivery lines: a header, blanks, a short line, a bad number, a quoted comma, a good line.
    good = "1/2/2015,8:30,aldermoor,60001,44.1,-79.6,a st,b st,1,0,0,0,0,0,1,0,unknown,unknown,car,car"
    rows = [(1, "f", "ACCIDENTDATE,ACCIDENTTIME"), (2, "f", "  \r"), (3, "f", "1/2/2015,8:30"),
            (4, "f", good.replace("60001", "600x1")), (5, "f", good.replace("a st", '"a, st"')), (6, "f", good + "\r"),
            (7, "f", good.replace("44.1", "nan"))]
    got = {r["line_id"]: r["status"] for r in delimited.accident_line_status(spark.createDataFrame(rows, LINES)).collect()}
    assert got == {1: "header", 2: "blank", 3: "field_count", 4: "bad_number", 5: "field_count", 6: "ok",
                   7: "bad_number"}


def test_typed_load_keeps_text_and_nulls_bad_numbers(spark):
    rows = [(1, "f", "44.1, -79.6,44.2,-79.5, 731.5,12,  40,local,9,good,1\r"), (2, "f", "\r"), (3, "f", "a,b")]
    out = delimited.parse_street_lines(spark.createDataFrame(rows, LINES)).collect()
    assert len(out) == 2
    first = out[0] if out[0]["startx"] == "44.1" else out[1]
    assert (first["starty"], first["length"], first["width"], first["isvalid"]) == (" -79.6", None, 40, 1)


def test_field_scan_round_trip(spark):
    rows = [(1, "f", "a,,b\r"), (2, "f", ""), (3, "f", ",x,")]
    df = spark.createDataFrame(rows, LINES)
    kept = delimited.field_scan(df).groupBy("line_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "token"))),
                                 lambda s: s["token"]), ",").alias("back"))
    assert {r["line_id"]: r["back"] for r in kept.collect()} == {1: "a,,b", 2: "", 3: ",x,"}
    collapsed = [(r["line_id"], r["position"], r["token"]) for r in
                 delimited.field_scan(df, collapse_empty=True).orderBy("line_id", "position").collect()]
    assert collapsed == [(1, 0, "a"), (1, 1, "b"), (3, 0, "x")]


def test_latest_records_against_brute_force(spark, data_root):
    odd = f"{data_root}/odd"
    c = spark.read.parquet(f"{odd}/collisions.parquet")
    latest = loading.latest_records(c)
    assert latest.count() == c.select("collision_id").distinct().count()
    newest = c.groupBy("collision_id").agg(F.max("received_at").alias("m"))
    # Every returned row is a whole input row holding its id's greatest arrival time.
    assert latest.exceptAll(c).count() == 0
    assert latest.join(newest, "collision_id").where(F.col("received_at") != F.col("m")).count() == 0


def test_dense_index_is_gapless(spark):
    df = spark.range(0, 1000, 7).withColumnRenamed("id", "k")
    numbered, n = dense_index(df, "k", "i", partitions=5)
    got = [(r["k"], r["i"]) for r in numbered.orderBy("k").collect()]
    assert n == len(got) and [i for _, i in got] == list(range(n)) and got[0][0] == 0


def test_approx_distinct_within_five_percent(spark, medium):
    from roadrisk.functions.geo import valid_point
    est = {r["borough"]: (r["rows"], r["locations"]) for r in profile.approx_distinct_locations(spark, medium).collect()}
    c = spark.read.parquet(f"{medium}/collisions.parquet").where(valid_point(F.col("latitude"), F.col("longitude")))
    exact = {r["borough"]: (r["rows"], r["loc"]) for r in c.groupBy("borough").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("latitude", "longitude").alias("loc")).collect()}
    assert est.keys() == exact.keys()
    for b, (rows, loc) in exact.items():
        assert est[b][0] == rows
        assert abs(est[b][1] - loc) <= 0.05 * loc


def test_delivered_files_keep_their_names(spark):
    root = tempfile.mkdtemp(prefix="delivered-", dir="/tmp")
    names = ["007", "1e3", "a b+c", "50%:x", "2015-01-01"]
    (spark.createDataFrame([(n, f"line of {n}") for n in names], "source_file string, value string")
     .write.partitionBy("source_file").text(f"{root}/files"))
    got = sorted(map(tuple, read_lines(spark, f"{root}/files").collect()))
    assert got == sorted((n, f"line of {n}") for n in names)
