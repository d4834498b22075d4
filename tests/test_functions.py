"""Column functions on hand-made values, odd ones included."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from roadrisk.functions import accident_day, haversine_km, parse_decimal, parse_int32, season, time_of_day


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_season_buckets(spark):
    dates = ["2/1/2015", "3/1/2015", "5/9/2015", "6/1/2015", "8/1/2015", "9/1/2015", "11/1/2015", "12/1/2015",
             "09/01/2015", " 3/7/2014", "2/30/2015", "13/5/2014", "2014-03-07", "unknown", "", None, "0/1/2015"]
    got = _one(spark, [(d,) for d in dates], "d string", season(F.col("d")))
    assert got == ["winter", "spring", "spring", "summer", "summer", "fall", "fall", "winter",
                   "fall", "spring", "winter", None, None, None, None, None, None]


def test_time_of_day_buckets(spark):
    times = ["0:00", "4:59", "5:00", "11:59", "12:00", "15:59", "16:00", "21:59", "22:00", "09:05", "7:5",
             "24:00", "noon", "", None, " 23:10"]
    got = _one(spark, [(t,) for t in times], "t string", time_of_day(F.col("t")))
    assert got == ["latenight", "latenight", "morning", "morning", "afternoon", "afternoon", "evening", "evening",
                   "latenight", "morning", "morning", None, None, None, None, "latenight"]


def test_strict_integers(spark):
    vals = [" 40", "+7", "-3", "731.5", "n/a", "", None, "2147483647", "2147483648", "12\n"]
    got = _one(spark, [(v,) for v in vals], "v string", parse_int32(F.col("v")))
    assert got == [40, 7, -3, None, None, None, None, 2147483647, None, None]


def test_strict_decimals(spark):
    vals = ["44.07", " -79.5", "NaN", "nan", "Infinity", "1e3", "", None, "1d", "0.000000"]
    got = _one(spark, [(v,) for v in vals], "v string", parse_decimal(F.col("v")))
    assert got == [44.07, -79.5, None, None, None, 1000.0, None, None, None, 0.0]


def test_accident_day(spark):
    vals = ["2/3/2015", "02/03/2015", " 2015-02-03 ", "2/30/2015", "13/5/2014", "2015-2-3", "unknown", None]
    got = _one(spark, [(v,) for v in vals], "v string", accident_day(F.col("v")))
    d = datetime.date(2015, 2, 3)
    assert got == [d, d, d, None, None, None, None, None]


def test_haversine_known_distances(spark):
    # Points along one meridian; distances worked out independently of Spark.
    rows = [(40.7, -74.0, 40.7026, -74.0), (40.7, -74.0, 40.7027, -74.0), (40.7, -74.0, 40.695, -74.0)]
    got = _one(spark, rows, "a double, b double, c double, d double",
               haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")))
    assert [round(x, 6) for x in got] == [0.289107, 0.300226, 0.555975]


def test_accident_day_is_cast_instead_of_read_by_a_pattern(spark):
    df = spark.createDataFrame([("2/29/2016",), ("2/29/2015",), ("2016-02-29",), ("2015-02-30",), ("2016-2-9",)], "v string")
    days = df.select(accident_day(F.col("v")).alias("day"))
    assert [str(r["day"]) for r in days.collect()] == ["2016-02-29", "None", "2016-02-29", "None", "None"]
    assert "gettimestamp" not in days._jdf.queryExecution().optimizedPlan().toString().lower()
