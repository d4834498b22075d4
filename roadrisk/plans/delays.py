"""How complete the accident counts of recent months are, judged by how late reports came in before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadrisk.functions.buckets import accident_day
from roadrisk.sources import tables

#: The forecast knows what had been reported by the end of this month.
AS_OF = dt.date(2016, 12, 1)


def _month_number(day: F.Column) -> F.Column:
    return F.year(day) * 12 + F.month(day)


def forecast_months(collisions: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """(month, reported, forecast, actual) for every month up to ``as_of`` with a report by then.

    Older months show by how much a month's count still grows at each age (the
    chain-ladder method); a month's forecast is its count so far times all the
    growth it has ahead. ``actual`` counts all accidents, those reported after
    ``as_of`` included. Accidents without a readable date are left out.
    """
    month = F.trunc(accident_day(F.col("accidentdate")), "month")
    # Days since 1970 in UTC, whatever the session's time zone.
    received = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int"))
    accidents = (collisions.select("collision_id", month.alias("month"), _month_number(received).alias("_received"))
                 .where("month IS NOT NULL").groupBy("collision_id", "month").agg(F.min("_received").alias("_received")))
    age = F.lit(as_of.year * 12 + as_of.month) - _month_number(F.col("month"))
    counts = (accidents.select("month", age.alias("age"), F.greatest(F.col("_received") - _month_number(F.col("month")), F.lit(0)).alias("delay"))
              .where("age >= 0").groupBy("month", "age", "delay").agg(F.count("*").alias("n")))
    # From here on, rows are months and delays: the calendar bounds them, not the number of accidents.
    # An accident is part of the base from its delay on until its month is too young to show more growth.
    changes = counts.where("delay <= age").select(F.explode(F.array(
        F.struct(F.col("delay").alias("at"), F.col("n").alias("base"), F.lit(0).cast("long").alias("new")),
        F.struct(F.col("age").alias("at"), (-F.col("n")).alias("base"), F.lit(0).cast("long").alias("new")),
        F.struct((F.col("delay") - 1).alias("at"), F.lit(0).cast("long").alias("base"), F.col("n").alias("new")))).alias("c"))
    ages = changes.select("c.*").where("at >= 0").groupBy("at").agg(F.sum("base").alias("base"), F.sum("new").alias("new"))
    ages = ages.withColumn("base", F.sum("base").over(Window.orderBy("at")))
    growth = F.when(F.col("base") > 0, 1 + F.col("new") / F.col("base")).otherwise(1.0)
    ahead = ages.select("at", F.product(growth).over(Window.orderBy(F.desc("at"))).alias("ahead"))
    months = counts.groupBy("month", "age").agg(
        F.sum(F.when(F.col("delay") <= F.col("age"), F.col("n"))).alias("reported"), F.sum("n").alias("actual"))
    return months.where("reported > 0").join(ahead, F.col("age") == F.col("at")).select(
        "month", "reported", (F.col("reported") * F.col("ahead")).alias("forecast"), "actual")


def late_report_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many accidents each month will have once late reports are in."""
    return forecast_months(tables.collisions(spark, data_dir))


LATE_REPORT_FORECAST_SQL = """WITH d AS (SELECT collision_id, received_at AT TIME ZONE 'UTC' AS r, trim(accidentdate, ' ') AS t FROM collisions),
p AS (SELECT collision_id, r, CASE
    WHEN regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(t, '%m/%d/%Y') AS DATE)
    WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(t, '%Y-%m-%d') AS DATE) END AS day FROM d),
a AS (SELECT collision_id, date_trunc('month', day)::DATE AS month, min(r) AS r FROM p WHERE day IS NOT NULL GROUP BY ALL),
c AS (SELECT month, datediff('month', month, DATE '2016-12-01') AS age, greatest(datediff('month', month, r::DATE), 0) AS delay FROM a),
f AS (SELECT d, count(*) FILTER (delay <= d + 1) / count(*) FILTER (delay <= d) AS growth
      FROM c JOIN (SELECT unnest(range(0, (SELECT max(age) FROM c))) AS d) ON d + 1 <= age
      GROUP BY d HAVING count(*) FILTER (delay <= d) > 0),
m AS (SELECT month, age, count(*) FILTER (delay <= age) AS reported, count(*) AS actual FROM c WHERE age >= 0 GROUP BY ALL)
SELECT month, reported, reported * coalesce((SELECT product(growth) FROM f WHERE d >= age), 1) AS forecast, actual
FROM m WHERE reported > 0"""
