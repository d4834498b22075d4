"""From the raw collision feed to one clean record per accident.

A record is rejected, with the first reason that applies, when its latest
versions contradict each other or when its date, time, place or borough cannot
be used. Clean and rejected records go to tables of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.functions.buckets import accident_day, time_of_day
from roadrisk.functions.geo import valid_point
from roadrisk.operators.sinks import replace_table
from roadrisk.schemas import ACCIDENT_NAMES
from roadrisk.session import cut_lineage
from roadrisk.sources import tables

CLEAN_TABLE = "accident_clean"
REJECTED_TABLE = "accident_rejected"
TEXTS = ["borough", "onstreet", "crossstreet", "v1factor", "v2factor", "v1type", "v2type"]


def judged_records(collisions: DataFrame) -> DataFrame:
    """The latest record of every collision_id, as stored, with the ``reason`` it is rejected for, or null.

    Among rows received last, the greatest and the smallest are equal exactly
    when all are; so a record re-sent many times is merged before the shuffle.
    """
    row = F.struct(*ACCIDENT_NAMES)
    late = F.unix_micros("received_at")
    best = collisions.groupBy("collision_id").agg(
        F.max(F.struct(late.alias("t"), row.alias("row"))).alias("top"),
        F.min(F.struct((-late).alias("t"), row.alias("row"))).alias("low"))
    rows = best.select("collision_id", "top.row.*", (~F.col("top.row").eqNullSafe(F.col("low.row"))).alias("_conflict"))
    placed = valid_point(F.col("latitude"), F.col("longitude")) & ((F.col("latitude") != 0) | (F.col("longitude") != 0))
    reason = (F.when(F.col("_conflict"), "conflict")
              .when(accident_day(F.col("accidentdate")).isNull(), "bad_date")
              .when(time_of_day(F.col("accidenttime")).isNull(), "bad_time")
              .when(~placed, "bad_point")
              .when(F.coalesce(F.trim("borough"), F.lit("")) == "", "no_borough"))
    return rows.withColumn("reason", reason).drop("_conflict")


def uniform_texts(records: DataFrame) -> DataFrame:
    """Dates as M/D/YYYY, times trimmed, other texts trimmed and lower-cased with 'unknown' for missing ones."""
    def clean(name: str):
        text = F.trim(F.lower(F.col(name)))
        return F.when(text != "", text).otherwise("unknown")

    return records.withColumns({
        "accidentdate": F.date_format(accident_day(F.col("accidentdate")), "M/d/yyyy"),
        "accidenttime": F.trim("accidenttime"), **{c: clean(c) for c in TEXTS}})


def accident_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save clean accidents as ``accident_clean`` and other ids with their reason as ``accident_rejected``."""
    judged = cut_lineage(judged_records(tables.collisions(spark, data_dir)))
    replace_table(judged.where("reason IS NOT NULL").select("collision_id", "reason"), REJECTED_TABLE)
    return replace_table(uniform_texts(judged.where("reason IS NULL").drop("reason")), CLEAN_TABLE)
