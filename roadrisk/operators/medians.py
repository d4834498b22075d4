"""Exact medians of large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def median_by(df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """(keys, out): the median of ``value`` for each combination of keys, the mean of the middle two if there are two.

    Equal values are counted before they are sorted, so a group with many rows
    costs no more than its distinct values. Null values and keys take no part.
    """
    counted = df.dropna(subset=[*keys, value]).groupBy(*keys, value).agg(F.count("*").alias("_n"))
    group = Window.partitionBy(*keys)
    placed = counted.select(*keys, value, F.sum("_n").over(group.orderBy(value)).alias("_upto"), F.sum("_n").over(group).alias("_all"))
    lower, upper = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1
    middle = placed.groupBy(*keys).agg(F.min(F.when(F.col("_upto") >= lower, F.col(value))).alias("_low"),
                                       F.min(F.when(F.col("_upto") >= upper, F.col(value))).alias("_high"))
    return middle.select(*keys, ((F.col("_low") + F.col("_high")) / 2).alias(out))
