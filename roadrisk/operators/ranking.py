"""Counting and top-k."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, value_col: str, k: int = 5, by: tuple[str, ...] = (),
          exclude: tuple[str, ...] = ()) -> DataFrame:
    """Count rows per value of ``value_col`` (per group ``by``) and keep the ``k`` largest.

    Null values and the exact texts in ``exclude`` are left out. Ties go to
    the smaller value in byte order. Output: ``by`` columns, rank (1..k),
    the value and n. The counts are aggregated with a map-side combine first;
    the ranking then runs over one row per distinct value only.
    """
    rows = df.where(F.col(value_col).isNotNull())
    for g in by:
        rows = rows.where(F.col(g).isNotNull())
    if exclude:
        rows = rows.where(~F.col(value_col).isin(list(exclude)))
    counts = rows.groupBy(*by, value_col).agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col(value_col).asc()]
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    else:
        top = counts.orderBy(*order).limit(k)
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(*by, F.col("rank").cast("int").alias("rank"), value_col, F.col("n").cast("long"))
