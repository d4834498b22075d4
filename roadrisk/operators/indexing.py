"""Dense 0-based numbering of a table in key order without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.session import cut_lineage


def dense_index(df: DataFrame, order_col: str, out: str = "idx",
                partitions: int | None = None) -> tuple[DataFrame, int]:
    """Number rows 0..n-1 in ascending ``order_col`` (which must be unique); return ``(df, n)``.

    Rows are range-partitioned on the key, each partition numbers its own
    rows, and a table of per-partition counts (one row per partition) gives
    the offsets. No task ever holds more than its own range.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, F.col(order_col)).withColumn("_pid", F.spark_partition_id())
    ranged = cut_lineage(ranged)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_pid", (F.sum("_cnt").over(Window.orderBy("_pid")) - F.col("_cnt")).alias("_off"))
    total = counts.agg(F.sum("_cnt")).first()[0] or 0
    local = F.row_number().over(Window.partitionBy("_pid").orderBy(order_col)) - 1
    numbered = (ranged.withColumn("_local", local)
                .join(F.broadcast(offsets), "_pid")
                .withColumn(out, (F.col("_off") + F.col("_local")).cast("long"))
                .drop("_pid", "_local", "_off"))
    return numbered, int(total)
