"""Size checks that gate broadcasting.

A side is broadcast only when its row count, measured by a Spark job, times a
per-row byte estimate stays under a limit. Above it the caller's plan falls
back to a shuffle join, so nothing that grows with the data is ever shipped
whole to every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default ceiling for a broadcast side, in bytes.
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024


def broadcast_if_small(df: DataFrame, row_bytes: int,
                       limit_bytes: int = DEFAULT_BROADCAST_LIMIT) -> tuple[DataFrame, bool]:
    """Return ``(df, True)`` with a broadcast hint if its measured size fits, else ``(df, False)``."""
    rows = df.count()
    if rows * row_bytes <= limit_bytes:
        return F.broadcast(df), True
    return df, False


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Give CPU-heavy per-row work at least the cluster's parallelism.

    A large input already arrives in many splits and is returned untouched;
    only an input read as fewer partitions than ``spark.default.parallelism``
    (say one small file) is dealt round-robin across that many partitions.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
