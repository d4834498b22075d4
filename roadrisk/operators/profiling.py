"""Value counts and extremes of one table, computed in a single scan.

A profile is long-form: (dimension, value, stat, n). Counting several
dimensions at once uses grouping sets, so the table is read once and each
dimension is partially aggregated on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def value_counts(df: DataFrame, dims: dict[str, Column], total_dim: str = "all",
                 total_stat: str = "tot_rows") -> DataFrame:
    """Counts per distinct value of each named expression, plus one row-count row.

    Nulls are one group. Output: dimension, value, stat ('count' or
    ``total_stat``), n. The row-count row has dimension ``total_dim`` and a
    null value.
    """
    names = list(dims)
    keys = [f"_d{i}" for i in range(len(names))]
    base = df.select(*[dims[n].cast("string").alias(k) for n, k in zip(names, keys)])
    sets = [[F.col(k)] for k in keys] + [[]]
    agg = base.groupingSets(sets, *keys).agg(
        F.grouping_id(*keys).alias("_g"), F.count(F.lit(1)).alias("n"))
    full = (1 << len(names)) - 1
    dim_col = F.lit(total_dim)
    val_col = F.lit(None).cast("string")
    for i, n in enumerate(names):
        # grouping_id sets the bit of every key not grouped on; the first key is the highest bit.
        mask = full ^ (1 << (len(names) - 1 - i))
        dim_col = F.when(F.col("_g") == mask, F.lit(n)).otherwise(dim_col)
        val_col = F.when(F.col("_g") == mask, F.col(keys[i])).otherwise(val_col)
    stat = F.when(F.col("_g") == full, F.lit(total_stat)).otherwise(F.lit("count"))
    return agg.select(dim_col.alias("dimension"), val_col.alias("value"), stat.alias("stat"),
                      F.col("n").cast("long").alias("n"))


def counts_by(df: DataFrame, *cols: str | Column) -> DataFrame:
    """Row count per distinct combination; nulls are one group."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).cast("long").alias("n"))


def unpivot_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(dimension, value, n): counts of each column's values, all columns in one aggregation."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("dimension"), F.col(c).cast("string").alias("value"))
                                for c in columns]))
    long = df.select(pairs.alias("p")).select("p.dimension", "p.value")
    return long.groupBy("dimension", "value").agg(F.count(F.lit(1)).cast("long").alias("n"))
