"""Readers for delivered text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """(source_file, line) of every line of the text files under ``path``.

    Only a line feed ends a line. Files are named by the folder
    ``source_file=NAME`` they lie in, or else by their own name.
    """
    # Folder names found as partitions would be read as numbers where they look like some.
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    file = F.col("_metadata.file_path")
    folder = F.regexp_extract(file, "/source_file=([^/]*)/[^/]*$", 1)
    for _ in range(2):  # once for the path, once for the folder's name
        folder = F.url_decode(F.replace(folder, F.lit("+"), F.lit("%2B")))
    name = F.when(file.rlike("/source_file=[^/]*/[^/]*$"), folder).otherwise(F.col("_metadata.file_name"))
    return text.select(name.alias("source_file"), F.col("value").alias("line"))


def read_basket_lines(spark: SparkSession, path: str) -> DataFrame:
    """(cluster, line) of basket files written as one folder ``cluster=N`` per cluster."""
    text = spark.read.option("lineSep", "\n").text(path)
    return text.select(F.col("cluster").cast("int").alias("cluster"), F.col("value").alias("line"))
