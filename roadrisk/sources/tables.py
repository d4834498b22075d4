"""Readers for the stored tables: one Parquet file or folder per table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def stored_files(spark: SparkSession, data_dir: str, *names: str) -> dict[str, str]:
    """The files of the named tables: a text that tells each state of a file from others, and its path; reads no contents."""
    files = [r for name in names for r in spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(table_path(data_dir, name)).select("path", "length", "modificationTime").collect()]
    return {f"{r['path']} {r['length']} {r['modificationTime']}": r["path"] for r in files}


def signature(spark: SparkSession, data_dir: str, *names: str) -> str:
    """A text that changes when files of the named tables are added, removed or rewritten."""
    return "\n".join(sorted(stored_files(spark, data_dir, *names)))


def collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collision feed: record id, arrival time and the 20 accident columns."""
    return read_table(spark, data_dir, "collisions")


def segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The street map: street_id plus the 11 street columns."""
    return read_table(spark, data_dir, "segments")


def collision_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw accident delivery, one row per text line."""
    return read_table(spark, data_dir, "collision_lines")


def segment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw street delivery, one row per text line."""
    return read_table(spark, data_dir, "segment_lines")


def cluster_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the per-cluster basket files."""
    return read_table(spark, data_dir, "cluster_files")
