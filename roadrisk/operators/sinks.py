"""Persistent outputs: named tables that replace their contents, and per-key text files."""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_location(spark: SparkSession, name: str) -> str:
    """Folder of table ``name`` under the session's warehouse."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}"


def _publish(spark: SparkSession, name: str, path: str) -> None:
    """Point table ``name`` at a finished folder; the folder it pointed at before stays readable.

    A table with the same columns moves in one step, so its name never disappears.
    """
    if spark.catalog.tableExists(name):
        if spark.table(name).schema == spark.read.parquet(path).schema:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source="parquet")


def replace_table(df: DataFrame, name: str, location: str | None = None) -> DataFrame:
    """Write ``df`` as the new version of table ``name`` and return a scan of that version.

    Every version has a folder of its own, and the name moves to it only once it
    is complete. So a failed write leaves the old version in place, and
    DataFrames that read an older version keep their rows.
    """
    path = f"{location or table_location(df.sparkSession, name)}/version-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    _publish(df.sparkSession, name, path)
    return df.sparkSession.read.parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(path).schema
        return True
    except AnalysisException:
        return False


def _newest_build(spark: SparkSession, folder: str) -> str | None:
    """The latest finished build in ``folder``; looks at names only, no job runs."""
    if not _exists(spark, f"{folder}/build-*/_SUCCESS"):
        return None
    files = spark.read.format("binaryFile").load(f"{folder}/build-*").inputFiles()
    # Without its end marker a build is still being written, or broke off.
    return next(b for b in sorted({f.rsplit("/", 1)[0] for f in files}, reverse=True) if _exists(spark, f"{b}/_SUCCESS"))


def derived_table(spark: SparkSession, name: str, source: str, build: Callable[[], DataFrame],
                  rebuild: bool = False) -> DataFrame:
    """The version of table ``name`` made from ``source``, built if no session has finished it yet or on ``rebuild``.

    ``source`` describes inputs and settings (see ``tables.signature``); the
    version's folder is named after it, so any process finds it again. Every
    build has a folder of its own, and only a new one moves the table's name.
    """
    folder = f"{table_location(spark, name)}/from-{hashlib.sha256(source.encode()).hexdigest()[:16]}"
    path = None if rebuild else _newest_build(spark, folder)
    if path is None:
        path = f"{folder}/build-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        build().write.parquet(path)
        _publish(spark, name, path)
    return spark.read.parquet(path)


def write_text_per_key(df: DataFrame, key: str, line: str, path: str) -> str:
    """Write one text output per value of ``key`` (``key=value/part-*``), holding its lines.

    A key value without rows gets no output. Every call writes a new version
    folder under ``path`` and returns it.
    """
    out = f"{path}/version-{uuid.uuid4().hex[:12]}"
    df.select(F.col(key), F.col(line).alias("value")).write.partitionBy(key).text(out)
    return out


def write_key_count_report(df: DataFrame, path: str, key: str = "key", n: str = "n") -> str:
    """Write ``key<TAB>n`` lines sorted by key in byte order, as one ordered text output.

    Every call writes a new version folder under ``path`` and returns it.
    """
    out = f"{path}/version-{uuid.uuid4().hex[:12]}"
    lines = df.orderBy(F.col(key)).select(F.concat_ws("\t", F.col(key), F.col(n).cast("string")).alias("value"))
    lines.write.text(out)
    return out
