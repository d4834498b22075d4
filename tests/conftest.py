"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from roadrisk.session import build_session

TABLES = ["collisions", "segments", "collision_lines", "segment_lines", "cluster_files", "matched_history"]


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="roadrisk-test-", dir="/tmp")
    s = build_session(master="local[4]", shuffle_partitions=8, extra={
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
    })
    yield s
    s.stop()


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return f"{data_root}/sf0.01"


def duck_for(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return "<null>"
    if isinstance(v, float):
        return "<nan>" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def canon(rows) -> list:
    """Rows as sorted tuples with doubles rounded to six places; order-insensitive."""
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)
