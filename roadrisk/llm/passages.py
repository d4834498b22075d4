"""Remove passages that occur anywhere else in the corpus, to the byte.

A suffix array of every byte position would need many times the corpus on
disk. Ranks are therefore kept for few positions, picked by content, so that
equal passages pick equal places. A position's rank is the hash of the bytes
that start there. Ranks are taken at growing lengths and unique ones dropped:
first half a passage, then the whole stretch around a place, and single byte
positions only where a repeated stretch begins or ends.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.session import scratch_path
from roadrisk.sources.tables import read_table

#: Bytes of a passage that counts as repeated.
PASSAGE = 200
#: A place is picked among this many neighbours, by the hash of the bytes that start at each.
SPREAD, GRAM = 100, 12
#: Bytes of a text worked on at a time.
CHUNK = 2**19
#: Stretches compared in one task at a time.
GROUP_ROWS = 10_000
_PLACE = np.uint64(2**20 - 1)
_BASE = 0x9E3779B97F4A7C15


@cache
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random byte values, and the powers of the hash base and of its inverse, modulo 2^64."""
    n = CHUNK + 2 * PASSAGE + SPREAD + 1
    values = np.random.default_rng(0).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps))
    return values, *out


class Ranks:
    """Hashes of any stretch of a chunk of bytes in constant time."""

    def __init__(self, data: np.ndarray) -> None:
        values, powers, self.inverse = _powers()
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(values[data] * powers[: len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        x = (self.sums[end] - self.sums[start]) * self.inverse[start]
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))


def _lowest(keys: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` neighbours."""
    n = len(keys) - width + 1
    rows = np.concatenate([keys, np.full(-len(keys) % width, np.iinfo(np.uint64).max)]).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1: width - 1 + n])


def stretches(data: np.ndarray):
    """Runs of passage starts that share a picked place: (first, last, half rank, whole rank) per chunk.

    The half rank covers bytes that every passage of the run contains, the whole
    rank all bytes of all its passages. So a unique half rank rules out all
    passages of a run, and a repeated whole rank confirms them all.
    """
    for at in range(0, len(data) - PASSAGE + 1, CHUNK):
        part = data[at: at + CHUNK + PASSAGE - 1]
        rank, n = Ranks(part), len(part) - PASSAGE + 1
        starts = np.arange(n + SPREAD - 1)
        keys = rank(starts, starts + GRAM) & ~_PLACE | starts.astype(np.uint64)
        place = (_lowest(keys, SPREAD) & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        last = np.append(first[1:], n) - 1
        own = place[first]
        yield first + at, last + at, rank(own, own + PASSAGE - SPREAD + 1), rank(first, last + PASSAGE)


def _bytes(text) -> np.ndarray:
    return np.frombuffer((text.as_py() or "").encode("utf-8", "replace"), dtype=np.uint8)


def _stretch_rows(docs: DataFrame) -> DataFrame:
    def run(batches):
        for batch in batches:
            for key, text in zip(batch.column("_doc"), batch.column("text"), strict=True):
                for first, last, half, whole in stretches(_bytes(text)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(first), key.as_py())), pa.array(first), pa.array((last - first).astype("i2")),
                         pa.array(half.view(np.int64)), pa.array(whole.view(np.int64))],
                        ["doc", "first", "more", "half", "whole"])

    return docs.mapInArrow(run, "doc long, first long, more short, half long, whole long")


def _passages(data: np.ndarray, n: int) -> np.ndarray:
    """Ranks of the first ``n`` passages of some bytes."""
    starts = np.arange(n)
    return Ranks(data)(starts, starts + PASSAGE).view(np.int64)


def _stretch_bytes(listed: DataFrame) -> DataFrame:
    """One row per listed stretch with the bytes of its passages: half, doc, first, data."""
    def run(batches):
        for batch in batches:
            for _, text, key, runs in zip(*batch.columns, strict=True):
                data, runs = _bytes(text), runs.as_py()
                pieces = [data[r["first"]: r["first"] + r["more"] + PASSAGE].tobytes() for r in runs]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r["half"] for r in runs]), pa.array([key.as_py()] * len(runs)),
                     pa.array([r["first"] for r in runs]), pa.array(pieces, pa.binary())], ["half", "doc", "first", "data"])

    return listed.mapInArrow(run, "half long, doc long, first long, data binary")


def _passage_rows(pieces: DataFrame) -> DataFrame:
    """One row per passage of the given stretches: half, passage rank, doc, first."""
    def run(batches):
        for batch in batches:
            for half, key, first, data in zip(*batch.columns, strict=True):
                ranks = _passages(np.frombuffer(data.as_py(), np.uint8), len(data.as_py()) - PASSAGE + 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ranks), half.as_py())), pa.array(ranks), pa.array(np.full(len(ranks), key.as_py())),
                     pa.array(np.arange(len(ranks)) + first.as_py())], ["half", "passage", "doc", "first"])

    return pieces.mapInArrow(run, "half long, passage long, doc long, first long")


def _compare(pieces: pa.Table) -> pa.Table:
    """Runs of repeated passages among stretches whose equal halves are all present."""
    data = [np.frombuffer(d.as_py(), np.uint8) for d in pieces["data"]]
    sizes = np.array([len(d) - PASSAGE + 1 for d in data])
    ranks = np.concatenate([_passages(d, n) for d, n in zip(data, sizes, strict=True)])
    half = np.repeat(pieces["half"].to_numpy(), sizes)
    order = np.lexsort((ranks, half))
    same = (ranks[order][1:] == ranks[order][:-1]) & (half[order][1:] == half[order][:-1])
    again = np.zeros(len(ranks), dtype=bool)
    again[order] = np.append(same, False) | np.append(False, same)
    ends = np.cumsum(sizes)
    opens = again.copy()
    opens[1:] &= ~again[:-1]
    opens[ends[:-1]] = again[ends[:-1]]
    at = np.flatnonzero(opens)
    lengths = np.bincount(np.cumsum(opens)[again] - 1, minlength=len(at))
    owner = np.searchsorted(ends, at, side="right")
    return pa.table({"doc": pieces["doc"].to_numpy()[owner],
                     "first": pieces["first"].to_numpy()[owner] + at - (ends - sizes)[owner],
                     "more": (lengths - 1).astype("i2")})


def _saved(df: DataFrame) -> DataFrame:
    """A compressed copy in the shared checkpoint folder; later steps start from it."""
    path = scratch_path(df.sparkSession, "passages")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passage starts that repeat, as runs (doc, first, more), for texts keyed by ``_doc``.

    ``docs`` has doc_id, text and _doc.
    """
    rows = _stretch_rows(docs.select("_doc", "text"))
    common = rows.groupBy("half").count().where("count > 1").select("half")
    rows = _saved(rows.join(common, "half"))
    kinds = _saved(rows.groupBy("half", "whole").agg(
        F.count("*").alias("n"), F.min(F.struct("doc", "first", "more")).alias("one")))
    sure = rows.join(kinds.where("n > 1").select("half", "whole"), ["half", "whole"]).select("doc", "first", "more")
    # Where stretches agree only in part, one of each kind is compared passage by passage.
    mixed = kinds.groupBy("half").agg(F.count("*").alias("_kinds"), F.min("n").alias("_rarest")).where(
        "_kinds > 1 and _rarest = 1")

    def pieces(halves: DataFrame) -> DataFrame:
        runs = kinds.join(halves.select("half"), "half").groupBy(F.col("one.doc").alias("_doc")).agg(
            F.collect_list(F.struct("one.first", "one.more", "half")).alias("runs"))
        return _stretch_bytes(docs.join(runs, "_doc").select("doc_id", "text", "_doc", "runs"))

    # Few stretches with one half meet in a task. A half shared by many is spread over its passages instead.
    groups = kinds.count() // GROUP_ROWS + 1
    few = pieces(mixed.where(F.col("_kinds") <= GROUP_ROWS)).groupBy(F.pmod("half", F.lit(groups))).applyInArrow(
        _compare, "doc long, first long, more short")
    single = _passage_rows(pieces(mixed.where(F.col("_kinds") > GROUP_ROWS)))
    again = single.groupBy("half", "passage").count().where("count > 1").select("half", "passage")
    many = single.join(again, ["half", "passage"]).select("doc", "first", F.lit(0).cast("short").alias("more"))
    return sure.unionByName(few).unionByName(many)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) with every byte of a repeated 200-byte string removed.

    A string repeats if it starts anywhere else, in the same text or another;
    overlaps count. ``kept`` holds the bytes left over, joined. Null and
    empty texts have no bytes, texts under 200 bytes keep them all, and rows
    that repeat a text lose all of it.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("_doc"))
    runs = repeated_passages(docs).groupBy(F.col("doc").alias("_doc")).agg(
        F.collect_set(F.struct("first", "more")).alias("runs"))

    def cut(batches):
        for batch in batches:
            out = []
            for text, found in zip(batch.column("text"), batch.column("runs"), strict=True):
                data = _bytes(text)
                change = np.zeros(len(data) + 1, dtype=np.int64)
                if found.is_valid:
                    first = found.values.field("first").to_numpy()
                    np.add.at(change, first, 1)
                    np.add.at(change, first + found.values.field("more").to_numpy() + PASSAGE, -1)
                gone = np.cumsum(change[:-1]) > 0
                spans = int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum())
                out.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
            columns = list(zip(*out, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.join(runs, "_doc", "left").select("doc_id", "text", "runs").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages from all ``documents`` and digest what is left."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
