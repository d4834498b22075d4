"""Exact top-k inner-product search with an impact-ordered, score-at-a-time index.

Vectors become postings (dimension, vector, value). A block's postings are cut
into segments of equal quantised impact, and a query adds segments up from the
highest impact down. It stops once the norms of what is left prove that only a
few vectors can still be among the best; those are then scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadrisk.sources.tables import read_table

#: Steps per unit of a vector component.
SCALE = 256
#: Components are held within this bound, the last power of two that fits 64 bits with its sign.
LARGEST = 2.0**62
LEVELS = 8
#: Components per index block, and queries per block.
BLOCK_VALUES = 2**19
QUERY_ROWS = 2048
#: Share of a block that may be left to exact scoring.
RESCORED = 1 / 64


def _vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """(ids, whole-number vectors) in id order; short vectors end in zeros, a repeated id keeps its smallest vector."""
    ids, lists = table["vec_id"].to_numpy(), table["embedding"].combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    values = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(float) * SCALE)
    out = np.zeros((len(ids), int(sizes.max(initial=0))), dtype=np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.clip(values, -LARGEST, LARGEST).astype(np.int64)
    order = np.lexsort((*out.T[::-1], ids))
    ids, out = ids[order], out[order]
    fresh = np.concatenate([[True], ids[1:] != ids[:-1]])[: len(ids)]
    return ids[fresh], out[fresh]


class ImpactIndex:
    """Postings of one block of vectors, in segments of falling quantised impact."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.norms = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
        row, dim = np.nonzero(vectors)
        value = vectors[row, dim].astype(float)
        top = np.abs(value).max(initial=1.0)
        level = np.minimum((np.abs(value) / top * LEVELS).astype(int), LEVELS - 1)
        self.segments = []
        for i in range(LEVELS - 1, -1, -1):
            here, left = level == i, level < i
            rest = np.sqrt(np.bincount(row[left], value[left] ** 2, len(ids)))
            self.segments.append((row[here], dim[here], value[here], rest))

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the k best vectors except the query's own, ties to the smaller id."""
        allowed = self.ids != query_id
        members, weights = np.flatnonzero(allowed), query.astype(float)
        norm, sums = np.sqrt(weights @ weights), np.zeros(len(self.ids))
        for row, dim, value, rest in self.segments:
            if len(members) <= max(k, RESCORED * len(self.ids)):
                break
            sums += np.bincount(row, weights[dim] * value, len(self.ids))
            # What is not added yet is at most the product of the norms; the slack covers rounding.
            error = norm * rest * (1 + 1e-9) + 1e-12 * norm * self.norms + 1e-6
            low = (sums - error)[allowed]
            bar = np.partition(low, len(low) - k)[len(low) - k]
            members = np.flatnonzero(allowed & (sums + error >= bar))
        scores = self.vectors[members] @ query
        best = np.lexsort((self.ids[members], -scores))[:k]
        return self.ids[members[best]], scores[best]


def _search_block(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    query_ids, wanted = _vectors(queries)
    ids, block = _vectors(vectors)
    width = max(wanted.shape[1], block.shape[1])
    wanted, block = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (wanted, block))
    index = ImpactIndex(ids, block)
    found = [index.search(i, q, k) for i, q in zip(query_ids, wanted, strict=True)] if len(ids) else []
    sizes = [len(i) for i, _ in found]
    empty = np.zeros(0, dtype=np.int64)
    return pa.table({"query_id": np.repeat(query_ids[: len(sizes)], sizes),
                     "vec_id": np.concatenate([empty, *[i for i, _ in found]]),
                     "score": np.concatenate([empty, *[s for _, s in found]])})


def top_vectors(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The k highest-scoring ``vectors`` for each query: query_id, rank, vec_id, score.

    Both inputs have vec_id and embedding. Components count as
    ``floor(256 * x)`` and scores are their exact inner products, which must fit 64 bits. A vector is
    never its own query's result. Null vectors, and those with a null or
    non-finite component, take no part. Queries meet every vector block by
    block, and each block returns its k best.
    """
    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        return df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
            F.col("vec_id").isNotNull() & finite)

    queries, vectors = usable(queries), usable(vectors)
    values = vectors.agg(F.sum(F.size("embedding"))).first()[0] or 0
    blocks = values // BLOCK_VALUES + 1
    shares = queries.count() // QUERY_ROWS + 1

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(int(n - 1))))

    left = queries.withColumn("_share", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(shares)).cast("int")).withColumn(
        "_block", every(blocks))
    right = vectors.withColumn("_block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn(
        "_share", every(shares))
    found = left.groupBy("_block", "_share").cogroup(right.groupBy("_block", "_share")).applyInArrow(
        lambda q, v: _search_block(q, v, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best matches among all ``embeddings`` for every vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_vectors(vectors.where(F.col("vec_id") % 50 == 0), vectors)
