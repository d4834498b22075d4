"""A quality classifier: histogram gradient-boosted trees over document statistics.

The statistics come from native Spark expressions; the trees are flattened into
plain arrays, which numpy walks for a whole batch of documents at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm.sampling import fold, labelled_sample
from roadrisk.llm.text import ratios, with_statistics
from roadrisk.sources.tables import read_table

#: Most labelled documents the trees are fitted on.
MAX_TRAINING_ROWS = 20_000
TREES, DEPTH, BINS = 60, 3, 64
RATE, RIDGE, MIN_WEIGHT = 0.2, 1.0, 2.0
#: Documents scoring at least this much count as good.
GOOD_SCORE = 0.3


@dataclass(frozen=True)
class Trees:
    """All trees in one set of arrays: node i sends ``x[feature] < threshold`` to left, others to right.

    A leaf points to itself. ``roots`` holds each tree's first node.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of ``x``."""
        at = np.broadcast_to(self.roots, (len(x), len(self.roots)))
        row = np.arange(len(x))[:, None]
        for _ in range(DEPTH):
            at = np.where(x[row, self.feature[at]] < self.threshold[at], self.left[at], self.right[at])
        return 1 / (1 + np.exp(-(self.base + self.value[at].sum(axis=1))))


def _best_split(binned, grad, hess, rows):
    """(gain, feature, bin) of the best cut, from per-feature histograms."""
    n = binned.shape[1]
    cell = (binned[rows] + np.arange(n) * BINS).ravel()
    g = np.bincount(cell, np.repeat(grad[rows], n), n * BINS).reshape(n, BINS).cumsum(axis=1)
    h = np.bincount(cell, np.repeat(hess[rows], n), n * BINS).reshape(n, BINS).cumsum(axis=1)
    gt, ht = g[:, -1:], h[:, -1:]
    gain = g**2 / (h + RIDGE) + (gt - g) ** 2 / (ht - h + RIDGE) - gt**2 / (ht + RIDGE)
    gain[(h < MIN_WEIGHT) | (ht - h < MIN_WEIGHT)] = 0
    f, b = np.unravel_index(gain.argmax(), gain.shape)
    return gain[f, b], int(f), int(b)


def fit_trees(x: np.ndarray, y: np.ndarray) -> Trees:
    """Fit boosted trees to labels 0 and 1. Without rows of both labels every score is their share, or 0.5."""
    nodes: list[list[float]] = []
    roots = []
    share = float(np.clip(y.mean(), 0.001, 0.999)) if len(y) else 0.5
    base = float(np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS)[1:-1])) for c in x.T] if len(x) else []
    binned = np.stack([np.searchsorted(e, c, side="right") for e, c in zip(edges, x.T, strict=True)], axis=1) \
        if len(x) else np.zeros((0, x.shape[1]), dtype=int)
    logit = np.full(len(y), base)

    def grow(rows, grad, hess, depth) -> int:
        me = len(nodes)
        leaf = -RATE * grad[rows].sum() / (hess[rows].sum() + RIDGE)
        nodes.append([0, 0.0, me, me, leaf])
        if depth < DEPTH:
            gain, f, b = _best_split(binned, grad, hess, rows)
            if gain > 1e-6:
                low = binned[rows, f] <= b
                nodes[me][:4] = [f, edges[f][b], grow(rows[low], grad, hess, depth + 1),
                                 grow(rows[~low], grad, hess, depth + 1)]
                return me
        logit[rows] += leaf
        return me

    for _ in range(TREES if len(np.unique(y)) == 2 else 0):
        p = 1 / (1 + np.exp(-logit))
        roots.append(grow(np.arange(len(y)), p - y, p * (1 - p), 0))
    table = np.array(nodes).reshape(-1, 5)
    return Trees(table[:, 0].astype(int), table[:, 1], table[:, 2].astype(int), table[:, 3].astype(int), table[:, 4],
                 np.array(roots, dtype=int), base)


def fit_quality(docs: DataFrame, labels: DataFrame, eligible: Column | None = None,
                max_rows: int = MAX_TRAINING_ROWS) -> Trees:
    """Fit on at most ``max_rows`` documents with a quality label; only text statistics are inputs."""
    sample = labelled_sample(docs, labels, "quality", max_rows, eligible)
    columns = ratios()
    rows = with_statistics(sample, ["doc_id", "label"]).select(
        "doc_id", "label", *[c.alias(k) for k, c in columns.items()]).collect()
    table = np.array(sorted(tuple(r) for r in rows), dtype=float).reshape(-1, len(columns) + 2)
    return fit_trees(table[:, 2:], table[:, 1])


def score_quality(docs: DataFrame, trees: Trees) -> DataFrame:
    """(doc_id, score) of every whole text; a null text counts as empty and is scored like any other."""
    names = list(ratios())
    inputs = with_statistics(docs, ["doc_id"]).select(
        F.col("doc_id").cast("long"), *[c.alias(k) for k, c in ratios().items()])

    def run(batches):
        for batch in batches:
            x = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in names], axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(trees.score(x))], ["doc_id", "score"])

    return inputs.mapInArrow(run, "doc_id long, score double")


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all ``documents``, learning only from labelled ones in four of five id folds."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    return score_quality(docs, fit_quality(docs, labels, ~held_out)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
