"""Near-duplicate vectors found with a forest of random-projection trees.

Every tree splits the vectors again and again by their projection on a random
direction, at the median of the node. Vectors near a split go to both sides, so
that close pairs seldom part. Vectors of one leaf are compared exactly, and the
links of all trees are united. A leaf that holds a dense group, which no split
takes apart, is dealt into blocks that are compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.operators.components import connected_components
from roadrisk.llm.simhash import local_components
from roadrisk.session import cut_lineage
from roadrisk.sources.tables import read_table

#: Trees of a forest; node numbers of tree t start at TREES + t, and node i splits into 2i and 2i + 1.
TREES = 8
#: Vectors that a leaf should hold at most, and vectors of a block of a dense leaf.
LEAF_ROWS = 4096
BLOCK_ROWS = 8192
#: Vectors per node that a median is taken from.
MEDIAN_ROWS = 2048
#: A split's margin, as a share of the usual gap between the projections of a pair that is just close enough.
SPILL = 0.5
#: Directions tried in a row before a node counts as dense.
TRIES = 3
#: Vectors compared with a whole leaf at a time.
STRIP = 256


def unit_vectors(lists: pa.Array, width: int) -> np.ndarray:
    """Vectors of length 1 in double precision; short ones are filled with zeros to ``width``."""
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width))
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    # Scaled first, so that squares neither overflow nor vanish.
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


@dataclass
class Forest:
    """The splits of all trees: sorted node numbers and the projection at which each node splits.

    A node that passes its vectors on unsplit has an infinite cut. The forest
    holds two numbers a node, so it is smaller than the table by about
    LEAF_ROWS times the length of a vector.
    """

    width: int
    margin: float
    nodes: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.int64))
    cuts: np.ndarray = field(default_factory=lambda: np.zeros(0))
    #: Blocks of each dense leaf.
    blocks: dict[int, int] = field(default_factory=dict)

    def directions(self, level: int) -> np.ndarray:
        """One random direction of length 1 for each tree, the same in every process."""
        drawn = np.random.default_rng([level, self.width]).normal(size=(TREES, self.width))
        return drawn / np.linalg.norm(drawn, axis=1, keepdims=True)

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, node, projection): every leaf of every row, with the row's place on the leaf's next direction."""
        rows = np.repeat(np.arange(len(vectors)), TREES)
        nodes = np.tile(np.arange(TREES, 2 * TREES), len(vectors))
        found, level = [], 0
        while len(rows):
            places = vectors @ self.directions(level).T
            value = places[rows, (nodes >> level) - TREES]
            at = np.minimum(np.searchsorted(self.nodes, nodes), max(len(self.nodes) - 1, 0))
            split = self.nodes[at] == nodes if len(self.nodes) else np.zeros(len(nodes), dtype=bool)
            found.append((rows[~split], nodes[~split], value[~split]))
            rows, nodes, value, cut = rows[split], nodes[split], value[split], self.cuts[at[split]] if len(self.nodes) else value[:0]
            left, right = value <= cut + self.margin, value > cut - self.margin
            rows, nodes = np.concatenate([rows[left], rows[right]]), np.concatenate([2 * nodes[left], 2 * nodes[right] + 1])
            level += 1
        return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def fit_forest(vectors: DataFrame, width: int, cosine: float, leaf_rows: int = LEAF_ROWS,
               block_rows: int = BLOCK_ROWS) -> Forest:
    """Split every tree level by level until its leaves hold about ``leaf_rows`` vectors or are dense.

    ``vectors`` has id and embedding. The medians of a level come from a sample
    that grows with the number of its nodes; Spark counts and aggregates it.
    """
    forest = Forest(width, SPILL * np.sqrt((2 - 2 * cosine) / width))
    total, level = vectors.count(), 0
    tries: dict[int, int] = {}
    while True:
        share = min(1.0, MEDIAN_ROWS * 2 ** level / max(total, 1))
        sample = vectors.where(F.pmod(F.xxhash64("id"), F.lit(2**20)) < share * 2**20)
        first = TREES << level

        def places(batches: Iterator[pa.RecordBatch], forest: Forest = forest, first: int = first) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                _, node, value = forest.leaves(unit_vectors(batch["embedding"], forest.width))
                yield pa.RecordBatch.from_pydict({"node": node[node >= first], "value": value[node >= first]})

        stats = sample.mapInArrow(places, "node long, value double").groupBy("node").agg(
            (F.count("*") / share).alias("rows"), F.percentile_approx("value", [0.25, 0.5, 0.75], 1000).alias("at")).collect()
        new, missed, dense = {}, {}, {}
        for node, rows, (low, middle, high) in stats:
            if rows <= leaf_rows:
                continue
            if high - low > 2 * forest.margin:
                new[node] = middle
            elif tries.get(node, 0) + 1 < TRIES:
                new[node], missed[2 * node] = np.inf, tries.get(node, 0) + 1
            else:
                dense[node] = int(rows // block_rows) + 1
        nodes = np.concatenate([forest.nodes, np.array(list(new), dtype=np.int64)])
        cuts = np.concatenate([forest.cuts, np.array(list(new.values()), dtype=float)])
        order = np.argsort(nodes)
        forest = Forest(width, forest.margin, nodes[order], cuts[order], forest.blocks | dense)
        if not new:
            return forest
        tries, level = missed, level + 1


def _cells(batches: Iterator[pa.RecordBatch], forest: Forest) -> Iterator[pa.RecordBatch]:
    """Every vector once per block pair of its leaves, with the numbers of all its leaves."""
    for batch in batches:
        row, leaf, _ = forest.leaves(unit_vectors(batch["embedding"], forest.width))
        order = np.lexsort((leaf, row))
        row, leaf = row[order], leaf[order]
        own = pa.ListArray.from_arrays(np.searchsorted(row, np.arange(len(batch) + 1)).astype(np.int32), leaf)
        parts = np.array([forest.blocks.get(x, 1) for x in leaf.tolist()], dtype=np.int64)
        block = batch["id"].to_numpy()[row] % parts
        copy = np.repeat(np.arange(len(row)), parts)
        other = np.arange(len(copy)) - np.repeat(np.cumsum(parts) - parts, parts)
        taken = pa.array(row[copy])
        yield pa.RecordBatch.from_pydict({
            "leaf": leaf[copy], "low": np.minimum(block[copy], other), "high": np.maximum(block[copy], other),
            "block": block[copy], "id": batch["id"].take(taken), "n": batch["n"].take(taken),
            "embedding": batch["embedding"].take(taken), "leaves": own.take(taken)})


def _met_before(leaf: int, mine: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which pairs of rows share a leaf with a smaller number; rows list their leaves, filled up with 0."""
    earlier = np.unique(mine[(mine > 0) & (mine < leaf)])

    def holds(rows: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(earlier, rows), len(earlier) - 1)
        out = np.zeros((len(rows), len(earlier)), dtype=np.float32)
        r, c = np.nonzero(earlier[at] == rows)
        out[r, at[r, c]] = 1
        return out

    return holds(mine) @ holds(others).T > 0 if len(earlier) else np.zeros((len(mine), len(others)), dtype=bool)


def _compare(table: pa.Table, width: int, cosine: float) -> pa.Table:
    """(a, b, n) for the linked vectors of one cell: a link that joins a's group, and a's number of links new here."""
    leaf, crossed = table["leaf"][0].as_py(), table["low"][0] != table["high"][0]
    ids, weight, block = (table[c].to_numpy() for c in ("id", "n", "block"))
    vectors = unit_vectors(table["embedding"].combine_chunks(), width)
    lists = table["leaves"].combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    leaves = np.zeros((len(ids), int(sizes.max())), dtype=np.int64)
    leaves[np.arange(leaves.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    labels, counts, linked = np.arange(len(ids)), np.zeros(len(ids), dtype=np.int64), np.zeros(len(ids), dtype=bool)
    for start in range(0, len(ids), STRIP):
        strip = np.arange(start, min(start + STRIP, len(ids)))
        near = vectors[strip] @ vectors.T >= cosine
        near[strip - start, strip] = False
        if crossed:
            near &= block[strip, None] != block
        a, b = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
        if not len(a):
            continue
        near, rows = near[np.ix_(a, b)], strip[a]
        linked[rows] = True
        counts[rows] += (near & ~_met_before(leaf, leaves[rows], leaves[b])) @ weight[b]
        x, y = np.nonzero(near & (labels[rows][:, None] != labels[b]))
        labels = local_components(rows[x], b[y], labels)
    return pa.table({"a": ids[linked], "b": ids[labels[linked]], "n": counts[linked]})


def near_vectors(vectors: DataFrame, cosine: float = 0.9, leaf_rows: int = LEAF_ROWS,
                 block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    Vectors (vec_id, embedding) link if their cosine is at least ``cosine``, and no
    others do; the forest may miss a few pairs that are barely close enough.
    ``n_links`` counts the other vectors linked directly and ``component_id`` is the
    smallest vec_id reachable; ``kept`` marks the vector that names its
    component. Equal vectors are compared once. Null or empty vectors, zero
    vectors and those with a null or non-finite component link with nothing.
    Short vectors end in zeros, rows that repeat an id are vectors of their own,
    and an empty table gives an empty result.
    """
    usable = F.coalesce(F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
                        & F.exists("embedding", lambda x: x != 0), F.lit(False))
    key = F.when(usable, F.struct(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding")))
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding", key.alias("_key"))
    classes = cut_lineage(
        rows.where("_key IS NOT NULL").groupBy("_key").agg(
            F.count("*").alias("n"), F.min("vec_id").alias("first"), F.any_value("embedding").alias("embedding"))
        .select("_key", "n", "first", "embedding", F.monotonically_increasing_id().alias("id")))
    width = classes.agg(F.max(F.size("embedding"))).first()[0] or 1
    points = classes.select("id", "n", "embedding")
    forest = fit_forest(points, width, cosine, leaf_rows, block_rows)
    kind = points.schema["embedding"].dataType.simpleString()
    cells = points.mapInArrow(
        lambda batches: _cells(batches, forest),
        f"leaf long, low long, high long, block long, id long, n long, embedding {kind}, leaves array<long>")
    found = cut_lineage(cells.groupBy("leaf", "low", "high").applyInArrow(
        lambda t: _compare(t, width, cosine), "a long, b long, n long"))
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("links"))
    parts = connected_components(found.select("a", "b")).withColumnRenamed("node", "id")
    grouped = cut_lineage(classes.select("_key", "n", "first", "id").join(links, "id", "left").join(parts, "id", "left")
                          .withColumn("component", F.coalesce("component", "id")))
    lowest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    known = grouped.join(lowest, "component").select(
        "_key", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    named = rows.select("vec_id", "_key").join(known, "_key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"))
    return named.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all ``embeddings`` whose cosine is at least 0.9, whatever their labels."""
    return near_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
