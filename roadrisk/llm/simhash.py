"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

Two documents are linked when their 64-bit fingerprints differ in few bits.
Equal fingerprints are collapsed first. The fingerprint is cut into blocks;
fingerprints within the distance agree on several whole blocks, so they meet in
at least one group of equal block values, and every group is joined with itself
by walking a binary trie in pairs of nodes.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.operators.components import connected_components
from roadrisk.session import cut_lineage
from roadrisk.sources.tables import read_table

BITS = 64
#: Blocks beyond the distance; so many agree for any two fingerprints within it.
SPARE_BLOCKS = 2
#: Fingerprints joined in one task at a time.
GROUP_ROWS = 50_000
#: Node pairs expanded at a time.
FRONTIER = 200_000
HASH_SEED = 42

#: Set bits of every byte value, lowest bit first.
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle: int) -> int:
    """Majority vote of the XXH64 bits of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line, width = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1:].tolist(), strict=True)
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], HASH_SEED) for a, b in spans], dtype="<u8")
    columns = hashes.view(np.uint8).reshape(-1, 8)
    votes = np.concatenate([np.bincount(columns[:, i], minlength=256) @ _BYTE_BITS for i in range(8)])
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def row_key() -> Column:
    """A digest of a document's id and text, never null, that tells rows apart when ids are missing or repeat."""
    return F.sha2(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(" "),
                           F.coalesce("text", F.lit(""))), 256)


def fingerprints(docs: DataFrame, shingle: int = 4, keyed: bool = False) -> DataFrame:
    """(doc_id, fingerprint) of every whole text, the fingerprint as a signed long; ``keyed`` adds ``row_key``."""
    extra = [row_key().alias("row_key")] if keyed else []

    def run(batches):
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], dtype=np.uint64)
            kept = ["doc_id", "row_key"] if keyed else ["doc_id"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(prints.view(np.int64))],
                                             [*kept, "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text", *extra).mapInArrow(
        run, f"doc_id long, {'row_key string, ' if keyed else ''}fingerprint long")


def _blocks(distance: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of the blocks a fingerprint is cut into."""
    edges = np.linspace(0, BITS, distance + SPARE_BLOCKS + 1).astype(int)
    return [(int(a), int(b - a)) for a, b in zip(edges[:-1], edges[1:], strict=True)]


def _take(values: np.ndarray, block: tuple[int, int]) -> np.ndarray:
    return (values >> np.uint64(block[0])) & np.uint64((1 << block[1]) - 1)


def local_components(a: np.ndarray, b: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Merge the labels (each a smallest member's place) joined by links a-b."""
    while True:
        la, lb = labels[a], labels[b]
        apart = la != lb
        if not apart.any():
            return labels
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(labels, np.maximum(la, lb), np.minimum(la, lb))
        while (labels[labels] != labels).any():
            labels = labels[labels]


def trie_links(codes: np.ndarray, roots: np.ndarray, depth: int, distance: int) -> np.ndarray:
    """Component label of every code under links of at most ``distance`` differing bits.

    ``codes`` are sorted and distinct within a root; ``roots`` numbers the
    subtrees that start ``depth`` bits down. A sorted range of codes with one
    prefix is a trie node. Pairs of nodes descend together, collecting the bits
    in which their prefixes differ; a pair over the distance is dropped, and so
    is one whose codes are all in one component already, which keeps dense
    groups from listing all their pairs.
    """
    n = len(codes)
    labels = np.arange(n)
    bits = np.zeros(n + 1, dtype=np.int64)
    first = np.flatnonzero(np.concatenate([[True], roots[1:] != roots[:-1]]))
    last = np.append(first[1:], n)
    many = last - first > 1
    first, last = first[many], last[many]
    stack = [(depth, np.stack([first, last, first, last, np.zeros_like(first)]))]
    while stack:
        at, pairs = stack.pop()
        if pairs.shape[1] > FRONTIER:
            stack.append((at, pairs[:, FRONTIER:]))
            pairs = pairs[:, :FRONTIER]
        a0, a1, b0, b1, _ = pairs
        changes = np.concatenate([[0], np.cumsum(labels[1:] != labels[:-1])])
        joined = (changes[a0] == changes[a1 - 1]) & (changes[b0] == changes[b1 - 1]) & (labels[a0] == labels[b0])
        pairs = pairs[:, ~joined]
        a0, a1, b0, b1, _ = pairs
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        x, y = a0[single], b0[single]
        near = np.bitwise_count(codes[x] ^ codes[y]) <= distance
        labels = local_components(x[near], y[near], labels)
        pairs = pairs[:, ~single]
        if at == BITS or not pairs.shape[1]:
            continue
        np.cumsum((codes >> np.uint64(BITS - 1 - at)) & np.uint64(1), out=bits[1:])
        a0, a1, b0, b1, errors = pairs
        am, bm = a1 - (bits[a1] - bits[a0]), b1 - (bits[b1] - bits[b0])
        same = a0 == b0
        children = np.concatenate([
            np.stack([a0, am, bm, b1, errors + 1]),
            np.stack([am, a1, b0, bm, errors + 1])[:, ~same],
            np.stack([a0, am, b0, bm, errors]), np.stack([am, a1, bm, b1, errors])], axis=1)
        a0, a1, b0, b1, errors = children
        alive = (a1 > a0) & (b1 > b0) & (errors <= distance) & ~((a0 == b0) & (a1 - a0 == 1))
        stack.append((at + 1, children[:, alive]))
    return labels


def _join_group(table: pa.Table, distance: int) -> pa.Table:
    """Links (a, b) that hold each component of a group's fingerprints together."""
    choice = table["choice"].to_numpy()
    values = table["fingerprint"].to_numpy().view(np.uint64)
    nodes = table["node"].to_numpy()
    blocks = _blocks(distance)
    out = []
    for i, kept in enumerate(combinations(range(len(blocks)), SPARE_BLOCKS)):
        mine = choice == i
        if not mine.any():
            continue
        codes, depth = np.zeros(int(mine.sum()), dtype=np.uint64), sum(blocks[k][1] for k in kept)
        for k in [*kept, *(k for k in range(len(blocks)) if k not in kept)]:
            codes = (codes << np.uint64(blocks[k][1])) | _take(values[mine], blocks[k])
        order = np.argsort(codes)
        codes, own = codes[order], nodes[mine][order]
        labels = trie_links(codes, codes >> np.uint64(BITS - depth), depth, distance)
        linked = labels != np.arange(len(labels))
        out.append(np.stack([own[linked], own[labels[linked]]]))
    pairs = np.concatenate(out, axis=1)
    return pa.table({"a": pairs[0], "b": pairs[1]})


def fingerprint_links(classes: DataFrame, distance: int = 4, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links (a, b) between nodes whose fingerprints differ in 1 to ``distance`` bits.

    ``classes`` holds one node per distinct fingerprint (fingerprint, node). The
    links connect exactly the nodes that all such pairs would connect, without
    listing every pair. Block values shared by more than ``group_rows``
    fingerprints are dealt into pairs of smaller parts.
    """
    blocks = _blocks(distance)

    def key(kept: tuple[int, ...]) -> Column:
        return F.xxhash64(*[F.shiftrightunsigned("fingerprint", blocks[k][0]).bitwiseAND(F.lit((1 << blocks[k][1]) - 1))
                            for k in kept])

    choices = list(combinations(range(len(blocks)), SPARE_BLOCKS))
    rows = classes.select("fingerprint", "node", F.posexplode(F.array(*[key(k) for k in choices])).alias("choice", "key"))
    # At most one key in group_rows is that large.
    large = (rows.groupBy("choice", "key").agg(F.count("*").alias("_n")).where(F.col("_n") > group_rows)
             .select("choice", "key", F.ceil(F.col("_n") / group_rows * 2).alias("_parts")))
    rows = rows.join(large, ["choice", "key"], "left").withColumn("_parts", F.coalesce("_parts", F.lit(1)))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("_parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))
    rows = rows.withColumn("_part", part).withColumn("_other", other)
    groups = max(1, classes.count() * len(choices) // group_rows)
    cell = F.when(F.col("_parts") == 1, F.pmod("key", F.lit(groups))).otherwise(
        F.xxhash64("key", F.least("_part", "_other"), F.greatest("_part", "_other")))
    return (rows.select("choice", "fingerprint", "node", (F.col("_parts") > 1).alias("_large"), cell.alias("_cell"))
            .groupBy("_large", "_cell").applyInArrow(lambda t: _join_group(t, distance), "a long, b long"))


def _grouped_fingerprints(prints: DataFrame, first: Column, distance: int) -> DataFrame:
    """(fingerprint, group, first): every distinct fingerprint, its group and the least ``first`` of its rows.

    Fingerprints stand for themselves while they are linked, so missing and
    repeated ids neither break nor join groups.
    """
    classes = cut_lineage(prints.groupBy("fingerprint").agg(F.min(first).alias("first")))
    parts = connected_components(fingerprint_links(classes.withColumn("node", F.col("fingerprint")), distance))
    return cut_lineage(classes.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("group"), "first"))


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    ``component_id`` is the smallest doc_id reachable over links, the document's
    own included; it is null if none of them has an id. Texts without words
    share fingerprint 0 and are linked like any others. Rows that repeat an id
    each get a row; an empty table gives an empty result.
    """
    prints = cut_lineage(fingerprints(docs, shingle))
    groups = _grouped_fingerprints(prints, F.col("doc_id"), distance)
    # Saved, so that the join reads plain rows and a large group can be split among tasks.
    lowest = cut_lineage(groups.groupBy("group").agg(F.min("first").alias("component_id")))
    found = groups.join(lowest, "group").select("fingerprint", "component_id")
    return prints.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")


def distinct_documents(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One document of each near-duplicate group, columns unchanged: the one with the smallest id.

    Documents without an id come after those with one.
    """
    prints = cut_lineage(fingerprints(docs, shingle, keyed=True))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    first = _grouped_fingerprints(prints, order, distance).groupBy("group").agg(F.min("first").alias("first"))
    rows = docs.withColumn("_row_key", row_key()).join(first.select(F.col("first.row_key").alias("_row_key")), "_row_key")
    return rows.dropDuplicates(["_row_key"]).select(docs.columns)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all ``documents`` into near-duplicate components, fingerprints as 16 hex digits."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
