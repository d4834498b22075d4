"""Near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from roadrisk.llm import vectors


def all_pairs(rows, cosine):
    """(links, component) per row from the full matrix of cosines."""
    unit = np.array([np.array(v) / np.linalg.norm(v) for _, v in rows])
    near = unit @ unit.T >= cosine
    np.fill_diagonal(near, False)
    label = np.arange(len(rows))
    while True:
        lower = np.minimum(label, np.where(near, label, len(rows)).min(axis=1))
        if (lower == label).all():
            return near.sum(axis=1), label
        label = lower


@pytest.mark.parametrize(("leaf_rows", "block_rows"), [(4096, 8192), (150, 100)])
def test_links_equal_a_comparison_of_all_pairs(spark, leaf_rows, block_rows):
    rng = np.random.default_rng(2)
    points = [rng.normal(size=32) for _ in range(900)]
    # One dense group larger than a leaf, small groups, and exact copies.
    points += [points[0] + 0.15 * rng.normal(size=32) for _ in range(400)]
    points += [points[i] + 0.2 * rng.normal(size=32) for i in range(1, 60) for _ in range(3)]
    points += [points[70]] * 5
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    got = {r["vec_id"]: r for r in vectors.near_vectors(df, 0.9, leaf_rows, block_rows).collect()}
    links, label = all_pairs(rows, 0.9)
    found = np.array([got[i]["n_links"] for i in range(len(rows))])
    assert (found <= links).all()
    if leaf_rows > len(rows):
        assert (found == links).all()
        assert [got[i]["component_id"] for i in range(len(rows))] == label.tolist()
    assert found.sum() >= 0.99 * links.sum()
    assert np.mean([got[i]["component_id"] == label[i] for i in range(len(rows))]) >= 0.99
    assert all(got[i]["kept"] == (got[i]["component_id"] == i) for i in got)


def test_odd_vectors_link_with_nothing(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0]), (2, [0.0, 1.0]), (3, [0.0, 0.0]), (4, None), (5, []), (6, [None, 1.0]),
            (7, [float("nan"), 1.0]), (8, [float("inf"), 1.0]), (None, [0.0, 3e38]), (9, [1e-40, 0.0])]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, n_links string")
    got = sorted(map(tuple, vectors.near_vectors(df).collect()), key=repr)
    alone = [(i, 0, i, True) for i in (3, 4, 5, 6, 7, 8)]
    assert got == sorted([(1, 2, 1, True), (2, 2, 1, False), (9, 2, 1, False), (2, 1, 2, True), (None, 1, 2, False), *alone], key=repr)
    assert vectors.near_vectors(df.limit(0)).count() == 0
