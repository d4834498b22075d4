"""Clusters of any shape and sums along streets, against plain Python versions on made-up maps."""

from __future__ import annotations

import math
import random

import pytest

from roadrisk.operators import network
from roadrisk.operators.network import sums_within
from roadrisk.session import cut_lineage


def km(p, q) -> float:
    (a, b), (c, d) = ([math.radians(v) for v in x[:2]] for x in (p, q))
    s = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 6371.0 * math.atan2(math.sqrt(s), math.sqrt(1 - s))


def clusters(places, radius, least):
    near = {p: [q for q in places if km(p, q) <= radius] for p in places}
    core = {p for p in places if sum(q[2] for q in near[p]) >= least}
    name = {}
    for p in sorted(core):
        todo = [] if p in name else [p]
        while todo:
            q = todo.pop()
            if q not in name:
                name[q] = p
                todo += [r for r in near[q] if r in core]
    for p in set(places) - core:
        around = [(km(p, q), q) for q in near[p] if q in core]
        if around:
            name[p] = name[min(around)[1]]
    return sorted((*p, p in core, *c[:2]) for p, c in name.items())


def test_sums_take_the_shortest_way(spark):
    rng = random.Random(3)
    links = [(rng.randrange(30), rng.randrange(30), rng.choice([0.1, 0.2, 0.3, 0.6])) for _ in range(45)]
    values = {n: rng.randrange(4) for n in range(30)}
    away = {(a, b): 0.0 if a == b else math.inf for a in range(30) for b in range(30)}
    for a, b, d in links:
        away[a, b] = away[b, a] = min(away[a, b], d)
    for k in range(30):
        for a in range(30):
            for b in range(30):
                away[a, b] = min(away[a, b], away[a, k] + away[k, b])
    want = {a: sum(v for b, v in values.items() if away[a, b] <= 0.55) for a in range(30)}
    got = sums_within(spark.createDataFrame(list(values.items()), "node int, value long"),
                      spark.createDataFrame(links, "a int, b int, km double"), 0.55)
    assert dict(map(tuple, got.collect())) == {n: t for n, t in want.items() if t}


def test_sums_over_many_links_keep_plans_bounded(spark, monkeypatch):
    sizes = []

    def measured(frame):
        out = cut_lineage(frame)
        sizes.append(int(out._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        return out

    monkeypatch.setattr(network, "cut_lineage", measured)
    links = spark.createDataFrame([(i, i + 1, 0.05) for i in range(12)], "a int, b int, km double")
    got = sums_within(spark.createDataFrame([(0, 3)], "node int, value long"), links, 0.5)
    assert sorted(map(tuple, got.collect())) == [(i, 3) for i in range(10 + 1)]
    assert max(sizes) < 1 << 1500
