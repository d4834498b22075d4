"""The exact test of items that meet, and the rules it accepts."""

from __future__ import annotations

import itertools
from fractions import Fraction
from math import comb

import pytest
from pyspark.sql import functions as F

from roadrisk.functions.chance import meeting_probability
from roadrisk.plans.patterns import significant_rules


def exact(total: int, a: int, b: int, both: int) -> float:
    ways = sum(comb(a, k) * comb(total - a, b - k) for k in range(max(both, a + b - total), min(a, b) + 1))
    return float(Fraction(ways, comb(total, b)))


def test_probability_equals_counting_all_ways(spark):
    small = [(t, a, b, k) for t in (1, 2, 7) for a in range(t + 1) for b in range(t + 1)
             for k in range(max(0, a + b - t), min(a, b) + 1)]
    large = [(4000, 900, 1200, k) for k in (0, 150, 269, 270, 271, 330, 500, 900)] + [(100_000, 10, 20, 1), (3000, 1500, 1500, 1500)]
    rows = spark.createDataFrame(small + large, "total long, a long, b long, both long")
    got = rows.withColumn("p", meeting_probability(*[F.col(c) for c in rows.columns])).collect()
    for r in got:
        want = exact(*r[:4])
        assert r["p"] == pytest.approx(0.0 if want < 1e-300 else want, rel=1e-8, abs=1e-12 if want > 1e-9 else 0)


def test_rule_explained_by_a_simpler_one_is_left_out(spark):
    # Made up: b follows a; c is independent of both, so a,c => b says no more than a => b.
    rows = [(0, [i for i, there in (("a", a), ("b", a), ("c", c)) if there])
            for a, c in itertools.product((0, 1), repeat=2) for _ in range(50)]
    got = significant_rules(spark.createDataFrame(rows, "cluster int, items array<string>")).collect()
    assert {(*r["antecedent"], *r["consequent"]) for r in got} == {("a", "b"), ("b", "a")}
    assert {(r["freq"], r["confidence"], r["lift"]) for r in got} == {(100, 1.0, 2.0)}


def test_no_transactions_and_no_items(spark):
    for rows in ([], [(0, [])] * 3):
        assert significant_rules(spark.createDataFrame(rows, "cluster int, items array<string>")).count() == 0
