"""Hot spots, odds of harm and the risk model on small made-up accidents."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from roadrisk.plans import risk
from roadrisk.schemas import CATEGORICAL_FEATURES

POINTS = "collision_id long, latitude double, longitude double"
HISTORY = "record_id long, accidentyear int, " + ", ".join(f"{c} string" for c in CATEGORICAL_FEATURES) + \
    ", personsinjured int, personskilled int"


def test_hotspots_count_accidents_once(spark):
    # Two far cells; the first holds three accidents, one of them sent twice.
    rows = [(1, 44.0001, -79.0001), (1, 44.0001, -79.0001), (2, 44.0001, -79.0001), (3, 44.0002, -79.0002),
            (4, 45.0001, -79.0001), (5, 0.0, 0.0), (6, None, -79.0), (7, float("nan"), 1.0)]
    got = {r["n"]: r["score"] for r in risk.hotspot_cells(spark.createDataFrame(rows, POINTS)).collect()}
    # Mean 2, deviation 1, and one cell of two in each neighbourhood.
    assert got == {3: 1.0, 1: -1.0}


def test_hotspots_without_a_score(spark):
    one = risk.hotspot_cells(spark.createDataFrame([(1, 44.0, -79.0)], POINTS)).collect()
    assert [(r["n"], r["score"]) for r in one] == [(1, None)]
    assert risk.hotspot_cells(spark.createDataFrame([], POINTS)).collect() == []


def _history(spark, rows):
    return spark.createDataFrame([(i, year, "summer", "morning", borough, "elm street", factor, "car", "good", hurt, 0)
                                  for i, (year, borough, factor, hurt) in enumerate(rows)], HISTORY)


def test_odds_in_one_stratum(spark):
    rows = ([(2015, "north", "Speed ", 1)] * 6 + [(2015, "north", "speed", 0)] * 2
            + [(2015, "north", "glare", 1)] * 3 + [(2015, "north", "glare", 0)] * 9
            + [(2015, "north", "unknown", 1), (2015, None, "speed", 1), (2015, "north", "speed", None)])
    got = {r["v1factor"]: r for r in risk.factor_odds(_history(spark, rows)).collect()}
    speed = got["speed"]
    assert (len(got), speed["n"], speed["harmed"]) == (2, 8, 6)
    assert math.isclose(speed["odds_ratio"], (6 * 9) / (2 * 3))
    # With one stratum the variance is the sum of the reciprocal counts.
    width = 1.96 * math.sqrt(1 / 6 + 1 / 2 + 1 / 3 + 1 / 9)
    assert math.isclose(speed["ci_low"], 9 * math.exp(-width)) and math.isclose(speed["ci_high"], 9 * math.exp(width))


def test_risk_model_learns_and_ignores_the_scored_outcome(spark):
    rows = [(2014, "north", "speed" if i % 2 else "glare", int(i % 2 == 1 and i % 10 != 1)) for i in range(200)]
    model = risk.fit_risk_model(_history(spark, rows))
    scored = _history(spark, [(2016, "north", "speed", 0), (2016, "north", "glare", 1), (2016, None, "never seen", None)])
    first = [r["probability"] for r in risk.score_risk(model, scored).orderBy("record_id").collect()]
    assert first[0] > 0.6 and first[1] < 0.3 and all(0 < p < 1 for p in first)
    again = risk.score_risk(model, scored.withColumn("personsinjured", F.lit(5))).orderBy("record_id").collect()
    assert [r["probability"] for r in again] == first
