"""Saved tables stay readable while newer versions replace them; reports on hand-made rows."""

from __future__ import annotations

import datetime

from roadrisk.operators.sinks import derived_table, replace_table
from roadrisk.plans import analysis, match


def test_older_version_keeps_its_rows(spark):
    old = replace_table(spark.range(3), "versioned")
    new = replace_table(spark.range(5), "versioned")
    assert (old.count(), new.count(), spark.table("versioned").count()) == (3, 5, 5)


def test_derived_table_is_built_once_per_source(spark):
    built = []

    def build():
        built.append(1)
        return spark.range(len(built))

    first = derived_table(spark, "derived", "a", build)
    assert derived_table(spark, "derived", "a", build).count() == 1
    assert derived_table(spark, "derived", "b", build).count() == 2
    assert first.count() == 1 and len(built) == 2


def test_rebuilding_replaces_a_derived_table(spark):
    old = derived_table(spark, "rebuilt", "a", lambda: spark.range(2))
    assert derived_table(spark, "rebuilt", "a", lambda: spark.range(3), rebuild=True).count() == 3
    # Later readers find the new build, earlier ones keep their rows, and reading moves no name.
    assert derived_table(spark, "rebuilt", "b", lambda: spark.range(4)).count() == 4
    assert derived_table(spark, "rebuilt", "a", lambda: spark.range(9)).count() == 3
    assert (old.count(), spark.table("rebuilt").count()) == (2, 4)


def test_match_of_one_folder_survives_the_match_of_another(spark, small, data_root):
    before = match.accident_street_match(spark, small)
    n = before.count()
    match.accident_street_match(spark, f"{data_root}/odd")
    assert before.count() == n


def test_rising_streets(spark):
    rows = [(1, datetime.date(2012, 1, 1))] + [(1, datetime.date(2013, 12, 1))] * 3 + [(2, datetime.date(2012, 12, 1))] * 2 \
        + [(2, datetime.date(2013, 1, 1))] + [(3, None)]
    got = sorted(map(tuple, analysis.rising_streets(spark.createDataFrame(rows, "street_id long, month date")).collect()))
    assert got == [(1, datetime.date(2013, 12, 1), 3, 1, 2, 1), (2, datetime.date(2013, 12, 1), 1, 2, -1, 2)]
