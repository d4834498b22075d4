"""Clean accident records and delivered text files, on made-up rows."""

from __future__ import annotations

import datetime
import tempfile
from pathlib import Path

from roadrisk.plans import cleaning, loading
from roadrisk.schemas import ACCIDENT_COLUMNS

SCHEMA = "collision_id long, received_at timestamp, " + ", ".join(f"{n} {t.simpleString()}" for n, t in ACCIDENT_COLUMNS)


def _row(i, hour=1, **values):
    base = {"accidentdate": "01/02/2015", "accidenttime": " 8:30 ", "borough": "North ", "latitude": 44.0, "longitude": -79.0}
    base |= values
    return (i, datetime.datetime(2015, 1, 3, hour), *[base.get(n) for n, _ in ACCIDENT_COLUMNS])


def test_reasons_and_latest_versions(spark):
    rows = [_row(1), _row(1), _row(1, hour=2, v1factor=" Glare"), _row(2), _row(2, v2type="bus"), _row(3, accidentdate="2/30/2015"),
            _row(4, accidenttime="24:00"), _row(5, latitude=0.0, longitude=0.0), _row(6, borough="  "),
            _row(7, accidentdate="2015-03-04", borough=None, latitude=float("nan")), _row(8, latitude=0.0)]
    judged = cleaning.judged_records(spark.createDataFrame(rows, SCHEMA))
    assert {r["collision_id"]: r["reason"] for r in judged.collect()} == {
        1: None, 2: "conflict", 3: "bad_date", 4: "bad_time", 5: "bad_point", 6: "no_borough", 7: "bad_point", 8: None}
    clean = cleaning.uniform_texts(judged.where("collision_id = 1")).first()
    assert (clean["accidentdate"], clean["accidenttime"], clean["borough"]) == ("1/2/2015", "8:30", "north")
    assert (clean["v1factor"], clean["v2factor"], clean["zipcode"]) == ("glare", "unknown", None)


def test_cleaning_accounts_for_every_accident(spark, data_root):
    clean = cleaning.accident_cleaning(spark, f"{data_root}/odd").select("collision_id")
    both = clean.union(spark.table(cleaning.REJECTED_TABLE).select("collision_id"))
    ids = spark.read.parquet(f"{data_root}/odd/collisions.parquet").select("collision_id").distinct()
    assert both.count() == both.distinct().count() == ids.count() and both.exceptAll(ids).count() == 0


def test_text_files_are_loaded_and_accounted_for(spark):
    # Made-up files: a good line, a blank one, a short one, and one with a bad length and an extra field.
    root = Path(tempfile.mkdtemp(prefix="delivery-test-", dir="/tmp"))
    for name in ("a", "s"):
        (root / name).mkdir()
    (root / "a" / "one.csv").write_bytes(b"1/2/2015,8:30,north\r\n\r\n")
    (root / "s" / "two.csv").write_bytes(b"44.1,-79,44.2,-79,60,1,40,local,9,good,1\n44.1,-79,44.2,-79,6.5,1,40,local,9,good,1,x\n")
    got = {r["source_file"]: tuple(r)[2:] for r in loading.load_delivery_files(spark, str(root / "a"), str(root / "s")).collect()}
    assert got == {"one.csv": (2, 1, 1, 0, 0), "two.csv": (2, 2, 0, 1, 1)}
    assert spark.table("accident").first()["borough"] == "north"
    assert sorted((r["length"] or 0) for r in spark.table("street").collect()) == [0, 60]
