"""Streaming jobs survive a stop: a restart from the checkpoint neither loses nor repeats rows.

Encounters are made up for the test; the second file holds a late row that
changes an earlier label and turns a former last admission into an index one.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carepath.operators.cohort import admission_cohort, label_admissions
from carepath.sources.schemas import SCHEMAS
from carepath.streaming.class_counts import run_class_counts
from carepath.streaming.ingest import run_encounter_ingest
from carepath.streaming.labels import LABEL_COLUMNS, run_streaming_labels

T = dt.datetime

FILES = [
    [("a1", T(2020, 1, 1), T(2020, 1, 2), "p1", "inpatient"),
     ("a2", T(2020, 3, 1), T(2020, 3, 2), "p1", "inpatient"),
     ("b1", T(2021, 1, 1), T(2021, 1, 5), "p2", "emergency")],
    [("a3", T(2020, 1, 20), T(2020, 1, 21), "p1", "emergency"),   # late: lands between a1 and a2
     ("b2", T(2021, 1, 20), None, "p2", "inpatient"),
     ("c1", None, T(2021, 5, 1), "p3", "inpatient")],
    [("b3", T(2021, 2, 1), T(2021, 2, 1, 3), "p2", "Inpatient"),
     ("c2", T(2021, 6, 1), T(2021, 5, 1), "p3", "inpatient"),
     ("d1", T(2022, 1, 1), T(2022, 1, 2), "ghost", None)],
]


def _frame(spark, rows):
    full = [(i, s, e, p, None, None, None, c, None, None, None, None, None, None, None) for i, s, e, p, c in rows]
    return spark.createDataFrame(full, SCHEMAS["encounters"])


def _land(spark, root, k):
    _frame(spark, FILES[k]).coalesce(1).write.parquet(f"{root}/arrival={k:04d}")


@pytest.fixture()
def dirs(tmp_path):
    return {n: str(tmp_path / n) for n in ("src", "ck", "state", "out", "acc", "quar")}


def test_labels_after_restart_equal_batch(spark, dirs):
    _land(spark, dirs["src"], 0)
    run_streaming_labels(spark, dirs["src"], dirs["ck"], dirs["state"], max_files_per_trigger=1)
    _land(spark, dirs["src"], 1)
    _land(spark, dirs["src"], 2)
    got = run_streaming_labels(spark, dirs["src"], dirs["ck"], dirs["state"], max_files_per_trigger=1)
    every = _frame(spark, [r for f in FILES for r in f])
    want = label_admissions(admission_cohort(every)).select(*LABEL_COLUMNS)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    a1 = [r for r in got.collect() if r["Id"] == "a1"][0]
    assert a1["NEXT_ADMISSION"] == T(2020, 1, 20) and a1["READMITTED_30"]


def test_counts_after_restart_are_not_doubled(spark, dirs):
    _land(spark, dirs["src"], 0)
    run_class_counts(spark, dirs["src"], dirs["ck"], dirs["out"])
    _land(spark, dirs["src"], 1)
    run_class_counts(spark, dirs["src"], dirs["ck"], dirs["out"])
    _land(spark, dirs["src"], 2)
    got = {r["ENCOUNTERCLASS"]: r["encounter_count"]
           for r in run_class_counts(spark, dirs["src"], dirs["ck"], dirs["out"]).collect()}
    assert got == {"inpatient": 5, "emergency": 2, "Inpatient": 1}


def test_intake_quarantines_and_never_repeats(spark, dirs):
    patients = spark.createDataFrame([("p1",), ("p2",), ("p3",)], "Id string")
    _land(spark, dirs["src"], 0)
    _land(spark, dirs["src"], 1)
    run_encounter_ingest(spark, dirs["src"], patients, dirs["ck"], dirs["acc"], dirs["quar"], 1)
    _land(spark, dirs["src"], 2)
    accepted = run_encounter_ingest(spark, dirs["src"], patients, dirs["ck"], dirs["acc"], dirs["quar"], 1)
    ids = sorted(r["Id"] for r in accepted.collect())
    assert ids == ["a1", "a2", "a3", "b1", "b2", "b3"]
    quarantined = spark.read.parquet(dirs["quar"])
    reasons = {r["Id"]: sorted(r["reasons"]) for r in quarantined.collect()}
    assert reasons == {"c1": ["start_missing"], "c2": ["stop_before_start"],
                       "d1": ["class_missing", "unknown_patient"]}
    assert quarantined.where(F.col("Id").isin(ids)).count() == 0
