"""Encounters that arrive again, crowded scores, other time zones and results that outlive later jobs."""

import datetime as dt

from carepath.operators import evaluation as EV
from carepath.operators.cohort import admission_cohort, label_admissions
from carepath.operators.features import prior_admission_counts
from carepath.plans import queries
from carepath.plans.incremental import current_feature_table, merge_encounter_batch
from carepath.streaming.labels import current_labels, relabel_batch

from .test_incremental import _frames

T = dt.datetime

# Made-up encounters: a0 is discharged later, a1 leaves the cohort, b0 turns out to be another patient's,
# the last batch but one has no admission.
BATCHES = [
    [("a0", T(2019, 1, 1), None, "p1", "inpatient"), ("a1", T(2019, 1, 9), T(2019, 1, 10), "p1", "inpatient"),
     ("a2", T(2019, 1, 20), T(2019, 1, 21), "p1", "emergency"), ("b0", T(2019, 3, 1), T(2019, 3, 2), "p2", "inpatient")],
    [("a0", T(2019, 1, 1), T(2019, 1, 3), "p1", "inpatient"), ("a1", T(2019, 1, 9), T(2019, 1, 10), "p1", "wellness")],
    [("x", T(2019, 5, 1), T(2019, 5, 1), "p1", "wellness")],
    [("b0", T(2019, 3, 1), T(2019, 3, 2), "p1", "inpatient")],
]
FINAL = [BATCHES[1][0], BATCHES[0][2], BATCHES[3][0]]


def test_labels_follow_corrected_encounters(spark, tmp_path):
    enc = _frames(spark)[0]
    for start in (0, 2):
        state = str(tmp_path / f"state{start}")
        batches = BATCHES[start:start + 1] + BATCHES[:] if start else BATCHES
        for i, rows in enumerate(batches):
            relabel_batch(spark, enc(rows), i, state)
        relabel_batch(spark, enc(batches[-1]), len(batches) - 1, state)
        columns = ["Id", "PATIENT", "NEXT_ADMISSION", "DAYS_TO_NEXT", "READMITTED_30"]
        expected = label_admissions(admission_cohort(enc(FINAL))).select(*columns)
        assert sorted(map(tuple, current_labels(spark, state).collect())) == sorted(map(tuple, expected.collect()))


def test_feature_table_follows_corrected_encounters(spark, tmp_path):
    from carepath.operators import features as FT
    enc, *children = _frames(spark)
    state = str(tmp_path / "state")
    for i, rows in enumerate(BATCHES):
        merge_encounter_batch(spark, state, i, enc(rows), *children)
    full = FT.build_feature_table(admission_cohort(enc(FINAL)), *children)
    assert sorted(map(tuple, current_feature_table(spark, state).collect())) == sorted(map(tuple, full.collect()))


def test_clock_changes_do_not_count(spark):
    """02:30 on 8 March 2020 does not exist in New York; 23.5 hours pass by the clock on the wall."""
    enc = _frames(spark)[0]
    rows = enc([("a", T(2020, 3, 6), T(2020, 3, 7, 3), "p", "inpatient"), ("b", T(2020, 3, 8, 2, 30), T(2020, 3, 9, 2), "p", "inpatient"),
                ("c", T(2020, 4, 7, 2, 30), None, "p", "inpatient")])
    zone = spark.conf.get("spark.sql.session.timeZone")
    found = []
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            labels = label_admissions(admission_cohort(rows)).select("Id", "DAYS_TO_NEXT", "READMITTED_30")
            counts = prior_admission_counts(admission_cohort(rows))
            found.append((sorted(map(tuple, labels.collect())), sorted(map(str, counts.collect()))))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found[0] == found[1]
    assert found[0][0] == [("a", 0, False), ("b", 29, True)]


def test_binned_area_with_crowded_scores(spark):
    rows = [(int((k * 7919) % 100 < k / 120), h / (h + 2)) for k, h in enumerate(range(2000, 12001))]
    scored = spark.createDataFrame(rows, "label int, score double")
    exact = EV.roc_auc(EV.threshold_sweep(scored)).first()["roc_auc"]
    binned = EV.binned_roc_auc(scored).first()
    assert binned["bins"] <= 1000 and abs(binned["roc_auc_approx"] - exact) <= 0.01 and exact > 0.7


def test_results_outlive_later_jobs(spark, sf001):
    features = queries.feature_table(spark, sf001)
    codes = queries.encoded_features(spark, sf001)
    assert features.join(codes, "Id").count() == features.count() > 0
