"""Laws of the model jobs on the sample tables.  All jobs share one checkpoint folder, and so one fit of each model."""

import datetime
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from carepath.operators import models as MD
from carepath.operators import prepare as PR
from carepath.plans import prediction as P
from carepath.plans import queries as q


def auc(labels, scores):
    labels, scores = np.array(labels), np.array(scores)
    steps = np.sign(scores[labels == 1][:, None] - scores[labels == 0])
    return float((steps + 1).mean() / 2)


@pytest.fixture(scope="module")
def scores(spark, sf001):
    """Test-set (label, score) by model and Id."""
    found = {}
    for r in q.model_scores(spark, sf001).collect():
        found.setdefault(r["model"], {})[r["Id"]] = (r["label"], r["score"])
    return found


def test_split_and_scores_cover_the_admissions(spark, sf001, scores):
    sizes = {r["split"]: r for r in q.split_summary(spark, sf001).collect()}
    total = sum(r["split_rows"] for r in sizes.values())
    assert sizes["test"]["split_rows"] == math.ceil(total / 5)
    assert set(scores) == set(MD.MODEL_NAMES)
    assert all(len(own) == sizes["test"]["split_rows"] for own in scores.values())
    assert sum(label for label, _ in scores["random_forest"].values()) == sizes["test"]["positives"]
    logistic = q.logistic_scores(spark, sf001).collect()
    assert len({r["Id"] for r in logistic}) == len(logistic) == total
    assert {r["Id"]: r["score"] for r in logistic if r["split"] == "test"} == pytest.approx(
        {k: s for k, (_, s) in scores["logistic_regression"].items()})
    for name, job in (("random_forest", q.forest_scores), ("gradient_boosting", q.boosted_scores)):
        assert {r["Id"]: r["score"] for r in job(spark, sf001).collect()} == pytest.approx({k: s for k, (_, s) in scores[name].items()})


def test_importances(spark, sf001):
    every = sorted(q.forest_importances(spark, sf001).collect(), key=lambda r: (-r["importance"], r["feature"]))
    assert {r["feature"] for r in every} == set(PR.VECTOR_COLUMNS) and sum(r["importance"] for r in every) == pytest.approx(1)
    top = sorted(q.top_features(spark, sf001).collect(), key=lambda r: r["rank"])
    assert [r["feature"] for r in top] == [r["feature"] for r in every[:10]]


def test_scores_at_discharge(spark, sf001):
    found = P.discharge_risk_scores(spark, sf001).collect()
    patients = {r["PATIENT"] for r in q.admission_cohort(spark, sf001).select("PATIENT").collect()}
    assert len(found) == len(patients) and {r["PATIENT"] for r in found} == patients
    assert not {r["Id"] for r in found} & {r["Id"] for r in q.readmission_labels(spark, sf001).select("Id").collect()}
    by_features = {}
    for r in found:
        assert 0 <= r["score"] <= 1 and len(r["features"]) == 17
        assert by_features.setdefault(tuple(r["features"]), r["score"]) == r["score"]


def test_groups_add_up_to_the_test_rows(spark, sf001, scores):
    totals = {}
    for r in P.model_performance_by_group(spark, sf001).collect():
        rows, positives = totals.get((r["model"], r["group_column"]), (0, 0))
        totals[r["model"], r["group_column"]] = rows + r["test_rows"], positives + r["positives"]
    assert totals == {(name, c): (len(own), sum(y for y, _ in own.values())) for name, own in scores.items() for c in ("GENDER", "RACE", "ETHNICITY")}


def test_facilities_add_up_to_the_overall_rate(spark, sf001):
    """Every admission is scored once, by a model that was fitted without it."""
    found = P.risk_adjusted_organization_rates(spark, sf001).collect()
    overall = q.readmission_rate(spark, sf001).first()
    assert sum(r["index_admissions"] for r in found) == overall["index_admissions"]
    assert sum(r["readmissions"] for r in found) == overall["readmissions"]
    assert sum(r["expected"] for r in found) == pytest.approx(overall["readmissions"], rel=0.25)
    assert all(0 <= r["expected"] <= r["index_admissions"] for r in found)


def test_unseen_categories_keep_their_rows(spark):
    schema = "Id string, GENDER string, RACE string, ETHNICITY string"
    codes = PR.category_codes(spark.createDataFrame([("a", "F", "white", "x"), ("b", "M", "asian", "x")], schema))
    rows = spark.createDataFrame([("c", "M", "other", None), ("d", "F", "white", "x")], schema)
    got = PR.encode_categories(rows, codes).select("Id", "GENDER_CODE", "RACE_CODE", "ETHNICITY_CODE").collect()
    assert sorted(map(tuple, got)) == [("c", 1, -1, -1), ("d", 0, 1, 0)]


def test_contributions_add_up_to_the_score(spark, sf001, scores):
    total = {}
    for r in P.boosted_shap_values(spark, sf001).collect():
        total.setdefault(r["Id"], [r["base_value"]]).append(r["contribution"])
        assert r["score"] == pytest.approx(scores["gradient_boosting"][r["Id"]][1])
    assert set(total) == set(scores["gradient_boosting"]) and {len(v) for v in total.values()} == {18}
    for key, parts in total.items():
        score = scores["gradient_boosting"][key][1]
        assert sum(parts) == pytest.approx(math.log(score / (1 - score)), abs=1e-6)


def test_later_encounters_change_no_model(spark, sf001, tmp_path):
    """The second folder has made-up later encounters: half of them are gone, the others last a day longer."""
    cutoff = datetime.datetime(2023, 1, 1)
    later = F.col("START") >= F.lit("2023-01-01").cast("timestamp_ntz")
    encounters = spark.read.parquet(f"{sf001}/encounters.parquet")
    changed = encounters.where(~later | later.isNull() | (F.crc32("Id") % 2 == 0)).withColumn(
        "STOP", F.when(later, F.col("STOP") + F.make_dt_interval(F.lit(1))).otherwise(F.col("STOP")))
    changed.write.parquet(f"{tmp_path}/encounters.parquet")
    for table in ("patients", "conditions", "medications", "procedures"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{sf001}/{table}.parquet")
    found = []
    for folder in (sf001, str(tmp_path)):
        rows = q.FT.zero_filled_features(q.feature_rows(spark, folder, point_in_time=True), extra=("START", "NEXT_ADMISSION"))
        train = P.write_temporal_input(spark, folder, rows).where("split = 'train'")
        trees = MD.fit_boosted(train, rounds=3)
        found.append((sorted(map(tuple, train.select("Id", "label", F.col("features").cast("string")).collect())), trees.toDebugString.split("\n")[1:]))
    assert found[0] == found[1]
    known = {r["Id"] for r in q.readmission_labels(spark, sf001).where((F.col("START") < cutoff) & (F.col("NEXT_ADMISSION") < cutoff)).collect()}
    assert {r[0] for r in found[0][0]} == known
