"""Laws of the reports that have no single exact answer, checked against brute force."""

import math

import pytest
from pyspark.sql import functions as F

from carepath.operators import evaluation as EV
from carepath.plans import queries as q


def test_distinct_patients_estimate_within_bounds(spark, sf001):
    enc = spark.read.parquet(f"{sf001}/encounters.parquet")
    exact = {r["ENCOUNTERCLASS"]: r["n"] for r in enc.where("ENCOUNTERCLASS IS NOT NULL").groupBy("ENCOUNTERCLASS")
             .agg(F.countDistinct("PATIENT").alias("n")).collect()}
    for r in q.distinct_patients_by_class(spark, sf001).collect():
        n = exact[r["ENCOUNTERCLASS"]]
        assert abs(r["patients_approx"] - n) <= (1 if n < 20 else 0.05 * n)


def test_stay_quantiles_within_one_percent_of_rank(spark, sf001):
    stays = {}
    for r in q.stay_calendar(spark, sf001).join(q.readmission_labels(spark, sf001).select("Id"), "Id") \
            .join(spark.read.parquet(f"{sf001}/encounters.parquet").select("Id", "ENCOUNTERCLASS"), "Id").collect():
        if r["LENGTH_OF_STAY"] is not None:
            stays.setdefault(r["ENCOUNTERCLASS"], []).append(r["LENGTH_OF_STAY"])
    for r in q.length_of_stay_quantiles(spark, sf001).collect():
        values = sorted(stays[r["ENCOUNTERCLASS"]])
        assert r["stays"] == len(values)
        for qv, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(qv * len(values))
            lo, hi = values.index(r[col]) + 1, len(values) - values[::-1].index(r[col])
            assert lo - 0.01 * len(values) <= target <= hi + 0.01 * len(values)


def test_scaled_features_have_unit_moments_on_train(spark, sf001):
    scaled = q.scaled_features(spark, sf001).where("split = 'train'")
    width = 17
    row = scaled.select(*[F.avg(F.col("scaled")[j]).alias(f"m{j}") for j in range(width)],
                        *[F.stddev_pop(F.col("scaled")[j]).alias(f"s{j}") for j in range(width)]).first()
    for j in range(width):
        assert abs(row[f"m{j}"]) < 1e-9
        assert row[f"s{j}"] == pytest.approx(1.0, abs=1e-9) or row[f"s{j}"] == pytest.approx(0.0, abs=1e-12)


def test_vectors_follow_feature_order(spark, sf001):
    table = {r["Id"]: r for r in q.feature_table(spark, sf001).collect()}
    for r in q.feature_vectors(spark, sf001).limit(50).collect():
        t = table[r["Id"]]
        assert r["features"][:14] == [float(t[c]) for c in (
            "AGE_AT_ADMISSION", "LENGTH_OF_STAY", "PRIOR_ADMITS_30", "PRIOR_ADMITS_90", "PRIOR_ADMITS_180",
            "PRIOR_ADMITS_365", "HIGH_RISK_CONDITIONS", "TOTAL_CONDITIONS", "TOTAL_MEDICATIONS",
            "POLYPHARMACY", "NUM_PROCEDURES", "DAY_OF_WEEK", "MONTH", "IS_WEEKEND")]
        assert r["label"] == t["READMITTED_30"]


def _trapezoid(points):
    return sum((x1 - x0) * (y1 + y0) / 2 for (x0, y0), (x1, y1) in zip(points, points[1:]))


def test_curve_areas_equal_reported_areas(spark, sf001):
    scores = q._standin(spark, sf001)
    two = scores.withColumn("model", F.lit("a")).unionByName(
        scores.withColumn("model", F.lit("b")).withColumn("score", F.col("score") * 0.5))
    sweep = EV.threshold_sweep(two, ["model"])
    auc = {r["model"]: r["roc_auc"] for r in EV.roc_auc(sweep, ["model"]).collect()}
    pra = {r["model"]: r["pr_auc"] for r in EV.pr_auc(sweep, ["model"]).collect()}
    for m in ("a", "b"):
        roc = sorted((r["point"], r["fpr"], r["tpr"]) for r in EV.roc_curve(sweep, ["model"]).where(F.col("model") == m).collect())
        assert roc[0][1:] == (0.0, 0.0) and roc[-1][1:] == (1.0, 1.0)
        assert _trapezoid([(f, t) for _, f, t in roc]) == pytest.approx(auc[m], abs=1e-12)
        pr = EV.pr_curve(sweep, ["model"]).where(F.col("model") == m).collect()
        pts = sorted(((r["threshold"] if r["threshold"] is not None else math.inf), r["recall"], r["precision"]) for r in pr)
        pts = [(rc, p) for _, rc, p in sorted(pts, key=lambda x: -x[0])]
        assert _trapezoid(pts) == pytest.approx(pra[m], abs=1e-12)
        assert pts[-1][0] == 1.0
