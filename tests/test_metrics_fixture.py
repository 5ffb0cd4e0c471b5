"""Evaluation reports on eight hand-checked scores."""

import pytest

from carepath.operators import evaluation as EV

SCORES = [(1, 0.9), (0, 0.9), (1, 0.8), (1, 0.6), (0, 0.5), (0, 0.4), (1, 0.4), (0, 0.1)]


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame(SCORES, "label int, score double")


def test_sweep(scored):
    got = sorted((r["threshold"], r["tp"], r["fp"]) for r in EV.threshold_sweep(scored).collect())
    assert got == [(0.1, 4, 4), (0.4, 4, 3), (0.5, 3, 2), (0.6, 3, 1), (0.8, 2, 1), (0.9, 1, 1)]


def test_roc_auc_and_curve(scored):
    sweep = EV.threshold_sweep(scored)
    row = EV.roc_auc(sweep).first()
    assert (row["positives"], row["negatives"]) == (4, 4)
    assert row["roc_auc"] == pytest.approx(0.6875)
    pts = sorted((r["point"], r["fpr"], r["tpr"]) for r in EV.roc_curve(sweep).collect())
    assert [(p, round(f, 6), round(t, 6)) for p, f, t in pts] == [
        (0, 0, 0), (1, 0.25, 0.25), (2, 0.25, 0.75), (3, 0.5, 0.75), (4, 0.75, 1), (5, 1, 1)]


def test_pr_auc_is_anchored_at_precision_one(scored):
    sweep = EV.threshold_sweep(scored)
    assert EV.pr_auc(sweep).first()["pr_auc"] == pytest.approx(0.656845, abs=1e-6)
    curve = EV.pr_curve(sweep).collect()
    assert len(curve) == 7
    assert [r for r in curve if r["threshold"] is None][0]["precision"] == 1.0


def test_confusion_and_report(scored):
    cells = EV.confusion_counts(EV.predictions(scored))
    cm = {(r["actual"], r["predicted"]): r["cell_count"] for r in EV.confusion_matrix(cells).collect()}
    assert cm == {(0, 0): 2, (0, 1): 2, (1, 0): 1, (1, 1): 3}
    rep = {r["row_name"]: r for r in EV.classification_report(cells).collect()}
    assert (round(rep["0"]["precision"], 6), rep["0"]["recall"], round(rep["0"]["f1"], 6), rep["0"]["support"]) \
        == (0.666667, 0.5, 0.571429, 4)
    assert (rep["1"]["precision"], rep["1"]["recall"], round(rep["1"]["f1"], 6)) == (0.6, 0.75, 0.666667)
    assert rep["accuracy"]["f1"] == 0.625 and rep["accuracy"]["precision"] is None
    macro = rep["macro avg"]
    assert (round(macro["precision"], 6), macro["recall"], round(macro["f1"], 6)) == (0.633333, 0.625, 0.619048)


def test_missing_class_gives_null_auc_and_empty_curve(spark):
    only_pos = spark.createDataFrame([(1, 0.3), (1, 0.7)], "label int, score double")
    sweep = EV.threshold_sweep(only_pos)
    assert EV.roc_auc(sweep).first()["roc_auc"] is None
    assert EV.roc_curve(sweep).count() == 0
    only_neg = spark.createDataFrame([(0, 0.3)], "label int, score double")
    assert EV.pr_auc(EV.threshold_sweep(only_neg)).first()["pr_auc"] is None
    assert EV.pr_curve(EV.threshold_sweep(only_neg)).count() == 0


def test_grouped_evaluation_matches_single(spark, scored):
    from pyspark.sql import functions as F
    two = scored.withColumn("model", F.lit("a")).unionByName(scored.withColumn("model", F.lit("b")))
    got = {r["model"]: r["roc_auc"] for r in EV.roc_auc(EV.threshold_sweep(two, ["model"]), ["model"]).collect()}
    assert got == {"a": pytest.approx(0.6875), "b": pytest.approx(0.6875)}


def test_binned_auc_close_to_exact(spark):
    import random
    rng = random.Random(3)
    rows = [(int(rng.random() < 0.3 + 0.4 * s), s) for s in (rng.random() for _ in range(3000))]
    df = spark.createDataFrame(rows, "label int, score double")
    exact = EV.roc_auc(EV.threshold_sweep(df)).first()["roc_auc"]
    approx = EV.binned_roc_auc(df).first()
    assert approx["bins"] <= 1000
    assert abs(approx["roc_auc_approx"] - exact) <= 0.01
