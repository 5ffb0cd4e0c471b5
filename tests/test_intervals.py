"""Bootstrap intervals of ROC areas on a planted signal."""

import numpy as np
import pytest

from carepath.operators.intervals import Sweep, _summary, auc_intervals, draws

SCHEMA = "model string, Id string, label int, score double"


def test_intervals_cover_the_true_area():
    """Scores of the classes are normal and one deviation apart, so that the true area is 0.7602."""
    rng, covered = np.random.default_rng(5), 0
    for _ in range(200):
        labels = np.repeat([0, 1], 80)
        scores = rng.normal(size=160) + labels
        order = np.argsort(-scores)
        sweep = Sweep(301)
        for part in np.split(order, 4):
            sweep.add(scores[part], labels[part], draws(rng.integers(0, 1 << 62, 40), 300))
        sweep.close()
        _, _, _, _, lower, upper, _ = _summary({"m": np.array([sweep.positives, sweep.negatives, sweep.area])})[0]
        covered += lower <= 0.7602 <= upper
    assert covered >= 180


def test_areas_and_shares(spark):
    rng = np.random.default_rng(2)
    labels = rng.integers(0, 2, 400)
    values = {"good": np.round(labels + rng.normal(size=400), 1), "copy": None, "poor": np.round(rng.normal(size=400), 1)}
    values["copy"] = values["good"]
    rows = [(m, f"r{k}", int(labels[k]), float(v[k])) for m, v in values.items() for k in range(400)]
    found = {r["model"]: r for r in auc_intervals(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    for name, v in values.items():
        steps = np.sign(v[labels == 1][:, None] - v[labels == 0])
        assert found[name]["roc_auc"] == pytest.approx((steps + 1).mean() / 2)
        assert found[name]["lower"] < found[name]["roc_auc"] < found[name]["upper"]
        assert (found[name]["positives"], found[name]["negatives"]) == (labels.sum(), 400 - labels.sum())
    assert found["good"]["best_share"] == found["copy"]["best_share"] == pytest.approx(0.5, abs=0.01)
    assert sum(r["best_share"] for r in found.values()) == pytest.approx(1)
    again = auc_intervals(spark.createDataFrame(rows[::-1], SCHEMA)).collect()
    assert {r["model"]: r["lower"] for r in again} == pytest.approx({m: r["lower"] for m, r in found.items()})


def test_one_class_or_no_rows(spark):
    assert auc_intervals(spark.createDataFrame([], SCHEMA)).count() == 0
    assert tuple(auc_intervals(spark.createDataFrame([("m", "a", 1, 0.5)], SCHEMA)).first()) == ("m", 1, 0, None, None, None, None)
