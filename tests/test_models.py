"""Held-out quality of the tree models on a planted signal.

The admissions below are synthetic: readmission is drawn with probability
sigmoid(-4 + 0.03 * age + 0.8 * prior admissions in 365 days).
"""

import numpy as np
import pytest
from pyspark.sql import functions as F

from carepath.operators import evaluation as EV
from carepath.operators import models as MD
from carepath.operators.models import fit_boosted, fit_forest, importances, score
from carepath.operators.prepare import class_weights, stratified_split


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(42)
    n = 3000
    x = rng.normal(size=(n, 17))
    x[:, 0] = rng.uniform(20, 90, n)
    x[:, 5] = rng.poisson(1.5, n)
    p = 1 / (1 + np.exp(-(-4 + 0.03 * x[:, 0] + 0.8 * x[:, 5])))
    y = (rng.random(n) < p).astype(int)
    rows = [(f"a{i}", int(y[i]), [float(v) for v in x[i]], float(p[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "Id string, label int, features array<double>, truth double")
    return stratified_split(df).persist()


def _auc(scored):
    return EV.roc_auc(EV.threshold_sweep(scored)).first()["roc_auc"]


def test_trees_recover_planted_signal(spark, planted):
    train, test = planted.where("split = 'train'"), planted.where("split = 'test'")
    oracle = _auc(test.select("label", F.col("truth").alias("score")))
    forest = fit_forest(train, class_weights(planted), num_trees=30)
    boosted = fit_boosted(train, rounds=20)
    for model in (forest, boosted):
        auc = _auc(score(model, test, "features"))
        assert auc >= oracle - 0.06
    ranked = sorted(importances(spark, forest).collect(), key=lambda r: -r["importance"])
    assert {ranked[0]["feature"], ranked[1]["feature"]} == {"AGE_AT_ADMISSION", "PRIOR_ADMITS_365"}
    assert abs(sum(r["importance"] for r in ranked) - 1.0) < 1e-9


def test_forest_keeps_its_rows_nodes_between_levels(planted):
    """The forest does not walk every tree from the root again at each level, and its trees are the same."""
    rows = MD._with_vector(MD._weighted(planted.where("split = 'train'"), class_weights(planted)), "features").coalesce(1)
    estimator = MD.forest_estimator(num_trees=5, max_depth=6)
    assert estimator.getCacheNodeIds()
    kept, walked = (e.fit(rows) for e in (estimator, estimator.copy({estimator.cacheNodeIds: False})))
    assert [t.toDebugString.split("\n", 1)[1] for t in kept.trees] == [t.toDebugString.split("\n", 1)[1] for t in walked.trees]


def test_fits_go_over_few_partitions(spark, planted, monkeypatch):
    """All rows reach the fit, in no more partitions than there are cores unless these get too large."""
    class Layout:
        def fit(self, rows):
            return rows.rdd.getNumPartitions(), rows.count()

    for name in ("logistic_estimator", "forest_estimator", "boosted_estimator"):
        monkeypatch.setattr(MD, name, lambda *_, **__: Layout())
    cores, total = spark.sparkContext.defaultParallelism, planted.count()
    scattered, weights = planted.repartition(40), class_weights(planted)

    def layouts():
        return {MD.fit_logistic(scattered, weights, total, features_col="features"), MD.fit_forest(scattered, weights), MD.fit_boosted(scattered)}

    assert layouts() == {(cores, total)}
    monkeypatch.setattr(MD, "ROWS_PER_TASK", total // 10)
    assert layouts() == {(10, total)}


def test_uneven_rows_are_dealt_evenly(spark, monkeypatch):
    """No task of a fit gets much more than its share of a larger input, and a rerun deals and orders it the same way."""
    class Layout:
        def fit(self, rows):
            return [tuple(r) for r in rows.select(F.spark_partition_id(), "label", F.col("features")[0]).collect()]

    monkeypatch.setattr(MD, "boosted_estimator", lambda **_: Layout())
    rows = spark.range(0, 24_000, 1, 1).union(spark.range(24_000, 25_000, 1, 7)).select(
        (F.col("id") % 2).cast("int").alias("label"), F.array(F.hash("id").cast("double")).alias("features"))
    found = MD.fit_boosted(rows)
    sizes = np.bincount([part for part, *_ in found])
    assert (len(sizes), sizes.sum()) == (spark.sparkContext.defaultParallelism, 25_000)
    assert sizes.max() <= 1.05 * sizes.mean()
    assert MD.fit_boosted(rows) == found
