"""Shapley values of a small boosted model against an average over all orders of the features."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from carepath.operators.explain import explain_scores, leaf_tables, stored_trees
from carepath.operators.models import fit_boosted, score

NAMES = ("a", "b", "c", "d")


@pytest.fixture(scope="module")
def fitted(spark, tmp_path_factory):
    """A model on made-up rows in which b repeats along paths and d says nothing."""
    rng = np.random.default_rng(3)
    x = np.round(rng.normal(size=(400, 4)), 1)
    x[:, 3] = 1
    y = (x[:, 0] * x[:, 1] + x[:, 2] > 0.2).astype(int)
    rows = spark.createDataFrame([(f"r{k}", v.tolist(), int(t)) for k, (v, t) in enumerate(zip(x, y))],
                                 "Id string, features array<double>, label int")
    model = fit_boosted(rows, rounds=4, max_depth=4)
    path = str(tmp_path_factory.mktemp("models") / "boosted")
    model.write().save(path)
    return rows, model, stored_trees(spark, path)


def _expected(nodes, x, known, at=0):
    node = nodes[at]
    if node["leftChild"] < 0:
        return node["prediction"]
    left, right = node["leftChild"], node["rightChild"]
    feature = node["split"]["featureIndex"]
    if feature in known:
        return _expected(nodes, x, known, left if x[feature] <= node["split"]["leftCategoriesOrThreshold"][0] else right)
    return sum(nodes[k]["rawCount"] / node["rawCount"] * _expected(nodes, x, known, k) for k in (left, right))


def test_contributions_match_all_orders(fitted):
    rows, model, trees = fitted
    tables = leaf_tables(trees, model.treeWeights)
    scored = score(model, rows, "features", keep=("Id", "features"))
    found = explain_scores(scored, tables, NAMES).collect()
    assert len(found) == 4 * 400
    by_id = {}
    for r in found:
        by_id.setdefault(r["Id"], {})[r["feature"]] = r
    output = lambda x, known: 2 * sum(w * _expected(t, x, known) for t, w in zip(trees, model.treeWeights))
    for row in rows.limit(12).collect():
        own = by_id[row["Id"]]
        for k, name in enumerate(NAMES):
            changes = []
            for order in itertools.permutations(range(4)):
                before = set(order[:order.index(k)])
                changes.append(output(row["features"], before | {k}) - output(row["features"], before))
            assert own[name]["contribution"] == pytest.approx(np.mean(changes), abs=1e-9)
        assert own["a"]["base_value"] == pytest.approx(output(row["features"], set()))
    for own in by_id.values():
        total = own["a"]["base_value"] + sum(r["contribution"] for r in own.values())
        assert total == pytest.approx(math.log(own["a"]["score"] / (1 - own["a"]["score"])), abs=1e-6)
        assert own["d"]["contribution"] == 0


def test_no_rows(fitted):
    rows, model, trees = fitted
    none = score(model, rows.where(F.lit(False)), "features", keep=("Id", "features"))
    assert explain_scores(none, leaf_tables(trees, model.treeWeights), NAMES).count() == 0
