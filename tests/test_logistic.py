"""The weighted L2 logistic fit matches a direct NumPy solution of the same objective."""

import numpy as np
from pyspark.sql import functions as F

from carepath.operators.models import fit_logistic, score


def _newton(x, y, w, iters=50):
    n, d = x.shape
    xb = np.hstack([x, np.ones((n, 1))])
    beta = np.zeros(d + 1)
    reg = np.eye(d + 1)
    reg[d, d] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xb @ beta))
        grad = xb.T @ (w * (p - y)) + reg @ beta
        hess = (xb * (w * p * (1 - p))[:, None]).T @ xb + reg
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_matches_numpy(spark):
    rng = np.random.default_rng(4)
    n = 400
    x = rng.normal(size=(n, 3))
    y = (rng.random(n) < 1 / (1 + np.exp(-(x @ [1.0, -0.5, 0.2] - 0.8)))).astype(int)
    n1 = int(y.sum())
    weights = {0: n / (2 * (n - n1)), 1: n / (2 * n1)}
    w = np.array([weights[v] for v in y])
    rows = [(f"r{i}", int(y[i]), [float(v) for v in x[i]]) for i in range(n)]
    df = spark.createDataFrame(rows, "Id string, label int, scaled array<double>")
    wdf = spark.createDataFrame([(0, weights[0]), (1, weights[1])], "label int, weight double")
    model = fit_logistic(df, wdf, n)
    got = {r["Id"]: r["score"] for r in score(model, df, "scaled").collect()}
    beta = _newton(x, y, w)
    want = 1 / (1 + np.exp(-(np.hstack([x, np.ones((n, 1))]) @ beta)))
    for i in range(n):
        assert abs(got[f"r{i}"] - want[i]) <= 1e-4 * max(want[i], 1e-12)
    assert df.where(F.col("label") == 1).count() == n1
