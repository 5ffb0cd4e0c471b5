"""Shapley values of boosted trees: how much each feature moved a row's score.

The expected output of a set of known features follows the row's own branch at
splits on known features and averages both branches, weighted by training rows,
at the others.  Along the path to one leaf this is a product over the path's
features, so that the Shapley values of a leaf depend only on which of its few
features a row meets.  They are computed once for every leaf and every such
pattern.  A row then looks up its pattern at each leaf and adds up the entries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from .prepare import VECTOR_COLUMNS

ROWS_AT_ONCE = 64
MAX_PATH_FEATURES = 8


def stored_trees(spark: SparkSession, model_path: str) -> list[list[Row]]:
    """Nodes of each tree of a saved tree model, in order of their ids.

    Their number depends on the model's settings only: at most ``2 ** (depth + 1)`` per tree.
    """
    trees: dict[int, list[Row]] = {}
    for row in spark.read.parquet(f"{model_path}/data").orderBy("treeID", "nodeData.id").collect():
        trees.setdefault(row["treeID"], []).append(row["nodeData"])
    return [trees[k] for k in sorted(trees)]


def _leaves(nodes: list[Row], scale: float) -> Iterator[tuple[float, dict[int, tuple[float, float, float]]]]:
    """Value of each leaf and, per feature on its path, the bounds (low, high] it must meet and the share of rows that do."""
    waiting = [(0, {})]
    while waiting:
        at, path = waiting.pop()
        node = nodes[at]
        if node["leftChild"] < 0:
            yield node["prediction"] * scale, path
            continue
        feature, cut = node["split"]["featureIndex"], node["split"]["leftCategoriesOrThreshold"][0]
        low, high, share = path.get(feature, (-math.inf, math.inf, 1.0))
        for child, bounds in ((node["leftChild"], (low, min(high, cut))), (node["rightChild"], (max(low, cut), high))):
            waiting.append((child, path | {feature: (*bounds, share * nodes[child]["rawCount"] / node["rawCount"])}))


def leaf_tables(trees: Sequence[list[Row]], weights: Sequence[float]) -> dict[str, np.ndarray]:
    """Bounds of every leaf's features and the Shapley values of each pattern of bounds met, in log-odds.

    Boosted trees for classes give ``log-odds = 2 * weighted sum of the trees``.
    """
    leaves = [leaf for nodes, weight in zip(trees, weights) for leaf in _leaves(nodes, 2.0 * weight)]
    width = max([1, *[len(path) for _, path in leaves]])
    if width > MAX_PATH_FEATURES:
        raise ValueError(f"paths with {width} features need tables that are too large; at most {MAX_PATH_FEATURES} are supported")
    # Shorter paths are filled up with a feature that every row meets; it gets nothing and changes no other's value.
    value = np.array([v for v, _ in leaves])
    filled = [[*((f, *b) for f, b in path.items()), *[(0, -math.inf, math.inf, 1.0)] * (width - len(path))] for _, path in leaves]
    feature, low, high, share = np.moveaxis(np.array(filled), 2, 0)
    met = (np.arange(1 << width)[:, None] >> np.arange(width)) & 1
    values = np.empty((len(leaves), 1 << width, width))
    for j in range(width):
        # Coefficient s: the sum over all sets of s other known features of the product of their factors.
        sums = np.zeros((width, len(leaves), 1 << width))
        sums[0] = 1
        for k in set(range(width)) - {j}:
            known = np.concatenate([np.zeros_like(sums[:1]), sums[:-1] * met[:, k]])
            sums = sums * share[:, k, None] + known
        chances = np.array([math.factorial(s) * math.factorial(width - s - 1) / math.factorial(width) for s in range(width)])
        values[:, :, j] = value[:, None] * (met[:, j] - share[:, j, None]) * np.tensordot(chances, sums, 1)
    return {"feature": feature.astype(np.int64), "low": low, "high": high, "values": values,
            "base": np.array([np.sum(value * share.prod(axis=1))])}


def shapley_values(x: np.ndarray, tables: dict[str, np.ndarray]) -> np.ndarray:
    """Contribution of each feature (column) to the log-odds of each row of ``x``."""
    feature, leaves = tables["feature"], np.arange(len(tables["feature"]))
    order = np.argsort(feature.reshape(-1), kind="stable")
    present, firsts = np.unique(feature.reshape(-1)[order], return_index=True)
    out = np.zeros(x.shape)
    for at in range(0, len(x), ROWS_AT_ONCE):
        own = x[at:at + ROWS_AT_ONCE, feature]
        pattern = ((own > tables["low"]) & (own <= tables["high"])) @ (1 << np.arange(feature.shape[1]))
        found = tables["values"][leaves, pattern].reshape(len(own), -1)[:, order]
        out[at:at + ROWS_AT_ONCE, present] = np.add.reduceat(found, firsts, axis=1)
    return out


def explain_scores(scored: DataFrame, tables: dict[str, np.ndarray], names: Sequence[str] = VECTOR_COLUMNS) -> DataFrame:
    """``Id``, ``feature``, ``contribution``, ``base_value`` and ``score``: one row per row of ``scored`` and feature.

    ``scored`` has ``Id``, the array ``features`` and ``score``.
    """
    shared = scored.sparkSession.sparkContext.broadcast(tables)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, len(names))
            found = shapley_values(x, shared.value)
            lists = pa.ListArray.from_arrays(np.arange(0, found.size + 1, len(names), dtype=np.int32), found.reshape(-1))
            yield pa.RecordBatch.from_arrays([batch.column("Id"), batch.column("score"), lists], ["Id", "score", "values"])

    found = scored.select("Id", "features", "score").mapInArrow(run, "Id string, score double, values array<double>")
    pairs = F.arrays_zip(F.array(*map(F.lit, names)).alias("feature"), F.col("values").alias("contribution"))
    return found.select("Id", "score", F.explode(pairs).alias("p")).select(
        "Id", "p.feature", "p.contribution", F.lit(float(tables["base"][0])).alias("base_value"), "score")
