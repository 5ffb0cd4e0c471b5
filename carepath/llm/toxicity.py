"""Toxicity scores: a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

Each n-gram's ratio says how much more often toxic than other labelled texts
contain it.  A text is described by the n-grams it contains, each with
its ratio as value, and logistic regression weighs them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import LOWER, byte_ngrams, text_slices

BUCKETS, SIZES = 1 << 18, (4, 5, 6)
# At most so many n-grams are used, and only those whose toxic texts are so many standard deviations off.
FEATURES, LEAST_DEVIATIONS = 8192, 2.5
LABELLED_ROWS = 40_000


def _grams(data: np.ndarray, at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    folded = LOWER[data]
    for size in SIZES:
        yield byte_ngrams(folded, at, size, BUCKETS)


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of each class that contain each n-gram."""
    found = np.zeros((2, BUCKETS + 1), dtype=np.int64)
    for part, data, at in text_slices(batches):
        label = part.column("label").to_numpy(zero_copy_only=False).astype(np.int64)
        found[:, BUCKETS] += np.bincount(label, minlength=2)
        grams = [(np.searchsorted(rows, np.arange(part.num_rows + 1)), bucket) for rows, bucket in _grams(data, at)]
        for row in range(part.num_rows):
            # Assigning through repeated indexes adds one, however often a text repeats an n-gram.
            found[label[row], np.concatenate([bucket[cuts[row]:cuts[row + 1]] for cuts, bucket in grams])] += 1
    found = found.reshape(-1)
    seen = np.flatnonzero(found)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(found[seen])], ["place", "texts"])


def contained(data: np.ndarray, at: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) of each chosen n-gram a row contains, sorted, once each.  ``place`` maps buckets to features."""
    pairs = []
    for rows, bucket in _grams(data, at):
        feature = place[bucket]
        on = feature >= 0
        pairs.append(rows[on] * FEATURES + feature[on])
    return np.divmod(np.unique(np.concatenate(pairs)), FEATURES)


def fit_toxicity(labelled: DataFrame, rows: int = LABELLED_ROWS) -> dict:
    """Fit on ``text`` and ``label`` (1 toxic, 0 not); rows without a label are left out, null texts are empty.

    ``labelled`` should hold at most about ``rows`` rows (see :func:`sample_labels`).
    The n-grams whose counts differ most significantly between the classes are used.  With one class only, every score is that class's share.
    """
    labelled = labelled.where("label IN (0, 1)").select("text", F.col("label").cast("int").alias("label"))
    counts = labelled.mapInArrow(_class_counts, "place bigint, texts bigint").groupBy("place").agg(
        F.sum("texts").alias("texts")).toArrow()
    found = np.zeros(2 * (BUCKETS + 1))
    found[counts["place"].to_numpy()] = counts["texts"].to_numpy()
    found = found.reshape(2, BUCKETS + 1)
    found, size = found[:, :BUCKETS], found[:, BUCKETS:]
    ratios = np.log((found[1] + 1) / (size[1] + 2)) - np.log((found[0] + 1) / (size[0] + 2))
    expected = found.sum(axis=0) * size[1] / max(size.sum(), 1)
    clear = np.abs(found[1] - expected) / np.sqrt(expected + 1)
    chosen = np.argsort(-clear, kind="stable")[:FEATURES]
    chosen = np.sort(chosen[clear[chosen] >= LEAST_DEVIATIONS])
    place = np.full(BUCKETS, -1, dtype=np.int64)
    place[chosen] = np.arange(len(chosen))

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, at in text_slices(batches):
            row, feature = contained(data, at, place)
            cuts = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([part.column("label"), pa.ListArray.from_arrays(
                pa.array(cuts), pa.array(feature.astype(np.int32)))], ["label", "features"])

    scale = np.zeros(FEATURES)
    scale[:len(chosen)] = ratios[chosen]
    vector = F.udf(lambda found: SparseVector(FEATURES, found, scale[found]), VectorUDT())
    points = labelled.mapInArrow(featurise, "label int, features array<int>").select("label", vector("features").alias("features"))
    points = points.persist()
    totals = dict(map(tuple, points.groupBy("label").count().collect()))
    if len(totals) < 2:
        share = min(max(float(totals.get(1, 0) > 0), 1e-6), 1 - 1e-6)
        weights, bias = np.zeros(FEATURES), float(np.log(share / (1 - share)))
    else:
        fitted = LogisticRegression(regParam=0.1 / sum(totals.values()), maxIter=50, standardization=False).fit(points)
        weights, bias = fitted.coefficients.toArray() * scale, float(fitted.intercept)
    points.unpersist()
    return {"place": place.astype(np.int16), "weights": weights, "bias": bias}


def sample_labels(labels: DataFrame, rows: int = LABELLED_ROWS) -> DataFrame:
    """About ``rows`` of the labels at most, chosen by a hash of ``doc_id``, so that they can be broadcast."""
    n = labels.count()
    return labels if n <= rows else labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int((1 << 30) * rows / n))


def _scores(data: np.ndarray, at: np.ndarray, fitted: dict) -> np.ndarray:
    row, feature = contained(data, at, fitted["place"])
    total = fitted["bias"] + np.bincount(row, fitted["weights"][feature], minlength=len(at) - 1)
    return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def drop_toxic(docs: DataFrame, model: dict) -> DataFrame:
    """The rows of ``docs`` that score below 0.5, all columns as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, at in text_slices(batches):
            yield part.filter(pa.array(_scores(data, at, shared.value) < 0.5))

    return docs.mapInArrow(run, docs.schema)


def score_toxicity(docs: DataFrame, model: dict, keep: dict[str, Column] | None = None) -> DataFrame:
    """``doc_id``, the columns of ``keep``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5) for every row.

    Null texts score as empty ones: by the intercept alone.
    """
    rows = docs.select(F.col("doc_id").alias("doc_id"), *[c.alias(k) for k, c in (keep or {}).items()], F.col("text").alias("_text"))
    kept = [f for f in rows.schema if f.name != "_text"]
    others = [f.name for f in kept]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, at in text_slices(batches, "_text"):
            score = _scores(data, at, shared.value)
            yield pa.RecordBatch.from_arrays([part.column(c) for c in others]
                                             + [pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                                             [*others, "score", "predicted"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return rows.mapInArrow(run, f"{schema}, score double, predicted int")
