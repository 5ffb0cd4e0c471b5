"""Bootstrap intervals of ROC areas, with all resamples in one pass over the sorted scores.

Every row gets a Poisson weight for each resample, drawn from a hash of its ``Id``.  All
models share these draws, and a rerun repeats them.  A task walks through a stretch of
the scores from the top and keeps three numbers per resample: the weight of
each class and the area so far.  The stretches are put together at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESAMPLES, SEED = 1000, 42
STRETCHES = 64
_ROWS_AT_ONCE = 64  # so that their draws fit into a core's cache
# Chances that a Poisson variable of mean 1 is at most 0, 1, 2 and so on.
_AT_MOST = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])


def draws(hashes: np.ndarray, resamples: int) -> np.ndarray:
    """How often each resample has each row; one more column in front has every row once."""
    x = hashes.astype(np.uint64)[:, None] + np.arange(1, resamples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    times = np.searchsorted(_AT_MOST, (x >> np.uint64(11)) / float(1 << 53))
    return np.concatenate([np.ones((len(x), 1)), times], axis=1)


class Sweep:
    """Weights of both classes and the area below the curve, by resample, of rows that come with falling scores."""

    def __init__(self, columns: int):
        self.positives, self.negatives, self.area = np.zeros((3, columns))
        self.tied, self.score = np.zeros((2, columns)), None

    def add(self, scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> None:
        if scores[0] != self.score:
            self.close()
        firsts = np.flatnonzero(np.diff(scores, prepend=np.nan) != 0)
        positive = np.add.reduceat(weights * (labels == 1)[:, None], firsts)
        negative = np.add.reduceat(weights, firsts) - positive
        positive[0] += self.tied[0]
        negative[0] += self.tied[1]
        # More rows may share the last score, so it waits.
        self.tied, self.score = np.array([positive[-1], negative[-1]]), scores[-1]
        positive, negative = positive[:-1], negative[:-1]
        self.area += (negative * (self.positives + np.cumsum(positive, axis=0) - positive / 2)).sum(axis=0)
        self.positives += positive.sum(axis=0)
        self.negatives += negative.sum(axis=0)

    def close(self) -> None:
        """Count the rows that share the latest score; a tie is half a hit."""
        positive, negative = self.tied
        self.area += negative * (self.positives + positive / 2)
        self.positives += positive
        self.negatives += negative
        self.tied = np.zeros_like(self.tied)


def _summary(models: dict[str, np.ndarray]) -> list[tuple]:
    """Result rows from each model's (positives, negatives, area) by resample, the plain test rows first."""
    rows, areas = [], {}
    for name, (positives, negatives, area) in sorted(models.items()):
        if positives[0] and negatives[0]:
            both = positives * negatives > 0
            areas[name] = np.where(both, area / np.where(both, positives * negatives, 1), np.nan)
    drawn = np.array([a[1:][~np.isnan(a[1:])] for a in areas.values()])
    best = drawn == drawn.max(axis=0) if drawn.size else drawn
    for k, name in enumerate(areas):
        positives, negatives, _ = models[name]
        limits = [float(v) for v in np.quantile(drawn[k], (0.025, 0.975))] if drawn.size else [None, None]
        share = float((best[k] / best.sum(axis=0)).mean()) if drawn.size else None
        rows.append((name, int(positives[0]), int(negatives[0]), float(areas[name][0]), *limits, share))
    return rows + [(name, int(m[0][0]), int(m[1][0]), None, None, None, None) for name, m in models.items() if name not in areas]


def auc_intervals(scores: DataFrame, resamples: int = RESAMPLES, seed: int = SEED) -> DataFrame:
    """ROC area of each model with its 95 % bootstrap interval, and the share of resamples in which it is the best.

    ``scores`` has ``model``, ``Id``, ``label`` and ``score``, with the same rows for every
    model.  Resamples without one of the classes do not count; models that tie share a
    resample.  Without one of the classes in the rows themselves, areas and shares are null.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sweeps: dict[str, Sweep] = {}
        top: dict[str, float] = {}
        for batch in batches:
            models, columns = np.array(batch.column("model").to_pylist()), [batch.column(n).to_numpy() for n in ("score", "label", "hash")]
            for name in np.unique(models) if len(models) else ():
                own = np.flatnonzero(models == name)
                for part in np.split(own, range(_ROWS_AT_ONCE, len(own), _ROWS_AT_ONCE)):
                    score, label, hashes = (c[part] for c in columns)
                    top.setdefault(name, score[0])
                    sweeps.setdefault(name, Sweep(resamples + 1)).add(score, label, draws(hashes, resamples))
        for name, sweep in sweeps.items():
            sweep.close()
            yield pa.RecordBatch.from_arrays([pa.array([str(name)]), pa.array([float(top[name])]), *[
                pa.array([v.tolist()]) for v in (sweep.positives, sweep.negatives, sweep.area)]], ["model", "top", "positives", "negatives", "area"])

    ranged = (scores.select("model", F.col("score").cast("double"), F.col("label").cast("int"), F.xxhash64(F.lit(seed), "Id").alias("hash"))
              .repartitionByRange(STRETCHES, "model", F.desc("score")).sortWithinPartitions("model", F.desc("score")))
    # At most one row per stretch and one more per model.
    parts = ranged.mapInArrow(run, "model string, top double, positives array<double>, negatives array<double>, area array<double>").collect()
    models: dict[str, np.ndarray] = {}
    for r in sorted(parts, key=lambda r: -r["top"]):
        total = models.setdefault(r["model"], np.zeros((3, resamples + 1)))
        positives, negatives, area = (np.array(r[n]) for n in ("positives", "negatives", "area"))
        total += positives, negatives, area + negatives * total[0]
    return scores.sparkSession.createDataFrame(
        _summary(models), "model string, positives bigint, negatives bigint, roc_auc double, lower double, upper double, best_share double")
