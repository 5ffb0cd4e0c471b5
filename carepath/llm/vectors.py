"""Columns of vectors as numpy matrices, and the best matches of many queries at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LARGEST = 1 << 27


def whole_vectors(rows: DataFrame, vector: str, width: int) -> DataFrame:
    """Rows whose ``vector`` has exactly ``width`` components, none of them null, infinite or not a number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return rows.where((F.size(vector) == width) & finite)


def once_per_id(rows: DataFrame, key: str, *columns: str) -> DataFrame:
    """One row for each non-null ``key``; of repeated ones the smallest in the order of ``columns``."""
    return (rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(F.struct(*columns)).alias("kept"))
            .select(key, "kept.*"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of lists as a matrix with one row per list."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def scaled(values: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component as 64-bit integers."""
    found = np.floor(values.astype(np.float64) * scale)
    if found.size and np.abs(found).max() > LARGEST:
        raise ValueError(f"components times {scale} must lie within {LARGEST} of zero, so that sums of squares fit 64 bits")
    return found.astype(np.int64)


def id_share(key: Column, wanted: int, rows: int) -> Column:
    """Whether a row belongs to a sample of about ``wanted`` of ``rows`` rows, chosen by the hash of its key."""
    return F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 53)) < min(wanted / max(rows, 1), 1.0) * float(1 << 53)


def first_of(found: DataFrame, group: list[str], k: int, score: str, key: str) -> DataFrame:
    """The ``k`` rows of each group with the highest scores, ties to the smaller key, numbered from 1 as ``rank``."""
    order = Window.partitionBy(*group).orderBy(F.desc(score), key)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


class Best:
    """The ``k`` highest scores of each of ``n`` queries so far and whose they are; ties go to the smaller id."""

    def __init__(self, n: int, k: int, kind: type = np.float64):
        self.nothing = -np.inf if kind is np.float64 else np.iinfo(kind).min
        self.scores = np.full((n, k), self.nothing, dtype=kind)
        self.ids = np.full((n, k), np.iinfo(np.int64).max)

    def offer(self, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray | None = None) -> None:
        """Take in ``scores[candidate, query]`` of new candidates, where ``allowed``."""
        last, last_id = self.scores[:, -1], self.ids[:, -1]
        better = (scores > last) | ((scores == last) & (ids[:, None] < last_id))
        row, query = np.nonzero(better if allowed is None else better & allowed)
        if not len(row):
            return
        k, changed = self.ids.shape[1], np.unique(query)
        owner = np.concatenate([np.repeat(changed, k), query])
        score = np.concatenate([self.scores[changed].reshape(-1), scores[row, query]])
        found = np.concatenate([self.ids[changed].reshape(-1), ids[row]])
        # Bitwise complement reverses the order of integers without overflow.
        order = np.lexsort((found, -score if score.dtype.kind == "f" else ~score, owner))
        firsts = np.searchsorted(owner[order], changed)
        kept = order[firsts[:, None] + np.arange(k)]
        self.scores[changed], self.ids[changed] = score[kept], found[kept]

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, id and score of everything found."""
        query, place = np.nonzero(self.scores != self.nothing)
        return query, self.ids[query, place], self.scores[query, place]
