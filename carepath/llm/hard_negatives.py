"""Hard negatives for contrastive training, with exact inner products by the method of the Four Russians.

For every group of eight components an anchor has a table of the sums of all
256 subsets.  A candidate's integers are packed as bit planes: one byte holds one bit
of eight components, and is the index of its subset's sum.  Looking up
all groups of a plane, shifting and adding over the planes gives the full
inner product without a multiplication.

Anchors go through the table of all candidates in blocks of a fixed number, so
that memory does not depend on how many there are.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .vectors import Best, first_of, matrix, once_per_id, scaled, whole_vectors

ANCHORS_AT_ONCE = 2048
_ROWS_AT_ONCE = 128
RESULT = ("anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")


def bit_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Two's complement bits of integers by plane (lowest first) and group of eight columns, packed to bytes."""
    bits = (values[:, None, :] >> np.arange(planes)[None, :, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little")


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """``[group, subset, anchor]``: the sum of an anchor's components over every subset of eight columns."""
    padded = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8)))
    tables = np.zeros((padded.shape[1] // 8, 256, len(anchors)), dtype=padded.dtype)
    for bit in range(8):
        tables[:, 1 << bit:2 << bit] = tables[:, :1 << bit] + padded[:, bit::8].T[:, None]
    return tables


def inner_products(packed: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Inner product of each packed candidate with each anchor."""
    total = np.zeros((len(packed), tables.shape[2]), dtype=tables.dtype)
    for plane in range(packed.shape[1] - 1, -1, -1):
        total <<= 1
        for group, table in enumerate(tables):
            # The highest plane holds the sign.
            if plane == packed.shape[1] - 1:
                total -= table[packed[:, plane, group]]
            else:
                total += table[packed[:, plane, group]]
    return total


def _pack(rows: DataFrame, planes: int, width: int, scale: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = bit_planes(scaled(matrix(batch.column("vector"), width), scale), planes).reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array([r.tobytes() for r in packed], pa.binary())],
                                             ["vec_id", "label", "packed"])

    return rows.select("vec_id", "label", "vector").mapInArrow(run, "vec_id bigint, label bigint, packed binary")


def _scores(batches: Iterator[pa.RecordBatch], anchors: np.ndarray, planes: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and inner products with all anchors of a few candidates at a time."""
    # Products fit 32 bits if the sum of their largest possible terms does.
    small = int(np.abs(anchors).sum(axis=1).max()) << planes < 1 << 31
    tables = subset_sums(anchors.astype(np.int32 if small else np.int64))
    for batch in batches:
        ids, labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
        packed = np.frombuffer(b"".join(batch.column("packed").to_pylist()), dtype=np.uint8).reshape(len(ids), planes, len(tables))
        for at in range(0, len(ids), _ROWS_AT_ONCE):
            part = slice(at, at + _ROWS_AT_ONCE)
            yield ids[part], labels[part], inner_products(packed[part], tables)


def _positives(candidates: DataFrame, anchors: dict[str, np.ndarray], planes: int, k: int) -> DataFrame:
    shared = candidates.sparkSession.sparkContext.broadcast(anchors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        best = Best(len(own["ids"]), k, np.int64)
        for ids, labels, scores in _scores(batches, own["values"], planes):
            best.offer(scores, ids, (labels[:, None] == own["labels"]) & (ids[:, None] != own["ids"]))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best.rows()], ["anchor", "vec_id", "score"])

    return first_of(candidates.mapInArrow(run, "anchor bigint, vec_id bigint, score bigint"), ["anchor"], k, "score", "vec_id")


def _negatives(candidates: DataFrame, anchors: dict[str, np.ndarray], pairs: dict[str, np.ndarray], planes: int, k: int,
               lowest: int, highest: int) -> DataFrame:
    """The best rows of another label whose score is ``lowest`` to ``highest`` percent of each pair's."""
    shared = candidates.sparkSession.sparkContext.broadcast((anchors, pairs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, pairs = shared.value
        groups = [np.flatnonzero(pairs["rank"] == r) for r in np.unique(pairs["rank"])]
        best = [Best(len(g), k, np.int64) for g in groups]
        # Whole scores between the two shares of the pair's score.
        low, high = -(-lowest * pairs["score"] // 100), highest * pairs["score"] // 100
        for ids, labels, scores in _scores(batches, own["values"], planes):
            other = labels[:, None] != own["labels"]
            for group, found in zip(groups, best):
                anchor = pairs["anchor"][group]
                mine = scores if len(anchor) == scores.shape[1] and (anchor == np.arange(len(anchor))).all() else scores[:, anchor]
                found.offer(mine, ids, other[:, anchor] & (mine >= low[group]) & (mine <= high[group]))
        for group, found in zip(groups, best):
            pair, vec_id, score = found.rows()
            yield pa.RecordBatch.from_arrays([pa.array(group[pair]), pa.array(vec_id), pa.array(score)], ["pair", "vec_id", "score"])

    return first_of(candidates.mapInArrow(run, "pair bigint, vec_id bigint, score bigint"), ["pair"], k, "score", "vec_id")


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, lowest: int = 50,
                        highest: int = 95, width: int = 64, scale: int = 256) -> DataFrame:
    """The hardest rows of another label for every anchor and each of its best rows of the same label.

    Reads ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a condition on ``vec_id`` that picks the anchors.
    Components become ``floor(scale * x)`` and scores are inner products; higher ones come
    first, ties by ``vec_id``.  Each anchor has up to ``positives`` positives, and each pair up to
    ``negatives`` rows of another label whose score is ``lowest`` to ``highest`` percent of the positive's.

    Rows with a null id or label, a vector of another width, or a null or
    non-finite component take no part.  Of rows that share an id the smallest by
    label and vector counts.  Anchors without a positive, and pairs without such a
    negative, have no row.
    """
    spark = vectors.sparkSession
    folder = f"{checkpoint_root(spark)}/carepath/hard_negatives/{uuid.uuid4().hex}"
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"),
                          F.col("embedding").cast("array<double>").alias("vector"))
    once_per_id(whole_vectors(rows.where(F.col("label").isNotNull()), "vector", width), "vec_id", "label", "vector").write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    ends = rows.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    if ends[0] is None:
        return spark.createDataFrame([], RESULT)
    planes = 1 + int(np.abs(scaled(np.array(ends), scale)).max()).bit_length()
    _pack(rows, planes, width, scale).write.parquet(f"{folder}/packed")
    candidates, last, found = spark.read.parquet(f"{folder}/packed"), None, f"{folder}/found"
    spark.createDataFrame([], RESULT).write.parquet(found)
    while True:
        block = rows.where(is_anchor if last is None else is_anchor & (F.col("vec_id") > last)).orderBy("vec_id").limit(ANCHORS_AT_ONCE).toArrow()
        if not len(block):
            return spark.read.schema(RESULT).parquet(found)
        anchors = {"ids": block.column("vec_id").to_numpy(), "labels": block.column("label").to_numpy(),
                   "values": scaled(matrix(block.column("vector").combine_chunks(), width), scale)}
        best = _positives(candidates, anchors, planes, positives).toArrow()
        pairs = {n: best.column(n).to_numpy() for n in ("anchor", "vec_id", "score", "rank")}
        if len(best):
            # At most ``positives`` rows for each anchor of this block.
            names = spark.createDataFrame(pa.table({
                "pair": np.arange(len(best)), "anchor_id": anchors["ids"][pairs["anchor"]], "positive_id": pairs["vec_id"], "positive_score": pairs["score"]}))
            (_negatives(candidates, anchors, pairs, planes, negatives, lowest, highest).join(F.broadcast(names), "pair")
             .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
             .write.mode("append").parquet(found))
        last = int(anchors["ids"][-1])
