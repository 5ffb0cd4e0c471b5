"""K-means over integer vectors, with zone maps of blocks along a Hilbert curve.

The vectors are put in the order of a Hilbert curve and cut into blocks, each
stored with the smallest and largest value of every component.  The distances
from a centroid to the nearest and to the farthest corner of that box bound its distance to
all vectors of the block.  A centroid that is farther at its nearest than another
one at its farthest is out, and the block's vectors are compared exactly with the rest.

All arithmetic is on integers, so results depend on neither the order of the
rows nor their partitions.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .vectors import matrix, scaled, whole_vectors

BLOCK_ROWS = 32
CURVE_BITS = 4
# Below this size of a component, sums of products are exact in double precision too, which is faster.
_EXACT_DOUBLE = 1 << 22


def hilbert_keys(cells: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Position on the Hilbert curve of each row of cell numbers below ``2 ** bits``, as bytes in sorting order.

    This is Skilling's method: undo the rotations from the highest bit down, then the Gray code.
    """
    axes = cells.astype(np.uint32)
    n = axes.shape[1]
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        for i in range(n):
            high = (axes[:, i] & bit) > 0
            swap = np.where(high, 0, (axes[:, 0] ^ axes[:, i]) & (bit - 1)).astype(np.uint32)
            axes[:, 0] ^= np.where(high, bit - 1, swap).astype(np.uint32)
            axes[:, i] ^= swap
    axes = np.bitwise_xor.accumulate(axes, axis=1)
    turn = np.zeros(len(axes), dtype=np.uint32)
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where(axes[:, -1] & bit, bit - 1, 0).astype(np.uint32)
    axes ^= turn[:, None]
    planes = (axes[:, None, :] >> np.arange(bits - 1, -1, -1)[None, :, None]) & 1
    return np.packbits(planes.reshape(len(axes), n * bits).astype(np.uint8), axis=1)


def _bytes_column(rows: np.ndarray) -> pa.Array:
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(rows.shape[1]), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))]).cast(pa.binary())


def _lists(rows: np.ndarray) -> pa.Array:
    flat = rows.reshape(len(rows), -1)
    return pa.ListArray.from_arrays(np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1], pa.array(flat.reshape(-1)))


def write_blocks(rows: DataFrame, width: int, scale: int) -> DataFrame:
    """Blocks of up to ``BLOCK_ROWS`` neighbours on the curve: ``ids``, ``vectors`` (end to end), ``low`` and ``high``."""
    ends = rows.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    low, span = (ends[0], max(ends[1] - ends[0], 1e-300)) if ends[0] is not None else (0.0, 1.0)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = matrix(batch.column("vector"), width)
            cells = np.minimum((values - low) / span * (1 << CURVE_BITS), (1 << CURVE_BITS) - 1)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), _bytes_column(hilbert_keys(cells)), _lists(scaled(values, scale).astype(np.int32))],
                                             ["vec_id", "curve", "vector"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, firsts = matrix(batch.column("vector"), width), np.arange(0, batch.num_rows, BLOCK_ROWS)
            if not len(firsts):
                continue
            ends = np.append(firsts[1:], batch.num_rows).astype(np.int32)
            bounds = np.append(0, ends).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(bounds, batch.column("vec_id")), pa.ListArray.from_arrays(bounds * width, pa.array(values.reshape(-1))),
                 _lists(np.minimum.reduceat(values, firsts)), _lists(np.maximum.reduceat(values, firsts))],
                ["ids", "vectors", "low", "high"])

    path = f"{checkpoint_root(rows.sparkSession)}/carepath/vector_blocks/{uuid.uuid4().hex}"
    (rows.mapInArrow(place, "vec_id bigint, curve binary, vector array<int>")
     .repartitionByRange("curve", "vec_id").sortWithinPartitions("curve", "vec_id")
     .mapInArrow(pack, "ids array<bigint>, vectors array<int>, low array<int>, high array<int>").write.parquet(path))
    return rows.sparkSession.read.parquet(path)


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Which centroids (columns) can be nearest to some vector within each box (rows)."""
    near = np.zeros((len(low), len(centroids)), dtype=np.int64)
    far = np.zeros_like(near)
    for k, c in enumerate(centroids):
        below, above = low - c, c - high
        near[:, k] = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=1)
        far[:, k] = (np.minimum(below, above) ** 2).sum(axis=1)
    return near <= far.min(axis=1, keepdims=True)


def _nearest(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All vectors of a batch of blocks with the number of their nearest centroid and its squared distance."""
    width = centroids.shape[1]
    low, high = (matrix(batch.column(n), width).astype(np.int64) for n in ("low", "high"))
    values = batch.column("vectors").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    largest = max(np.abs(low).max(initial=0), np.abs(high).max(initial=0), np.abs(centroids).max())
    kind = np.float64 if largest < _EXACT_DOUBLE else np.int64
    values, centroids = values.astype(kind), centroids.astype(kind)
    squares = (values * values).sum(axis=1)
    sizes = batch.column("ids").value_lengths().to_numpy(zero_copy_only=False)
    open_blocks = candidates(low, high, centroids.astype(np.int64))
    best, which = np.full(len(values), np.iinfo(np.int64).max), np.zeros(len(values), dtype=np.int32)
    for k, c in enumerate(centroids):
        rows = slice(None) if open_blocks[:, k].all() else np.flatnonzero(np.repeat(open_blocks[:, k], sizes))
        distance = (squares[rows] - 2 * (values[rows] @ c) + c @ c).astype(np.int64)
        closer = distance < best[rows]
        best[rows] = np.where(closer, distance, best[rows])
        which[rows] = np.where(closer, k, which[rows])
    return values, which, best


def _totals(blocks: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, int, list[int]]]:
    """Rows, summed distance and summed vectors of each cluster that has any.  At most one row per cluster is collected."""
    width = centroids.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, which, distance = _nearest(batch, centroids)
            order = np.argsort(which, kind="stable")
            found, firsts = np.unique(which[order], return_index=True)
            if len(found):
                sums = np.add.reduceat(values[order].astype(np.int64), firsts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found), pa.array(np.diff(np.append(firsts, len(order)))), pa.array(np.add.reduceat(distance[order], firsts)), _lists(sums)],
                    ["cluster", "n", "distance", "sums"])

    parts = blocks.mapInArrow(run, "cluster int, n bigint, distance bigint, sums array<bigint>")
    total = parts.groupBy("cluster").agg(F.sum("n"), F.sum("distance"), F.array(*[F.sum(F.col("sums")[j]) for j in range(width)]))
    return {cluster: (n, distance, sums) for cluster, n, distance, sums in total.collect()}


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, width: int = 64, scale: int = 256, seed: int = 2) -> DataFrame:
    """``vec_id``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256`` of every vector.

    Reads ``vec_id`` and ``embedding``; other columns are ignored.  Components become ``floor(scale * x)``.  The first centroids are
    the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``; every round
    assigns all vectors to the nearest centroid (ties: the smaller number) and moves each
    centroid to the floored mean of its vectors.  A centroid without vectors stays.

    Vectors that are null, of another width, or hold a null or non-finite
    component are left out.  Repeated rows count, and are returned, as often as they
    occur.  With fewer vectors than ``clusters`` each is a first centroid; an
    empty table gives an empty result.
    """
    rows = whole_vectors(vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")), "vector", width)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(digest.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = scaled(np.array([r["vector"] for r in first]).reshape(-1, width), scale)
    schema = "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], schema)
    blocks = write_blocks(rows, width, scale)
    for _ in range(rounds):
        for k, (n, _, sums) in _totals(blocks, centroids).items():
            centroids[k] = np.array(sums) // n
    inertia = np.zeros(len(centroids), dtype=np.int64)
    for k, (_, distance, _) in _totals(blocks, centroids).items():
        inertia[k] = distance
    names = pa.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, which, distance = _nearest(batch, centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("ids").flatten(), pa.array(which), pa.array(distance), pa.array(inertia[which]),
                 pa.array(np.full(len(which), inertia.sum())), names.take(pa.array(which))],
                ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])

    return blocks.mapInArrow(run, schema)
