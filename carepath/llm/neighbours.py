"""Approximate nearest neighbours by cosine: a hierarchical k-means tree searched best bin first.

The tree is fitted on a bounded sample and every row is filed under one of its
leaves.  A query goes through the tree with a priority queue, always opening
the node whose centre is nearest, which puts the leaves in order.  How many of them it
visits is calibrated: the number grows until a sample of queries finds the
wanted share of its true neighbours.

All queries visit their first leaves, then several times as many, and so on.  The
worst neighbour that a query has so far bounds what later leaves have to return, so
that the number of rows between the steps does not grow with the leaves visited.

Queries and rows meet by leaf.  Large leaves are cut into parts on both sides,
so that no task holds more than a bounded number of queries or one hot leaf.
"""

from __future__ import annotations

import heapq
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .vectors import Best, first_of, id_share, matrix, once_per_id, whole_vectors

SAMPLE_ROWS = 20_000          # rows that the tree is fitted on
LEAF_ROWS = 200               # rows that a leaf should have, as far as MAX_LEAVES allows
MAX_LEAVES = 2_000
BRANCHES = 8
CALIBRATION_QUERIES = 300
PART_ROWS, PART_QUERIES = 100_000, 4_000
WIDENING = 4                  # how many times more leaves every step visits
_AT_ONCE = 256


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def cosines(rows: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Cosine of each row and query.  Sums run in a fixed order, so that copies of a vector get equal scores."""
    total = np.zeros((len(rows), len(queries)))
    sizes = [np.zeros(len(rows)), np.zeros(len(queries))]
    for a, b in zip(rows.T, queries.T):
        total += a[:, None] * b
        sizes[0] += a * a
        sizes[1] += b * b
    return total / (np.sqrt(sizes[0])[:, None] * np.sqrt(sizes[1]))


class Tree:
    """Nodes of a hierarchical k-means tree: ``centres`` and ``children`` (-1: none) by node number, the root first."""

    def __init__(self, points: np.ndarray, leaf_points: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        centres, children, waiting = [points.mean(axis=0)], [[]], [(0, points)]
        while waiting:
            node, own = waiting.pop()
            if len(own) <= leaf_points:
                continue
            heads = own[rng.choice(len(own), min(BRANCHES, len(own)), replace=False)]
            for _ in range(8):
                nearest = ((heads * heads).sum(axis=1) - 2 * own @ heads.T).argmin(axis=1)
                heads = np.array([own[nearest == k].mean(axis=0) for k in np.unique(nearest)])
            nearest = ((heads * heads).sum(axis=1) - 2 * own @ heads.T).argmin(axis=1)
            # Points that cannot be told apart stay in one leaf.
            if len(np.unique(nearest)) < 2:
                continue
            for k in np.unique(nearest):
                children[node].append(len(centres))
                waiting.append((len(centres), own[nearest == k]))
                centres.append(heads[k])
                children.append([])
        self.centres = np.array(centres)
        self.children = np.array([c + [-1] * (BRANCHES - len(c)) for c in children])

    def distances(self, x: np.ndarray) -> np.ndarray:
        """Squared distance from each row of ``x`` to each node's centre, less the row's own square."""
        return (self.centres * self.centres).sum(axis=1) - 2 * x @ self.centres.T

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        """The leaf that each row of ``x`` reaches by always taking the nearest child."""
        distance, at = self.distances(x), np.zeros(len(x), dtype=np.int64)
        while True:
            below = self.children[at]
            inner = below[:, 0] >= 0
            if not inner.any():
                return at
            near = np.where(below >= 0, np.take_along_axis(distance, np.maximum(below, 0), axis=1), np.inf)
            at = np.where(inner, below[np.arange(len(at)), near.argmin(axis=1)], at)

    def best_bins(self, distance: np.ndarray) -> Iterator[int]:
        """Leaves in the order in which a query with these node distances visits them."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            below = [k for k in self.children[node].tolist() if k >= 0]
            if not below:
                yield node
            for k in below:
                heapq.heappush(queue, (distance[k], k))


def fit_tree(rows: DataFrame, n: int, width: int) -> Tree:
    """A tree fitted on about ``SAMPLE_ROWS`` of the ``n`` rows, with leaves for about ``LEAF_ROWS`` rows each."""
    sample = rows.where(id_share(F.col("vec_id"), SAMPLE_ROWS, n)).orderBy("vec_id").select("vector").toArrow()
    points = unit(matrix(sample.column(0).combine_chunks(), width)) if len(sample) else np.zeros((1, width))
    leaves = min(max(n // LEAF_ROWS, 1), MAX_LEAVES)
    return Tree(points, max(len(points) // leaves, 1))


def _file_rows(rows: DataFrame, tree: Tree, width: int) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(tree)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = shared.value.leaf_of(unit(matrix(batch.column("vector"), width)))
            yield pa.RecordBatch.from_arrays([pa.array(leaf.astype(np.int32)), *batch.columns], ["leaf", *batch.schema.names])

    return rows.mapInArrow(run, "leaf int, vec_id bigint, vector array<double>")


def _true_neighbours(index: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """``query`` (its number), ``vec_id`` and ``score`` of the exact nearest rows of a bounded set of queries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(queries), k)
        for batch in batches:
            found, own = matrix(batch.column("vector"), queries.shape[1]), batch.column("vec_id").to_numpy()
            for at in range(0, len(own), _AT_ONCE):
                part = own[at:at + _AT_ONCE]
                best.offer(cosines(found[at:at + _AT_ONCE], queries), part, part[:, None] != ids)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best.rows()], ["query", "vec_id", "score"])

    found = index.select("vec_id", "vector").mapInArrow(run, "query bigint, vec_id bigint, score double")
    return first_of(found, ["query"], k, "score", "vec_id")


def calibrated_visits(index: DataFrame, queries: DataFrame, n_queries: int, tree: Tree, k: int, recall: float, width: int) -> int:
    """Leaves to visit so that a sample of at most about ``CALIBRATION_QUERIES`` queries finds ``recall`` of its true neighbours."""
    sample = queries.where(id_share(F.col("vec_id"), CALIBRATION_QUERIES, n_queries)).select("vec_id", "vector").toArrow()
    if not len(sample):
        return len(tree.children)
    vectors = matrix(sample.column(1).combine_chunks(), width)
    true = _true_neighbours(index, sample.column(0).to_numpy(), vectors, k)
    leaves: dict[int, list[int]] = {}
    for query, leaf in true.join(index.select("vec_id", "leaf"), "vec_id").select("query", "leaf").collect():
        leaves.setdefault(query, []).append(leaf)
    distance, places = tree.distances(unit(vectors)), []
    for query, wanted in leaves.items():
        order = {leaf: place for place, leaf in enumerate(tree.best_bins(distance[query]))}
        places += [order[leaf] for leaf in wanted]
    return int(np.sort(places)[min(int(np.ceil(recall * len(places))), len(places)) - 1]) + 1 if places else len(tree.children)


def _visits(queries: DataFrame, tree: Tree, visits: int, sizes: dict[int, int], k: int, width: int) -> DataFrame:
    """The leaves that each query visits: ``visits`` of them, and more where those hold too few rows."""
    shared = queries.sparkSession.sparkContext.broadcast((tree, sizes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, sizes = shared.value
        for batch in batches:
            chosen = []
            for distance in tree.distances(unit(matrix(batch.column("vector"), width))):
                own, rows = [], 0
                for leaf in tree.best_bins(distance):
                    if len(own) >= visits and rows > k:
                        break
                    own.append(leaf)
                    rows += sizes.get(leaf, 0)
                chosen.append(own)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chosen, pa.list_(pa.int32()))], [*batch.schema.names, "leaves"])

    return queries.mapInArrow(run, "vec_id bigint, vector array<double>, leaves array<int>")


def _search(index: DataFrame, queries: DataFrame, k: int, width: int) -> DataFrame:
    """``query_id``, ``vec_id`` and ``score`` of the best rows of every leaf in a query's ``leaves``, in each part of the leaf.

    Only rows that come before a query's (``bound``, ``bound_id``) are returned.
    """
    asked = queries.withColumn("leaf", F.explode("leaves")).drop("leaves")
    # One row per leaf, of which a tree has at most a few thousand.
    parts = F.broadcast(index.groupBy("leaf").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("row_parts"))
                        .join(asked.groupBy("leaf")
                              .agg(F.ceil(F.count("*") / PART_QUERIES).cast("int").alias("query_parts")), "leaf"))

    bounds = ["bound", "bound_id"]

    def spread(rows: DataFrame, own: str, other: str, kind: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        return rows.join(parts, "leaf").withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int")).withColumn(other, every).select(
            "leaf", "row_parts", "query_parts", F.lit(kind).alias("kind"), "vec_id", F.col("vector").cast("array<float>").alias("vector"), *bounds)

    cell = ["leaf", "row_parts", "query_parts"]
    met = (spread(asked, "query_parts", "row_parts", 0)
           .unionByName(spread(index.withColumns({"bound": F.lit(0.0), "bound_id": F.lit(0)}), "row_parts", "query_parts", 1))
           .repartition(*cell).sortWithinPartitions(*cell, "kind"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, waiting, best, ids, queries, bound, bound_id = None, [], None, None, None, None, None

        def result() -> pa.RecordBatch:
            query, found, score = best.rows()
            new = (found != bound_id[query]) | (score != bound[query])
            query, found, score = query[new], found[new], score[new]
            return pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(found), pa.array(score)], ["query_id", "vec_id", "score"])

        for batch in batches:
            keys = np.stack([batch.column(n).to_numpy() for n in (*cell, "kind")], axis=1)
            own, vectors = batch.column("vec_id").to_numpy(), matrix(batch.column("vector"), width).astype(np.float64)
            cuts = [0, *(1 + np.flatnonzero((np.diff(keys, axis=0) != 0).any(axis=1))), len(own)]
            for start, stop in zip(cuts[:-1], cuts[1:]):
                if start == stop:
                    continue
                if (here := tuple(keys[start, :3])) != current:
                    if best is not None:
                        yield result()
                    current, waiting, best = here, [], None
                if keys[start, 3] == 0:
                    waiting.append((own[start:stop], vectors[start:stop], *(batch.column(n).to_numpy()[start:stop] for n in bounds)))
                    continue
                if best is None:
                    if not waiting:
                        continue
                    ids, queries, bound, bound_id = (np.concatenate(c) for c in zip(*waiting))
                    best = Best(len(ids), k)
                    best.scores[:], best.ids[:] = bound[:, None], bound_id[:, None]
                for at in range(start, stop, _AT_ONCE):
                    part = own[at:min(at + _AT_ONCE, stop)]
                    best.offer(cosines(vectors[at:at + len(part)], queries), part, part[:, None] != ids)
        if best is not None:
            yield result()

    return met.mapInArrow(run, "query_id bigint, vec_id bigint, score double")


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, recall: float = 0.95, width: int = 64) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: the ``k`` rows with the largest cosine found for every query.

    Reads ``vec_id`` and ``embedding`` (single precision); ``is_query`` is a condition on these that picks
    the queries.  All other rows are candidates, nearest first, ties to the
    smaller ``vec_id``.  Rows without an id, with another width, of length zero, or with a null or
    non-finite component take no part.  Of rows that share an id the one with the
    smallest vector counts.  A query without any other row has no result.
    """
    spark = vectors.sparkSession
    folder = f"{checkpoint_root(spark)}/carepath/neighbours/{uuid.uuid4().hex}"

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = whole_vectors(vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")), "vector", width)
    rows = stored(once_per_id(rows.where(F.exists("vector", lambda x: x != 0)), "vec_id", "vector")
                  .withColumn("is_query", F.coalesce(is_query, F.lit(False))), "rows")
    # Copies of a vector have equal scores, so only the smallest k + 1 ids can be among a query's nearest.
    different = first_of(rows.withColumn("same", F.lit(0)), ["vector"], k + 1, "same", "vec_id").select("vec_id", "vector")
    queries = rows.where("is_query").select("vec_id", "vector")
    n, n_queries = rows.count(), queries.count()
    tree = fit_tree(different, n, width)
    index = stored(_file_rows(different, tree, width), "index")
    visits = calibrated_visits(index, queries, n_queries, tree, k, recall, width)
    sizes = {r["leaf"]: r["count"] for r in index.groupBy("leaf").count().collect()}
    plan = stored(_visits(queries, tree, visits, sizes, k, width), "visits")
    most = plan.agg(F.max(F.size("leaves"))).first()[0] or 0
    found, seen = spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double"), 0
    while seen < most:
        step = max(seen * (WIDENING - 1), WIDENING)
        worst = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("bound"), F.col("vec_id").alias("bound_id"))
        asked = (plan.withColumn("leaves", F.slice("leaves", seen + 1, step)).join(worst, "vec_id", "left")
                 .fillna({"bound": float("-inf"), "bound_id": (1 << 63) - 1}))
        better = found.drop("rank").unionByName(_search(index, asked, k, width))
        seen += step
        found = stored(first_of(better, ["query_id"], k, "score", "vec_id").select("query_id", "rank", "vec_id", "score"), f"after_{seen}")
    return found
