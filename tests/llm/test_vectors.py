"""Vector operators against brute force on small made-up vectors, odd rows included."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from carepath.llm import hard_negatives, neighbours
from carepath.llm.clusters import candidates, cluster_vectors, hilbert_keys
from carepath.llm.hard_negatives import bit_planes, inner_products, subset_sums

NAN, INF = float("nan"), float("inf")
SCHEMA = "vec_id bigint, embedding array<float>, label int"


def made_up(seed, n, width, copies=0.3):
    """Vectors in a few clumps; a share of them are copies of the first."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(5, width))[rng.integers(0, 5, n)] + 0.3 * rng.normal(size=(n, width))
    x[rng.random(n) < copies] = x[0]
    return x.astype(np.float32)


def table(spark, x, labels=None, odd=True):
    rows = [(k, v.tolist(), None if labels is None else int(labels[k])) for k, v in enumerate(x)]
    width = x.shape[1]
    if odd:
        rows += [(90001, None, 1), (90002, [], 1), (90003, [1.0] * (width - 1), 1), (90004, [None] + [1.0] * (width - 1), 1),
                 (90005, [NAN] * width, 1), (90006, [INF] + [1.0] * (width - 1), 1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_curve_visits_neighbouring_cells():
    for dims, bits in ((2, 3), (3, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), -1).reshape(-1, dims)
        keys = hilbert_keys(cells, bits)
        assert len(np.unique(keys, axis=0)) == len(cells)
        walk = cells[np.lexsort(keys.T[::-1])]
        assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


def test_boxes_rule_out_only_far_centroids():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-90, 90, (12, 3))
    boxes = [rng.integers(-90, 90, 3) + rng.integers(0, 12, (9, 3)) for _ in range(40)]
    found = candidates(np.array([b.min(0) for b in boxes]), np.array([b.max(0) for b in boxes]), centroids)
    for box, possible in zip(boxes, found):
        distance = ((box[:, None] - centroids) ** 2).sum(-1)
        assert possible[(distance == distance.min(axis=1, keepdims=True)).any(axis=0)].all()
    assert found.mean() < 0.5


def test_clusters_match_brute_force(spark):
    x = made_up(3, 400, 6)
    values = np.floor(x.astype(float) * 256).astype(int)
    first = sorted(range(len(x)), key=lambda k: hashlib.sha256(f"2:{k}".encode()).hexdigest())[:7]
    centroids = values[first]
    for _ in range(3):
        nearest = ((values[:, None] - centroids) ** 2).sum(-1).argmin(1)
        centroids = np.array([values[nearest == k].sum(0) // (nearest == k).sum() if (nearest == k).any() else c for k, c in enumerate(centroids)])
    distance = ((values[:, None] - centroids) ** 2).sum(-1)
    nearest, distance = distance.argmin(1), distance.min(1)
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    got = cluster_vectors(table(spark, x), clusters=7, rounds=3, width=6).collect()
    assert sorted(map(tuple, got)) == [
        (k, c, d, distance[nearest == c].sum(), distance.sum(), names[c]) for k, (c, d) in enumerate(zip(nearest.tolist(), distance.tolist()))]


def test_clusters_of_few_and_repeated_rows(spark):
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = spark.createDataFrame([(1, [0.5, 2e4], 1), (1, [0.5, 2e4], 1), (2, [0.5, -2e4], 1)], SCHEMA)
    assert sorted((r.vec_id, r.distance) for r in cluster_vectors(rows, width=2).collect()) == [(1, 0), (1, 0), (2, 0)]


def test_neighbours_match_brute_force(spark, monkeypatch):
    x = made_up(5, 900, 8)
    x[7] = 0
    for name, value in {"LEAF_ROWS": 15, "PART_ROWS": 25, "PART_QUERIES": 10}.items():
        monkeypatch.setattr(neighbours, name, value)
    got = neighbours.nearest_neighbours(table(spark, x), F.col("vec_id") % 9 == 0, width=8).collect()
    found, hits = {}, 0
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    y = x.astype(float)
    assert set(found) == set(range(0, 900, 9))
    for query, own in found.items():
        length = np.linalg.norm(y, axis=1) * np.linalg.norm(y[query])
        exact = np.divide(y @ y[query], length, out=np.full(len(y), -9.0), where=length > 0).round(12)
        order = [k for k in np.lexsort((np.arange(len(y)), -exact)) if k not in (query, 7)]
        assert len(own) == 5 and query not in dict(own)
        assert all(abs(score - exact[k]) < 1e-9 for k, score in own)
        hits += len(set(order[:5]) & set(dict(own)))
    assert hits >= 0.9 * 5 * len(found)


def test_neighbours_of_few_rows(spark):
    every = F.lit(True)
    assert neighbours.nearest_neighbours(spark.createDataFrame([], SCHEMA), every).count() == 0
    rows = spark.createDataFrame([(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (3, [2.0, 0.0], 1), (2, [1.0, 1.0], 1), (4, [0.0, 0.0], 1)], SCHEMA)
    got = neighbours.nearest_neighbours(rows, every, width=2).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in got] == [(1, 3), (1, 2), (2, 1), (2, 3), (3, 1), (3, 2)]


def test_table_look_ups_give_inner_products():
    rng = np.random.default_rng(2)
    a, b = rng.integers(-300, 300, (9, 13)), rng.integers(-300, 300, (21, 13))
    assert (inner_products(bit_planes(b, 10), subset_sums(a)) == b @ a.T).all()


def brute_negatives(values, labels, anchors):
    for a in anchors:
        score = values @ values[a]
        order = [k for k in np.lexsort((np.arange(len(values)), -score)).tolist() if k != a]
        for p in [k for k in order if labels[k] == labels[a]][:5]:
            hard = [k for k in order if labels[k] != labels[a] and 50 * score[p] <= 100 * score[k] <= 95 * score[p]]
            yield from ((a, p, r + 1, k, score[p], score[k]) for r, k in enumerate(hard[:3]))


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 17)
    x, labels = made_up(8, 500, 10), np.random.default_rng(8).integers(0, 4, 500)
    got = hard_negatives.mine_hard_negatives(table(spark, x, labels), F.col("vec_id") % 10 == 0, width=10).collect()
    want = sorted(brute_negatives(np.floor(x.astype(float) * 256).astype(int), labels, range(0, 500, 10)))
    assert sorted(map(tuple, got)) == want


def test_hard_negatives_of_few_rows(spark):
    none = hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True))
    assert none.count() == 0
    rows = spark.createDataFrame([(1, [1.0], 1), (1, [1.0], 1), (2, [1.0], 1), (3, [0.5], 2), (4, [0.5], None)], SCHEMA)
    got = hard_negatives.mine_hard_negatives(rows, F.lit(True), width=1).collect()
    assert sorted((r.anchor_id, r.positive_id, r.negative_id) for r in got) == [(1, 2, 3), (2, 1, 3)]
