"""Connected components of a large graph by union-find inside partitions and star contraction between them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each batch of links by (node, root) links of the trees that union-find builds from them."""
    for batch in batches:
        parent: dict[int, int] = {}

        def find(node: int) -> int:
            root = node
            while parent.setdefault(root, root) != root:
                root = parent[root]
            while parent[node] != root:
                parent[node], node = root, parent[node]
            return root

        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            low, high = sorted((find(a), find(b)))
            parent[high] = low
        links = [(node, find(node)) for node in parent]
        links = [(node, root) for node, root in links if node != root]
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["u", "v"])


def _star(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link neighbours to the smallest neighbour: the larger ones of a node, or the node and its smaller ones."""
    around = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    if both_ways:
        around = around.unionByName(around.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = around.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
    near = around.join(least, "u")
    if both_ways:
        out = near.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("low").alias("v"))
    else:
        out = near.select(F.col("v").alias("u"), F.col("low").alias("v")).unionByName(
            least.select("u", F.col("low").alias("v")))
    return out.where(F.col("u") != F.col("v")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for every node of ``links``.

    ``links`` has two bigint columns.  Links of a node with itself and links
    with a null are ignored; repeated links change nothing.  A node with any
    number of neighbours is split over tasks: neighbours are only ever
    reduced to their minimum or joined with it.  Each round is checkpointed
    to shared storage.  The number of rounds grows with the logarithm of the
    number of nodes.
    """
    checkpoint_root(links.sparkSession)
    a, b = links.columns
    links = links.select(F.col(a).cast("bigint").alias("u"), F.col(b).cast("bigint").alias("v"))
    links = links.where(F.col("u") != F.col("v")).mapInArrow(_forest, "u bigint, v bigint").checkpoint()
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                links.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct()
        before = state
        links = _star(_star(links, True), False).checkpoint()
