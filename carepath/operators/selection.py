"""Exact order statistics over a seeded hash order, without a global sort.

Seeded splits need "the first q rows in a pseudo-random order" with q exact.
Ranking every row with a global window would put a whole class in one task.
Instead the k-th smallest ``(hash, id)`` pair is found by radix selection:
rows are counted per 16-bit prefix of the 64-bit hash (an aggregate of at
most 65,536 rows), the prefix holding rank k is kept and the next 16 bits
are counted, until the candidates fit in a small collect.  Each round is one
aggregation job; the cut is then a per-row predicate, so the rows themselves
are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 42
_H = "_sel_hash"


def seeded_hash(col: Column, seed: int = SEED) -> Column:
    """64-bit xxHash of the value with a seed; independent of row order."""
    return F.xxhash64(F.lit(seed), col)


def kth_smallest(df: DataFrame, hash_col: str, id_col: str, k: int,
                 collect_limit: int = 4096) -> tuple[int, str] | None:
    """The k-th smallest ``(hash, id)`` pair of ``df`` (1-based), or None if k < 1.

    ``hash_col`` is a bigint and ``id_col`` unique.  Raises if fewer than k rows.
    """
    if k < 1:
        return None
    cond = F.lit(True)
    for shift in (48, 32, 16, 0):
        bucket = F.shiftright(F.col(hash_col), shift)
        counts = (df.where(cond).groupBy(bucket.alias("_b"))
                  .agg(F.count(F.lit(1)).alias("_n")).orderBy("_b").collect())
        before = 0
        chosen = None
        for row in counts:
            if before + row["_n"] >= k:
                chosen = row
                break
            before += row["_n"]
        if chosen is None:
            raise ValueError(f"rank {k} requested from {before} rows")
        k -= before
        cond = cond & (bucket == F.lit(chosen["_b"]))
        if chosen["_n"] <= collect_limit:
            rows = df.where(cond).select(hash_col, id_col).collect()
            rows.sort(key=lambda r: (r[0], r[1]))
            hit = rows[k - 1]
            return int(hit[0]), hit[1]
    # Every row left shares one full hash value: order them by id alone.
    rows = (df.where(cond).select(hash_col, id_col).orderBy(id_col)
            .offset(k - 1).limit(1).collect())
    return int(rows[0][0]), rows[0][1]


def at_or_below(hash_col: Column, id_col: Column, cut: tuple[int, str] | None) -> Column:
    """True for rows whose ``(hash, id)`` is at or below ``cut`` (none when cut is None)."""
    if cut is None:
        return F.lit(False)
    h, i = cut
    return (hash_col < F.lit(h)) | ((hash_col == F.lit(h)) & (id_col <= F.lit(i)))
