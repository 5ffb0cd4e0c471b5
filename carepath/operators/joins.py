"""Joins against lookup tables whose keys may be heavily repeated in the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOOKUP_BROADCAST_MAX_ROWS = 100_000
LOOKUP_SALT_BUCKETS = 64


def lookup_join(rows: DataFrame, table: DataFrame, on: str, *, table_rows: int | None = None,
                max_broadcast_rows: int = LOOKUP_BROADCAST_MAX_ROWS,
                salt_buckets: int = LOOKUP_SALT_BUCKETS) -> DataFrame:
    """Left-join a lookup table (unique on ``on``) whose keys may be heavily repeated in ``rows``.

    A shuffle join would send every row of a frequent key to one task.  The
    table is counted first (unless ``table_rows`` is given): up to
    ``max_broadcast_rows`` rows it is broadcast; beyond that each row gets a
    salt and the table is replicated once per salt, so a hot key is spread
    over ``salt_buckets`` tasks.
    """
    n = table.count() if table_rows is None else table_rows
    if n <= max_broadcast_rows:
        return rows.join(F.broadcast(table), on, "left")
    salted_rows = rows.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(salt_buckets)))
    salted_table = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted_rows.join(salted_table, [on, "_salt"], "left").drop("_salt")


def flag_unmatched_keys(rows: DataFrame, key: str, keys: DataFrame, key_col: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: true when ``rows[key]`` is non-null and absent from ``keys[key_col]``.

    The distinct keys of ``rows`` are compared with ``keys`` first (both sides
    reduced to one row per key), so only the unmatched keys, usually few,
    are joined back to the rows through :func:`lookup_join`.
    """
    distinct = rows.select(key).where(F.col(key).isNotNull()).distinct()
    unmatched = (distinct.join(keys.select(F.col(key_col).alias(key)).distinct(), key, "left_anti")
                 .withColumn(flag, F.lit(True)))
    out = lookup_join(rows, unmatched, key)
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
