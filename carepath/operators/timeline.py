"""Ordered operations over per-key timelines that stay balanced under skew.

``Window.partitionBy(key)`` sends every row of a key to one task, and one
placeholder patient can hold a large share of all encounters.  These
operators split each key's timeline into time buckets (one day by default),
do the ordered work inside ``(key, bucket)`` partitions and stitch buckets
together with a small per-key table of bucket summaries.  That table has at
most one row per key and bucket, so its size per key is bounded by the time
span divided by the bucket width, whatever the data volume.

Rows whose time is null sort after all others; they are bucketed by the
first two characters of the tie-breaking column, which keeps their order
by that column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timecalc import DAY_US, floor_div, time_bucket
from ..session import checkpoint_root

_BN, _BD, _BP = "_tl_null", "_tl_bucket", "_tl_prefix"
_RN, _NTS, _NTIE = "_tl_rn", "_tl_next_ts", "_tl_next_tie"
_CNT, _FTS, _PRE, _NBTS, _NBX = "_tl_cnt", "_tl_first_ts", "_tl_before", "_tl_nb_ts", "_tl_nb_exists"
_T, _E, _O, _B, _C, _N = "_ev_t", "_ev_is_event", "_ev_order", "_ev_bucket", "_ev_cum", "_ev_n"


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def timeline_bucket_columns(ts: str, tie: str, bucket_us: int = DAY_US) -> dict[str, Column]:
    """Bucket columns whose ascending order agrees with (ts asc nulls last, tie asc)."""
    t = F.col(ts)
    return {
        _BN: t.isNull(),
        _BD: F.coalesce(time_bucket(t, bucket_us), F.lit(0).cast("bigint")),
        _BP: F.when(t.isNull(), F.substring(F.col(tie).cast("string"), 1, 2)).otherwise(F.lit("")),
    }


def ordered_neighbours(df: DataFrame, key: str | Sequence[str], ts: str, tie: str, *,
                       rank_col: str = "rank_in_key", next_col: str = "next_ts",
                       has_next_col: str = "has_next",
                       key_attributes: DataFrame | None = None,
                       bucket_us: int = DAY_US, strategy: str = "day_buckets",
                       range_partitions: int | None = None) -> DataFrame:
    """Position of each row in its key's timeline and the time of the next row.

    Order within a key is ``ts`` ascending with nulls last, then ``tie``
    ascending.  Adds ``rank_col`` (1-based position), ``next_col`` (``ts`` of
    the following row, null for the last row or when that row's time is
    null) and ``has_next_col``.  Keys must be non-null and ``tie`` unique
    within a key.

    ``key_attributes`` (one row per key, keyed by the same column names) is
    joined onto the per-bucket summary and so reaches every row without a
    row-level join on a possibly hot key.

    ``strategy="day_buckets"`` (the default) buckets each key's rows by day;
    ``strategy="range"`` uses Spark's range partitions of the full order as
    buckets instead, which also splits a single day or timestamp holding a
    large share of all rows, at the cost of a sampling pass and one
    checkpoint of the bucketed rows.
    """
    keys = _keys(key)
    if strategy == "range":
        # Range partitions over the unique order (key, null flag, ts, tie), with
        # boundaries sampled by Spark: each partition is a contiguous stretch of
        # the global order, so even rows sharing one timestamp are split.
        ranged = df.repartitionByRange(range_partitions or df.sparkSession.sparkContext.defaultParallelism,
                                       *[F.col(k) for k in keys], F.col(ts).isNull(), F.col(ts), F.col(tie))
        # The partition id becomes a stored column once (a reliable checkpoint),
        # so every later branch of the plan sees the same bucket for a row.
        checkpoint_root(df.sparkSession)
        bucketed = ranged.withColumns({_BN: F.lit(False), _BD: F.spark_partition_id().cast("bigint"),
                                       _BP: F.lit("")}).checkpoint(eager=True)
    elif strategy == "day_buckets":
        bucketed = df.withColumns(timeline_bucket_columns(ts, tie, bucket_us))
    else:
        raise ValueError(f"unknown strategy '{strategy}'")
    bcols = keys + [_BN, _BD, _BP]
    w_in = Window.partitionBy(*bcols).orderBy(F.col(ts).asc_nulls_last(), F.col(tie).asc())
    inner = bucketed.withColumns({
        _RN: F.row_number().over(w_in),
        _NTS: F.lead(ts).over(w_in),
        _NTIE: F.lead(tie).over(w_in),
    })
    summary = inner.groupBy(*bcols).agg(F.count(F.lit(1)).alias(_CNT), F.min(ts).alias(_FTS))
    w_b = Window.partitionBy(*keys).orderBy(_BN, _BD, _BP)
    summary = summary.select(
        *bcols,
        F.coalesce(F.sum(_CNT).over(w_b.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).cast("bigint").alias(_PRE),
        F.lead(_FTS).over(w_b).alias(_NBTS),
        F.lead(_CNT).over(w_b).isNotNull().alias(_NBX),
    )
    if key_attributes is not None:
        summary = summary.join(key_attributes, keys, "left")
    out = inner.join(summary, bcols, "inner")
    within = F.col(_NTIE).isNotNull()
    out = out.withColumns({
        rank_col: F.col(_PRE) + F.col(_RN),
        next_col: F.when(within, F.col(_NTS)).when(F.col(_NBX), F.col(_NBTS)),
        has_next_col: within | F.col(_NBX),
    })
    return out.drop(_BN, _BD, _BP, _RN, _NTS, _NTIE, _PRE, _NBTS, _NBX)


def count_events_before(probes: DataFrame, events: DataFrame, key: str | Sequence[str],
                        probe_us: str, event_us: str, *, inclusive: bool = False,
                        out_col: str = "events_before", kinds: Mapping[str, Column] | None = None,
                        bucket_us: int = DAY_US) -> DataFrame:
    """For each probe row, the number of events with the same key before it.

    An event counts when its time (epoch microseconds) is strictly less than
    the probe's, or less than or equal with ``inclusive``.  Probes and events
    are merged into one time-ordered sweep per ``(key, bucket)``; per-key
    bucket totals supply the events of earlier buckets.  Probe and event
    times and keys must be non-null.  Returns the probe rows with ``out_col``.

    ``kinds`` counts several kinds of events in the same sweep: it maps the name of
    each output column, which then replace ``out_col``, to the condition on ``events``.
    """
    keys = _keys(key)
    bcols = keys + [_B]
    kinds = kinds or {out_col: F.lit(True)}
    ones, so_far, earlier = ([f"{c}_{k}" for k in range(len(kinds))] for c in (_N, _C, _PRE))
    probe_first = 0 if not inclusive else 1
    p = probes.withColumns({_T: F.col(probe_us).cast("bigint"), _E: F.lit(0),
                            _O: F.lit(probe_first)})
    e = events.select(*keys, F.col(event_us).cast("bigint").alias(_T), *[F.when(wanted, 1).alias(n) for n, wanted in zip(ones, kinds.values())]
                      ).withColumns({_E: F.lit(1), _O: F.lit(1 - probe_first)})
    sweep = p.unionByName(e, allowMissingColumns=True).withColumn(_B, floor_div(F.col(_T), bucket_us))
    w = (Window.partitionBy(*bcols).orderBy(_T, _O)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    sweep = sweep.withColumns({c: F.count(n).over(w) for c, n in zip(so_far, ones)})
    totals = sweep.groupBy(*bcols).agg(*[F.count(n).alias(n) for n in ones])
    w_b = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*bcols, *[F.coalesce(F.sum(n).over(w_b), F.lit(0)).alias(b) for n, b in zip(ones, earlier)])
    hits = sweep.where(F.col(_E) == 0).join(totals, bcols, "inner")
    return hits.withColumns({name: (F.col(c) + F.col(b)).cast("bigint") for name, c, b in zip(kinds, so_far, earlier)}).drop(
        _T, _E, _O, _B, *ones, *so_far, *earlier)


def latest_values(probes: DataFrame, events: DataFrame, key: str, probe_ts: str, event_ts: str,
                  values: Sequence[str]) -> DataFrame:
    """For each probe row, the latest known entry of every value column up to its time.

    ``events`` holds one column per kind of value, null where an event does not
    set it.  A probe gets, for each of ``values``, the entry of the latest event
    of its key at or before the probe's time, however old; of several at that
    time the largest counts.  Probes without such an event, without a key or
    without a time get null.

    Events of one key and time are merged first.  Inside a ``(key, day)`` bucket
    a running window carries the values along; from bucket to bucket they pass
    through one row per key and day, so a key with a large share of all rows is
    still spread over its days.
    """
    named = [F.col(v) for v in values]
    merged = (events.where(F.col(key).isNotNull() & F.col(event_ts).isNotNull() & F.coalesce(*named).isNotNull())
              .groupBy(key, F.col(event_ts).alias(_T)).agg(*[F.max(v).alias(v) for v in values]))
    merged = merged.withColumn(_B, time_bucket(F.col(_T)))
    last_of_day = merged.groupBy(key, _B).agg(*[F.max_by(v, F.when(F.col(v).isNotNull(), F.col(_T))).alias(v) for v in values])
    days = probes.where(F.col(key).isNotNull() & F.col(probe_ts).isNotNull()).select(key, time_bucket(F.col(probe_ts)).alias(_B)).distinct()
    earlier = Window.partitionBy(key).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    known = (days.join(last_of_day, [key, _B], "full")
             .select(key, _B, *[F.last(v, ignorenulls=True).over(earlier).alias(f"{_PRE}_{v}") for v in values]))
    so_far = Window.partitionBy(key, _B).orderBy(_T, _E).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sweep = (probes.withColumns({_T: F.col(probe_ts), _B: time_bucket(F.col(probe_ts)), _E: F.lit(1)})
             .unionByName(merged.withColumn(_E, F.lit(0)), allowMissingColumns=True)
             .withColumns({v: F.last(v, ignorenulls=True).over(so_far) for v in values}).where(F.col(_E) == 1))
    return (sweep.join(known, [key, _B], "left")
            .withColumns({v: F.coalesce(F.col(v), F.col(f"{_PRE}_{v}")) for v in values})
            .drop(_T, _B, _E, *[f"{_PRE}_{v}" for v in values]))


def count_within_days(rows: DataFrame, key: str, ts: str, tie: str, days: Sequence[int], names: Sequence[str]) -> DataFrame:
    """``tie`` and, for each of ``days``, how many rows of the same key lie in ``[ts - N days, ts)``, as ``names``.

    ``tie`` identifies a row.  Rows without a key or time are left out.

    Nearly all of a count comes from totals per key and calendar day.  Only the
    first day of a look-back is cut by the row's own time of day, and only
    where the key has rows on that day are they compared one by one.
    """
    events = rows.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).select(
        key, tie, F.col(ts).alias(_T), F.unix_date(F.col(ts).cast("date")).alias(_B))
    timeline = Window.partitionBy(key).orderBy(_B)
    whole, edges = [f"{n}_whole" for n in names], [f"{n}_edge" for n in names]
    between = lambda low, high: F.coalesce(F.sum(_N).over(timeline.rangeBetween(low, high)), F.lit(0))
    totals = events.groupBy(key, _B).agg(F.count("*").alias(_N)).select(
        key, _B, *[between(1 - n, -1).alias(c) for n, c in zip(days, whole)], *[between(-n, -n).alias(c) for n, c in zip(days, edges)])
    earlier_that_day = F.rank().over(Window.partitionBy(key, _B).orderBy(_T)) - 1
    counted = events.withColumn(_CNT, earlier_that_day).join(totals, [key, _B])
    cut = F.filter(F.array(*[F.struct(F.lit(k).alias("k"), F.lit(n).alias("n"), F.col(c).alias("rows"))
                             for k, (n, c) in enumerate(zip(days, edges))]), lambda e: e["rows"] > 0)
    probes = (counted.select(key, tie, _T, _B, F.explode(cut).alias(_E))
              .select(key, tie, (F.col(_T) - F.make_dt_interval(F.col(f"{_E}.n"))).alias(_T), (F.col(_B) - F.col(f"{_E}.n")).alias(_B), _E))
    # At equal times the probe comes first, so that only rows before it are taken off the day's total.
    order = Window.partitionBy(key, _B).orderBy(_T, F.col(_E).isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    late = (probes.unionByName(events.drop(tie), allowMissingColumns=True)
            .withColumn(_C, F.count(F.when(F.col(_E).isNull(), 1)).over(order)).where(F.col(_E).isNotNull())
            .groupBy(tie).agg(*[F.sum(F.when(F.col(f"{_E}.k") == k, F.col(f"{_E}.rows") - F.col(_C))).alias(c) for k, c in enumerate(edges)]))
    return counted.drop(*edges).join(late, tie, "left").select(tie, *[
        (F.col(_CNT) + F.col(w) + F.coalesce(F.col(e), F.lit(0))).cast("bigint").alias(n) for n, w, e in zip(names, whole, edges)])
