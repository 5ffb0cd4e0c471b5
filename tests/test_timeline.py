"""Bucketed timeline operators against brute force, with a hot key and null times."""

import datetime
import random

from pyspark.sql import functions as F

from carepath.functions.timecalc import epoch_us
from carepath.operators.timeline import count_events_before, count_within_days, ordered_neighbours


def _rows(seed=11, n=600):
    rng = random.Random(seed)
    base = datetime.datetime(2015, 1, 1)
    rows = []
    for i in range(n):
        key = "hot" if rng.random() < 0.4 else f"k{rng.randrange(25)}"
        t = None if rng.random() < 0.05 else base + datetime.timedelta(
            days=rng.randrange(60), hours=rng.choice([0, 0, 5, 23]))
        rows.append((f"{rng.randrange(16**4):04x}-{i}", key, t))
    return rows


def _brute_neighbours(rows):
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[1], []).append(r)
    for items in by_key.values():
        items.sort(key=lambda r: (r[2] is None, r[2] or datetime.datetime.min, r[0]))
        for i, r in enumerate(items):
            nxt = items[i + 1] if i + 1 < len(items) else None
            out[r[0]] = (i + 1, nxt[2] if nxt else None, nxt is not None)
    return out


def test_ordered_neighbours_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id string, key string, t timestamp_ntz").repartition(7)
    got = {r["id"]: (r["rank_in_key"], r["next_ts"], r["has_next"])
           for r in ordered_neighbours(df, "key", "t", "id").collect()}
    assert got == _brute_neighbours(rows)


def test_count_events_before_match_brute_force(spark):
    rows = _rows(seed=5)
    df = spark.createDataFrame(rows, "id string, key string, t timestamp_ntz").where(F.col("t").isNotNull())
    events = df.select("key", epoch_us(F.col("t")).alias("et"))
    probes = df.select("id", "key", (epoch_us(F.col("t")) - F.lit(3 * 86_400_000_000)).alias("pt"))
    present = [r for r in rows if r[2] is not None]
    for inclusive in (False, True):
        got = {r["id"]: r["n"] for r in count_events_before(
            probes, events, "key", "pt", "et", inclusive=inclusive, out_col="n").collect()}
        for rid, key, t in present:
            cut = t - datetime.timedelta(days=3)
            want = sum(1 for _, k2, t2 in present if k2 == key and (t2 <= cut if inclusive else t2 < cut))
            assert got[rid] == want


def test_kinds_of_events_are_counted_in_one_sweep(spark):
    rows = [r for r in _rows(seed=6) if r[2] is not None]
    df = spark.createDataFrame(rows, "id string, key string, t timestamp_ntz").withColumn("us", epoch_us(F.col("t")))
    late = F.hour("t") > 4
    got = count_events_before(df, df, "key", "us", "us", inclusive=True, kinds={"late": late, "early": ~late})
    assert set(got.columns) == {*df.columns, "late", "early"}
    counts = {r["id"]: (r["late"], r["early"]) for r in got.collect()}
    for rid, key, t in rows:
        before = [u.hour > 4 for _, k, u in rows if k == key and u <= t]
        assert counts.pop(rid) == (sum(before), len(before) - sum(before))
    assert not counts


def test_range_strategy_matches_brute_force(spark):
    rows = _rows(seed=21)
    df = spark.createDataFrame(rows, "id string, key string, t timestamp_ntz").repartition(5)
    got = {r["id"]: (r["rank_in_key"], r["next_ts"], r["has_next"])
           for r in ordered_neighbours(df, "key", "t", "id", strategy="range", range_partitions=9).collect()}
    assert got == _brute_neighbours(rows)


def test_count_within_days_matches_brute_force(spark):
    rows = _rows(seed=8)
    df = spark.createDataFrame(rows, "id string, key string, t timestamp_ntz").repartition(5)
    got = {r["id"]: (r["a"], r["b"]) for r in count_within_days(df, "key", "t", "id", (1, 7), ("a", "b")).collect()}
    present = [r for r in rows if r[2] is not None]
    for rid, key, t in present:
        assert got.pop(rid) == tuple(sum(1 for _, k, u in present if k == key and t - datetime.timedelta(days=n) <= u < t) for n in (1, 7))
    assert not got
