"""A key holding a third of all rows is spread over many tasks.

Rows are made up for the test: one hot key with a third of the rows over a
year of days, the rest spread over many keys.
"""

import datetime as dt

from pyspark.sql import functions as F

from carepath.functions.timecalc import epoch_us
from carepath.operators.timeline import count_events_before, ordered_neighbours


def _rows(spark, n=30000):
    base = dt.datetime(2020, 1, 1)
    df = spark.range(n).select(
        F.format_string("id%06d", "id").alias("id"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.format_string("k%d", F.col("id") % 997)).alias("key"),
        (F.lit(base) + F.make_dt_interval(F.col("id") % 365, F.col("id") % 24)).cast("timestamp_ntz").alias("t"))
    return df


def _largest_share(df):
    sizes = [r["n"] for r in df.groupBy(F.spark_partition_id().alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()]
    return max(sizes) / sum(sizes)


def test_hot_key_is_split_across_partitions(spark):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = _rows(spark)
        ranked = ordered_neighbours(df, "key", "t", "id")
        assert _largest_share(ranked) < 0.15
        hot = ranked.where("key = 'hot'")
        assert hot.agg(F.max("rank_in_key")).first()[0] == 10000
        events = df.select("key", epoch_us(F.col("t")).alias("et"))
        probes = df.select("id", "key", (epoch_us(F.col("t")) - F.lit(86_400_000_000 * 30)).alias("pt"))
        counted = count_events_before(probes, events, "key", "pt", "et", out_col="n")
        assert _largest_share(counted) < 0.15
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_range_strategy_splits_one_hot_timestamp(spark):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # A third of the rows share one key and one timestamp.
        df = _rows(spark).withColumn("t", F.when(F.col("key") == "hot", F.lit(dt.datetime(2020, 5, 5)))
                                     .otherwise(F.col("t")).cast("timestamp_ntz"))
        ranked = ordered_neighbours(df, "key", "t", "id", strategy="range", range_partitions=16)
        assert _largest_share(ranked) < 0.15
        got = {r["id"]: r["rank_in_key"] for r in ranked.where("key = 'hot'").collect()}
        assert sorted(got.values()) == list(range(1, 10001))
        assert [i for i, _ in sorted(got.items(), key=lambda kv: kv[1])] == sorted(got)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
