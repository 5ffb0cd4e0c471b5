"""Tables of admissions maintained as per-batch versions of the rows that changed.

Every batch writes, under ``batch_id=<n>``, only the rows it adds, changes or
removes, partitioned by a hash bucket of the patient.  The current table is
the newest version of each row.  A batch that was written to its end is
left as it is when it runs again, so replays after a failure change nothing.

A new admission changes little of a patient's timeline: itself, the admission
before it, and those whose look-back reaches it.  :func:`record_encounters`
finds that stretch, so that a batch neither rewrites nor recomputes the rest,
however many admissions the patient has.  An index from encounter to
patient, in buckets of the encounter's ``Id``, finds those that moved to another patient.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cohort import COHORT_COLUMNS, admission_cohort
from ..session import checkpoint_root
from ..sources.loader import path_exists

KEY_BUCKETS = 64
BUCKET = "key_bucket"


def key_bucket(key: Column, buckets: int = KEY_BUCKETS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def buckets_of(rows: DataFrame, key: str) -> list[int]:
    """Bucket numbers of the rows' keys (at most ``KEY_BUCKETS`` values)."""
    return sorted(r[0] for r in rows.select(key_bucket(F.col(key))).distinct().collect())


def write_version(rows: DataFrame, root: str, batch_id: int, key: str = "PATIENT") -> None:
    """Store ``rows`` as the version of one batch, unless that is complete already.

    What a broken run left of it stays: the same rows come again, and readers take each once.
    """
    path = f"{root}/batch_id={batch_id}"
    if path_exists(rows.sparkSession, f"{path}/_SUCCESS"):
        return
    # A row of nulls, which every reader leaves out, gives even an empty version its schema.
    empty = rows.sparkSession.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema])
    rows = rows.where(F.col(key).isNotNull()).unionByName(empty)
    # Rebalancing gives a bucket one file, and several only where it is large.
    rows.withColumn(BUCKET, key_bucket(F.col(key))).hint("rebalance", BUCKET).write.mode("append").partitionBy(BUCKET).parquet(path)


def history(spark: SparkSession, root: str, up_to_batch: int | None = None, buckets: list[int] | None = None) -> DataFrame:
    """All versions, or those up to ``up_to_batch``; with ``buckets``, only those key buckets are read."""
    rows = spark.read.parquet(root).where(F.col("Id").isNotNull())
    if up_to_batch is not None:
        rows = rows.where(F.col("batch_id") <= up_to_batch)
    if buckets is not None:
        rows = rows.where(F.col(BUCKET).isin(buckets))
    return rows.drop(BUCKET)


def newest_rows(versions: DataFrame, key: str = "PATIENT") -> DataFrame:
    """The newest version of each ``Id`` of each key, without ``batch_id``."""
    columns = [c for c in versions.columns if c != "batch_id"]
    values = [c for c in columns if c not in (key, "Id")]
    newest = versions.groupBy(key, "Id").agg(F.max_by(F.struct(*values), "batch_id").alias("x"))
    return newest.select(key, "Id", "x.*").select(*columns)


def current(spark: SparkSession, root: str) -> DataFrame:
    """The table as it stands: the newest version of every row that is not gone."""
    return newest_rows(history(spark, root)).where(~F.col("gone")).drop("gone")


def _encounter_index(root: str) -> str:
    return f"{root}_patient_by_encounter"


def _moved(spark: SparkSession, root: str, batch_id: int, arrived: DataFrame, every: DataFrame) -> DataFrame:
    """Encounters of the batch as stored for a patient whose cohort they are no longer in."""
    index = _encounter_index(root)
    if not batch_id or not path_exists(spark, index):
        return arrived.select("Id", "PATIENT").limit(0)
    known = history(spark, index, batch_id - 1, buckets_of(every, "Id")).select("Id", "PATIENT").distinct()
    return known.join(every.select("Id"), "Id", "left_semi").join(arrived.select("Id", "PATIENT"), ["Id", "PATIENT"], "left_anti")


def record_encounters(spark: SparkSession, encounters: DataFrame, root: str, batch_id: int,
                      lookback_days: int = 0) -> tuple[DataFrame, DataFrame]:
    """Store a batch's cohort rows; return what they affect of the timelines, and the rows that are gone.

    The first table holds cohort rows as they now stand.  Those with ``affected``
    are to be computed anew; the others are only there for the affected ones to
    look at: the next admission, and those up to ``lookback_days`` before.

    An encounter that arrives again replaces its earlier version.  If it has
    left the cohort or changed patient, it is gone for the earlier patient.
    Of several rows of one ``Id`` in a batch the one with the latest ``STOP`` counts.
    """
    rest = [c for c in COHORT_COLUMNS if c != "Id"]
    newest = (encounters.where("Id IS NOT NULL").groupBy("Id")
              .agg(F.max(F.struct("STOP", *[c for c in rest if c != "STOP"])).alias("x")).select("Id", *[f"x.{c}" for c in rest]))
    arrived = admission_cohort(newest)
    moved = _moved(spark, root, batch_id, arrived, newest)
    write_version(arrived.withColumn("gone", F.lit(False)).unionByName(moved.withColumn("gone", F.lit(True)), allowMissingColumns=True), root, batch_id)
    written = history(spark, f"{root}/batch_id={batch_id}")
    write_version(written.where("NOT gone").select("Id", "PATIENT"), _encounter_index(root), batch_id, key="Id")

    past = history(spark, root, batch_id, buckets_of(written, "PATIENT")).join(written.select("PATIENT").distinct(), "PATIENT", "left_semi")
    checkpoint_root(spark)
    timeline = affected_stretch(past, written, lookback_days).checkpoint()
    return timeline, written.where("gone").select("Id", "PATIENT")


def affected_stretch(past: DataFrame, written: DataFrame, lookback_days: int) -> DataFrame:
    """The part of the timelines in ``past`` that the ``written`` rows bear on, with ``affected`` marking the rows to compute anew.

    Every former and present ``START`` of a written row counts.  Rows without a ``START``
    come last in a timeline and are always part of it.
    """
    start, ahead = F.col("START"), F.make_dt_interval(F.lit(lookback_days))
    changed = (past.where("NOT gone").join(written.select("PATIENT", "Id").distinct(), ["PATIENT", "Id"], "left_semi").groupBy("PATIENT")
               .agg(F.min("START").alias("low"), F.when(~F.bool_or(start.isNull()), F.max("START") + ahead).alias("high")))
    rows = newest_rows(past).where("NOT gone").select(*COHORT_COLUMNS).join(changed, "PATIENT")
    before, after = F.col("low").isNull() | (start < F.col("low")), start > F.col("high")
    ends = rows.groupBy("PATIENT").agg(F.max(F.when(before, start)).alias("previous"), F.min(F.when(after, start)).alias("following"))
    # Without an admission before the changes, the stretch begins with the changes; without a bound it is open.
    first = F.coalesce("previous", "low")
    return (rows.join(ends, "PATIENT")
            .where(start.isNull() | ((start >= first - ahead) & F.coalesce(start <= F.col("following"), F.lit(True))))
            .withColumn("affected", start.isNull() | ((start >= first) & F.coalesce(~after, F.lit(True))))
            .select(*COHORT_COLUMNS, "affected"))


def with_gone(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """``rows`` to store as a version, with markers that hide the ``gone`` ones."""
    return rows.withColumn("gone", F.lit(False)).unionByName(gone.withColumn("gone", F.lit(True)), allowMissingColumns=True)


def compact(spark: SparkSession, root: str, into: str) -> int:
    """Write the newest version of every row of ``root`` as one version under ``into``; returns its batch id.

    It carries the newest batch id, so later batches continue on ``into``
    exactly as on ``root``, which is left as it is.
    """
    newest = int(spark.read.parquet(root).agg(F.max("batch_id")).first()[0])
    write_version(newest_rows(history(spark, root)), into, newest)
    if path_exists(spark, _encounter_index(root)):
        write_version(history(spark, _encounter_index(root)).select("Id", "PATIENT").distinct(), _encounter_index(into), newest, key="Id")
    return newest
