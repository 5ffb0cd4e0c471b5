"""Continuous episodes of care: transfers and overlapping stays joined into one.

An admission that starts less than 24 hours after the latest discharge so far
continues the patient's episode.  Two admissions of one calendar day are always
less than 24 hours apart, so only a day's first admission can begin an episode.
Rows are therefore merged to one per patient and day, with partial aggregation,
before anything is ordered: a patient's timeline is then bounded by the
time span, however many rows the patient has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timecalc import elapsed_days
from .cohort import LABEL, READMIT_WINDOW_DAYS


def care_episodes(cohort: DataFrame, window_days: int = READMIT_WINDOW_DAYS) -> DataFrame:
    """One row per episode of the admissions in ``cohort``, labelled by readmission within ``window_days``.

    ``EPISODE_ID`` is the first admission's ``Id`` (ties by ``Id``), ``STOP``
    the latest end in the episode.  A missing ``STOP``, or one before ``START``,
    counts as ``START``.  Rows without a ``START`` are left out.
    """
    start, stop = F.col("START"), F.col("STOP")
    days = (cohort.where(start.isNotNull() & F.col("PATIENT").isNotNull())
            .groupBy("PATIENT", start.cast("date").alias("day"))
            .agg(F.min(F.struct("START", "Id")).alias("first"), F.max(F.greatest(start, stop)).alias("end"),
                 F.count("*").alias("admissions")))
    timeline = Window.partitionBy("PATIENT").orderBy("day")
    latest_end = F.max("end").over(timeline.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(elapsed_days(latest_end, F.col("first.START")) >= 1, F.lit(True))
    episodes = (days.withColumn("begins", begins.cast("int"))
                .withColumn("episode", F.sum("begins").over(timeline))
                .groupBy("PATIENT", "episode")
                .agg(F.min("first").alias("first"), F.max("end").alias("STOP"), F.sum("admissions").alias("admissions")))
    following = F.lead("first.START").over(Window.partitionBy("PATIENT").orderBy("episode"))
    return (episodes.withColumn("following", following)
            .withColumn("DAYS_TO_NEXT", elapsed_days(F.col("STOP"), F.col("following")))
            .select(F.col("first.Id").alias("EPISODE_ID"), "PATIENT", F.col("first.START").alias("START"), "STOP",
                    "admissions", "DAYS_TO_NEXT",
                    F.coalesce(F.col("DAYS_TO_NEXT").between(1, window_days), F.lit(False)).alias(LABEL),
                    F.col("following").isNull().alias("is_last")))
