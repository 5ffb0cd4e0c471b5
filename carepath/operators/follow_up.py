"""What happens after discharge: time until the next episode of care, and early clinic visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timecalc import as_ntz, elapsed_days, ntz_literal

AS_OF = "2026-01-01 00:00:00"
CLINIC_CLASSES = ("wellness", "ambulatory", "outpatient")
VISIT_DAYS = 7


def readmission_free_curve(episodes: DataFrame, patients: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Share of episodes of care still without a readmission after each number of days (Kaplan-Meier).

    ``episodes`` come from :func:`carepath.operators.episodes.care_episodes`.
    A patient's last episode is lost from view at ``as_of`` or at death,
    whichever comes first, and at the earliest on the day of discharge.
    """
    last, deaths = F.col("is_last"), patients.select(F.col("Id").alias("PATIENT"), "DEATHDATE")
    observed = elapsed_days(F.col("STOP"), F.least(ntz_literal(as_of), as_ntz(F.col("DEATHDATE"))))
    days = F.when(last, F.greatest(observed, F.lit(0))).otherwise(F.col("DAYS_TO_NEXT"))
    ends = (episodes.join(deaths, "PATIENT", "left").groupBy(days.cast("bigint").alias("days"))
            .agg(F.count_if(~last).alias("readmitted"), F.count_if(last).alias("lost")))
    # One row per number of days is left, so these windows are as short as the records are long.
    at_risk = F.sum(F.col("readmitted") + F.col("lost")).over(Window.orderBy(F.desc("days")))
    kept = 1 - F.col("readmitted") / F.col("at_risk")
    return ends.withColumn("at_risk", at_risk).select(
        "days", "at_risk", "readmitted", "lost", F.product(kept).over(Window.orderBy("days")).alias("readmission_free"))


def with_follow_up(admissions: DataFrame, visits: DataFrame, days: int = VISIT_DAYS) -> DataFrame:
    """``admissions`` with ``followed_up``: whether a visit of the patient starts in ``[STOP, STOP + days)``.

    Visits are merged to the first and last of each patient and day, so that a
    patient with many visits or admissions is spread over days.  Without a
    ``STOP`` the flag is false.
    """
    def day(ts: str):
        return F.unix_date(F.col(ts).cast("date")).alias("_day")

    by_day = (visits.where(F.col("START").isNotNull()).select("PATIENT", day("START"), F.col("START").alias("seen"))
              .unionByName(admissions.where(F.col("STOP").isNotNull()).select("PATIENT", day("STOP")), allowMissingColumns=True)
              .groupBy("PATIENT", "_day").agg(F.min("seen").alias("_first"), F.max("seen").alias("_same_day")))
    timeline = Window.partitionBy("PATIENT").orderBy("_day")
    seen = by_day.select("PATIENT", "_day", "_same_day",
                         F.min("_first").over(timeline.rangeBetween(1, days - 1)).alias("_between"),
                         F.min("_first").over(timeline.rangeBetween(days, days)).alias("_last_day"))
    stop = F.col("STOP")
    in_time = [F.col("_same_day") >= stop, F.col("_between").isNotNull(), F.col("_last_day") < stop + F.make_dt_interval(F.lit(days))]
    return (admissions.withColumn("_day", day("STOP")).join(seen, ["PATIENT", "_day"], "left")
            .withColumn("followed_up", F.greatest(*[F.coalesce(c, F.lit(False)) for c in in_time]))
            .drop("_day", "_same_day", "_between", "_last_day"))
