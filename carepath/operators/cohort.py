"""Admission cohort, readmission labels and readmission rates.

The cohort is every inpatient or emergency encounter with a patient.  Each
patient's cohort rows are ordered by ``START`` (nulls last, ties by ``Id``);
an admission is readmitted when the next cohort admission starts 1 to
``window_days`` whole days after its discharge.  A patient's last admission
has no follow-up and is dropped from the index admissions unless asked for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timecalc import DAY_US, elapsed_days
from .timeline import ordered_neighbours

COHORT_CLASSES = ("inpatient", "emergency")
READMIT_WINDOW_DAYS = 30
LABEL = "READMITTED_30"
COHORT_COLUMNS = ("Id", "PATIENT", "START", "STOP", "ENCOUNTERCLASS")


def admission_cohort(encounters: DataFrame, classes: Sequence[str] = COHORT_CLASSES,
                     extra: Sequence[str] = ()) -> DataFrame:
    """Encounters whose class is exactly one of ``classes`` and whose patient is known.

    The class match is case- and space-sensitive, as in the source exports.
    ``extra`` names further encounter columns to carry along.
    """
    return (encounters
            .where(F.col("ENCOUNTERCLASS").isin(*classes) & F.col("PATIENT").isNotNull())
            .select(*COHORT_COLUMNS, *extra))


def ranked_cohort(cohort: DataFrame, *, key_attributes: DataFrame | None = None,
                  bucket_us: int = DAY_US, strategy: str = "day_buckets") -> DataFrame:
    """Cohort rows with ``rank_in_patient``, ``NEXT_ADMISSION`` and ``has_next``.

    ``strategy`` chooses the skew-safe ordering (see ``ordered_neighbours``).
    """
    return ordered_neighbours(cohort, "PATIENT", "START", "Id",
                              rank_col="rank_in_patient", next_col="NEXT_ADMISSION",
                              has_next_col="has_next", key_attributes=key_attributes,
                              bucket_us=bucket_us, strategy=strategy)


def label_admissions(cohort: DataFrame, *, window_days: int = READMIT_WINDOW_DAYS,
                     keep_last: bool = False, label_col: str = LABEL,
                     key_attributes: DataFrame | None = None,
                     bucket_us: int = DAY_US, strategy: str = "day_buckets") -> DataFrame:
    """Label each cohort admission by readmission within ``window_days``.

    Adds ``NEXT_ADMISSION``, ``DAYS_TO_NEXT`` (floored whole days from
    ``STOP`` to the next ``START``), the boolean label (never null) and
    ``is_last``.  With ``keep_last=False`` the last row of each patient is
    dropped, leaving the index admissions.
    """
    ranked = ranked_cohort(cohort, key_attributes=key_attributes, bucket_us=bucket_us, strategy=strategy)
    days = elapsed_days(F.col("STOP"), F.col("NEXT_ADMISSION"))
    out = ranked.withColumns({
        "DAYS_TO_NEXT": days,
        label_col: F.coalesce(days.between(1, window_days), F.lit(False)),
        "is_last": ~F.col("has_next"),
    })
    if not keep_last:
        out = out.where(F.col("has_next"))
    return out.drop("has_next")


def readmission_rate(labelled_with_last: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Cohort rows, index admissions, readmissions and their rate, in one pass."""
    agg = labelled_with_last.agg(
        F.count(F.lit(1)).alias("cohort_rows"),
        F.count(F.when(~F.col("is_last"), 1)).alias("index_admissions"),
        F.count(F.when(~F.col("is_last") & F.col(label_col), 1)).alias("readmissions"),
    )
    return agg.select(
        F.col("cohort_rows").cast("bigint"),
        F.col("index_admissions").cast("bigint"),
        F.col("readmissions").cast("bigint"),
        F.try_divide(F.col("readmissions"), F.col("index_admissions")).cast("double").alias("rate"),
    )


def readmission_rate_by_window(index_admissions: DataFrame,
                               windows: Sequence[int] = (7, 14, 30, 60, 90)) -> DataFrame:
    """Readmissions for several window lengths from one scan of the labels."""
    days = F.col("DAYS_TO_NEXT")
    agg = index_admissions.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count(F.when(days.between(1, w), 1)).alias(f"r{w}") for w in windows])
    rows = F.explode(F.array(*[
        F.struct(F.lit(w).cast("int").alias("window_days"), F.col(f"r{w}").alias("readmissions"))
        for w in windows]))
    return agg.select(F.col("n"), rows.alias("r")).select(
        F.col("r.window_days").alias("window_days"),
        F.col("n").cast("bigint").alias("index_admissions"),
        F.col("r.readmissions").cast("bigint").alias("readmissions"),
        F.try_divide(F.col("r.readmissions"), F.col("n")).cast("double").alias("rate"),
    )


def readmission_rate_by_group(index_with_groups: DataFrame,
                              group_columns: Sequence[str] = ("GENDER", "RACE", "ETHNICITY",
                                                              "ENCOUNTERCLASS"),
                              label_col: str = LABEL) -> DataFrame:
    """Rate per value of each grouping column; null values form their own group.

    Rows are unpivoted to (column, value) pairs and aggregated once, with
    map-side partial aggregation, so a dominant value costs no extra shuffle.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("group_column"), F.col(c).cast("string").alias("group_value"))
        for c in group_columns]))
    long = index_with_groups.select(pairs.alias("g"), F.col(label_col).alias("_y"))
    agg = long.groupBy(F.col("g.group_column").alias("group_column"),
                       F.col("g.group_value").alias("group_value")).agg(
        F.count(F.lit(1)).alias("index_admissions"),
        F.count(F.when(F.col("_y"), 1)).alias("readmissions"))
    return agg.select(
        "group_column", "group_value",
        F.col("index_admissions").cast("bigint"), F.col("readmissions").cast("bigint"),
        F.try_divide(F.col("readmissions"), F.col("index_admissions")).cast("double").alias("rate"))


def readmission_rate_by_month(index_admissions: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Index admissions and readmissions per calendar month of ``START``."""
    month = F.trunc(F.col("START").cast("date"), "month").alias("month_start")
    agg = (index_admissions.where(F.col("START").isNotNull())
           .groupBy(month)
           .agg(F.count(F.lit(1)).alias("index_admissions"),
                F.count(F.when(F.col(label_col), 1)).alias("readmissions")))
    return agg.select(
        "month_start", F.col("index_admissions").cast("bigint"),
        F.col("readmissions").cast("bigint"),
        F.try_divide(F.col("readmissions"), F.col("index_admissions")).cast("double").alias("rate"))


def days_to_next_histogram(index_admissions: DataFrame,
                           window_days: int = READMIT_WINDOW_DAYS) -> DataFrame:
    """Index admissions per whole-day gap to the next admission (null gap included)."""
    agg = index_admissions.groupBy("DAYS_TO_NEXT").agg(F.count(F.lit(1)).alias("admissions"))
    return agg.select(
        F.col("DAYS_TO_NEXT").cast("bigint"),
        F.col("admissions").cast("bigint"),
        F.coalesce(F.col("DAYS_TO_NEXT").between(1, window_days), F.lit(False)).alias("readmitted"))


def patient_timelines(labelled_with_last: DataFrame, label_col: str = LABEL) -> DataFrame:
    """One row per cohort patient with its admission Ids in timeline order.

    Ids are gathered as (rank, Id) pairs and sorted by the rank computed by
    the bucketed ordering, so the array order does not depend on how rows
    arrive.  The array itself holds a whole timeline by definition.
    """
    agg = labelled_with_last.groupBy("PATIENT").agg(
        F.count(F.lit(1)).alias("admissions"),
        F.min("START").alias("first_start"),
        F.max("START").alias("last_start"),
        F.count(F.when(~F.col("is_last") & F.col(label_col), 1)).alias("readmissions"),
        F.array_sort(F.collect_list(F.struct("rank_in_patient", "Id"))).alias("_ids"),
    )
    return agg.select(
        "PATIENT", F.col("admissions").cast("bigint"), "first_start", "last_start",
        F.col("readmissions").cast("bigint"),
        F.transform("_ids", lambda s: s["Id"]).alias("admission_ids"))


def label_distribution(index_admissions: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Rows per label value (0 or 1) and their share of all index admissions."""
    counts = index_admissions.groupBy(F.col(label_col).cast("int").alias(label_col)).agg(
        F.count(F.lit(1)).alias("label_count"))
    # The aggregate has at most two rows, so a global window over it is cheap.
    total = F.sum("label_count").over(Window.partitionBy())
    return counts.select(label_col, F.col("label_count").cast("bigint"),
                         (F.col("label_count") / total).cast("double").alias("share"))


def readmission_rate_by_organization(index_admissions: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Index admissions, readmissions and rate per facility of the index admission.

    Facilities are heavily skewed; the grouping aggregates map-side first, so
    a facility with most admissions still shuffles one partial row per task.
    """
    agg = index_admissions.groupBy("ORGANIZATION").agg(
        F.count(F.lit(1)).alias("index_admissions"),
        F.count(F.when(F.col(label_col), 1)).alias("readmissions"),
        F.countDistinct("PATIENT").alias("patients"))
    return agg.select(
        "ORGANIZATION", F.col("index_admissions").cast("bigint"), F.col("readmissions").cast("bigint"),
        F.col("patients").cast("bigint"),
        F.try_divide(F.col("readmissions"), F.col("index_admissions")).cast("double").alias("rate"))


def risk_adjusted_rates(scored: DataFrame, group: str, overall_rate: float | None) -> DataFrame:
    """Observed and expected readmissions per value of ``group``; ``score`` is each admission's expected share.

    ``ratio`` is observed to expected, null when none are expected, and
    ``adjusted_rate`` the ratio times ``overall_rate``.
    """
    counts = scored.groupBy(group).agg(F.count("*").alias("index_admissions"), F.count_if(F.col("label") == 1).alias("readmissions"),
                                       F.sum("score").alias("expected"))
    ratio = F.try_divide(F.col("readmissions"), F.col("expected"))
    return counts.withColumns({"ratio": ratio, "adjusted_rate": ratio * F.lit(overall_rate).cast("double")})
