"""Per-admission features of the readmission model.

Patient-level inputs (demographics, lifetime condition and medication totals
and the first onset of each high-risk keyword) are aggregated once per
patient, with map-side partial aggregation, into a *patient profile*.  The
profile reaches admission rows through the timeline bucket summary of
:func:`carepath.operators.timeline.ordered_neighbours`, never through a
row-level join on the patient key, so a patient holding a large share of all
admissions does not end up in one task.

Look-back counts come from totals per patient and day
(:func:`carepath.operators.timeline.count_within_days`), point-in-time totals from the
bucketed sweep :func:`carepath.operators.timeline.count_events_before`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.keywords import HIGH_RISK_KEYWORDS, keyword_match, keyword_slug, matched_keywords
from ..functions.timecalc import DAY_US, elapsed_days, epoch_us, ntz_literal, weekday_monday0
from .cohort import LABEL, label_admissions
from .timeline import count_events_before, count_within_days

LOOKBACK_DAYS = (30, 90, 180, 365)
POLYPHARMACY_MIN_ROWS = 5
AGE_YEAR_DAYS = 365.25

FEATURE_COLUMNS = (
    "AGE_AT_ADMISSION", "LENGTH_OF_STAY", "PRIOR_ADMITS_30", "PRIOR_ADMITS_90",
    "PRIOR_ADMITS_180", "PRIOR_ADMITS_365", "HIGH_RISK_CONDITIONS", "TOTAL_CONDITIONS",
    "TOTAL_MEDICATIONS", "POLYPHARMACY", "NUM_PROCEDURES", "DAY_OF_WEEK", "MONTH",
    "IS_WEEKEND", "GENDER", "RACE", "ETHNICITY",
)
CATEGORY_COLUMNS = ("GENDER", "RACE", "ETHNICITY")


def onset_column(keyword: str) -> str:
    return f"ONSET_{keyword_slug(keyword).upper()}"


# ---------------------------------------------------------------- patient level

def demographics(patients: DataFrame) -> DataFrame:
    """Raw demographics keyed by ``PATIENT`` (the patients' ``Id``)."""
    return patients.select(F.col("Id").alias("PATIENT"), "BIRTHDATE", "GENDER", "RACE", "ETHNICITY")


def condition_totals(conditions: DataFrame) -> DataFrame:
    """Lifetime condition rows per patient: any date, repeated rows included."""
    return (conditions.where(F.col("PATIENT").isNotNull()).groupBy("PATIENT")
            .agg(F.count(F.lit(1)).cast("bigint").alias("TOTAL_CONDITIONS")))


def medication_totals(medications: DataFrame) -> DataFrame:
    """Lifetime prescription rows per patient and the polypharmacy flag."""
    agg = (medications.where(F.col("PATIENT").isNotNull()).groupBy("PATIENT")
           .agg(F.count(F.lit(1)).cast("bigint").alias("TOTAL_MEDICATIONS")))
    return agg.withColumn("POLYPHARMACY",
                          (F.col("TOTAL_MEDICATIONS") >= POLYPHARMACY_MIN_ROWS).cast("int"))


def procedure_counts(procedures: DataFrame) -> DataFrame:
    """Procedure rows per encounter, repeated rows included."""
    return (procedures.where(F.col("ENCOUNTER").isNotNull()).groupBy("ENCOUNTER")
            .agg(F.count(F.lit(1)).cast("bigint").alias("NUM_PROCEDURES")))


def condition_profile(conditions: DataFrame,
                      keywords: Sequence[str] = HIGH_RISK_KEYWORDS) -> DataFrame:
    """Per patient: lifetime condition rows and first onset (epoch us) of each keyword."""
    onset_us = epoch_us(F.col("START"))
    return (conditions.where(F.col("PATIENT").isNotNull()).groupBy("PATIENT").agg(
        F.count(F.lit(1)).cast("bigint").alias("TOTAL_CONDITIONS"),
        *[F.min(F.when(keyword_match(F.col("DESCRIPTION"), k), onset_us)).alias(onset_column(k))
          for k in keywords]))


def patient_profile(patients: DataFrame, conditions: DataFrame, medications: DataFrame,
                    keywords: Sequence[str] = HIGH_RISK_KEYWORDS) -> DataFrame:
    """One row per patient key seen in any of the three tables.

    The three sources are unioned into one long table of patient facts and
    aggregated once by patient (one shuffle, with map-side partial
    aggregation), instead of aggregating each and joining the results.
    Demographics come from the single ``patients`` row of the key.
    """
    onset_us = epoch_us(F.col("START"))
    demo_cols = ("BIRTHDATE", "GENDER", "RACE", "ETHNICITY")
    typed_null = {"BIRTHDATE": "date", "GENDER": "string", "RACE": "string", "ETHNICITY": "string"}
    onsets = [onset_column(k) for k in keywords]

    def facts(df: DataFrame, src: str, demo: bool, onset: bool) -> DataFrame:
        return df.select(
            F.col("PATIENT"), F.lit(src).alias("_src"),
            *[(F.col(c) if demo else F.lit(None).cast(typed_null[c])).alias(c) for c in demo_cols],
            *[(F.when(keyword_match(F.col("DESCRIPTION"), k), onset_us) if onset
               else F.lit(None).cast("bigint")).alias(onset_column(k)) for k in keywords])

    long = (facts(demographics(patients), "p", True, False)
            .unionByName(facts(conditions.where(F.col("PATIENT").isNotNull()), "c", False, True))
            .unionByName(facts(medications.where(F.col("PATIENT").isNotNull()), "m", False, False)))
    return long.groupBy("PATIENT").agg(
        *[F.max(c).alias(c) for c in demo_cols],
        F.count(F.when(F.col("_src") == "c", 1)).cast("bigint").alias("TOTAL_CONDITIONS"),
        *[F.min(c).alias(c) for c in onsets],
        F.count(F.when(F.col("_src") == "m", 1)).cast("bigint").alias("TOTAL_MEDICATIONS"))


def high_risk_count(start: Column, keywords: Sequence[str] = HIGH_RISK_KEYWORDS) -> Column:
    """Keywords whose first onset is on or before ``start`` (0 for a null start)."""
    start_us = epoch_us(start)
    hits = [F.coalesce(F.col(onset_column(k)) <= start_us, F.lit(False)).cast("int")
            for k in keywords]
    total = hits[0]
    for h in hits[1:]:
        total = total + h
    return total.cast("int")


# ---------------------------------------------------------------- admission level

def prior_admission_counts(cohort: DataFrame, lookback_days: Sequence[int] = LOOKBACK_DAYS) -> DataFrame:
    """``PRIOR_ADMITS_N``, the patient's cohort starts in ``[START - N days, START)``, by ``Id``, for every row with a ``START``."""
    return count_within_days(cohort, "PATIENT", "START", "Id", lookback_days, [f"PRIOR_ADMITS_{n}" for n in lookback_days])


def prior_admissions(rows: DataFrame, cohort: DataFrame,
                     lookback_days: Sequence[int] = LOOKBACK_DAYS) -> DataFrame:
    """Look-back counts for every row; a null ``START`` gives 0 everywhere."""
    counts = prior_admission_counts(cohort, lookback_days)
    out = rows.select("Id").join(counts, "Id", "left")
    return out.select("Id", *[F.coalesce(F.col(f"PRIOR_ADMITS_{n}"), F.lit(0)).cast("bigint")
                              .alias(f"PRIOR_ADMITS_{n}") for n in lookback_days])


def point_in_time_counts(rows: DataFrame, conditions: DataFrame, medications: DataFrame,
                         bucket_us: int = DAY_US) -> DataFrame:
    """Per ``Id`` with a non-null ``START``: condition and medication rows dated on or before it."""
    events = (conditions.where(F.col("PATIENT").isNotNull() & F.col("START").isNotNull())
              .select("PATIENT", F.lit("c").alias("_src"), epoch_us(F.col("START")).alias("_t"))
              .unionByName(
                  medications.where(F.col("PATIENT").isNotNull() & F.col("START").isNotNull())
                  .select("PATIENT", F.lit("m").alias("_src"), epoch_us(F.col("START")).alias("_t"))))
    probes = rows.where(F.col("START").isNotNull()).select("Id", "PATIENT", epoch_us(F.col("START")).alias("_p"))
    names = {"CONDITIONS_AS_OF": "c", "MEDICATIONS_AS_OF": "m"}
    counted = count_events_before(probes, events, "PATIENT", "_p", "_t", inclusive=True, bucket_us=bucket_us,
                                  kinds={name: F.col("_src") == src for name, src in names.items()})
    return counted.groupBy("Id").agg(*[F.max(name).alias(name) for name in names])


def point_in_time_totals(index_rows: DataFrame, cohort: DataFrame, conditions: DataFrame,
                         medications: DataFrame, bucket_us: int = DAY_US) -> DataFrame:
    """Leak-free totals per index admission; a null start gives 0 for all three."""
    counts = point_in_time_counts(cohort, conditions, medications, bucket_us)
    out = index_rows.select("Id").join(counts, "Id", "left")
    meds = F.coalesce(F.col("MEDICATIONS_AS_OF"), F.lit(0)).cast("bigint")
    return out.select(
        "Id", F.coalesce(F.col("CONDITIONS_AS_OF"), F.lit(0)).cast("bigint").alias("CONDITIONS_AS_OF"),
        meds.alias("MEDICATIONS_AS_OF"),
        (meds >= POLYPHARMACY_MIN_ROWS).cast("int").alias("POLYPHARMACY_AS_OF"))


def age_days(birthdate: Column, start: Column) -> Column:
    return elapsed_days(birthdate, start)


def age_years(birthdate: Column, at: Column) -> Column:
    return (elapsed_days(birthdate, at) / F.lit(AGE_YEAR_DAYS)).cast("double")


def current_age(patients: DataFrame, as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    """Each patient's age in fractional years at a fixed time."""
    return patients.select("Id", age_years(F.col("BIRTHDATE"), ntz_literal(as_of)).alias("AGE"))


def stay_calendar_columns(start: Column, stop: Column) -> dict[str, Column]:
    dow = weekday_monday0(start)
    return {
        "LENGTH_OF_STAY": elapsed_days(start, stop).cast("bigint"),
        "DAY_OF_WEEK": dow.cast("int"),
        "MONTH": F.month(start).cast("int"),
        "IS_WEEKEND": F.when(dow.isin(5, 6), 1).otherwise(0).cast("int"),
    }


def condition_keyword_flags(conditions: DataFrame,
                            keywords: Sequence[str] = HIGH_RISK_KEYWORDS) -> DataFrame:
    """Distinct diagnosis texts, the keywords each matches and its row count."""
    texts = (conditions.where(F.col("DESCRIPTION").isNotNull()).groupBy("DESCRIPTION")
             .agg(F.count(F.lit(1)).cast("bigint").alias("condition_rows")))
    kw = matched_keywords(F.col("DESCRIPTION"), keywords)
    return texts.select("DESCRIPTION", kw.alias("keywords"),
                        F.size(kw).cast("int").alias("keyword_count"), "condition_rows")


def high_risk_prevalence(index_with_profile: DataFrame,
                         keywords: Sequence[str] = HIGH_RISK_KEYWORDS,
                         label_col: str = LABEL) -> DataFrame:
    """Index admissions carrying each keyword at admission, and their readmissions."""
    start_us = epoch_us(F.col("START"))
    flags = F.explode(F.array(*[
        F.struct(F.lit(k).alias("keyword"),
                 F.coalesce(F.col(onset_column(k)) <= start_us, F.lit(False)).alias("hit"))
        for k in keywords]))
    long = index_with_profile.select(flags.alias("f"), F.col(label_col).alias("_y"))
    agg = long.groupBy(F.col("f.keyword").alias("keyword")).agg(
        F.count(F.when(F.col("f.hit"), 1)).alias("index_admissions"),
        F.count(F.when(F.col("f.hit") & F.col("_y"), 1)).alias("readmissions"))
    return agg.select(
        "keyword", F.col("index_admissions").cast("bigint"), F.col("readmissions").cast("bigint"),
        F.try_divide(F.col("readmissions"), F.col("index_admissions")).cast("double").alias("rate"))


def feature_rows(cohort: DataFrame, patients: DataFrame, conditions: DataFrame,
                 medications: DataFrame, procedures: DataFrame, *,
                 keywords: Sequence[str] = HIGH_RISK_KEYWORDS,
                 keep_last: bool = False, point_in_time: bool = False,
                 bucket_us: int = DAY_US) -> DataFrame:
    """Labelled admissions with every feature input, before the zero fill.

    ``keep_last=True`` also returns each patient's last admission, flagged by
    ``is_last``, which incremental maintenance needs.  ``point_in_time=True``
    counts only condition and medication rows dated on or before the
    admission (``medications`` then needs ``START``); by default the totals
    are lifetime counts, which include records from after the admission.
    """
    profile = patient_profile(patients, conditions, medications.select("PATIENT"), keywords)
    if point_in_time:
        profile = profile.drop("TOTAL_CONDITIONS", "TOTAL_MEDICATIONS")
    rows = label_admissions(cohort, keep_last=keep_last, key_attributes=profile,
                            bucket_us=bucket_us)
    prior = prior_admission_counts(cohort)
    procs = procedure_counts(procedures).withColumnRenamed("ENCOUNTER", "Id")
    if point_in_time:
        as_of = point_in_time_counts(cohort, conditions, medications, bucket_us).select(
            "Id", F.col("CONDITIONS_AS_OF").alias("TOTAL_CONDITIONS"),
            F.col("MEDICATIONS_AS_OF").alias("TOTAL_MEDICATIONS"))
        rows = rows.join(as_of, "Id", "left")
    start, stop = F.col("START"), F.col("STOP")
    return (rows.join(prior, "Id", "left").join(procs, "Id", "left")
            .withColumns({
                "AGE_DAYS": age_days(F.col("BIRTHDATE"), start),
                "AGE_AT_ADMISSION": age_years(F.col("BIRTHDATE"), start),
                **stay_calendar_columns(start, stop),
                "HIGH_RISK_CONDITIONS": high_risk_count(start, keywords),
            }))


def zero_filled_features(rows: DataFrame, label_col: str = LABEL,
                         extra: Sequence[str] = ()) -> DataFrame:
    """The modelling table: 17 features and the 0/1 label, numeric nulls as 0."""
    def zero(name: str, dtype: str) -> Column:
        return F.coalesce(F.col(name).cast(dtype), F.lit(0).cast(dtype)).alias(name)

    meds = F.coalesce(F.col("TOTAL_MEDICATIONS"), F.lit(0)).cast("bigint")
    return rows.select(
        "Id", "PATIENT",
        zero("AGE_AT_ADMISSION", "double"),
        zero("LENGTH_OF_STAY", "bigint"),
        *[zero(f"PRIOR_ADMITS_{n}", "bigint") for n in LOOKBACK_DAYS],
        zero("HIGH_RISK_CONDITIONS", "int"),
        zero("TOTAL_CONDITIONS", "bigint"),
        meds.alias("TOTAL_MEDICATIONS"),
        (meds >= POLYPHARMACY_MIN_ROWS).cast("int").alias("POLYPHARMACY"),
        zero("NUM_PROCEDURES", "bigint"),
        zero("DAY_OF_WEEK", "int"),
        zero("MONTH", "int"),
        zero("IS_WEEKEND", "int"),
        "GENDER", "RACE", "ETHNICITY",
        F.col(label_col).cast("int").alias(label_col),
        *extra,
    )


def build_feature_table(cohort: DataFrame, patients: DataFrame, conditions: DataFrame,
                        medications: DataFrame, procedures: DataFrame, **kwargs) -> DataFrame:
    """One row per index admission with the 17 features and the label."""
    return zero_filled_features(
        feature_rows(cohort, patients, conditions, medications, procedures, **kwargs))
