"""Reports that go beyond the readmission study itself: follow-up after discharge, pairs of diagnoses, drift.

Like those of :mod:`carepath.plans.queries`, each takes a session and the folder
with the clinical tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cohort as C
from ..operators import comorbidity as CM
from ..operators import drift as DR
from ..operators import episodes as EP
from ..operators import features as FT
from ..operators import follow_up as FU
from ..operators import prepare as PR
from ..sources.loader import read_table
from . import prediction
from . import queries as q


def readmission_free_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of episodes of care still without a readmission after each number of days."""
    cohort = C.admission_cohort(read_table(spark, data_dir, "encounters", q.ENCOUNTER_COLUMNS))
    return FU.readmission_free_curve(EP.care_episodes(cohort), read_table(spark, data_dir, "patients", ["Id", "DEATHDATE"]))


def follow_up_visit_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission rate with and without a clinic visit in the week after discharge, by number of high-risk conditions.

    Admissions followed by another within the week are left out: they had no full week for a visit.
    """
    encounters = read_table(spark, data_dir, "encounters", q.ENCOUNTER_COLUMNS)
    profile = FT.condition_profile(read_table(spark, data_dir, "conditions", ["PATIENT", "START", "DESCRIPTION"]))
    admissions = (C.label_admissions(C.admission_cohort(encounters), key_attributes=profile)
                  .where(F.col("DAYS_TO_NEXT") >= FU.VISIT_DAYS)
                  .select("PATIENT", "STOP", C.LABEL, FT.high_risk_count(F.col("START")).alias("HIGH_RISK_CONDITIONS")))
    rows = FU.with_follow_up(admissions, C.admission_cohort(encounters, FU.CLINIC_CLASSES))
    return (rows.groupBy("HIGH_RISK_CONDITIONS", "followed_up")
            .agg(F.count("*").alias("admissions"), F.count_if(F.col(C.LABEL)).alias("readmissions"))
            .withColumn("rate", F.col("readmissions") / F.col("admissions")))


def comorbidity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission rate of every two diagnoses known together at an admission, beside the rates of each."""
    cohort = C.admission_cohort(read_table(spark, data_dir, "encounters", q.ENCOUNTER_COLUMNS))
    return CM.comorbidity_pairs(C.label_admissions(cohort), read_table(spark, data_dir, "conditions", ["PATIENT", "START", "CODE"]))


def feature_drift(spark: SparkSession, data_dir: str, cutoff: str = prediction.CUTOFF) -> DataFrame:
    """How far each feature has moved in every year from ``cutoff`` on, against the years before."""
    return DR.feature_drift(prediction.write_features_as_known(spark, data_dir), PR.NUMERIC_FEATURES, FT.CATEGORY_COLUMNS, cutoff)
