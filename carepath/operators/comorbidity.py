"""Pairs of diagnoses and the readmissions that go along with them.

A diagnosis counts from its first record on, so the admissions that know it
are all of the patient's admissions from that day on, and those that know two
diagnoses are the ones that know the later of them.  Pairs are therefore formed once per
patient instead of once per admission.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .cohort import LABEL

CODES_PER_TASK = 500


def _day(ts: str) -> Column:
    return F.col(ts).cast("date").alias("day")


def admissions_by_diagnosis(admissions: DataFrame, conditions: DataFrame) -> DataFrame:
    """Per ``PATIENT`` and diagnosis ``CODE``: admissions starting on or after its first day, and those readmitted."""
    onsets = (conditions.where(F.col("PATIENT").isNotNull() & F.col("CODE").isNotNull())
              .groupBy("PATIENT", "CODE").agg(F.min(_day("START")).alias("day")))
    per_day = (admissions.where(F.col("START").isNotNull()).groupBy("PATIENT", _day("START"))
               .agg(F.count("*").alias("n"), F.count_if(F.col(LABEL)).alias("r")))
    from_then_on = Window.partitionBy("PATIENT").orderBy(F.desc("day"))
    return (onsets.where(F.col("day").isNotNull()).unionByName(per_day, allowMissingColumns=True)
            .withColumns({c: F.sum(c).over(from_then_on) for c in ("n", "r")})
            .where(F.col("CODE").isNotNull() & (F.col("n") > 0)).select("PATIENT", "CODE", "n", "r"))


def comorbidity_pairs(admissions: DataFrame, conditions: DataFrame, codes_per_task: int = CODES_PER_TASK) -> DataFrame:
    """One row per two codes known together at an admission: how often, and the readmission rates of both and each.

    The pairs of a patient with more than ``codes_per_task`` codes, such as a
    placeholder for unknown patients, are formed in several tasks.
    """
    checkpoint_root(admissions.sparkSession)
    known = admissions_by_diagnosis(admissions, conditions).checkpoint()
    parts = F.ceil(F.count("*").over(Window.partitionBy("PATIENT")) / codes_per_task).cast("int")

    def side(name: str, part: Column) -> DataFrame:
        return known.withColumn("parts", parts).select("PATIENT", part.alias("part"), *[
            F.col(c).alias(f"{c}_{name}") for c in ("CODE", "n", "r")])

    first = side("A", F.pmod(F.hash("CODE"), F.col("parts")))
    second = side("B", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    pairs = (first.join(second, ["PATIENT", "part"]).where("CODE_A < CODE_B").groupBy("CODE_A", "CODE_B")
             .agg(F.sum(F.least("n_A", "n_B")).alias("admissions"), F.sum(F.least("r_A", "r_B")).alias("readmissions")))
    single = known.groupBy("CODE").agg((F.sum("r") / F.sum("n")).alias("rate"))
    return (pairs.join(single.select(F.col("CODE").alias("CODE_A"), F.col("rate").alias("rate_a")), "CODE_A")
            .join(single.select(F.col("CODE").alias("CODE_B"), F.col("rate").alias("rate_b")), "CODE_B")
            .select("CODE_A", "CODE_B", "admissions", "readmissions",
                    (F.col("readmissions") / F.col("admissions")).alias("rate"), "rate_a", "rate_b"))
