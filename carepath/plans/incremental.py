"""Keep the written feature table current as encounter batches arrive.

An encounter changes the features of its own admission, the label of the one
before it and the look-back counts of those in the following year.  Each batch
computes these anew and writes them as new versions of their rows (see
:mod:`carepath.streaming.versioned`).  The current table, newest version
per row and index admissions only, equals a full rebuild on all encounters
seen so far, given that the other tables are complete from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features as FT
from ..streaming import versioned


def merge_encounter_batch(spark: SparkSession, state_dir: str, batch_id: int, encounters: DataFrame,
                          patients: DataFrame, conditions: DataFrame, medications: DataFrame,
                          procedures: DataFrame) -> None:
    """Merge one batch of encounters into the versioned feature table under ``state_dir``."""
    cohort_root, table_root = f"{state_dir}/cohort", f"{state_dir}/features"
    timeline, gone = versioned.record_encounters(spark, encounters, cohort_root, batch_id, max(FT.LOOKBACK_DAYS))
    touched = timeline.select("PATIENT").distinct()

    def only_touched(df: DataFrame, key: str = "PATIENT") -> DataFrame:
        return df.join(touched.withColumnRenamed("PATIENT", key), key, "left_semi")

    touched_procedures = procedures.join(timeline.select(F.col("Id").alias("ENCOUNTER")), "ENCOUNTER",
                                         "left_semi")
    rows = FT.feature_rows(timeline, only_touched(patients, "Id"), only_touched(conditions),
                           only_touched(medications), touched_procedures, keep_last=True)
    table = FT.zero_filled_features(rows.where("affected"), extra=("is_last",))
    versioned.write_version(versioned.with_gone(table, gone), table_root, batch_id)


def current_feature_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The newest features of every index admission."""
    rows = versioned.current(spark, f"{state_dir}/features")
    return rows.where(~F.col("is_last")).drop("is_last")
