"""Readmission labels kept current while encounters stream in.

Late rows can change the label of an earlier admission or turn a former
last admission into an index admission, so each micro-batch labels anew the
admissions it adds and those before them in their patients' timelines.
The cohort and the labels are versioned tables that store only changed rows
(see :mod:`carepath.streaming.versioned`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cohort import LABEL, label_admissions
from . import versioned
from .encounter_stream import read_encounter_stream, run_available

LABEL_COLUMNS = ("Id", "PATIENT", "NEXT_ADMISSION", "DAYS_TO_NEXT", LABEL)


def relabel_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state_dir: str) -> None:
    """Store the batch's cohort rows and label anew the admissions that they affect."""
    cohort_root, labels_root = f"{state_dir}/cohort", f"{state_dir}/labels"
    timeline, gone = versioned.record_encounters(spark, batch, cohort_root, batch_id)
    labelled = label_admissions(timeline, keep_last=True).where("affected").select(*LABEL_COLUMNS, "is_last")
    versioned.write_version(versioned.with_gone(labelled, gone), labels_root, batch_id)


def current_labels(spark: SparkSession, state_dir: str) -> DataFrame:
    """The newest label of every index admission."""
    rows = versioned.current(spark, f"{state_dir}/labels")
    return rows.where(~F.col("is_last")).select(*LABEL_COLUMNS)


def run_streaming_labels(spark: SparkSession, source_dir: str, checkpoint_dir: str, state_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    stream = read_encounter_stream(spark, source_dir, max_files_per_trigger).select(
        "Id", "PATIENT", "START", "STOP", "ENCOUNTERCLASS")

    def step(batch: DataFrame, batch_id: int) -> None:
        relabel_batch(spark, batch, batch_id, state_dir)

    run_available(stream.writeStream.foreachBatch(step), checkpoint_dir)
    return current_labels(spark, state_dir)
