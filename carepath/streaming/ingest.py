"""Streaming intake of encounters with a quarantine for rows unfit for labelling.

A row is quarantined when ``START`` is null, ``STOP`` is before ``START``,
``ENCOUNTERCLASS`` is null or ``PATIENT`` matches no patient.  Each
micro-batch writes its accepted and quarantined rows to folders named by
the batch id with ``overwrite``, so replaying a batch after a restart
replaces its own output and never duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import flag_unmatched_keys
from .encounter_stream import read_encounter_stream, run_available

COLUMNS = ("Id", "PATIENT", "START", "STOP", "ENCOUNTERCLASS")


def quarantine_reasons(rows: DataFrame, patients: DataFrame) -> DataFrame:
    flagged = flag_unmatched_keys(rows, "PATIENT", patients, "Id", "_unknown")
    start, stop = F.col("START"), F.col("STOP")
    checks = [
        ("start_missing", start.isNull()),
        ("stop_before_start", start.isNotNull() & stop.isNotNull() & (stop < start)),
        ("class_missing", F.col("ENCOUNTERCLASS").isNull()),
        ("unknown_patient", F.col("_unknown") | F.col("PATIENT").isNull()),
    ]
    reasons = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks]), lambda x: x.isNotNull())
    return flagged.withColumn("reasons", reasons).drop("_unknown")


def run_encounter_ingest(spark: SparkSession, source_dir: str, patients: DataFrame,
                         checkpoint_dir: str, accepted_dir: str, quarantine_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the intake over all available files and return the accepted rows."""
    stream = read_encounter_stream(spark, source_dir, max_files_per_trigger).select(*COLUMNS)

    def route(batch: DataFrame, batch_id: int) -> None:
        flagged = quarantine_reasons(batch, patients).persist()
        flagged.where(F.size("reasons") == 0).select(*COLUMNS).write.mode("overwrite") \
            .parquet(f"{accepted_dir}/batch_id={batch_id}")
        flagged.where(F.size("reasons") > 0).write.mode("overwrite") \
            .parquet(f"{quarantine_dir}/batch_id={batch_id}")
        flagged.unpersist()

    run_available(stream.writeStream.foreachBatch(route), checkpoint_dir)
    return spark.read.parquet(accepted_dir).select(*COLUMNS)
