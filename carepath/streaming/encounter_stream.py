"""Encounter files read as a stream with the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.schemas import SCHEMAS


def read_encounter_stream(spark: SparkSession, source_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet encounter files under ``source_dir``, oldest first."""
    reader = spark.readStream.schema(SCHEMAS["encounters"]).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def run_available(query_builder, checkpoint_dir: str):
    """Process every file available now, then stop; progress lives in ``checkpoint_dir``."""
    query = (query_builder.option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query
