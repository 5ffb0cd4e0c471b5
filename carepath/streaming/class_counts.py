"""Running encounter counts per raw class value.

The aggregate is kept in the stream's state store and every micro-batch
writes the full, small result table to a folder of its own, so a restart from
the checkpoint neither loses nor double-counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.loader import path_exists
from .encounter_stream import read_encounter_stream, run_available


def run_class_counts(spark: SparkSession, source_dir: str, checkpoint_dir: str, out_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    stream = read_encounter_stream(spark, source_dir, max_files_per_trigger)
    counts = (stream.where(F.col("ENCOUNTERCLASS").isNotNull()).groupBy("ENCOUNTERCLASS")
              .agg(F.count(F.lit(1)).cast("bigint").alias("encounter_count")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        path = f"{out_dir}/batch_id={batch_id}"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            batch.write.mode("append").parquet(path)

    run_available(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint_dir)
    published = spark.read.parquet(out_dir)
    newest = published.agg(F.max("batch_id")).first()[0]
    # A run that broke off while writing may have left a row that the next one wrote again.
    return published.where(F.col("batch_id") == F.lit(newest)).drop("batch_id").distinct()
