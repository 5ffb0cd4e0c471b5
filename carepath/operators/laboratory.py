"""Laboratory values known at an admission."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .timeline import latest_values

LAB_CODES = {"GLUCOSE": "Q6210-4", "HBA1C": "Q6225-5", "CREATININE": "Q6240-3", "POTASSIUM": "Q6255-1"}
_DECIMAL = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def decimal_value(text: Column) -> Column:
    """The finite decimal number that a text consists of, white space around it ignored; otherwise null."""
    number = F.regexp_extract(text, _DECIMAL, 1).try_cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def lab_values_at_admission(admissions: DataFrame, observations: DataFrame,
                            codes: Mapping[str, str] = LAB_CODES) -> DataFrame:
    """``Id`` and one column per entry of ``codes``: the patient's latest numeric value up to the admission's ``START``.

    Values that are no number are passed over, so an older number can count.
    Without one, or without a ``START``, the column is null.
    """
    readings = observations.where(F.col("CODE").isin(*codes.values())).withColumn("_number", decimal_value(F.col("VALUE")))
    # Keys get a name of their own, so that no value column can clash with them.
    events = readings.select(F.col("PATIENT").alias("_patient"), F.col("DATE").alias("_date"), *[
        F.when(F.col("CODE") == code, F.col("_number")).alias(name) for name, code in codes.items()])
    probes = admissions.select("Id", F.col("PATIENT").alias("_patient"), F.col("START").alias("_start"))
    return latest_values(probes, events, "_patient", "_start", "_date", list(codes)).select("Id", *codes)
