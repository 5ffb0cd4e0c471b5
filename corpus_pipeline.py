"""Preparation of a text corpus for training: filter, deduplicate, decontaminate, redact and tokenise.

``STAGES`` lists the steps.  Each function takes ``(spark, docs, data_dir)``, where
``docs`` has the columns of the ``documents`` table and ``data_dir`` holds the
``documents``, ``labels`` and ``benchmark`` tables, and works on every row that the
step before it kept.  :func:`run` writes each step's result as Parquet under the
shared checkpoint folder and reads it back, so that a restarted step never
repeats earlier ones.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm.decontamination import drop_contaminated
from carepath.llm.near_duplicates import drop_near_duplicates
from carepath.llm.personal_data import fit_field, redact
from carepath.llm.pieces import encode
from carepath.llm.queries import toxicity_model, vocabulary
from carepath.llm.toxicity import drop_toxic
from carepath.session import output_dir


def toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    return drop_toxic(docs, toxicity_model(spark, data_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind, and ``n_chars`` of the new text."""
    return redact(docs, fit_field()).withColumn("n_chars", F.char_length("text").cast("bigint"))


def pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The SentencePiece ids of each document in place of its text."""
    return encode(docs, vocabulary())


STAGES = [("toxicity", toxicity), ("near_duplicates", near_duplicates), ("decontamination", decontamination),
          ("personal_data", personal_data), ("pieces", pieces)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's rows."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), output_dir(spark, data_dir, "corpus", uuid.uuid4().hex)
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
