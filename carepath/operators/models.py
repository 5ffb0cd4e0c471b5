"""Readmission classifiers fitted with MLlib.

Default settings: class-weighted L2 logistic regression on
standardised features (penalty strength 1, at most 1,000 iterations),
a class-weighted random forest of 100 trees of depth at most 10 trying 4
features per split, and gradient-boosted trees (100 rounds, depth 5,
learning rate 0.1), all seeded with 42.  Fitting is distributed by MLlib;
only model parameters reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import (GBTClassificationModel, GBTClassifier, LogisticRegression,
                                       LogisticRegressionModel, RandomForestClassificationModel,
                                       RandomForestClassifier)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .prepare import VECTOR_COLUMNS

SEED = 42
MODEL_NAMES = ("logistic_regression", "random_forest", "gradient_boosting")
FOREST_MAX_BINS = 64
ROWS_PER_TASK = 500_000  # training rows that one task of a fit goes through, roughly
DEALT_FROM = 20_000  # training rows from which uneven tasks cost a fit more than a shuffle


def _with_vector(df: DataFrame, array_col: str) -> DataFrame:
    return df.withColumn("_vec", array_to_vector(F.col(array_col)))


def in_few_partitions(train: DataFrame, features_col: str) -> DataFrame:
    """``train`` in about one partition per core, or more where these would hold over ``ROWS_PER_TASK`` rows.

    A fit runs hundreds of short jobs over the same rows.  Each partition costs a task in every one, and
    each job lasts as long as its largest partition.  So rows are dealt out evenly, and sorted, as their
    order must not depend on the shuffle.  The partitions of a small input are only merged.
    """
    rows = train.count()
    partitions = max(train.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))
    if rows < DEALT_FROM:
        return train.coalesce(partitions)
    return train.repartition(partitions).sortWithinPartitions(features_col, "label")


def _weighted(train: DataFrame, weights: DataFrame) -> DataFrame:
    # ``weights`` has one row per label, so the broadcast is at most two rows.
    return train.join(F.broadcast(weights.select("label", F.col("weight").alias("_w"))), "label", "left")


def logistic_estimator(n_train: int, *, c: float = 1.0, max_iter: int = 1000, tol: float = 1e-10,
                       features_col: str = "_vec") -> LogisticRegression:
    """Minimise ``c * sum(w * logloss) + ||b||^2 / 2`` (intercept unpenalised).

    MLlib averages the weighted loss over ``sum(w)``, which for balanced
    weights equals ``n_train``, so the penalty maps to ``regParam = 1 / (c * n_train)``.
    Features are already standardised, hence ``standardization=False``.
    """
    return LogisticRegression(featuresCol=features_col, labelCol="label", weightCol="_w",
                              maxIter=max_iter, regParam=1.0 / (c * max(n_train, 1)),
                              elasticNetParam=0.0, standardization=False, fitIntercept=True,
                              tol=tol, family="binomial")


def forest_estimator(*, num_trees: int = 100, max_depth: int = 10, features_per_split: int = 4,
                     seed: int = SEED) -> RandomForestClassifier:
    """Class-weighted random forest; codes are plain numbers (no category metadata).

    Each row's node in every tree is kept from level to level, which gives the same trees
    without walking all of them from the root for every row again.
    """
    return RandomForestClassifier(featuresCol="_vec", labelCol="label", weightCol="_w",
                                  cacheNodeIds=True, checkpointInterval=-1,
                                  numTrees=num_trees, maxDepth=max_depth,
                                  featureSubsetStrategy=str(features_per_split), seed=seed,
                                  maxBins=FOREST_MAX_BINS, impurity="gini")


def boosted_estimator(*, rounds: int = 100, max_depth: int = 5, step: float = 0.1,
                      seed: int = SEED) -> GBTClassifier:
    """Unweighted gradient-boosted trees with logistic loss."""
    return GBTClassifier(featuresCol="_vec", labelCol="label", maxIter=rounds, maxDepth=max_depth,
                         stepSize=step, seed=seed, lossType="logistic", maxBins=FOREST_MAX_BINS)


def settings_digest(estimator) -> str:
    """Short digest of every parameter value of an estimator."""
    items = sorted((p.name, repr(v)) for p, v in estimator.extractParamMap().items())
    return hashlib.sha1(repr(items).encode("utf-8")).hexdigest()[:12]


def fit_logistic(train: DataFrame, weights: DataFrame, n_train: int, *,
                 features_col: str = "scaled", **settings):
    return logistic_estimator(n_train, **settings).fit(
        _with_vector(in_few_partitions(_weighted(train, weights), features_col), features_col))


def fit_forest(train: DataFrame, weights: DataFrame, *, features_col: str = "features", **settings):
    return forest_estimator(**settings).fit(
        _with_vector(in_few_partitions(_weighted(train, weights), features_col), features_col))


def fit_boosted(train: DataFrame, *, features_col: str = "features", **settings):
    return boosted_estimator(**settings).fit(_with_vector(in_few_partitions(train, features_col), features_col))


def score(model, rows: DataFrame, features_col: str, keep: Sequence[str] = ("Id", "label")) -> DataFrame:
    """Positive-class probability of every row as ``score``."""
    scored = model.transform(_with_vector(rows, features_col))
    return scored.select(*keep, vector_to_array(F.col("probability"))[1].alias("score"))


def importances(spark: SparkSession, forest_model,
                names: Sequence[str] = VECTOR_COLUMNS) -> DataFrame:
    """Impurity importances of the fitted forest, one row per feature name."""
    values = forest_model.featureImportances.toArray().tolist()
    schema = T.StructType([T.StructField("feature", T.StringType()),
                           T.StructField("importance", T.DoubleType())])
    return spark.createDataFrame([(n, float(v)) for n, v in zip(names, values)], schema)


def fit_concurrently(fits: dict, max_workers: int = 8) -> dict:
    """Run independent fits as concurrent Spark jobs; the first failure is raised."""
    if len(fits) <= 1:
        return {name: fit() for name, fit in fits.items()}
    with ThreadPoolExecutor(max_workers=min(len(fits), max_workers)) as pool:
        futures = {name: pool.submit(fit) for name, fit in fits.items()}
        return {name: future.result() for name, future in futures.items()}


MODEL_CLASSES = {
    "logistic_regression": LogisticRegressionModel,
    "random_forest": RandomForestClassificationModel,
    "gradient_boosting": GBTClassificationModel,
}


def input_fingerprint(df: DataFrame, columns: Sequence[str]) -> str:
    """Order-independent checksum of the rows (one aggregation job)."""
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).alias("h")).first()
    return f"{row['n']}-{abs(int(row['h'] or 0)) % (1 << 61):x}"


def _finished(spark: SparkSession, folder: str) -> bool:
    """Whether a job has written ``folder`` to its end."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def fit_or_load(spark: SparkSession, name: str, path: str, fit):
    """Load the model saved at ``path`` or fit it and save it there.

    Paths carry a checksum of the training input and the settings, so a
    saved model is only reused for the same data, and a job restarted after
    a failure skips the fits that already finished.
    """
    if _finished(spark, f"{path}/metadata"):
        return MODEL_CLASSES[name].load(path)
    model = fit()
    model.write().overwrite().save(path)
    return model


def write_or_read(spark: SparkSession, table: DataFrame, path: str, columns: Sequence[str]) -> DataFrame:
    """``table`` as stored below ``path`` under a checksum of its rows, written only if it is not there yet."""
    path = f"{path}-{input_fingerprint(table, columns)}"
    if not _finished(spark, path):
        table.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
