"""Encoding, splitting, scaling and weighting of the modelling table."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .cohort import LABEL
from .features import CATEGORY_COLUMNS, FEATURE_COLUMNS
from .joins import lookup_join
from .selection import SEED, at_or_below, kth_smallest, seeded_hash

UNKNOWN_CATEGORY = "unknown"
TEST_FRACTION_DENOMINATOR = 5          # test share 1/5, i.e. an 80/20 split
NUMERIC_FEATURES = tuple(c for c in FEATURE_COLUMNS if c not in CATEGORY_COLUMNS)
VECTOR_COLUMNS = (*NUMERIC_FEATURES, "GENDER_CODE", "RACE_CODE", "ETHNICITY_CODE")
UNSEEN_CODE = -1                       # code of a category that the code table does not have


def _category_value(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit(UNKNOWN_CATEGORY))


def category_codes(features: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Codes 0..n-1 per categorical column, in code-point order of the values.

    Null becomes ``'unknown'``; values compare exactly.  Distinct values are
    found with a partially aggregated grouping, so the window that numbers
    them only sees one row per value.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _category_value(c).alias("value")) for c in columns]))
    distinct = features.select(pairs.alias("p")).select("p.*").groupBy("column_name", "value").count()
    w = Window.partitionBy("column_name").orderBy(F.col("value").asc())
    return distinct.select("column_name", "value", (F.row_number().over(w) - 1).cast("int").alias("code"))


def encode_categories(features: DataFrame, codes: DataFrame,
                      columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Add ``<COLUMN>_CODE`` for each categorical column (null looked up as 'unknown'); values without a code get -1."""
    sizes = {r["column_name"]: r["n"] for r in
             codes.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    out = features
    for c in columns:
        table = (codes.where(F.col("column_name") == c)
                 .select(F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"{c}_CODE")))
        out = lookup_join(out.withColumn(f"_v_{c}", _category_value(c)), table, f"_v_{c}",
                          table_rows=sizes.get(c, 0)).drop(f"_v_{c}")
        out = out.withColumn(f"{c}_CODE", F.coalesce(f"{c}_CODE", F.lit(UNSEEN_CODE)))
    return out


def vector_column() -> Column:
    """The 17 features as doubles in the fixed order."""
    return F.array(*[F.col(c).cast("double") for c in VECTOR_COLUMNS])


def feature_vectors(encoded: DataFrame, label_col: str = LABEL, keep: Sequence[str] = ()) -> DataFrame:
    """``Id``, the array ``features``, the 0/1 ``label`` and the columns in ``keep``."""
    return encoded.select("Id", vector_column().alias("features"), F.col(label_col).cast("int").alias("label"), *keep)


def split_quotas(label_counts: dict[int, int]) -> dict[int, int]:
    """Training rows per label for an exact stratified 80/20 split.

    ``n_test = ceil(n / 5)``; label ``c`` gets ``floor(n_train * n_c / n)``
    training rows and the units still missing go, one each, to the labels
    with the largest remainders, ties to the lower label.
    """
    n = sum(label_counts.values())
    if n == 0:
        return {c: 0 for c in label_counts}
    n_test = -(-n // TEST_FRACTION_DENOMINATOR)
    n_train = n - n_test
    quotas = {c: (n_train * m) // n for c, m in label_counts.items()}
    remainders = sorted(label_counts, key=lambda c: (-((n_train * label_counts[c]) % n), c))
    for c in remainders[: n_train - sum(quotas.values())]:
        quotas[c] += 1
    return quotas


def stratified_split(rows: DataFrame, label_col: str = "label", id_col: str = "Id",
                     seed: int = SEED) -> DataFrame:
    """Add ``split`` ('train'/'test') with exact per-label training quotas.

    Within each label the training rows are those with the smallest
    ``(xxhash64(seed, Id), Id)``; the cut for each label is found by
    :func:`kth_smallest`, so the split is a per-row predicate, repeatable
    and independent of row order and partitioning.
    """
    h = seeded_hash(F.col(id_col), seed)
    # The cut search scans this narrow projection several times; keep it
    # while searching.  The returned frame does not depend on it.
    keyed = rows.select(F.col(id_col), F.col(label_col).cast("int").alias("_y"), h.alias("_h")).persist()
    try:
        counts = {r["_y"]: r["n"] for r in keyed.groupBy("_y").agg(F.count(F.lit(1)).alias("n")).collect()}
        quotas = split_quotas(counts)
        in_train = F.lit(False)
        for label, quota in sorted(quotas.items()):
            cut = kth_smallest(keyed.where(F.col("_y") == label), "_h", id_col, quota)
            in_train = in_train | ((F.col(label_col).cast("int") == label)
                                   & at_or_below(h, F.col(id_col), cut))
    finally:
        keyed.unpersist()
    return rows.withColumn("split", F.when(in_train, "train").otherwise("test"))


def patient_grouped_split(rows: DataFrame, patient_col: str = "PATIENT",
                          seed: int = SEED) -> DataFrame:
    """Add ``split`` so that exactly ``ceil(p / 5)`` of the p patients are test patients.

    Test patients are those with the smallest seeded hash of the patient key;
    every row of a test patient is 'test'.  Distinct patients are found with
    a partially aggregated grouping, so a patient with many rows is one row.
    """
    h = seeded_hash(F.col(patient_col), seed)
    patients = rows.where(F.col(patient_col).isNotNull()).groupBy(patient_col).agg(
        F.first(h).alias("_h"))
    p = patients.count()
    n_test = -(-p // TEST_FRACTION_DENOMINATOR)
    cut = kth_smallest(patients, "_h", patient_col, n_test)
    return rows.withColumn("split", F.when(at_or_below(h, F.col(patient_col), cut), "test")
                           .otherwise("train"))


def split_summary(split_rows: DataFrame, label_col: str = "label") -> DataFrame:
    """Rows, positives and positive rate of each split."""
    agg = split_rows.groupBy("split").agg(
        F.count(F.lit(1)).cast("bigint").alias("split_rows"),
        F.count(F.when(F.col(label_col) == 1, 1)).cast("bigint").alias("positives"))
    return agg.select("split", "split_rows", "positives",
                      F.try_divide(F.col("positives"), F.col("split_rows")).cast("double")
                      .alias("positive_rate"))


def class_weights(split_rows: DataFrame, label_col: str = "label") -> DataFrame:
    """Balanced weights ``n_train / (2 * train_rows)`` per label of the training split."""
    counts = (split_rows.where(F.col("split") == "train").groupBy(F.col(label_col).cast("int").alias("label"))
              .agg(F.count(F.lit(1)).cast("bigint").alias("train_rows")))
    # At most one row per label, so a global window over it is cheap.
    n_train = F.sum("train_rows").over(Window.partitionBy())
    return counts.select("label", "train_rows",
                         (n_train / (F.lit(2) * F.col("train_rows"))).cast("double").alias("weight"))


def standardisation(split_rows: DataFrame, width: int = len(VECTOR_COLUMNS)) -> tuple[list, list]:
    """Training mean and population standard deviation (0 replaced by 1) per position."""
    train = split_rows.where(F.col("split") == "train")
    row = train.select(
        *[F.avg(F.col("features")[j]).alias(f"m{j}") for j in range(width)],
        *[F.stddev_pop(F.col("features")[j]).alias(f"s{j}") for j in range(width)]).first()
    means = [float(row[f"m{j}"]) if row[f"m{j}"] is not None else 0.0 for j in range(width)]
    stds = []
    for j in range(width):
        s = row[f"s{j}"]
        stds.append(1.0 if s is None or s == 0 or math.isnan(s) else float(s))
    return means, stds


def scale_features(split_rows: DataFrame, means: Sequence[float], stds: Sequence[float],
                   out_col: str = "scaled") -> DataFrame:
    """``(x - mean) / std`` per position, as an array column."""
    m = F.array(*[F.lit(float(v)) for v in means])
    s = F.array(*[F.lit(float(v)) for v in stds])
    return split_rows.withColumn(
        out_col, F.transform("features", lambda x, i: (x - m[i]) / s[i]))
