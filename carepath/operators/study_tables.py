"""Tables that describe a finished study: baseline differences between the classes, and readmissions by predicted risk."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .cohort import LABEL
from .timeline import ordered_neighbours


def baseline_characteristics(features: DataFrame, columns: Sequence[str], label_col: str = LABEL) -> DataFrame:
    """Mean and sample deviation of each column for readmitted and other admissions, and their standardised difference.

    One pass over ``features``, one row per column.  A mean is null without
    rows, a deviation with fewer than two, and the difference where a part of it is
    null or neither group varies.
    """
    def measures(column: str, label: int, group: str):
        value = F.when(F.col(label_col) == label, F.col(column).cast("double"))
        return F.avg(value).alias(f"mean_{group}"), F.stddev_samp(value).alias(f"sd_{group}")

    totals = features.agg(*[F.struct(*measures(c, 1, "readmitted"), *measures(c, 0, "other")).alias(c) for c in columns])
    rows = totals.select(F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("m")) for c in columns])).alias("r"))
    pooled = F.sqrt((F.col("sd_readmitted") * F.col("sd_readmitted") + F.col("sd_other") * F.col("sd_other")) / 2)
    return rows.select("r.feature", "r.m.*").withColumn(
        "std_difference", F.try_divide(F.col("mean_readmitted") - F.col("mean_other"), pooled))


def risk_deciles(scored: DataFrame) -> DataFrame:
    """Predicted and observed readmissions per tenth of the rows by score, the highest scores first.

    ``scored`` has a unique ``Id``, ``label`` and ``score``.  Positions come from range
    partitions of the whole order, so that neither all rows nor many equal scores
    share one task.  ``captured`` is the share of all readmissions in this
    and the riskier tenths, null when there are none.
    """
    n = max(scored.count(), 1)
    rows = scored.select(F.lit(0).alias("all_rows"), "Id", "label", "score", (-F.col("score")).alias("risk_order"))
    ranked = ordered_neighbours(rows, "all_rows", "risk_order", "Id", rank_col="position", strategy="range")
    tenths = (ranked.groupBy(F.ceil(F.col("position").cast("bigint") * 10 / n).cast("int").alias("decile"))
              .agg(F.count("*").alias("admissions"), F.count(F.when(F.col("label") == 1, 1)).alias("readmissions"),
                   F.avg("score").alias("mean_score")))
    # At most ten rows are left for these windows.
    so_far, every = Window.orderBy("decile"), Window.partitionBy()
    return tenths.select("decile", "admissions", "readmissions", "mean_score",
                         (F.col("readmissions") / F.col("admissions")).alias("rate"),
                         F.try_divide(F.sum("readmissions").over(so_far), F.sum("readmissions").over(every)).alias("captured"))
