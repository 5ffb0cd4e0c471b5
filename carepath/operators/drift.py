"""How far the features of later admissions have moved from those a model was fitted on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timecalc import ntz_literal
from ..session import checkpoint_root
from .evaluation import sweep_counts

_GROUP = ["feature", "year"]


def feature_drift(features: DataFrame, numeric: Sequence[str], categories: Sequence[str], cutoff: str) -> DataFrame:
    """Distance of each feature in every calendar year from ``cutoff`` on to all rows before it.

    For a number this is the largest difference between the two cumulative
    distributions (Kolmogorov-Smirnov), for a category half the sum of the
    differences between the shares of its values, null being a value like any other.  Both lie in
    0 to 1 and are null when nothing precedes ``cutoff``.  Rows without a ``START`` are left out.
    """
    start = F.col("START")
    entries = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("threshold"), F.lit(None).cast("string").alias("value"))
               for c in numeric]
    entries += [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("double").alias("threshold"), F.col(c).alias("value"))
                for c in categories]
    counts = (features.where(start.isNotNull())
              .select(F.when(start >= ntz_literal(cutoff), F.year(start)).alias("year"), F.explode(F.array(*entries)).alias("entry"))
              .groupBy("year", "entry.feature", "entry.threshold", "entry.value").count())
    checkpoint_root(features.sparkSession)
    counts = counts.checkpoint()
    later, earlier = counts.where("year IS NOT NULL"), counts.where("year IS NULL").drop("year")
    # One row per feature and calendar year, so this broadcast cannot grow with the data.
    years = F.broadcast(later.select(*_GROUP).distinct())
    both = (later.withColumnRenamed("count", "pos")
            .unionByName(earlier.join(years, "feature").withColumnRenamed("count", "neg"), allowMissingColumns=True)
            .groupBy(*_GROUP, "threshold", "value")
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("pos", "neg")]))

    numbers = sweep_counts(both.where(F.col("feature").isin(*numeric)).drop("value").checkpoint(), _GROUP)
    apart = F.abs(F.col("tp") / F.col("positives") - F.try_divide(F.col("fp"), F.col("negatives")))
    moved = numbers.groupBy(*_GROUP).agg(F.max("positives").alias("admissions"), F.max(apart).alias("distance"))

    named = both.where(F.col("feature").isin(*categories))
    totals = F.broadcast(named.groupBy(*_GROUP).agg(F.sum("pos").alias("admissions"), F.sum("neg").alias("before")))
    share_apart = F.abs(F.col("pos") / F.col("admissions") - F.try_divide(F.col("neg"), F.col("before")))
    shifted = named.join(totals, _GROUP).groupBy(*_GROUP).agg(F.max("admissions").alias("admissions"), (F.sum(share_apart) / 2).alias("distance"))
    return moved.unionByName(shifted)
