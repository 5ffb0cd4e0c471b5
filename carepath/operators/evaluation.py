"""Threshold sweep and the evaluation reports built on it.

Every report accepts scored rows ``(group..., label, score)`` and groups by
the optional ``group_cols`` (for example ``model``), so one pass evaluates
several models.  The sweep needs running totals in descending score order;
an unpartitioned window would use one task, so scores are first reduced to
one row per distinct value, bucketed by score range, accumulated within
buckets and offset by the totals of higher buckets.

Curves follow the usual conventions: the ROC curve starts at the origin and
drops interior points collinear with both neighbours; the precision-recall
curve adds the anchor at recall 0 and precision 1; both areas are trapezoid
sums; tied scores count half in the ROC area.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

REPORT_THRESHOLD = 0.5
SCORE_BUCKETS = 1024
APPROX_BINS = 1000

_B = "_sw_bucket"


def quantile_buckets(df: DataFrame, order_col: str, buckets: int = SCORE_BUCKETS,
                     accuracy: int = 10_000) -> DataFrame:
    """Add a bucket index that is monotone in ``order_col`` and balanced by rank.

    Boundaries are approximate quantiles of the column (one aggregate
    returning at most ``buckets - 1`` numbers), so scores crowded into a
    narrow range still spread over many buckets; MLlib's ``Bucketizer``
    assigns buckets by binary search in the JVM.
    """
    probs = [i / buckets for i in range(1, buckets)]
    row = df.agg(F.percentile_approx(order_col, probs, accuracy).alias("q")).first()
    cuts = sorted({float(v) for v in (row["q"] or []) if v is not None})
    splits = [float("-inf"), *cuts, float("inf")]
    if len(splits) < 3:
        return df.withColumn(_B, F.lit(0.0))
    return Bucketizer(splits=splits, inputCol=order_col, outputCol=_B,
                      handleInvalid="keep").transform(df)


def _materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and continue from the copy."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _running_desc(df: DataFrame, group_cols: Sequence[str], order_col: str,
                  sums: dict[str, Column], extra_lead: Sequence[str] = ()) -> DataFrame:
    """Inclusive running sums in descending ``order_col`` per group (two-level).

    Adds ``<name>`` for each entry of ``sums`` (the running total), the group
    totals ``<name>_total``, and for each column in ``extra_lead`` the value
    on the next row (``next_<col>``) plus ``has_next``.  Rows are windowed
    within rank-balanced buckets of ``order_col``; a per-bucket table
    supplies the totals of higher buckets and the first row of the next one.
    """
    g = list(group_cols)
    bcols = g + [_B]
    df = quantile_buckets(df, order_col)
    w_in = Window.partitionBy(*bcols).orderBy(F.desc(order_col))
    w_run = w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = {f"_in_{k}": F.sum(v).over(w_run) for k, v in sums.items()}
    cols.update({f"_nx_{c}": F.lead(c).over(w_in) for c in extra_lead})
    cols["_nx_exists"] = F.lead(F.lit(1)).over(w_in).isNotNull()
    inner = df.withColumns(cols)
    summary = inner.groupBy(*bcols).agg(
        *[F.sum(v).alias(f"_bt_{k}") for k, v in sums.items()],
        *[F.max_by(c, order_col).alias(f"_top_{c}") for c in extra_lead])
    w_b = Window.partitionBy(*g).orderBy(F.desc(_B))
    w_prev = w_b.rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*g)
    summary = summary.select(
        *bcols,
        *[F.coalesce(F.sum(f"_bt_{k}").over(w_prev), F.lit(0)).alias(f"_pre_{k}") for k in sums],
        *[F.sum(f"_bt_{k}").over(w_all).alias(f"{k}_total") for k in sums],
        *[F.lead(f"_top_{c}").over(w_b).alias(f"_nb_{c}") for c in extra_lead],
        F.lead(F.lit(1)).over(w_b).isNotNull().alias("_nb_exists"))
    out = inner.join(summary, bcols, "inner")
    within = F.col("_nx_exists")
    result = {k: (F.col(f"_in_{k}") + F.col(f"_pre_{k}")) for k in sums}
    result.update({f"next_{c}": F.when(within, F.col(f"_nx_{c}")).when(F.col("_nb_exists"), F.col(f"_nb_{c}"))
                   for c in extra_lead})
    result["has_next"] = within | F.col("_nb_exists")
    out = out.withColumns(result)
    drop = [c for c in out.columns if c.startswith(("_in_", "_nx_", "_pre_", "_nb_", "_bt_", "_top_"))]
    return out.drop(_B, *drop)


def threshold_sweep(scored: DataFrame, group_cols: Sequence[str] = (),
                    label_col: str = "label", score_col: str = "score") -> DataFrame:
    """One row per group and distinct score: own and cumulative counts.

    Columns: ``threshold``, ``pos``/``neg`` (rows at exactly that score),
    ``tp``/``fp`` (rows with score >= threshold), ``positives``/``negatives``
    (group totals), ``rank`` (1 = highest threshold), ``next_pos``/``next_neg``
    (own counts of the next lower threshold) and ``has_next``.
    """
    g = list(group_cols)
    counts = (scored.where(F.col(score_col).isNotNull())
              .groupBy(*g, F.col(score_col).cast("double").alias("threshold"))
              .agg(F.count(F.when(F.col(label_col) == 1, 1)).cast("bigint").alias("pos"),
                   F.count(F.when(F.col(label_col) != 1, 1)).cast("bigint").alias("neg")))
    # The distinct-score table feeds the bucket boundaries and the sweep;
    # checkpointing it (to the shared checkpoint folder) computes it once.
    return sweep_counts(_materialise(counts), g)


def sweep_counts(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """:func:`threshold_sweep` of rows already counted as ``pos`` and ``neg`` per group and ``threshold``.

    ``counts`` is read several times and should be stored.  Group values must not be null.
    """
    g = list(group_cols)
    out = _running_desc(counts, g, "threshold",
                        {"tp": F.col("pos"), "fp": F.col("neg"), "rank": F.lit(1)},
                        extra_lead=("pos", "neg"))
    return out.select(*g, "threshold", "pos", "neg",
                      F.col("tp").cast("bigint").alias("tp"), F.col("fp").cast("bigint").alias("fp"),
                      F.col("tp_total").cast("bigint").alias("positives"),
                      F.col("fp_total").cast("bigint").alias("negatives"),
                      F.col("rank").cast("bigint").alias("rank"),
                      "next_pos", "next_neg", "has_next")


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def _auc_summary(sweep: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    g = list(group_cols)
    half_steps = F.col("neg").cast("double") * (F.col("tp").cast("double") - F.col("pos").cast("double") / 2)
    agg = sweep.groupBy(*g).agg(F.first("positives").alias("positives"),
                                F.first("negatives").alias("negatives"),
                                F.sum(half_steps).alias("_area"),
                                F.count(F.lit(1)).cast("int").alias("thresholds"))
    pos = F.coalesce(F.col("positives"), F.lit(0)).cast("bigint")
    neg = F.coalesce(F.col("negatives"), F.lit(0)).cast("bigint")
    return agg.select(*g, pos.alias("positives"), neg.alias("negatives"), "thresholds",
                      F.when((pos > 0) & (neg > 0), _ratio(F.col("_area"), pos * neg)).alias("roc_auc"))


def roc_auc(sweep: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Mann-Whitney ROC area (ties count half); null when a class is absent."""
    return _auc_summary(sweep, group_cols).drop("thresholds")


def roc_curve(sweep: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Thinned ROC points with the origin first; empty for a group missing a class."""
    g = list(group_cols)
    valid = sweep.where((F.col("positives") > 0) & (F.col("negatives") > 0))
    keep = ((F.col("rank") == 1) | ~F.col("has_next")
            | (F.col("pos") != F.col("next_pos")) | (F.col("neg") != F.col("next_neg")))
    kept = _materialise(valid.where(keep))
    numbered = _running_desc(kept, g, "threshold", {"point": F.lit(1)})
    points = numbered.select(*g, F.col("point").cast("int").alias("point"), "threshold",
                             _ratio(F.col("fp"), F.col("negatives")).alias("fpr"),
                             _ratio(F.col("tp"), F.col("positives")).alias("tpr"))
    origin = valid.groupBy(*g).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 0).select(
        *g, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(points)


def pr_curve(sweep: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Precision-recall points at every threshold plus the (recall 0, precision 1) anchor."""
    g = list(group_cols)
    valid = sweep.where(F.col("positives") > 0)
    points = valid.select(*g, "threshold", _ratio(F.col("tp"), F.col("positives")).alias("recall"),
                          _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"))
    anchor = valid.groupBy(*g).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 0).select(
        *g, F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("recall"),
        F.lit(1.0).alias("precision"))
    return anchor.unionByName(points)


def pr_auc(sweep: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Trapezoid area under the anchored precision-recall curve (not average precision)."""
    g = list(group_cols)
    tp, fp = F.col("tp").cast("double"), F.col("fp").cast("double")
    tp0, fp0 = tp - F.col("pos"), fp - F.col("neg")
    recall, recall0 = tp / F.col("positives"), tp0 / F.col("positives")
    precision = tp / (tp + fp)
    precision0 = F.when(tp0 + fp0 > 0, tp0 / (tp0 + fp0)).otherwise(F.lit(1.0))
    area = (recall - recall0) * (precision + precision0) / 2
    return sweep.groupBy(*g).agg(F.sum(F.when(F.col("positives") > 0, area)).alias("pr_auc"))


def predictions(scored: DataFrame, threshold: float = REPORT_THRESHOLD,
                score_col: str = "score") -> DataFrame:
    """Class prediction 1 when the score is at least ``threshold``."""
    return scored.withColumn("prediction", (F.col(score_col) >= F.lit(threshold)).cast("int"))


def performance_by_group(scored: DataFrame, columns: Sequence[str], threshold: float = REPORT_THRESHOLD) -> DataFrame:
    """How well each ``model`` ranks and flags the rows of every value of ``columns``.

    Values compare exactly and nulls form a group of their own.  The ROC area
    is null where a label is absent, recall without rows of label 1 and the false
    positive rate without rows of label 0.
    """
    # The sweep joins on its group columns, so a null value is told apart by a flag.
    groups = F.explode(F.array(*[F.struct(F.lit(c).alias("group_column"), F.col(c).isNull().alias("missing"),
                                          F.coalesce(F.col(c), F.lit("")).alias("value")) for c in columns]))
    g = ["model", "group_column", "missing", "value"]
    rows = predictions(scored.select("model", "label", "score", groups.alias("g")).select("model", "label", "score", "g.*"), threshold)
    y = F.col("label")
    counted = rows.groupBy(*g).agg(
        F.count("*").alias("test_rows"), F.count_if(y == 1).alias("positives"), F.avg("score").alias("mean_score"),
        F.avg(F.when(y == 1, F.col("prediction"))).alias("recall"),
        F.avg(F.when(y == 0, F.col("prediction"))).alias("false_positive_rate"))
    areas = roc_auc(threshold_sweep(rows, g), g).drop("positives", "negatives")
    return counted.join(areas, g, "left").select(
        "model", "group_column", F.when(~F.col("missing"), F.col("value")).alias("group_value"),
        "test_rows", "positives", "mean_score", "roc_auc", "recall", "false_positive_rate")


def confusion_counts(predicted: DataFrame, group_cols: Sequence[str] = (),
                     label_col: str = "label") -> DataFrame:
    """The four cells as columns ``tn, fp, fn, tp`` per group (zeros included)."""
    y, p = F.col(label_col), F.col("prediction")
    return predicted.groupBy(*group_cols).agg(
        F.count(F.when((y == 0) & (p == 0), 1)).cast("bigint").alias("tn"),
        F.count(F.when((y == 0) & (p == 1), 1)).cast("bigint").alias("fp"),
        F.count(F.when((y == 1) & (p == 0), 1)).cast("bigint").alias("fn"),
        F.count(F.when((y == 1) & (p == 1), 1)).cast("bigint").alias("tp"))


def confusion_matrix(cells: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Four rows per group: (actual, predicted, cell_count, actual_total)."""
    g = list(group_cols)
    rows = F.explode(F.array(
        F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("cell_count"),
                 (F.col("tn") + F.col("fp")).alias("actual_total")),
        F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("cell_count"),
                 (F.col("tn") + F.col("fp")).alias("actual_total")),
        F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("cell_count"),
                 (F.col("fn") + F.col("tp")).alias("actual_total")),
        F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("cell_count"),
                 (F.col("fn") + F.col("tp")).alias("actual_total"))))
    return cells.select(*g, rows.alias("r")).select(
        *g, F.col("r.actual").cast("int").alias("actual"), F.col("r.predicted").cast("int").alias("predicted"),
        F.col("r.cell_count").cast("bigint").alias("cell_count"),
        F.col("r.actual_total").cast("bigint").alias("actual_total"))


def _zero_div(num: Column, den: Column) -> Column:
    return F.coalesce(_ratio(num, den), F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return _zero_div(2 * p * r, p + r)


def report_columns(cells: DataFrame) -> DataFrame:
    """Per-class precision, recall and F1 from the confusion cells (0 on empty denominators)."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    p0, r0 = _zero_div(tn, tn + fn), _zero_div(tn, tn + fp)
    p1, r1 = _zero_div(tp, tp + fp), _zero_div(tp, tp + fn)
    return cells.withColumns({
        "p0": p0, "r0": r0, "f0": _f1(p0, r0), "s0": tn + fp,
        "p1": p1, "r1": r1, "f1_": _f1(p1, r1), "s1": fn + tp,
        "n_all": tn + fp + fn + tp, "acc": _zero_div(tn + tp, tn + fp + fn + tp),
    })


def classification_report(cells: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Rows '0', '1', 'accuracy', 'macro avg', 'weighted avg' per group."""
    g = list(group_cols)
    r = report_columns(cells)
    s0, s1, n = F.col("s0"), F.col("s1"), F.col("n_all")

    def weighted(a: str, b: str) -> Column:
        return _zero_div(F.col(a) * s0 + F.col(b) * s1, n)

    def row(name, p, rc, f, s):
        return F.struct(F.lit(name).alias("row_name"), p.cast("double").alias("precision"),
                        rc.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("bigint").alias("support"))

    rows = F.explode(F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), s0),
        row("1", F.col("p1"), F.col("r1"), F.col("f1_"), s1),
        row("accuracy", F.lit(None), F.lit(None), F.col("acc"), n),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1_")) / 2, n),
        row("weighted avg", weighted("p0", "p1"), weighted("r0", "r1"), weighted("f0", "f1_"), n)))
    return r.select(*g, rows.alias("x")).select(*g, "x.*")


def binned_roc_auc(scored: DataFrame, bins: int = APPROX_BINS, group_cols: Sequence[str] = (),
                   label_col: str = "label", score_col: str = "score") -> DataFrame:
    """ROC area over at most ``bins`` score ranges: a fixed-size summary of any score table.

    Ranges are cut at approximate quantiles of the positives' and of the
    negatives' scores, so each holds about two ``bins``-ths of either class
    however crowded the scores are; larger ties have a range of their own.
    """
    g = list(group_cols)
    each = max(bins // 2 - 1, 1)
    at = [i / (each + 1) for i in range(1, each + 1)]
    cuts = scored.agg(*[F.percentile_approx(F.when(F.col(label_col) == k, F.col(score_col)), at, 10 * bins).alias(f"q{k}")
                        for k in (0, 1)]).first()
    splits = [float("-inf"), *sorted({float(v) for q in cuts for v in q or []}), float("inf")]
    if len(splits) > 2:
        binned = Bucketizer(splits=splits, inputCol=score_col, outputCol=_B, handleInvalid="keep").transform(scored)
    else:
        binned = scored.withColumn(_B, F.lit(0.0))
    binned = binned.drop(score_col).withColumnRenamed(_B, score_col)
    sweep = threshold_sweep(binned, g, label_col, score_col)
    return _auc_summary(sweep, g).select(*g, "positives", "negatives",
                                         F.col("thresholds").alias("bins"),
                                         F.col("roc_auc").alias("roc_auc_approx"))
