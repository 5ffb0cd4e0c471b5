"""Jobs that use the fitted models: scores at discharge, a test on later admissions, explanations.

Like those of :mod:`carepath.plans.queries`, each takes a session and the folder
with the clinical tables and returns a DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timecalc import ntz_literal
from ..operators import cohort as C
from ..operators import evaluation as EV
from ..operators import explain as EX
from ..operators import features as FT
from ..operators import intervals as IV
from ..operators import models as MD
from ..operators import prepare as PR
from ..operators.selection import seeded_hash
from ..session import output_dir, run_dir
from ..sources.loader import read_table
from . import queries as q

CUTOFF = "2023-01-01 00:00:00"
FOLDS = 3


def discharge_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission risk after every patient's latest admission, by the boosted model fitted on the earlier ones.

    The categories are coded as they were for the fit; one that the fit never saw gets -1.
    """
    path = run_dir(spark, data_dir, "admissions_with_features")
    FT.zero_filled_features(q.feature_rows(spark, data_dir, keep_last=True), extra=("START", "STOP", "is_last")).write.parquet(path)
    admissions = spark.read.parquet(path)
    index, latest = admissions.where(~F.col("is_last")), admissions.where("is_last")
    fitted = q.FittedModels(spark, data_dir, ("gradient_boosting",), features=index)
    encoded = PR.encode_categories(latest, fitted.codes)
    vectors = encoded.select("PATIENT", "START", "STOP", "Id", PR.vector_column().alias("features"))
    scored = MD.score(fitted.models["gradient_boosting"], vectors, "features", keep=("Id", "PATIENT", "START", "STOP", "features"))
    out = run_dir(spark, data_dir, "discharge_risk_scores")
    scored.write.parquet(out)
    return spark.read.parquet(out)


def split_by_time(features: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Training and test admissions as they would have been known at ``cutoff``; others are left out.

    An admission before ``cutoff`` is labelled by then only if the patient's next one had also begun.
    """
    at, known = ntz_literal(cutoff), F.col("NEXT_ADMISSION")
    split = F.when(F.col("START") >= at, "test").when((F.col("START") < at) & (known < at), "train")
    return features.withColumn("split", split).where(F.col("split").isNotNull())


def write_temporal_input(spark: SparkSession, data_dir: str, features: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Feature vectors split at ``cutoff``, with categories coded from training rows alone.

    Training rows lie in files of their own whose layout depends on nothing else,
    so that later admissions cannot change a fit.
    """
    rows = split_by_time(features, cutoff)
    encoded = PR.encode_categories(rows, PR.category_codes(rows.where("split = 'train'")))
    path = run_dir(spark, data_dir, "temporal_input")
    (PR.feature_vectors(encoded, keep=("split",))
     .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "Id").sortWithinPartitions("split", "Id")
     .write.partitionBy("split").parquet(path))
    return spark.read.schema("Id string, features array<double>, label int, split string").parquet(path)


def write_features_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling table with totals counted up to each admission, and when it and the next one began."""
    path = run_dir(spark, data_dir, "features_as_known")
    FT.zero_filled_features(q.feature_rows(spark, data_dir, point_in_time=True), extra=("START", "NEXT_ADMISSION")).write.parquet(path)
    return spark.read.parquet(path)


def temporal_holdout_evaluation(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """How well models fitted on the admissions before a cutoff predict readmissions after it."""
    model_input = write_temporal_input(spark, data_dir, write_features_as_known(spark, data_dir), cutoff)
    scores = q.write_model_scores(spark, data_dir, q.FittedModels(spark, data_dir, model_input=model_input))
    sweep = EV.threshold_sweep(scores, ["model"])
    sizes = model_input.agg(*[F.count(F.when((F.col("split") == split) & wanted, 1)).alias(f"{split}_{name}")
                              for split in ("train", "test") for name, wanted in (("rows", F.lit(True)), ("positives", F.col("label") == 1))])
    return (sizes.withColumn("model", F.explode(F.array(*map(F.lit, MD.MODEL_NAMES))))
            .join(EV.roc_auc(sweep, ["model"]).select("model", "roc_auc"), "model", "left")
            .join(EV.pr_auc(sweep, ["model"]), "model", "left")
            .select("model", "train_rows", "train_positives", "test_rows", "test_positives", "roc_auc", "pr_auc"))


def model_auc_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of each model on the test admissions with a 95 % interval, and how often each model is the best."""
    return IV.auc_intervals(q.write_model_scores(spark, data_dir))


def model_performance_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each model ranks and flags readmissions within every gender, race and ethnicity."""
    features = q.write_feature_table(spark, data_dir)
    scores = q.write_model_scores(spark, data_dir, q.FittedModels(spark, data_dir, features=features))
    return EV.performance_by_group(scores.join(features.select("Id", *FT.CATEGORY_COLUMNS), "Id"), FT.CATEGORY_COLUMNS)


def out_of_fold_scores(spark: SparkSession, data_dir: str, model_input: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Boosted-model score of every row, each by a model fitted on the other folds.

    Finished fits are stored, so that a restarted job goes on with the rest.
    """
    store = output_dir(spark, data_dir, "models", MD.input_fingerprint(model_input, ["Id", "label", "features"]))
    settings = MD.settings_digest(MD.boosted_estimator())
    rows = model_input.withColumn("fold", F.pmod(seeded_hash(F.col("Id")), F.lit(folds)))

    def fit(k: int):
        return MD.fit_or_load(spark, "gradient_boosting", f"{store}/without_fold_{k}_of_{folds}-{settings}",
                              lambda: MD.fit_boosted(rows.where(F.col("fold") != k)))

    models = MD.fit_concurrently({k: (lambda k=k: fit(k)) for k in range(folds)})
    return reduce(DataFrame.unionByName, [MD.score(model, rows.where(F.col("fold") == k), "features") for k, model in models.items()])


def risk_adjusted_organization_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmissions of each facility against the number expected from the features of its own admissions."""
    features = write_features_as_known(spark, data_dir)
    vectors = run_dir(spark, data_dir, "vectors_as_known")
    PR.feature_vectors(PR.encode_categories(features, PR.category_codes(features))).write.parquet(vectors)
    path = run_dir(spark, data_dir, "out_of_fold_scores")
    out_of_fold_scores(spark, data_dir, spark.read.parquet(vectors)).write.parquet(path)
    scores = spark.read.parquet(path)
    overall = scores.agg(F.avg("label")).first()[0]
    return C.risk_adjusted_rates(scores.join(read_table(spark, data_dir, "encounters", ["Id", "ORGANIZATION"]), "Id"), "ORGANIZATION", overall)


def boosted_shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contribution of each feature to the boosted model's score of every test admission, in log-odds."""
    fitted = q.FittedModels(spark, data_dir, ("gradient_boosting",))
    model = fitted.models["gradient_boosting"]
    tables = EX.leaf_tables(EX.stored_trees(spark, fitted.paths["gradient_boosting"]), model.treeWeights)
    return EX.explain_scores(MD.score(model, fitted.test, "features", keep=("Id", "features")), tables)
