"""Report jobs over a folder of clinical tables.

Each function takes a session and the folder holding ``patients``,
``encounters``, ``conditions``, ``medications``, ``procedures`` and
``observations`` (Parquet or CSV) and returns the report as a DataFrame.  Jobs
that write tables (the feature table, scored test rows, quarantined
encounters, typed copies) write them under the session's checkpoint folder
(see :mod:`carepath.session`) and return what they read back, which also
cuts the lineage of the multi-job model steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import cohort as C
from ..operators import episodes as EP
from ..operators import evaluation as EV
from ..operators import features as FT
from ..operators import laboratory as LB
from ..operators import models as MD
from ..operators import prepare as PR
from ..operators import profile as PF
from ..operators import study_tables as ST
from ..session import output_dir, run_dir
from ..sources.ingest import ingest_tables
from ..sources.loader import read_table
from ..sources.schemas import TABLE_NAMES

ENCOUNTER_COLUMNS = ["Id", "PATIENT", "START", "STOP", "ENCOUNTERCLASS"]


# ------------------------------------------------------------------ inputs

def _encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "encounters", ENCOUNTER_COLUMNS)


def _cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.admission_cohort(_encounters(spark, data_dir))


def write_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort's few columns as a table of its own, for plans that read it several times."""
    path = run_dir(spark, data_dir, "cohort")
    _cohort(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def _labelled_with_last(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.label_admissions(_cohort(spark, data_dir), keep_last=True)


def _index_admissions(spark: SparkSession, data_dir: str, key_attributes: DataFrame | None = None) -> DataFrame:
    return C.label_admissions(_cohort(spark, data_dir), key_attributes=key_attributes)


def _patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "patients", ["Id", "BIRTHDATE", "GENDER", "RACE", "ETHNICITY"])


def _conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "conditions", ["PATIENT", "START", "DESCRIPTION"])


def _medications(spark: SparkSession, data_dir: str, with_start: bool = False) -> DataFrame:
    return read_table(spark, data_dir, "medications", ["PATIENT", "START"] if with_start else ["PATIENT"])


def _procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "procedures", ["ENCOUNTER"])


def _raw_tables(spark: SparkSession, data_dir: str, names=TABLE_NAMES) -> dict[str, DataFrame]:
    return {t: read_table(spark, data_dir, t) for t in names}


# ------------------------------------------------------------------ cohort and labels

def admission_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inpatient and emergency encounters with their position in the patient's timeline."""
    ranked = C.ranked_cohort(_cohort(spark, data_dir))
    return ranked.select(*ENCOUNTER_COLUMNS, F.col("rank_in_patient").cast("int"))


def readmission_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index admissions with the next admission, the gap in days and the 30-day label."""
    return _index_admissions(spark, data_dir).select(
        "Id", "PATIENT", "START", "STOP", "NEXT_ADMISSION", "DAYS_TO_NEXT", C.LABEL)


def cohort_with_last_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels for every cohort admission, each patient's last one flagged instead of dropped."""
    return _labelled_with_last(spark, data_dir).select(
        "Id", "PATIENT", "NEXT_ADMISSION", "DAYS_TO_NEXT", C.LABEL, "is_last")


def readmission_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort size, index admissions, 30-day readmissions and the rate."""
    return C.readmission_rate(_labelled_with_last(spark, data_dir))


def readmission_rate_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission rate for 7, 14, 30, 60 and 90-day windows."""
    return C.readmission_rate_by_window(_index_admissions(spark, data_dir))


def readmission_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly index admissions, readmissions and rate."""
    return C.readmission_rate_by_month(_index_admissions(spark, data_dir))


def readmission_rate_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission rate per gender, race, ethnicity and admission class value."""
    rows = _index_admissions(spark, data_dir, FT.demographics(_patients(spark, data_dir)))
    return C.readmission_rate_by_group(rows)


def readmission_rate_by_organization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission rate per facility of the index admission."""
    enc = read_table(spark, data_dir, "encounters", [*ENCOUNTER_COLUMNS, "ORGANIZATION"])
    rows = C.label_admissions(C.admission_cohort(enc, extra=("ORGANIZATION",)))
    return C.readmission_rate_by_organization(rows)


def readmission_rate_by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission rate per payer of the index admission."""
    enc = read_table(spark, data_dir, "encounters", [*ENCOUNTER_COLUMNS, "PAYER"])
    rows = C.label_admissions(C.admission_cohort(enc, extra=("PAYER",)))
    return C.readmission_rate_by_group(rows, ("PAYER",)).select(
        F.col("group_value").alias("PAYER"), "index_admissions", "readmissions", "rate")


def days_to_next_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index admissions per day gap to the next admission."""
    return C.days_to_next_histogram(_index_admissions(spark, data_dir))


def patient_admission_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cohort patient's ordered admission Ids and readmission count."""
    return C.patient_timelines(_labelled_with_last(spark, data_dir))


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers and overlapping stays joined into episodes of care, with each episode's 30-day readmission."""
    return EP.care_episodes(_cohort(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class balance of the index admissions."""
    return C.label_distribution(_index_admissions(spark, data_dir))


# ------------------------------------------------------------------ profiles and quality

def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the six tables and of the admission cohort."""
    # Counting needs no column, so the scans read only file metadata and row groups.
    tables = {t: read_table(spark, data_dir, t, []) for t in
              ("patients", "encounters", "conditions", "procedures", "medications", "observations")}
    return PF.table_counts(tables, _cohort(spark, data_dir))


def encounter_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters per raw class value, most frequent first."""
    enc = read_table(spark, data_dir, "encounters", ["ENCOUNTERCLASS"])
    return PF.value_counts(enc, "ENCOUNTERCLASS", "encounter_count")


def distinct_patients_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters and approximate distinct patients per raw class value."""
    return PF.distinct_patients_by_class(read_table(spark, data_dir, "encounters", ["ENCOUNTERCLASS", "PATIENT"]))


def length_of_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile stay per admission class."""
    return PF.length_of_stay_quantiles(_index_admissions(spark, data_dir))


def duplicate_child_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows in the keyless clinical tables."""
    names = ("conditions", "medications", "procedures", "observations")
    return PF.duplicate_rows(_raw_tables(spark, data_dir, names))


def orphan_child_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and dangling patient and encounter references per child table."""
    cols = {"patients": ["Id"], "encounters": ["Id", "PATIENT"], "conditions": ["PATIENT", "ENCOUNTER"],
            "medications": ["PATIENT", "ENCOUNTER"], "procedures": ["PATIENT", "ENCOUNTER"],
            "observations": ["PATIENT", "ENCOUNTER"]}
    return PF.orphan_rows({t: read_table(spark, data_dir, t, c) for t, c in cols.items()})


def encounter_quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (encounter, defect) pair; defective encounters are written to a quarantine table."""
    flagged = PF.encounter_issues(_encounters(spark, data_dir), read_table(spark, data_dir, "patients", ["Id"]))
    path = run_dir(spark, data_dir, "quarantine", "encounters")
    flagged.where(F.size("issues") > 0).write.parquet(path)
    return PF.encounter_issue_rows(spark.read.parquet(path))


def observation_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable numeric share, missing-value tokens and padding of observation values per code."""
    return PF.observation_value_profile(read_table(spark, data_dir, "observations", ["CODE", "VALUE"]))


def ingest_clinical_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed copies of the six tables and the rows read and written per table."""
    return ingest_tables(spark, data_dir, run_dir(spark, data_dir, "typed"))


# ------------------------------------------------------------------ features

def feature_rows(spark: SparkSession, data_dir: str, *, keep_last: bool = False, point_in_time: bool = False) -> DataFrame:
    """Labelled admissions with every feature input (see :func:`carepath.operators.features.feature_rows`)."""
    return FT.feature_rows(write_cohort(spark, data_dir), _patients(spark, data_dir), _conditions(spark, data_dir),
                           _medications(spark, data_dir, with_start=point_in_time), _procedures(spark, data_dir),
                           keep_last=keep_last, point_in_time=point_in_time)


def patient_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age at admission in days and fractional years (null when unknown)."""
    rows = _index_admissions(spark, data_dir, FT.demographics(_patients(spark, data_dir)))
    return rows.select("Id", FT.age_days(F.col("BIRTHDATE"), F.col("START")).alias("AGE_DAYS"),
                       FT.age_years(F.col("BIRTHDATE"), F.col("START")).alias("AGE_AT_ADMISSION"))


def current_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's age at 2026-01-01 in fractional years."""
    return FT.current_age(read_table(spark, data_dir, "patients", ["Id", "BIRTHDATE"]))


def admission_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw birth date, gender, race and ethnicity of each index admission's patient."""
    rows = _index_admissions(spark, data_dir, FT.demographics(_patients(spark, data_dir)))
    return rows.select("Id", "PATIENT", "BIRTHDATE", "GENDER", "RACE", "ETHNICITY")


def stay_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of stay, weekday, month and weekend flag of each index admission."""
    rows = _index_admissions(spark, data_dir)
    return rows.select("Id", *[c.alias(n) for n, c in FT.stay_calendar_columns(F.col("START"), F.col("STOP")).items()])


def prior_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier cohort admissions in the previous 30, 90, 180 and 365 days."""
    cohort = _cohort(spark, data_dir)
    return FT.prior_admissions(C.label_admissions(cohort), cohort)


def high_risk_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-risk keywords recorded on or before each index admission."""
    rows = _index_admissions(spark, data_dir, FT.condition_profile(_conditions(spark, data_dir)))
    return rows.select("Id", FT.high_risk_count(F.col("START")).alias("HIGH_RISK_CONDITIONS"))


def lab_features_at_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest glucose, HbA1c, creatinine and potassium known at each index admission."""
    observations = read_table(spark, data_dir, "observations", ["PATIENT", "DATE", "CODE", "VALUE"])
    return LB.lab_values_at_admission(_index_admissions(spark, data_dir), observations)


def high_risk_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index admissions carrying each high-risk keyword and their readmission rate."""
    rows = _index_admissions(spark, data_dir, FT.condition_profile(_conditions(spark, data_dir)))
    return FT.high_risk_prevalence(rows)


def condition_keyword_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keywords matched by each distinct diagnosis text, with its row count."""
    return FT.condition_keyword_flags(read_table(spark, data_dir, "conditions", ["DESCRIPTION"]))


def condition_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime condition rows per patient."""
    return FT.condition_totals(read_table(spark, data_dir, "conditions", ["PATIENT"]))


def medication_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime prescription rows per patient and the polypharmacy flag."""
    return FT.medication_totals(_medications(spark, data_dir))


def procedure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Procedure rows per encounter."""
    return FT.procedure_counts(_procedures(spark, data_dir))


def point_in_time_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Condition and medication rows dated on or before each index admission."""
    cohort = _cohort(spark, data_dir)
    return FT.point_in_time_totals(C.label_admissions(cohort), cohort, _conditions(spark, data_dir),
                                   _medications(spark, data_dir, with_start=True))


def write_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the modelling table, write it and return the written copy."""
    path = run_dir(spark, data_dir, "feature_table")
    FT.zero_filled_features(feature_rows(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per index admission: 17 features and the 30-day label."""
    return write_feature_table(spark, data_dir)


def point_in_time_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling table with condition and medication totals counted only up to each admission."""
    path = run_dir(spark, data_dir, "feature_table_point_in_time")
    FT.zero_filled_features(feature_rows(spark, data_dir, point_in_time=True)).write.parquet(path)
    return spark.read.parquet(path)


def baseline_characteristics(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each numeric feature differs between admissions with and without a readmission."""
    return ST.baseline_characteristics(write_feature_table(spark, data_dir), PR.NUMERIC_FEATURES)


# ------------------------------------------------------------------ preparation

def _encoded(features: DataFrame) -> DataFrame:
    return PR.encode_categories(features, PR.category_codes(features))


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes of gender, race and ethnicity in sorted value order."""
    return PR.category_codes(write_feature_table(spark, data_dir))


def encoded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three categorical features of each index admission as codes."""
    return _encoded(write_feature_table(spark, data_dir)).select(
        "Id", "GENDER_CODE", "RACE_CODE", "ETHNICITY_CODE")


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 17 features in fixed order as one array of doubles, with the label."""
    return PR.feature_vectors(_encoded(write_feature_table(spark, data_dir)))


def write_model_input(spark: SparkSession, data_dir: str, features: DataFrame | None = None) -> DataFrame:
    """Feature vectors of the modelling table (built here if not given) with the stratified split, written once per run."""
    vectors = PR.feature_vectors(_encoded(write_feature_table(spark, data_dir) if features is None else features))
    path = run_dir(spark, data_dir, "model_input")
    PR.stratified_split(vectors).write.parquet(path)
    return spark.read.parquet(path)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of the index admissions with exact per-label quotas."""
    return write_model_input(spark, data_dir).select("Id", "label", "split")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and readmission rate of the training and test sets."""
    return PR.split_summary(write_model_input(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights of the training set."""
    return PR.class_weights(write_model_input(spark, data_dir))


def _scaled(model_input: DataFrame) -> DataFrame:
    means, stds = PR.standardisation(model_input)
    return PR.scale_features(model_input, means, stds)


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features standardised with the training mean and population deviation."""
    return _scaled(write_model_input(spark, data_dir)).select("Id", "split", "scaled")


def patient_grouped_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split by patient: exactly ceil(p / 5) patients are test patients."""
    features = write_feature_table(spark, data_dir).select(
        "Id", "PATIENT", F.col(C.LABEL).alias("label"))
    return PR.patient_grouped_split(features).select("Id", "PATIENT", "label", "split")


# ------------------------------------------------------------------ evaluation on the stand-in score

def standin_scores(features: DataFrame) -> DataFrame:
    """A fixed arithmetic score, h / (h + 2) with h = PRIOR_ADMITS_365 + HIGH_RISK_CONDITIONS."""
    h = (F.col("PRIOR_ADMITS_365") + F.col("HIGH_RISK_CONDITIONS")).cast("double")
    return features.select("Id", F.col(C.LABEL).cast("int").alias("label"), (h / (h + F.lit(2.0))).alias("score"))


def _standin(spark: SparkSession, data_dir: str) -> DataFrame:
    return standin_scores(write_feature_table(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative true and false positives at every distinct stand-in score."""
    return EV.threshold_sweep(_standin(spark, data_dir)).select("threshold", "tp", "fp")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of the stand-in score."""
    return EV.roc_auc(EV.threshold_sweep(_standin(spark, data_dir)))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thinned ROC points of the stand-in score."""
    return EV.roc_curve(EV.threshold_sweep(_standin(spark, data_dir)))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall points of the stand-in score."""
    return EV.pr_curve(EV.threshold_sweep(_standin(spark, data_dir)))


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anchored trapezoid precision-recall area of the stand-in score."""
    return EV.pr_auc(EV.threshold_sweep(_standin(spark, data_dir)))


def threshold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in predictions at threshold 0.5."""
    return EV.predictions(_standin(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of the stand-in predictions."""
    cells = EV.confusion_counts(EV.predictions(_standin(spark, data_dir)))
    return EV.confusion_matrix(cells).select("actual", "predicted", "cell_count")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification report of the stand-in predictions."""
    return EV.classification_report(EV.confusion_counts(EV.predictions(_standin(spark, data_dir))))


def binned_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of the stand-in score from at most 1,000 score bins."""
    return EV.binned_roc_auc(_standin(spark, data_dir))


# ------------------------------------------------------------------ models

class FittedModels:
    """The classifiers fitted on one written model input.

    The input is ``model_input`` or made from ``features``, a modelling table;
    by default both are built.  With ``features``, ``codes`` holds the category
    codes of the fit, stored beside the models for rows that come later.

    The fits are independent, so they run as concurrent Spark jobs from
    driver threads; each fit is itself distributed by MLlib.
    """

    def __init__(self, spark: SparkSession, data_dir: str, which=MD.MODEL_NAMES, *,
                 features: DataFrame | None = None, model_input: DataFrame | None = None):
        self.model_input = write_model_input(spark, data_dir, features) if model_input is None else model_input
        self.train = self.model_input.where(F.col("split") == "train")
        self.test = self.model_input.where(F.col("split") == "test")
        self.weights = PR.class_weights(self.model_input)
        store = output_dir(spark, data_dir, "models", MD.input_fingerprint(self.train, ["Id", "label", "features"]))
        if features is not None:
            self.codes = MD.write_or_read(spark, PR.category_codes(features), f"{store}/category_codes", ["column_name", "value", "code"])
        fits = {}
        if "logistic_regression" in which:
            means, stds = PR.standardisation(self.model_input)
            self.scaled = PR.scale_features(self.model_input, means, stds)
            n_train = self.train.count()
            scaled_train = self.scaled.where(F.col("split") == "train")
            fits["logistic_regression"] = (MD.logistic_estimator(n_train),
                                           lambda: MD.fit_logistic(scaled_train, self.weights, n_train))
        if "random_forest" in which:
            fits["random_forest"] = (MD.forest_estimator(), lambda: MD.fit_forest(self.train, self.weights))
        if "gradient_boosting" in which:
            fits["gradient_boosting"] = (MD.boosted_estimator(), lambda: MD.fit_boosted(self.train))
        self.paths = {name: f"{store}/{name}-{MD.settings_digest(est)}" for name, (est, _) in fits.items()}
        self.models = MD.fit_concurrently({
            name: (lambda name=name, fit=fit: MD.fit_or_load(spark, name, self.paths[name], fit))
            for name, (_, fit) in fits.items()})

    def test_scores(self, name: str) -> DataFrame:
        if name == "logistic_regression":
            rows = self.scaled.where(F.col("split") == "test")
            return MD.score(self.models[name], rows, "scaled")
        return MD.score(self.models[name], self.test, "features")

    def long_scores(self) -> DataFrame:
        parts = [self.test_scores(n).select(F.lit(n).alias("model"), "Id", "label", "score")
                 for n in MD.MODEL_NAMES if n in self.models]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted L2 logistic regression scores of every index admission."""
    fm = FittedModels(spark, data_dir, ("logistic_regression",))
    return MD.score(fm.models["logistic_regression"], fm.scaled, "scaled", keep=("Id", "split", "label"))


def forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted random forest scores of the test admissions."""
    return FittedModels(spark, data_dir, ("random_forest",)).test_scores("random_forest")


def boosted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted tree scores of the test admissions."""
    return FittedModels(spark, data_dir, ("gradient_boosting",)).test_scores("gradient_boosting")


def risk_decile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted and observed readmissions per tenth of the test admissions by boosted-tree score."""
    path = run_dir(spark, data_dir, "boosted_scores")
    boosted_scores(spark, data_dir).write.parquet(path)
    return ST.risk_deciles(spark.read.parquet(path))


def forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of each feature in the fitted forest."""
    fm = FittedModels(spark, data_dir, ("random_forest",))
    return MD.importances(spark, fm.models["random_forest"])


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most important forest features."""
    return ranked_importances(forest_importances(spark, data_dir))


def ranked_importances(importances: DataFrame, k: int = 10) -> DataFrame:
    # Seventeen rows at most, so one ordered window over them is cheap.
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return (importances.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k).select("rank", "feature", "importance"))


def write_model_scores(spark: SparkSession, data_dir: str, fm: FittedModels | None = None) -> DataFrame:
    fm = fm or FittedModels(spark, data_dir)
    path = run_dir(spark, data_dir, "model_scores")
    fm.long_scores().write.parquet(path)
    return spark.read.parquet(path)


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-set scores of all three models, written as one long table."""
    return write_model_scores(spark, data_dir)


def compare_models(scores: DataFrame) -> DataFrame:
    """ROC and PR areas and the 0.5-threshold report of each model."""
    g = ["model"]
    sweep = EV.threshold_sweep(scores, g)
    auc = EV.roc_auc(sweep, g)
    pr = EV.pr_auc(sweep, g)
    cells = EV.confusion_counts(EV.predictions(scores), g)
    rep = EV.report_columns(cells).select(
        "model", F.col("n_all").alias("test_rows"), F.col("acc").alias("accuracy"),
        F.col("p1").alias("precision_1"), F.col("r1").alias("recall_1"), F.col("f1_").alias("f1_1"))
    return (rep.join(auc.select("model", "roc_auc", "positives"), "model", "left")
            .join(pr, "model", "left")
            .select("model", F.col("test_rows").cast("bigint"), "roc_auc", "pr_auc", "accuracy",
                    "precision_1", "recall_1", "f1_1", F.col("positives").alias("test_positives")))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three models compared on one test split."""
    return compare_models(write_model_scores(spark, data_dir)).drop("test_positives")


def model_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve of each model on the test split."""
    return EV.roc_curve(EV.threshold_sweep(write_model_scores(spark, data_dir), ["model"]), ["model"])


def model_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall curve of each model on the test split."""
    return EV.pr_curve(EV.threshold_sweep(write_model_scores(spark, data_dir), ["model"]), ["model"])


def _boosted_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = FittedModels(spark, data_dir, ("gradient_boosting",)).test_scores("gradient_boosting")
    return EV.confusion_counts(EV.predictions(scores))


def boosted_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of the gradient-boosted model at threshold 0.5."""
    return EV.confusion_matrix(_boosted_cells(spark, data_dir))


def boosted_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification report of the gradient-boosted model at threshold 0.5."""
    return EV.classification_report(_boosted_cells(spark, data_dir))
