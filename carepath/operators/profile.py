"""Table profiles and data-quality checks of the raw clinical tables.

All checks pre-aggregate before any join: references are reduced to one row
per distinct value with its row count, so a value carried by a third of all
rows becomes a single row before it meets the key table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timecalc import elapsed_days
from .joins import flag_unmatched_keys
from ..sources.schemas import NULL_TOKENS

STANDARD_CLASSES = ("wellness", "ambulatory", "outpatient", "urgentcare", "emergency", "inpatient")

# Child references checked by ``orphan_rows``: (table, column, parent table).
REFERENCES = (
    ("encounters", "PATIENT", "patients"),
    ("conditions", "PATIENT", "patients"),
    ("conditions", "ENCOUNTER", "encounters"),
    ("medications", "PATIENT", "patients"),
    ("medications", "ENCOUNTER", "encounters"),
    ("procedures", "PATIENT", "patients"),
    ("procedures", "ENCOUNTER", "encounters"),
    ("observations", "PATIENT", "patients"),
    ("observations", "ENCOUNTER", "encounters"),
)


def table_counts(tables: Mapping[str, DataFrame], cohort: DataFrame | None = None) -> DataFrame:
    """Row count per table (repeated rows counted), plus the cohort size."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    if cohort is not None:
        parts.append(cohort.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                     .select(F.lit("cohort").alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_counts(df: DataFrame, column: str, count_col: str = "count") -> DataFrame:
    """Rows per non-null value, most frequent first, ties by value."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).cast("bigint").alias(count_col))
            .orderBy(F.desc(count_col), F.asc(column)))


def distinct_patients_by_class(encounters: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Exact encounter count and HyperLogLog++ distinct-patient estimate per class."""
    return (encounters.where(F.col("ENCOUNTERCLASS").isNotNull()).groupBy("ENCOUNTERCLASS")
            .agg(F.count(F.lit(1)).cast("bigint").alias("encounters_count"),
                 F.approx_count_distinct("PATIENT", relative_sd).cast("bigint").alias("patients_approx")))


def length_of_stay_quantiles(index_admissions: DataFrame,
                             quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate stay percentiles per admission class (Greenwald-Khanna sketch)."""
    los = elapsed_days(F.col("START"), F.col("STOP"))
    rows = index_admissions.select("ENCOUNTERCLASS", los.alias("_los")).where(F.col("_los").isNotNull())
    agg = rows.groupBy("ENCOUNTERCLASS").agg(
        F.count(F.lit(1)).cast("bigint").alias("stays"),
        F.percentile_approx("_los", list(quantiles), accuracy).alias("_q"))
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return agg.select("ENCOUNTERCLASS", "stays",
                      *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])


def duplicate_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Total, distinct and repeated rows and the largest copy count per table.

    Grouping by every column treats nulls in the same column as equal.  The
    grouping aggregates map-side first, so one row copied many times
    shrinks to a single partial count per task.
    """
    parts = []
    for name, df in tables.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        parts.append(groups.agg(
            F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("total_rows"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
            F.coalesce(F.max("_copies"), F.lit(0)).cast("bigint").alias("max_copies"))
            .select(F.lit(name).alias("table_name"), "total_rows", "distinct_rows",
                    (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"),
                    "max_copies"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_rows(tables: Mapping[str, DataFrame],
                references: Sequence[tuple[str, str, str]] = REFERENCES) -> DataFrame:
    """Rows with a null or dangling reference, per child table and column."""
    parts = []
    for child, column, parent in references:
        refs = (tables[child].groupBy(F.col(column).alias("_ref"))
                .agg(F.count(F.lit(1)).alias("_rows")))
        keys = tables[parent].select(F.col("Id").alias("_ref")).distinct().withColumn("_known", F.lit(True))
        joined = refs.join(keys, "_ref", "left")
        parts.append(joined.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
            F.coalesce(F.sum(F.when(F.col("_ref").isNull(), F.col("_rows"))), F.lit(0))
            .cast("bigint").alias("null_rows"),
            F.coalesce(F.sum(F.when(F.col("_ref").isNotNull() & F.col("_known").isNull(), F.col("_rows"))),
                       F.lit(0)).cast("bigint").alias("orphan_rows"))
            .select(F.lit(child).alias("table_name"), F.lit(column).alias("column_name"),
                    "total_rows", "null_rows", "orphan_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def encounter_issues(encounters: DataFrame, patients: DataFrame,
                     classes: Sequence[str] = STANDARD_CLASSES) -> DataFrame:
    """Every encounter defect as an ``issues`` array (empty when the row is clean).

    Unknown patient values are found among the distinct patient values first
    and joined back through a size-checked lookup, so the placeholder
    patient's many encounters never meet in one join task.
    """
    flagged = flag_unmatched_keys(encounters, "PATIENT", patients, "Id", "_unknown")
    start, stop, cls = F.col("START"), F.col("STOP"), F.col("ENCOUNTERCLASS")
    checks = [
        ("start_missing", start.isNull()),
        ("stop_missing", stop.isNull()),
        ("stop_before_start", start.isNotNull() & stop.isNotNull() & (stop < start)),
        ("unknown_patient", F.col("_unknown") | F.col("PATIENT").isNull()),
        ("class_missing", cls.isNull()),
        ("class_nonstandard", cls.isNotNull() & ~cls.isin(*classes)),
    ]
    issues = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                      lambda x: x.isNotNull())
    return flagged.withColumn("issues", issues).drop("_unknown")


def encounter_issue_rows(flagged: DataFrame) -> DataFrame:
    """One row per (encounter, issue)."""
    return flagged.select("Id", F.explode("issues").alias("issue"))


def observation_value_profile(observations: DataFrame) -> DataFrame:
    """Per observation code: how much of ``VALUE`` is usable as a number.

    ``numeric_rows`` counts values other than missing-value tokens that parse
    as a number after trimming spaces; ``token_rows`` values that are a missing-value token (``NA``, empty
    and the like, after trimming); ``padded_rows`` values with leading or
    trailing spaces; ``null_rows`` null values.  ``min_value`` and
    ``max_value`` range over the parsed numbers.  Codes are pre-aggregated
    map-side, so a code carried by most rows is cheap.
    """
    value = F.col("VALUE")
    trimmed = F.trim(value)
    number = F.when(~trimmed.isin(*NULL_TOKENS), F.expr("try_cast(trim(VALUE) AS DOUBLE)"))
    agg = observations.groupBy("CODE").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(value.isNull(), 1)).alias("null_rows"),
        F.count(number).alias("numeric_rows"),
        F.count(F.when(trimmed.isin(*NULL_TOKENS), 1)).alias("token_rows"),
        F.count(F.when(value != trimmed, 1)).alias("padded_rows"),
        F.min(number).alias("min_value"),
        F.max(number).alias("max_value"))
    return agg.select("CODE", *[F.col(c).cast("bigint").alias(c) for c in
                                ("rows", "null_rows", "numeric_rows", "token_rows", "padded_rows")],
                      "min_value", "max_value")
