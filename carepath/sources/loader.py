"""Load clinical tables by name with their declared types.

Parquet is the working format: projections and filters written downstream
reach the scan (``ReadSchema`` / ``PushedFilters``).  CSV exports are read as text, cleaned of the
missing-value tokens such exports use and cast column by column, because a typed CSV
schema binds by position and turns zone-suffixed timestamps into nulls.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .schemas import NULL_TOKENS, SCHEMAS, TABLE_NAMES


FORMATS = ("parquet", "csv")


class MissingTableError(FileNotFoundError):
    """A clinical table is absent from the input folder."""

    def __init__(self, table: str, folder: str):
        super().__init__(f"clinical table '{table}' not found in folder '{folder}'")
        self.table = table
        self.folder = folder


def table_path(data_dir: str, table: str, fmt: str = "parquet") -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.{fmt}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def _typed(df: DataFrame, table: str, columns: Iterable[str] | None) -> DataFrame:
    schema = SCHEMAS[table]
    names = list(columns) if columns is not None else [f.name for f in schema.fields]
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise ValueError(f"table '{table}' lacks columns {missing}")
    return df.select(*[F.col(n).cast(schema[n].dataType).alias(n) for n in names])


def nulls_for_tokens(col: Column) -> Column:
    """Null for the missing-value tokens of CSV exports."""
    return F.when(col.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(col)


def read_table(spark: SparkSession, data_dir: str, table: str,
               columns: Iterable[str] | None = None, fmt: str | None = None,
               clean_tokens: bool = False, multi_line: bool = True) -> DataFrame:
    """Read one table, select ``columns`` by name and cast to declared types.

    Without ``fmt``, ``<table>.parquet`` is read, or ``<table>.csv`` where only that
    exists.  Either may be a file or a folder of files.  Quoted text may hold line
    breaks, which is why a CSV file is read by one task; with ``multi_line=False``
    it must not, and large files are split.  Raises :class:`MissingTableError` naming the table and folder when
    the file is absent.  ``clean_tokens`` maps the CSV missing-value tokens to null
    in text columns (always done for CSV input).
    """
    if table not in SCHEMAS:
        raise KeyError(f"unknown clinical table '{table}'")
    fmt = next((f for f in ([fmt] if fmt else FORMATS) if path_exists(spark, table_path(data_dir, table, f))), None)
    if fmt is None:
        raise MissingTableError(table, str(data_dir))
    path = table_path(data_dir, table, fmt)
    if fmt == "csv":
        raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
               .option("inferSchema", False).csv(path))
        raw = raw.select(*[nulls_for_tokens(F.col(c)).alias(c) for c in raw.columns])
    else:
        raw = spark.read.format(fmt).load(path)
    if clean_tokens and fmt != "csv":
        raw = raw.select(*[
            nulls_for_tokens(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in raw.schema.fields])
    return _typed(raw, table, columns)

