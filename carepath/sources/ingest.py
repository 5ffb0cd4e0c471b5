"""Typed copies of the raw clinical tables.

Each table is read with its declared schema, columns are selected by name,
text cells holding a missing-value token become null, dates become their
midnight timestamp, and the copy goes to a folder that must not exist yet, so
that no rerun adds to the partial output of a failed run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .loader import read_table
from .schemas import TABLE_NAMES, USED_COLUMNS


def typed_copy(df: DataFrame) -> DataFrame:
    """Dates as ``timestamp_ntz`` midnights; everything else unchanged."""
    return df.select(*[
        F.col(f.name).cast("timestamp_ntz").alias(f.name) if isinstance(f.dataType, T.DateType)
        else F.col(f.name) for f in df.schema.fields])


def ingest_tables(spark: SparkSession, data_dir: str, out_dir: str, fmt: str = "parquet",
                  tables=TABLE_NAMES, multi_line: bool = True) -> DataFrame:
    """Write one typed table per input under ``out_dir`` and report rows read and written.

    Jobs can read ``out_dir`` like any other folder of tables.  ``multi_line=False``
    splits large CSV files whose text has no line breaks (see :func:`read_table`).
    """
    # Resolve every table first, so a missing one fails the job before anything is written.
    sources = {name: read_table(spark, data_dir, name, USED_COLUMNS[name], fmt=fmt, clean_tokens=True, multi_line=multi_line)
               for name in tables}
    rows = []
    for name, source in sources.items():
        path = f"{out_dir.rstrip('/')}/{name}.parquet"
        typed_copy(source).write.parquet(path)
        read = read_table(spark, data_dir, name, [], fmt=fmt, multi_line=multi_line).count()
        written = spark.read.parquet(path).count()
        rows.append((name, int(read), int(written)))
    schema = T.StructType([T.StructField("table_name", T.StringType()),
                           T.StructField("rows_read", T.LongType()),
                           T.StructField("rows_written", T.LongType())])
    return spark.createDataFrame(rows, schema)
