"""Declared schemas of the clinical tables.

Columns are bound by name, never by position, so wider or reordered exports
load the same way.  Time columns are wall-clock timestamps without a zone
(``timestamp_ntz``); dates stay dates until an operator needs their midnight.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, TS, D, L, DBL = T.StringType(), T.TimestampNTZType(), T.DateType(), T.LongType(), T.DoubleType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


SCHEMAS: dict[str, T.StructType] = {
    "patients": _struct(
        ("Id", S), ("BIRTHDATE", D), ("DEATHDATE", D), ("FIRST", S), ("LAST", S),
        ("MARITAL", S), ("RACE", S), ("ETHNICITY", S), ("GENDER", S), ("CITY", S),
        ("STATE", S), ("ZIP", S), ("HEALTHCARE_EXPENSES", DBL), ("HEALTHCARE_COVERAGE", DBL)),
    "encounters": _struct(
        ("Id", S), ("START", TS), ("STOP", TS), ("PATIENT", S), ("ORGANIZATION", S),
        ("PROVIDER", S), ("PAYER", S), ("ENCOUNTERCLASS", S), ("CODE", L), ("DESCRIPTION", S),
        ("BASE_ENCOUNTER_COST", DBL), ("TOTAL_CLAIM_COST", DBL), ("PAYER_COVERAGE", DBL),
        ("REASONCODE", L), ("REASONDESCRIPTION", S)),
    "conditions": _struct(
        ("START", D), ("STOP", D), ("PATIENT", S), ("ENCOUNTER", S), ("CODE", L),
        ("DESCRIPTION", S)),
    "medications": _struct(
        ("START", TS), ("STOP", TS), ("PATIENT", S), ("ENCOUNTER", S), ("CODE", L),
        ("DESCRIPTION", S), ("DISPENSES", L), ("TOTALCOST", DBL)),
    "procedures": _struct(
        ("START", TS), ("STOP", TS), ("PATIENT", S), ("ENCOUNTER", S), ("CODE", L),
        ("DESCRIPTION", S), ("BASE_COST", DBL)),
    "observations": _struct(
        ("DATE", TS), ("PATIENT", S), ("ENCOUNTER", S), ("CATEGORY", S), ("CODE", S),
        ("DESCRIPTION", S), ("VALUE", S), ("UNITS", S), ("TYPE", S)),
}

TABLE_NAMES = ("patients", "encounters", "conditions", "medications", "procedures", "observations")

# Columns the readmission jobs read from each table; observations are only
# counted, so their typed copy keeps every column.
USED_COLUMNS: dict[str, tuple[str, ...]] = {
    "patients": ("Id", "BIRTHDATE", "GENDER", "RACE", "ETHNICITY"),
    "encounters": ("Id", "PATIENT", "START", "STOP", "ENCOUNTERCLASS"),
    "conditions": ("PATIENT", "START", "DESCRIPTION"),
    "medications": ("PATIENT",),
    "procedures": ("ENCOUNTER",),
    "observations": tuple(f.name for f in SCHEMAS["observations"].fields),
}

# Text that CSV exports use for a missing value.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "nan", "NaN", "None")
