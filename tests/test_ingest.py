"""Typed copies keep every row, map missing-value tokens to null and dates to midnights.

All rows are made up for the test.
"""

import datetime as dt

from carepath.sources.ingest import ingest_tables
from carepath.sources.loader import read_table

CSV = {
    "patients": "Id,BIRTHDATE,GENDER,RACE,ETHNICITY,FIRST\np1,1950-01-02,M , White,NA,Ann\np2,,None,black,hispanic,Bo\n",
    "encounters": ("Id,START,STOP,PATIENT,ENCOUNTERCLASS,CODE\n"
                   "e1,2020-01-01T08:00:00Z,2020-01-03T07:00:00Z,p1,Inpatient,1\n"
                   "e2,2020-02-01T00:00:00Z,,p2,N/A,2\n"),
    "conditions": 'START,PATIENT,DESCRIPTION\n2019-05-01,p1,"Kidney disorder, due to Diabetes"\n2019-05-01,p1,nan\n',
    "medications": "PATIENT,CODE\np1,m1\nNULL,m2\n",
    "procedures": "ENCOUNTER,CODE\ne1,x1\ne1,x1\n",
    "observations": ("DATE,PATIENT,ENCOUNTER,CATEGORY,CODE,DESCRIPTION,VALUE,UNITS,TYPE\n"
                     "2020-01-01T09:00:00Z,p1,e1,vital-signs,Q1,Pulse, 72 ,/min,numeric\n"
                     "2020-01-01T09:00:00Z,p1,,survey,Q2,Mood,,,text\n"),
}


def test_typed_copies(spark, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    for name, text in CSV.items():
        (src / f"{name}.csv").write_text(text)
    out = str(tmp_path / "typed")
    counts = {r["table_name"]: (r["rows_read"], r["rows_written"])
              for r in ingest_tables(spark, str(src), out, fmt="csv").collect()}
    assert counts == {"patients": (2, 2), "encounters": (2, 2), "conditions": (2, 2),
                      "medications": (2, 2), "procedures": (2, 2), "observations": (2, 2)}
    patients = {r["Id"]: r for r in spark.read.parquet(f"{out}/patients.parquet").collect()}
    assert patients["p1"]["BIRTHDATE"] == dt.datetime(1950, 1, 2)
    assert patients["p1"]["GENDER"] == "M " and patients["p1"]["RACE"] == " White"
    assert patients["p1"]["ETHNICITY"] is None and patients["p2"]["GENDER"] is None
    assert "FIRST" not in spark.read.parquet(f"{out}/patients.parquet").columns
    enc = {r["Id"]: r for r in spark.read.parquet(f"{out}/encounters.parquet").collect()}
    assert enc["e1"]["START"] == dt.datetime(2020, 1, 1, 8) and enc["e2"]["ENCOUNTERCLASS"] is None
    cond = spark.read.parquet(f"{out}/conditions.parquet")
    assert dict(cond.dtypes)["START"] == "timestamp_ntz"
    assert sorted(str(r["DESCRIPTION"]) for r in cond.collect()) == ["Kidney disorder, due to Diabetes", "None"]
    obs = spark.read.parquet(f"{out}/observations.parquet").collect()
    assert sorted(str(r["VALUE"]) for r in obs) == [" 72 ", "None"]
    read_back = read_table(spark, out, "encounters", ["Id", "START"]).collect()
    assert {r["Id"]: r["START"] for r in read_back} == {k: r["START"] for k, r in enc.items()}
    assert read_table(spark, str(src), "conditions", ["PATIENT"], multi_line=False).count() == 2
