"""Hand-checked boundary cases, loaded through the CSV reader.

Patients, encounters and diagnoses below are made up for the test.
"""

import os
import tempfile

import pytest

from carepath.operators import features as FT
from carepath.operators.cohort import admission_cohort, label_admissions
from carepath.sources.loader import read_table

CSV = {
    "patients": """Id,BIRTHDATE,GENDER,RACE,ETHNICITY
p1,1950-01-01,M,white,nonhispanic
p2,1980-02-29,F,black,hispanic
p3,2000-06-15,F,asian,nonhispanic
p4,1990-01-01,M,other,hispanic
p5,1970-07-01,F,asian,nonhispanic
""",
    "encounters": """Id,START,STOP,PATIENT,ENCOUNTERCLASS
e01,2020-01-01T08:00:00Z,2020-01-03T07:00:00Z,p1,inpatient
e02,2020-01-04T06:00:00Z,2020-01-04T10:00:00Z,p1,emergency
e03,2020-01-04T12:00:00Z,2020-01-04T13:00:00Z,p1,ambulatory
e04,2020-01-05T10:00:00Z,2020-01-06T10:00:00Z,p1,inpatient
e05,2020-02-06T09:59:59Z,2020-02-07T00:00:00Z,p1,emergency
e06,2020-03-09T00:00:00Z,2020-03-10T00:00:00Z,p1,inpatient
e07,2021-01-01T00:00:00Z,2021-01-31T01:00:00Z,p2,inpatient
e08,2021-01-31T00:00:00Z,2021-01-31T06:00:00Z,p2,emergency
e09,2022-01-01T00:00:01Z,,p2,inpatient
e10,2022-01-10T00:00:00Z,2022-01-11T00:00:00Z,p2,inpatient
e11,2021-05-01T00:00:00Z,2021-05-02T00:00:00Z,p3,inpatient
e12,2021-05-10T00:00:00Z,2021-05-11T00:00:00Z,p3,Inpatient
e13,2021-05-01T00:00:00Z,2021-05-01T01:00:00Z,p4,wellness
e14,2019-06-01T00:00:00Z,2019-06-01T02:00:00Z,p5,emergency
e15,2019-06-01T00:00:00Z,2019-06-03T00:00:00Z,p5,inpatient
e16,2019-06-10T00:00:00Z,2019-06-11T00:00:00Z,p5,inpatient
""",
    "conditions": """START,PATIENT,DESCRIPTION
2019-05-01,p1,Prediabetes
2019-06-01,p1,"Kidney disorder, due to Diabetes"
2020-01-05,p1,Hypertension
2023-01-01,p1,Stroke
2020-01-01,p2,
2021-01-31,p2,Chronic congestive heart failure
""",
    "medications": "PATIENT,CODE\np1,m1\np1,m1\np1,m1\np1,m1\np1,m1\np2,m1\np2,m2\np2,m3\np2,m4\n",
    "procedures": "ENCOUNTER,CODE\ne01,x1\ne01,x2\ne03,x1\ne07,x1\n",
}

# Id, DAYS_TO_NEXT, READMITTED_30, AGE_DAYS, LENGTH_OF_STAY, PRIOR 30/90/180/365, HIGH_RISK,
# TOTAL_CONDITIONS, TOTAL_MEDICATIONS, POLYPHARMACY, NUM_PROCEDURES, DAY_OF_WEEK, MONTH, IS_WEEKEND
EXPECTED = [
    ("e01", 0, 0, 25567, 1, 0, 0, 0, 0, 2, 4, 5, 1, 2, 2, 1, 0),
    ("e02", 1, 1, 25570, 0, 1, 1, 1, 1, 2, 4, 5, 1, 0, 5, 1, 1),
    ("e04", 30, 1, 25571, 1, 2, 2, 2, 2, 3, 4, 5, 1, 0, 6, 1, 1),
    ("e05", 31, 0, 25603, 0, 0, 3, 3, 3, 3, 4, 5, 1, 0, 3, 2, 0),
    ("e07", -1, 0, 14917, 30, 0, 0, 0, 0, 0, 2, 4, 0, 1, 4, 1, 0),
    ("e08", 334, 0, 14947, 0, 1, 1, 1, 1, 1, 2, 4, 0, 0, 6, 1, 1),
    ("e09", None, 0, 15282, None, 0, 0, 0, 1, 1, 2, 4, 0, 0, 5, 1, 1),
    ("e14", -1, 0, 17867, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 5, 6, 1),
    ("e15", 7, 1, 17867, 2, 0, 0, 0, 0, 0, 0, 0, 0, 0, 5, 6, 1),
]


@pytest.fixture(scope="module")
def csv_dir():
    root = tempfile.mkdtemp(prefix="carepath-fixture-")
    for name, text in CSV.items():
        with open(os.path.join(root, f"{name}.csv"), "w") as fh:
            fh.write(text)
    return root


def _tables(spark, root):
    return dict(
        cohort=admission_cohort(read_table(spark, root, "encounters",
                                           ["Id", "PATIENT", "START", "STOP", "ENCOUNTERCLASS"], fmt="csv")),
        patients=read_table(spark, root, "patients", ["Id", "BIRTHDATE", "GENDER", "RACE", "ETHNICITY"], fmt="csv"),
        conditions=read_table(spark, root, "conditions", ["PATIENT", "START", "DESCRIPTION"], fmt="csv"),
        medications=read_table(spark, root, "medications", ["PATIENT"], fmt="csv"),
        procedures=read_table(spark, root, "procedures", ["ENCOUNTER"], fmt="csv"))


def test_feature_rows_match_hand_computed_values(spark, csv_dir):
    t = _tables(spark, csv_dir)
    rows = FT.feature_rows(t["cohort"], t["patients"], t["conditions"], t["medications"], t["procedures"])
    filled = {r["Id"]: r for r in FT.zero_filled_features(rows).collect()}
    raw = {r["Id"]: r for r in rows.collect()}
    assert sorted(filled) == [e[0] for e in EXPECTED]
    for e in EXPECTED:
        f, r = filled[e[0]], raw[e[0]]
        got = (e[0], r["DAYS_TO_NEXT"], f["READMITTED_30"], r["AGE_DAYS"], r["LENGTH_OF_STAY"],
               f["PRIOR_ADMITS_30"], f["PRIOR_ADMITS_90"], f["PRIOR_ADMITS_180"], f["PRIOR_ADMITS_365"],
               f["HIGH_RISK_CONDITIONS"], f["TOTAL_CONDITIONS"], f["TOTAL_MEDICATIONS"], f["POLYPHARMACY"],
               f["NUM_PROCEDURES"], f["DAY_OF_WEEK"], f["MONTH"], f["IS_WEEKEND"])
        assert got == e
        assert f["AGE_AT_ADMISSION"] == pytest.approx(e[3] / 365.25)


def test_cohort_counts(spark, csv_dir):
    t = _tables(spark, csv_dir)
    labelled = label_admissions(t["cohort"], keep_last=True)
    assert t["cohort"].count() == 13
    assert labelled.where("NOT is_last").count() == 9
    assert labelled.where("NOT is_last AND READMITTED_30").count() == 3


def test_csv_missing_tokens_become_null(spark, tmp_path):
    # Made-up rows with the missing-value spellings of the CSV exports.
    (tmp_path / "patients.csv").write_text("Id,BIRTHDATE,GENDER,RACE,ETHNICITY\nq1,NA,N/A,NULL,nan\nq2,,None,NaN,null\n")
    rows = read_table(spark, str(tmp_path), "patients", ["Id", "BIRTHDATE", "GENDER", "RACE", "ETHNICITY"],
                      fmt="csv").collect()
    for r in rows:
        assert r["BIRTHDATE"] is None and r["GENDER"] is None and r["RACE"] is None and r["ETHNICITY"] is None
