"""Results do not depend on the session time zone or the number of shuffle partitions."""

import pytest

from carepath.plans import queries as q

from .helpers import rows_of


@pytest.mark.parametrize("name", ["readmission_labels", "stay_calendar", "prior_admissions",
                                  "high_risk_conditions", "readmission_rate_by_month"])
def test_same_result_in_any_time_zone(spark, sf001, name):
    job = getattr(q, name)
    zone = spark.conf.get("spark.sql.session.timeZone")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    base = rows_of(job(spark, sf001))
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = rows_of(job(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert base == other


def test_index_admissions_are_cohort_minus_patients(spark, sf001):
    rate = q.readmission_rate(spark, sf001).first()
    patients = q.admission_cohort(spark, sf001).select("PATIENT").distinct().count()
    assert rate["index_admissions"] == rate["cohort_rows"] - patients
    prior = q.prior_admissions(spark, sf001)
    assert prior.where("PRIOR_ADMITS_30 > PRIOR_ADMITS_90 OR PRIOR_ADMITS_90 > PRIOR_ADMITS_180 "
                       "OR PRIOR_ADMITS_180 > PRIOR_ADMITS_365").count() == 0


def test_range_ordering_gives_the_same_labels(spark, sf001):
    from carepath.operators.cohort import admission_cohort, label_admissions
    from carepath.sources.loader import read_table
    enc = read_table(spark, sf001, "encounters", ["Id", "PATIENT", "START", "STOP", "ENCOUNTERCLASS"])
    cohort = admission_cohort(enc)
    cols = ["Id", "NEXT_ADMISSION", "DAYS_TO_NEXT", "READMITTED_30", "is_last", "rank_in_patient"]
    day = rows_of(label_admissions(cohort, keep_last=True).select(*cols))
    ranged = rows_of(label_admissions(cohort, keep_last=True, strategy="range").select(*cols))
    assert day == ranged
