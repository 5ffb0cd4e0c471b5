"""Baseline differences and risk deciles against brute force on made-up rows, and jobs on CSV exports."""

import math
import statistics

import duckdb
import numpy as np
import pytest

from carepath.operators.study_tables import baseline_characteristics, risk_deciles
from carepath.plans import queries as q

from .helpers import rows_of


def test_baseline_characteristics(spark):
    rng = np.random.default_rng(5)
    rows = [(float(a), 1, int(y)) for a, y in zip(rng.normal(50, 9, 200), rng.integers(0, 2, 200))]
    df = spark.createDataFrame(rows, "age double, same int, READMITTED_30 int")
    found = {r.feature: r for r in baseline_characteristics(df, ["age", "same"]).collect()}
    ones, others = ([a for a, _, y in rows if y == k] for k in (1, 0))
    spread = math.sqrt((statistics.variance(ones) + statistics.variance(others)) / 2)
    assert tuple(found["age"])[1:] == pytest.approx((
        statistics.mean(ones), statistics.stdev(ones), statistics.mean(others), statistics.stdev(others),
        (statistics.mean(ones) - statistics.mean(others)) / spread))
    assert tuple(found["same"]) == ("same", 1, 0, 1, 0, None)
    lone = baseline_characteristics(df.where("READMITTED_30 = 1").limit(1), ["same"]).first()
    assert tuple(lone) == ("same", 1, None, None, None, None)


@pytest.mark.parametrize("n", [0, 1, 7, 10, 437])
def test_risk_deciles(spark, n):
    rng = np.random.default_rng(n)
    # Few distinct scores, so that many rows tie.
    rows = [(f"a{k:04}", int(rng.random() < 0.3), float(rng.integers(0, 6)) / 6) for k in range(n)]
    found = sorted(map(tuple, risk_deciles(spark.createDataFrame(rows, "Id string, label int, score double")).collect()))
    tenths, seen, total = {}, 0, sum(r[1] for r in rows)
    for p, r in enumerate(sorted(rows, key=lambda r: (-r[2], r[0])), 1):
        tenths.setdefault(-(-10 * p // n), []).append(r)
    expected = []
    for decile, part in sorted(tenths.items()):
        y = sum(r[1] for r in part)
        seen += y
        expected.append((decile, len(part), y, sum(r[2] for r in part) / len(part), y / len(part), seen / total if total else None))
    assert len(found) == len(expected)
    for got, want in zip(found, expected):
        assert got == pytest.approx(want)


def test_jobs_read_csv_where_there_is_no_parquet(spark, sf001, tmp_path):
    for table in ("patients", "encounters"):
        duckdb.sql(f"COPY (FROM '{sf001}/{table}.parquet') TO '{tmp_path}/{table}.csv' (HEADER, TIMESTAMPFORMAT '%Y-%m-%dT%H:%M:%S.%fZ')")
    for job in (q.readmission_rate, q.readmission_rate_by_payer, q.patient_age):
        assert rows_of(job(spark, str(tmp_path))) == rows_of(job(spark, sf001))
