"""Every report that has reference SQL matches DuckDB on the sample tables."""

import pytest

from carepath.plans import queries, reports
from carepath.plans.reference_sql import reference_sql

from .helpers import duckdb_rows, rows_of

SQL = reference_sql()


def job(name):
    return getattr(queries, name, None) or getattr(reports, name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, sf001, name):
    got = rows_of(job(name)(spark, sf001))
    want = duckdb_rows(sf001, SQL[name])
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    got = rows_of(job(name)(spark, odd_dir))
    want = duckdb_rows(odd_dir, SQL[name])
    assert got == want
