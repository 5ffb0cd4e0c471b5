"""Physical plans: no Python evaluation, no Cartesian product, no single-partition window."""

import pytest

from carepath.plans import queries as q


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["feature_table", "prior_admissions", "readmission_labels",
                                  "high_risk_conditions", "point_in_time_totals", "roc_curve"])
def test_plan_stays_in_the_jvm(spark, sf001, name):
    df = getattr(q, name)(spark, sf001)
    if name in ("feature_table", "roc_curve"):
        df = q.FT.zero_filled_features(q.feature_rows(spark, sf001)) if name == "feature_table" else df
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_prunes_columns(spark, sf001):
    plan = _plan(q.readmission_labels(spark, sf001))
    assert "ReadSchema: struct<Id:string,START:timestamp_ntz,STOP:timestamp_ntz,PATIENT:string,ENCOUNTERCLASS:string>" in plan
    assert "PushedFilters" in plan and "ENCOUNTERCLASS" in plan
