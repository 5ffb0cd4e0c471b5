"""Follow-up, diagnosis pairs, drift and group reports on small made-up tables."""

import datetime
import math
import random

import pytest

from carepath.operators import cohort as C
from carepath.operators import evaluation as EV
from carepath.operators.comorbidity import comorbidity_pairs
from carepath.operators.drift import feature_drift
from carepath.operators.follow_up import readmission_free_curve, with_follow_up

BASE = datetime.datetime(2021, 5, 1)
HOUR = datetime.timedelta(hours=1)


def test_follow_up_visits_match_brute_force(spark):
    rng = random.Random(3)
    patient = lambda: "hot" if rng.random() < 0.4 else f"p{rng.randrange(15)}"
    stays = [(i, patient(), BASE + rng.randrange(24 * 300) * HOUR if i % 20 else None) for i in range(200)]
    visits = [(patient(), BASE + rng.randrange(24 * 300) * HOUR if i % 20 else None) for i in range(120)]
    # A visit at the moment of discharge counts, one exactly a week later does not.
    stays += [(900, "now", BASE), (901, "week", BASE), (902, "before", BASE)]
    visits += [("now", BASE), ("week", BASE + 168 * HOUR), ("before", BASE - HOUR), ("hot", visits[1][1])]
    want = {k: bool(stop) and any(p == q and t and stop <= t < stop + 168 * HOUR for q, t in visits) for k, p, stop in stays}
    got = with_follow_up(spark.createDataFrame(stays, "k int, PATIENT string, STOP timestamp_ntz").repartition(3),
                         spark.createDataFrame(visits, "PATIENT string, START timestamp_ntz")).select("k", "followed_up").collect()
    assert len(got) == len(stays) and dict(map(tuple, got)) == want
    assert want[900] and not want[901] and not want[902] and 20 < sum(want.values()) < 180


def test_curve_counts_lost_episodes_while_observed(spark):
    day = 24 * HOUR
    stop = datetime.datetime(2025, 12, 1)
    episodes = [("a", stop, 5, False), ("a", stop, None, True), ("b", stop, 10, False), ("b", stop, None, True),
                ("c", stop, None, True), ("d", stop + 60 * day, None, True)]
    patients = [("a", None), ("b", datetime.date(2025, 12, 8)), ("d", None)]
    got = readmission_free_curve(spark.createDataFrame(episodes, "PATIENT string, STOP timestamp_ntz, DAYS_TO_NEXT bigint, is_last boolean"),
                                 spark.createDataFrame(patients, "Id string, DEATHDATE date")).orderBy("days").collect()
    assert [tuple(r)[:4] for r in got] == [(0, 6, 0, 1), (5, 5, 1, 0), (7, 4, 0, 1), (10, 3, 1, 0), (31, 2, 0, 2)]
    assert [r["readmission_free"] for r in got] == pytest.approx([1, 0.8, 0.8, 0.8 * 2 / 3, 0.8 * 2 / 3])


def test_pairs_of_a_patient_with_many_codes_are_dealt_over_tasks(spark):
    rng = random.Random(5)
    admissions = [("hot" if i % 3 else f"p{i % 7}", BASE + i * 30 * HOUR if i % 11 else None, i % 4 == 0) for i in range(90)]
    conditions = [(rng.choice(["hot", "hot", None, *[f"p{k}" for k in range(7)]]), (BASE + rng.randrange(2000) * HOUR).date(), rng.randrange(25))
                  for _ in range(300)]
    want, single = {}, {}
    for p, start, label in admissions:
        known = sorted({c for q, d, c in conditions if q == p and start and datetime.datetime.combine(d, datetime.time()) <= start})
        for a in known:
            single.setdefault(a, []).append(label)
            for b in known:
                if a < b:
                    want.setdefault((a, b), []).append(label)
    rate = lambda labels: sum(labels) / len(labels)
    want = {k: (len(v), sum(v), rate(v), rate(single[k[0]]), rate(single[k[1]])) for k, v in want.items()}
    tables = (spark.createDataFrame(admissions, f"PATIENT string, START timestamp_ntz, {C.LABEL} boolean"),
              spark.createDataFrame(conditions, "PATIENT string, START date, CODE bigint"))
    for codes_per_task in (500, 4):
        got = comorbidity_pairs(*tables, codes_per_task=codes_per_task).collect()
        assert len(got) == len(want)
        assert {(r[0], r[1]): tuple(r)[2:] for r in got} == {k: pytest.approx(v) for k, v in want.items()}
    assert comorbidity_pairs(tables[0].limit(0), tables[1]).count() == 0


def test_drift_of_numbers_and_categories(spark):
    old, new = datetime.datetime(2020, 1, 1), datetime.datetime(2023, 6, 1)
    rows = [(old, 1, "a"), (old, 2, None), (old, 3, "a"), (old, 4, "a"), (new, 3, None), (new, 5, "b"), (None, 9, "z")]
    features = spark.createDataFrame(rows, "START timestamp_ntz, n int, c string")
    found = lambda df: {tuple(r)[:3]: r["distance"] for r in feature_drift(df, ["n"], ["c"], "2023-01-01").collect()}
    # Up to 2 lie half of the old numbers and none of the new; the categories a, b and null move by 3/4, 1/2 and 1/4.
    assert found(features) == {("n", 2023, 2): 0.5, ("c", 2023, 2): 0.75}
    assert found(features.where("START > '2022-01-01'")) == {("n", 2023, 2): None, ("c", 2023, 2): None}
    assert found(features.limit(0)) == {}


def test_performance_by_group_keeps_small_and_null_groups(spark):
    rng = random.Random(8)
    rows = [(m, rng.choice([None, "", "F", "M"]), int(rng.random() < 0.4), rng.choice([0.1, 0.3, 0.5, 0.7, 0.9])) for m in "xy" for _ in range(60)]
    rows += [("x", "only", 1, 0.7), ("y", "only", 1, 0.2)]
    got = EV.performance_by_group(spark.createDataFrame(rows, "model string, sex string, label int, score double"), ["sex"]).collect()
    assert len(got) == 10
    for r in got:
        own = [(y, s) for m, g, y, s in rows if m == r["model"] and g == r["group_value"]]
        ones, zeros = [s for y, s in own if y], [s for y, s in own if not y]
        area = sum((a > b) + (a == b) / 2 for a in ones for b in zeros) / (len(ones) * len(zeros)) if ones and zeros else None
        share = lambda scores: sum(s >= 0.5 for s in scores) / len(scores) if scores else None
        assert (r["test_rows"], r["positives"]) == (len(own), len(ones)) and math.isclose(r["mean_score"], sum(s for _, s in own) / len(own))
        assert (r["roc_auc"], r["recall"], r["false_positive_rate"]) == pytest.approx((area, share(ones), share(zeros)))


def test_expected_readmissions(spark):
    rows = [("a", 1, 0.25), ("a", 0, 0.25), ("b", 0, 0.5), ("c", 0, 0.0)]
    got = C.risk_adjusted_rates(spark.createDataFrame(rows, "ORGANIZATION string, label int, score double"), "ORGANIZATION", 0.25).collect()
    assert {tuple(r) for r in got} == {("a", 2, 1, 0.5, 2.0, 0.5), ("b", 1, 0, 0.5, 0.0, 0.0), ("c", 1, 0, 0.0, None, None)}
