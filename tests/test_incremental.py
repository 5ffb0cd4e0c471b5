"""The incrementally merged feature table equals a full build, also after a replayed batch."""

import datetime as dt
import random

from carepath.operators import features as FT
from carepath.operators.cohort import admission_cohort, label_admissions
from carepath.plans.incremental import current_feature_table, merge_encounter_batch
from carepath.streaming.labels import LABEL_COLUMNS, current_labels, relabel_batch

T = dt.datetime

# Made-up encounters in three arrival batches; b1 and c0 arrive late.
BATCHES = [
    [("a0", T(2019, 1, 1), T(2019, 1, 3), "p1", "inpatient"), ("c0", None, None, "p3", "inpatient"),
     ("a1", T(2019, 6, 1), T(2019, 6, 2), "p1", "emergency")],
    [("a2", T(2020, 1, 5), T(2020, 1, 6), "p1", "inpatient"), ("b0", T(2020, 2, 1), T(2020, 2, 9), "p2", "inpatient")],
    [("b1", T(2020, 1, 1), T(2020, 1, 2), "p2", "inpatient"), ("a3", T(2021, 1, 1), None, "p1", "inpatient"),
     ("c1", T(2021, 3, 1), T(2021, 3, 2), "p3", "emergency")],
]


def _frames(spark):
    def enc(rows):
        return spark.createDataFrame(rows, "Id string, START timestamp_ntz, STOP timestamp_ntz, "
                                           "PATIENT string, ENCOUNTERCLASS string")

    patients = spark.createDataFrame([("p1", dt.date(1950, 1, 1), "F", "white", "hispanic"),
                                      ("p2", dt.date(1960, 1, 1), "M", "asian", "nonhispanic")],
                                     "Id string, BIRTHDATE date, GENDER string, RACE string, ETHNICITY string")
    conditions = spark.createDataFrame([("p1", dt.date(2019, 5, 1), "Hypertension"),
                                        ("p2", dt.date(2020, 1, 15), "Diabetes")],
                                       "PATIENT string, START date, DESCRIPTION string")
    medications = spark.createDataFrame([("p1",)] * 6, "PATIENT string")
    procedures = spark.createDataFrame([("a2",), ("a2",), ("b1",)], "ENCOUNTER string")
    return enc, patients, conditions, medications, procedures


def test_merge_equals_full_build(spark, tmp_path):
    enc, patients, conditions, medications, procedures = _frames(spark)
    state = str(tmp_path / "state")
    for i, rows in enumerate(BATCHES):
        merge_encounter_batch(spark, state, i, enc(rows), patients, conditions, medications, procedures)
    merge_encounter_batch(spark, state, 1, enc(BATCHES[1]), patients, conditions, medications, procedures)
    got = sorted(map(tuple, current_feature_table(spark, state).collect()))
    every = enc([r for b in BATCHES for r in b])
    full = FT.build_feature_table(admission_cohort(every), patients, conditions, medications, procedures)
    assert got == sorted(map(tuple, full.collect()))
    assert len(got) == 5


def test_compacted_table_continues_like_the_original(spark, tmp_path):
    from carepath.streaming import versioned
    enc, patients, conditions, medications, procedures = _frames(spark)
    state, compacted = str(tmp_path / "state"), str(tmp_path / "compacted")
    for i, rows in enumerate(BATCHES[:2]):
        merge_encounter_batch(spark, state, i, enc(rows), patients, conditions, medications, procedures)
    versioned.compact(spark, f"{state}/cohort", f"{compacted}/cohort")
    versioned.compact(spark, f"{state}/features", f"{compacted}/features")
    merge_encounter_batch(spark, state, 2, enc(BATCHES[2]), patients, conditions, medications, procedures)
    merge_encounter_batch(spark, compacted, 2, enc(BATCHES[2]), patients, conditions, medications, procedures)
    assert sorted(map(tuple, current_feature_table(spark, compacted).collect())) == \
        sorted(map(tuple, current_feature_table(spark, state).collect()))


def test_random_corrections_equal_a_full_build(spark, tmp_path):
    """Made-up batches in which encounters come late, lose their START, leave the cohort or move to another patient."""
    rng = random.Random(11)
    enc, patients, conditions, medications, procedures = _frames(spark)
    state, latest = str(tmp_path / "state"), {}
    for batch_id in range(4):
        rows = []
        for key in rng.sample(range(60), 45 if batch_id == 0 else 8):
            start = T(2018, 1, 1) + dt.timedelta(days=rng.randrange(1200), hours=rng.choice([0, 9])) if rng.random() < 0.9 else None
            stop = start + dt.timedelta(days=rng.randrange(9)) if start else None
            rows.append((f"e{key:02d}", start, stop, rng.choice(["p1", "p1", "p2", "p3"]), rng.choice(["inpatient", "emergency", "wellness"])))
        latest.update({r[0]: r for r in rows})
        merge_encounter_batch(spark, state, batch_id, enc(rows), patients, conditions, medications, procedures)
        relabel_batch(spark, enc(rows), batch_id, f"{state}/stream")
        cohort = admission_cohort(enc(list(latest.values())))
        full = FT.build_feature_table(cohort, patients, conditions, medications, procedures)
        order = lambda df: sorted(map(tuple, df.collect()))
        assert order(current_feature_table(spark, state)) == order(full)
        assert order(current_labels(spark, f"{state}/stream")) == order(label_admissions(cohort).select(*LABEL_COLUMNS))


def test_one_admission_rewrites_few_rows_of_a_long_timeline(spark, tmp_path):
    enc, *tables = _frames(spark)
    state = str(tmp_path / "state")
    stay = lambda key, day, hour=0: (key, T(2000, 1, 1, hour) + dt.timedelta(days=day), T(2000, 1, 1, hour) + dt.timedelta(days=day + 1), "p1", "inpatient")
    for batch_id, rows in enumerate([[stay(f"e{day:04d}", day) for day in range(0, 7300, 10)], [stay("new", 3000, 5)]]):
        merge_encounter_batch(spark, state, batch_id, enc(rows), *tables)
        relabel_batch(spark, enc(rows), batch_id, f"{state}/stream")
    stored = lambda root: spark.read.parquet(f"{root}/batch_id=1").where("Id IS NOT NULL")
    assert {r["Id"] for r in stored(f"{state}/stream/labels").collect()} == {"e3000", "new"}
    # The look-back of a year reaches the new admission from 36 later ones.
    assert stored(f"{state}/features").count() == 2 + 36
