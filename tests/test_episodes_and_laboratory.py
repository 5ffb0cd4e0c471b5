"""Care episodes and laboratory look-ups against brute force, with one patient who has a third of all rows."""

import datetime
import random

from carepath.operators.episodes import care_episodes
from carepath.operators.laboratory import LAB_CODES, lab_values_at_admission

DAY = datetime.timedelta(days=1)
BASE = datetime.datetime(2019, 12, 20)
COHORT = "Id string, PATIENT string, START timestamp_ntz, STOP timestamp_ntz"


def _admissions(seed, n=300):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        start = None if rng.random() < 0.03 else BASE + datetime.timedelta(days=rng.randrange(400), hours=rng.choice([0, 6, 23]))
        stay = rng.choice([None, -1, 0, 0.5, 1, 3, 40])
        stop = start + stay * DAY if start and stay is not None else None
        rows.append((f"{rng.randrange(16 ** 4):04x}-{i}", "hot" if i % 3 == 0 else f"p{rng.randrange(20)}", start, stop))
    return rows


def _brute_episodes(rows):
    out = {}
    for patient in {r[1] for r in rows}:
        episodes = []
        for key, _, start, stop in sorted((r for r in rows if r[1] == patient and r[2]), key=lambda r: (r[2], r[0])):
            end = max(start, stop or start)
            if episodes and start - episodes[-1][2] < DAY:
                episodes[-1][2:] = max(end, episodes[-1][2]), episodes[-1][3] + 1
            else:
                episodes.append([key, start, end, 1])
        for this, following in zip(episodes, episodes[1:] + [None]):
            gap = (following[1] - this[2]) // DAY if following else None
            out[this[0]] = (patient, *this[1:], gap, gap is not None and gap <= 30, following is None)
    return out


def test_episodes_match_brute_force(spark):
    rows = _admissions(4)
    got = care_episodes(spark.createDataFrame(rows, COHORT).repartition(5)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == _brute_episodes(rows)
    assert care_episodes(spark.createDataFrame([], COHORT)).count() == 0


def test_laboratory_values_match_brute_force(spark):
    rng = random.Random(9)
    admissions = _admissions(8, 150)
    texts = {"5": 5.0, " 7.25\n": 7.25, "-3": -3.0, "1e2": 100.0, ".5": 0.5, "NA": None, "": None, None: None, "NaN": None,
             "Infinity": None, "1e999": None, "12 mg": None, "3f": None}
    readings = []
    for _ in range(900):
        patient = rng.choice(["hot", "hot", None, *[f"p{k}" for k in range(20)]])
        when = BASE + datetime.timedelta(days=rng.randrange(-30, 400), hours=rng.choice([0, 6]))
        readings.append((patient, when, rng.choice([*LAB_CODES.values(), "other"]), rng.choice(list(texts))))
    readings += readings[:100]
    want = {}
    for key, patient, start, _ in admissions:
        known = lambda code: [(d, texts[v]) for p, d, c, v in readings
                              if p == patient and c == code and start and d <= start and texts[v] is not None]
        want[key] = tuple(max(known(code), default=(None, None))[1] for code in LAB_CODES.values())
    observations = spark.createDataFrame(readings, "PATIENT string, DATE timestamp_ntz, CODE string, VALUE string")
    got = lab_values_at_admission(spark.createDataFrame(admissions, COHORT), observations.repartition(5)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want
