"""Exact stratified and patient-grouped splits."""

import math

from pyspark.sql import functions as F

from carepath.operators.prepare import class_weights, patient_grouped_split, split_quotas, stratified_split


def _rows(spark, n=1003):
    data = [(f"id{i:05d}", f"p{i % 37}" if i % 5 else "hot", int(i % 7 == 0)) for i in range(n)]
    return spark.createDataFrame(data, "Id string, PATIENT string, label int")


def test_quotas_largest_remainder():
    assert split_quotas({0: 6, 1: 3}) == {0: 5, 1: 2}
    q = split_quotas({0: 861, 1: 142})
    n_test = math.ceil(1003 / 5)
    assert sum(q.values()) == 1003 - n_test


def test_stratified_split_exact_and_order_independent(spark):
    df = _rows(spark)
    a = {r["Id"]: r["split"] for r in stratified_split(df).collect()}
    b = {r["Id"]: r["split"] for r in stratified_split(df.repartition(5).orderBy(F.rand(1))).collect()}
    assert a == b
    counts = {0: 0, 1: 0}
    labels = {r["Id"]: r["label"] for r in df.collect()}
    for i, s in a.items():
        if s == "train":
            counts[labels[i]] += 1
    n0 = sum(1 for v in labels.values() if v == 0)
    assert counts == split_quotas({0: n0, 1: len(labels) - n0})


def test_class_weights_sum_to_train_rows(spark):
    split = stratified_split(_rows(spark))
    rows = class_weights(split).collect()
    n_train = split.where("split = 'train'").count()
    assert abs(sum(r["train_rows"] * r["weight"] for r in rows) - n_train) < 1e-9


def test_patient_grouped_split(spark):
    df = _rows(spark)
    out = patient_grouped_split(df).collect()
    per_patient = {}
    for r in out:
        per_patient.setdefault(r["PATIENT"], set()).add(r["split"])
    assert all(len(s) == 1 for s in per_patient.values())
    test_patients = sum(1 for s in per_patient.values() if s == {"test"})
    assert test_patients == math.ceil(len(per_patient) / 5)
