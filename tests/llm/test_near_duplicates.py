import random
import re

import numpy as np
import pytest

from carepath.llm.components import components
from carepath.llm.near_duplicates import _unsettled, near_duplicates, shingle_sets, signatures

SCHEMA = "doc_id bigint, text string, component_id string, bucket int"


def brute_force(rows, size):
    """Smallest reachable id per document, comparing every pair."""
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    low = {doc: doc for doc in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and low[b] < low[a]:
                    low[a], changed = low[b], True
    return {doc: (len(s), low[doc], low[doc] == doc) for doc, s in sets.items()}


def corpus():
    """Made-up texts: copies with edits, a passage in many different texts, and odd rows."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(4))
    base, passage = [word() for _ in range(60)], [word() for _ in range(40)]
    texts = [None, "", " \n\t", "one", "One", "one two", "ONE\ttwo", "É x", "é x"]
    for edits in [0, 0, 1, 1, 2, 2, 3, 3, 4, 5, 6, 8] * 3:
        copy = list(base)
        for _ in range(edits):
            copy[rng.randrange(60)] = word()
        texts.append(" ".join(copy))
    texts += [" ".join(passage + [word() for _ in range(own)]) for own in [4, 5, 6, 8, 10, 12, 20] * 4]
    texts += [" ".join(word() for _ in range(30_000))] * 2
    rng.shuffle(texts)
    return list(enumerate(texts, start=5))


@pytest.mark.parametrize("size", [2, 5])
def test_same_groups_as_comparing_every_pair(spark, size):
    rows = corpus()
    docs = spark.createDataFrame([(d, t, "other", 1) for d, t in rows], SCHEMA).repartition(3)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, size).collect()}
    assert found == brute_force(rows, size)


def test_repeated_rows_keep_every_link(spark):
    """Made-up families of sets of 100 shingles, 89 of them shared; every row occurs twice."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(8))
    rows = []
    for family in range(6):
        base = [word() for _ in range(101)]
        rows += [(10 * family + k, " ".join(base[:90] + [word() for _ in range(11)])) for k in range(4)]
    docs = spark.createDataFrame([(d, t) for d, t in rows for _ in range(2)], "doc_id bigint, text string").repartition(3)
    found = near_duplicates(docs, 2).collect()
    assert len(found) == 2 * len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == brute_force(rows, 2)


@pytest.mark.parametrize("times", [1, 2])
def test_second_search_pairs_repeated_rows(spark, times):
    """Made-up texts in one bucket: 89 of their 100 shingles are shared."""
    shared = [f"s{k}" for k in range(90)]
    texts = {k: " ".join(shared + [f"own{k}x{n}" for n in range(11)]) for k in (1, 2)}
    docs = spark.createDataFrame([(k, t) for k, t in texts.items() for _ in range(times)], "doc_id bigint, text string")
    members = spark.createDataFrame([(1, 7), (2, 7)], "doc_id bigint, bucket bigint")
    groups = spark.createDataFrame([], "node bigint, component bigint")
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    assert [tuple(r) for r in _unsettled(members, groups, docs, 2, 80).collect()] == [(1, 2)]


def test_empty_table_repeated_rows_and_missing_ids(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(1, "a b c", None, None)] * 2 + [(None, "a b c", None, None), (None, "z", None, None)]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA), 2).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, True), (0, 1, False), (1, 1, True), (1, 1, True)]


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**63, 3000).astype(np.uint64)
    a, b = pool[:2000], pool[1000:]
    found = signatures(np.concatenate([a, b]), np.array([0, 2000, 4000]))
    assert abs((found[0] == found[1]).mean() - 1 / 3) < 0.08


def test_short_texts_are_one_shingle():
    data = np.frombuffer(b"Ab cab c", dtype=np.uint8)
    values, bounds = shingle_sets(data, np.array([0, 4, 8]), 5)
    assert bounds.tolist() == [0, 1, 2] and values[0] == values[1]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(3, 3), (None, 4)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a bigint, b bigint").repartition(5)).collect()))
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 60)}
