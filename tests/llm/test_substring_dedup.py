import random
import re

import pytest

from carepath.llm.substring_dedup import COVER, PERIOD, remove_repeated_passages


def brute_force(rows, length):
    split = [(doc, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc, text in rows]
    first = {}
    for doc, words in split:
        for i in range(len(words) - length + 1):
            if doc is not None:
                key = tuple(words[i:i + length])
                first[key] = min(first.get(key, doc), doc)
    out = []
    for doc, words in split:
        gone = {j for i in range(len(words) - length + 1) if doc is not None and first[tuple(words[i:i + length])] < doc
                for j in range(i, i + length)}
        out.append((doc, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    return sorted(out, key=str)


def test_every_difference_is_covered():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize("length", [33, 50])
def test_same_words_as_comparing_every_passage(spark, length):
    """Made-up texts that share passages just below, at and above the length, and odd rows."""
    rng = random.Random(length)
    some = lambda n: [rng.choice("aàbcde") * rng.randint(1, 5) + rng.choice("xyz") for _ in range(n)]
    shared = some(length + 60)
    rows = [(None, " ".join(shared)), (3, None), (4, ""), (5, " \t"), (6, "one")]
    for doc in range(10, 50):
        start, size = rng.randrange(60), rng.choice([length - 1, length, length + 1, length + 17])
        rows.append((doc, "".join(w + rng.choice([" ", "\n", " \t"]) for w in some(rng.randrange(70)) + shared[start:start + size]
                                  + some(rng.randrange(70)))))
    rows += [(49, rows[-3][1]), (60, rows[9][1]), (60, rows[9][1]), (2, rows[12][1]), (70, " ".join(["same"] * 5000)), (71, " ".join(["same"] * 300))]
    docs = spark.createDataFrame([(t, 7, d) for d, t in rows], "text string, place int, doc_id bigint").repartition(3)
    found = sorted((tuple(r) for r in remove_repeated_passages(docs, length).collect()), key=str)
    assert found == brute_force(rows, length)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
