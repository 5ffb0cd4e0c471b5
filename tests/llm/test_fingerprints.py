"""Likeness and changed sections of fingerprints against plain Python; the texts are made up."""

import re

import numpy as np
import pytest
import xxhash

from carepath.llm.fingerprints import LISTED_DIGITS, PARAGRAPH, changed_sections, compare_with_edits, fingerprint, likeness, paragraph_digests

WORDS = "the water for it that house are part of her every day and cat under no bird left".split()


def paragraphs(text):
    return [f"{xxhash.xxh64(p.encode(), seed=42).intdigest():016X}" for p in re.findall(PARAGRAPH, text)]


def sections(text):
    out = [[]]
    for digest in paragraphs(text):
        if out[-1] and out[-1][-1].endswith("0"):
            out.append([])
        out[-1].append(digest)
    return [" ".join(d[-LISTED_DIGITS:] for d in s) for s in out]


def alike(a, b):
    a, b = set(paragraphs(a)), set(paragraphs(b))
    return 2 * len(a & b) / (len(a) + len(b)) if a or b else 1.0


def line(seed, size=400):
    return " ".join(f"{w}{k % 97}{w[-1]}" for k, w in enumerate(np.random.default_rng(seed).choice(WORDS, size)))


def test_edits_are_located_inside_lines(spark):
    base = line(1)
    middle = len(base) // 2
    pairs = [(base, "x" + base), (base, base[:middle] + "x" + base[middle:]), (base, base[:middle] + base[middle + 9:]),
             (base, line(2)), (base, base), ("", ""), ("", "a"), ("\n\n", "\n"), ("ab" * 700, "b" + "ab" * 700),
             ("\n".join(line(k, 30) for k in range(40)), "\n".join(line(k, 30) for k in range(40) if k != 7))]
    rows = spark.createDataFrame([(k, a, b) for k, (a, b) in enumerate(pairs)], "k int, a string, b string")
    a, b = (paragraph_digests(rows[n]) for n in "ab")
    found = rows.select("k", likeness(a, b).alias("near"), changed_sections(fingerprint(b), fingerprint(a)).alias("changed"),
                        (fingerprint(a) == fingerprint(b)).alias("same")).collect()
    for r in found:
        old, new = pairs[r.k]
        assert r.near == pytest.approx(alike(old, new)) and r.same == (old == new)
        assert r.changed == [i for i, s in enumerate(sections(new)) if s not in sections(old)]
    near = {r.k: r.near for r in found}
    assert min(near[0], near[1], near[2], near[9]) > 0.9 and near[3] < 0.2
    assert "".join(re.findall(PARAGRAPH, base)) == base


def test_likeness_to_edited_copies(spark):
    docs = {k: line(k, 60) for k in range(5)}
    for r in compare_with_edits(spark.createDataFrame(list(docs.items()), "doc_id bigint, text string")).collect():
        own, following = docs[r.doc_id], docs[(r.doc_id - 1) % 5]
        cut = len(own) // 3
        edited = own[:len(own) - cut] + following[:cut]
        assert (r.near_edited, r.near_next) == pytest.approx((alike(own, edited), alike(own, following)))
        assert r.edited_sections == [i for i, s in enumerate(sections(edited)) if s not in sections(own)]
