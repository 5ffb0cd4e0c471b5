"""Held-out accuracy, brute force and odd rows for the models; all texts are made up for the tests."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from carepath.llm.languages import fit_centroids, identify_languages
from carepath.llm.lm_scoring import cross_entropy_difference
from carepath.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

ODD = [(1, None), (2, ""), (3, " \n "), (4, "12 !? 7"), (5, "a b" * 3000), (5, "a b" * 3000), (None, "no id")]
WORDS = {"en": "the house and water with every morning they were walking there".split(),
         "de": "das haus und wasser mit jeder morgen sie waren gehen dort nicht".split(),
         "es": "la casa y el agua con cada mañana ellos estaban caminando allí".split()}


def sentence(words, seed, size=30):
    return " ".join(np.random.default_rng(seed).choice(words, size))


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string").repartition(2)


def test_toxic_texts_outside_the_training_rows_are_found(spark):
    def text(seed):
        return sentence(WORDS["en"], seed) + (" you vile wretched fool" if seed % 3 == 0 else " good day")

    labelled = spark.createDataFrame([(text(k), int(k % 3 == 0)) for k in range(120)] + [("unlabelled", None)], "text string, label int")
    model = fit_toxicity(labelled)
    docs = frame(spark, [(k, text(k)) for k in range(1000, 1060)])
    assert all(r.predicted == (r.doc_id % 3 == 0) and 0 <= r.score <= 1 for r in score_toxicity(docs, model).collect())
    odd = score_toxicity(frame(spark, ODD).withColumn("score_of", F.lit("x")), model).collect()
    assert len(odd) == len(ODD) and len({r.score for r in odd if r.doc_id in (1, 2)}) == 1
    assert sorted(r.doc_id for r in drop_toxic(docs, model).collect()) == [k for k in range(1000, 1060) if k % 3]


def test_toxicity_with_one_class_or_no_rows(spark):
    empty = spark.createDataFrame([], "text string, label int")
    clean = spark.createDataFrame([("good day", 0), (None, 0)], "text string, label int")
    for labelled in (empty, clean):
        assert {r.predicted for r in score_toxicity(frame(spark, ODD), fit_toxicity(labelled)).collect()} == {0}


def test_languages_of_unseen_texts(spark):
    known = [(k, sentence(WORDS[lang], k), lang) for k, lang in enumerate(list(WORDS) * 40)]
    model = fit_centroids(spark.createDataFrame(known + [(999, "nobody said", None), (998, None, "en")], "doc_id bigint, text string, lang string"))
    unseen = {k: lang for k, lang in enumerate(list(WORDS) * 10, 5000)}
    found = identify_languages(frame(spark, [(k, sentence(WORDS[lang], k)) for k, lang in unseen.items()]), model).collect()
    assert {r.doc_id: r.lang_pred for r in found} == unseen
    odd = identify_languages(frame(spark, ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    assert {r.lang_pred for r in odd if r.doc_id in (1, 2, 3, 4)} == {"und"}


def test_copies_of_a_text_do_not_dominate_its_language(spark):
    texts = [(sentence(WORDS["en"], k), "en") for k in range(8)]
    model = fit_centroids(spark.createDataFrame(texts + texts[:1] * 500, "text string, lang string"), centroids=1)
    assert identify_languages(frame(spark, [(1, texts[0][0])]), model).first().score < 0.99


def tokens(text):
    return ["<start>", *re.findall(r"[\u3000-\u9fff]|[^\W_\u3000-\u9fff]+|[^\w\s]", text or "")]


def brute_losses(corpus, text, vocabulary):
    """Bits per token with exact counts of words and pairs of words."""
    words = Counter(w for t in corpus for w in t[1:])
    before = Counter(w for t in corpus for w in t[:-1])
    pairs = Counter(p for t in corpus for p in zip(t, t[1:]))
    losses = [-math.log2((pairs[a, b] + 5 * (words[b] + 0.5) / (sum(words.values()) + vocabulary / 2)) / (before[a] + 5))
              for a, b in zip(text, text[1:])]
    return sum(losses) / max(len(losses), 1)


def test_cross_entropy_difference_matches_exact_counts(spark):
    texts = ["the water of the house", "das wasser, und das haus.", "abc", None, "", "é the house é", "the water of the house",
             "漢字 is 漢字漢x", " \n", "internationally the internationalist"]
    wanted = [True, False, None, None, False, False, True, False, True, False]
    corpus = spark.createDataFrame([(k, t, w) for k, (t, w) in enumerate(zip(texts, wanted))],
                                   "doc_id bigint, text string, is_target boolean")
    found = cross_entropy_difference(corpus.repartition(3)).collect()
    split = [tokens(t) for t in texts]
    vocabulary = len({w for t in split for w in t if len(t) > 1})
    for r in found:
        target = brute_losses([t for t, w in zip(split, wanted) if w and len(t) > 1], split[r.doc_id], vocabulary)
        background = brute_losses([t for t in split if len(t) > 1], split[r.doc_id], vocabulary)
        assert r.tokens == len(split[r.doc_id]) - 1
        assert (r.target_loss, r.background_loss, r.difference) == pytest.approx((target, background, target - background), abs=1e-9)
    assert len(found) == len(texts)
    assert cross_entropy_difference(corpus.limit(0)).count() == 0
