"""The corpus pipeline from table to pieces, on made-up documents with a clashing extra column."""

import os

import numpy as np

import corpus_pipeline
from carepath.llm.pieces import decode
from carepath.llm.queries import vocabulary

WORDS = "the house and water with every morning they were walking there until night came over green hills".split()


def text(seed, size=60):
    return " ".join(f"{w}{k % 7}" for k, w in enumerate(np.random.default_rng(seed).choice(WORDS, size)))


def test_every_stage_takes_effect(spark, tmp_path):
    benchmark = text(900, 30)
    toxic = {k: f"{text(k)} you vile wretched fool" for k in range(100, 160)}
    docs = {k: text(k) for k in range(60)} | toxic
    docs |= {200: docs[3], 201: docs[4] + " end", 202: f"{text(202)} {benchmark}", 203: f"write to a.b@c.de {text(203)}", 204: None, 205: ""}
    table = spark.createDataFrame([(k, t, "en", "web", len(t or ""), "mine") for k, t in docs.items()],
                                  "doc_id bigint, text string, lang string, source string, n_chars bigint, pieces string")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, 1, int(k in toxic)) for k in docs], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, benchmark)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert os.environ["TOKENIZER_DIR"]
    found = {r.doc_id: r.decoded for r in decode(corpus_pipeline.run(spark, str(tmp_path)), vocabulary()).collect()}
    assert not set(found) & {*toxic, 202}
    assert len(set(found) & {3, 200}) == len(set(found) & {4, 201}) == 1
    assert found[203].startswith("write to <email> ")
    assert {204, 205, *range(5, 60)} <= set(found) and found[7] == docs[7]
