"""Language identification by the nearest of several centroids per language.

A text is a TF-IDF vector of hashed byte n-grams of length one.  The training
texts of each language are clustered, and a text gets the language of the
centroid with the largest cosine.  A text farther from its centroid than
nearly all training texts of that centroid is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import LOWER, byte_ngrams, text_slices

BUCKETS, SIZES = 4096, (2, 3)
CENTROIDS = 4
SAMPLE_PER_LANGUAGE = 1000
UNKNOWN = "und"


def ngram_counts(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hashed n-gram counts, a row per text."""
    n = len(at) - 1
    found = np.zeros(n * BUCKETS, dtype=np.int64)
    for size in SIZES:
        rows, bucket = byte_ngrams(LOWER[data], at, size, BUCKETS)
        found += np.bincount(rows * BUCKETS + bucket, minlength=n * BUCKETS)
    return found.reshape(n, BUCKETS)


def vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length one; a text without n-grams stays zero."""
    x = np.log1p(counts).astype(np.float32) * idf
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, found = 0, np.zeros(BUCKETS, dtype=np.int64)
    for rows, data, at in text_slices(batches):
        texts += rows.num_rows
        found += (ngram_counts(data, at) > 0).sum(axis=0)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, BUCKETS)), pa.array(np.concatenate([[texts], found]))],
                                     ["bucket", "texts"])


def _cluster(idf: np.ndarray, centroids: int):
    """Spherical k-means over one language's sample; the first centre is the mean, the next are the farthest texts."""
    def run(sample: pd.DataFrame) -> pd.DataFrame:
        sample = sample.sort_values(["text"])
        x = np.concatenate([vectors(ngram_counts(d, a), idf) for _, d, a in text_slices(
            iter([pa.RecordBatch.from_arrays([pa.array(sample["text"], pa.string())], ["text"])]))])
        centres = x.mean(axis=0, keepdims=True)
        while len(centres) < min(centroids, len(x)):
            centres = np.vstack([centres, x[np.argmin((x @ centres.T).max(axis=1))]])
        for _ in range(10):
            centres = centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
            near = (x @ centres.T).argmax(axis=1)
            centres = np.stack([x[near == k].mean(axis=0) if (near == k).any() else c for k, c in enumerate(centres)])
        centres = centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
        like = x @ centres.T
        near = like.argmax(axis=1)
        least = [float(np.quantile(like[near == k, k], 0.01)) if (near == k).any() else 1.0 for k in range(len(centres))]
        return pd.DataFrame({"lang": sample["lang"].iloc[0], "centre": list(centres.astype(np.float64)), "least": least})
    return run


def fit_centroids(training: DataFrame, centroids: int = CENTROIDS, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> dict:
    """Fit on ``text`` and ``lang``; rows without either are left out.

    Document frequencies cover every training row.  Centroids are fitted on
    about ``sample_per_language`` different texts of each language, chosen by a
    hash of the text; copies count once there.  Returns the model as small numpy arrays; without any training row
    it has no centroid.
    """
    training = training.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    frequencies = dict(map(tuple, training.mapInArrow(_document_frequencies, "bucket bigint, texts bigint")
                           .groupBy("bucket").agg(F.sum("texts")).collect()))
    idf = np.array([np.log((1 + frequencies.get(-1, 0)) / (1 + frequencies.get(k, 0))) + 1 for k in range(BUCKETS)],
                   dtype=np.float32)
    sizes = training.select("lang", F.xxhash64("text").alias("text")).distinct().groupBy("lang").agg(F.count("*").alias("texts"))
    chosen = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) * F.col("texts") < 1_000_000 * sample_per_language
    rows = (training.join(F.broadcast(sizes), "lang").where(chosen).select("lang", "text").distinct().groupBy("lang")
            .applyInPandas(_cluster(idf, centroids), "lang string, centre array<double>, least double")
            .orderBy("lang", "least").collect())
    return {"idf": idf, "langs": [r.lang for r in rows], "least": np.array([r.least for r in rows]),
            "centres": np.array([r.centre for r in rows], dtype=np.float32).reshape(len(rows), BUCKETS)}


def identify_languages(docs: DataFrame, model: dict, keep: dict[str, Column] | None = None) -> DataFrame:
    """``doc_id``, the columns of ``keep``, ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected`` for every row.

    Null texts, texts without a letter and every text of a model without
    centroids get ``und`` and score 0.
    """
    keep = keep or {}
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), *[c.alias(k) for k, c in keep.items()], "text",
                       F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    kept = [f for f in rows.schema if f.name not in ("text", "has_letter")]
    others = [f.name for f in kept]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        names = np.array([*fitted["langs"], UNKNOWN], dtype=object)
        for part, data, at in text_slices(batches):
            known = part.column("has_letter").to_numpy(zero_copy_only=False).astype(bool)
            if len(names) == 1:
                known[:] = False
                best, score = np.zeros(len(known), int), np.zeros(len(known))
            else:
                like = vectors(ngram_counts(data, at), fitted["idf"]) @ fitted["centres"].T
                best, score = like.argmax(axis=1), np.clip(like.max(axis=1), 0, 1).astype(np.float64)
            far = known & (score < np.append(fitted["least"], 0)[best])
            yield pa.RecordBatch.from_arrays(
                [part.column(c) for c in others]
                + [pa.array(names[np.where(known, best, len(names) - 1)], pa.string()),
                   pa.array(np.where(known, score, 0.0)), pa.array(far)],
                [*others, "lang_pred", "score", "rejected"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return rows.mapInArrow(run, f"{schema}, lang_pred string, score double, rejected boolean")
