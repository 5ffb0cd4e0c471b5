"""Corpus jobs over a folder of tables: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .clusters import cluster_vectors
from .decontamination import benchmark_passages
from .fingerprints import compare_with_edits
from .languages import fit_centroids, identify_languages
from .lm_scoring import cross_entropy_difference
from .near_duplicates import near_duplicates
from .neighbours import nearest_neighbours
from .pieces import decode, encode, load_pieces
from .substring_dedup import remove_repeated_passages
from .toxicity import fit_toxicity, sample_labels, score_toxicity

MAX_BROADCAST_IDS = 500_000


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles are at least 80 % similar, a row per document."""
    return near_duplicates(_table(spark, data_dir, "documents"), shingle_words=2)


def _held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def toxicity_model(spark: SparkSession, data_dir: str) -> dict:
    """The toxicity classifier fitted on the labelled documents outside the held-out fifth."""
    labels = _table(spark, data_dir, "labels").where(~_held_out(5, 0) & F.col("toxic").isNotNull())
    labels = sample_labels(labels.select("doc_id", F.col("toxic").alias("label")))
    return fit_toxicity(_table(spark, data_dir, "documents").select("doc_id", "text").join(F.broadcast(labels), "doc_id"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, with a fifth of the documents held out of the training."""
    return score_toxicity(_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir), {"held_out": _held_out(5, 0)})


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, with a quarter of the documents held out of the training."""
    docs = _table(spark, data_dir, "documents")
    return identify_languages(docs, fit_centroids(docs.where(~_held_out(4, 2))), {"held_out": _held_out(4, 2)})


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle fingerprints of every document and of an edited copy, and their likeness."""
    return compare_with_edits(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a passage of a benchmark item, a row per document and item."""
    return benchmark_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def unrepeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has, as counts and a digest."""
    kept = remove_repeated_passages(_table(spark, data_dir, "documents"), length=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-entropy difference of every document between labelled good text and the whole corpus."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    good = _table(spark, data_dir, "labels").where("quality = 1").select("doc_id", F.lit(True).alias("is_target")).distinct()
    # A list of ids this short is sent to the texts; a longer one may need the texts to be shuffled.
    if good.count() <= MAX_BROADCAST_IDS:
        good = F.broadcast(good)
    return cross_entropy_difference(docs.join(good, "doc_id", "left"))


def vocabulary(model_file: str | None = None) -> dict:
    """Pieces of a SentencePiece model file, by default ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names."""
    return load_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document and whether they decode to its text."""
    pieces = vocabulary()
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("digest"))
    return decode(encode(docs, pieces), pieces).select(
        "doc_id", F.size("pieces").alias("n_pieces"), "pieces", (F.xxhash64("decoded") == F.col("digest")).alias("restored"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector of ``embeddings`` after five rounds of k-means with 40 centroids."""
    return cluster_vectors(_table(spark, data_dir, "embeddings"), clusters=40, rounds=5)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors, by cosine, of every fiftieth one."""
    return nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
