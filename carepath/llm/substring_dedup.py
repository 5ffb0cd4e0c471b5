"""Removal of long passages that an earlier document already has, found by difference-cover anchors.

Word positions are taken modulo ``PERIOD``.  For any two positions some offset
below ``PERIOD`` moves both onto a residue of ``COVER``, so two equal passages of
``ANCHOR_WORDS + PERIOD - 1`` words always share an anchor: a run of
``ANCHOR_WORDS`` words that starts at a cover position in both.  Only these runs,
a fifth of all, are hashed in every document.  Around anchors that several
documents share, all passages of full length are hashed and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import Words, mix, range_hashes, runs, signed, text_slices

# Every difference modulo 31 occurs between two of these residues.
PERIOD, COVER = 31, (1, 5, 11, 24, 25, 27)
_NO_ID = -(1 << 63)


def _positions(lists: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """Positions within each row as positions in the whole slice."""
    counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return lists.flatten().to_numpy(zero_copy_only=False) + np.repeat(bounds[:-1], counts)


def _spots(part: pa.RecordBatch, row: np.ndarray, place: np.ndarray) -> pa.Array:
    """Version and word position in one number, which keeps the shuffled rows small."""
    return pa.array((part.column("version").to_numpy().astype(np.int64)[row] << 32) | place)


def _anchors(anchor_words: int):
    cover = np.zeros(PERIOD, dtype=bool)
    cover[list(COVER)] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, at in text_slices(batches):
            words = Words(data, at)
            starts, hashes = runs(words.hashes(), words.bounds, anchor_words)
            row = words.rows[starts]
            place = starts - words.bounds[row]
            on = cover[place % PERIOD]
            yield pa.RecordBatch.from_arrays([pa.array(signed(hashes[on])), part.column("doc_id").take(pa.array(row[on])),
                                              _spots(part, row[on], place[on])], ["anchor", "doc_id", "spot"])
    return run


def _passages(anchor_words: int, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, at in text_slices(batches):
            words = Words(data, at)
            anchors = _positions(part.column("places"), words.bounds)
            near = np.zeros(len(words.rows) + 1, dtype=np.int64)
            np.add.at(near, np.maximum(anchors + anchor_words - length, 0), 1)
            np.add.at(near, anchors + 1, -1)
            last = words.bounds[1:][words.rows] - length
            starts = np.flatnonzero((np.cumsum(near)[:-1] > 0) & (np.arange(len(words.rows)) <= last))
            hashes = words.hashes()
            row = words.rows[starts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(range_hashes(hashes, starts, starts + length))), part.column("doc_id").take(pa.array(row)),
                 _spots(part, row, starts - words.bounds[row])], ["passage", "doc_id", "spot"])
    return run


def joined_words(words: Words, at: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each row, joined by one space."""
    data = np.append(words.data, np.uint8(32))
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    inside[words.starts[kept]] += 1
    inside[words.ends[kept]] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    row, ends = words.rows[kept], words.ends[kept]
    spaces = ends[:-1][row[:-1] == row[1:]]
    inside[spaces] = True
    data[spaces] = 32
    sizes = np.concatenate([[0], np.cumsum(inside)])[at]
    return pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(sizes.astype(np.int32)), pa.py_buffer(data[inside]))


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, at in text_slices(batches):
            words = Words(data, at)
            starts = _positions(part.column("places"), words.bounds)
            covered = np.zeros(len(words.rows) + 1, dtype=np.int64)
            np.add.at(covered, starts, 1)
            np.add.at(covered, starts + length, -1)
            copied = part.column("is_copy").to_numpy(zero_copy_only=False).astype(bool) & (np.diff(words.bounds) >= length)
            removed = (np.cumsum(covered)[:-1] > 0) | copied[words.rows]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(words.bounds)),
                 pa.array(np.bincount(words.rows[removed], minlength=part.num_rows)), joined_words(words, at, ~removed)],
                ["doc_id", "n_words", "n_removed", "kept_text"])
    return run


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every word covered by a passage of ``length`` words that also starts in a document with a smaller id.

    Words are runs of characters other than space, tab and line breaks, and are
    compared unchanged.  Passages are judged on the input, not on what is left.
    Returns for every row ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the
    kept words joined by one space.

    Null and blank texts have no words.  A row without ``doc_id`` keeps all its
    words and removes none elsewhere.  Rows that share an id never remove each
    other's words.  Words, anchors and passages are compared by 64-bit hashes.  ``length`` must exceed 31.
    """
    anchor_words = length - PERIOD + 1
    if anchor_words < 2:
        raise ValueError(f"length must exceed {PERIOD}")
    keys = ["doc_id", "version"]
    # Columns that are never null need no null filter, so every join below reads the same shuffle of the texts.
    docs = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NO_ID)).alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("version", F.hash("text"))
    # Of equal texts only the one of smallest id is searched: the others lose all their words or none.
    firsts = (docs.where(F.col("doc_id") != _NO_ID).groupBy(F.unhex(F.md5("text")).alias("digest"))
              .agg(F.min(F.struct(*keys)).alias("x")).select("x.*"))
    spots = [F.col("doc_id"), F.shiftright("spot", 32).cast("int").alias("version"),
             F.col("spot").bitwiseAND(F.lit((1 << 32) - 1)).cast("int").alias("place")]

    anchors = docs.join(firsts, keys).select(*keys, "text").mapInArrow(
        _anchors(anchor_words), "anchor bigint, doc_id bigint, spot bigint")
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    near = (anchors.join(shared.select("anchor"), "anchor").select(*spots)
            .groupBy(*keys).agg(F.collect_list("place").alias("places")))
    passages = docs.join(near, keys).select(*keys, "text", "places").mapInArrow(
        _passages(anchor_words, length), "passage bigint, doc_id bigint, spot bigint")
    first = passages.groupBy("passage").agg(F.min("doc_id").alias("first"))
    repeated = (passages.join(first, "passage").where("doc_id > first").select(*spots)
                .groupBy(*keys).agg(F.collect_list("place").alias("places")))
    marked = (docs.join(firsts.withColumn("is_first", F.lit(True)), keys, "left").join(repeated, keys, "left")
              .select(F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")).alias("doc_id"), "text", "places",
                      ((F.col("doc_id") != _NO_ID) & F.col("is_first").isNull()).alias("is_copy")))
    return marked.mapInArrow(_cut(length), "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")

