"""Selection of training text by cross-entropy difference between two matched word-pair models.

A target model is counted on texts of the wanted kind and a background model
on the whole corpus.  Both have the same vocabulary and smoothing, so that a
token's losses differ only by what the two corpora contain.  Negative
differences mark text that is more like the target.

All words and pairs of words of the corpus are counted, however many there are.
The texts are dealt into slices of about ``SLICE_BYTES``.  Each slice asks once for
every word and pair that it has, which also tells how often it has them.  The
questions meet by the hash of what they ask for, are added up, and go
back as plain arrays in the order of the slice's own sorted questions.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .text import BYTE_VALUES, SEPARATORS, mix, range_hashes, release_memory, text_slices

BACK_OFF = 5.0
SLICE_BYTES = 16 << 20
_U = np.uint64
_START = _U(1)
# What a byte does: 0 separates tokens, 1 is part of a word, 2 is a token, 3 starts a character of three bytes that is a token.
_KIND = np.full(256, 2, dtype=np.uint8)
_KIND[list(SEPARATORS)] = 0
_KIND[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_KIND[0xE3:0xEA] = 3


def _tokens(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and hash of the token before (a fixed number at the start of a row) of every token.

    Tokens are words, punctuation marks, and single characters of Chinese and Japanese, which has no spaces.
    """
    kind = _KIND[data]
    first = np.zeros(len(data) + 4, dtype=bool)
    first[at] = True
    first[:len(data)] |= kind >= 2
    first[1:len(data) + 1] |= (kind == 2) | (kind == 0)
    first[3:len(data) + 3] |= kind == 3
    inside = np.append(kind > 0, False)
    starts = np.flatnonzero(first[:len(data)] & inside[:-1])
    ends = 1 + np.flatnonzero(inside[:-1] & (first[1:len(data) + 1] | ~inside[1:]))
    words = range_hashes(BYTE_VALUES[data], starts, ends)
    rows = np.searchsorted(at, starts, side="right") - 1
    before = np.concatenate([[_START], words[:-1]]).astype(_U)[:len(words)]
    before[np.diff(rows, prepend=-1) > 0] = _START
    return rows, words, before


# The lowest two bits of a key tell what it counts: a pair, a token, or a token with another one after it.
_PAIR, _WORD, _BEFORE = (_U(k) for k in range(3))


def _keys(words: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Keys of the pair, the token and the token before it, a row each."""
    hashes = np.stack([mix(mix(before) ^ words), mix(words), mix(before)])
    return (hashes & ~_U(3)) | np.array([[_PAIR], [_WORD], [_BEFORE]])


def _pack(values: np.ndarray) -> bytes:
    """64-bit numbers, compressed with all their lowest bytes first, then all second ones and so on."""
    planes = np.ascontiguousarray(values.astype(np.int64).view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = pa.decompress(data[8:], decompressed_size=8 * n, codec="zstd")
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, n).T).view(np.int64).reshape(-1)


def _sum(places: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(places, weights, minlength=n).astype(np.int64)


def _tokens_of(texts: pa.Table) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """For a few texts at a time: the rows, each token's row, their distinct keys, and the places of each token's three keys."""
    for part, data, at in text_slices(texts.to_batches()):
        rows, words, before = _tokens(data, at)
        keys, which = np.unique(_keys(words, before), return_inverse=True)
        yield part, rows, keys, which.reshape(3, -1)


def _questions(buckets: int):
    """For ``applyInArrow``: how often a slice has each of its keys, by bucket of the keys' highest bits."""
    def run(texts: pa.Table) -> pa.Table:
        found = [(np.zeros(0, _U), np.zeros((2, 0), np.int64))]
        for part, rows, keys, which in _tokens_of(texts):
            wanted = part.column("is_target").to_numpy(zero_copy_only=False)[rows]
            found.append((keys, np.stack([_sum(which.reshape(-1), np.tile(w, 3), len(keys)) for w in (np.ones(len(rows)), wanted)])))
        keys, counts = (np.concatenate(c, axis=-1) for c in zip(*found))
        every, which = np.unique(keys, return_inverse=True)
        counts = [_sum(which, c, len(every)) for c in counts]
        del found, keys, which
        bucket = ((every >> _U(32)) * _U(buckets)) >> _U(32)
        buckets_met, firsts = np.unique(bucket, return_index=True)
        cuts = list(zip(firsts, [*firsts[1:], len(every)]))
        release_memory()
        # Keys are sorted, so the steps between them are smaller numbers.
        return pa.table({"slice": pa.array(np.repeat(texts.column("slice")[0].as_py(), len(buckets_met)), pa.int64()), "bucket": buckets_met.astype(np.int64),
                         "keys": pa.array([_pack(np.diff(every[a:b], prepend=_U(0))) for a, b in cuts], pa.binary()),
                         "background": pa.array([_pack(counts[0][a:b]) for a, b in cuts], pa.binary()),
                         "target": pa.array([_pack(counts[1][a:b]) for a, b in cuts], pa.binary())})

    return run


def _answers(asked: pa.Table) -> pa.Table:
    """For ``applyInArrow``: the corpus counts of all keys of a bucket for every slice that asked.

    One more row, without a slice, has the number of different tokens and of all tokens.
    """
    lists = [np.cumsum(_unpack(k).view(_U), dtype=_U) for k in asked.column("keys").to_pylist()]
    keys, which = np.unique(np.concatenate(lists), return_inverse=True)
    cuts = np.cumsum([len(k) for k in lists])[:-1]
    totals = [_sum(which, np.concatenate([_unpack(c) for c in asked.column(n).to_pylist()]), len(keys)) for n in ("background", "target")]
    words = keys & _U(3) == _WORD
    back = [[_pack(total[part]) for part in np.split(which, cuts)] for total in totals]
    release_memory()
    none = [0] * len(lists)
    return pa.table({"slice": pa.array([*asked.column("slice").to_pylist(), None], pa.int64()), "bucket": pa.array([*asked.column("bucket").to_pylist(), None], pa.int64()),
                     "background": pa.array([*back[0], None], pa.binary()), "target": pa.array([*back[1], None], pa.binary()),
                     "words": [*none, int(words.sum())], "background_tokens": [*none, int(totals[0][words].sum())],
                     "target_tokens": [*none, int(totals[1][words].sum())]})


def _losses(words: int, tokens: dict[str, int]):
    """For ``applyInArrow`` on a slice's texts and answers: bits a token of every text under both models.

    ``words`` is the size of the vocabulary, which includes the start of a text.
    """
    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        # The same sorted keys that the slice asked for.
        every = np.unique(np.concatenate([np.zeros(0, _U), *[keys for _, _, keys, _ in _tokens_of(texts)]]))
        answers = answers.sort_by("bucket")
        counts = {n: np.concatenate([np.zeros(0, np.int64), *map(_unpack, answers.column(n).to_pylist())]) for n in tokens}
        out = []
        for part, rows, keys, which in _tokens_of(texts):
            places, sizes = np.searchsorted(every, keys), np.bincount(rows, minlength=part.num_rows)
            columns = {"doc_id": part.column("doc_id"), "tokens": pa.array(sizes)}
            for name, total in tokens.items():
                pair, word, before = counts[name][places][which]
                # The chance of a token after another backs off to its chance anywhere.
                anywhere = (word + 0.5) / (total + 0.5 * words)
                bits = -np.log2((pair + BACK_OFF * anywhere) / (before + BACK_OFF))
                columns[f"{name}_loss"] = pa.array(np.bincount(rows, bits, minlength=len(sizes)) / np.maximum(sizes, 1))
            out.append(pa.table(columns))
        release_memory()
        return pa.concat_tables(out).select(["doc_id", "tokens", "target_loss", "background_loss"])

    return run


def cross_entropy_difference(corpus: DataFrame) -> DataFrame:
    """``doc_id``, ``tokens``, ``target_loss``, ``background_loss`` (bits a token) and their ``difference`` for every row.

    Reads ``doc_id``, ``text`` and boolean ``is_target`` (null: false).  The
    background model counts all rows, the target model those with ``is_target``.
    Texts without a token (null or blank) have losses and difference 0.
    """
    spark = corpus.sparkSession
    size = corpus.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = size // SLICE_BYTES + 1
    texts = corpus.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(slices)).alias("slice"), F.col("doc_id").cast("bigint").alias("doc_id"),
                          "text", F.coalesce("is_target", F.lit(False)).alias("is_target")).groupBy("slice")
    path = f"{checkpoint_root(spark)}/carepath/token_counts/{uuid.uuid4().hex}"
    (texts.applyInArrow(_questions(slices), "slice bigint, bucket bigint, keys binary, background binary, target binary").groupBy("bucket")
     .applyInArrow(_answers, "slice bigint, bucket bigint, background binary, target binary, words bigint, background_tokens bigint, target_tokens bigint")
     .write.parquet(path))
    answers = spark.read.parquet(path)
    total = answers.agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in ("words", "background_tokens", "target_tokens")]).first()
    counts = answers.where(F.col("slice").isNotNull()).select("slice", "bucket", "background", "target").groupBy("slice")
    scored = texts.cogroup(counts).applyInArrow(_losses(total["words"] + 1, {n: total[f"{n}_tokens"] for n in ("target", "background")}),
                                                "doc_id bigint, tokens bigint, target_loss double, background_loss double")
    return scored.withColumn("difference", F.col("target_loss") - F.col("background_loss"))
