"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification and grouping.

Every word shingle of a document seeds its own random generator and its own
order of the signature's slots.  In step ``j`` it offers the value ``j`` plus a
random fraction to the ``j``-th slot of its order, and each slot keeps the
smallest offer.  Because one shingle never offers two low values, signatures
vary less than those of independent hash functions, and a document is done as
soon as every slot holds a value below the current step: long documents need
few steps.

Signatures are cut into bands.  Documents that share a band are candidates and
every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .components import components
from .text import Words, column_bytes, mix, range_hashes, runs, signed, text_slices

# 63 bands of 8 slots find a pair of similarity 0.8 with probability 1 - 1e-5.
# The number of slots is a prime, so that start and stride give an order of all slots.
SLOTS, BAND_SLOTS = 509, 8
_U = np.uint64


def shingle_sets(data: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each row, end to end, and the bounds of the rows.

    A row with fewer than ``size`` words has the whole sequence as its only shingle.
    """
    words = Words(data, at)
    hashes = words.hashes(lower=True)
    starts, shingles = runs(hashes, words.bounds, size)
    cuts = np.searchsorted(starts, words.bounds)
    sets = []
    for row, (low, high) in enumerate(zip(cuts[:-1], cuts[1:])):
        if low < high:
            sets.append(np.unique(shingles[low:high]))
        else:
            low, high = words.bounds[row:row + 2]
            sets.append(range_hashes(hashes[low:high], np.zeros(1, int), np.full(1, high - low)) if low < high
                        else np.zeros(0, dtype=_U))
    bounds = np.zeros(len(sets) + 1, dtype=np.int64)
    np.cumsum([len(s) for s in sets], out=bounds[1:])
    return (np.concatenate(sets) if sets else np.zeros(0, dtype=_U)), bounds


def signatures(values: np.ndarray, bounds: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash signature of each row's set: one row of ``slots`` numbers, the step above 23 random bits."""
    n = len(bounds) - 1
    rows = np.repeat(np.arange(n), np.diff(bounds))
    found = np.full((n, slots), np.iinfo(np.uint32).max, dtype=np.uint32)
    flat = found.reshape(-1)
    state = mix(values)
    slot = (state % _U(slots)).astype(np.int64)
    stride = 1 + ((state >> _U(20)) % _U(slots - 1)).astype(np.int64)
    running = np.diff(bounds) > 0
    for step in range(slots):
        if not len(rows):
            break
        state = state * _U(6364136223846793005) + _U(1442695040888963407)
        np.minimum.at(flat, rows * slots + slot, (state >> _U(41)).astype(np.uint32) | np.uint32(step << 23))
        slot += stride
        slot[slot >= slots] -= slots
        done = running & (found.max(axis=1) < (step + 1) << 23)
        if done.any():
            running &= ~done
            on = running[rows]
            rows, state, slot, stride = rows[on], state[on], slot[on], stride[on]
    return found


def band_hashes(found: np.ndarray, band_slots: int = BAND_SLOTS) -> np.ndarray:
    """One hash per band and row, different for equal values in different bands."""
    bands = found.shape[1] // band_slots
    cut = found[:, :bands * band_slots].reshape(len(found), bands, band_slots).astype(_U)
    out = np.tile(np.arange(bands, dtype=_U), (len(found), 1))
    for k in range(band_slots):
        out = mix(out ^ cut[:, :, k])
    return out


def _sketch(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, at in text_slices(batches):
            values, bounds = shingle_sets(data, at, size)
            full = np.diff(bounds) > 0
            bands = band_hashes(signatures(values, bounds))
            ends = np.cumsum(np.where(full, bands.shape[1], 0))
            offsets = pa.array(np.concatenate([[0], ends]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id").cast(pa.int64()),
                pa.array(np.diff(bounds)),
                pa.array(signed(range_hashes(values, bounds[:-1], bounds[1:])), mask=~full),
                pa.array(signed(range_hashes(mix(values), bounds[:-1], bounds[1:])), mask=~full),
                pa.ListArray.from_arrays(offsets, pa.array(signed(bands[full].reshape(-1)))),
            ], ["doc_id", "n_shingles", "set_a", "set_b", "bands"])
    return run


def _compare(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, at in text_slices(batches, "text_a"):
            a, a_at = shingle_sets(data, at, size)
            b, b_at = shingle_sets(*column_bytes(rows.column("text_b")), size)
            shared = np.array([len(np.intersect1d(a[a_at[i]:a_at[i + 1]], b[b_at[i]:b_at[i + 1]], assume_unique=True))
                               for i in range(rows.num_rows)], dtype=np.int64)
            either = np.diff(a_at) + np.diff(b_at) - shared
            yield pa.RecordBatch.from_arrays([rows.column("a"), rows.column("b"), pa.array(shared), pa.array(either)],
                                             ["a", "b", "shared", "either"])
    return run


def compare_sets(pairs: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """Shingles ``shared`` by and found in ``either`` of the documents ``a`` and ``b`` of each pair, from full texts."""
    both = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))
    return both.select("a", "b", "text_a", "text_b").mapInArrow(
        _compare(size), "a bigint, b bigint, shared bigint, either bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by the Jaccard similarity of their sets of word shingles.

    Reads ``doc_id`` and ``text`` and returns a row per input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable over links
    of at least ``percent`` % similarity, its own included) and ``kept`` (true for
    the document whose id that is).  Words are compared with A-Z in lower case.

    Null and blank texts have no shingles and no links.  Copies with equal sets
    are reduced to the one of smallest id before any comparison, however many
    there are.  A row without ``doc_id`` can only join a group of equal sets.
    Texts that share a ``doc_id`` share its near links.

    In each bucket of documents that share a band, every member is compared
    with the smallest id first.  Buckets that then still hold several
    components go through a second, exact search (:func:`_unsettled`), so that
    no link between different texts is left out.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketches = docs.mapInArrow(_sketch(shingle_words), "doc_id bigint, n_shingles bigint, set_a bigint, "
                                                       "set_b bigint, bands array<bigint>").checkpoint()
    classes = (sketches.where("n_shingles > 0").groupBy("set_a", "set_b")
               .agg(F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n_shingles", "bands"))).alias("x"))
               .select("set_a", "set_b", F.col("x.doc_id").alias("first_id"), "x.n_shingles", "x.bands"))
    members = classes.where("first_id IS NOT NULL").select(
        F.col("first_id").alias("doc_id"), "n_shingles", F.explode("bands").alias("bucket"))
    hubs = members.groupBy("bucket").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    members = members.join(hubs.select("bucket", "hub"), "bucket").checkpoint()
    compared = docs.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
    # Only texts whose id occurs again are shuffled to drop repeated rows.
    again = sketches.groupBy("doc_id").agg(F.count("*").alias("n")).where("doc_id IS NOT NULL AND n > 1").select("doc_id")
    texts = (compared.join(again, "doc_id", "left_anti")
             .unionByName(compared.join(again, "doc_id", "left_semi").distinct()).checkpoint())

    first = compare_sets(members.where("doc_id != hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b"))
                         .distinct(), texts, shingle_words).checkpoint()
    linked = F.col("shared") * 100 >= F.col("either") * percent
    links = first.where(linked).select("a", "b")
    rest = compare_sets(_unsettled(members, components(links), texts, shingle_words, percent), texts, shingle_words)
    groups = components(links.unionByName(rest.where(linked).select("a", "b")))

    classes = (classes.select("set_a", "set_b", "first_id")
               .join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
               .select("set_a", "set_b", F.coalesce("component", "first_id").alias("component_id")))
    return (sketches.drop("bands").join(classes, ["set_a", "set_b"], "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def _shingle_rows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, at in text_slices(batches):
            values, bounds = shingle_sets(data, at, size)
            row = np.repeat(np.arange(rows.num_rows), np.diff(bounds))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(row)), rows.column("component").take(pa.array(row)),
                 pa.array(np.diff(bounds)[row]), pa.array(signed(range_hashes(values, bounds[:-1], bounds[1:]))[row]),
                 pa.array(signed(values))], ["doc_id", "component", "n", "set", "shingle"])
    return run


def _unsettled(members: DataFrame, groups: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs that may be linked but whose documents are still in different components.

    Takes the documents of all buckets that hold several components and pairs
    those that share one of their rarest shingles early enough.  Two sets of
    the wanted similarity always do: one that lacks the other's rarest
    shingles has too few left to share.  A passage common to thousands of
    different documents is never among the rarest shingles of any, so it
    makes no pairs.
    """
    placed = (members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    split = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    mixed = placed.join(split.where("low < high").select("bucket"), "bucket").select("doc_id", "component").distinct()
    shingles = (mixed.join(texts, "doc_id").select("doc_id", "component", "text")
                .mapInArrow(_shingle_rows(size), "doc_id bigint, component bigint, n bigint, set bigint, shingle bigint").checkpoint())
    common = shingles.groupBy("shingle").agg(F.count("*").alias("found")).where("found > 1")
    # Rows of one id with equal sets share their places, those with different sets are ranked apart.
    rarest = Window.partitionBy("doc_id", "set").orderBy(F.coalesce("found", F.lit(1)), "shingle")
    ranked = (shingles.join(common, "shingle", "left").withColumn("place", F.dense_rank().over(rarest))
              .where(F.col("found").isNotNull() & (F.col("place") <= F.expr(f"n - (n * {percent} + 99) div 100 + 1"))))
    x, y = ranked.alias("x"), ranked.alias("y")
    most = 1 + F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place"))
    return (x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.doc_id") < F.col("y.doc_id"))
                   & (F.col("x.component") != F.col("y.component"))
                   & (most * (100 + percent) >= (F.col("x.n") + F.col("y.n")) * percent))
            .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct())


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the smallest ``doc_id`` of each group of :func:`near_duplicates`, all columns as they are.

    Rows that repeat a kept ``doc_id`` stay, and so do rows without one.
    """
    copies = near_duplicates(docs, shingle_words, percent).where("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
