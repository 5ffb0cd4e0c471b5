"""Benchmark passages in a training corpus, found by spaced seeds.

A seed is a fixed mask that picks a few of some consecutive words and ignores the
others.  The words that it picks are hashed at every place of every item and
document, and equal hashes give the shift at which the item may lie there.
The masks are chosen so that at least one of their places is free of replaced
words, however these are spread.  Every shift is then compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Masks by the least number of words that a passage must have for them: the places of the words that they pick.  With up to a
# fifth of its words replaced, a passage keeps a place where none of the picked words is.  A replaced word spoils at most one
# place for each word that a mask picks, which proves this from 21 words on.  Shorter passages are proved by trying all patterns.
MASKS = {1: ((0,),), 2: ((0, 1),), 3: ((0, 1, 2),), 4: ((0, 1, 3),), 5: ((0, 2),), 7: ((0, 1, 3),),
         10: ((0, 1, 2, 4), (0, 1, 4, 6)), 15: ((0, 1, 2, 4),)}
STRETCH_WORDS, PERCENT = 25, 80
MAX_BROADCAST_SEEDS = 500_000


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _seeds(rows: DataFrame, keys: list[str], masks: list[tuple[int, ...]]) -> DataFrame:
    """``keys``, ``seed`` (a hash), ``mask`` (its number) and ``place`` for each of ``masks`` at every word.

    Seeds cut short by the end of the text are included; no complete seed equals them.
    """
    def hashed(mask: tuple[int, ...]) -> Column:
        return F.transform("words", lambda w, i: F.xxhash64(F.lit(str(mask)), w, *[F.get("words", i + k) for k in mask[1:]]))

    size = F.size("words")
    return (rows.where(size > 0).select(*keys, size.alias("size"), F.posexplode(F.concat(*map(hashed, masks))).alias("nth", "seed"))
            .select(*keys, "seed", F.floor(F.col("nth") / F.col("size")).cast("int").alias("mask"), (F.col("nth") % F.col("size")).alias("place")))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, stretch_words: int = STRETCH_WORDS,
                       percent: int = PERCENT) -> DataFrame:
    """Documents that hold a passage of a benchmark item, a row per document and item.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.  A
    passage is a stretch of ``stretch_words`` words of the item (the whole item
    if it is shorter) of which at least ``percent`` % stand at the same places in
    the document.  Returns ``doc_id``, ``item_id``, ``equal_words`` (over the whole
    item at the best shift) and ``item_words``.

    Case and punctuation are ignored.  Null and empty texts match nothing.  An
    item of one word matches every document with that word.  Rows without an id
    are left out.  Repeated rows give one result.
    """
    if percent < PERCENT:
        raise ValueError(f"the masks find passages of which at least {PERCENT} % of the words are equal")
    items = (benchmark.where("item_id IS NOT NULL").select("item_id", _words(F.col("text")).alias("words")).distinct())
    size = F.size("words")
    floors = F.filter(F.array(*map(F.lit, MASKS)), lambda k: k <= F.least(size, F.lit(stretch_words)))
    ruled = items.where(size > 0).withColumn("least_words", F.array_max(floors))
    # At most one row per entry of the table.
    used = sorted(r.least_words for r in ruled.select("least_words").distinct().collect()) or [1]
    masks = sorted({mask for k in used for mask in MASKS[k]})
    wanted = F.array(*[F.array(*[F.lit(k) for k in used if mask in MASKS[k]]) for mask in masks])
    seeds = (_seeds(ruled.select("item_id", "least_words", size.alias("item_size"), "words"), ["item_id", "least_words", "item_size"], masks)
             .withColumn("span", F.get(F.array(*[F.lit(mask[-1] + 1) for mask in masks]), "mask"))
             .where(F.array_contains(F.get(wanted, F.col("mask")), F.col("least_words")) & (F.col("place") + F.col("span") <= F.col("item_size")))
             # A seed that picks the whole item proves the passage, so that one of its places in a document is enough.
             .select("seed", "item_id", F.col("place").alias("item_place"), (F.col("item_size") <= 3).alias("whole")))
    if seeds.count() <= MAX_BROADCAST_SEEDS:
        seeds = F.broadcast(seeds)
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    shift = F.col("place") - F.col("item_place")
    shifts = (_seeds(texts.select("doc_id", _words(F.col("text")).alias("words")), ["doc_id"], masks).join(seeds, "seed")
              .groupBy("doc_id", "item_id", F.when(~F.col("whole"), shift).alias("at")).agg(F.min(shift).alias("shift"))
              .select("doc_id", "item_id", "shift"))
    aligned = (shifts.join(texts, "doc_id").select("doc_id", "item_id", "shift", _words(F.col("text")).alias("found"))
               .join(items, "item_id"))
    n = F.size("words")
    equal = F.transform("words", lambda w, i: F.when(
        (i + F.col("shift") >= 0) & (F.get("found", F.greatest(i + F.col("shift"), F.lit(0))) == w), 1).otherwise(0))
    length = F.least(n, F.lit(stretch_words))
    total = lambda values: F.aggregate(values, F.lit(0), lambda a, b: a + b)
    passage = F.exists(F.sequence(F.lit(1), n - length + 1),
                       lambda i: total(F.slice("equal", i, length)) * 100 >= length * percent)
    return (aligned.withColumn("equal", equal).where(passage)
            .groupBy("doc_id", "item_id").agg(F.max(total(F.col("equal"))).alias("equal_words"), F.max(n).alias("item_words")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without a benchmark passage, all columns as they are; rows without ``doc_id`` stay."""
    found = benchmark_passages(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)
