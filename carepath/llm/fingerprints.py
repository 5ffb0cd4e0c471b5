"""Merkle fingerprints of documents: equal roots mean equal texts, differing branches locate edits.

The leaves of the tree are paragraphs: lines, cut after every word that ends in
one of ``LAST_LETTERS``.  Where a line is cut depends on the words there and not on
their position, so that an edit inside a line changes the paragraph around it
and leaves the others as they are.  Only a stretch of ``LONGEST`` characters without
such a word is cut by its length.  A section is a run of paragraphs that ends after
a paragraph whose digest ends in 0, so that a changed or inserted paragraph changes its
own section only.  The root is the SHA-256 of the sections' digests.

A fingerprint is a string: the root, a colon, and the paragraph digests of each
section, sections separated by a slash.  The root is built from whole digests;
the listed ones are shortened to their last ``LISTED_DIGITS`` digits, enough to
locate an edit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

# About one word in seven ends in these in English, French, German and Spanish; the signs end clauses in Chinese and Japanese.
LAST_LETTERS, LAST_SIGNS = "rt", "\u3001\u3002\uff0c"
LONGEST = 256
PARAGRAPH = r"[^\n]{0,%d}?(?:[%s] |[%s\n])|[^\n]{1,%d}" % (LONGEST, LAST_LETTERS, LAST_SIGNS, LONGEST)
LISTED_DIGITS = 6
_NO_ID = -(1 << 63)


def paragraph_digests(text: Column) -> Column:
    """Sixteen hexadecimal digits for every paragraph of a text, in order."""
    pieces = F.regexp_extract_all(text, F.lit(PARAGRAPH), F.lit(0))
    return F.transform(pieces, lambda p: F.lpad(F.hex(F.xxhash64(p)), 16, "0"))


def fingerprint(digests: Column) -> Column:
    """The fingerprint of a text with these paragraph digests."""
    sections = F.split(F.array_join(digests, " "), "(?<=0) ")
    root = F.sha2(F.array_join(F.transform(sections, lambda s: F.md5(s)), ""), 256)
    listed = F.regexp_replace(F.array_join(sections, "/"), "[0-9A-F]{%d}([0-9A-F]{%d})" % (16 - LISTED_DIGITS, LISTED_DIGITS), "$1")
    return F.concat(root, F.lit(":"), listed)


def changed_sections(new: Column, old: Column) -> Column:
    """Positions (from 0) of the sections of fingerprint ``new`` that fingerprint ``old`` lacks."""
    sections = lambda x: F.split(F.substring_index(x, ":", -1), "/")
    return F.filter(F.transform(sections(new), lambda s, i: F.when(~F.array_contains(sections(old), s), i)),
                    lambda i: i.isNotNull())


def likeness(a: Column, b: Column) -> Column:
    """Share of distinct paragraph digests that two texts have in common, 0 to 1; two empty texts are equal."""
    a, b = F.array_distinct(a), F.array_distinct(b)
    shared = F.size(F.array_intersect(a, b))
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(2.0 * shared / F.greatest(F.size(a) + F.size(b), F.lit(1)))


def following(keys: DataFrame, key: str) -> DataFrame:
    """Each row of ``keys`` (unique non-null ``key``) with ``before``: the key whose successor it is in descending order.

    The smallest key is followed by the largest.  Rows are numbered by one
    distributed sort and per-partition counts, so no task sees all rows.
    """
    checkpoint_root(keys.sparkSession)
    placed = (keys.orderBy(F.col(key).desc()).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
              .withColumn("_part", F.shiftright("_row", 33)))
    sizes = placed.groupBy("_part").agg(F.count("*").alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    numbered = placed.join(F.broadcast(offsets), "_part").select(
        *keys.columns, (F.col("_offset") + F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))).alias("_at"))
    total = placed.count()
    before = numbered.select([F.col(c).alias(f"before_{c}") for c in keys.columns]
                             + [((F.col("_at") + 1) % max(total, 1)).alias("_at")])
    return numbered.join(before, "_at").drop("_at")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy of it, and how alike they are.

    In the edited copy the last third of the characters is replaced by as many
    first characters (or all) of the next document by descending ``doc_id``; the
    last document is followed by the first.  Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next`` (likeness to the edited copy and to the next document), and
    ``edited_sections`` (which sections of the copy are new).

    Null texts are empty.  A missing id comes after all others.  Where rows share
    an id, each is returned and the smallest of their texts is the one that the
    document before them meets.
    """
    # Both joins below need the same two columns by the same key, so Spark shuffles the texts once.
    rows = docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    keys = rows.groupBy("key").agg(F.max(F.char_length("text")).alias("n"))
    order = following(keys, "key").select("key", F.col("before_key").alias("before"), F.col("before_n").alias("n"))
    heads = (rows.join(order, "key")
             .select(F.col("before").alias("key"), F.struct(
                 F.substring("text", F.lit(1), F.floor(F.col("n") / 3).cast("int")).alias("head"),
                 paragraph_digests(F.col("text")).alias("digests")).alias("next"))
             .groupBy("key").agg(F.min("next").alias("next")))
    n, cut = F.char_length("text"), F.floor(F.char_length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - cut), F.substring("next.head", F.lit(1), cut))
    out = (rows.join(heads, "key")
           .select(F.when(F.col("key") != _NO_ID, F.col("key")).alias("doc_id"), n.cast("bigint").alias("n_chars"), edited.alias("edited"),
                   paragraph_digests(F.col("text")).alias("own"), F.col("next.digests").alias("next"))
           .select("*", paragraph_digests(F.col("edited")).alias("new"))
           .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), fingerprint(F.col("own")).alias("fingerprint"),
                   fingerprint(F.col("new")).alias("edited_fingerprint"), likeness(F.col("own"), F.col("new")).alias("near_edited"),
                   likeness(F.col("own"), F.col("next")).alias("near_next")))
    return out.withColumn("edited_sections", changed_sections(F.col("edited_fingerprint"), F.col("fingerprint")))
