"""Find benchmark items inside documents, however long the documents are.

An item's signature is its smallest shingle hashes (a bottom-k MinHash). How
many it needs depends on the item's size: an item of n shingles of which a
share t is contained misses at most (1 - t) n of them, so of one more than
that at least one is there. Items are therefore partitioned by size, each size
with a signature just long enough, and the search misses nothing. Documents
that hold part of a signature are then checked against the items' full shingle
sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sabia.llm.common import saved, small_side

# ASCII characters that are neither letters nor digits.
_BETWEEN_WORDS = r"[\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+"


def plain_words(text: Column) -> Column:
    """Lower-case words between white space and ASCII punctuation."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _BETWEEN_WORDS), "")


def shingles_of(text: Column, width: int, shingle) -> Column:
    """``shingle(words)`` for every run of ``width`` words, in order, with repeats.

    A text with fewer words gives one shingle of all of them; none gives an
    empty array.
    """
    def runs(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0)))
        return F.when(F.size(words) > 0, F.transform(
            starts, lambda i: shingle([F.get(words, i + k) for k in range(width)])))

    # The words are bound to a lambda variable, so they are split once a text.
    return F.transform(F.array(plain_words(text)), runs)[0]


def contained_items(docs: DataFrame, items: DataFrame, threshold: float = 0.8,
                    width: int = 5) -> DataFrame:
    """``doc_id, item_id, shared, item_shingles, containment`` for each item a document holds.

    A document holds an item if at least ``threshold`` of the item's distinct
    shingles of ``width`` words occur in it. ``docs`` needs ``doc_id, text``;
    ``items`` needs ``item_id, text``; other columns aren't read. Null and
    empty texts hold nothing and are held by nothing. An item of fewer than
    ``width`` words is one shingle, found wherever these words stand in a row. Rows that repeat a ``doc_id`` or an ``item_id`` count as one
    document or item with the shingles of all.
    """
    hashed = lambda words: F.xxhash64(*words)
    n_words = F.size(plain_words(F.col("text"))).alias("n")
    short = [r["n"] for r in items.select(n_words).where(F.col("n").between(1, width - 1))
             .distinct().collect()]
    # Short items are looked for as runs of their own length.
    in_docs = F.concat(*[shingles_of(F.col("text"), n, hashed) for n in (width, *sorted(short))])
    by_item = Window.partitionBy("item_id")
    shingles = saved(
        items.select("item_id", F.explode(shingles_of(F.col("text"), width, hashed))
                     .alias("shingle")).distinct()
        .withColumn("item_shingles", F.count("*").over(by_item))
        .withColumn("place", F.row_number().over(by_item.orderBy("shingle"))))
    # The share that may be missing, in whole shingles, and one more.
    needed = F.floor(F.col("item_shingles") * F.lit(1 - threshold) + F.lit(1e-9)) + 1
    signatures = small_side(shingles.where(F.col("place") <= needed).select("shingle").distinct())
    read = docs.select("doc_id", "text")
    # explode_outer: for explode, Spark adds a filter that cuts every text a second time.
    suspects = small_side(saved(
        read.select("doc_id", F.explode_outer(in_docs).alias("shingle"))
        .join(signatures, "shingle", "left_semi").select("doc_id").distinct()))
    held = read.join(suspects, "doc_id", "left_semi") \
        .select("doc_id", F.explode_outer(in_docs).alias("shingle")) \
        .join(small_side(shingles.select("item_id", "item_shingles", "shingle")), "shingle") \
        .groupBy("doc_id", "item_id", "item_shingles") \
        .agg(F.countDistinct("shingle").alias("shared"))
    return held.withColumn("containment", F.col("shared") / F.col("item_shingles")) \
        .where(F.col("containment") >= threshold) \
        .select("doc_id", "item_id", "shared", "item_shingles", "containment")
