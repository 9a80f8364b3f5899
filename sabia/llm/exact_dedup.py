"""Exact duplicates by digest, with frequent digests split off from the shuffle.

A frequent-items sketch (the Misra-Gries family) finds the digests that many
rows share. Their exact winners are worked out with map-side aggregation and
broadcast, so their copies never meet in one task. All other digests are
grouped by an ordinary shuffle, in which no group can be large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sabia.llm.common import saved

# ASCII white space: tab, line feed, vertical tab, form feed, carriage return, space.
WHITE_SPACE = "\t\n\x0b\x0c\r "


def squeezed(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for char in WHITE_SPACE:
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def exact_duplicates(docs: DataFrame, max_frequent: int = 1000, tracked: int = 100_000,
                     min_copies: int = 100) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Texts are equal when they are the same without ASCII white space. Of equal
    texts the row with the most characters stays, then the one with the
    smallest ``doc_id``. A null text counts as empty. Rows that repeat one
    ``doc_id`` with the same text share its verdict, and each counts in
    ``group_size``. Only ``doc_id`` and ``text`` are read, so other columns may
    have any name. No rows give no rows.

    ``max_frequent`` bounds the broadcast table; ``tracked`` counters bound the
    sketch, and with it the group sizes left to the shuffle (about rows /
    ``tracked``, or ``min_copies``). None of them changes the result.
    """
    rows = saved(docs.select(
        "doc_id", F.char_length(F.coalesce("text", F.lit(""))).alias("chars"),
        F.sha2(squeezed(F.col("text")).cast("binary"), 256).alias("text_sha256")))
    frequent = rows.agg(F.expr(f"approx_top_k(text_sha256, {max_frequent}, {tracked})")
                        .alias("top")) \
        .select(F.explode("top").alias("top")).where(F.col("top.count") >= min_copies) \
        .select(F.col("top.item").alias("text_sha256"))
    best = F.min(F.struct(-F.col("chars"), "doc_id"))["doc_id"]
    winners = saved(rows.join(F.broadcast(frequent), "text_sha256", "left_semi")
                    .groupBy("text_sha256")
                    .agg(best.alias("keep_id"), F.count("*").alias("group_size")))
    same = Window.partitionBy("text_sha256")
    columns = ["doc_id", "keep_id", "group_size", "text_sha256"]
    many = rows.join(F.broadcast(winners), "text_sha256").select(columns)
    few = rows.join(F.broadcast(winners), "text_sha256", "left_anti") \
        .withColumn("keep_id", F.first("doc_id").over(same.orderBy(F.desc("chars"), "doc_id"))) \
        .withColumn("group_size", F.count("*").over(same)).select(columns)
    return many.unionAll(few).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
