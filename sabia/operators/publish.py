"""Message building for the publishers: gapless keys, hashtag and Avro messages.

A message table has the shape of Spark's Kafka sink input: ``topic``, an
optional ``key`` and ``value``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sabia.functions.avro import first_missing_flat_field, flat_record_avro
from sabia.operators.filters import follow_filter, track_filter, tweet_lang_filter
from sabia.operators.projections import created_ts, flat_columns, hashtag_fanout
from sabia.schemas import FLAT_FIELDS
from sabia.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def gapless_index(df: DataFrame, order: list[Column], start: int | Column = 0,
                  num_partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in the given order, with no gaps.

    A global ``row_number`` would sort everything in one task. Instead the
    rows are range-partitioned on the ordering (sampled bounds, so a hot
    key cannot make one partition hold everything), sorted within each
    partition and tagged with ``monotonically_increasing_id`` (partition
    index in the high bits, position in the low bits). That result is
    checkpointed to the session's checkpoint folder, so the per-partition
    counts and the numbered rows come from the same materialised data even
    if executors are lost. The counts (one row per partition) give each
    partition its offset through a broadcast join.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = df.repartitionByRange(n, *order).sortWithinPartitions(*order) \
        .withColumn("_mid", F.monotonically_increasing_id()) \
        .withColumn("_part", F.shiftright("_mid", _LOCAL_BITS).cast("int")) \
        .checkpoint()
    counts = numbered.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (numbered
            .join(F.broadcast(offsets), "_part")
            .withColumn("_index", start_col.cast("long") + F.col("_offset")
                        + F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1))
            .drop("_part", "_offset", "_mid"))


def hashtag_messages(statuses: DataFrame, terms: DataFrame, langs: list[str] | None = None
                     ) -> DataFrame:
    """One unkeyed message per hashtag of each tracked post in the given languages.

    Carries the ordering columns (creation time, id, arrival, position) for
    numbering, and ``value`` = the whole post text.
    """
    kept = tweet_lang_filter(track_filter(statuses, terms), langs or ["pt"])
    fanned = hashtag_fanout(kept.withColumn("_created", created_ts()),
                            keep=["_created", "id", "received_at"])
    return fanned.select("_created", "id", "received_at", "pos", F.col("text").alias("value"))


def hashtag_order() -> list[Column]:
    """Creation time (unknown last), then id, arrival time and hashtag position."""
    return [F.col("_created").asc_nulls_last(), F.col("id").asc(),
            F.col("received_at").asc(), F.col("pos").asc()]


def keyed_hashtag_messages(messages: DataFrame, topic: str, start: int | Column = 0) -> DataFrame:
    """Key each message by its position in creation order, as decimal text."""
    numbered = gapless_index(messages, hashtag_order(), start)
    return numbered.select(F.lit(topic).alias("topic"),
                           F.col("_index").cast("string").alias("key"), "value")


def with_missing_field(flat: DataFrame) -> DataFrame:
    """Add ``_missing``: the first required flat field that is null, or null when complete.

    Computed once per record and read by both the publishing and the rejects
    side, so the check is not rewritten into one large filter per side.
    """
    from sabia.operators.messages import evaluate_once

    return evaluate_once(flat, flat.columns, _missing=first_missing_flat_field())


def flat_posts(posts: DataFrame, followed: DataFrame, terms: DataFrame) -> DataFrame:
    """Kept posts (followed author or tracked text) as flat records with their line."""
    kept = follow_filter(posts, followed, terms)
    return with_missing_field(kept.select("seq", F.col("value").alias("_line"), *flat_columns()))


def avro_messages(flat: DataFrame, topic: str) -> DataFrame:
    """Complete flat records as keyless binary Avro messages."""
    return flat.where(F.col("_missing").isNull()).select(
        "seq", F.lit(topic).alias("topic"), flat_record_avro().alias("value"))


def flat_rejects(flat: DataFrame) -> DataFrame:
    """Kept posts missing a required flat field: the first such field and the raw line."""
    return flat.where(F.col("_missing").isNotNull()).select(
        "seq", F.col("_missing").alias("reason"), F.col("_line").alias("value"))


def flat_json(flat: DataFrame) -> DataFrame:
    """Each complete flat record as one JSON line (null union fields written as null)."""
    record = F.struct(*[F.col(name) for name, _, _ in FLAT_FIELDS])
    return flat.where(F.col("_missing").isNull()).select(
        "seq", F.to_json(record, {"ignoreNullFields": "false"}).alias("json"))
