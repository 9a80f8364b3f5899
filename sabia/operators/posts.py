"""Per-post reductions: de-duplication, times, hashtags and mentions.

Aggregations group on the post id or the account id. Hot accounts are
handled by Spark's map-side partial aggregation (each task pre-reduces its
rows before the shuffle), so a skewed key sends one partial row per task,
not its raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sabia.functions.dates import parse_epoch_millis, parse_feed_time
from sabia.functions.text import normalize_tag


def earliest_deliveries(statuses: DataFrame) -> DataFrame:
    """One row per post id: its earliest delivery, plus ``deliveries`` (all rows of the id).

    Rows tied on id and arrival time are identical copies, so ``min_by`` may
    pick any of them.
    """
    cols = [c for c in statuses.columns if c != "id"]
    first = F.min_by(F.struct(*cols), F.col("received_at"))
    return statuses.groupBy("id").agg(first.alias("_r"), F.count("*").alias("deliveries")) \
        .select("id", *[F.col("_r")[c].alias(c) for c in cols], "deliveries")


def status_times(statuses: DataFrame) -> DataFrame:
    """Parsed creation times and their agreement with ``timestamp_ms``."""
    created = parse_feed_time(F.col("created_at"))
    ms = parse_epoch_millis(F.col("timestamp_ms"))
    return statuses.select(
        "id", "received_at", created.alias("created_ts"),
        parse_feed_time(F.col("user.created_at")).alias("user_created_ts"),
        ms.alias("ms_ts")) \
        .withColumn("agrees", F.date_trunc("second", "created_ts") == F.date_trunc("second", "ms_ts"))


def late_arrivals(statuses: DataFrame, threshold_s: float = 3600.0) -> DataFrame:
    """Deliveries that arrived more than ``threshold_s`` seconds after creation."""
    created = parse_feed_time(F.col("created_at"))
    delay = (F.unix_micros("received_at") - F.unix_micros(created)) / F.lit(1_000_000.0)
    return statuses.select("id", F.col("user.id").alias("user_id"), created.alias("created_ts"),
                           "received_at", delay.alias("delay_s")) \
        .where(F.col("delay_s") > threshold_s)


def distinct_tags(hashtags: Column) -> Column:
    """A post's distinct normalised hashtags (empty ones dropped)."""
    tags = F.transform(hashtags, lambda h: normalize_tag(h["text"]))
    return F.array_distinct(F.filter(tags, lambda t: t.isNotNull() & (t != "")))


def post_tags(posts: DataFrame, keep: list[str]) -> DataFrame:
    """One row per hashtag element with its normalised ``tag`` (empty tags dropped)."""
    return posts.select(*keep, F.explode("entities.hashtags").alias("_h")) \
        .select(*keep, normalize_tag(F.col("_h.text")).alias("tag")) \
        .where(F.col("tag") != "")


def hashtag_trends_hourly(statuses: DataFrame) -> DataFrame:
    """Per UTC hour and normalised tag: posts carrying it and its occurrences."""
    posts = earliest_deliveries(statuses.select("id", "received_at", "created_at", "entities"))
    hourly = posts.select("id", F.date_trunc("hour", parse_feed_time(F.col("created_at")))
                          .alias("hour_start"), "entities") \
        .where(F.col("hour_start").isNotNull())
    per_post = post_tags(hourly, ["hour_start", "id"]) \
        .groupBy("hour_start", "tag", "id").agg(F.count("*").alias("_occ"))
    return per_post.groupBy("hour_start", "tag").agg(
        F.count("*").alias("posts"), F.sum("_occ").alias("occurrences"))


def language_mix_daily(statuses: DataFrame) -> DataFrame:
    day = F.to_date(parse_feed_time(F.col("created_at")))
    return statuses.select(day.alias("day"), "lang", F.col("user.lang").alias("user_lang"), "id") \
        .groupBy("day", "lang", "user_lang").agg(
            F.countDistinct("id").alias("posts"), F.count("*").alias("deliveries"))


def mention_graph_edges(statuses: DataFrame) -> DataFrame:
    """Directed mention edges between accounts, weighted by distinct posts."""
    posts = earliest_deliveries(statuses.select(
        "id", "received_at", F.col("user.id").alias("src_id"),
        F.col("entities.user_mentions").alias("mentions")))
    edges = posts.where(F.col("src_id").isNotNull()).select(
        "src_id", F.explode(F.array_distinct(F.transform("mentions", lambda m: m["id"])))
        .alias("dst_id")).where(F.col("dst_id").isNotNull())
    return edges.groupBy("src_id", "dst_id").agg(F.count("*").alias("posts"))


def followed_user_activity(statuses: DataFrame, followed: DataFrame) -> DataFrame:
    """Posts, deliveries, first/last creation and mentions of each followed account."""
    accounts = followed.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    account_keys = accounts
    authored = statuses.select(F.col("user.id").alias("user_id"), "id",
                               parse_feed_time(F.col("created_at")).alias("_ts")) \
        .join(account_keys, "user_id", "left_semi") \
        .groupBy("user_id").agg(F.countDistinct("id").alias("posts"),
                                F.count("*").alias("deliveries"),
                                F.min("_ts").alias("first_ts"), F.max("_ts").alias("last_ts"))
    mentioned = statuses.select("id", F.explode(F.transform(
        "entities.user_mentions", lambda m: m["id"])).alias("user_id")) \
        .join(account_keys, "user_id", "left_semi") \
        .groupBy("user_id").agg(F.countDistinct("id").alias("mentioned_in"))
    return accounts.join(authored, "user_id", "left").join(mentioned, "user_id", "left").select(
        "user_id", F.coalesce("posts", F.lit(0)).alias("posts"),
        F.coalesce("deliveries", F.lit(0)).alias("deliveries"), "first_ts", "last_ts",
        F.coalesce("mentioned_in", F.lit(0)).alias("mentioned_in"))


def approx_distinct_authors_hourly(statuses: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per creation hour: deliveries, and a HyperLogLog++ estimate of distinct authors."""
    hours = statuses.select(F.date_trunc("hour", parse_feed_time(F.col("created_at")))
                            .alias("hour_start"), F.col("user.id").alias("_uid")) \
        .where(F.col("hour_start").isNotNull())
    agg = hours.groupBy("hour_start").agg(F.count("*").alias("deliveries"),
                                          F.approx_count_distinct("_uid", rsd).alias("_a"))
    return agg.select("hour_start", "deliveries",
                      F.least("_a", "deliveries").cast("long").alias("authors"))


def top_hashtags(statuses: DataFrame, support: float = 0.01) -> DataFrame:
    """Normalised hashtags holding at least ``support`` of all hashtag elements.

    Counts come from a hash aggregation with map-side combining (memory is
    bounded by spilling, and each task ships one partial count per tag), so
    the reported counts are exact; the total is a scalar subquery over the
    same counts.
    """
    counts = post_tags(statuses, []).groupBy("tag").agg(F.count("*").alias("count"))
    total = counts.agg(F.sum("count")).scalar()
    return counts.where(F.col("count") >= F.lit(support) * total)
