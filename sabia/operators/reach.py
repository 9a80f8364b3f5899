"""How posts spread and accounts change over both versions of the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sabia.operators.graph import origins


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row per post id, the one that arrived first; ``version`` decides a tie if there is one."""
    order = ["received_at", *[c for c in ("version",) if c in deliveries.columns]]
    nth = F.row_number().over(Window.partitionBy("id").orderBy(*order))
    return deliveries.withColumn("_nth", nth).where("_nth = 1").drop("_nth")


def repost_cascades(shares: DataFrame, known_ids: DataFrame) -> DataFrame:
    """How far each original post spread through reposts and quotes, also of other shares.

    ``shares`` are posts with ``id, user_id, retweeted_status_id, quoted_status_id``, one row
    each. Chains that run into a loop have no original and are left out. ``known_ids`` has the
    ids that the feeds carried.
    """
    parents = shares.withColumn("parent", F.coalesce("retweeted_status_id", "quoted_status_id")) \
        .where("parent IS NOT NULL")
    spread = origins(parents.select("id", "parent")).join(parents, "id").groupBy("root").agg(
        F.count("retweeted_status_id").alias("retweets"),
        F.count_if(F.col("retweeted_status_id").isNull()).alias("quotes"),
        F.countDistinct("user_id").alias("accounts"), F.max("steps").cast("int").alias("depth"))
    known = known_ids.select(F.col("id").alias("root")).distinct().withColumn("known", F.lit(True))
    return spread.join(known, "root", "left").select(
        F.col("root").alias("root_id"), F.coalesce("known", F.lit(False)).alias("known"),
        "retweets", "quotes", "accounts", "depth")


def language_drift(posts: DataFrame, lang: str = "pt") -> DataFrame:
    """Accounts whose profile language changes from one post to the next.

    ``posts`` has ``id, user_id, lang``, one row per post. Languages are compared exactly, and an
    unknown one is a value of its own. ``kept_posts`` pass a filter for ``lang``; the others are lost.
    """
    by_time = Window.partitionBy("user_id").orderBy("id")
    changed = (F.lag("id").over(by_time).isNotNull()
               & ~F.col("lang").eqNullSafe(F.lag("lang").over(by_time)))
    state = F.struct("lang")  # keeps an unknown language apart from no post
    return posts.where("user_id IS NOT NULL").withColumn("_changed", changed).groupBy("user_id").agg(
        F.count("*").alias("posts"), F.count_if("_changed").alias("changes"),
        F.min_by(state, "id")["lang"].alias("first_lang"), F.max_by(state, "id")["lang"].alias("last_lang"),
        F.count_if(F.col("lang") == lang).alias("kept_posts"),
        F.count_if(~F.col("lang").eqNullSafe(lang)).alias("lost_posts"),
        F.max(F.when(F.col("_changed"), F.col("id"))).alias("last_change_id")).where("changes > 0")
