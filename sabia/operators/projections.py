"""Projections of posts: the split-author row, compact, flat and summary records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sabia.functions.dates import format_java_date, format_local_time, parse_feed_time
from sabia.functions.text import clean_text
from sabia.schemas import ENTITIES, USER_KEPT, USER_SPLIT

_POST_SCALARS = ["id", "id_str", "created_at", "timestamp_ms", "lang", "text", "source"]


def user_head(user: Column | None = None) -> Column:
    """The author cut to its first nine fields; null when the author is null."""
    user = F.col("user") if user is None else user
    return F.when(user.isNull(), F.lit(None)).otherwise(
        F.struct(*[user[name].alias(name) for name in USER_KEPT]))


def split_user(df: DataFrame, lead: list[str] | None = None,
               tail: list[str] | None = None) -> DataFrame:
    """Post rows with the author's first nine fields nested and the rest as ``user_*``.

    ``lead`` columns (e.g. ``seq``) come first; ``received_at`` (when present
    and not leading) and then ``tail`` columns come last.
    """
    lead = lead or []
    extra = [c for c in ("received_at",) if c in df.columns and c not in lead] + (tail or [])
    return df.select(
        *lead, *_POST_SCALARS, "geo", user_head().alias("user"),
        *[F.col("user")[name].alias(f"user_{name}") for name in USER_SPLIT],
        "entities", *extra)


def default_geo(coordinates: Column | None = None) -> tuple[Column, Column]:
    """(latitude, longitude), each 0.0 when the location or that element is missing."""
    coords = F.col("geo.coordinates") if coordinates is None else coordinates
    return (F.coalesce(F.get(coords, 0), F.lit(0.0)).cast("double"),
            F.coalesce(F.get(coords, 1), F.lit(0.0)).cast("double"))


def created_ts() -> Column:
    return parse_feed_time(F.col("created_at"))


def compact_columns(mode: str = "repaired") -> list[Column]:
    lat, lon = default_geo()
    return [
        F.col("id"),
        format_local_time(created_ts()).alias("createAt"),
        F.col("user.screen_name").alias("nome"),
        lat.alias("latitude"),
        lon.alias("longitude"),
        clean_text(F.col("text"), mode).alias("descricao"),
    ]


COMPACT_NAMES = ["id", "createAt", "nome", "latitude", "longitude", "descricao"]


def compact_tweets(df: DataFrame, mode: str = "repaired") -> DataFrame:
    """Six columns: id, day-first creation time, handle, coordinates, cleaned text."""
    return df.select(*compact_columns(mode))


def flat_columns() -> list[Column]:
    """The publisher's 22 flat fields in wire order.

    Author counts become ints; a count outside the int range is null rather
    than failing the job (the record is then rejected as incomplete).
    """
    lat, lon = default_geo()
    u = F.col("user")
    return [
        F.col("id"),
        format_java_date(created_ts()).alias("created_at"),
        F.col("source"),
        lat.alias("coordenada_latitude"),
        lon.alias("coordenada_longitude"),
        F.col("text"),
        u["id"].alias("user_id"),
        u["name"].alias("user_name"),
        u["location"].alias("user_location"),
        u["url"].alias("user_url"),
        u["description"].alias("user_description"),
        u["followers_count"].try_cast("int").alias("user_followers_count"),
        u["friends_count"].try_cast("int").alias("user_friends_count"),
        u["listed_count"].try_cast("int").alias("user_listed_count"),
        u["favourites_count"].try_cast("int").alias("user_favourites_count"),
        u["statuses_count"].try_cast("int").alias("user_statuses_count"),
        format_java_date(parse_feed_time(u["created_at"])).alias("user_created_at"),
        F.coalesce(u["utc_offset"], F.lit(-1)).cast("int").alias("user_utc_offset"),
        u["time_zone"].alias("user_time_zone"),
        u["lang"].alias("user_lang"),
        u["profile_image_url"].alias("user_profile_image_url_https"),
        u["screen_name"].alias("user_screen_name"),
    ]


def flatten_tweets(df: DataFrame) -> DataFrame:
    """Post and author flattened to the publisher's 22-field record."""
    return df.select(*flat_columns())


def summary_columns() -> list[Column]:
    e = F.col("entities")
    empty_tags = F.array().cast(ENTITIES["hashtags"].dataType)
    empty_mentions = F.array().cast(ENTITIES["user_mentions"].dataType)
    return [
        *[F.col(c) for c in ("id", "id_str", "created_at", "timestamp_ms", "lang", "text")],
        user_head().alias("user"),
        F.struct(F.coalesce(e["hashtags"], empty_tags).alias("hashtags"),
                 F.coalesce(e["user_mentions"], empty_mentions).alias("user_mentions"))
        .alias("entities"),
    ]


def summarize_tweets(df: DataFrame) -> DataFrame:
    """Nested summary record: six scalars, the author cut to nine fields, tags and mentions."""
    return df.select(*summary_columns())


def hashtag_fanout(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per hashtag element of each post, carrying the whole text.

    ``posexplode`` (not the outer form): posts without hashtags give no rows.
    """
    keep = ["id", "received_at"] if keep is None else keep
    return df.select(*keep, F.posexplode("entities.hashtags").alias("pos", "_h"), "text") \
        .select(*keep, F.col("pos").cast("int"), F.col("_h.text").alias("hashtag"), "text")
