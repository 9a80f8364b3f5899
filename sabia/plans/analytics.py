"""Batch reports over the landed posts and the collector's scored words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sabia.operators import accounts as A
from sabia.operators import posts as P
from sabia.operators import word_stats as W
from sabia.operators.filters import follow_filter as _follow
from sabia.operators.filters import track_filter as _track
from sabia.operators.filters import tweet_lang_filter as _tweet_lang
from sabia.operators.filters import user_lang_filter as _user_lang
from sabia.operators.projections import split_user
from sabia.operators.sentiment import collected_posts, sentiment_words
from sabia.plans.sentiment import (FEED_TIME_SQL, SENTIMENT_BACKFILL_SQL, fold_sql,
                                   load_stopwords, load_terms, sentiment_backfill)
from sabia.sources.tables import (read_affect_lexicon, read_followed_users,
                                  read_polarity_lexicon, read_statuses)


# Filters over the landed posts, in the split-author layout.

def track_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_user(_track(read_statuses(spark, tables_dir), load_terms(spark, tables_dir)))


def follow_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_user(_follow(read_statuses(spark, tables_dir),
                              read_followed_users(spark, tables_dir),
                              load_terms(spark, tables_dir)))


def tweet_lang_filter(spark: SparkSession, tables_dir: str,
                      langs: tuple[str, ...] = ("pt",)) -> DataFrame:
    return split_user(_tweet_lang(read_statuses(spark, tables_dir), langs))


def user_lang_filter(spark: SparkSession, tables_dir: str, lang: str = "pt") -> DataFrame:
    return split_user(_user_lang(read_statuses(spark, tables_dir), lang))


# Per-post reductions.

def dedup_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per post id: the earliest delivery, with the number of deliveries."""
    first = P.earliest_deliveries(read_statuses(spark, tables_dir))
    return split_user(first, tail=["deliveries"])


def parse_status_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.status_times(read_statuses(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.late_arrivals(read_statuses(spark, tables_dir))


def language_mix_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.language_mix_daily(read_statuses(spark, tables_dir))


def hashtag_trends_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.hashtag_trends_hourly(read_statuses(spark, tables_dir))


def mention_graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.mention_graph_edges(read_statuses(spark, tables_dir))


def mention_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.mention_components(P.mention_graph_edges(read_statuses(spark, tables_dir)))


def followed_user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.followed_user_activity(read_statuses(spark, tables_dir),
                                    read_followed_users(spark, tables_dir))


def latest_user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.latest_user_profiles(read_statuses(spark, tables_dir))


def approx_distinct_authors_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.approx_distinct_authors_hourly(read_statuses(spark, tables_dir))


def approx_top_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.top_hashtags(read_statuses(spark, tables_dir))


# Reports over the collector's scored words.

def _scored_with_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = collected_posts(read_statuses(spark, tables_dir), load_terms(spark, tables_dir))
    return sentiment_words(posts, read_polarity_lexicon(spark, tables_dir),
                           read_affect_lexicon(spark, tables_dir),
                           load_stopwords(spark, tables_dir), hits=True)


def tweet_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.tweet_sentiment(sentiment_backfill(spark, tables_dir))


def user_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.user_sentiment(sentiment_backfill(spark, tables_dir))


def geo_sentiment_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.geo_sentiment_grid(sentiment_backfill(spark, tables_dir))


def unknown_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.unknown_words(_scored_with_hits(spark, tables_dir))


def lexicon_coverage_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.lexicon_coverage_daily(_scored_with_hits(spark, tables_dir))


def top_words_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.top_words_daily(sentiment_backfill(spark, tables_dir))


def word_frequency_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.word_frequency_hourly(sentiment_backfill(spark, tables_dir))


def approx_distinct_words_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.approx_distinct_words_daily(sentiment_backfill(spark, tables_dir))


def approx_valence_quantiles_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.approx_valence_quantiles_daily(sentiment_backfill(spark, tables_dir))


def sentiment_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly sentiment trend of the collected words (by post creation hour)."""
    return W.sentiment_hourly(sentiment_backfill(spark, tables_dir))


def hashtag_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per normalised tag of collected posts (earliest delivery each): posts and word scores."""
    kept = collected_posts(read_statuses(spark, tables_dir), load_terms(spark, tables_dir))
    # Both the tag side and the word side read these posts; checkpointing them
    # (to the session's checkpoint folder) de-duplicates the deliveries once.
    posts = P.earliest_deliveries(kept.select(
        "id", "received_at", "created_at", "text", "geo", "user",
        P.distinct_tags(F.col("entities.hashtags")).alias("_tags"))).drop("deliveries") \
        .checkpoint()
    words = sentiment_words(posts, read_polarity_lexicon(spark, tables_dir),
                            read_affect_lexicon(spark, tables_dir),
                            load_stopwords(spark, tables_dir))
    tags = posts.select("id", F.explode("_tags").alias("tag"))
    return W.hashtag_sentiment(tags, words)


def lexicon_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon entries that can never match a cleaned token, or that are ambiguous."""
    return W.lexicon_key_audit(read_polarity_lexicon(spark, tables_dir), "polarity",
                               ["negativo", "positivo"]).unionByName(
        W.lexicon_key_audit(read_affect_lexicon(spark, tables_dir), "affect",
                            ["valencia_media", "alerta_media"]))


# Reference SQL (DuckDB) for the reports above; times as UTC wall-clock values.

_CREATED_SQL = FEED_TIME_SQL.format(col="created_at")

LANGUAGE_MIX_DAILY_SQL = f"""
SELECT CAST({_CREATED_SQL} AS DATE) AS day, lang, "user".lang AS user_lang,
       count(DISTINCT id) AS posts, count(*) AS deliveries
FROM statuses GROUP BY ALL"""

LATE_ARRIVALS_SQL = f"""
WITH t AS (SELECT id, "user".id AS user_id, {_CREATED_SQL} AS created_ts,
                  received_at AT TIME ZONE 'UTC' AS received_at FROM statuses)
SELECT id, user_id, created_ts, received_at,
       (epoch_us(received_at) - epoch_us(created_ts)) / 1000000.0 AS delay_s
FROM t WHERE epoch_us(received_at) - epoch_us(created_ts) > 3600000000"""

MENTION_GRAPH_EDGES_SQL = """
WITH firsts AS (
  SELECT id, arg_min(struct_pack(uid := "user".id, m := entities.user_mentions), received_at) AS r
  FROM statuses GROUP BY id),
edges AS (
  SELECT DISTINCT id, r.uid AS src_id, unnest(r.m).id AS dst_id FROM firsts WHERE r.uid IS NOT NULL)
SELECT src_id, dst_id, count(*) AS posts FROM edges WHERE dst_id IS NOT NULL GROUP BY ALL"""

FOLLOWED_USER_ACTIVITY_SQL = f"""
WITH acc AS (SELECT DISTINCT user_id FROM followed_users WHERE user_id IS NOT NULL),
authored AS (
  SELECT "user".id AS user_id, count(DISTINCT id) AS posts, count(*) AS deliveries,
         min({_CREATED_SQL}) AS first_ts, max({_CREATED_SQL}) AS last_ts
  FROM statuses GROUP BY 1),
mentions AS (
  SELECT user_id, count(DISTINCT id) AS mentioned_in
  FROM (SELECT id, unnest(entities.user_mentions).id AS user_id FROM statuses) GROUP BY 1)
SELECT acc.user_id, coalesce(a.posts, 0) AS posts, coalesce(a.deliveries, 0) AS deliveries,
       a.first_ts, a.last_ts, coalesce(m.mentioned_in, 0) AS mentioned_in
FROM acc LEFT JOIN authored a USING (user_id) LEFT JOIN mentions m USING (user_id)"""

LATEST_USER_PROFILES_SQL = """
SELECT "user".id AS user_id,
       arg_max("user".screen_name, id) AS screen_name, arg_max("user".name, id) AS name,
       arg_max("user".location, id) AS location, arg_max("user".description, id) AS description,
       arg_max("user".lang, id) AS lang, arg_max("user".followers_count, id) AS followers_count,
       arg_max("user".statuses_count, id) AS statuses_count,
       max(id) AS last_post_id, min(id) AS first_post_id, count(DISTINCT id) AS posts
FROM statuses WHERE "user".id IS NOT NULL GROUP BY 1"""

_WORDS_SQL = f"WITH w AS ({SENTIMENT_BACKFILL_SQL})"

TWEET_SENTIMENT_SQL = f"""{_WORDS_SQL}
SELECT id, count(*) AS words, coalesce(sum(negativo), 0) AS negative,
       coalesce(sum(positivo), 0) AS positive,
       coalesce(sum(positivo), 0) - coalesce(sum(negativo), 0) AS polarity,
       avg(valencia_media) AS valence, avg(alerta_media) AS arousal,
       count(valencia_media) AS scored_words
FROM w GROUP BY id"""

USER_SENTIMENT_SQL = f"""{_WORDS_SQL}
SELECT nome, count(DISTINCT id) AS posts, count(*) AS words,
       coalesce(sum(negativo), 0) AS negative, coalesce(sum(positivo), 0) AS positive,
       avg(valencia_media) AS valence
FROM w GROUP BY nome"""

GEO_SENTIMENT_GRID_SQL = f"""{_WORDS_SQL}
SELECT CAST(floor(latitude) AS INTEGER) AS cell_lat, CAST(floor(longitude) AS INTEGER) AS cell_lon,
       count(DISTINCT id) AS posts, count(*) AS words, coalesce(sum(negativo), 0) AS negative,
       coalesce(sum(positivo), 0) AS positive, avg(valencia_media) AS valence
FROM w WHERE NOT (latitude = 0.0 AND longitude = 0.0) GROUP BY ALL"""

UNKNOWN_WORDS_SQL = f"""{_WORDS_SQL}
SELECT palavra, count(*) AS occurrences, count(DISTINCT id) AS posts FROM w
WHERE palavra NOT IN (SELECT palavra FROM polarity_lexicon WHERE palavra IS NOT NULL)
  AND palavra NOT IN (SELECT palavra FROM affect_lexicon WHERE palavra IS NOT NULL)
GROUP BY palavra"""

LEXICON_COVERAGE_DAILY_SQL = f"""{_WORDS_SQL},
f AS (SELECT dt,
        palavra IN (SELECT palavra FROM polarity_lexicon WHERE palavra IS NOT NULL) AS pol,
        palavra IN (SELECT palavra FROM affect_lexicon WHERE palavra IS NOT NULL) AS aff
      FROM w)
SELECT dt, count(*) AS words, count(*) FILTER (pol) AS polarity_hits,
       count(*) FILTER (aff) AS affect_hits, count(*) FILTER (pol AND aff) AS both_hits,
       count(*) FILTER (pol) / count(*) AS polarity_share,
       count(*) FILTER (aff) / count(*) AS affect_share
FROM f GROUP BY dt"""

TOP_WORDS_DAILY_SQL = f"""{_WORDS_SQL},
c AS (SELECT dt, palavra, count(*) AS occurrences FROM w WHERE dt IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY dt ORDER BY occurrences DESC, palavra) AS rank
      FROM c)
SELECT dt, CAST(rank AS INTEGER) AS rank, palavra, occurrences FROM r WHERE rank <= 20"""

WORD_FREQUENCY_HOURLY_SQL = f"""{_WORDS_SQL}
SELECT dt, hour, palavra, count(*) AS occurrences, count(DISTINCT id) AS posts,
       avg(valencia_media) AS valence
FROM w WHERE dt IS NOT NULL GROUP BY ALL"""

SENTIMENT_HOURLY_SQL = f"""{_WORDS_SQL}
SELECT dt, hour, count(DISTINCT id) AS posts, count(*) AS words,
       coalesce(sum(negativo), 0) AS negative, coalesce(sum(positivo), 0) AS positive,
       avg(valencia_media) AS valence, avg(alerta_media) AS arousal
FROM w WHERE dt IS NOT NULL GROUP BY ALL"""

PARSE_STATUS_TIMES_SQL = f"""
WITH t AS (
  SELECT id, received_at AT TIME ZONE 'UTC' AS received_at, {_CREATED_SQL} AS created_ts,
         {FEED_TIME_SQL.format(col='"user".created_at')} AS user_created_ts,
         CASE WHEN regexp_full_match(timestamp_ms, '-?[0-9]{{1,18}}')
              THEN epoch_ms(CAST(timestamp_ms AS BIGINT)) END AS ms_ts
  FROM statuses)
SELECT id, received_at, created_ts, user_created_ts, ms_ts,
       date_trunc('second', created_ts) = date_trunc('second', ms_ts) AS agrees
FROM t"""

HASHTAG_TRENDS_HOURLY_SQL = f"""
WITH firsts AS (
  SELECT id, arg_min(struct_pack(c := created_at, h := entities.hashtags), received_at) AS r
  FROM statuses GROUP BY id),
hours AS (
  SELECT id, date_trunc('hour', {FEED_TIME_SQL.format(col='r.c')}) AS hour_start, r.h AS h
  FROM firsts),
tags AS (
  SELECT hour_start, id, lower({fold_sql('t.text')}) AS tag
  FROM hours, unnest(h) AS u(t) WHERE hour_start IS NOT NULL)
SELECT hour_start, tag, count(DISTINCT id) AS posts, count(*) AS occurrences
FROM tags WHERE tag <> '' GROUP BY hour_start, tag"""


def _lexicon_audit_sql(table: str, name: str, scores: str) -> str:
    return f"""
SELECT '{name}' AS lexicon, palavra,
  CASE WHEN palavra IS NULL THEN 'null'
       WHEN trim(palavra, ' ') = '' THEN 'blank'
       WHEN palavra LIKE ' %' OR palavra LIKE '% ' THEN 'padded'
       WHEN palavra <> lower(palavra) THEN 'upper'
       WHEN regexp_matches(palavra, '[^\\x00-\\x7F]') THEN 'non_ascii'
       WHEN NOT regexp_full_match(palavra, '[a-z'']{{3,}}') THEN 'not_token'
       WHEN count(*) > 1 THEN 'repeated' END AS issue,
  count(*) AS rows, count(DISTINCT struct_pack({scores})) > 1 AS conflicting
FROM {table} GROUP BY palavra"""


LEXICON_KEY_AUDIT_SQL = (
    "SELECT * FROM (" + _lexicon_audit_sql("polarity_lexicon", "polarity",
                                           "n := negativo, p := positivo")
    + " UNION ALL " + _lexicon_audit_sql("affect_lexicon", "affect",
                                         "v := valencia_media, a := alerta_media")
    + ") WHERE issue IS NOT NULL")

APPROX_TOP_HASHTAGS_SQL = f"""
WITH tags AS (
  SELECT lower({fold_sql('h.text')}) AS tag FROM statuses, unnest(entities.hashtags) AS u(h)),
c AS (SELECT tag, count(*) AS count FROM tags WHERE tag <> '' GROUP BY tag)
SELECT tag, count FROM c WHERE CAST(count AS DOUBLE) >= 0.01 * (SELECT sum(count) FROM c)"""
