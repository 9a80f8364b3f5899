"""The publishers as batch jobs: Avro firehose, hashtag messages, record encodings.

Each returns the message table (``topic``, ``key``/``value``) that the
Kafka sink takes; ``sabia.sinks.messages.publish`` writes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sabia.functions.avro import flat_record_avro, summary_record_avro, summary_record_complete
from sabia.operators import publish as P
from sabia.operators.messages import parse_posts
from sabia.operators.projections import flat_columns, hashtag_fanout as _fanout
from sabia.operators.projections import summary_columns
from sabia.plans.sentiment import FEED_TIME_SQL, READ_WATCHLIST_SQL, fold_sql, load_terms
from sabia.sinks.messages import publish
from sabia.sources.tables import read_followed_users, read_raw_messages, read_statuses

FIREHOSE_TOPIC = "firehose"


def _flat_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = parse_posts(read_raw_messages(spark, tables_dir), keep_value=True)
    return P.flat_posts(posts, read_followed_users(spark, tables_dir),
                        load_terms(spark, tables_dir))


def avro_publisher(spark: SparkSession, tables_dir: str, topic: str = FIREHOSE_TOPIC
                   ) -> DataFrame:
    """Keyless Avro messages of the posts by followed accounts or with tracked terms."""
    return P.avro_messages(_flat_posts(spark, tables_dir), topic)


def flat_tweet_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept posts the Avro publisher cannot encode, with the first missing field."""
    return P.flat_rejects(_flat_posts(spark, tables_dir))


def echo_published_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Avro publisher's records as JSON lines, for a console monitor."""
    return P.flat_json(_flat_posts(spark, tables_dir))


def hashtag_publisher(spark: SparkSession, tables_dir: str, topic: str = "hashtags",
                      lang: str = "pt") -> DataFrame:
    """One message per hashtag of each tracked post in ``lang``, keyed '0'..'n-1'."""
    messages = P.hashtag_messages(read_statuses(spark, tables_dir),
                                  load_terms(spark, tables_dir), [lang])
    return P.keyed_hashtag_messages(messages, topic)


def flatten_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_statuses(spark, tables_dir).select(*flat_columns())


def summarize_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_statuses(spark, tables_dir).select(*summary_columns())


def hashtag_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fanout(read_statuses(spark, tables_dir))


def encode_flat_avro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Avro bytes of each complete flat record of the statuses table."""
    flat = P.with_missing_field(read_statuses(spark, tables_dir).select(
        F.col("received_at").alias("_received"), *flat_columns()))
    return flat.where(F.col("_missing").isNull()).select(
        "id", F.col("_received").alias("received_at"), flat_record_avro().alias("value"))


def encode_summary_avro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Avro bytes of each complete summary record of the statuses table."""
    summary = read_statuses(spark, tables_dir).select(
        F.col("received_at").alias("_received"), *summary_columns())
    return summary.where(summary_record_complete()).select(
        "id", F.col("_received").alias("received_at"), summary_record_avro().alias("value"))


def run_hashtag_publisher(spark: SparkSession, tables_dir: str, servers: str,
                          topic: str = "hashtags", lang: str = "pt") -> None:
    """Publish the hashtag messages to Kafka, waiting for every in-sync replica."""
    publish(hashtag_publisher(spark, tables_dir, topic, lang), "kafka",
            options={"kafka.bootstrap.servers": servers, "kafka.acks": "all"})


# Reference SQL (DuckDB): one row per hashtag element, times as UTC wall-clock values.
HASHTAG_FANOUT_SQL = """
SELECT id, received_at AT TIME ZONE 'UTC' AS received_at, CAST(i - 1 AS INTEGER) AS pos,
       entities.hashtags[i].text AS hashtag, text
FROM statuses, range(1, coalesce(len(entities.hashtags), 0) + 1) AS t(i)"""

HASHTAG_PUBLISHER_SQL = f"""
WITH terms AS ({READ_WATCHLIST_SQL}),
term_words AS (
  SELECT DISTINCT pos AS tid, w AS word
  FROM terms, unnest(string_split(lower({fold_sql('term')}), ' ')) AS u(w) WHERE w <> ''),
term_sizes AS (SELECT tid, count(*) AS n FROM term_words GROUP BY tid),
accepted AS (
  SELECT tid, word, word AS tok FROM term_words
  UNION ALL SELECT tid, word, '#' || word FROM term_words WHERE left(word, 1) NOT IN ('#', '@')
  UNION ALL SELECT tid, word, '@' || word FROM term_words WHERE left(word, 1) NOT IN ('#', '@')),
posts AS (SELECT row_number() OVER () AS rid, * FROM statuses WHERE lang = 'pt'),
tokens AS (
  SELECT DISTINCT rid, unnest(regexp_extract_all(lower({fold_sql('text')}), '[#@]?\\w+')) AS tok
  FROM posts),
tracked AS (
  SELECT DISTINCT t.rid FROM tokens t JOIN accepted a ON t.tok = a.tok
  JOIN term_sizes s ON s.tid = a.tid
  GROUP BY t.rid, a.tid, s.n HAVING count(DISTINCT a.word) = s.n),
messages AS (
  SELECT {FEED_TIME_SQL.format(col='created_at')} AS created, id, received_at, i - 1 AS pos, text
  FROM posts, range(1, coalesce(len(entities.hashtags), 0) + 1) AS r(i)
  WHERE rid IN (SELECT rid FROM tracked))
SELECT 'hashtags' AS topic,
       CAST(row_number() OVER (ORDER BY created NULLS LAST, id, received_at, pos) - 1 AS VARCHAR)
         AS key,
       text AS value
FROM messages"""
