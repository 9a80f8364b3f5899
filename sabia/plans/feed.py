"""Queries over raw feed lines: parsing, kinds, notices, compliance and relay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sabia.functions.dates import parse_feed_time
from sabia.operators import messages as M
from sabia.operators.filters import with_track_flag
from sabia.operators.sentiment import collected_posts, sentiment_words
from sabia.plans.sentiment import READ_WATCHLIST_SQL, fold_sql, load_stopwords, load_terms
from sabia.sinks.files import write_table, write_time_partitioned
from sabia.sinks.messages import publish
from sabia.sources.tables import (landed_json, read_affect_lexicon, read_polarity_lexicon,
                                  read_raw_messages, read_table)


def classify_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.classify_messages(read_raw_messages(spark, tables_dir))


def parse_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.parse_statuses(read_raw_messages(spark, tables_dir))


def json_posts(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed posts streamed from text files of JSON messages, as a source for the streaming jobs."""
    lines = landed_json(spark, path, max_files_per_trigger)
    return M.parse_posts(lines.withColumn("seq", F.lit(None).cast("long"))).drop("seq")


def control_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.control_notices(read_raw_messages(spark, tables_dir))


def quarantine_unparsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.quarantine_unparsed(read_raw_messages(spark, tables_dir))


def notice_volume_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.notice_volume_hourly(read_raw_messages(spark, tables_dir))


def apply_delete_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts minus those named by any delete notice, with scrubbed coordinates removed.

    Deleted ids are joined as an anti-join; geo scrubs are reduced to the
    highest ``up_to_status_id`` per account before a left join, so the
    hot account's posts meet a single scrub row each.
    """
    posts = M.parse_posts(read_raw_messages(spark, tables_dir))
    # Copies of a notice line change neither the set of deleted ids nor the
    # highest scrub bound, so notices are read without collapsing copies.
    notices = M.control_notices(read_table(spark, tables_dir, "raw_messages"))
    scrubs = M.scrub_bounds(notices).toDF("_su", "_upto")
    kept = posts.join(M.deleted_ids(notices), "id", "left_anti")
    joined = kept.join(scrubs, F.col("user.id") == F.col("_su"), "left")
    scrubbed = F.coalesce(F.col("_upto") >= F.col("id"), F.lit(False))
    return joined.select(
        "seq", "id", F.col("user.id").alias("user_id"), "created_at", "text",
        F.when(scrubbed, F.lit(None)).otherwise(F.col("geo")).alias("geo"))


def deleted_post_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every post id named by a delete notice: how often, and whether the feed carried it.

    One row per deleted id: ``notices`` (delete lines naming it), the first
    notice's arrival, ``posts_seen`` (post lines with that id) and the
    earliest creation time among them, null when the post never came through.
    Both sides are reduced per id before the join, so a post delivered many
    times meets its notices once.
    """
    raw = read_raw_messages(spark, tables_dir)
    notices = M.control_notices(raw).where((F.col("kind") == "delete")
                                           & F.col("status_id").isNotNull()) \
        .groupBy(F.col("status_id")).agg(F.count("*").alias("notices"),
                                         F.min("received_at").alias("first_notice_at"))
    seen = M.parse_posts(raw).where(F.col("id").isNotNull()) \
        .join(notices.select(F.col("status_id").alias("id")), "id", "left_semi") \
        .groupBy(F.col("id").alias("status_id")).agg(
            F.count("*").alias("posts_seen"),
            F.min(parse_feed_time(F.col("created_at"))).alias("first_created_ts"))
    return notices.join(seen, "status_id", "left").select(
        "status_id", "notices", "first_notice_at",
        F.coalesce("posts_seen", F.lit(0)).alias("posts_seen"), "first_created_ts")


def tracked_lines(raw: DataFrame, terms: DataFrame) -> DataFrame:
    """Lines the tracked feed would deliver: tracked posts and every non-post line."""
    kinds = raw.select("seq", "value", M.message_kind(F.col("value")).alias("_kind"))
    lines = M.with_parsed_status(kinds, ["seq", "value", "_kind"]) \
        .select("seq", "value", "_kind", F.col("_p.text").alias("_text"))
    flagged = with_track_flag(lines, terms, "_text")
    return flagged.where((F.col("_kind") != "status") | F.col("_tracked")).select("seq", "value")


def raw_relay(spark: SparkSession, tables_dir: str, n: int = 1000,
              topic: str = "hadoop") -> DataFrame:
    """The first ``n`` passing lines in arrival order, unchanged and keyless.

    ``orderBy(...).limit(n)`` plans as a top-n: each partition keeps only its
    own first ``n`` before the merge.
    """
    first = tracked_lines(read_raw_messages(spark, tables_dir), load_terms(spark, tables_dir)) \
        .orderBy("seq").limit(n)
    return first.select("seq", F.lit(topic).alias("topic"), "value")


def raw_sentiment_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collector's filtering and word scoring on posts parsed from raw lines."""
    posts = M.parse_posts(read_raw_messages(spark, tables_dir))
    kept = collected_posts(posts, load_terms(spark, tables_dir))
    return sentiment_words(kept, read_polarity_lexicon(spark, tables_dir),
                           read_affect_lexicon(spark, tables_dir),
                           load_stopwords(spark, tables_dir), extra=["seq"])


def run_quarantine(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Write the lines that are not JSON to their own table."""
    write_table(M.quarantine_unparsed(read_raw_messages(spark, tables_dir)), out_path)


def run_raw_relay(spark: SparkSession, tables_dir: str, n: int = 1000, topic: str = "hadoop",
                  sink_format: str = "kafka", path: str | None = None,
                  options: dict[str, str] | None = None) -> None:
    """Publish the first ``n`` passing lines, keyless, and stop."""
    publish(raw_relay(spark, tables_dir, n, topic), sink_format, path, options)


def run_raw_sentiment_backfill(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Write the raw-line backfill as Parquet partitioned by dt, hour and batch_ms."""
    write_time_partitioned(raw_sentiment_backfill(spark, tables_dir), out_path)


# Reference SQL (DuckDB) for the line-level queries; times as UTC wall-clock values.

MESSAGE_KIND_SQL = """CASE
  WHEN value IS NULL OR NOT coalesce(json_valid(value), false) THEN 'corrupt'
  WHEN json_type(value) <> 'OBJECT' THEN 'unknown'
  WHEN list_contains(json_keys(value), 'created_at') THEN 'status'
  WHEN list_contains(json_keys(value), 'delete') THEN 'delete'
  WHEN list_contains(json_keys(value), 'limit') THEN 'limit'
  WHEN list_contains(json_keys(value), 'scrub_geo') THEN 'scrub_geo'
  WHEN list_contains(json_keys(value), 'warning') THEN 'warning'
  WHEN list_contains(json_keys(value), 'disconnect') THEN 'disconnect'
  ELSE 'unknown' END"""

CLASSIFY_MESSAGES_SQL = f"""
SELECT DISTINCT seq, received_at AT TIME ZONE 'UTC' AS received_at, {MESSAGE_KIND_SQL} AS kind
FROM raw_messages"""

QUARANTINE_UNPARSED_SQL = f"""
SELECT DISTINCT seq, received_at AT TIME ZONE 'UTC' AS received_at, value,
       CAST(length(value) AS INTEGER) AS chars
FROM raw_messages WHERE ({MESSAGE_KIND_SQL}) = 'corrupt'"""

NOTICE_VOLUME_HOURLY_SQL = f"""
WITH lines AS (SELECT DISTINCT seq, received_at, value FROM raw_messages),
k AS (SELECT date_trunc('hour', received_at AT TIME ZONE 'UTC') AS hour_start,
             {MESSAGE_KIND_SQL} AS kind, value FROM lines)
SELECT hour_start, kind, count(*) AS messages,
       max(CASE WHEN kind = 'limit'
                THEN try_cast(json_extract(value, '$.limit.track') AS BIGINT) END) AS max_track
FROM k GROUP BY hour_start, kind"""

DELETED_POST_AUDIT_SQL = f"""
WITH lines AS (SELECT DISTINCT seq, received_at, value FROM raw_messages),
k AS (SELECT seq, received_at, value, {MESSAGE_KIND_SQL} AS kind FROM lines),
notices AS (
  SELECT try_cast(json_extract(value, '$.delete.status.id') AS BIGINT) AS status_id,
         received_at AT TIME ZONE 'UTC' AS received_at
  FROM k WHERE kind = 'delete'),
n AS (SELECT status_id, count(*) AS notices, min(received_at) AS first_notice_at
      FROM notices WHERE status_id IS NOT NULL GROUP BY status_id),
posts AS (
  SELECT try_cast(json_extract(value, '$.id') AS BIGINT) AS id,
         try_strptime(json_extract_string(value, '$.created_at'), '%a %b %d %H:%M:%S %z %Y')
           AT TIME ZONE 'UTC' AS created_ts
  FROM k WHERE kind = 'status')
SELECT n.status_id, n.notices, n.first_notice_at, count(p.id) AS posts_seen,
       min(p.created_ts) AS first_created_ts
FROM n LEFT JOIN posts p ON p.id = n.status_id
GROUP BY n.status_id, n.notices, n.first_notice_at"""

CONTROL_NOTICES_SQL = f"""
WITH lines AS (SELECT DISTINCT seq, received_at, value FROM raw_messages),
k AS (SELECT seq, received_at, value, {MESSAGE_KIND_SQL} AS kind FROM lines)
SELECT seq, received_at AT TIME ZONE 'UTC' AS received_at, kind,
  CASE WHEN kind = 'delete' AND json_type(value, '$.delete.status.id') IN ('BIGINT', 'UBIGINT')
       THEN CAST(json_extract(value, '$.delete.status.id') AS BIGINT) END AS status_id,
  CASE WHEN kind = 'delete' AND json_type(value, '$.delete.status.user_id') IN ('BIGINT', 'UBIGINT')
       THEN CAST(json_extract(value, '$.delete.status.user_id') AS BIGINT)
       WHEN kind = 'scrub_geo' AND json_type(value, '$.scrub_geo.user_id') IN ('BIGINT', 'UBIGINT')
       THEN CAST(json_extract(value, '$.scrub_geo.user_id') AS BIGINT) END AS user_id,
  CASE WHEN kind = 'scrub_geo'
        AND json_type(value, '$.scrub_geo.up_to_status_id') IN ('BIGINT', 'UBIGINT')
       THEN CAST(json_extract(value, '$.scrub_geo.up_to_status_id') AS BIGINT) END
    AS up_to_status_id,
  CASE WHEN kind = 'limit' AND json_type(value, '$.limit.track') IN ('BIGINT', 'UBIGINT')
       THEN CAST(json_extract(value, '$.limit.track') AS BIGINT) END AS track,
  CASE WHEN kind = 'delete'
       THEN try_cast(json_extract_string(value, '$.delete.timestamp_ms') AS BIGINT)
       WHEN kind = 'limit'
       THEN try_cast(json_extract_string(value, '$.limit.timestamp_ms') AS BIGINT) END
    AS timestamp_ms,
  CASE WHEN kind = 'warning' AND json_type(value, '$.warning.code') = 'VARCHAR'
       THEN json_extract_string(value, '$.warning.code')
       WHEN kind = 'disconnect' AND json_type(value, '$.disconnect.code') IN ('BIGINT', 'UBIGINT')
       THEN json_extract_string(value, '$.disconnect.code') END AS code,
  CASE WHEN kind = 'warning' AND json_type(value, '$.warning.message') = 'VARCHAR'
       THEN json_extract_string(value, '$.warning.message')
       WHEN kind = 'disconnect' AND json_type(value, '$.disconnect.reason') = 'VARCHAR'
       THEN json_extract_string(value, '$.disconnect.reason') END AS message
FROM k WHERE kind IN ('delete', 'limit', 'scrub_geo', 'warning', 'disconnect')"""

RAW_RELAY_SQL = f"""
WITH terms AS ({READ_WATCHLIST_SQL}),
term_words AS (
  SELECT DISTINCT pos AS tid, w AS word
  FROM terms, unnest(string_split(lower({fold_sql('term')}), ' ')) AS u(w) WHERE w <> ''),
term_sizes AS (SELECT tid, count(*) AS n FROM term_words GROUP BY tid),
accepted AS (
  SELECT tid, word, word AS tok FROM term_words
  UNION ALL SELECT tid, word, '#' || word FROM term_words WHERE left(word, 1) NOT IN ('#', '@')
  UNION ALL SELECT tid, word, '@' || word FROM term_words WHERE left(word, 1) NOT IN ('#', '@')),
lines AS (SELECT DISTINCT seq, value FROM raw_messages),
k AS (SELECT seq, value, {MESSAGE_KIND_SQL} AS kind FROM lines),
posts AS (
  SELECT seq, CASE WHEN json_type(value, '$.text') = 'VARCHAR'
                   THEN json_extract_string(value, '$.text') END AS text
  FROM k WHERE kind = 'status'),
tokens AS (
  SELECT DISTINCT seq, unnest(regexp_extract_all(lower({fold_sql('text')}), '[#@]?\\w+')) AS tok
  FROM posts),
tracked AS (
  SELECT DISTINCT t.seq FROM tokens t JOIN accepted a ON t.tok = a.tok
  JOIN term_sizes s ON s.tid = a.tid
  GROUP BY t.seq, a.tid, s.n HAVING count(DISTINCT a.word) = s.n)
SELECT seq, 'hadoop' AS topic, value FROM k
WHERE kind <> 'status' OR seq IN (SELECT seq FROM tracked)
ORDER BY seq LIMIT 1000"""
