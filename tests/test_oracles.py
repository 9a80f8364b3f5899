"""Each query against its reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import collections
import datetime

import duckdb
import pytest

from sabia.plans import analytics, feed, publishing, sentiment

TABLES = ("statuses", "raw_messages", "polarity_lexicon", "affect_lexicon", "stopwords",
          "watchlist", "followed_users")

CASES = [
    (sentiment.read_stopwords, sentiment.READ_STOPWORDS_SQL),
    (sentiment.read_watchlist, sentiment.READ_WATCHLIST_SQL),
    (sentiment.fold_accents, sentiment.FOLD_ACCENTS_SQL),
    (sentiment.clean_text, sentiment.CLEAN_TEXT_SQL),
    (sentiment.sentiment_backfill, sentiment.SENTIMENT_BACKFILL_SQL),
    (feed.classify_messages, feed.CLASSIFY_MESSAGES_SQL),
    (feed.quarantine_unparsed, feed.QUARANTINE_UNPARSED_SQL),
    (feed.notice_volume_hourly, feed.NOTICE_VOLUME_HOURLY_SQL),
    (publishing.hashtag_fanout, publishing.HASHTAG_FANOUT_SQL),
    (analytics.language_mix_daily, analytics.LANGUAGE_MIX_DAILY_SQL),
    (analytics.late_arrivals, analytics.LATE_ARRIVALS_SQL),
    (analytics.mention_graph_edges, analytics.MENTION_GRAPH_EDGES_SQL),
    (analytics.followed_user_activity, analytics.FOLLOWED_USER_ACTIVITY_SQL),
    (analytics.latest_user_profiles, analytics.LATEST_USER_PROFILES_SQL),
    (analytics.tweet_sentiment, analytics.TWEET_SENTIMENT_SQL),
    (analytics.user_sentiment, analytics.USER_SENTIMENT_SQL),
    (analytics.geo_sentiment_grid, analytics.GEO_SENTIMENT_GRID_SQL),
    (analytics.unknown_words, analytics.UNKNOWN_WORDS_SQL),
    (analytics.lexicon_coverage_daily, analytics.LEXICON_COVERAGE_DAILY_SQL),
    (analytics.top_words_daily, analytics.TOP_WORDS_DAILY_SQL),
    (analytics.word_frequency_hourly, analytics.WORD_FREQUENCY_HOURLY_SQL),
    (analytics.sentiment_hourly, analytics.SENTIMENT_HOURLY_SQL),
    (feed.deleted_post_audit, feed.DELETED_POST_AUDIT_SQL),
    (feed.control_notices, feed.CONTROL_NOTICES_SQL),
    (analytics.parse_status_times, analytics.PARSE_STATUS_TIMES_SQL),
    (analytics.hashtag_trends_hourly, analytics.HASHTAG_TRENDS_HOURLY_SQL),
    (analytics.lexicon_key_audit, analytics.LEXICON_KEY_AUDIT_SQL),
    (feed.raw_relay, feed.RAW_RELAY_SQL),
    (publishing.hashtag_publisher, publishing.HASHTAG_PUBLISHER_SQL),
    (analytics.approx_top_hashtags, analytics.APPROX_TOP_HASHTAGS_SQL),
]


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    return v


def _rows(rows):
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}/{name}.parquet'")
    expected = _rows(con.execute(sql).fetchall())
    assert _rows(query(spark, path).collect()) == expected
