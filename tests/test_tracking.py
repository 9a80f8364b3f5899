"""Reports on tracked terms, hashtag bursts and reposts against plain Python."""

from __future__ import annotations

import datetime
import math
from collections import Counter, defaultdict

import pytest

import brute
from sabia.plans import analytics, insight
from sabia.operators import tracking
from sabia.sources.tables import read_table


def _first(rows):
    """One delivery per post, the earliest."""
    kept = {}
    for r in rows:
        if r.id not in kept or r.received_at < kept[r.id].received_at:
            kept[r.id] = r
    return list(kept.values())


@pytest.fixture(scope="module")
def lookups(spark, odd_dir):
    table = lambda name: read_table(spark, odd_dir, name).collect()
    return (brute.watch_terms([(r.line_no, r.line) for r in table("watchlist")]),
            [r.word for r in table("stopwords")],
            [(r.palavra, r.negativo, r.positivo) for r in table("polarity_lexicon")],
            [(r.palavra, r.valencia_media, r.alerta_media) for r in table("affect_lexicon")])


def _sums(rows):
    """Words, negative, positive and mean valence of scored rows."""
    valences = [float(r[4]) for r in rows if r[4] is not None]
    return (len(rows), sum(r[2] or 0 for r in rows), sum(r[3] or 0 for r in rows),
            pytest.approx(sum(valences) / len(valences)) if valences else None)


def test_tracked_term_report(spark, odd_dir, lookups):
    terms = {" ".join(brute.fold(t).lower().split(" ")).strip() for t in lookups[0]}
    terms = {" ".join(w for w in t.split(" ") if w) for t in terms} - {""}
    posts = _first(r for r in read_table(spark, odd_dir, "statuses").collect()
                   if r.user and r.user.lang == "pt" and brute.tracked(r.text, lookups[0]))
    days, groups = set(), defaultdict(list)
    for p in posts:
        created = brute.parse_feed_time(p.created_at)
        day = created and created.date()
        days.add(day)
        hits = [t for t in terms if brute.tracked(p.text, [t])]
        for t in hits:
            groups[day, t].append((p, len(hits) == 1))
    got = {(r.dt, r.term): tuple(r)[2:] for r in insight.tracked_term_report(spark, odd_dir).collect()}
    assert set(got) == {(d, t) for d in days for t in terms} and groups
    for pair, row in got.items():
        found = groups[pair]
        scored = brute.sentiment_rows([p.asDict(True) for p, _ in found], *lookups)
        assert row == (len(found), sum(only for _, only in found),
                       len({p.user.id for p, _ in found} - {None}), *_sums(scored))


def test_terms_of_the_same_words_share_their_posts(spark):
    # made-up posts
    posts = spark.sql("SELECT 1L AS id, DATE'2026-03-02' AS dt, 5L AS author, 'Vai, Brasil' AS text")
    words = spark.createDataFrame([], "id long, negativo int, positivo int, valencia_media double")
    rows = tracking.term_report(posts, words, ["vai brasil", "brasil  vai", "c++", " "]).collect()
    assert {r.term: (r.posts, r.only_posts, r.authors, r.words, r.valence) for r in rows} == {
        "vai brasil": (1, 0, 1, 0, None), "brasil vai": (1, 0, 1, 0, None), "c++": (0, 0, 0, 0, None)}


def test_track_term_suggestions(spark, odd_dir, lookups):
    posts = _first(read_table(spark, odd_dir, "statuses").collect())
    known = {w.lstrip("#@") for t in lookups[0] for w in brute.fold(t).lower().split(" ")}
    known |= {w.lower() for w in lookups[1] if w is not None}
    seen, tracked, t = Counter(), Counter(), 0
    for p in posts:
        words = {w.lstrip("#@") for w in brute.track_tokens(p.text)} if p.text else set()
        hit = brute.tracked(p.text, lookups[0])
        t += hit
        seen.update(words)
        tracked.update(words if hit else ())
    n = len(posts)
    got = {r.word: tuple(r)[1:] for r in insight.track_term_suggestions(spark, odd_dir).collect()}
    assert got and got == {w: (seen[w], k, pytest.approx((k * n - seen[w] * t) / math.sqrt(seen[w] * t * n)))
                           for w, k in tracked.items() if w not in known}


def test_hashtag_bursts(spark, odd_dir):
    hours = {(r.hour_start, r.tag): r.posts for r in analytics.hashtag_trends_hourly(spark, odd_dir).collect()}
    start, hour = min(h for h, _ in hours), datetime.timedelta(hours=1)
    expected = {}
    for (at, tag), n in hours.items():
        before = sum(hours.get((at - k * hour, tag), 0) for k in range(1, 25))
        if at >= start + 24 * hour and 24 * n / (before + 24) >= 2:
            expected[at, tag] = (n, before, pytest.approx(24 * n / (before + 24)))
    got = {(r.hour_start, r.tag): tuple(r)[2:] for r in insight.hashtag_bursts(spark, odd_dir).collect()}
    assert got == expected


def test_bursts_count_the_day_before_and_skip_the_first_day(spark):
    # made-up counts
    hourly = spark.sql("""SELECT * FROM VALUES (TIMESTAMP'2026-03-01 00:00', 'a', 90L),
        (TIMESTAMP'2026-03-02 00:00', 'a', 10L), (TIMESTAMP'2026-03-02 01:00', 'a', 3L),
        (TIMESTAMP'2026-03-01 05:00', 'b', 9L), (TIMESTAMP'2026-03-02 06:00', 'b', 2L) AS t(hour_start, tag, posts)""")
    got = [(r.hour_start.day, r.hour_start.hour, r.tag, r.before, r.score)
           for r in tracking.hashtag_bursts(hourly).collect()]
    assert sorted(got) == [(2, 0, "a", 90, 240 / 114), (2, 1, "a", 10, 72 / 34), (2, 6, "b", 0, 2.0)]


def test_repost_split_sentiment(spark, odd_dir, lookups):
    groups, posts = defaultdict(list), defaultdict(set)
    for r in read_table(spark, odd_dir, "later_statuses").collect():
        kind = "retweet" if r.retweeted_status_id is not None else \
            "quote" if r.quoted_status_id is not None else "original"
        for row in brute.sentiment_rows([r.asDict(True)], *lookups):
            groups[row[6], kind].append(row)
            posts[row[6], kind].add(r.id)
    got = {(r.dt, r.kind): tuple(r)[2:] for r in insight.repost_split_sentiment(spark, odd_dir).collect()}
    assert got == {k: (len(posts[k]), *_sums(rows)) for k, rows in groups.items()} and len(got) > 2
