"""Per-post and per-account reports against plain-Python aggregation."""

from __future__ import annotations

import collections
from datetime import timezone

import brute
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sabia.operators import accounts as A
from sabia.plans import analytics


def _statuses(path):
    return pq.read_table(f"{path}/statuses.parquet").to_pylist()


def _utc(ts):
    return None if ts is None else ts.astimezone(timezone.utc)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_dedup_statuses(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = _statuses(path)
    first, counts = {}, collections.Counter()
    for r in rows:
        counts[r["id"]] += 1
        if r["id"] not in first or r["received_at"] < first[r["id"]]["received_at"]:
            first[r["id"]] = r
    got = {r.id: r for r in analytics.dedup_statuses(spark, path).collect()}
    assert set(got) == set(first)
    for pid, r in got.items():
        assert r.deliveries == counts[pid]
        assert _utc(r.received_at) == _utc(first[pid]["received_at"])
        assert r.text == first[pid]["text"]
        if first[pid]["user"] is not None:
            assert r.user_lang == first[pid]["user"]["lang"]


def test_status_times_and_late_arrivals(spark, odd_dir):
    rows = _statuses(odd_dir)
    got = analytics.parse_status_times(spark, odd_dir).collect()
    assert collections.Counter((r.id, _utc(r.created_ts)) for r in got) == collections.Counter(
        (r["id"], brute.parse_feed_time(r["created_at"])) for r in rows)
    late = analytics.late_arrivals(spark, odd_dir).collect()
    expected = []
    for r in rows:
        ts = brute.parse_feed_time(r["created_at"])
        if ts is not None and (r["received_at"] - ts).total_seconds() > 3600:
            expected.append((r["id"], round((r["received_at"] - ts).total_seconds(), 6)))
    assert collections.Counter((r.id, round(r.delay_s, 6)) for r in late) == \
        collections.Counter(expected)


def test_language_mix(spark, small_dir):
    rows = _statuses(small_dir)
    ids, deliveries = collections.defaultdict(set), collections.Counter()
    for r in rows:
        ts = brute.parse_feed_time(r["created_at"])
        key = (ts.date() if ts else None, r["lang"], (r["user"] or {}).get("lang"))
        ids[key].add(r["id"])
        deliveries[key] += 1
    got = {(r.day, r.lang, r.user_lang): (r.posts, r.deliveries)
           for r in analytics.language_mix_daily(spark, small_dir).collect()}
    assert got == {k: (len(v), deliveries[k]) for k, v in ids.items()}


def test_mention_graph_and_components(spark, small_dir):
    edges = {(r.src_id, r.dst_id): r.posts
             for r in analytics.mention_graph_edges(spark, small_dir).collect()}
    first = {}
    for r in _statuses(small_dir):
        if r["id"] not in first or r["received_at"] < first[r["id"]]["received_at"]:
            first[r["id"]] = r
    expected = collections.Counter()
    for r in first.values():
        src = (r["user"] or {}).get("id")
        if src is None:
            continue
        for dst in {m["id"] for m in ((r["entities"] or {}).get("user_mentions") or [])
                    if m and m["id"] is not None}:
            expected[(src, dst)] += 1
    assert edges == dict(expected)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        find(a), find(b)
        if a != b:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = collections.defaultdict(list)
    for node in parent:
        members[find(node)].append(node)
    label = {n: min(ms) for ms in members.values() for n in ms}
    size = {n: len(ms) for ms in members.values() for n in ms}
    got = {r.user_id: (r.component, r.size)
           for r in analytics.mention_components(spark, small_dir).collect()}
    assert got == {n: (label[n], size[n]) for n in parent}


def test_profile_merge_equals_one_pass(spark, small_dir, scratch):
    st = spark.read.parquet(f"{small_dir}/statuses.parquet")
    cut = st.select(F.percentile_approx("received_at", 0.5)).first()[0]
    early, late = st.where(F.col("received_at") <= cut), st.where(F.col("received_at") > cut)
    table = f"{scratch}/profiles"
    A.merge_user_profiles(spark, table, early)
    A.merge_user_profiles(spark, table, late)
    A.merge_user_profiles(spark, table, late)  # the same slice again changes nothing
    merged = sorted(tuple(r) for r in A.read_profiles(spark, table).select(*A.PROFILE_COLUMNS)
                    .collect())
    whole = sorted(tuple(r) for r in A.latest_user_profiles(st).collect())
    assert merged == whole


def test_followed_user_activity(spark, small_dir):
    followed = {r["user_id"] for r in pq.read_table(f"{small_dir}/followed_users.parquet")
                .to_pylist()}
    rows = _statuses(small_dir)
    got = {r.user_id: r for r in analytics.followed_user_activity(spark, small_dir).collect()}
    assert set(got) == followed
    for uid in followed:
        mine = [r for r in rows if (r["user"] or {}).get("id") == uid]
        assert got[uid].deliveries == len(mine)
        assert got[uid].posts == len({r["id"] for r in mine})
        times = [t for t in (brute.parse_feed_time(r["created_at"]) for r in mine) if t]
        assert _utc(got[uid].first_ts) == (min(times) if times else None)
        mentioned = {r["id"] for r in rows
                     if any(m and m["id"] == uid
                            for m in ((r["entities"] or {}).get("user_mentions") or []))}
        assert got[uid].mentioned_in == len(mentioned)


def test_hashtag_trends(spark, small_dir):
    first = {}
    for r in _statuses(small_dir):
        if r["id"] not in first or r["received_at"] < first[r["id"]]["received_at"]:
            first[r["id"]] = r
    posts, occ = collections.defaultdict(set), collections.Counter()
    for r in first.values():
        ts = brute.parse_feed_time(r["created_at"])
        if ts is None:
            continue
        hour = ts.replace(minute=0, second=0, microsecond=0)
        for h in ((r["entities"] or {}).get("hashtags") or []):
            tag = brute.fold(h["text"]).lower() if h and h["text"] is not None else ""
            if tag:
                posts[(hour, tag)].add(r["id"])
                occ[(hour, tag)] += 1
    got = {(_utc(r.hour_start), r.tag): (r.posts, r.occurrences)
           for r in analytics.hashtag_trends_hourly(spark, small_dir).collect()}
    assert got == {k: (len(v), occ[k]) for k, v in posts.items()}


def test_approximate_reports_within_bounds(spark, odd_dir):
    rows = _statuses(odd_dir)
    authors, deliveries = collections.defaultdict(set), collections.Counter()
    for r in rows:
        ts = brute.parse_feed_time(r["created_at"])
        if ts is None:
            continue
        hour = ts.replace(minute=0, second=0, microsecond=0)
        deliveries[hour] += 1
        if (r["user"] or {}).get("id") is not None:
            authors[hour].add(r["user"]["id"])
    for r in analytics.approx_distinct_authors_hourly(spark, odd_dir).collect():
        exact = len(authors[_utc(r.hour_start)])
        assert abs(r.authors - exact) <= 0.1 * exact and r.authors <= r.deliveries
    tags = collections.Counter()
    for r in rows:
        for h in ((r["entities"] or {}).get("hashtags") or []):
            tag = brute.fold(h["text"]).lower() if h and h["text"] is not None else ""
            if tag:
                tags[tag] += 1
    n = sum(tags.values())
    top = {r.tag: r["count"] for r in analytics.approx_top_hashtags(spark, odd_dir).collect()}
    assert {t for t, c in tags.items() if c > 0.01 * n} <= set(top)
    assert all(tags[t] >= 0.005 * n and abs(c - tags[t]) <= 0.001 * n for t, c in top.items())


def test_valence_quantiles_are_actual_values(spark, small_dir):
    from sabia.plans.sentiment import sentiment_backfill

    words = sentiment_backfill(spark, small_dir).where(
        F.col("dt").isNotNull() & F.col("valencia_media").isNotNull()).collect()
    by_day = collections.defaultdict(list)
    for w in words:
        by_day[w.dt].append(w.valencia_media)
    import math
    for r in analytics.approx_valence_quantiles_daily(spark, small_dir).collect():
        vals = sorted(by_day[r.dt])
        assert r.n == len(vals) and r.p25 <= r.p50 <= r.p75
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            target = math.ceil(q * len(vals))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(vals))


def test_lexicon_audit_issues(spark):
    # made-up lexicon rows covering every issue
    lex = spark.createDataFrame(
        [(None, 1, 0), ("", 0, 0), (" ", 0, 0), (" bom", 0, 1), ("Bom", 0, 1), ("ação", 0, 1),
         ("a1", 0, 0), ("ok", 0, 0), ("bom", 0, 1), ("bom", 0, 1), ("mau", 1, 0), ("mau", None, 0),
         ("legal", 0, 1)], "palavra string, negativo int, positivo int")
    from sabia.operators.word_stats import lexicon_key_audit
    got = {r.palavra: (r.issue, r.rows, r.conflicting)
           for r in lexicon_key_audit(lex, "polarity", ["negativo", "positivo"]).collect()}
    assert got == {None: ("null", 1, False), "": ("blank", 1, False), " ": ("blank", 1, False),
                   " bom": ("padded", 1, False), "Bom": ("upper", 1, False),
                   "ação": ("non_ascii", 1, False), "a1": ("not_token", 1, False),
                   "ok": ("not_token", 1, False), "bom": ("repeated", 2, False),
                   "mau": ("repeated", 2, True)}
