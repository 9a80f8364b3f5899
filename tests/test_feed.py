"""Raw feed lines: kinds, parsing, notices, compliance and relay."""

from __future__ import annotations

import collections
import json

import brute
import pyarrow.parquet as pq
import pytest

from sabia.plans import feed


def _raw(path):
    lines = {}
    for r in pq.read_table(f"{path}/raw_messages.parquet").to_pylist():
        lines[r["seq"]] = r
    return lines


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_kinds_match_python_json(spark, request, folder):
    path = request.getfixturevalue(folder)
    lines = _raw(path)
    got = {r.seq: r.kind for r in feed.classify_messages(spark, path).collect()}
    assert got == {seq: brute.message_kind(r["value"]) for seq, r in lines.items()}


def test_kinds_of_made_up_lines(spark):
    from pyspark.sql import functions as F

    from sabia.operators.messages import message_kind

    cases = {"": "corrupt", "\x00\x00keep-alive": "corrupt", "<html>503</html>": "corrupt",
             '{"created_at":"x"': "corrupt", "[1,2]": "unknown", "7": "unknown",
             '{"friends":[1]}': "unknown", '{"limit":{"track":1},"delete":{}}': "delete",
             '{"created_at":null,"delete":{}}': "status", '{"Limit":{}}': "unknown",
             '{"a":1,"a":2}': "unknown"}
    df = spark.createDataFrame([(k,) for k in cases], "value string")
    got = {r.value: r.kind for r in df.select("value", message_kind(F.col("value")).alias("kind"))
           .collect()}
    assert got == cases


def test_parse_statuses_matches_python_json(spark, small_dir):
    lines = _raw(small_dir)
    got = {r.seq: r for r in feed.parse_statuses(spark, small_dir).collect()}
    posts = {seq: json.loads(r["value"]) for seq, r in lines.items()
             if brute.message_kind(r["value"]) == "status"}
    assert set(got) == set(posts)
    for seq, obj in posts.items():
        row = got[seq]
        assert row.id == obj.get("id") and row.text == obj.get("text")
        assert row.created_at == obj.get("created_at")
        user = obj.get("user")
        if user is None:
            assert row.user is None and row.user_lang is None
        else:
            assert row.user.screen_name == user.get("screen_name")
            assert row.user_lang == user.get("lang")
            assert row.user_utc_offset == user.get("utc_offset")
        tags = [h["text"] for h in ((obj.get("entities") or {}).get("hashtags") or [])]
        assert [h.text for h in (row.entities.hashtags if row.entities else []) or []] == tags


def test_control_notices_fields(spark, small_dir):
    lines = _raw(small_dir)
    got = {r.seq: r for r in feed.control_notices(spark, small_dir).collect()}
    kinds = {"delete", "limit", "scrub_geo", "warning", "disconnect"}
    expected = {seq for seq, r in lines.items() if brute.message_kind(r["value"]) in kinds}
    assert set(got) == expected
    for seq in expected:
        obj, row = json.loads(lines[seq]["value"]), got[seq]
        if row.kind == "delete":
            assert row.status_id == obj["delete"]["status"]["id"]
            assert row.timestamp_ms == int(obj["delete"]["timestamp_ms"])
        elif row.kind == "limit":
            assert row.track == obj["limit"]["track"] and row.status_id is None
        elif row.kind == "scrub_geo":
            assert row.up_to_status_id == obj["scrub_geo"]["up_to_status_id"]
        elif row.kind == "disconnect":
            assert row.code == str(obj["disconnect"]["code"])
            assert row.message == obj["disconnect"]["reason"]


def test_quarantine_keeps_lines_verbatim(spark, small_dir):
    lines = _raw(small_dir)
    got = {r.seq: (r.value, r.chars) for r in feed.quarantine_unparsed(spark, small_dir).collect()}
    expected = {seq: (r["value"], len(r["value"])) for seq, r in lines.items()
                if brute.message_kind(r["value"]) == "corrupt"}
    assert got == expected


def test_delete_notices_applied(spark, small_dir):
    lines = _raw(small_dir)
    objs = {seq: json.loads(r["value"]) for seq, r in lines.items()
            if brute.message_kind(r["value"]) != "corrupt"}
    deleted = {o["delete"]["status"]["id"] for o in objs.values()
               if isinstance(o, dict) and "delete" in o and "created_at" not in o}
    scrubs = [(o["scrub_geo"]["user_id"], o["scrub_geo"]["up_to_status_id"]) for o in objs.values()
              if isinstance(o, dict) and "scrub_geo" in o and "created_at" not in o
              and "delete" not in o and "limit" not in o]
    got = {r.seq: r for r in feed.apply_delete_notices(spark, small_dir).collect()}
    posts = {seq: o for seq, o in objs.items() if isinstance(o, dict) and "created_at" in o}
    assert set(got) == {seq for seq, o in posts.items() if o.get("id") not in deleted}
    for seq, row in got.items():
        o = posts[seq]
        uid = (o.get("user") or {}).get("id")
        scrubbed = uid is not None and any(u == uid and up >= o["id"] for u, up in scrubs)
        if scrubbed:
            assert row.geo is None


def test_raw_relay_first_passing_lines(spark, small_dir):
    lines = _raw(small_dir)
    terms = brute.watch_terms([(r["line_no"], r["line"])
                               for r in pq.read_table(f"{small_dir}/watchlist.parquet").to_pylist()])
    passing = []
    for seq in sorted(lines):
        value = lines[seq]["value"]
        if brute.message_kind(value) != "status" or brute.tracked(json.loads(value).get("text"), terms):
            passing.append((seq, value))
    for n in (5, 1000):
        got = [(r.seq, r.value) for r in feed.raw_relay(spark, small_dir, n=n).orderBy("seq").collect()]
        assert got == passing[:n]


def test_mistyped_fields_parse_as_null(spark):
    from sabia.operators.messages import parse_posts

    # made-up feed lines with values of the wrong JSON type
    lines = [
        '{"created_at":"Mon Mar 02 00:00:01 +0000 2026","id":"12","text":5,"lang":"pt",'
        '"user":{"id":7,"name":3,"screen_name":"ok","lang":"pt"},'
        '"entities":{"hashtags":[{"text":1},{"text":"tag"}],'
        '"user_mentions":[{"id":1,"id_str":2,"screen_name":"s","name":"n"}]}}',
        '{"created_at":"Mon Mar 02 00:00:01 +0000 2026","id":1.5,"text":{"a":1},"source":true}',
        '{"created_at":"Mon Mar 02 00:00:01 +0000 2026","id":3,"text":"fine","lang":null}',
    ]
    raw = spark.createDataFrame([(i, None, v) for i, v in enumerate(lines)],
                                "seq long, received_at timestamp, value string")
    rows = {r.seq: r for r in parse_posts(raw).collect()}
    first = rows[0]
    assert first.id is None and first.text is None and first.lang == "pt"
    assert first.user.name is None and first.user.screen_name == "ok" and first.user.id == 7
    assert [h.text for h in first.entities.hashtags] == [None, "tag"]
    assert first.entities.user_mentions[0].id_str is None
    assert first.entities.user_mentions[0].screen_name == "s"
    assert rows[1].id is None and rows[1].text is None and rows[1].source is None
    assert rows[2].text == "fine" and rows[2].id == 3 and rows[2].lang is None


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_deleted_post_audit(spark, request, folder):
    path = request.getfixturevalue(folder)
    lines = _raw(path)
    notices, first_notice, posts = collections.Counter(), {}, collections.defaultdict(list)
    for seq, r in lines.items():
        kind = brute.message_kind(r["value"])
        obj = json.loads(r["value"]) if kind != "corrupt" else None
        if kind == "delete":
            sid = ((obj["delete"] or {}).get("status") or {}).get("id")
            if isinstance(sid, int):
                notices[sid] += 1
                first_notice[sid] = min(first_notice.get(sid, r["received_at"]), r["received_at"])
        elif kind == "status" and isinstance(obj.get("id"), int):
            posts[obj["id"]].append(brute.parse_feed_time(obj.get("created_at")))
    got = {r.status_id: r for r in feed.deleted_post_audit(spark, path).collect()}
    assert set(got) == set(notices)
    for sid, n in notices.items():
        row = got[sid]
        assert row.notices == n and row.posts_seen == len(posts.get(sid, []))
        created = [t for t in posts.get(sid, []) if t is not None]
        expected = min(created) if created else None
        assert (row.first_created_ts.replace(tzinfo=None) if row.first_created_ts else None) == \
            (expected.replace(tzinfo=None) if expected else None)


def test_notice_text_fields_need_text(spark):
    from sabia.operators.messages import control_notices

    # made-up notices, some with values of the wrong JSON type
    lines = ['{"warning":{"code":"FALLING_BEHIND","message":"slow","percent_full":90}}',
             '{"warning":{"code":42,"message":{"a":1}}}',
             '{"disconnect":{"code":7,"stream_name":"s","reason":"admin"}}',
             '{"disconnect":{"code":"7","reason":12}}',
             '{"limit":{"track":"5","timestamp_ms":1772409675106}}']
    raw = spark.createDataFrame([(i, None, v) for i, v in enumerate(lines)],
                                "seq long, received_at timestamp, value string")
    got = {r.seq: (r.code, r.message, r.track, r.timestamp_ms)
           for r in control_notices(raw).collect()}
    assert got == {0: ("FALLING_BEHIND", "slow", None, None), 1: (None, None, None, None),
                   2: ("7", "admin", None, None), 3: (None, None, None, None),
                   4: (None, None, None, 1772409675106)}
