"""Live posts and the relay stream: any order of lines, any batches, restarts. All lines are made up."""

from __future__ import annotations

import datetime
import json
import random

from sabia.plans import feed
from sabia.streaming import live

LINE = "seq long, received_at timestamp, value string"
NOW = datetime.datetime(2026, 3, 2)
ONCE = {"availableNow": True}


def post(post_id: int | None, user: int | None, text: str = "x") -> str:
    return json.dumps({"created_at": "Mon Mar 02 12:00:00 +0000 2026", "id": post_id, "text": text,
                       "user": None if user is None else {"id": user, "lang": "pt"},
                       "geo": {"coordinates": [1.0, 2.0]}})


def feed_lines() -> list[str]:
    draw = random.Random(8)
    lines = [post(draw.randint(1, 60), draw.choice([1, 2, 3, None]), f"text {i}") for i in range(120)]
    lines += [json.dumps({"delete": {"status": {"id": i}}}) for i in (*range(1, 60, 7), 999, 8)]
    lines += [json.dumps({"scrub_geo": {"user_id": u, "up_to_status_id": upto}})
              for u, upto in ((1, 20), (1, 30), (2, 5), (9, 9))]
    lines += [post(None, 1), "", "<html>", '{"limit": {"track": 3}}', '{"friends": []}', "[1]"]
    draw.shuffle(lines)
    return lines


def standing(lines: list[str]) -> dict[int, tuple]:
    """What is left by a plain reading of all lines: text and coordinates by post id."""
    posts, gone, scrubs = {}, set(), {}
    for line in lines:
        try:
            value = json.loads(line)
        except ValueError:
            continue
        if "created_at" in value and value["id"] is not None:
            posts.setdefault(value["id"], value)
        elif "delete" in value:
            gone.add(value["delete"]["status"]["id"])
        elif "scrub_geo" in value:
            user, upto = value["scrub_geo"].values()
            scrubs[user] = max(upto, scrubs.get(user, 0))
    return {i: (p["text"], None if p["user"] and scrubs.get(p["user"]["id"], 0) >= i else [1.0, 2.0])
            for i, p in posts.items() if i not in gone}


def test_live_posts_of_any_batches(spark, scratch):
    lines = feed_lines()
    rows = [(i, NOW, line) for i, line in enumerate(lines)]
    rows += rows[::9]
    random.Random(9).shuffle(rows)
    for k in range(4):  # each batch is a run of its own, as after a restart
        spark.createDataFrame(rows[k::4], LINE).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        live.start_live_posts(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/state", ONCE) \
            .awaitTermination()
    # A batch that failed after writing runs once more.
    live.write_batch(spark.createDataFrame(rows[3::4], LINE), 3, f"{scratch}/out")
    got = live.live_posts(spark, f"{scratch}/out").collect()
    assert {r.id: (r.text, r.geo and r.geo.coordinates) for r in got} == standing(lines)
    assert len(got) == len(standing(lines))
    bad = {r.value: r.reason for r in live.read_live(spark, f"{scratch}/out", live.QUARANTINE).collect()}
    assert bad == {"": "not JSON", "<html>": "not JSON", post(None, 1): "post without id"}
    assert live.read_live(spark, f"{scratch}/out", live.NOTICES).count() == sum(
        line.startswith(('{"delete', '{"scrub', '{"limit')) for line in lines)


def test_live_posts_before_any_line(spark, scratch):
    assert live.live_posts(spark, f"{scratch}/none").count() == 0


def test_live_table_keeps_the_batch_rules(spark, odd_dir):
    kept = {r.id: r.seq for r in feed.apply_delete_notices(spark, odd_dir).where("id IS NOT NULL")
            .orderBy("seq", ascending=False).collect()}
    assert {r.id: r.seq for r in live.live_post_table(spark, odd_dir).collect()} == kept


def relay(spark, scratch, n):
    return live.relay_raw_stream(spark, f"{scratch}/in", f"{scratch}/tables", f"{scratch}/topic",
                                 f"{scratch}/state", n, trigger=ONCE)


def test_relay_counts_across_restarts(spark, scratch):
    spark.createDataFrame([(1, "term")], "line_no int, line string").write.parquet(
        f"{scratch}/tables/watchlist.parquet")
    lines = ["no json", post(1, 1, "a term here"), post(2, 1, "nothing"), '{"limit": {}}', post(3, 1, "TERM")]
    rows = [(i, NOW, lines[i % 5]) for i in range(60)]
    passing = [r for r in rows if r[0] % 5 != 2]
    sent = []
    for k in range(4):
        part = rows[k * 15:k * 15 + 15] + rows[:3]
        spark.createDataFrame(part, LINE).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        sent.append(relay(spark, scratch, 30))
    assert sent == [12, 24, 30, 30]
    got = spark.read.parquet(f"{scratch}/topic").orderBy("seq").collect()
    assert [(r.seq, r.topic, r.value) for r in got] == [(r[0], "hadoop", r[2]) for r in passing[:30]]


def test_relay_of_one_batch_equals_the_batch_job(spark, small_dir):
    assert sorted(map(tuple, live.raw_relay_stream(spark, small_dir).collect())) \
        == sorted(map(tuple, feed.raw_relay(spark, small_dir).collect()))
