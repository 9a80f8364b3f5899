"""Publisher records: Avro bytes, rejects, JSON echo and gapless message keys."""

from __future__ import annotations

import json

import brute
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sabia.functions import avro as A
from sabia.operators.publish import gapless_index
from sabia.plans import publishing
from sabia.schemas import FLAT_FIELDS, flat_avro_schema_json, summary_avro_schema_json


def _java_avro(spark, schema_json, fill):
    """Encode one record with the Avro Java library; ``fill(jvm, schema)`` builds it."""
    jvm = spark.sparkContext._jvm
    schema = jvm.org.apache.avro.Schema.Parser().parse(schema_json)
    record = fill(jvm, schema)
    out = jvm.java.io.ByteArrayOutputStream()
    encoder = jvm.org.apache.avro.io.EncoderFactory.get().binaryEncoder(out, None)
    jvm.org.apache.avro.generic.GenericDatumWriter(schema).write(record, encoder)
    encoder.flush()
    return bytes(out.toByteArray())


def _jlong(jvm, v):
    return None if v is None else jvm.java.lang.Long.valueOf(str(v))


def _jint(jvm, v):
    return None if v is None else jvm.java.lang.Integer.valueOf(str(v))


def test_varint_and_double_golden(spark):
    df = spark.createDataFrame([(0,), (-1,), (1,), (64,), (-10800,), (2 ** 62,), (-(2 ** 63),)],
                               "v long")
    got = [r[0] for r in df.select(F.lower(A.varint_hex("v"))).collect()]
    expected = [brute.zigzag_varint(v).hex() for v in (0, -1, 1, 64, -10800, 2 ** 62, -(2 ** 63))]
    assert got == expected
    assert got[:5] == ["00", "01", "02", "8001", "dfa801"]
    d = spark.createDataFrame([(1.5,), (-0.0,)], "d double").select(F.lower(A.double_hex("d")))
    assert [r[0] for r in d.collect()] == ["000000000000f83f", "0000000000000080"]
    s = spark.createDataFrame([("é",), (None,)], "s string") \
        .select(F.lower(A.nullable_string_hex("s", null_first=False)))
    assert [r[0] for r in s.collect()] == ["0004c3a9", "02"]


def test_flat_avro_matches_java_library(spark, small_dir):
    rows = publishing.encode_flat_avro(spark, small_dir).limit(60).collect()
    flat = {(r.id, r.received_at): r for r in spark.read.parquet(f"{small_dir}/statuses.parquet")
            .select("received_at", *__import__("sabia.operators.projections",
                                               fromlist=["flat_columns"]).flat_columns())
            .collect()}
    assert rows
    for row in rows:
        record = flat[(row.id, row.received_at)]

        def fill(jvm, schema, record=record):
            rec = jvm.org.apache.avro.generic.GenericData.Record(schema)
            for name, kind, _ in FLAT_FIELDS:
                value = record[name]
                if kind == "long":
                    value = _jlong(jvm, value)
                elif kind == "int":
                    value = _jint(jvm, value)
                rec.put(name, value)
            return rec

        assert bytes(row.value) == _java_avro(spark, flat_avro_schema_json(), fill)


def test_summary_avro_matches_java_library(spark, small_dir):
    from sabia.operators.projections import summary_columns

    rows = publishing.encode_summary_avro(spark, small_dir).limit(60).collect()
    summaries = {(r.id, r.received_at): r for r in spark.read.parquet(
        f"{small_dir}/statuses.parquet").select("received_at", *summary_columns()).collect()}
    for row in rows:
        s = summaries[(row.id, row.received_at)]

        def fill(jvm, schema, s=s):
            G = jvm.org.apache.avro.generic.GenericData
            rec = G.Record(schema)
            for c in ("id_str", "created_at", "timestamp_ms", "lang", "text"):
                rec.put(c, s[c])
            rec.put("id", _jlong(jvm, s.id))
            user = G.Record(schema.getField("user").schema())
            for c in ("id_str", "name", "screen_name", "location", "url", "description"):
                user.put(c, s.user[c])
            for c in ("id", "followers_count", "friends_count"):
                user.put(c, _jlong(jvm, s.user[c]))
            rec.put("user", user)
            ent_schema = schema.getField("entities").schema()
            ent = G.Record(ent_schema)
            tags = jvm.java.util.ArrayList()
            tag_schema = ent_schema.getField("hashtags").schema().getElementType()
            for h in s.entities.hashtags:
                t = G.Record(tag_schema)
                t.put("text", h.text)
                tags.add(t)
            mentions = jvm.java.util.ArrayList()
            m_schema = ent_schema.getField("user_mentions").schema().getElementType()
            for m in s.entities.user_mentions:
                mm = G.Record(m_schema)
                mm.put("id", _jlong(jvm, m.id))
                for c in ("id_str", "screen_name", "name"):
                    mm.put(c, m[c])
                mentions.add(mm)
            ent.put("hashtags", tags)
            ent.put("user_mentions", mentions)
            rec.put("entities", ent)
            return rec

        assert bytes(row.value) == _java_avro(spark, summary_avro_schema_json(), fill)


def test_rejects_name_first_missing_field(spark, small_dir):
    rejects = publishing.flat_tweet_rejects(spark, small_dir).collect()
    published = {r.seq for r in publishing.avro_publisher(spark, small_dir).collect()}
    echoed = {r.seq: json.loads(r.json) for r in
              publishing.echo_published_records(spark, small_dir).collect()}
    assert set(echoed) == published
    assert not ({r.seq for r in rejects} & published)
    required = [n for n, _, nullable in FLAT_FIELDS if not nullable]
    for r in rejects:
        obj = json.loads(r.value)
        user = obj.get("user") or {}
        assert r.reason in required
        if r.reason == "text":
            assert obj.get("text") is None
        if r.reason == "user_lang":
            assert user.get("lang") is None
    for rec in echoed.values():
        assert list(rec) == [n for n, _, _ in FLAT_FIELDS]


def test_gapless_index_with_a_hot_key(spark):
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("k"),
        F.col("id").alias("tie"))
    numbered = gapless_index(df, [F.col("k").asc(), F.col("tie").asc()], start=10, num_partitions=6)
    rows = numbered.collect()
    assert sorted(r._index for r in rows) == list(range(10, 5010))
    ordered = sorted(rows, key=lambda r: r._index)
    assert [(r.k, r.tie) for r in ordered] == sorted((r.k, r.tie) for r in rows)


def test_hashtag_publisher_keys_and_order(spark, small_dir):
    out = publishing.hashtag_publisher(spark, small_dir).collect()
    keys = sorted(int(r.key) for r in out)
    assert keys == list(range(len(out)))
    statuses = pq.read_table(f"{small_dir}/statuses.parquet").to_pylist()
    terms = brute.watch_terms([(r["line_no"], r["line"])
                               for r in pq.read_table(f"{small_dir}/watchlist.parquet").to_pylist()])
    msgs = []
    for s in statuses:
        if s["lang"] != "pt" or not brute.tracked(s["text"], terms):
            continue
        ts = brute.parse_feed_time(s["created_at"])
        for pos, _ in enumerate(((s["entities"] or {}).get("hashtags")) or []):
            msgs.append(((ts is None, ts or 0, s["id"], s["received_at"], pos), s["text"]))
    msgs.sort(key=lambda m: m[0])
    by_key = {int(r.key): r.value for r in out}
    assert [by_key[i] for i in range(len(msgs))] == [m[1] for m in msgs]
    assert {r.topic for r in out} <= {"hashtags"}


def test_publisher_keeps_followed_or_tracked_posts(spark, small_dir):
    lines = {r["seq"]: r["value"] for r in pq.read_table(f"{small_dir}/raw_messages.parquet")
             .to_pylist()}
    followed = {r["user_id"] for r in pq.read_table(f"{small_dir}/followed_users.parquet")
                .to_pylist()}
    terms = brute.watch_terms([(r["line_no"], r["line"])
                               for r in pq.read_table(f"{small_dir}/watchlist.parquet").to_pylist()])
    expected = set()
    for seq, value in lines.items():
        if brute.message_kind(value) != "status":
            continue
        obj = json.loads(value)
        text = obj.get("text") if isinstance(obj.get("text"), str) else None
        if (obj.get("user") or {}).get("id") in followed or brute.tracked(text, terms):
            expected.add(seq)
    published = {r.seq for r in publishing.avro_publisher(spark, small_dir).collect()}
    rejected = {r.seq for r in publishing.flat_tweet_rejects(spark, small_dir).collect()}
    assert published | rejected == expected and not (published & rejected)
