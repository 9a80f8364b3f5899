"""Streams: equal to the batch jobs, restartable without loss or repeats."""

from __future__ import annotations

import collections
import os

from pyspark.sql import functions as F

from sabia.plans import publishing
from sabia.plans import sentiment as S
from sabia.streaming import jobs as J

NOW = J.AVAILABLE_NOW


def _split_statuses(spark, tables_dir, folder, parts=3):
    """Write the statuses table as several files, delivered in arrival order."""
    st = spark.read.parquet(f"{tables_dir}/statuses.parquet")
    ordered = st.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("received_at", "id")))
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/part{i}"
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed(paths, inbox, upto):
    """Move the first ``upto`` written parts into the stream's inbox folder."""
    os.makedirs(inbox, exist_ok=True)
    for i, path in enumerate(paths[:upto]):
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                target = f"{inbox}/p{i}-{name}"
                if not os.path.exists(target):
                    os.link(f"{path}/{name}", target)


def _words(rows):
    return collections.Counter(tuple(r[c] for c in J.SENTIMENT_COLUMNS) for r in rows)


def test_collector_equals_backfill_across_restart(spark, small_dir, scratch):
    paths = _split_statuses(spark, small_dir, f"{scratch}/parts")
    inbox, out, ckpt = f"{scratch}/inbox", f"{scratch}/out", f"{scratch}/ckpt"
    _feed(paths, inbox, 1)
    J._drain(J.start_sentiment_collector(spark, inbox, small_dir, out, ckpt, trigger=NOW,
                                         preview_rows=0))
    first = spark.read.parquet(out).count()
    J._drain(J.start_sentiment_collector(spark, inbox, small_dir, out, ckpt, trigger=NOW,
                                         preview_rows=0))
    assert spark.read.parquet(out).count() == first  # restart with no new input adds nothing
    _feed(paths, inbox, 3)
    J._drain(J.start_sentiment_collector(spark, inbox, small_dir, out, ckpt, trigger=NOW,
                                         preview_rows=0, max_files_per_trigger=1))
    streamed = spark.read.schema(J.COLLECTOR_SCHEMA).parquet(out)
    assert _words(streamed.collect()) == _words(S.sentiment_backfill(spark, small_dir).collect())
    batches = streamed.groupBy("batch_ms").agg(F.countDistinct("dt", "hour").alias("n")).collect()
    assert len(batches) >= 2 and all(b.n == 1 for b in batches)


def test_empty_batch_writes_no_files(spark, small_dir, scratch):
    inbox = f"{scratch}/inbox"
    # made-up posts whose authors are not 'pt': nothing is collected
    spark.read.parquet(f"{small_dir}/statuses.parquet").where(F.col("user.lang") != "pt") \
        .coalesce(1).write.parquet(inbox)
    J._drain(J.start_sentiment_collector(spark, inbox, small_dir, f"{scratch}/out",
                                         f"{scratch}/ckpt", trigger=NOW, preview_rows=0))
    written = []
    for base, _, files in os.walk(f"{scratch}/out"):
        written += [f for f in files if f.endswith(".parquet")]
    assert written == []


def test_lexicon_refresh_applies_from_next_batch(spark, small_dir, scratch):
    import shutil

    tables = f"{scratch}/tables"
    os.makedirs(tables)
    for name in ("watchlist", "stopwords", "polarity_lexicon", "affect_lexicon"):
        shutil.copy(f"{small_dir}/{name}.parquet", f"{tables}/{name}.parquet")
    paths = _split_statuses(spark, small_dir, f"{scratch}/parts", parts=2)
    inbox, out, ckpt = f"{scratch}/inbox", f"{scratch}/out", f"{scratch}/ckpt"
    _feed(paths, inbox, 1)
    J._drain([J.start_lexicon_refresh_collector(spark, inbox, tables, out, ckpt, trigger=NOW)])
    # a new affect lexicon where every word scores 9.0
    words = spark.read.parquet(out).select("palavra").distinct()
    words.select("palavra", F.lit(9.0).alias("valencia_media"), F.lit(1.0).alias("alerta_media")) \
        .write.mode("overwrite").parquet(f"{scratch}/new_affect")
    os.remove(f"{tables}/affect_lexicon.parquet")
    spark.read.parquet(f"{scratch}/new_affect").coalesce(1).write.parquet(f"{tables}/affect_lexicon.parquet")
    _feed(paths, inbox, 2)
    J._drain([J.start_lexicon_refresh_collector(spark, inbox, tables, out, ckpt, trigger=NOW)])
    result = spark.read.parquet(out)
    second = result.where(F.col("batch_id") == 1)
    assert second.count() > 0
    assert second.where(F.col("valencia_media").isNotNull() & (F.col("valencia_media") != 9.0)) \
        .count() == 0
    assert result.where(F.col("batch_id") == 0).where(F.col("valencia_media") == 9.0).count() == 0


def test_hashtag_stream_keys_continue_across_batches(spark, small_dir, scratch):
    paths = _split_statuses(spark, small_dir, f"{scratch}/parts")
    inbox, out, ckpt = f"{scratch}/inbox", f"{scratch}/out", f"{scratch}/ckpt"
    _feed(paths, inbox, 2)
    J._drain([J.start_hashtag_publisher(spark, inbox, small_dir, out, ckpt, trigger=NOW,
                                        max_files_per_trigger=1)])
    _feed(paths, inbox, 3)
    J._drain([J.start_hashtag_publisher(spark, inbox, small_dir, out, ckpt, trigger=NOW)])
    got = spark.read.parquet(out).collect()
    batch = publishing.hashtag_publisher(spark, small_dir).collect()
    assert sorted(int(r.key) for r in got) == list(range(len(batch)))
    assert collections.Counter((r.topic, r.value) for r in got) == \
        collections.Counter((r.topic, r.value) for r in batch)
    per_batch = collections.defaultdict(list)
    for r in got:
        per_batch[r.batch_id].append(int(r.key))
    spans = sorted((min(k), max(k)) for k in per_batch.values())
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_dedup_stream_keeps_one_row_per_id(spark, small_dir, scratch):
    paths = _split_statuses(spark, small_dir, f"{scratch}/parts")
    inbox, out, ckpt = f"{scratch}/inbox", f"{scratch}/out", f"{scratch}/ckpt"
    _feed(paths, inbox, 2)
    J._drain([J.start_status_dedup(spark, inbox, out, ckpt, trigger=NOW)])
    _feed(paths, inbox, 3)
    J._drain([J.start_status_dedup(spark, inbox, out, ckpt, trigger=NOW)])
    got = spark.read.parquet(out)
    ids = [r.id for r in got.select("id").collect()]
    distinct = spark.read.parquet(f"{small_dir}/statuses.parquet").select("id").distinct().count()
    assert len(ids) == len(set(ids)) == distinct


def test_running_hashtag_counts_survive_restart(spark, small_dir, scratch):
    from sabia.functions.text import normalize_tag

    paths = _split_statuses(spark, small_dir, f"{scratch}/parts")
    inbox, out, ckpt = f"{scratch}/inbox", f"{scratch}/out", f"{scratch}/ckpt"
    _feed(paths, inbox, 1)
    J._drain([J.start_hashtag_counts(spark, inbox, out, ckpt, trigger=NOW)])
    _feed(paths, inbox, 3)
    J._drain([J.start_hashtag_counts(spark, inbox, out, ckpt, trigger=NOW)])
    got = {r.tag: (r.occurrences, r.deliveries)
           for r in J.latest_counts(spark.read.parquet(out)).collect()}
    st = spark.read.parquet(f"{small_dir}/statuses.parquet")
    tags = st.withColumn("row", F.monotonically_increasing_id()).cache() \
        .select("row", F.explode("entities.hashtags").alias("h")) \
        .select("row", normalize_tag(F.col("h.text")).alias("tag")).where(F.col("tag") != "")
    expected = {r.tag: (r.o, r.d) for r in tags.groupBy("tag").agg(
        F.count("*").alias("o"), F.countDistinct("row").alias("d")).collect()}
    assert got == expected


def test_avro_publisher_stream_equals_batch(spark, small_dir, scratch):
    inbox = f"{scratch}/inbox"
    spark.read.parquet(f"{small_dir}/raw_messages.parquet").coalesce(1).write.parquet(inbox)
    J._drain(J.start_avro_publisher(spark, inbox, small_dir, "firehose", f"{scratch}/ckpt",
                                    f"{scratch}/rejects", sink_format="parquet",
                                    sink_path=f"{scratch}/messages", trigger=NOW))
    streamed = collections.Counter(bytes(r.value) for r in
                                   spark.read.parquet(f"{scratch}/messages").collect())
    batch = collections.Counter(bytes(r.value) for r in
                                publishing.avro_publisher(spark, small_dir, "firehose").collect())
    assert streamed == batch and sum(batch.values()) > 0
    rejects = {r.seq for r in spark.read.parquet(f"{scratch}/rejects").collect()}
    assert rejects == {r.seq for r in publishing.flat_tweet_rejects(spark, small_dir).collect()}


def test_backfill_write_is_partitioned_and_skips_empty(spark, small_dir, scratch):
    from sabia.sinks.files import write_time_partitioned

    S.run_sentiment_backfill(spark, small_dir, f"{scratch}/words")
    back = spark.read.parquet(f"{scratch}/words")
    assert back.count() == S.sentiment_backfill(spark, small_dir).count()
    assert {"dt", "hour", "batch_ms"} <= set(back.columns)
    assert any(name.startswith("dt=") for name in os.listdir(f"{scratch}/words"))
    write_time_partitioned(S.sentiment_backfill(spark, small_dir).limit(0), f"{scratch}/none")
    files = [f for _, _, fs in os.walk(f"{scratch}/none") for f in fs if f.endswith(".parquet")]
    assert files == []


def test_minute_stream_matches_batch_minutes(spark, small_dir, scratch):
    inbox = f"{scratch}/inbox"
    spark.read.parquet(f"{small_dir}/statuses.parquet").coalesce(1).write.parquet(inbox)
    J._drain([J.start_sentiment_minutes(spark, inbox, small_dir, f"{scratch}/out",
                                        f"{scratch}/ckpt", trigger=NOW)])
    streamed = {r.minute: (r.words, r.negative, r.positive)
                for r in spark.read.parquet(f"{scratch}/out").collect()}
    batch = S.sentiment_backfill(spark, small_dir).where(F.col("batch_ms").isNotNull()) \
        .groupBy(F.timestamp_millis("batch_ms").alias("minute")).agg(
            F.count("*").alias("w"), F.coalesce(F.sum("negativo"), F.lit(0)).alias("n"),
            F.coalesce(F.sum("positivo"), F.lit(0)).alias("p"))
    expected = {r.minute: (r.w, r.n, r.p) for r in batch.collect()}
    assert streamed and all(expected[m] == v for m, v in streamed.items())
    latest = max(expected)
    assert all((latest - m).total_seconds() >= 0 for m in streamed)
