"""Structured Streaming versions of the collector and the publishers.

Every query reads posts as a stream with the declared schema, keeps its
progress in a checkpoint, and writes with a sink that survives restarts:

* the collector appends to the native Parquet file sink (exactly-once);
* jobs that must re-read lookups or keep a counter per batch use
  ``foreachBatch`` and overwrite one folder per batch id, so a replayed batch
  replaces its own output instead of adding to it.

The ``(spark, tables_dir)`` functions at the bottom run a query over the
landed statuses until all of it is processed, stop, and return what the
query wrote. State and output go below the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sabia.functions.text import normalize_tag
from sabia.operators.filters import inline_terms
from sabia.operators.messages import message_kind, parse_posts
from sabia.operators.projections import split_user
from sabia.operators.publish import (avro_messages, flat_json, flat_posts, flat_rejects,
                                     hashtag_messages, keyed_hashtag_messages)
from sabia.operators.sentiment import collected_posts, sentiment_words
from sabia.plans.sentiment import load_stopwords, load_terms
from sabia.sinks.files import write_table
from sabia.sinks.messages import publish
from sabia.sources.tables import (read_affect_lexicon, read_followed_users,
                                  read_polarity_lexicon, read_raw_message_stream,
                                  read_status_stream, table_path)
from sabia.session import work_path

ONE_MINUTE = {"processingTime": "1 minute"}
# Backfills and the query functions below: every available file, then stop.
AVAILABLE_NOW = {"availableNow": True}
SENTIMENT_COLUMNS = ["id", "createAt", "nome", "latitude", "longitude", "descricao", "palavra",
                     "negativo", "positivo", "valencia_media", "alerta_media"]
COLLECTOR_SCHEMA = ("id bigint, createAt string, nome string, latitude double, "
                    "longitude double, descricao string, palavra string, negativo int, "
                    "positivo int, valencia_media double, alerta_media double, dt date, "
                    "hour int, batch_ms bigint")


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def with_batch_clock(words: DataFrame) -> DataFrame:
    """Replace the event-time buckets by the micro-batch's processing clock.

    ``current_timestamp()`` is fixed for the whole micro-batch, so all rows of
    one batch share ``dt``, ``hour`` and ``batch_ms``.
    """
    clock = F.current_timestamp()
    return words.select(*SENTIMENT_COLUMNS, F.to_date(clock).alias("dt"),
                        F.hour(clock).alias("hour"), F.unix_millis(clock).alias("batch_ms"))


def start_sentiment_collector(spark: SparkSession, source: str, tables_dir: str, out_path: str,
                              checkpoint: str, trigger: dict | None = None,
                              preview_rows: int = 100,
                              max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start the collector: tracked 'pt' posts scored per word, appended as Parquet.

    The watch list is read once, at start; the lexicons and stop list are
    static DataFrames joined to every micro-batch. Output folders are
    ``dt=/hour=/batch_ms=`` of the batch clock; a batch without rows writes
    no data files. A second query prints up to ``preview_rows`` rows of each
    batch, computing only what those rows need (0 turns it off). Returns the
    started queries.
    """
    trigger = trigger or ONE_MINUTE
    stream = read_status_stream(spark, source, max_files_per_trigger)
    terms = inline_terms(load_terms(spark, tables_dir))
    words = sentiment_words(collected_posts(stream, terms),
                            read_polarity_lexicon(spark, tables_dir),
                            read_affect_lexicon(spark, tables_dir),
                            load_stopwords(spark, tables_dir))
    scored = with_batch_clock(words)
    # Rows per micro-batch, reported in each query progress event.
    counted = scored.observe("scored_rows", F.count(F.lit(1)).alias("rows"))
    queries = [counted.writeStream.format("parquet").outputMode("append")
               .partitionBy("dt", "hour", "batch_ms")
               .option("checkpointLocation", f"{checkpoint}/collector")
               .trigger(**trigger).start(out_path)]
    if preview_rows:
        def preview(batch: DataFrame, batch_id: int) -> None:
            # show() takes only the partitions it needs for the first rows,
            # so the preview does not score the whole batch a second time
            print(f"batch {batch_id}")
            batch.show(preview_rows)

        queries.append(scored.writeStream.foreachBatch(preview)
                       .option("checkpointLocation", f"{checkpoint}/preview")
                       .trigger(**trigger).start())
    return queries


def start_lexicon_refresh_collector(spark: SparkSession, source: str, tables_dir: str,
                                    out_path: str, checkpoint: str,
                                    trigger: dict | None = None,
                                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """The collector with both lexicons and the stop list re-read for every micro-batch.

    A static DataFrame keeps the file listing it was planned with, so the
    lookups are read anew inside ``foreachBatch``; edits to them apply from
    the next batch. Each batch overwrites its own ``batch_id=`` folder, so a
    replay after a failure replaces, never duplicates, its rows.
    """
    trigger = trigger or ONE_MINUTE
    stream = read_status_stream(spark, source, max_files_per_trigger)
    terms = inline_terms(load_terms(spark, tables_dir))
    posts = collected_posts(stream, terms)

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        words = sentiment_words(batch, read_polarity_lexicon(session, tables_dir),
                                read_affect_lexicon(session, tables_dir),
                                load_stopwords(session, tables_dir))
        with_batch_clock(words).write.mode("overwrite").partitionBy("dt", "hour", "batch_ms") \
            .parquet(f"{out_path}/batch_id={batch_id}")

    return (posts.writeStream.foreachBatch(score_batch)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


class KeyOffsets:
    """First message key of every micro-batch, stored next to the checkpoint.

    One small file per batch under ``batch_id=<n>``. A batch seen before gets
    its stored first key again (a replay keeps its keys); a new batch starts
    right after the previous batch's last key. Batches run one after another
    and each records its count before the next starts, so only the previous
    batch's entry is read (partition pruning keeps that to one file).
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _entry(self, batch_id: int):
        folder = f"{self.path}/batch_id={batch_id}"
        if batch_id < 0 or not path_exists(self.spark, folder):
            return None
        # A crash while the entry was written leaves a folder without rows: no entry.
        return self.spark.read.schema("first_key long, messages long").parquet(folder).first()

    def first_key(self, batch_id: int) -> int:
        mine = self._entry(batch_id)
        if mine is not None:
            return int(mine["first_key"])
        previous = self._entry(batch_id - 1)
        if previous is not None:
            return int(previous["first_key"] + previous["messages"])
        # an older layout or a gap: fall back to the highest key recorded so far
        return self.total(batch_id)

    def total(self, before: int | None = None) -> int:
        """Messages of all batches recorded so far, or of those before one."""
        if not path_exists(self.spark, self.path):
            return 0
        stored = self.spark.read.schema("first_key long, messages long, batch_id long").parquet(self.path)
        if before is not None:
            stored = stored.where(F.col("batch_id") < before)
        return int(stored.agg(F.max(F.col("first_key") + F.col("messages"))).first()[0] or 0)

    def record(self, batch_id: int, first_key: int, messages: int) -> None:
        row = self.spark.createDataFrame([(first_key, messages)], "first_key long, messages long")
        row.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")


def start_hashtag_publisher(spark: SparkSession, source: str, tables_dir: str, out_path: str,
                            checkpoint: str, topic: str = "hashtags", lang: str = "pt",
                            trigger: dict | None = None, sink_format: str = "parquet",
                            sink_options: dict[str, str] | None = None,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Publish one message per hashtag of tracked posts with a counter kept across batches.

    Within a batch, messages are numbered in creation order from the batch's
    first key (``KeyOffsets``). The batch is written, its message count is
    read back and recorded, and only then does the next batch start.
    """
    trigger = trigger or ONE_MINUTE
    stream = read_status_stream(spark, source, max_files_per_trigger)
    terms = inline_terms(load_terms(spark, tables_dir))
    offsets = KeyOffsets(spark, f"{checkpoint}/key_offsets")

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        start = offsets.first_key(batch_id)
        keyed = keyed_hashtag_messages(hashtag_messages(batch, terms, [lang]), topic, start)
        target = f"{out_path}/batch_id={batch_id}"
        if sink_format == "kafka":
            keyed.write.format("kafka").options(**(sink_options or {})).save()
            written = keyed.count()
        else:
            keyed.write.mode("overwrite").format(sink_format).save(target)
            written = batch.sparkSession.read.format(sink_format).load(target).count()
        offsets.record(batch_id, start, written)

    return (stream.writeStream.foreachBatch(publish_batch)
            .option("checkpointLocation", f"{checkpoint}/stream").trigger(**trigger).start())


def start_status_dedup(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                       trigger: dict | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append only the first delivery of every post id; seen ids live in checkpointed state.

    No watermark: a redelivery arriving any time later is still dropped, so
    the state holds every id (use the RocksDB state store at scale).
    """
    trigger = trigger or ONE_MINUTE
    stream = read_status_stream(spark, source, max_files_per_trigger)
    firsts = split_user(stream.dropDuplicates(["id"]))
    return (firsts.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(**trigger).start(out_path))


def hashtag_counts(stream: DataFrame) -> DataFrame:
    """Running totals per normalised tag: elements, and deliveries carrying it."""
    tags = stream.select(F.filter(F.transform("entities.hashtags",
                                              lambda h: normalize_tag(h["text"])),
                                  lambda t: t != "").alias("_tags"))
    per_row = tags.select("_tags", F.explode(F.array_distinct("_tags")).alias("tag")) \
        .select("tag", F.size(F.filter("_tags", lambda t: t == F.col("tag"))).alias("_occ"))
    return per_row.groupBy("tag").agg(F.sum("_occ").cast("long").alias("occurrences"),
                                      F.count("*").alias("deliveries"))


def start_hashtag_counts(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                         trigger: dict | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep running tag totals in state; each batch writes the rows it changed.

    Output mode ``update``: a batch emits only the tags it touched, into its
    own ``batch_id=`` folder. The current table is, per tag, the row of the
    latest batch (``latest_counts``).
    """
    trigger = trigger or ONE_MINUTE
    counts = hashtag_counts(read_status_stream(spark, source, max_files_per_trigger))

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    return (counts.writeStream.outputMode("update").foreachBatch(write_updates)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def latest_counts(updates: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct("occurrences", "deliveries"), "batch_id")
    return updates.groupBy("tag").agg(latest.alias("_c")) \
        .select("tag", "_c.occurrences", "_c.deliveries")


def start_sentiment_minutes(spark: SparkSession, source: str, tables_dir: str, out_path: str,
                            checkpoint: str, lateness: str = "10 minutes",
                            trigger: dict | None = None,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Per event-time minute word sentiment, finalised once the watermark passes.

    Posts whose minute is older than the watermark (latest event time seen
    minus ``lateness``) are dropped; a minute's row is appended once, when
    no more posts can join it.
    """
    trigger = trigger or ONE_MINUTE
    stream = read_status_stream(spark, source, max_files_per_trigger)
    terms = inline_terms(load_terms(spark, tables_dir))
    words = sentiment_words(collected_posts(stream, terms),
                            read_polarity_lexicon(spark, tables_dir),
                            read_affect_lexicon(spark, tables_dir),
                            load_stopwords(spark, tables_dir))
    minutes = words.where(F.col("batch_ms").isNotNull()) \
        .withColumn("minute", F.timestamp_millis("batch_ms")) \
        .withWatermark("minute", lateness) \
        .groupBy("minute").agg(
            F.count("*").alias("words"),
            F.coalesce(F.sum("negativo"), F.lit(0)).cast("long").alias("negative"),
            F.coalesce(F.sum("positivo"), F.lit(0)).cast("long").alias("positive"),
            F.avg("valencia_media").alias("valence"),
            F.avg("alerta_media").alias("arousal"))
    return (minutes.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(**trigger).start(out_path))


def start_avro_publisher(spark: SparkSession, source: str | DataFrame, tables_dir: str, topic: str,
                         checkpoint: str, rejects_path: str, sink_format: str = "kafka",
                         sink_path: str | None = None,
                         sink_options: dict[str, str] | None = None, echo_rows: int = 0,
                         trigger: dict | None = None,
                         max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Publish flat Avro records of kept posts from raw feed lines, as a stream.

    Lines are parsed with the declared schema; notices, other JSON and
    unparsable lines publish nothing. Posts by followed accounts or with
    tracked terms are flattened; complete records go to the message sink
    (keyless, binary), incomplete ones to the rejects table with the first
    missing field. ``echo_rows`` prints up to so many published records of
    each batch as JSON.

    One query reads and parses every line once for all outputs. File outputs get a folder
    for each batch, which a repeated batch overwrites; a Kafka topic may get
    the last batch twice after a crash, and never loses one.
    """
    lines = read_raw_message_stream(spark, source, max_files_per_trigger)
    terms = inline_terms(load_terms(spark, tables_dir))
    posts = parse_posts(lines, keep_value=True)

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        followed = read_followed_users(batch.sparkSession, tables_dir)
        flat = flat_posts(batch, followed, terms).persist()
        try:
            target = f"{sink_path}/batch_id={batch_id}" if sink_path else None
            publish(avro_messages(flat, topic), sink_format, target, sink_options, "overwrite")
            write_table(flat_rejects(flat), f"{rejects_path}/batch_id={batch_id}")
            if echo_rows:
                flat_json(flat).show(echo_rows, truncate=False)
        finally:
            flat.unpersist()

    return [posts.writeStream.foreachBatch(publish_batch)
            .option("checkpointLocation", f"{checkpoint}/publisher")
            .trigger(**(trigger or ONE_MINUTE)).start()]


def start_raw_landing(spark: SparkSession, source: str | DataFrame, out_path: str, checkpoint: str,
                      files_per_folder: int = 4, trigger: dict | None = None,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Land every raw feed line once, as received, below ``dt=/hour=/kind=`` of its arrival.

    Lines of every kind are kept, broken ones too, so that any job can be run again from them.
    The numbers of all landed lines stay in the checkpointed state, and the file sink
    commits whole batches, so neither a repeated message nor a restart lands a line twice.
    A batch adds at most ``files_per_folder`` files to a folder; more of them share a busy hour
    among more tasks.
    """
    lines = read_raw_message_stream(spark, source, max_files_per_trigger).select(
        "seq", "received_at", message_kind(F.col("value")).alias("kind"), "value",
        F.to_date("received_at").alias("dt"), F.hour("received_at").alias("hour"))
    spread = lines.repartition("dt", "hour", "kind", F.pmod(F.xxhash64("seq"), F.lit(files_per_folder)))
    return (spread.writeStream.format("parquet").outputMode("append").partitionBy("dt", "hour", "kind")
            .option("checkpointLocation", checkpoint).trigger(**(trigger or ONE_MINUTE)).start(out_path))


def _drain(queries: list[StreamingQuery]) -> None:
    """Process everything available, then stop."""
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()


# Queries over the landed statuses, run as streams.

def sentiment_collector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the streaming collector over the statuses table; return the written rows."""
    work = work_path(spark, "sentiment_collector")
    _drain(start_sentiment_collector(spark, table_path(tables_dir, "statuses"), tables_dir,
                                     f"{work}/out", f"{work}/checkpoint",
                trigger=AVAILABLE_NOW))
    return spark.read.schema(COLLECTOR_SCHEMA).parquet(f"{work}/out")


def lexicon_refresh_collector(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = work_path(spark, "lexicon_refresh_collector")
    _drain([start_lexicon_refresh_collector(spark, table_path(tables_dir, "statuses"),
                                            tables_dir, f"{work}/out", f"{work}/checkpoint",
                trigger=AVAILABLE_NOW)])
    if not path_exists(spark, f"{work}/out"):
        return spark.createDataFrame([], COLLECTOR_SCHEMA)
    # With nothing kept there are folders but no file to take a schema from.
    return spark.read.schema(COLLECTOR_SCHEMA).parquet(f"{work}/out") \
        .select(*COLLECTOR_SCHEMA_COLUMNS)


COLLECTOR_SCHEMA_COLUMNS = [*SENTIMENT_COLUMNS, "dt", "hour", "batch_ms"]


def hashtag_publisher_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = work_path(spark, "hashtag_publisher_stream")
    _drain([start_hashtag_publisher(spark, table_path(tables_dir, "statuses"), tables_dir,
                                    f"{work}/out", f"{work}/checkpoint",
                trigger=AVAILABLE_NOW)])
    schema = "topic string, key string, value string"
    if not path_exists(spark, f"{work}/out"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{work}/out")


def dedup_status_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = work_path(spark, "dedup_status_stream")
    _drain([start_status_dedup(spark, table_path(tables_dir, "statuses"), f"{work}/out",
                               f"{work}/checkpoint",
                trigger=AVAILABLE_NOW)])
    return spark.read.parquet(f"{work}/out")


def running_hashtag_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = work_path(spark, "running_hashtag_counts_stream")
    _drain([start_hashtag_counts(spark, table_path(tables_dir, "statuses"), f"{work}/out",
                                 f"{work}/checkpoint",
                trigger=AVAILABLE_NOW)])
    if not path_exists(spark, f"{work}/out"):
        return spark.createDataFrame([], "tag string, occurrences bigint, deliveries bigint")
    return latest_counts(spark.read.parquet(f"{work}/out"))


def sentiment_minute_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = work_path(spark, "sentiment_minute_stream")
    _drain([start_sentiment_minutes(spark, table_path(tables_dir, "statuses"), tables_dir,
                                    f"{work}/out", f"{work}/checkpoint",
                trigger=AVAILABLE_NOW)])
    return spark.read.parquet(f"{work}/out")


def _published(spark: SparkSession, tables_dir: str, topic: str) -> str:
    """Run the Avro publisher over the landed lines; return the folder of its outputs."""
    work = work_path(spark, "avro_publisher")
    _drain(start_avro_publisher(spark, table_path(tables_dir, "raw_messages"), tables_dir, topic,
                                f"{work}/checkpoint", f"{work}/rejects", "parquet", f"{work}/messages",
                                trigger=AVAILABLE_NOW))
    return work


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).drop("batch_id")


def avro_publisher(spark: SparkSession, tables_dir: str, topic: str = "firehose") -> DataFrame:
    """Run the Avro publisher over the landed lines; return the published messages."""
    return _read_batches(spark, f"{_published(spark, tables_dir, topic)}/messages",
                         "seq long, topic string, value binary")


def flat_tweet_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the Avro publisher over the landed lines; return the posts it could not publish."""
    return _read_batches(spark, f"{_published(spark, tables_dir, 'firehose')}/rejects",
                         "seq long, reason string, value string")


def land_raw_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the raw feed and return the stored lines."""
    work = work_path(spark, "land_raw_topic")
    _drain([start_raw_landing(spark, table_path(tables_dir, "raw_messages"), f"{work}/lines",
                              f"{work}/checkpoint", trigger=AVAILABLE_NOW)])
    return spark.read.schema(LANDED_SCHEMA).parquet(f"{work}/lines").select(
        "seq", "received_at", "kind", "value", "dt", "hour")


LANDED_SCHEMA = "seq long, received_at timestamp, value string, dt date, hour int, kind string"
