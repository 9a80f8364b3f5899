"""Streams over raw feed lines: a live post table, and a relay that ends by itself.

The live table is kept as a log. Every micro-batch adds the posts, notices and
unusable lines that it brought, each to a table of its own, and ``live_posts``
applies all notices to all posts when it is read. So a notice acts on posts that
came before it and on posts still to come, no state grows in the stream, and
neither the order of lines nor the cut between batches matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sabia.operators import messages as M
from sabia.operators.projections import split_user
from sabia.plans.feed import tracked_lines
from sabia.plans.sentiment import load_terms
from sabia.schemas import RAW_MESSAGE
from sabia.session import work_path
from sabia.sinks.messages import publish
from sabia.sources.tables import landed_lines, read_raw_message_stream, table_path
from sabia.streaming.jobs import AVAILABLE_NOW, ONE_MINUTE, KeyOffsets, path_exists

POSTS, NOTICES, QUARANTINE = "posts", "notices", "quarantine"


def _layouts(spark: SparkSession) -> dict[str, str]:
    """The columns of the three tables, as the batches write them."""
    none = spark.createDataFrame([], RAW_MESSAGE)
    return {POSTS: M.parse_statuses(none).schema, NOTICES: M.control_notices(none).schema,
            QUARANTINE: "seq long, received_at timestamp, value string, reason string"}


def write_batch(lines: DataFrame, batch_id: int, path: str) -> None:
    """Sort one batch of lines into the three tables; a repeated batch replaces itself."""
    lines = lines.withColumn("kind", M.message_kind(F.col("value"))).persist()
    try:
        posts = M.parse_posts(lines, keep_value=True).persist()
        unusable = lines.where("kind = 'corrupt'") \
            .select("seq", "received_at", "value", F.lit("not JSON").alias("reason")) \
            .unionByName(posts.where("id IS NULL").select("seq", "received_at", "value",
                                                          F.lit("post without id").alias("reason")))
        for name, rows in {
                POSTS: split_user(posts.where("id IS NOT NULL").drop("value"), lead=["seq", "received_at"]),
                NOTICES: M.control_notices(lines), QUARANTINE: unusable}.items():
            rows.write.mode("overwrite").parquet(f"{path}/{name}/batch_id={batch_id}")
        posts.unpersist()
    finally:
        lines.unpersist()


def start_live_posts(spark: SparkSession, source: str, path: str, checkpoint: str,
                     trigger: dict | None = None,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Sort landed feed lines into ``posts``, ``notices`` and ``quarantine`` below ``path``.

    Lines are read once and parsed with declared schemas. Repeated lines are
    stored again and collapse when the tables are read.
    """
    return (landed_lines(spark, source, max_files_per_trigger).writeStream
            .foreachBatch(lambda lines, batch_id: write_batch(lines, batch_id, path))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or ONE_MINUTE)).start())


def _stored(spark: SparkSession, path: str, name: str) -> DataFrame:
    layout = _layouts(spark)[name]
    if not path_exists(spark, f"{path}/{name}"):
        return spark.createDataFrame([], layout)
    return spark.read.schema(layout).parquet(f"{path}/{name}").drop("batch_id")


def read_live(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One of the three tables, each line once."""
    return _stored(spark, path, name).dropDuplicates(["seq"])


def live_posts(spark: SparkSession, path: str) -> DataFrame:
    """The posts as they stand now: one row per id, from its line with the smallest ``seq``.

    Posts named by a delete notice are gone, and coordinates that their author withdrew are null.
    """
    notices, posts = _stored(spark, path, NOTICES), _stored(spark, path, POSTS)
    first = Window.partitionBy("id").orderBy("seq")
    kept = posts.join(M.deleted_ids(notices), "id", "left_anti") \
        .withColumn("_nth", F.row_number().over(first)).where("_nth = 1")
    scrubs = M.scrub_bounds(notices).select(F.col("user_id").alias("_user"), "up_to")
    withdrawn = F.coalesce(F.col("up_to") >= F.col("id"), F.lit(False))
    return kept.join(scrubs, F.col("user.id") == F.col("_user"), "left") \
        .withColumn("geo", F.when(~withdrawn, F.col("geo"))).select(posts.columns)


def live_post_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream all landed lines into the live tables and return the posts that stand."""
    work = work_path(spark, "live_posts")
    query = start_live_posts(spark, table_path(tables_dir, "raw_messages"), f"{work}/tables",
                             f"{work}/checkpoint", AVAILABLE_NOW)
    query.awaitTermination()
    return live_posts(spark, f"{work}/tables")


def relay_raw_stream(spark: SparkSession, source: str, tables_dir: str, out_path: str, checkpoint: str,
                     n: int = 1000, topic: str = "hadoop", sink_format: str = "parquet",
                     sink_options: dict[str, str] | None = None, trigger: dict | None = None,
                     max_files_per_trigger: int | None = None) -> int:
    """Relay the tracked feed's lines as they arrive, and return after ``n`` messages in all.

    Lines go out unchanged and without a key, in the order of batches and, within one, of
    ``seq``. How many were sent is stored with the checkpoint, so a restart goes on counting. The
    messages of a batch are first written below ``out_path``, where a repeated batch
    replaces itself; a Kafka topic is then fed from there, and may get the last
    batch twice if the job stops while sending it. Returns the number sent so far.
    """
    terms = load_terms(spark, tables_dir)
    sent = KeyOffsets(spark, f"{checkpoint}/sent")
    total = sent.total()
    if total >= n:
        return total

    def send(lines: DataFrame, batch_id: int) -> None:
        nonlocal total
        before = sent.first_key(batch_id)
        target = f"{out_path}/batch_id={batch_id}"
        count = 0
        if before < n:
            tracked_lines(lines, terms).orderBy("seq").limit(n - before) \
                .select("seq", F.lit(topic).alias("topic"), "value").write.mode("overwrite").parquet(target)
            messages = lines.sparkSession.read.schema(RELAYED).parquet(target)
            count = messages.count()
            if sink_format != "parquet":
                publish(messages.select("topic", "value"), sink_format, options=sink_options)
        sent.record(batch_id, before, count)
        total = before + count

    query = (read_raw_message_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(send)
             .option("checkpointLocation", f"{checkpoint}/stream").trigger(**(trigger or ONE_MINUTE)).start())
    try:
        while not query.awaitTermination(1) and total < n:
            pass
    finally:
        query.stop()
    return total


RELAYED = "seq long, topic string, value string"


def raw_relay_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relay the first 1,000 lines of the landed feed as a stream and return the messages."""
    work = work_path(spark, "raw_relay_stream")
    relay_raw_stream(spark, table_path(tables_dir, "raw_messages"), tables_dir, f"{work}/topic",
                     f"{work}/checkpoint", trigger=AVAILABLE_NOW)
    if not path_exists(spark, f"{work}/topic"):
        return spark.createDataFrame([], RELAYED)
    return spark.read.schema(RELAYED).parquet(f"{work}/topic").drop("batch_id")
