"""Readers for the landed feed tables and the lookup files the jobs use.

Every reader takes the folder that holds the tables (``<name>.parquet``
each) and selects only the columns it needs, so Parquet column pruning and
filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sabia.schemas import RAW_MESSAGE, STATUS_ROW, TABLE_SCHEMAS
from sabia.session import use_utc


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder, read with its declared schema when it has one."""
    use_utc(spark)
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def read_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed posts as landed, one row per delivery (redeliveries included)."""
    return read_table(spark, tables_dir, "statuses")


def _stream_reader(spark: SparkSession, schema, path: str,
                   max_files_per_trigger: int | None):
    """A file-stream reader for a folder, or for one file (its folder, filtered by name)."""
    use_utc(spark)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        reader = reader.option("pathGlobFilter", hpath.getName())
        path = hpath.getParent().toString()
    return reader, path


def read_status_stream(spark: SparkSession, path: str | DataFrame,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed posts as an unbounded stream of Parquet files, with the declared schema.

    A stream of typed posts, such as ``parse_posts`` makes of raw lines, is taken as it is.
    """
    if isinstance(path, DataFrame):
        return path
    reader, location = _stream_reader(spark, STATUS_ROW, path, max_files_per_trigger)
    return reader.parquet(location)


def read_raw_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw feed lines, one row per arrival offset.

    Rows repeated under one ``seq`` are exact copies of one line, so a
    ``distinct`` over the whole row collapses them. It plans as a hash
    aggregation with map-side combining (``dropDuplicates`` on ``seq`` alone
    would need a sort-based aggregate to carry the text along).
    """
    return read_table(spark, tables_dir, "raw_messages").distinct()


def landed_lines(spark: SparkSession, path: str | DataFrame,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw feed lines as an unbounded stream, repeated ones included.

    ``path`` names a folder of Parquet files. A stream that already has the
    lines, such as ``read_raw_message_topic`` gives, is taken as it is.
    """
    if isinstance(path, DataFrame):
        return path
    reader, location = _stream_reader(spark, RAW_MESSAGE, path, max_files_per_trigger)
    return reader.parquet(location)


def read_raw_message_stream(spark: SparkSession, path: str | DataFrame,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw feed lines as an unbounded stream (see ``landed_lines``), one row per ``seq``.

    Every ``seq`` seen so far stays in the checkpointed state. There is no
    watermark: it would also drop lines that arrive long after newer ones, as
    in a backfill whose files are read out of order.
    """
    return landed_lines(spark, path, max_files_per_trigger).dropDuplicates(["seq"])


def landed_json(spark: SparkSession, path: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """``received_at, value`` of an unbounded stream of text files with one JSON message a line.

    A line counts as received when its file was written.
    """
    reader, location = _stream_reader(spark, "value string", path, max_files_per_trigger)
    return reader.text(location).select(
        F.col("_metadata.file_modification_time").alias("received_at"), "value")


def read_watchlist_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "watchlist").select("line_no", "line")


def read_stopword_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stopwords").select("line_no", "word")


def read_polarity_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "polarity_lexicon").select(
        "palavra", F.col("negativo").cast("int"), F.col("positivo").cast("int"))


def read_affect_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "affect_lexicon").select(
        "palavra", F.col("valencia_media").cast("double"), F.col("alerta_media").cast("double"))


def read_followed_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "followed_users").select("user_id", "screen_name")


def kafka_lines(records: DataFrame) -> DataFrame:
    """Raw feed lines from Kafka records (batch or stream).

    The record offset is the arrival order within a partition; ``seq``
    combines partition and offset (partition in the high 20 bits) so it is
    unique across partitions and grows with arrival inside each one.
    """
    return records.select(
        (F.shiftleft(F.col("partition").cast("long"), 43) + F.col("offset")).alias("seq"),
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("value"))


def read_raw_message_topic(spark: SparkSession, servers: str, topic: str,
                           max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Raw feed lines streamed from a Kafka topic (needs the Kafka connector package)."""
    use_utc(spark)
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return kafka_lines(reader.load())
