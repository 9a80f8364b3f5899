"""Whole runs of the writing jobs: each writes or publishes its rows and returns what it wrote.

The output goes to a fresh folder below the session's checkpoint folder, with
the Parquet sink in place of a Kafka topic. To write elsewhere, call the
``run_*`` functions of the other modules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sabia.plans import feed, publishing
from sabia.session import work_path
from sabia.sinks.messages import publish


def quarantine_unparsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the lines that are not JSON in a table of their own."""
    path = work_path(spark, "quarantine")
    feed.run_quarantine(spark, tables_dir, path)
    return spark.read.schema("seq long, received_at timestamp, value string, chars int").parquet(path)


def raw_relay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the first 1,000 lines of the tracked feed."""
    path = work_path(spark, "raw_relay")
    feed.run_raw_relay(spark, tables_dir, sink_format="parquet", path=path)
    return spark.read.schema("seq long, topic string, value string").parquet(path)


def hashtag_publisher(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the text of every tracked post once for each of its hashtags."""
    path = work_path(spark, "hashtag_publisher")
    publish(publishing.hashtag_publisher(spark, tables_dir), "parquet", path)
    return spark.read.schema("topic string, key string, value string").parquet(path)
