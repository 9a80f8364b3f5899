"""Upkeep of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sabia.operators import messages as M
from sabia.plans.feed import raw_sentiment_backfill
from sabia.session import work_path
from sabia.sinks.files import write_daily, write_time_partitioned
from sabia.sources.tables import read_raw_messages

WORDS = ("seq long, id long, createAt string, nome string, latitude double, longitude double, "
         "descricao string, palavra string, negativo int, positivo int, valencia_media double, "
         "alerta_media double, dt date")


def honour_notices(words: DataFrame, notices: DataFrame, posts: DataFrame) -> DataFrame:
    """Stored words without those of deleted posts, and without coordinates that were withdrawn.

    ``posts`` has the ``seq, id, user`` of the posts that the words come from. Withdrawn coordinates
    become 0.0, the collector's value for no location. All other rows stay, repeats included.
    """
    scrubs = M.scrub_bounds(notices)
    withdrawn = posts.select("seq", "id", F.col("user.id").alias("user_id")).join(scrubs, "user_id") \
        .where(F.col("up_to") >= F.col("id")).select("seq").distinct().withColumn("_withdrawn", F.lit(True))
    place = {c: F.when(F.col("_withdrawn"), F.lit(0.0)).otherwise(F.col(c)) for c in ("latitude", "longitude")}
    return words.join(M.deleted_ids(notices), "id", "left_anti").join(withdrawn, "seq", "left") \
        .withColumns(place).select(words.columns)


def run_words_maintenance(spark: SparkSession, tables_dir: str, words_path: str, out_path: str) -> None:
    """Write the words stored below ``words_path`` anew to ``out_path``, one partition a day.

    The stored words are only read, so a run that stops midway loses nothing: drop its output
    and start again. Readers move to the new table once it is complete (it then has a
    ``_SUCCESS`` file). It can be the input of the next run, which changes nothing more.
    """
    raw = read_raw_messages(spark, tables_dir)
    words = spark.read.schema(WORDS).parquet(words_path).select(*[c.split()[0] for c in WORDS.split(", ")])
    write_daily(honour_notices(words, M.control_notices(raw), M.parse_posts(raw)), out_path)


def collected_words_maintenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the words collected from raw lines by minute, maintain them, and return what is kept."""
    work = work_path(spark, "words_maintenance")
    write_time_partitioned(raw_sentiment_backfill(spark, tables_dir), f"{work}/minutes")
    run_words_maintenance(spark, tables_dir, f"{work}/minutes", f"{work}/days")
    return spark.read.schema(WORDS).parquet(f"{work}/days")
