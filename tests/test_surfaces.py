"""Other ways in and out: text-file lookups, Kafka records, ML pipeline, SQL views."""

from __future__ import annotations

import collections
import datetime

from pyspark.sql import functions as F

from sabia.functions.text import remove_stopwords, tokenize
from sabia.operators.sentiment import (explode_filtered_tokens, register_views, score_sentiment,
                                       score_views_sql, text_pipeline)
from sabia.sources.lookups import read_stopwords_text, read_watchlist_text
from sabia.sources.tables import kafka_lines


def test_text_file_lookups(spark, scratch):
    with open(f"{scratch}/watch.txt", "w") as f:
        f.write("a,b\nc, d,\n")
    with open(f"{scratch}/stop.txt", "w") as f:
        f.write("Que\nque\n de \n")
    terms = [(r.pos, r.term) for r in read_watchlist_text(spark, f"{scratch}/watch.txt")
             .orderBy("pos").collect()]
    assert terms == [(0, "a"), (1, "bc"), (2, " d")]
    assert sorted(r.word for r in read_stopwords_text(spark, f"{scratch}/stop.txt").collect()) \
        == [" de ", "que"]


def test_kafka_records_become_lines(spark):
    ts = datetime.datetime(2026, 3, 2, 12, 0, 0)
    records = spark.createDataFrame(
        [(None, bytearray(b'{"limit":{"track":3}}'), "feed", 0, 7, ts),
         (None, bytearray(b"{}"), "feed", 2, 7, ts)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    rows = kafka_lines(records).orderBy("seq").collect()
    assert [r.value for r in rows] == ['{"limit":{"track":3}}', "{}"]
    assert rows[0].seq == 7 and rows[1].seq == (2 << 43) + 7


def test_ml_pipeline_equals_column_functions(spark, small_dir):
    stops = [r.word for r in spark.read.parquet(f"{small_dir}/stopwords.parquet").collect()]
    texts = spark.read.parquet(f"{small_dir}/statuses.parquet") \
        .select(F.coalesce("text", F.lit("")).alias("t"))
    fitted = text_pipeline("t", stops).fit(texts).transform(texts)
    cols = texts.select(tokenize(F.col("t")).alias("words")) \
        .select("words", remove_stopwords(F.col("words"), stops).alias("filtered"))
    assert collections.Counter((tuple(r.words), tuple(r.filtered)) for r in
                               fitted.select("words", "filtered").collect()) == \
        collections.Counter((tuple(r.words), tuple(r.filtered)) for r in cols.collect())


def test_sql_views_score_like_dataframes(spark, small_dir):
    posts = spark.read.parquet(f"{small_dir}/statuses.parquet").select(
        "id", F.col("text").alias("odd name"))
    pol = spark.read.parquet(f"{small_dir}/polarity_lexicon.parquet")
    aff = spark.read.parquet(f"{small_dir}/affect_lexicon.parquet")
    stops = spark.read.parquet(f"{small_dir}/stopwords.parquet").select(F.lower("word").alias("word"))
    words = explode_filtered_tokens(posts, tokenize(F.col("`odd name`")), stops, ["id", "odd name"])
    names = register_views(words, pol, aff, prefix="t_")
    via_sql = spark.sql(score_views_sql(names, ["id", "odd name"]))
    via_df = score_sentiment(posts, "odd name", pol, aff, stops)
    assert collections.Counter(tuple(r) for r in via_sql.collect()) == \
        collections.Counter(tuple(r) for r in via_df.collect())
