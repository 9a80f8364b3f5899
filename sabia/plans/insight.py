"""Jobs that tune the collector and follow its posts: lexicon growth, clients, spread, influence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sabia.operators import reach, tracking, vocabulary
from sabia.operators.filters import inline_terms
from sabia.operators.graph import influence
from sabia.operators.posts import hashtag_trends_hourly, mention_graph_edges
from sabia.operators.projections import created_ts
from sabia.operators.sentiment import collected_posts, sentiment_words
from sabia.operators.word_stats import share_kind_sentiment, tweet_sentiment
from sabia.plans.sentiment import load_stopwords, load_terms, sentiment_backfill
from sabia.session import work_path
from sabia.sinks.files import write_table
from sabia.sources.tables import (read_affect_lexicon, read_polarity_lexicon, read_statuses, read_table)


def negation_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What dropping negations costs the scores, per scored word."""
    return vocabulary.negation_context(
        collected_posts(read_statuses(spark, tables_dir), load_terms(spark, tables_dir)),
        read_table(spark, tables_dir, "negations"), load_stopwords(spark, tables_dir),
        read_polarity_lexicon(spark, tables_dir), read_affect_lexicon(spark, tables_dir))


def sentiment_by_source_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word sentiment of each posting client, with its authors and texts, to spot bots."""
    posts = collected_posts(read_statuses(spark, tables_dir), load_terms(spark, tables_dir)) \
        .withColumn("author", F.col("user.id"))
    return vocabulary.client_sentiment(sentiment_words(
        posts, read_polarity_lexicon(spark, tables_dir), read_affect_lexicon(spark, tables_dir),
        load_stopwords(spark, tables_dir), extra=["source", "author"]))


def run_lexicon_expansion(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """Write the polarity lexicon with all new words to ``out_path``; return the new words.

    The scored words are stored once, as they count twice: by post and by word.
    """
    words, polarity = _stored_words(spark, tables_dir), read_polarity_lexicon(spark, tables_dir)
    candidates = vocabulary.new_polarities(words, tweet_sentiment(words), polarity).checkpoint()
    write_table(vocabulary.expanded_lexicon(polarity, candidates), out_path)
    return candidates


def expand_polarity_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polarities for collected words that the lexicon lacks; also writes the expanded lexicon."""
    return run_lexicon_expansion(spark, tables_dir, work_path(spark, "expanded_lexicon"))


def run_polarity_training(words: DataFrame, model_path: str) -> None:
    """Learn from the posts with a clear lexicon polarity, held-out ones apart, and store the model."""
    labels = tweet_sentiment(words).where("polarity <> 0 AND id % 5 <> 0") \
        .select("id", (F.col("polarity") > 0).alias("positive"))
    write_table(vocabulary.fit_polarity(words, labels), model_path)


def learn_post_polarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each collected post is positive, also where the lexicon doesn't tell."""
    words, model_path = _stored_words(spark, tables_dir), work_path(spark, "polarity_model")
    run_polarity_training(words, model_path)
    return tweet_sentiment(words).join(
        vocabulary.score_polarity(words, spark.read.parquet(model_path)), "id").select(
            "id", (F.col("id") % 5 == 0).alias("held_out"), F.signum("polarity").cast("int").alias("actual"),
            F.when(F.col("score") >= 0.5, 1).otherwise(-1).alias("predicted"), "score")


def _stored_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = work_path(spark, "words")
    write_table(sentiment_backfill(spark, tables_dir), path)
    return spark.read.parquet(path)


def _both_feeds(spark: SparkSession, tables_dir: str, *columns) -> DataFrame:
    """Deliveries of both feed versions; the earlier version comes first on a tie."""
    first, later = (read_table(spark, tables_dir, name).select("id", "received_at", *columns)
                    for name in ("statuses", "later_statuses"))
    return first.withColumn("version", F.lit(1)).unionByName(later.withColumn("version", F.lit(2)))


def author_lang_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts whose profile language changes, with the posts that the language filter loses."""
    posts = _both_feeds(spark, tables_dir, F.col("user.id").alias("user_id"), F.col("user.lang").alias("lang"))
    return reach.language_drift(reach.first_deliveries(posts))


def repost_cascades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each original post spread through reposts and quotes."""
    shares = read_table(spark, tables_dir, "later_statuses").select(
        "id", "received_at", F.col("user.id").alias("user_id"), "retweeted_status_id", "quoted_status_id")
    return reach.repost_cascades(reach.first_deliveries(shares), _both_feeds(spark, tables_dir))


def mention_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts by influence: a mention counts more from an influential account."""
    edges = mention_graph_edges(read_statuses(spark, tables_dir)).toDF("src", "dst", "weight")
    return influence(edges).select(F.col("node").alias("user_id"), "influence",
                                   F.col("links_in").alias("mentioned_by"))


def tracked_term_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily reach and sentiment of each tracked term, to compare subjects and find idle terms.

    The kept posts are stored once, as they are matched and scored.
    """
    terms = inline_terms(load_terms(spark, tables_dir))
    path = work_path(spark, "tracked_posts")
    write_table(reach.first_deliveries(collected_posts(read_statuses(spark, tables_dir), terms)), path)
    posts = spark.read.parquet(path)
    words = sentiment_words(posts, read_polarity_lexicon(spark, tables_dir),
                            read_affect_lexicon(spark, tables_dir), load_stopwords(spark, tables_dir))
    return tracking.term_report(posts.select(
        "id", F.to_date(created_ts()).alias("dt"), F.col("user.id").alias("author"), "text"), words, terms)


def track_term_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words to add to the watch list, with the posts that each would bring."""
    posts = reach.first_deliveries(read_statuses(spark, tables_dir).select("id", "received_at", "text"))
    return tracking.term_suggestions(posts, inline_terms(load_terms(spark, tables_dir)),
                                     load_stopwords(spark, tables_dir))


def hashtag_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which a hashtag is used far more than in the day before."""
    return tracking.hashtag_bursts(hashtag_trends_hourly(read_statuses(spark, tables_dir)).checkpoint()
                                   .drop("occurrences"))


def repost_split_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily word sentiment of original posts, reposts and quotes apart."""
    kind = F.when(F.col("retweeted_status_id").isNotNull(), "retweet") \
        .when(F.col("quoted_status_id").isNotNull(), "quote").otherwise("original")
    posts = collected_posts(read_table(spark, tables_dir, "later_statuses"), load_terms(spark, tables_dir))
    return share_kind_sentiment(sentiment_words(
        posts.withColumn("kind", kind), read_polarity_lexicon(spark, tables_dir),
        read_affect_lexicon(spark, tables_dir), load_stopwords(spark, tables_dir), extra=["kind"]))
