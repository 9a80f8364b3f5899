"""Aggregates over scored words: per post, author, tag, day, hour, cell and word.

Inputs are the collector's rows (one per word occurrence, lexicon repeats
included). Sums ignore nulls and become 0 when nothing is summed; means are
over non-null values and stay null when there are none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _score_aggs() -> list[Column]:
    return [
        F.count("*").alias("words"),
        F.coalesce(F.sum("negativo"), F.lit(0)).cast("long").alias("negative"),
        F.coalesce(F.sum("positivo"), F.lit(0)).cast("long").alias("positive"),
        F.avg("valencia_media").alias("valence"),
    ]


def tweet_sentiment(words: DataFrame) -> DataFrame:
    agg = words.groupBy("id").agg(
        *_score_aggs(), F.avg("alerta_media").alias("arousal"),
        F.count("valencia_media").alias("scored_words"))
    return agg.select("id", "words", "negative", "positive",
                      (F.col("positive") - F.col("negative")).alias("polarity"),
                      "valence", "arousal", "scored_words")


def user_sentiment(words: DataFrame) -> DataFrame:
    return words.groupBy("nome").agg(F.countDistinct("id").alias("posts"), *_score_aggs()) \
        .select("nome", "posts", "words", "negative", "positive", "valence")


def share_kind_sentiment(words: DataFrame) -> DataFrame:
    """Sentiment by day and ``kind`` of post."""
    return words.groupBy("dt", "kind").agg(F.countDistinct("id").alias("posts"), *_score_aggs())


def geo_sentiment_grid(words: DataFrame) -> DataFrame:
    located = words.where(~((F.col("latitude") == 0.0) & (F.col("longitude") == 0.0)))
    return located.groupBy(F.floor("latitude").try_cast("int").alias("cell_lat"),
                           F.floor("longitude").try_cast("int").alias("cell_lon")) \
        .agg(F.countDistinct("id").alias("posts"), *_score_aggs())


def unknown_words(words_with_hits: DataFrame) -> DataFrame:
    """Words neither lexicon knows, with occurrences and distinct posts (none cut off)."""
    unknown = words_with_hits.where(~F.col("_pol_hit") & ~F.col("_aff_hit"))
    return unknown.groupBy("palavra").agg(F.count("*").alias("occurrences"),
                                          F.countDistinct("id").alias("posts"))


def lexicon_coverage_daily(words_with_hits: DataFrame) -> DataFrame:
    pol, aff = F.col("_pol_hit"), F.col("_aff_hit")
    agg = words_with_hits.groupBy("dt").agg(
        F.count("*").alias("words"),
        F.count_if(pol).alias("polarity_hits"),
        F.count_if(aff).alias("affect_hits"),
        F.count_if(pol & aff).alias("both_hits"))
    return agg.select("dt", "words", "polarity_hits", "affect_hits", "both_hits",
                      (F.col("polarity_hits") / F.col("words")).alias("polarity_share"),
                      (F.col("affect_hits") / F.col("words")).alias("affect_share"))


def top_words_daily(words: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words of each day (ties by code point order).

    Counting is a partial aggregation per (day, word); the ranking window then
    only sees one row per distinct word of a day.
    """
    counts = words.where(F.col("dt").isNotNull()).groupBy("dt", "palavra") \
        .agg(F.count("*").alias("occurrences"))
    rank = F.row_number().over(Window.partitionBy("dt").orderBy(
        F.col("occurrences").desc(), F.col("palavra").asc()))
    return counts.withColumn("rank", rank).where(F.col("rank") <= k) \
        .select("dt", F.col("rank").cast("int"), "palavra", "occurrences")


def word_frequency_hourly(words: DataFrame) -> DataFrame:
    return words.where(F.col("dt").isNotNull()).groupBy("dt", "hour", "palavra").agg(
        F.count("*").alias("occurrences"), F.countDistinct("id").alias("posts"),
        F.avg("valencia_media").alias("valence"))


def hashtag_sentiment(post_tags: DataFrame, words: DataFrame) -> DataFrame:
    """Per tag: posts carrying it and the summed scores of those posts' words.

    Scores are first reduced to one row per post, so the tag join multiplies
    posts by tags, never words by tags.
    """
    per_post = words.groupBy("id").agg(
        F.count("*").alias("_w"), F.sum("negativo").alias("_neg"),
        F.sum("positivo").alias("_pos"), F.sum("valencia_media").alias("_vsum"),
        F.count("valencia_media").alias("_vn"))
    tags = post_tags.select("id", "tag").distinct()
    joined = tags.join(per_post, "id", "left")
    return joined.groupBy("tag").agg(
        F.count("*").alias("posts"),
        F.coalesce(F.sum("_w"), F.lit(0)).cast("long").alias("words"),
        F.coalesce(F.sum("_neg"), F.lit(0)).cast("long").alias("negative"),
        F.coalesce(F.sum("_pos"), F.lit(0)).cast("long").alias("positive"),
        (F.sum("_vsum") / F.sum("_vn")).alias("valence"))


def approx_distinct_words_daily(words: DataFrame, rsd: float = 0.02) -> DataFrame:
    agg = words.where(F.col("dt").isNotNull()).groupBy("dt").agg(
        F.count("*").alias("occurrences"),
        F.approx_count_distinct("palavra", rsd).alias("_d"))
    return agg.select("dt", "occurrences",
                      F.least("_d", "occurrences").cast("long").alias("distinct_words"))


def approx_valence_quantiles_daily(words: DataFrame, accuracy: int = 10_000) -> DataFrame:
    q = F.percentile_approx("valencia_media", [0.25, 0.5, 0.75], accuracy)
    agg = words.where(F.col("dt").isNotNull() & F.col("valencia_media").isNotNull()) \
        .groupBy("dt").agg(F.count("*").alias("n"), q.alias("_q"))
    return agg.select("dt", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p75"))


def lexicon_key_audit(lexicon: DataFrame, name: str, score_cols: list[str]) -> DataFrame:
    """Entries that can never match a cleaned token, or that are ambiguous.

    Reports without changing the lexicon. ``conflicting``: the rows of one
    key hold more than one distinct score tuple (nulls equal to nulls).
    """
    p = F.col("palavra")
    issue = (F.when(p.isNull(), F.lit("null"))
             .when(F.trim(p, F.lit(" ")) == "", F.lit("blank"))
             .when(p.rlike("^ | $"), F.lit("padded"))
             .when(p.rlike("[A-Z]") | (p != F.lower(p)), F.lit("upper"))
             .when(p.rlike(r"[^\x00-\x7F]"), F.lit("non_ascii"))
             .when(~p.rlike("^[a-z']{3,}$"), F.lit("not_token"))
             .when(F.col("rows") > 1, F.lit("repeated")))
    tuples = F.to_json(F.struct(*[F.col(c) for c in score_cols]), {"ignoreNullFields": "false"})
    per_key = lexicon.groupBy("palavra").agg(
        F.count("*").alias("rows"), F.countDistinct(tuples).alias("_tuples"))
    return per_key.select(F.lit(name).alias("lexicon"), "palavra", issue.alias("issue"),
                          "rows", (F.col("_tuples") > 1).alias("conflicting")) \
        .where(F.col("issue").isNotNull())



def sentiment_hourly(words: DataFrame) -> DataFrame:
    """Per creation hour: posts, scored words, polarity sums and mean valence and arousal."""
    return words.where(F.col("dt").isNotNull()).groupBy("dt", "hour").agg(
        F.countDistinct("id").alias("posts"), *_score_aggs(),
        F.avg("alerta_media").alias("arousal"))
