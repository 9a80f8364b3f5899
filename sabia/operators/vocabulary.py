"""What the collected posts teach about words: negations, new lexicon entries, a polarity model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sabia.functions.text import tokenize
from sabia.operators.projections import compact_columns


def negation_context(posts: DataFrame, negations: DataFrame, stopwords: DataFrame, polarity: DataFrame,
                     affect: DataFrame) -> DataFrame:
    """How often each scored word directly follows a negation that the stop list removes.

    One row per word of either lexicon that occurs and is no stop word: ``occurrences``, ``negated``
    and its share, and the polarity scores that those negated words carry into the
    results. Neighbours are found while stop words still stand in their places.
    """
    stops = stopwords.select(F.col("word").alias("palavra")).distinct()
    removed = negations.select(F.lower("word").alias("before")).distinct() \
        .join(stops.toDF("before"), "before", "left_semi")
    flags = polarity.groupBy("palavra").agg(F.coalesce(F.sum("negativo"), F.lit(0)).alias("negative"),
                                            F.coalesce(F.sum("positivo"), F.lit(0)).alias("positive"))
    scored = flags.unionByName(affect.select("palavra").distinct().withColumns(
        {"negative": F.lit(0), "positive": F.lit(0)})) \
        .groupBy("palavra").agg(F.sum("negative").alias("negative"), F.sum("positive").alias("positive"))
    tokens = posts.select(*compact_columns()).select(tokenize(F.col("descricao")).alias("tokens"))
    pairs = tokens.select(F.posexplode("tokens").alias("at", "palavra"), "tokens") \
        .select("palavra", F.when(F.col("at") > 0, F.get("tokens", F.col("at") - 1)).alias("before"))
    # Counted by pair first, so that frequent words meet the lists once.
    counts = pairs.groupBy("palavra", "before").agg(F.count("*").alias("n")) \
        .join(removed.withColumn("_negation", F.lit(True)), "before", "left") \
        .groupBy("palavra").agg(F.sum("n").alias("occurrences"),
                                F.coalesce(F.sum(F.when(F.col("_negation"), F.col("n"))), F.lit(0))
                                .alias("negated"))
    return counts.join(scored, "palavra").join(stops, "palavra", "left_anti").select(
        "palavra", "occurrences", "negated", (F.col("negated") / F.col("occurrences")).alias("negated_share"),
        (F.col("negated") * F.col("negative")).cast("long").alias("negated_negative"),
        (F.col("negated") * F.col("positive")).cast("long").alias("negated_positive"))


def new_polarities(words: DataFrame, post_polarity: DataFrame, polarity: DataFrame) -> DataFrame:
    """A polarity for every collected word that the lexicon lacks, from the posts it stands in.

    ``lift`` compares how common the word is in positive posts and in negative ones; a
    word above 1 is positive, below 1 negative, and neither when both are exactly alike.
    """
    totals = post_polarity.agg(F.count_if(F.col("polarity") > 0), F.count_if(F.col("polarity") < 0)).first()
    positive, negative = int(totals[0]), int(totals[1])
    unknown = words.select("palavra", "id").distinct() \
        .join(polarity.select("palavra").distinct(), "palavra", "left_anti")
    counts = unknown.join(post_polarity.select("id", "polarity"), "id").groupBy("palavra").agg(
        F.count("*").alias("posts"), F.count_if(F.col("polarity") > 0).alias("positive_posts"),
        F.count_if(F.col("polarity") < 0).alias("negative_posts"))
    liked, disliked = F.col("positive_posts") + 1, F.col("negative_posts") + 1
    # Whole numbers decide, so that rounding can't.
    more, less = liked * (negative + 2), disliked * (positive + 2)
    return counts.select(
        "palavra", (more < less).cast("int").alias("negativo"), (more > less).cast("int").alias("positivo"),
        "posts", "positive_posts", "negative_posts",
        ((liked / (positive + 2)) / (disliked / (negative + 2))).alias("lift"))


def expanded_lexicon(polarity: DataFrame, candidates: DataFrame) -> DataFrame:
    """All rows of the polarity lexicon as they are, and the new words."""
    columns = ["palavra", "negativo", "positivo"]
    return polarity.select(columns).unionByName(candidates.select(columns))


def fit_polarity(words: DataFrame, labels: DataFrame) -> DataFrame:
    """``palavra, weight``: how much each word speaks for a positive post (naive Bayes).

    ``labels`` has ``id, positive`` for the posts to learn from. The row without a word
    has what speaks for a positive post before any word is read, and ``unseen`` words weigh nothing.
    """
    posts = labels.agg(F.count_if("positive"), F.count_if(~F.col("positive"))).first()
    positive, negative = int(posts[0]), int(posts[1])
    seen = words.select("id", "palavra").distinct().join(labels, "id").groupBy("palavra").agg(
        F.count_if("positive").alias("liked"), F.count_if(~F.col("positive")).alias("disliked"))
    weight = F.log((F.col("liked") + 1) / (positive + 2)) - F.log((F.col("disliked") + 1) / (negative + 2))
    prior = F.log(F.lit((positive + 1) / (negative + 1)))
    return seen.select("palavra", weight.alias("weight")).unionByName(
        words.sparkSession.range(1).select(F.lit(None).cast("string").alias("palavra"), prior.alias("weight")))


def score_polarity(words: DataFrame, model: DataFrame) -> DataFrame:
    """``id, score``: the probability that each post is positive, by a fitted model."""
    prior = model.where("palavra IS NULL").first()["weight"]
    return words.select("id", "palavra").distinct().join(model, "palavra", "left").groupBy("id").agg(
        (1 / (1 + F.exp(-(F.lit(prior) + F.coalesce(F.sum("weight"), F.lit(0.0)))))).alias("score"))


def client_name(source: Column) -> Column:
    """The text of a client's anchor tag, or all of ``source`` when it is none."""
    name = F.regexp_extract(source, "(?s)^[^>]*>([^<]*)<", 1)
    return F.when(source.rlike("(?s)^[^>]*>[^<]*<"), name).otherwise(source)


def client_sentiment(words: DataFrame) -> DataFrame:
    """Posts, authors, distinct texts and word scores of each posting client.

    ``words`` are scored words with the ``source`` and ``author`` of their post. Many posts of few
    authors with few texts point to a bot. Everything is counted by post first, which
    spreads a client that most posts come from.
    """
    by_post = words.withColumn("client", client_name(F.col("source"))) \
        .groupBy("client", "id", "author", "descricao").agg(
            F.count("*").alias("words"), F.sum("negativo").alias("negative"),
            F.sum("positivo").alias("positive"), F.sum("valencia_media").alias("_valence"),
            F.count("valencia_media").alias("_valences"), F.sum("alerta_media").alias("_arousal"),
            F.count("alerta_media").alias("_arousals"))
    mean = lambda total, n: F.sum(total) / F.nullif(F.sum(n), F.lit(0))
    return by_post.groupBy("client").agg(
        F.countDistinct("id").alias("posts"), F.countDistinct("author").alias("authors"),
        F.countDistinct("descricao").alias("texts"), F.sum("words").alias("words"),
        F.coalesce(F.sum("negative"), F.lit(0)).alias("negative"),
        F.coalesce(F.sum("positive"), F.lit(0)).alias("positive"),
        mean("_valence", "_valences").alias("valence"), mean("_arousal", "_arousals").alias("arousal"))
