"""What each tracked term brings in, and which words are worth tracking too."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sabia.functions.text import word_tokens
from sabia.operators.filters import matched_terms, term_key, term_words, track_condition


def term_report(posts: DataFrame, words: DataFrame, term_list: list[str]) -> DataFrame:
    """Daily reach and sentiment of every term, with zeros where it has no post.

    ``posts`` has ``id, dt, author, text``, one row per post, and ``words`` the scored words of
    these posts. A post counts fully for every term that it matches; ``only_posts`` are those that
    no other term brought in. Terms of the same words in another order are terms of their own.
    """
    names = sorted({" ".join(term_words(term)) for term in term_list} - {""})
    alike: dict[str, list[str]] = {}
    for name in names:
        alike.setdefault(term_key(name.split(" ")), []).append(name)
    keys = posts.sparkSession.createDataFrame(
        [(key, name, len(same) == 1) for key, same in alike.items() for name in same],
        "key string, term string, alone boolean")
    scores = words.groupBy("id").agg(
        F.count("*").alias("words"), F.sum("negativo").alias("negative"), F.sum("positivo").alias("positive"),
        F.sum("valencia_media").alias("valence"), F.count("valencia_media").alias("valued"))
    matches = posts.withColumn("keys", matched_terms(F.col("text"), term_list)).join(scores, "id", "left") \
        .select("*", F.explode("keys").alias("key")).join(keys, "key") \
        .withColumn("only", F.col("alone") & (F.size("keys") == 1))
    # One row without a post for every term and day, so that no pair is missing.
    every = posts.select("dt").distinct().select(
        "dt", F.explode(F.from_json(F.lit(json.dumps(names)), "array<string>")).alias("term"))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name)
    return matches.select("dt", "term", "id", "only", "author", *scores.columns[1:]) \
        .unionByName(every, allowMissingColumns=True).groupBy("dt", "term").agg(
            F.count("id").alias("posts"), F.count_if("only").alias("only_posts"),
            F.countDistinct("author").alias("authors"), total("words"), total("negative"), total("positive"),
            F.try_divide(F.sum("valence"), F.sum("valued")).alias("valence"))


def term_suggestions(posts: DataFrame, term_list: list[str], stopwords: DataFrame) -> DataFrame:
    """Words that mark tracked posts but are not tracked, with the posts that each would bring.

    ``posts`` has one row per post with its ``text``. ``strength`` is above 0 for words that are more
    frequent in tracked posts than in all, and grows with the evidence for it.
    """
    flagged = posts.select(
        F.coalesce(track_condition(F.col("text"), term_list), F.lit(False)).alias("tracked"),
        F.array_distinct(word_tokens(F.col("text"), marked=False)).alias("words"))
    sizes = flagged.agg(F.count("*").alias("n"), F.count_if("tracked").alias("t")).first()
    known = {word.lstrip("#@") for term in term_list for word in term_words(term)}
    left_out = stopwords.select("word").union(
        posts.sparkSession.createDataFrame([(word,) for word in known], "word string"))
    n, t = float(sizes["n"]), float(sizes["t"])
    return flagged.select("tracked", F.explode("words").alias("word")) \
        .groupBy("word").agg(F.count("*").alias("posts"), F.count_if("tracked").alias("tracked_posts")) \
        .where("tracked_posts > 0").join(left_out, "word", "left_anti") \
        .withColumn("strength", (F.col("tracked_posts") * n - F.col("posts") * t)
                    / F.sqrt(F.col("posts") * t * n))


def hashtag_bursts(hourly: DataFrame, least: float = 2.0) -> DataFrame:
    """Hours in which a tag is used at least ``least`` times as often as in the day before.

    ``hourly`` has ``hour_start, tag, posts`` and is read twice. The first day has no full day before it.
    """
    start = hourly.agg(F.min("hour_start") + F.expr("INTERVAL 24 HOURS")).scalar()
    before = F.expr("""coalesce(sum(posts) OVER (PARTITION BY tag ORDER BY hour_start
        RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING), 0)""")
    return hourly.select("hour_start", "tag", "posts", before.alias("before")) \
        .withColumn("score", 24 * F.col("posts") / (F.col("before") + 24.0)) \
        .where((F.col("score") >= least) & (F.col("hour_start") >= start))
