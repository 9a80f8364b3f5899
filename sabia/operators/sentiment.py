"""Word-level sentiment scoring against the polarity and affect lexicons.

One row per kept token occurrence. Stop words are removed with an
anti-join and both lexicons are attached with left joins. Spark's planner
broadcasts these lookups while they are small enough, and then scoring never
shuffles the posts, so hot words cannot skew it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sabia.functions.dates import time_buckets
from sabia.functions.text import tokenize
from sabia.operators.filters import track_filter, user_lang_filter
from sabia.operators.projections import compact_columns, created_ts

SCORE_COLUMNS = ["negativo", "positivo", "valencia_media", "alerta_media"]
OUTPUT_WORD_COLUMNS = ["palavra", *SCORE_COLUMNS]


def _check_names(columns: list[str]) -> None:
    clash = sorted(set(columns) & set(OUTPUT_WORD_COLUMNS))
    if clash:
        raise ValueError(f"input columns clash with the scored output: {clash}")


def explode_filtered_tokens(df: DataFrame, tokens: Column, stopwords: DataFrame,
                            keep: list[str]) -> DataFrame:
    """One row per token occurrence that is not a stop word (``palavra``).

    The token expression is passed straight to ``explode`` so Catalyst does not
    repeat it in an inferred non-empty filter.
    """
    words = df.select(*keep, F.explode(tokens).alias("palavra"))
    stops = stopwords.select(F.col("word").alias("_stop")).distinct()
    return words.join(stops, F.col("palavra") == F.col("_stop"), "left_anti")


def attach_scores(words: DataFrame, polarity: DataFrame, affect: DataFrame,
                  keep: list[str], hits: bool = False) -> DataFrame:
    """Left-join both lexicons on the exact word; repeated lexicon keys multiply rows.

    With ``hits`` the output also says whether each lexicon matched
    (``_pol_hit``, ``_aff_hit``), which null scores alone cannot tell.
    """
    pol = polarity.select(
        F.col("palavra").alias("_pk"), "negativo", "positivo")
    aff = affect.select(
        F.col("palavra").alias("_ak"), "valencia_media", "alerta_media")
    return (words
            .join(pol, F.col("palavra") == F.col("_pk"), "left")
            .join(aff, F.col("palavra") == F.col("_ak"), "left")
            .select(*keep, *OUTPUT_WORD_COLUMNS,
                    *([F.col("_pk").isNotNull().alias("_pol_hit"),
                       F.col("_ak").isNotNull().alias("_aff_hit")] if hits else [])))


def score_sentiment(df: DataFrame, text_col: str, polarity: DataFrame, affect: DataFrame,
                    stopwords: DataFrame) -> DataFrame:
    """Score every word of any text column; the text is not cleaned first.

    Output: the input columns in order, then ``palavra`` and the four scores.
    ``stopwords`` has one lower-cased ``word`` column (``stopword_set``).
    """
    keep = list(df.columns)
    _check_names(keep)
    words = explode_filtered_tokens(df, tokenize(F.col(text_col)), stopwords, keep)
    return attach_scores(words, polarity, affect, keep)


def collected_posts(statuses: DataFrame, terms: DataFrame, lang: str = "pt") -> DataFrame:
    """Posts the collector keeps: author profile language ``lang`` and a tracked term.

    The cheap language test runs first and reaches the Parquet scan as a
    nested-field filter; the regex term match runs on what is left.
    """
    return track_filter(user_lang_filter(statuses, lang), terms)


def sentiment_words(posts: DataFrame, polarity: DataFrame, affect: DataFrame,
                    stopwords: DataFrame, mode: str = "repaired",
                    extra: list[str] | None = None, hits: bool = False) -> DataFrame:
    """Compact each kept post, then score the tokens of its cleaned text.

    Adds ``dt``, ``hour``, ``batch_ms`` from the post's creation time.
    ``extra`` names input columns kept in front (e.g. ``seq``).
    """
    extra = extra or []
    compact = posts.select(*extra, *compact_columns(mode), created_ts().alias("_created"))
    keep = [*extra, "id", "createAt", "nome", "latitude", "longitude", "descricao", "_created"]
    words = explode_filtered_tokens(compact, tokenize(F.col("descricao")), stopwords, keep)
    scored = attach_scores(words, polarity, affect, keep, hits)
    dt, hour, minute_ms = time_buckets(F.col("_created"))
    return scored.select(*[c for c in keep if c != "_created"], *OUTPUT_WORD_COLUMNS,
                         dt.alias("dt"), hour.alias("hour"), minute_ms.alias("batch_ms"),
                         *(["_pol_hit", "_aff_hit"] if hits else []))


def text_pipeline(text_col: str, stopwords: list[str]):
    """The tokeniser and stop-word stages as a Spark ML pipeline.

    Adds ``words`` (runs of letters and apostrophes, at least three long,
    lower-cased) and ``filtered`` (``words`` without the stop words, compared
    without regard to case). The tokeniser rejects null text, so callers
    fill nulls with '' first. Equivalent to ``tokenize`` and
    ``remove_stopwords``; kept for ML workflows that chain more stages.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import RegexTokenizer, StopWordsRemover

    tokenizer = RegexTokenizer(inputCol=text_col, outputCol="words", pattern="[a-zA-Z']+",
                               gaps=False, minTokenLength=3, toLowercase=True)
    remover = StopWordsRemover(inputCol="words", outputCol="filtered", caseSensitive=False,
                               stopWords=list(stopwords))
    return Pipeline(stages=[tokenizer, remover])


def register_views(words: DataFrame, polarity: DataFrame, affect: DataFrame,
                   prefix: str = "") -> dict[str, str]:
    """Expose token rows and both lexicons to SQL; returns the view names."""
    names = {"words": f"{prefix}words", "polarity": f"{prefix}polarity_lexicon",
             "affect": f"{prefix}affect_lexicon"}
    words.createOrReplaceTempView(names["words"])
    polarity.createOrReplaceTempView(names["polarity"])
    affect.createOrReplaceTempView(names["affect"])
    return names


def score_views_sql(names: dict[str, str], input_cols: list[str]) -> str:
    """SQL that scores the registered token rows against both lexicons.

    Column names are quoted, so unusual input names survive.
    """
    cols = ", ".join(f"w.`{c}`" for c in input_cols)
    return (f"SELECT {cols}, w.palavra, p.negativo, p.positivo, a.valencia_media, "
            f"a.alerta_media FROM `{names['words']}` w "
            f"LEFT JOIN `{names['polarity']}` p ON w.palavra = p.palavra "
            f"LEFT JOIN `{names['affect']}` a ON w.palavra = a.palavra")
