"""Watch list and stop list loaders.

Both lists are small configuration files, whatever the size of the feed, so
the jobs write their words into expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def watchlist_terms(lines: DataFrame) -> DataFrame:
    """Tracked terms from the watch-list lines: ``pos int, term string``.

    Lines are concatenated in ``line_no`` order with nothing between them (a
    line break is not a separator), split at every comma, and trailing empty
    pieces are dropped. Pieces keep their spaces and case. The list is one
    small configuration file, so gathering it into a single row is bounded.
    """
    joined = lines.agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))),
                        lambda x: x["line"]),
            "").alias("s"))
    trimmed = F.regexp_replace("s", ",+$", "")
    pieces = F.when(F.col("s").rlike("^,+$"), F.array().cast("array<string>")) \
        .otherwise(F.split(trimmed, ",", -1))
    return joined.select(F.posexplode(pieces).alias("pos", "term")) \
        .select(F.col("pos").cast("int"), "term")


def stopword_set(lines: DataFrame) -> DataFrame:
    """The stop list: distinct lower-cased words, spaces kept (``word string``)."""
    return lines.select(F.lower("word").alias("word")).where(F.col("word").isNotNull()).distinct()


def read_watchlist_text(spark, path: str) -> DataFrame:
    """Tracked terms from a plain comma-separated text file (``pos, term``).

    The whole file is read as one value and its line breaks are deleted, so
    a line break is not a separator, exactly as for the table form.
    """
    whole = spark.read.text(path, wholetext=True) \
        .select(F.regexp_replace("value", "\r\n|\n|\r", "").alias("line"))
    return watchlist_terms(whole.select(F.lit(1).alias("line_no"), "line"))


def read_stopwords_text(spark, path: str) -> DataFrame:
    """The stop list from a text file with one word per line (``word``)."""
    return stopword_set(spark.read.text(path).select(F.col("value").alias("word")))
