"""Row filters of the feed: tracked terms, followed accounts and languages."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sabia.functions.text import fold_accents, word_tokens

_TRACK_FLAG = "_tracked"


def normalized_terms(terms: DataFrame) -> DataFrame:
    """Terms folded like post text: decomposed, non-ASCII deleted, lower-cased."""
    return terms.select(F.lower(fold_accents(F.col("term"))).alias("term"))


def term_words(term: str | None) -> list[str]:
    """Words of a normalised term (split at spaces, empty words ignored)."""
    return [w for w in (term or "").split(" ") if w]


def term_key(words: list[str]) -> str:
    """What terms of the same words share, whatever the order and repeats of their words."""
    return " ".join(sorted(set(words)))


def _one_of(strings: set[str]) -> Column:
    """A lambda that looks its argument up in a hash set. The strings hold no quotes or backslashes."""
    return F.expr("x -> x IN (" + ", ".join(f"'{s}'" for s in sorted(strings)) + ")")


def matched_terms(text: Column, term_list: list[str]) -> Column:
    """The ``term_key`` of every listed term whose words are all among the text's tokens.

    A word that starts with # or @ is met only by that token, a bare word also by its # and @ forms.

    The text's words are looked up in a hash set of all term words, and those
    found (usually none) are put together word by word, keeping only what some
    term begins with. So the work depends on the words found, not on the number of terms.
    """
    keys = {term_key(words) for words in map(term_words, term_list)
            # a word with other characters can never be a whole token
            if words and all(re.fullmatch(r"[#@]?\w+", w, flags=re.ASCII) for w in words)}
    if not keys:
        return F.array().cast("array<string>")
    words = {w for key in keys for w in key.split(" ")}
    found = F.array_distinct(F.filter(word_tokens(text, any(w[0] in "#@" for w in words)),
                                      lambda w: w.isNotNull()))
    found = F.call_function("filter", found, _one_of(words))
    longest = max(key.count(" ") for key in keys) + 1
    if longest == 1:
        return found
    starts = {" ".join(key.split(" ")[:n + 1]) for key in keys for n in range(key.count(" ") + 1)}

    def longer(reached: Column, words: Column) -> Column:
        joined = F.flatten(F.transform(reached, lambda start: F.transform(
            words, lambda w: F.concat(start, F.lit(" "), w))))
        return F.array_union(reached, F.call_function("filter", joined, _one_of(starts)))

    # A one-element array binds the words found to a name, so they are worked out once a row.
    reached = F.flatten(F.transform(F.array(found), lambda words: F.aggregate(
        F.sequence(F.lit(2), F.lit(longest)), F.call_function("filter", words, _one_of(starts)),
        lambda reached, _: longer(reached, words))))
    return F.call_function("filter", reached, _one_of(keys))


def track_condition(text: Column, term_list: list[str]) -> Column:
    """True when, for some term, every word of it is among the text's tokens."""
    return F.size(matched_terms(text, term_list)) > 0


def inline_terms(terms: DataFrame) -> list[str]:
    """Normalised terms as a Python list."""
    return [r["term"] for r in normalized_terms(terms).collect()]


def with_track_flag(df: DataFrame, terms: DataFrame | list[str],
                    text_col: str = "text") -> DataFrame:
    """Add a boolean ``_tracked`` column: does the text match any tracked term.

    ``terms`` is a DataFrame with a ``term`` column, or a list already made
    by ``inline_terms`` (so a stream can read its watch list once).
    """
    term_list = terms if isinstance(terms, list) else inline_terms(terms)
    return df.withColumn(_TRACK_FLAG, F.coalesce(track_condition(F.col(text_col), term_list),
                                                 F.lit(False)))


def track_filter(df: DataFrame, terms: DataFrame | list[str],
                 text_col: str = "text") -> DataFrame:
    """Keep posts whose text matches any tracked term (each row once)."""
    flagged = with_track_flag(df, terms, text_col)
    return flagged.where(F.col(_TRACK_FLAG)).drop(_TRACK_FLAG)


def follow_filter(df: DataFrame, followed: DataFrame, terms: DataFrame | None = None,
                  user_id: Column | None = None, text_col: str = "text") -> DataFrame:
    """Keep posts by followed accounts, or matching tracked terms when given.

    Followed accounts are de-duplicated and left-joined (broadcast when
    bounded), so a post is kept at most once however often its author is
    listed and whether it also matches terms.
    """
    user_id = F.col("user.id") if user_id is None else user_id
    ids = (followed.select(F.col("user_id").alias("_fid")).where(F.col("_fid").isNotNull())
           .distinct().withColumn("_followed", F.lit(True)))
    joined = df.join(ids, user_id == F.col("_fid"), "left").drop("_fid")
    keep = F.col("_followed").isNotNull()
    if terms is not None:
        joined = with_track_flag(joined, terms, text_col)
        keep = keep | F.col(_TRACK_FLAG)
        return joined.where(keep).drop("_followed", _TRACK_FLAG)
    return joined.where(keep).drop("_followed")


def tweet_lang_filter(df: DataFrame, langs: list[str] | tuple[str, ...] = ("pt",)) -> DataFrame:
    """Keep posts whose detected post language is listed (exact, case-sensitive)."""
    return df.where(F.col("lang").isin(list(langs)))


def user_lang_filter(df: DataFrame, lang: str = "pt") -> DataFrame:
    """Keep posts whose author's profile language equals ``lang`` exactly."""
    return df.where(F.col("user.lang") == F.lit(lang))
