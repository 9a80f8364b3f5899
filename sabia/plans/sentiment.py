"""The sentiment collector as a batch job, and the text queries over posts.

Each function takes a session and the folder holding the tables and returns
a DataFrame; ``run_*`` functions also write their result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sabia.functions import text as T
from sabia.operators.projections import compact_tweets as _compact
from sabia.operators.sentiment import collected_posts, score_sentiment as _score
from sabia.operators.sentiment import sentiment_words
from sabia.sinks.files import write_time_partitioned
from sabia.sources.lookups import (stopword_set, watchlist_terms)
from sabia.sources.tables import (read_affect_lexicon, read_polarity_lexicon,
                                  read_statuses, read_stopword_lines, read_watchlist_lines)


def load_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return watchlist_terms(read_watchlist_lines(spark, tables_dir))


def load_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stopword_set(read_stopword_lines(spark, tables_dir))


def sentiment_backfill(spark: SparkSession, tables_dir: str, mode: str = "repaired") -> DataFrame:
    """Batch collector: tracked posts by 'pt' authors, cleaned, tokenised, scored per word."""
    posts = collected_posts(read_statuses(spark, tables_dir), load_terms(spark, tables_dir))
    return sentiment_words(posts, read_polarity_lexicon(spark, tables_dir),
                           read_affect_lexicon(spark, tables_dir),
                           load_stopwords(spark, tables_dir), mode)


def run_sentiment_backfill(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Write the backfill as Parquet partitioned by dt, hour and batch_ms."""
    write_time_partitioned(sentiment_backfill(spark, tables_dir), out_path)


def score_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word scores of raw (uncleaned) post text: one row per kept token occurrence."""
    posts = read_statuses(spark, tables_dir).select("id", "received_at", "text")
    return _score(posts, "text", read_polarity_lexicon(spark, tables_dir),
                  read_affect_lexicon(spark, tables_dir), load_stopwords(spark, tables_dir))


def _text_query(spark: SparkSession, tables_dir: str, name: str, expr) -> DataFrame:
    return read_statuses(spark, tables_dir).select(
        "id", "received_at", expr(F.col("text")).alias(name))


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _text_query(spark, tables_dir, "cleaned", T.clean_text)


def clean_text_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _text_query(spark, tables_dir, "cleaned", lambda c: T.clean_text(c, "as_written"))


def decode_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _text_query(spark, tables_dir, "decoded", T.decode_entities)


def strip_control_chars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _text_query(spark, tables_dir, "stripped", T.strip_control_chars)


def strip_markup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _text_query(spark, tables_dir, "stripped", T.strip_markup)


def fold_accents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _text_query(spark, tables_dir, "folded", T.fold_accents)


def tokenize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _text_query(spark, tables_dir, "tokens", lambda c: T.tokenize(T.clean_text(c)))


def with_filtered_tokens(df: DataFrame, tokens_col: str, stopwords: DataFrame,
                         out_col: str = "filtered") -> DataFrame:
    """Add ``out_col``: the token array without stop words, order and repeats kept."""
    stops = [r["word"] for r in stopwords.collect()]
    return df.withColumn(out_col, T.remove_stopwords(F.col(tokens_col), stops))


def remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post's tokens without stop words, order and repeats kept."""
    tokens = _text_query(spark, tables_dir, "_tokens", lambda c: T.tokenize(T.clean_text(c)))
    return with_filtered_tokens(tokens, "_tokens", load_stopwords(spark, tables_dir)) \
        .select("id", "received_at", "filtered")


def token_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact posts plus their ``words`` and stop-word-free ``filtered`` arrays."""
    compact = _compact(read_statuses(spark, tables_dir))
    words = compact.select("*", T.tokenize(F.col("descricao")).alias("words"))
    return with_filtered_tokens(words, "words", load_stopwords(spark, tables_dir))


def compact_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _compact(read_statuses(spark, tables_dir))


def read_watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_terms(spark, tables_dir)


def read_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_stopwords(spark, tables_dir)


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the queries above return. Times are turned into UTC wall-clock values.

def _sql_literal(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _decode_sql(col: str) -> str:
    out = col
    for pattern, replacement in T.entity_rules():
        out = f"replace({out}, {_sql_literal(pattern)}, {_sql_literal(replacement)})"
    return out


def fold_sql(col: str) -> str:
    return f"regexp_replace(strip_accents({col}), '[^\\x00-\\x7F]', '', 'g')"


def clean_sql(col: str) -> str:
    control = f"regexp_replace({_decode_sql(col)}, '\\p{{C}}', '', 'g')"
    markup = (f"regexp_replace(regexp_replace({control}, '<a [^>]+>[^<]*</a>', '', 'g'), "
              "'<[^>]*>', '', 'g')")
    return f"lower({fold_sql(markup)})"


FEED_TIME_SQL = "try_strptime({col}, '%a %b %d %H:%M:%S %z %Y') AT TIME ZONE 'UTC'"

READ_STOPWORDS_SQL = "SELECT DISTINCT lower(word) AS word FROM stopwords WHERE word IS NOT NULL"

READ_WATCHLIST_SQL = """
WITH joined AS (SELECT rtrim(string_agg(line, '' ORDER BY line_no), ',') AS s FROM watchlist),
parts AS (SELECT string_split(s, ',') AS p FROM joined WHERE s <> '')
SELECT CAST(i - 1 AS INTEGER) AS pos, p[i] AS term FROM parts, range(1, len(p) + 1) AS t(i)
"""

FOLD_ACCENTS_SQL = (f"SELECT id, received_at AT TIME ZONE 'UTC' AS received_at, "
                    f"{fold_sql('text')} AS folded FROM statuses")

CLEAN_TEXT_SQL = (f"SELECT id, received_at AT TIME ZONE 'UTC' AS received_at, "
                  f"{clean_sql('text')} AS cleaned FROM statuses")

SENTIMENT_BACKFILL_SQL = f"""
WITH terms AS ({READ_WATCHLIST_SQL}),
term_words AS (
  SELECT DISTINCT pos AS tid, w AS word
  FROM terms, unnest(string_split(lower({fold_sql('term')}), ' ')) AS u(w) WHERE w <> ''),
term_sizes AS (SELECT tid, count(*) AS n FROM term_words GROUP BY tid),
accepted AS (
  SELECT tid, word, word AS tok FROM term_words
  UNION ALL SELECT tid, word, '#' || word FROM term_words WHERE left(word, 1) NOT IN ('#', '@')
  UNION ALL SELECT tid, word, '@' || word FROM term_words WHERE left(word, 1) NOT IN ('#', '@')),
posts AS (SELECT row_number() OVER () AS rid, * FROM statuses WHERE "user".lang = 'pt'),
tokens AS (
  SELECT DISTINCT rid, unnest(regexp_extract_all(lower({fold_sql('text')}), '[#@]?\\w+')) AS tok
  FROM posts),
matched AS (
  SELECT DISTINCT t.rid FROM tokens t JOIN accepted a ON t.tok = a.tok
  JOIN term_sizes s ON s.tid = a.tid
  GROUP BY t.rid, a.tid, s.n HAVING count(DISTINCT a.word) = s.n),
compact AS (
  SELECT id, {FEED_TIME_SQL.format(col='created_at')} AS ts, "user".screen_name AS nome,
         coalesce(geo.coordinates[1], 0.0) AS latitude,
         coalesce(geo.coordinates[2], 0.0) AS longitude, {clean_sql('text')} AS descricao
  FROM posts WHERE rid IN (SELECT rid FROM matched)),
words AS (
  SELECT *, unnest(regexp_extract_all(descricao, '[a-z'']{{3,}}')) AS palavra FROM compact)
SELECT w.id, strftime(w.ts, '%d/%m/%Y %H:%M:%S') AS "createAt", w.nome, w.latitude, w.longitude,
       w.descricao, w.palavra, p.negativo, p.positivo, a.valencia_media, a.alerta_media,
       CAST(w.ts AS DATE) AS dt, CAST(hour(w.ts) AS INTEGER) AS hour,
       epoch_ms(date_trunc('minute', w.ts)) AS batch_ms
FROM words w
LEFT JOIN polarity_lexicon p ON p.palavra = w.palavra
LEFT JOIN affect_lexicon a ON a.palavra = w.palavra
WHERE w.palavra NOT IN (SELECT lower(word) FROM stopwords WHERE word IS NOT NULL)
"""
