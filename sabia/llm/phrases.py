"""Mine phrases whose words stand together more often than chance has it.

Counting every phrase of a corpus would shuffle most of them for nothing, as nearly
all are rare. So the corpus is cut into shards that a task can hold. A phrase that
is frequent in the whole corpus must be frequent in some shard, in proportion to the
shard's size. Each shard is mined completely at its own lower bound, level by level:
a phrase can only be frequent if its first and its last words are. The phrases found
anywhere are then counted exactly in all shards. A task adds up the counts of its shards
before it sends them on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sabia.llm.common import saved, small_batches, small_side, written

LONGEST = 5
SHARD_WORDS = 3_000_000
MAX_HELD = 5_000_000  # candidates of 8 bytes that a task may hold
MAX_SUMMED = 1_000_000  # rows that a task holds to add up their counts
_PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_BREAK = b"\xff"  # stands in no UTF-8 text
_TABLE = bytes.maketrans(_PIECE_ENDS, _BREAK * len(_PIECE_ENDS))

# Chooses the phrases to keep from their codes and counts.
Rule = Callable[[np.ndarray, np.ndarray], np.ndarray]


def words_of(texts: list[bytes]) -> list[bytes]:
    """The words of the texts, A-Z lower-cased, with a break after each piece and text."""
    return _BREAK.join([*texts, b""]).lower().translate(_TABLE).replace(_BREAK, b" \xff ").split()


def mine(words: list[bytes], keep: Rule, longest: int = LONGEST
         ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each length: the kept phrases' codes, counts and a place where each starts.

    A longer phrase is looked at only if its first and its last words were kept. Within
    ``words`` phrases are told apart exactly; codes are 64-bit hashes.
    """
    word, distinct = pd.factorize(np.array(words, object))
    codes = pd.util.hash_array(distinct, categorize=False)
    single, last_codes = word.astype(np.int64), codes
    phrase, starts = single, np.arange(len(words))
    count = np.bincount(phrase, minlength=len(distinct))
    first = np.zeros(len(distinct), np.int64)
    first[phrase[::-1]] = starts[::-1]
    kept = keep(codes, count) & (distinct != _BREAK)
    for length in range(1, longest + 1):
        if length > 1:
            # ``at`` has the places in ``phrase`` whose right neighbour was kept too.
            at = np.flatnonzero(alive[:-1] & alive[1:] & (starts[1:] == starts[:-1] + 1))
            starts = starts[at]
            pair = phrase[at] * len(distinct) + single[starts + length - 1]
            pairs, first, phrase, count = np.unique(
                pair, return_index=True, return_inverse=True, return_counts=True)
            first = starts[first]
            codes = (codes[pairs // len(distinct)] * np.uint64(0x9E3779B97F4A7C15)) \
                ^ last_codes[pairs % len(distinct)]
            codes ^= codes >> np.uint64(32)
            kept = keep(codes, count)
        if not kept.any():
            return
        yield length, codes[kept].view(np.int64), count[kept], first[kept]
        alive = kept[phrase]


def _shards(batches: Iterator[pa.RecordBatch], shard_words: int) -> Iterator[dict[str, list[bytes]]]:
    """Words by language of as many texts as make up a shard."""
    texts: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            texts.setdefault(lang, []).append(text)
            size += len(text)
        if size > 6 * shard_words:
            yield {lang: words_of(some) for lang, some in texts.items()}
            texts, size = {}, 0
    if texts:
        yield {lang: words_of(some) for lang, some in texts.items()}


def summed(batches: Iterator[pa.RecordBatch], value: str,
           most: int = MAX_SUMMED) -> Iterator[pa.RecordBatch]:
    """The batches with ``value`` added up over rows that are else the same, as far as memory allows.

    Rows are sent on when over half of ``most`` differ, so some may come more than once.
    """
    held: list[pa.RecordBatch] = []

    def total() -> list[pa.RecordBatch]:
        names = held[0].schema.names
        keys = [name for name in names if name != value]
        return pa.Table.from_batches(held).group_by(keys, use_threads=False).aggregate([(value, "sum")]) \
            .rename_columns([*keys, value]).select(names).to_batches(100_000)

    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) > most:
            held = total()
            if sum(map(len, held)) > most // 2:
                yield from held
                held = []
    if held:
        yield from total()


def _candidates(texts: DataFrame, totals: dict[str, int], least: int, shard_words: int) -> DataFrame:
    """``lang, code`` of all phrases that may occur ``least`` times."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches, shard_words):
            for lang, words in shard.items():
                own = len(words) - words.count(_BREAK)
                # The lowest count that is in proportion; rarer phrases may add one less.
                bound = max(1, -(-least * own // totals[lang])) if own else 1
                found = [(codes, count - (bound - 1)) for _, codes, count, _ in
                         mine(words, lambda _, count: count >= bound)]
                found.append((np.zeros(1, np.int64), np.array([bound - 1])))
                codes, more = (np.concatenate(side) for side in zip(*found))
                slack = np.zeros(len(codes), bool)
                slack[-1] = True
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(codes)), pa.array(codes, mask=slack), pa.array(more)],
                    ["lang", "code", "more"])

    found = written(texts.mapInArrow(lambda batches: summed(search(batches), "more"),
                                     "lang string, code long, more long")
                    .groupBy("lang", "code").agg(F.sum("more").alias("more")))
    # What all shards together may have left out of a count.
    slack = found.where("code IS NULL").select("lang", F.col("more").alias("slack"))
    return found.where("code IS NOT NULL").join(F.broadcast(slack), "lang") \
        .where(F.col("more") + F.col("slack") >= least).select("lang", "code")


def _counted(texts: DataFrame, candidates: DataFrame, shard_words: int, max_held: int) -> DataFrame:
    """``lang, phrase, length, times``: exact counts of the candidates in all texts."""
    spark = texts.sparkSession
    held = None
    if candidates.count() <= max_held:
        table = candidates.toArrow().to_pandas()
        held = spark.sparkContext.broadcast(
            {lang: np.sort(codes.to_numpy()) for lang, codes in table.groupby("lang")["code"]})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches, shard_words):
            for lang, words in shard.items():
                if held is None:
                    keep = lambda codes, _: np.ones(len(codes), bool)
                else:
                    wanted = held.value.get(lang, np.zeros(0, np.int64))
                    keep = lambda codes, _: np.isin(codes.view(np.int64), wanted)
                for length, codes, times, first in mine(words, keep):
                    phrases = [b" ".join(words[i:i + length]) for i in first.tolist()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(codes)), pa.array(codes), pa.array(phrases, pa.binary()),
                         pa.array([length] * len(codes), pa.int32()), pa.array(times)],
                        ["lang", "code", "phrase", "length", "times"])

    counts = texts.mapInArrow(lambda batches: summed(count(batches), "times"),
                              "lang string, code long, phrase binary, length int, times long")
    if held is None:  # too many for a task: Spark brings counts and candidates together
        counts = counts.groupBy("lang", "code", "phrase", "length").agg(F.sum("times").alias("times")) \
            .join(candidates, ["lang", "code"])
    return counts.groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "length") \
        .agg(F.sum("times").alias("times"))


def _scored(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """``lang, phrase, length, a, l, r, n, score`` of every phrase by its weakest cut."""
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    part = counts.select("lang", "phrase", "times")
    words = F.split("phrase", " ")
    cuts = counts.where("length > 1") \
        .select("lang", "phrase", "length", F.col("times").alias("a"),
                F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k")) \
        .withColumn("left", F.array_join(F.slice(words, 1, F.col("k")), " ")) \
        .withColumn("right", F.array_join(F.slice(words, F.col("k") + 1, F.col("length")), " "))
    scores = cuts.join(part.toDF("lang", "left", "l"), ["lang", "left"]) \
        .join(part.toDF("lang", "right", "r"), ["lang", "right"]) \
        .join(small_side(totals), "lang") \
        .withColumns({"top": exact("a") * exact("n"), "base": exact("l") * exact("r")}) \
        .withColumn("score", F.expr("(1000 * top) div base"))
    return scores.groupBy("lang", "phrase", "length", "a", "n") \
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")) \
        .select("lang", "phrase", "length", "a", "cut.l", "cut.r", "n", "cut.score")


def _outermost(scored: DataFrame) -> DataFrame:
    """Phrases that don't always stand inside one and the same longer phrase.

    A phrase of one word more is enough to look at: it occurs at least as often as
    any still longer one around it.
    """
    words = F.split("phrase", " ")
    inner = F.array(F.slice(words, 1, F.col("length") - 1), F.slice(words, 2, F.col("length") - 1))
    around = scored.where("length > 2") \
        .select("lang", F.explode(inner).alias("inner"), F.col("a").alias("outer")) \
        .groupBy("lang", F.array_join("inner", " ").alias("phrase")).agg(F.max("outer").alias("outer"))
    return scored.join(around, ["lang", "phrase"], "left") \
        .where(F.col("outer").isNull() | (F.col("outer") < F.col("a"))).drop("outer")


def word_count(text: Column) -> Column:
    """Words of a text: runs of characters that are neither blank nor the end of a piece."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09.,;:!?\x0A-\x0D]+"))


def collocations(docs: DataFrame, least: int = 100, top: int = 2000,
                 shard_words: int = SHARD_WORDS, max_held: int = MAX_HELD) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language.

    Phrases have two to five words (A-Z lower-cased) that follow each other without
    a punctuation mark or line end between them, at least ``least`` times: ``a``. Cut in
    two, its parts occur ``l`` and ``r`` times among the ``n`` words of the language;
    ``score`` is 1000 a n / (l r), rounded down, for the cut that scores lowest. A phrase that
    only occurs inside one longer phrase is left out. Texts without a language
    count as ``und``; null and empty texts have no words, and each repeated row counts.
    Only ``lang`` and ``text`` are read.

    ``shard_words`` bounds the words that a task mines at once, and ``max_held`` the
    candidates that it holds; neither changes the result.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"),
                        F.coalesce("text", F.lit("")).alias("text"))
    totals = saved(texts.groupBy("lang").agg(F.sum(word_count(F.col("text"))).alias("n")).where("n > 0"))
    known = {row["lang"]: row["n"] for row in totals.toLocalIterator()}
    texts = texts.select("lang", F.col("text").cast("binary").alias("text"))
    # Small partitions are read together, as larger shards leave fewer candidates. More tasks than
    # cores would only send more counts, as nearly every task meets every frequent phrase.
    texts = texts.coalesce(max(1, min(-(-sum(known.values()) // shard_words),
                                      docs.sparkSession.sparkContext.defaultParallelism)))
    candidates = saved(_candidates(texts, known, least, shard_words))
    counts = written(_counted(texts, candidates, shard_words, max_held).where(F.col("times") >= least))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return _outermost(written(_scored(counts, totals))) \
        .withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top) \
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
