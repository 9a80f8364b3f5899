"""Pick documents that read like a target corpus, by importance resampling.

Two generative models count hashed words and word pairs: one of the target,
one of all raw text. A document's importance weight is the ratio of its
probabilities under them. Adding Gumbel noise to the log-weights and keeping
the largest draws documents without replacement in proportion to the weights.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sabia.llm.common import fold, saved, small_batches

TOKEN = re.compile(r"\w+|[^\w\s]+")
BUCKETS = 10_000


class Hasher:
    """Hash buckets of a text's tokens and token pairs; remembers words, up to a bound."""

    def __init__(self, buckets: int = BUCKETS):
        self.buckets = buckets
        self.codes: dict[str, list[int]] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        codes: list[int] = []
        if len(self.codes) > 500_000:
            self.codes.clear()
        for word in text.lower().split() if text else ():
            if word not in self.codes:
                self.codes[word] = [zlib.crc32(t.encode("utf-8", "replace"))
                                    for t in TOKEN.findall(word)]
            codes += self.codes[word]
        single = np.array(codes, np.uint64)
        pairs = single[:-1] * np.uint64(1_000_003) + single[1:]
        return (np.concatenate([single, pairs]) % np.uint64(self.buckets)).astype(np.int64)


def _bucket_counts(rows: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in the rows' texts: at most ``buckets`` numbers."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, total = Hasher(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                total += np.bincount(hasher(text), minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)],
                                         ["bucket", "n"])

    counts = np.zeros(buckets)
    for row in rows.select("text").mapInArrow(count, "bucket long, n long") \
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def resample_by_quality(docs: DataFrame, labels: DataFrame, share: float = 0.5,
                        max_labelled: int = 20_000, evidence: int = 50,
                        buckets: int = BUCKETS) -> DataFrame:
    """``doc_id, held_out, log_ratio, log_weight, priority, selected`` for every row.

    The target is labelled documents of ``quality`` 1 outside fold 0, about
    ``max_labelled`` of them; the raw model counts every document. ``log_ratio``
    is the mean log-ratio of a text's words and pairs; the log-weight takes it
    ``evidence`` times at most, so that long texts don't drown the noise. The
    noise comes from a hash of ``doc_id``, so reruns agree. ``selected`` marks
    the ``share`` of rows with the highest priority. Null and empty texts have
    ratio 0. Without a labelled target every ratio is 0, and rows are drawn
    evenly. Repeated rows are weighed each.
    """
    spark = docs.sparkSession
    small_batches(spark)
    good = labels.where((F.col("quality") == 1) & (fold(F.col("doc_id")) != 0)) \
        .select("doc_id").distinct()
    part = good.count() / max_labelled
    good = good.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * part < 1_000_000)
    target = _bucket_counts(docs.select("doc_id", "text").join(F.broadcast(good), "doc_id",
                                                               "left_semi"), buckets)
    raw = _bucket_counts(docs, buckets)
    logs = np.log((target + 1) / (target.sum() + buckets)) - np.log((raw + 1) / (raw.sum() + buckets))
    if not target.any():
        logs[:] = 0

    def weigh(texts: pd.Series) -> pd.DataFrame:
        nonlocal hasher
        hasher = hasher or Hasher(buckets)
        found = [hasher(text) for text in texts]
        mean = [float(logs[f].mean()) if len(f) else 0.0 for f in found]
        return pd.DataFrame({"ratio": mean,
                             "weight": [m * min(len(f), evidence) for m, f in zip(mean, found)]})

    hasher: Hasher | None = None
    chance = (F.pmod(F.xxhash64("doc_id", F.lit("gumbel")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weighed = saved(
        docs.select("doc_id", F.pandas_udf(weigh, "ratio double, weight double")(F.col("text"))
                    .alias("w"))
        .select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"),
                F.col("w.ratio").alias("log_ratio"), F.col("w.weight").alias("log_weight"),
                (F.col("w.weight") - F.log(-F.log(chance))).alias("priority")))
    return _mark_top(weighed, share)


def _mark_top(rows: DataFrame, share: float) -> DataFrame:
    """Mark exactly the ``share`` of rows with the highest priority (ties: smallest id).

    Approximate quantiles bracket the cut; only rows between them are sorted.
    """
    wanted = round(rows.count() * share)
    low, high = rows.agg(F.percentile_approx(
        "priority", [max(0.0, 1 - share - 0.001), min(1.0, 1 - share + 0.001)], 10_000)).first()[0] \
        or (0.0, 0.0)
    above = rows.where(F.col("priority") > high)
    between = rows.where(F.col("priority").between(low, high)) \
        .withColumn("place", F.row_number().over(Window.orderBy(F.desc("priority"), "doc_id")))
    return above.withColumn("selected", F.lit(True)) \
        .unionAll(rows.where(F.col("priority") < low).withColumn("selected", F.lit(False))) \
        .unionAll(between.withColumn("selected", F.col("place") <= wanted - above.count())
                  .drop("place"))
