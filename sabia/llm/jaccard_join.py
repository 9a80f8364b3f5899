"""Link texts whose word shingles overlap, with count vectors in an R-tree.

Shingles are hashed into groups, and a text becomes the point of its counts a
group. Two texts can't share more shingles than the coordinate-wise minima of
their points add up to, so an R-tree over the points finds every pair that may
be similar enough; these pairs are verified on the shingle sets.

Spark deals the texts out by shingles: of two similar texts ordered in the
same way, the first few shingles can't all differ. Frequent shingles are
ordered last, so that common passages don't bring unrelated texts together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sabia.llm.common import saved, small_batches, small_side
from sabia.operators.graph import smallest_reachable

GROUPS = 256
FINE_GROUPS = 1024  # for the second look at a pair, as 256 counts of two long texts are alike
LEAF = 32  # points in a leaf of the tree
STARS = 2  # texts that each text is first compared with
BLOCK = 2000  # texts of one shingle that a task compares with as many others


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``width`` words (A-Z lower-cased).

    A text with fewer words is one run of all of them; without words the set is empty.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return np.zeros(0, np.int64)
    codes = pd.util.hash_array(np.array(words, object), categorize=len(words) > 50)
    runs = max(1, len(words) - width + 1)
    total = np.zeros(runs, np.uint64)
    for k in range(min(width, len(words))):
        total = (total ^ codes[k:k + runs]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    if len(words) < width:
        total += np.uint64(len(words))
    return np.unique(total.view(np.int64))


def group_counts(codes: np.ndarray, groups: int = GROUPS) -> bytes:
    """The point of a shingle set: its size, and how many of its shingles are in each group.

    A count takes one byte. Those of a long text are kept in units of a power of two and
    rounded up, so that an overlap is never taken for smaller than it is.
    """
    counts = np.bincount(codes & (groups - 1), minlength=groups)
    unit = max(0, int(counts.max()).bit_length() - 8)
    unit += int(counts.max()) > 255 << unit
    return len(codes).to_bytes(4, "little") + bytes([unit]) + (-(-counts >> unit)).astype(np.uint8).tobytes()


def read_counts(points: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The sizes and the rows of counts of several points."""
    rows = np.frombuffer(b"".join(points), np.uint8).reshape(len(points), -1)
    return (rows[:, :4].copy().view("<u4")[:, 0].astype(np.int64),
            rows[:, 5:].astype(np.int32) << rows[:, 4:5].astype(np.int32))


def needed_overlap(a, b, percent: int):
    """Shingles that sets of ``a`` and ``b`` must share for a similarity of ``percent``."""
    return -(-(percent * (a + b)) // (100 + percent))


class CountTree:
    """An R-tree over count vectors, packed by set size and then by the widest groups."""

    def __init__(self, sizes: np.ndarray, counts: np.ndarray):
        self.order = np.lexsort((counts.argmax(1), sizes))
        self.points, self.sizes = counts[self.order], sizes[self.order]
        starts = np.arange(0, len(counts), LEAF)
        self.upper = np.maximum.reduceat(self.points, starts, 0)
        self.least = np.minimum.reduceat(self.sizes, starts)

    def partners(self, size: int, point: np.ndarray, percent: int) -> np.ndarray:
        """Rows whose summed minima with ``point`` allow the similarity."""
        bound = np.minimum(self.upper, point).sum(1)
        leaves = np.flatnonzero(bound >= needed_overlap(size, self.least, percent))
        rows = (leaves[:, None] * LEAF + np.arange(LEAF)).ravel()
        rows = rows[rows < len(self.points)]
        fits = np.minimum(self.points[rows], point).sum(1) >= needed_overlap(size, self.sizes[rows], percent)
        return self.order[rows[fits]]


def _sets(docs: DataFrame, width: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, width).tobytes() for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())],
                                             ["id", "shingles"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "id long, shingles binary")


def _frequent(docs: DataFrame, width: int, sample: int = 5000, least: int = 8,
              most: int = 300_000) -> np.ndarray:
    """Shingles that many of about ``sample`` documents have. They only set the order in which
    shingles are used, which changes the work and not the result."""
    part = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(docs.count() // sample + 1)) == 0)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_codes = np.concatenate([np.zeros(0, np.int64), *[
                np.frombuffer(s, np.int64) for s in batch.column(1).to_pylist()]])
            codes, n = np.unique(all_codes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(n)], ["shingle", "n"])

    top = _sets(part, width).mapInArrow(spread, "shingle long, n long") \
        .groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= least) \
        .orderBy(F.desc("n")).limit(most).select("shingle").toArrow()
    return np.sort(top["shingle"].to_numpy())


def _points(docs: DataFrame, width: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """``id, n, digest, counts, first``: set size, a digest of the set, its point, and the
    shingles of which two similar texts share one."""
    def point(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch.column(1).to_pylist():
                codes = shingle_set(text, width)
                n = len(codes)
                # Two similar sets share at least percent % of either one.
                first = n - -(-(n * percent) // 100) + 1 if n else 0
                late = np.isin(codes, frequent, assume_unique=True)
                digest = np.bitwise_xor.reduce(codes * np.int64(0x5851F42D4C957F2D) ^ (codes >> 17)) \
                    if n else 0
                out.append((n, int(digest), group_counts(codes),
                            np.concatenate([codes[~late], codes[late]])[:first].tolist()))
            columns = list(zip(*out)) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *[
                pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary(),
                                                         pa.list_(pa.int64())))]],
                ["id", "n", "digest", "counts", "first"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        point, "id long, n long, digest long, counts binary, first array<long>")


def _verified(pairs: DataFrame, docs: DataFrame, vectors: DataFrame, width: int, percent: int
              ) -> DataFrame:
    """The pairs ``a, b`` whose shingle sets are similar enough."""

    def possible(a: pd.Series, b: pd.Series) -> pd.Series:
        if not len(a):
            return pd.Series([], dtype=bool)
        (m, x), (n, y) = read_counts(a.tolist()), read_counts(b.tolist())
        return pd.Series(np.minimum(x, y).sum(1) >= needed_overlap(m, n, percent))

    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        def shared(x: bytes, y: bytes) -> bool:
            x, y = np.frombuffer(x, np.int64), np.frombuffer(y, np.int64)
            return len(np.intersect1d(x, y, True)) >= needed_overlap(len(x), len(y), percent)
        return pd.Series([shared(x, y) for x, y in zip(a, b)], dtype=bool)

    def near_by(pairs: DataFrame, points: DataFrame) -> DataFrame:
        return saved(pairs.join(points.toDF("a", "counts_a"), "a")
                     .join(points.toDF("b", "counts_b"), "b")
                     .where(F.pandas_udf(possible, "boolean")("counts_a", "counts_b"))
                     .select("a", "b"))

    def fine(sets: pd.Series) -> pd.Series:
        return pd.Series([group_counts(np.frombuffer(s, np.int64), FINE_GROUPS) for s in sets],
                         dtype=object)

    near = near_by(pairs, vectors)
    ids = small_side(saved(near.select("a").union(near.select("b")).distinct().toDF("doc_id")))
    sets = saved(_sets(docs.select("doc_id", "text").join(ids, "doc_id", "left_semi"), width))
    # Whole sets are long, so only pairs that pass the finer counts bring theirs together.
    near = small_side(near_by(small_side(near), sets.select(
        "id", F.pandas_udf(fine, "binary")("shingles"))))
    others = small_side(saved(near.select("b").distinct()))
    return saved(near.join(sets.toDF("a", "set_a"), "a")
                 .join(sets.toDF("b", "set_b").join(others, "b", "left_semi"), "b")
                 .where(F.pandas_udf(similar, "boolean")("set_a", "set_b")).select("a", "b"))


def _across(groups: DataFrame, percent: int) -> DataFrame:
    """Pairs that the tree finds within a group, between texts not yet in one component.

    ``groups`` has ``shingle, side_a, side_b, block, id, component, counts``. A
    large group comes as pairs of blocks, so no task holds all of it.
    """
    def pairs(ids, component, block, points, side_a, side_b):
        left, right = np.flatnonzero(block == side_a), np.flatnonzero(block == side_b)
        sizes, points = read_counts(points)
        tree = CountTree(sizes[right], points[right])
        for i in left:
            near = right[tree.partners(int(sizes[i]), points[i], percent)]
            near = near[component[near] != component[i]]
            yield np.minimum(ids[i], ids[near]), np.maximum(ids[i], ids[near])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None  # rows of the last group so far, which the next batch may go on with
        for batch in _with_end(batches):
            table = [t for t in (rest, batch) if t is not None]
            if not table:
                return
            table = pa.Table.from_batches(table).combine_chunks().to_batches()[0] \
                if sum(t.num_rows for t in table) else table[0]
            columns = {n: table.column(n).to_numpy(zero_copy_only=False)
                       for n in ("shingle", "side_a", "side_b", "block", "id", "component")}
            a, b, c = (columns[n] for n in ("shingle", "side_a", "side_b"))
            starts = [0, *(np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])
                                          | (c[1:] != c[:-1])) + 1).tolist(), len(a)]
            if batch is not None:
                rest = table.slice(starts[-2])
                starts = starts[:-1]
            points = table.column("counts").to_pylist()
            found = [pair for x, y in zip(starts, starts[1:]) for pair in pairs(
                columns["id"][x:y], columns["component"][x:y], columns["block"][x:y],
                points[x:y], b[x], c[x])]
            if found:
                both = np.unique(np.stack([np.concatenate(side) for side in zip(*found)]), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(both[0]), pa.array(both[1])], ["a", "b"])

    keys = ["shingle", "side_a", "side_b"]
    return groups.repartition(*keys).sortWithinPartitions(*keys) \
        .mapInArrow(search, "a long, b long").distinct()


def _with_end(batches: Iterator) -> Iterator:
    """The batches, then None."""
    yield from batches
    yield None


def similar_texts(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Two documents are linked if their sets of runs of ``width`` words share at
    least ``percent`` % of their union. ``component_id`` is the smallest
    ``doc_id`` reachable by links, the document's own included. Null texts and
    texts without words have no shingle and no link. Rows that repeat a
    ``doc_id`` should repeat its text. Only ``doc_id`` and ``text`` are read.

    Texts with equal sets are compared as one. Then every text is verified
    against the smallest ids it shares the most leading shingles with, which
    joins most groups of copies in linear work; only texts still apart are compared
    through the tree. No link is lost.
    """
    small_batches(docs.sparkSession)
    points = saved(_points(docs, width, percent, _frequent(docs, width)))
    vectors = points.select("id", "counts").dropDuplicates(["id"])
    same = points.where("n > 0").groupBy("digest", "n").agg(F.min("id").alias("twin"))
    members = saved(points.select("id", "n", "digest").join(same, ["digest", "n"], "left")
                    .select("id", "n", F.coalesce("twin", "id").alias("twin")))
    single = members.where("id = twin AND n > 0").select("id").distinct()
    by_shingle = Window.partitionBy("shingle")
    shared = saved(points.select("id", "first").join(single, "id", "left_semi")
                   .select("id", F.explode("first").alias("shingle"))
                   # A repeated row would cancel itself out of the sets of texts below.
                   .repartition("shingle").dropDuplicates(["shingle", "id"])
                   .withColumn("least", F.min("id").over(by_shingle))
                   .withColumn("most", F.max("id").over(by_shingle))
                   .where("least < most").select("shingle", "id", "least"))
    # The likeliest partners only: the tree finds every link that they leave out.
    stars = saved(shared.where("id > least").groupBy("id", "least").agg(F.count("*").alias("n"))
                  .withColumn("place", F.row_number().over(
                      Window.partitionBy("id").orderBy(F.desc("n"), "least")))
                  .where(F.col("place") <= STARS)
                  .select(F.col("least").alias("a"), F.col("id").alias("b")))
    links = _verified(stars, docs, vectors, width, percent)
    found = saved(smallest_reachable(links))
    # What is still apart although it shares a shingle.
    labelled = shared.join(found, F.col("id") == F.col("node"), "left") \
        .select("shingle", "id", F.coalesce("component", "id").alias("component"))
    apart = saved(labelled.withColumn("low", F.min("component").over(by_shingle))
                  .withColumn("high", F.max("component").over(by_shingle))
                  .withColumn("blocks", F.ceil(F.count("*").over(by_shingle) / BLOCK))
                  .withColumn("group", F.bit_xor(F.xxhash64("id")).over(by_shingle))
                  .where("low < high").drop("low", "high")
                  # Shingles that bring the same texts together need one comparison.
                  .withColumn("first", F.min("shingle").over(Window.partitionBy("group", "id")))
                  .where("shingle = first").drop("group", "first"))
    # Each block meets each other block, and itself, in a task of its own.
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = apart.withColumn("block", block) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int")))) \
        .select("shingle", F.least("block", "other").alias("side_a"),
                F.greatest("block", "other").alias("side_b"), "block", "id", "component") \
        .join(vectors, "id")
    more = _verified(_across(dealt, percent).join(stars, ["a", "b"], "left_anti"), docs, vectors,
                     width, percent)
    final = smallest_reachable(links.union(more))
    return members.join(final, F.col("twin") == F.col("node"), "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
        F.coalesce("component", "twin").alias("component_id"))
