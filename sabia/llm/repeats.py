"""Cut byte strings that occur more than once anywhere in the corpus.

A suffix array would sort every byte position. Here the strings of ``length`` bytes are
taken in stretches of neighbours that share an anchor, the run of 16 bytes with the smallest
hash in each. Copies of a string have the same anchor at the same place, so strings are only
compared with those around the same anchor.
Spark first groups the stretches by the bytes that all strings of a stretch share, and drops
those that stand alone. Of the others it compares whole stretches, by hash: all strings
of one that occurs again are repeated. Only where a stretch occurs once, but shares bytes with
others, are the texts asked for its strings, once for each different stretch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sabia.llm.common import small_batches, written

RUN = 16
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.array([int.from_bytes(hashlib.md5(bytes([i])).digest()[:8], "big")
                   for i in range(256)], np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _mixed(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ (codes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return codes ^ (codes >> np.uint64(29))


def _sums(data: np.ndarray, powers: np.ndarray) -> np.ndarray:
    """Sums of the first bytes' codes, from which the hash of any stretch follows."""
    sums = np.zeros((*data.shape[:-1], data.shape[-1] + 1), np.uint64)
    np.cumsum(_BYTES[data] * powers[:data.shape[-1]], axis=-1, out=sums[..., 1:])
    return sums


def run_hashes(data: np.ndarray, run: int, powers: tuple[np.ndarray, np.ndarray],
               sums: np.ndarray | None = None) -> np.ndarray:
    """64-bit hashes of every ``run`` bytes, along the last axis."""
    sums = _sums(data, powers[0]) if sums is None else sums
    return _mixed((sums[..., run:] - sums[..., :-run]) * powers[1][:data.shape[-1] - run + 1])


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    n = len(values)
    edge = values[-1:].repeat(-n % width)
    blocks = np.concatenate([values, edge]).reshape(-1, width)
    forward = np.minimum.accumulate(blocks, 1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(backward[:n - width + 1], forward[width - 1:n])


def stretches(data: np.ndarray, length: int, powers) -> tuple[np.ndarray, ...]:
    """Neighbouring strings of ``length`` bytes around the same anchor; each string is in one stretch.

    Returns the starts of the first and last string, a hash of the bytes that all strings
    around the anchor share, and one of all bytes of the stretch.
    """
    if len(data) < length:
        return *np.zeros((2, 0), np.int32), *np.zeros((2, 0), np.int64)
    sums = _sums(data, powers[0])
    codes, width = run_hashes(data, RUN, powers, sums), length - RUN + 1
    # The upper half of a hash ranks the runs; of equal ones the first counts.
    ranked = codes >> np.uint64(32) << np.uint64(32) | np.arange(len(codes), dtype=np.uint64)
    anchors = (_lowest(ranked, width) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    # Strings far before their anchor and those near it are kept apart, as each half shares more bytes.
    half = -(-width // 2)
    far = anchors - np.arange(len(anchors)) >= half
    first = np.flatnonzero(np.concatenate(
        [[True], (anchors[1:] != anchors[:-1]) | (far[1:] != far[:-1])]))
    last = np.append(first[1:], len(anchors)) - 1
    shared = anchors[first] - half * far[first]

    def hashes(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return _mixed((sums[stop] - sums[start]) * powers[1][start])

    code = hashes(shared, shared + length - half + 1)
    shape = ((shared - first) * 2 * length + last - first).astype(np.uint64)
    whole = _mixed(hashes(first, last + length) ^ code + shape * np.uint64(_BASE))
    return first.astype(np.int32), last.astype(np.int32), code.view(np.int64), whole.view(np.int64)


class _Texts:
    """Texts as byte arrays, with powers for the longest so far."""

    def __init__(self):
        self.powers = _powers(_BASE, 1), _powers(_INVERSE, 1)

    def __call__(self, text: bytes) -> np.ndarray:
        data = np.frombuffer(text, np.uint8)
        if len(data) >= len(self.powers[0]):
            self.powers = tuple(_powers(b, 2 * len(data) + 2) for b in (_BASE, _INVERSE))
        return data


def _shared_stretches(texts: DataFrame, length: int, max_held: int) -> DataFrame:
    """``id, first, last, repeated, code, many``: the stretches that share bytes with others.

    ``repeated`` ones occur again as a whole. ``code`` is set where strings are to be compared:
    once for each different stretch of a code that also has stretches occurring once.
    ``many`` marks codes with over ``max_held`` different stretches.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        as_bytes = _Texts()
        for batch in batches:
            found = []
            for text in batch.column(1).to_pylist():
                data = as_bytes(text.encode("utf-8", "replace"))
                found.append(stretches(data, length, as_bytes.powers))
            if found:
                ids = batch.column(0).to_numpy().repeat([len(each[0]) for each in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), *[pa.array(np.concatenate(column)) for column in zip(*found)]],
                    ["id", "first", "last", "code", "whole"])

    same, alike = Window.partitionBy("code"), Window.partitionBy("code", "whole")
    return texts.select("id", "text") \
        .mapInArrow(find, "id long, first int, last int, code long, whole long") \
        .repartition("code") \
        .withColumn("nth", F.row_number().over(alike.orderBy("id", "first"))) \
        .withColumn("repeated", F.max("nth").over(alike) > 1) \
        .withColumn("held", F.count(F.when(F.col("nth") == 1, 1)).over(same)) \
        .withColumn("unsure", ~F.min("repeated").over(same)) \
        .where("repeated OR held > 1") \
        .select("id", "first", "last", "repeated", F.expr("IF(unsure AND nth = 1, code, NULL)").alias("code"),
                (F.col("held") > max_held).alias("many"))


def _with_bytes(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """``id, first, repeated, code, part``: the ``wanted`` stretches with their bytes."""
    fields = ["first", "last", "repeated", "code"]
    by_text = wanted.repartition("id").groupBy("id").agg(F.collect_list(F.struct(*fields)).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, wanted in zip(batch["id"].to_pylist(), batch["text"].to_pylist(), batch["wanted"]):
                rows = pa.RecordBatch.from_struct_array(wanted.values)
                data = text.encode("utf-8", "replace")
                ends = zip(rows["first"].to_pylist(), rows["last"].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key] * len(rows), pa.int64()), rows["first"], rows["repeated"], rows["code"],
                     pa.array([data[first:last + length] for first, last in ends], pa.binary())],
                    ["id", "first", "repeated", "code", "part"])

    # All columns of the texts are taken, so that Spark shuffles them once for this and the last join.
    return texts.join(by_text.hint("merge"), "id") \
        .mapInArrow(cut, "id long, first int, repeated boolean, code long, part binary")


def _strings(rows: pa.Table | pa.RecordBatch, length: int, as_bytes: _Texts) -> tuple[np.ndarray, ...]:
    """The row, the start in its text and the hash of every string in the rows' stretches."""
    parts = rows["part"].to_pylist()
    data = as_bytes(b"".join(parts))
    sizes = np.array([len(part) for part in parts])
    counts = sizes - length + 1
    row = np.arange(len(parts)).repeat(counts)
    offset = np.arange(len(row)) - (np.cumsum(counts) - counts)[row]
    keys = run_hashes(data, length, as_bytes.powers)[(np.cumsum(sizes) - sizes)[row] + offset]
    return row, rows["first"].to_numpy()[row] + offset, keys


def _repeated_starts(rows: pa.Table, length: int, as_bytes: _Texts, chunk: int = 5000) -> pa.RecordBatch:
    """``id, first, last`` of repeated strings in stretches that occur once. Takes whole codes."""
    found = []
    for i in range(0, len(rows), chunk):
        row, start, keys = _strings(rows.slice(i, chunk), length, as_bytes)
        found.append((row + i, start, keys))
    row, start, keys = (np.concatenate(column) for column in zip(*found))
    order = np.argsort(keys)
    again = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    twice = np.zeros(len(keys), bool)
    twice[order[again]] = twice[order[again + 1]] = True
    twice &= ~rows["repeated"].to_numpy()[row]
    row, start = row[twice], start[twice]
    opens = np.ones(len(row) + 1, bool)
    opens[1:-1] = (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)
    return pa.RecordBatch.from_arrays(
        [pa.array(rows["id"].to_numpy()[row[opens[:-1]]]), pa.array(start[opens[:-1]].astype(np.int32)),
         pa.array(start[opens[1:]].astype(np.int32))], ["id", "first", "last"])


def _compare_in_tasks(stretches: DataFrame, length: int) -> DataFrame:
    """``id, first, last`` of repeated strings, for codes whose stretches a task can hold."""
    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        as_bytes = _Texts()
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            codes = batch["code"].to_numpy()
            cut = int(np.searchsorted(codes, codes[-1]))  # the last code may go on
            if cut:
                held[-1] = batch.slice(0, cut)
                yield _repeated_starts(pa.Table.from_batches(held), length, as_bytes)
                held = [batch.slice(cut)]
        if held:
            yield _repeated_starts(pa.Table.from_batches(held), length, as_bytes)

    return stretches.repartition("code").sortWithinPartitions("code") \
        .mapInArrow(decide, "id long, first int, last int")


def _compare_by_key(stretches: DataFrame, length: int) -> DataFrame:
    """``id, first, last`` of repeated strings, for codes with any number of stretches: Spark counts them."""
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        as_bytes = _Texts()
        for batch in batches:
            if batch.num_rows:
                row, start, keys = _strings(batch, length, as_bytes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(batch["id"].to_numpy()[row]),
                     pa.array(start.astype(np.int32)), batch["repeated"].take(pa.array(row))],
                    ["key", "id", "first", "repeated"])

    return stretches.mapInArrow(spell, "key long, id long, first int, repeated boolean") \
        .withColumn("times", F.count("*").over(Window.partitionBy("key"))) \
        .where("times > 1 AND NOT repeated").select("id", "first", F.col("first").alias("last"))


def _kept(data: bytes, first: np.ndarray, last: np.ndarray, length: int) -> tuple[int, int, bytes]:
    """Removed bytes and stretches, and what is left, for starts ``first`` to ``last`` of repeats."""
    order = np.argsort(first, kind="stable")
    first, ends = first[order], np.maximum.accumulate(last[order] + length)
    # A stretch begins where no earlier one reaches.
    opens = np.flatnonzero(np.concatenate([[True], first[1:] > ends[:-1]])) if len(first) else np.zeros(0, int)
    starts = first[opens].tolist()
    stops = ends[np.append(opens[1:], len(first)) - 1].tolist() if len(first) else []
    kept = b"".join(data[a:b] for a, b in zip([0, *stops], [*starts, len(data)]))
    return len(data) - len(kept), len(starts), kept


def without_repeats(docs: DataFrame, length: int = 200, max_held: int = 5000) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` for every row of ``docs``.

    Every byte covered by a string of ``length`` bytes that also starts anywhere
    else in the corpus goes, in all places; strings may overlap, and are judged
    on the input. ``kept`` holds the bytes that are left, which may cut a
    character in two. Null texts are empty. Rows may repeat a ``doc_id`` or have none.
    Only ``doc_id`` and ``text`` are read.

    Tasks hold up to ``max_held`` different stretches that share the same bytes; the strings
    of more are counted by Spark, with the same result.
    """
    small_batches(docs.sparkSession)
    # Rows with the same id and text have the same cuts, so they may share a key.
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")) \
        .select(F.xxhash64("doc_id", "text").alias("id"), "doc_id", "text")
    shared = written(_shared_stretches(texts, length, max_held))
    cuts = shared.where("repeated").select("id", "first", "last")
    for many, compare in ((False, _compare_in_tasks), (True, _compare_by_key)):
        wanted = shared.where(F.col("code").isNotNull() & (F.col("many") == many))
        if not many or not wanted.isEmpty():
            cuts = cuts.unionByName(compare(_with_bytes(texts, wanted, length), length))
    cuts = cuts.repartition("id").groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, cuts in zip(batch.column(1).to_pylist(), batch.column(2)):
                data = text.encode("utf-8", "replace")
                first, last = np.zeros((2, 0), np.int64)
                if cuts.is_valid:
                    rows = pa.RecordBatch.from_struct_array(cuts.values)
                    first, last = rows["first"].to_numpy(), rows["last"].to_numpy()
                removed, spans, kept = _kept(data, first, last, length)
                out.append((len(data), removed, spans, hashlib.sha256(kept).hexdigest(), kept))
            columns = list(zip(*out)) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays([batch.column(0), *[
                pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(),
                                                         pa.string(), pa.binary()))]],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return texts.join(cuts.hint("merge"), "id", "left").select("doc_id", "text", "cuts").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
             "kept binary")
