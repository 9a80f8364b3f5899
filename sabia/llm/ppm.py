"""Score texts by prediction by partial matching (PPM) over bytes.

Training counts what follows every context of up to five bytes in the whole
corpus. The contexts form a trie; in each, seen bytes share the probability by
count, and an escape probability (as many escapes as distinct bytes seen) is
spread over the unseen bytes by the next shorter context, from which the bytes
already seen are excluded. A document's score adds up the log-probabilities of its bytes.

Tasks hold the frequent contexts. Bytes after other contexts are looked up in
the counts of the whole corpus, so every context counts, however large the trie.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sabia.llm.common import fold, small_batches, written

ORDER = 5
END = b"\n"
# Contexts of up to so many bytes are few enough for every task to hold them all.
SHORT = 2


def words_of(text: str | None) -> list[bytes]:
    """A text's words in UTF-8, A-Z lower-cased, split at ASCII white space."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def gram_codes(data: bytes, order: int = ORDER) -> np.ndarray:
    """Every byte with the ``order`` bytes before it, as one number each.

    The text counts as standing after ``order`` end marks.
    """
    padded = np.frombuffer(END * order + data, np.uint8).astype(np.uint64)
    codes = np.zeros(len(data), np.uint64)
    for k in range(order + 1):
        codes = (codes << np.uint64(8)) | padded[k:k + len(data)]
    return codes


def _merged(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, place = np.unique(codes, return_inverse=True)
    return distinct, np.bincount(place, counts, len(distinct)).astype(np.int64)


COUNTS = pa.schema({"word": pa.binary(), "n": pa.int64(), "tail": pa.int64(),
                    "grams": pa.list_(pa.int64()), "times": pa.list_(pa.int64())})


def _count(batches: Iterator[pa.RecordBatch], max_words: int = 500_000
           ) -> Iterator[pa.RecordBatch]:
    """Words and byte grams of one partition with their counts; the end mark is an empty word.

    Grams come in one row for each ``tail``, the ``SHORT + 1`` bytes before the last one.
    """
    words: Counter[bytes] = Counter()
    codes, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(words), pa.binary()), pa.array(list(words.values()), pa.int64()),
             *[pa.nulls(len(words), field.type) for field in list(COUNTS)[2:]]], schema=COUNTS)

    for batch in batches:
        texts = []
        for text in batch.column(0).to_pylist():
            found = words_of(text)
            words.update(found)
            words[b""] += 1
            texts.append(b" ".join(found) + END)
        # Texts are joined by enough end marks to keep them apart.
        found = gram_codes((END * ORDER).join(texts))
        some, n = np.unique(found, return_counts=True)
        codes, counts = _merged(np.concatenate([codes, some]), np.concatenate([counts, n]))
        if len(words) > max_words:
            yield counted()
            words.clear()
    yield counted()
    tails = (codes >> np.uint64(8) & np.uint64((1 << 8 * (SHORT + 1)) - 1)).astype(np.int64)
    order = np.argsort(tails, kind="stable")
    distinct, starts = np.unique(tails[order], return_index=True)
    starts = pa.array(np.append(starts, len(order)), pa.int32())
    yield pa.RecordBatch.from_arrays(
        [pa.nulls(len(distinct), pa.binary()), pa.nulls(len(distinct), pa.int64()), pa.array(distinct),
         *[pa.ListArray.from_arrays(starts, pa.array(each[order].astype(np.int64))) for each in (codes, counts)]],
        schema=COUNTS)


class ByteModel:
    """Next-byte log10 probabilities for each context of the trie.

    ``steps[k]`` leads from a context of k bytes and one more byte to the
    context of k + 1 bytes (0: not in the trie). ``logs[k]`` has a row for each
    context of k bytes and a column for each class of bytes.
    """

    def __init__(self, grams: list[tuple[np.ndarray, np.ndarray]]):
        """``grams[k]``: contexts of k bytes with the byte after them, as numbers, and counts.

        A gram's shorter endings must be there too.
        """
        self.order = len(grams) - 1
        used = np.sort(grams[0][0]).astype(np.int64)
        # Bytes never seen share the last class.
        self.classes = np.full(256, len(used), np.int64)
        self.classes[used] = np.arange(len(used))
        width = len(used) + 1
        rest = 256 - len(used)
        uniform = np.full(width, 1 / 256, np.float32)
        uniform[-1] = max(rest, 1) / 256
        self.steps, self.logs, self.keys = [], [], []
        shorter, shorter_keys = uniform[None, :], np.zeros(1, np.uint64)
        for k, (codes, n) in enumerate(grams):
            codes = codes.astype(np.uint64)
            keys, rows = np.unique(codes >> np.uint64(8), return_inverse=True)
            seen = np.zeros((len(keys), width), np.float32)
            seen[rows, self.classes[(codes & np.uint64(255)).astype(np.int64)]] = n
            total, distinct = seen.sum(1), (seen > 0).sum(1)
            parent = shorter[np.searchsorted(shorter_keys, keys & np.uint64(
                (1 << 8 * max(k - 1, 0)) - 1))] if k else np.repeat(shorter, len(keys), 0)
            # Unseen bytes share the escape probability as the shorter context spreads it.
            parent[seen > 0] = 0
            all_ = total + distinct
            parent *= (distinct / all_ / np.maximum(parent.sum(1), 1e-30))[:, None].astype(np.float32)
            seen /= all_[:, None].astype(np.float32)
            probs = parent
            probs += seen
            if k:
                step = np.zeros((len(shorter_rows) + 1, width), np.int32)
                # A context's first k - 1 bytes are a context too.
                before = np.searchsorted(shorter_rows, keys >> np.uint64(8))
                known = shorter_rows[np.minimum(before, len(shorter_rows) - 1)] \
                    == keys >> np.uint64(8) if len(shorter_rows) else np.zeros(0, bool)
                last = self.classes[(keys & np.uint64(255)).astype(np.int64)]
                step[before[known] + 1, last[known]] = np.flatnonzero(known) + 1
                self.steps.append(step)
            table = np.vstack([uniform[None, :], probs])
            self.logs.append(np.log10(np.maximum(table, 1e-30, out=table), out=table))
            self.keys.append(keys)
            shorter, shorter_keys, shorter_rows = probs, keys, keys
        # A byte of the last class is one of those never seen.
        for table in self.logs:
            table[:, -1] -= np.log10(max(rest, 1))

    @classmethod
    def restored(cls, state: dict) -> ByteModel:
        """The model with this ``__dict__``, which a broadcast can carry as plain data."""
        model = cls.__new__(cls)
        model.__dict__.update(state)
        return model

    def score(self, data: bytes) -> float:
        """log10 probability of the bytes, each by the longest context in the trie."""
        order = self.order
        symbols = self.classes[np.frombuffer(END * order + data, np.uint8)]
        total, open_ = 0.0, np.arange(order, len(symbols))
        for k in range(order, -1, -1):
            node = np.ones(len(open_), np.int32)
            for back in range(k):
                node = self.steps[back][node, symbols[open_ - k + back]]
            found = node > 0 if k else np.ones(len(open_), bool)
            at = open_[found]
            total += float(self.logs[k][node[found] if len(self.logs[k]) > 1 else 0,
                                        symbols[at]].sum(dtype=np.float64))
            open_ = open_[~found]
            if not len(open_):
                break
        return total

    def score_known(self, data: bytes) -> tuple[float, np.ndarray]:
        """log10 probability of the bytes after contexts of full length in the trie; the other grams."""
        symbols = self.classes[np.frombuffer(END * self.order + data, np.uint8)]
        node = np.ones(len(data), np.int32)
        for back in range(self.order):
            node = self.steps[back][node, symbols[back:back + len(data)]]
        found = node > 0
        return (float(self.logs[-1][node[found], symbols[self.order:][found]].sum(dtype=np.float64)),
                gram_codes(data, self.order)[~found])

    def gram_logs(self, codes: np.ndarray) -> np.ndarray:
        """log10 probability of each gram's last byte, by the longest of its contexts there is."""
        out, open_ = np.zeros(len(codes)), np.arange(len(codes))
        last = self.classes[(codes & np.uint64(255)).astype(np.int64)]
        for k in range(self.order, -1, -1):
            if not len(self.keys[k]):
                continue
            contexts = codes[open_] >> np.uint64(8) & np.uint64((1 << 8 * k) - 1)
            at = np.minimum(np.searchsorted(self.keys[k], contexts), len(self.keys[k]) - 1)
            found = self.keys[k][at] == contexts
            out[open_[found]] = self.logs[k][at[found] + 1, last[open_[found]]]
            open_ = open_[~found]
        return out


def _context(k: int) -> Column:
    """The last ``k`` bytes before a gram's last byte."""
    return F.shiftright("gram", 8).bitwiseAND((1 << 8 * k) - 1)


def _with_levels(counts: DataFrame) -> DataFrame:
    """Summed counts; ``level_k`` grows with the count of the gram's context of ``k`` bytes."""
    keys = ["word", "tail"]
    summed = counts.repartition(*keys) \
        .select(*keys, "n", F.inline_outer(F.arrays_zip("grams", "times")).alias("gram", "times")) \
        .select(*keys, "gram", F.coalesce("times", "n").alias("n")) \
        .groupBy(*keys, "gram").agg(F.sum("n").alias("n"))
    return summed.withColumns({
        f"level_{k}": F.floor(8 * F.log2(F.sum("n").over(Window.partitionBy(*keys, _context(k)))))
        .cast("int") for k in range(SHORT + 1, ORDER + 1)})


def _kept_grams(grams: DataFrame, max_grams: int
                ) -> tuple[list[tuple[np.ndarray, np.ndarray]], bool]:
    """For each order the grams of the most frequent contexts, and whether these are all.

    A context is kept with every byte that follows it. Those of more than ``SHORT``
    bytes have at most ``max_grams`` grams for each order. They are cut at a level that
    never falls with the order, so the shorter parts of a kept context, which are at
    least as frequent, are kept too.
    """
    short = grams.groupBy(F.col("gram").bitwiseAND((1 << 8 * (SHORT + 1)) - 1).alias("gram")) \
        .agg(F.sum("n").alias("n")).toArrow()
    codes, n = short["gram"].to_numpy(), short["n"].to_numpy()
    kept = [_merged(codes & ((1 << 8 * (k + 1)) - 1), n) for k in range(SHORT + 1)]
    least, whole = 0, True
    for k in range(SHORT + 1, ORDER + 1):
        level = F.col(f"level_{k}").alias("level")
        table = grams.select("gram", "n", level) if k == ORDER else \
            grams.groupBy(F.col("gram").bitwiseAND((1 << 8 * (k + 1)) - 1).alias("gram"), level) \
            .agg(F.sum("n").alias("n"))
        room = max_grams
        for at, size in sorted(table.groupBy("level").count().collect(), reverse=True):
            room -= size
            if room < 0:
                least = max(least, at + 1)
            whole = whole and at >= least
        top = table.where(F.col("level") >= least).select("gram", "n").toArrow()
        kept.append((top["gram"].to_numpy(), top["n"].to_numpy()))
    return kept, whole


def _gram_logs(asked: DataFrame, grams: DataFrame, short: list[tuple[np.ndarray, np.ndarray]],
               chunk: int = 200_000) -> DataFrame:
    """``gram, log``: the log10 probability of the last byte of every gram in ``asked``.

    Contexts that end in the same bytes, and so build on each other, meet in one task.
    ``short`` has the grams of contexts of up to ``SHORT`` bytes.
    """
    def answer(rows: pa.Table) -> pa.RecordBatch:
        codes, n = rows["gram"].to_numpy().astype(np.uint64), rows["n"].to_numpy()
        wanted, codes, n = codes[n == 0], codes[n > 0], n[n > 0]
        longer = []
        for k in range(SHORT + 1, ORDER + 1):
            mask = np.uint64((1 << 8 * k) - 1)
            used = np.isin(codes >> np.uint64(8) & mask, wanted >> np.uint64(8) & mask)
            codes, n = codes[used], n[used]
            longer.append(_merged(codes & np.uint64((1 << 8 * (k + 1)) - 1), n))
        logs = ByteModel([*short, *longer]).gram_logs(wanted) if len(wanted) else np.zeros(0)
        return pa.RecordBatch.from_arrays([pa.array(wanted.astype(np.int64)), pa.array(logs, pa.float32())],
                                          ["gram", "log"])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < chunk:
                continue
            rows = pa.Table.from_batches(held)
            tails = rows["tail"].to_numpy()
            cut = int(np.searchsorted(tails, tails[-1]))  # the last tail may go on
            if cut:
                yield answer(rows.slice(0, cut))
                held = rows.slice(cut).to_batches()
        if held:
            yield answer(pa.Table.from_batches(held))

    return asked.select("gram", F.lit(0).cast("long").alias("n")) \
        .unionByName(grams.select("gram", "n")).withColumn("tail", _context(SHORT + 1)) \
        .repartition("tail").sortWithinPartitions("tail").mapInArrow(look_up, "gram long, log float")


DOC = pa.struct({"doc_id": pa.int64(), "held_out": pa.bool_(), "n_tokens": pa.int64(), "n_known": pa.int64(),
                 "base_sum": pa.float64(), "score": pa.float64(), "n_rare": pa.int32(), "n_far": pa.int32()})
BLOCK = pa.schema({"docs": pa.list_(DOC), "words": pa.list_(pa.binary()), "word_at": pa.list_(pa.int32()),
                   "grams": pa.list_(pa.int64()), "gram_at": pa.list_(pa.int32())})
SCORED = ("docs array<struct<doc_id: long, held_out: boolean, n_tokens: long, n_known: long, base_sum: double, "
          "score: double, n_rare: int, n_far: int>>, words array<binary>, word_at array<int>, "
          "grams array<long>, gram_at array<int>")


class _Block:
    """Scored texts and what is still to be looked up for them, each word and gram once.

    ``word_at`` and ``gram_at`` have the places in ``words`` and ``grams`` of what the texts
    hold, one text after the other.
    """

    def __init__(self):
        self.docs: list[tuple] = []
        self.words: dict[bytes, int] = {}
        self.word_at: list[int] = []
        self.grams: list[np.ndarray] = []
        self.size = 0

    def add(self, doc: tuple, rare: list[bytes], far: np.ndarray) -> None:
        self.docs.append((*doc, len(rare), len(far)))
        self.word_at += [self.words.setdefault(word, len(self.words)) for word in rare]
        self.grams.append(far)
        self.size += 1 + len(rare) + len(far)

    def row(self) -> pa.RecordBatch:
        grams, gram_at = np.unique(np.concatenate(self.grams), return_inverse=True)
        docs = pa.StructArray.from_arrays(
            [pa.array(column, field.type) for column, field in zip(zip(*self.docs), DOC)], fields=list(DOC))
        values = (docs, pa.array(list(self.words), pa.binary()), pa.array(self.word_at, pa.int32()),
                  pa.array(grams.astype(np.int64)), pa.array(gram_at.astype(np.int32)))
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays([0, len(each)], each) for each in values], schema=BLOCK)


def _answers(asked: DataFrame, table: DataFrame, key: str, value: str) -> DataFrame:
    """``block`` with ``value`` of those of its keys that ``table`` has, and their places ``{value}_at``."""
    return asked.join(table, key).groupBy("block").agg(
        F.collect_list("at").alias(f"{value}_at"), F.collect_list(value).alias(value))


def _with_answers(batches: Iterator[pa.RecordBatch], spread: float) -> Iterator[pa.RecordBatch]:
    """The texts of ``docs, word_at, gram_at, n_at, n, log_at, log``, with what was looked up in their scores."""
    def values(places: pa.ListScalar, at: pa.ListScalar, answers: pa.ListScalar) -> np.ndarray:
        places = places.values.to_numpy()
        found = np.zeros(places.max(initial=-1) + 1)
        if answers.is_valid:
            found[at.values.to_numpy()] = answers.values.to_numpy()
        return found[places]

    for batch in batches:
        for all_docs, word_at, gram_at, n_at, n, log_at, log in zip(*batch.columns):
            docs = pa.RecordBatch.from_struct_array(all_docs.values)
            total = lambda size, each: np.bincount(
                np.repeat(np.arange(len(docs)), docs[size].to_numpy()), each, len(docs))
            times = values(word_at, n_at, n)
            yield pa.RecordBatch.from_arrays(
                [docs["doc_id"], docs["held_out"], docs["n_tokens"],
                 pa.array(docs["n_known"].to_numpy() + total("n_rare", times > 0).astype(np.int64)),
                 pa.array(docs["base_sum"].to_numpy() + total("n_rare", np.log10((times + 0.5) / spread))),
                 pa.array(docs["score"].to_numpy() + total("n_far", values(gram_at, log_at, log)))],
                ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])


def text_scores(docs: DataFrame, max_grams: int = 600_000, max_common: int = 100_000,
                block_size: int = 500_000) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row.

    ``score`` is the log10 probability of the text under the byte model: A-Z
    lower-cased, words joined by one space, then an end mark. ``base_score`` is
    that of its tokens (words and the end mark) under smoothed word counts;
    ``n_known`` of them occur in training. Documents in fold 1 are held out;
    all others are counted whole. Null and empty texts are the end mark alone.
    Repeated rows are scored each, and must agree on their text to share a
    ``doc_id``. Without training rows every byte is equally likely.

    ``max_grams`` bounds each order of the trie that tasks hold, and ``max_common`` the words
    whose counts they hold. These are the most frequent ones; rarer contexts and words are looked
    up by a join, so neither number changes a score. Texts ask for them together, in blocks of
    about ``block_size`` such words and bytes.
    """
    spark = docs.sparkSession
    small_batches(spark)
    rows = docs.select(F.col("doc_id").cast("long"), "text",
                       (fold(F.col("doc_id")) == 1).alias("held_out"))
    counts = written(rows.where("NOT held_out").select("text")
                   .mapInArrow(_count, "word binary, n long, tail long, grams array<long>, times array<long>")
                   .transform(_with_levels))
    words = counts.where(F.col("word").isNotNull()).select("word", "n")
    total = words.agg(F.sum("n"), F.count("*")).first()
    train_tokens, distinct = total[0] or 0, total[1]
    grams = counts.where(F.col("gram").isNotNull())
    kept, whole = _kept_grams(grams, max_grams)
    short = kept[:SHORT + 1]
    state = vars(ByteModel(kept))
    if not whole:  # then tasks only score bytes after contexts of full length
        state |= {"logs": state["logs"][-1:], "keys": []}
    model = spark.sparkContext.broadcast((
        state,
        dict(zip(*(column.to_pylist() for column in words.orderBy(F.desc("n"), "word")
                   .limit(max_common).toArrow().columns)))))
    spread = train_tokens + 0.5 * (distinct + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, common = model.value
        byte_model = ByteModel.restored(state)
        logs = {word: float(np.log10((n + 0.5) / spread)) for word, n in common.items()}
        nothing = np.zeros(0, np.uint64)
        block = _Block()
        for batch in batches:
            for doc_id, text, held_out in zip(*(column.to_pylist() for column in batch.columns)):
                found = words_of(text)
                known = [logs[w] for w in found if w in logs]
                end = logs.get(b"")
                data = b" ".join(found) + END
                score, far = (byte_model.score(data), nothing) if whole else byte_model.score_known(data)
                block.add((doc_id, held_out, len(found) + 1, len(known) + (end is not None),
                           sum(known) + (float(np.log10(0.5 / spread)) if end is None else end), score),
                          [w for w in found if w not in logs], far)
                if block.size >= block_size:
                    yield block.row()
                    block = _Block()
        if block.docs:
            yield block.row()

    blocks = written(rows.select("doc_id", "text", "held_out").mapInArrow(score, SCORED)
                     .withColumn("block", F.monotonically_increasing_id()))
    asked = blocks.select("block", F.posexplode("words").alias("at", "word"))
    result = blocks.join(_answers(asked, words, "word", "n"), "block", "left")
    if whole:
        result = result.withColumns({"log_at": F.lit(None).cast("array<int>"), "log": F.lit(None).cast("array<float>")})
    else:
        asked = blocks.select("block", F.posexplode("grams").alias("at", "gram"))
        logs = _gram_logs(asked.select("gram").distinct(), grams, short)
        result = result.join(_answers(asked, logs, "gram", "log"), "block", "left")
    return result.select("docs", "word_at", "gram_at", "n_at", "n", "log_at", "log").mapInArrow(
        lambda batches: _with_answers(batches, spread),
        "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double") \
        .select("doc_id", "held_out", "n_tokens", "n_known",
                F.lit(train_tokens).cast("long").alias("train_tokens"), "base_score", "score")
