"""Label the languages inside texts that mix them.

The script of a word's letters narrows the languages it can be in. Letter
groups score the word for each of these, and Viterbi's algorithm finds the best
sequence of languages, where every switch has a price.
"""

from __future__ import annotations

import bisect
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sabia.llm.common import fold, saved, small_batches

# Vowel signs and accents that stand as characters of their own belong to the word.
_MARKS = "".join(c for c in map(chr, range(0x300, 0x20000)) if unicodedata.category(c)[0] == "M")
# Raised, circled and Roman numbers count as word characters, but are no letters.
_NUMBERS = [c for c in map(chr, range(0xB2, 0x20000)) if unicodedata.category(c) in ("No", "Nl")]
_NO_NUMBERS = str.maketrans(dict.fromkeys(_NUMBERS, " "))
_SPECIAL = frozenset(_NUMBERS) | frozenset(_MARKS)
LETTERS = re.compile(r"[^\W\d_]+")
WORD = re.compile(rf"[^\W\d_]+(?:[{_MARKS}]+[^\W\d_]*)*")
SWITCH_PRICE = 12.0  # in natural log units
UNKNOWN = "und"

# First code point of each script's main range; what lies between is left to "other".
SCRIPTS = (
    (0x0041, "latin"), (0x0250, "other"), (0x0370, "greek"), (0x0400, "cyrillic"),
    (0x0530, "armenian"), (0x0590, "hebrew"), (0x0600, "arabic"), (0x0780, "other"),
    (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "other"), (0x0B80, "tamil"),
    (0x0C00, "other"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"),
    (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"),
    (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"),
)
_STARTS = [start for start, _ in SCRIPTS]


def script_of(letter: str) -> str:
    place = bisect.bisect_right(_STARTS, ord(letter)) - 1
    return SCRIPTS[place][1] if place >= 0 else "other"


def word_search(text: str) -> tuple[re.Pattern[str], str]:
    """The pattern that finds a text's words, and the text with a space for every sign that is a number.

    Most texts have neither such signs nor marks of their own. Without them a
    word is a run of letters, which is found much faster.
    """
    if text.isascii() or _SPECIAL.isdisjoint(text):
        return LETTERS, text
    return WORD, text.translate(_NO_NUMBERS)


def words_of(text: str) -> list[str]:
    """The words of a text in lower case."""
    pattern, text = word_search(text.lower())
    return pattern.findall(text)


def letter_groups(word: str) -> list[str]:
    """Runs of three letters, with marks for the word's start and end."""
    marked = f"<{word}>"
    return [marked[i:i + 3] for i in range(len(word))]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words: dict[str, Counter[str]] = {}
    for batch in batches:
        for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words.setdefault(lang, Counter()).update(words_of(text))
    for lang, counts in words.items():
        groups: Counter[str] = Counter()
        for word, n in counts.items():
            for group in letter_groups(word):
                groups[group] += n
            groups["script:" + script_of(word[0])] += n
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(groups), pa.string()), pa.array(list(groups), pa.string()),
             pa.array(list(groups.values()), pa.int64())], ["lang", "grp", "n"])


def learn_languages(docs: DataFrame, max_labelled: int = 20_000, max_groups: int = 50_000
                    ) -> dict:
    """A model for ``label_languages`` from documents outside fold 0 that have a ``lang``.

    About ``max_labelled`` of them, drawn by a hash of their id, are read. Of each language
    the ``max_groups`` most frequent letter groups are kept, so a rare one is learnt too. Rows with a null id,
    text or language teach nothing.
    """
    small_batches(docs.sparkSession)
    rows = docs.where(F.col("doc_id").isNotNull() & F.col("lang").isNotNull()
                      & (fold(F.col("doc_id")) != 0)).select("doc_id", "lang", "text")
    share = rows.select("doc_id").count() / max_labelled
    drawn = rows.where((F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * share < 1_000_000)
                       & F.col("text").isNotNull())
    groups = saved(drawn.select("text", "lang").mapInArrow(_count, "lang string, grp string, n long")
                   .groupBy("lang", "grp").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "grp"))
    top = groups.withColumn("place", place) \
        .where((F.col("place") <= max_groups) | F.col("grp").startswith("script:")).collect()
    langs = sorted({r["lang"] for r in top})
    counts: dict[str, list[int]] = {}
    for r in top:
        counts.setdefault(r["grp"], [0] * len(langs))[langs.index(r["lang"])] = r["n"]
    scripts = {g.removeprefix("script:"): n for g, n in counts.items() if g.startswith("script:")}
    counts = {g: n for g, n in counts.items() if not g.startswith("script:")}
    total = np.sum(list(counts.values()), axis=0) if counts else np.ones(len(langs))
    spread = total + 0.5 * (len(counts) + 1)
    words = np.sum(list(scripts.values()), axis=0) if scripts else total
    return {
        "langs": langs,
        "groups": {g: np.log((np.array(n) + 0.5) / spread) for g, n in counts.items()},
        "unseen": np.log(0.5 / spread),
        # A language can be meant if at least 1 % of its words are in the script.
        "scripts": {s: np.array(n) >= 0.01 * words for s, n in scripts.items()},
    }


class Labeller:
    """Finds the languages of a text's words; remembers the scores of words, up to a bound."""

    def __init__(self, model: dict, price: float = SWITCH_PRICE):
        self.model, self.price = model, price
        self.rows = {group: i for i, group in enumerate(model["groups"])}
        self.groups = np.vstack([*model["groups"].values(), model["unseen"]])
        self.places: dict[str, int] = {}
        self.table = np.zeros((0, len(model["langs"])))

    def learn(self, words: list[str]) -> None:
        """Score words that aren't in the table yet."""
        if not words:
            return
        rows, unseen = self.rows, len(self.rows)
        groups = [letter_groups(word) for word in words]
        found = self.groups[[rows.get(g, unseen) for each in groups for g in each]]
        ends = np.cumsum([len(each) for each in groups])
        scores = np.add.reduceat(found, np.concatenate([[0], ends[:-1]]), 0)
        for script in {script_of(word[0]) for word in words}:
            fits = self.model["scripts"].get(script)
            if fits is not None and fits.any() and not fits.all():
                own = [i for i, word in enumerate(words) if script_of(word[0]) == script]
                scores[np.ix_(own, ~fits)] = scores[own].max(1, keepdims=True) - 30
        first = len(self.table)
        self.places.update(zip(words, range(first, first + len(words))))
        self.table = np.vstack([self.table, scores])

    def path(self, scores: np.ndarray) -> np.ndarray:
        """The best language (its number) for every word."""
        main = int(scores.sum(0).argmax())
        gain = np.vstack([np.zeros(scores.shape[1]), np.cumsum(scores - scores[:, [main]], 0)])
        # A path has one switch more than it has stretches between its first and its last. If no
        # stretch gains more than a switch costs, nor the first and the last together, none is worth it.
        if (gain - np.minimum.accumulate(gain, 0)).max() <= self.price \
                and gain.max() + (gain[-1] - gain.min(0)).max() <= self.price:
            return np.full(len(scores), main)
        rows, price = scores.tolist(), self.price
        best, back = rows[0], []
        for row in rows[1:]:
            top = max(best)
            source, floor = best.index(top), top - price
            back.append([source if floor > kept else i for i, kept in enumerate(best)])
            best = [max(kept, floor) + own for kept, own in zip(best, row)]
        path = [best.index(max(best))]
        for before in reversed(back):
            path.append(before[path[-1]])
        return np.array(path[::-1])

    def spans(self, texts: list[str | None]) -> Iterator[list[tuple[int, int, str]]]:
        """For each text ``(start, end, language)`` of each stretch, in characters."""
        langs = self.model["langs"]
        words = [words_of(text) if text and langs else [] for text in texts]
        new = set().union(*words) - self.places.keys()
        if len(self.places) + len(new) > 1_000_000:
            self.places, self.table = {}, self.table[:0]
            new = set().union(*words)
        self.learn(sorted(new))
        for text, found in zip(texts, words):
            if not found:
                yield []
                continue
            path = self.path(self.table[[self.places[word] for word in found]])
            changes = (np.flatnonzero(np.diff(path)) + 1).tolist()
            bounds = [0, *self.starts(text, changes), len(text)]
            yield [(a, b, langs[path[i]]) for a, b, i in zip(bounds, bounds[1:], [0, *changes])]

    @staticmethod
    def starts(text: str, numbers: list[int]) -> list[int]:
        """Where the words with these numbers start, with the signs between them and a space before."""
        pattern, letters = word_search(text)
        places = [m.span() for m in pattern.finditer(letters)] if numbers else []
        signs = [re.search(r"\s(\S*)$", text[places[i - 1][1]:places[i][0]]) for i in numbers]
        return [places[i][0] - (len(sign[1]) if sign else 0) for i, sign in zip(numbers, signs)]


LABELLED = "lang string, score double, starts array<int>, ends array<int>, langs array<string>"


def label_languages(model: dict, price: float = SWITCH_PRICE):
    """A function of a text column that gives its main language and all its spans.

    Spans meet where the language changes, and the first and last reach to
    the text's ends. ``lang`` is the language with the most characters and ``score`` its share
    of them. The spans are three arrays of the same length. Null texts and
    texts without a letter are ``und`` with score 0 and no span.
    """
    def label(texts: pd.Series) -> pd.DataFrame:
        nonlocal labeller
        labeller = labeller or Labeller(model, price)
        rows = []
        for spans in labeller.spans(texts.tolist()):
            size: Counter[str] = Counter()
            for start, end, lang in spans:
                size[lang] += end - start
            lang = min(size, key=lambda x: (-size[x], x)) if size else UNKNOWN
            rows.append((lang, size[lang] / max(1, sum(size.values())),
                         *([s[i] for s in spans] for i in range(3))))
        return pd.DataFrame(rows, columns=["lang", "score", "starts", "ends", "langs"])

    labeller: Labeller | None = None
    return F.pandas_udf(label, LABELLED)


def document_languages(docs: DataFrame, **learn) -> DataFrame:
    """``doc_id, held_out, lang_pred, score, n_spans`` for every row of ``docs``.

    ``held_out`` marks fold 0, from which nothing is learnt. Columns other than
    ``doc_id``, ``text`` and ``lang`` aren't read.
    """
    label = label_languages(learn_languages(docs, **learn))
    return docs.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"),
                       label(F.col("text")).alias("s")) \
        .select("doc_id", "held_out", F.col("s.lang").alias("lang_pred"), "s.score",
                F.size("s.starts").alias("n_spans"))
