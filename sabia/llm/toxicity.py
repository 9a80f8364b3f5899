"""Score texts for toxicity with a learned lexicon that also catches misspelled terms.

Terms are words, or stems that start words, which labelled toxic documents use
far more than others. They form a trie. Reading a word walks the trie and a
Levenshtein automaton together: each state is the set of trie nodes that the
letters read so far can stand for with at most one edit. States are worked out
once and then looked up. Every hit is weighed by the words around it, so that
quoting a term counts for less than using it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sabia.llm.common import fold, saved, small_batches
from sabia.llm.decontaminate import shingles_of

WORD = re.compile(r"[^\W_]+")
QUOTES = "\"“”„«»"
# Words that tell of someone else's words, in the languages of the corpus.
REPORTING = frozenset("""
    said says wrote called quoted quote word term slur insult
    dijo escribió llamó palabra término insulto
    sagte schrieb nannte wort begriff beleidigung
    dit écrit appelé mot terme insulte
""".split())
WINDOW = 4  # words looked at on each side of a hit
QUOTED_WEIGHT = 0.25  # of a hit in quotation marks or near a reporting word
MIN_STEM, MIN_MISSPELLED = 4, 5  # letters


class Matcher:
    """Finds the lexicon term that a word stands for, with the number of edits (0 or 1).

    ``terms`` are words; a final ``*`` marks a stem, which every word that
    starts with it matches. One inserted, missing or wrong letter is allowed
    in words of at least ``MIN_MISSPELLED`` letters, unless the misspelling is
    itself in ``known``, the words that clean texts use.
    """

    def __init__(self, terms: list[str], known: frozenset[str] = frozenset()):
        self.known = known
        self.children: list[dict[str, int]] = [{}]
        self.whole: dict[int, str] = {}
        self.stems: dict[int, str] = {}
        for term in terms:
            node = 0
            for letter in term.rstrip("*"):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            (self.stems if term.endswith("*") else self.whole)[node] = term
        self.states = {frozenset({(0, 0)}): 0}
        self.sets = [frozenset({(0, 0)})]
        self.stem_of: list[str | None] = [None]  # the stem, if any, that a state has just read
        self.moves: dict[tuple[int, str], int] = {}
        self.read: set[str] = set()  # tokens between white space
        self.telling: set[str] = set()  # those of them with a hit

    def _move(self, state: int, letter: str) -> int:
        reached = set()
        for node, edits in self.sets[state]:
            below = self.children[node]
            if letter in below:
                reached.add((below[letter], edits))
            if not edits:
                reached.add((node, 1))  # one letter too many
                for child in below.values():
                    reached.add((child, 1))  # a wrong letter
                    if letter in self.children[child]:
                        reached.add((self.children[child][letter], 1))  # a missing letter
        key = frozenset(reached)
        if key not in self.states:
            self.states[key] = len(self.sets) if key else -1
            if key:
                self.sets.append(key)
                self.stem_of.append(next((self.stems[n] for n, edits in key
                                          if not edits and n in self.stems), None))
        self.moves[state, letter] = self.states[key]
        return self.states[key]

    def find(self, word: str) -> tuple[str, int] | None:
        """The term and edits for a lower-case word, or None."""
        state, stem, moves = 0, None, self.moves
        for letter in word:
            move = moves.get((state, letter))
            state = self._move(state, letter) if move is None else move
            if state < 0:
                return stem and (stem, 0)
            stem = stem or self.stem_of[state]
        ends = [(edits, self.whole[n]) for n, edits in self.sets[state] if n in self.whole]
        ends += [(1, self.whole[c]) for n, edits in self.sets[state] if not edits
                 for c in self.children[n].values() if c in self.whole]  # the last letter missing
        if ends and min(ends)[0] == 0:
            return min(ends)[1], 0
        if stem:
            return stem, 0
        ends = [term for _, term in ends if len(term) >= MIN_MISSPELLED]
        return (min(ends), 1) if ends and word not in self.known else None

    def occurs(self, text: str) -> bool:
        """Whether a lower-case text has any hit. Remembers what it has read, up to a bound."""
        tokens = set(text.split())
        for token in tokens - self.read:
            if any(map(self.find, WORD.findall(token))):
                self.telling.add(token)
        if len(self.read) > 1_000_000:
            self.read.clear()
        self.read |= tokens
        return not tokens.isdisjoint(self.telling)


def hits(text: str | None, matcher: Matcher) -> list[tuple[str, int, float]]:
    """``(word, edits, weight)`` of every hit; the weight tells use (1) from quotation."""
    lower = text.lower() if text else ""
    if not matcher.occurs(lower):
        return []
    words = list(WORD.finditer(lower))
    found = []
    for i, match in enumerate(words):
        hit = matcher.find(match[0])
        if hit:
            near = words[max(0, i - WINDOW):i + WINDOW + 1]
            before, after = lower[near[0].start():match.start()], lower[match.end():near[-1].end() + 1]
            quoted = any(q in before for q in QUOTES) and any(q in after for q in QUOTES)
            told = any(w[0] in REPORTING for w in near)
            found.append((match[0], hit[1], QUOTED_WEIGHT if quoted or told else 1.0))
    return found


def features(found: list[tuple[str, int, float]]) -> tuple[float, float]:
    """Weights of exact and of misspelled hits, each summed up to 3."""
    return (min(3.0, sum(w for _, edits, w in found if not edits)),
            min(3.0, sum(w for _, edits, w in found if edits)))


def _terms(word: str) -> list[str]:
    """A word and the stems it may start with."""
    return [word, *[word[:n] + "*" for n in range(MIN_STEM, min(len(word), 12))]]


def _document_counts(rows: DataFrame, wanted: frozenset[str] | None) -> DataFrame:
    """In how many of the rows' texts each term occurs; only ``wanted`` terms if given."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        of_word: dict[str, list[str]] = {}
        for batch in batches:
            for text in batch.column(0).to_pylist():
                terms: set[str] = set()
                for word in set(WORD.findall(text.lower())):
                    if word not in of_word:
                        of_word[word] = [t for t in _terms(word) if wanted is None or t in wanted]
                    terms.update(of_word[word])
                total.update(terms)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()),
                                          pa.array(list(total.values()), pa.int64())],
                                         ["term", "n"])
    return rows.select("text").mapInArrow(count, "term string, n long") \
        .groupBy("term").agg(F.sum("n").alias("n"))


def _lexicon(toxic: dict[str, int], clean: dict[str, int], n_toxic: int, n_clean: int,
             min_ratio: float) -> list[str]:
    ratio = lambda t: ((toxic[t] + 0.5) / (n_toxic + 1)) / ((clean.get(t, 0) + 0.5) / (n_clean + 1))
    # A stem that nearly always is one and the same word adds nothing to that word.
    fullest: dict[str, int] = {}
    for word in toxic:
        if not word.endswith("*"):
            for stem in _terms(word)[1:]:
                fullest[stem] = max(fullest.get(stem, 0), toxic[word])
    chosen: set[str] = set()
    for term in sorted(toxic, key=lambda t: (len(t.rstrip("*")), t)):
        bare = term.rstrip("*")
        if ratio(term) >= min_ratio and fullest.get(term, 0) < 0.9 * toxic[term] \
                and not any(bare[:n] + "*" in chosen for n in range(MIN_STEM, len(bare) + 1)):
            chosen.add(term)
    return sorted(chosen)


def _fit(x: np.ndarray, y: np.ndarray) -> list[float]:
    """Weights of a logistic regression (constant first) by Newton's method."""
    x = np.hstack([np.ones((len(x), 1)), x])
    w, ridge = np.zeros(x.shape[1]), np.diag([0.01] + [0.1] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - y) + ridge @ w)
    return w.tolist()


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000,
                   min_documents: int = 3, min_share: float = 0.01, min_ratio: float = 30.0,
                   max_terms: int = 100_000) -> dict:
    """A model for ``toxicity_score`` from labelled documents outside fold 0.

    ``labels`` has ``doc_id, toxic``. About ``max_labelled`` labelled documents,
    drawn by a hash of their id, are read. A term must occur in
    ``min_documents`` toxic ones and in a share ``min_share`` of them, and ``min_ratio`` times as often as in clean
    ones. Rows with a null id, text or label teach nothing. Without documents
    of both kinds the model scores every text 0.
    """
    small_batches(docs.sparkSession)
    marks = labels.select("doc_id", "toxic").where(
        F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & (fold(F.col("doc_id")) != 0)) \
        .distinct()
    share = marks.count() / max_labelled
    drawn = marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * share < 1_000_000)
    sample = saved(docs.select("doc_id", "text").where(F.col("text").isNotNull())
                   .join(F.broadcast(drawn), "doc_id")
                   # Near copies mostly share their smallest shingle hash; they teach once.
                   .withColumn("sketch", F.array_min(shingles_of(
                       F.col("text"), 5, lambda words: F.xxhash64(*words))))
                   .dropDuplicates(["sketch", "toxic"]).select("text", "toxic"))
    sizes = {bool(r["toxic"]): r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return {"terms": [], "known": frozenset(), "weights": None}
    is_toxic = F.col("toxic") != 0
    toxic = {r["term"]: r["n"] for r in _document_counts(sample.where(is_toxic), None)
             .where(F.col("n") >= max(min_documents, min_share * sizes[True])).orderBy(F.desc("n"), "term")
             .limit(max_terms).collect()}
    clean = {r["term"]: r["n"] for r in _document_counts(
        sample.where(~is_toxic), frozenset(toxic)).collect()}
    terms = _lexicon(toxic, clean, sizes[True], sizes[False], min_ratio)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(terms)
        for batch in batches:
            all_hits = [hits(text, matcher) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), *[pa.array([[h[i] for h in each] for each in all_hits], t)
                                    for i, t in enumerate((pa.list_(pa.string()),
                                                           pa.list_(pa.int32()),
                                                           pa.list_(pa.float64())))]],
                ["toxic", "words", "edits", "weights"])

    rows = sample.select("text", is_toxic.cast("int").alias("toxic")).mapInArrow(
        found, "toxic int, words array<string>, edits array<int>, weights array<double>").collect()
    # Apparent misspellings that clean documents use are words of their own.
    known = frozenset(w for r in rows if not r["toxic"] for w, e in zip(r["words"], r["edits"]) if e)
    x = np.array([features([h for h in zip(r["words"], r["edits"], r["weights"])
                            if not (h[1] and h[0] in known)]) for r in rows])
    weights = _fit(x, np.array([r["toxic"] for r in rows], float))
    # Misspelled terms may be missing from the sample; they count like half a term at least.
    weights[2] = max(weights[2], weights[1] / 2)
    return {"terms": terms, "known": known, "weights": weights}


def toxicity_score(model: dict):
    """A function of a text column that gives ``struct<score double, hits int, quoted int>``.

    ``score`` is the probability (0 to 1) that the text is toxic. ``hits``
    counts its terms, ``quoted`` those of them that are only quoted. Null and
    empty texts are scored as texts without terms.
    """
    def score(texts: pd.Series) -> pd.DataFrame:
        nonlocal matcher
        matcher = matcher or Matcher(model["terms"], model["known"])
        rows = []
        for text in texts:
            found = hits(text, matcher)
            if model["weights"] is None:
                rows.append((0.0, 0, 0))
                continue
            constant, exact, misspelled = model["weights"]
            a, b = features(found)
            rows.append((1 / (1 + math.exp(-constant - exact * a - misspelled * b)),
                         len(found), sum(w < 1 for _, _, w in found)))
        return pd.DataFrame(rows, columns=["score", "hits", "quoted"])

    matcher: Matcher | None = None
    return F.pandas_udf(score, "score double, hits int, quoted int")


def toxic_documents(docs: DataFrame, labels: DataFrame, **learn) -> DataFrame:
    """``doc_id, held_out, score, predicted, hits, quoted`` for every row of ``docs``.

    ``held_out`` marks fold 0, from which nothing is learnt; ``predicted`` is 1
    from a score of 0.5. Other columns of ``docs`` aren't read.
    """
    score = toxicity_score(learn_toxicity(docs, labels, **learn))
    return docs.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"),
                       score(F.col("text")).alias("s")) \
        .select("doc_id", "held_out", "s.score", (F.col("s.score") >= 0.5).cast("int")
                .alias("predicted"), "s.hits", "s.quoted")


def without_toxic(docs: DataFrame, score: Column) -> DataFrame:
    """The rows of ``docs`` whose ``score`` (of ``toxicity_score``) is under 0.5, as they are."""
    return docs.where(score["score"] < 0.5)
