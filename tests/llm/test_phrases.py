"""Mined phrases against counts of every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from sabia.llm import phrases

TEXTS = "text string, lang string, phrase string, code long"


def expected(rows: list[tuple], least: int, top: int) -> list[tuple]:
    times, n = defaultdict(Counter), Counter()
    for text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    times[lang][tuple(words[i:i + size])] += 1
    out = []
    for lang, count in times.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + size] for p, a in frequent.items() for size in range(2, len(p))
                  for i in range(len(p) - size + 1) if a >= frequent[p[i:i + size]]}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * n[lang] // (count[p[:k]] * count[p[k:]]), k)
                               for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, n[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def odd_texts() -> list[tuple]:
    draw = random.Random(2)
    words = ["a", "b", "C", "dé", "É", "x'y", " ", "the", "THE", "of", ".", "!", ",", "\n", "\t", "end."]
    rows = [(" ".join(draw.choices(words, k=draw.randint(0, 60))),
             draw.choice(["en", "en", "en", "fr", None, "und"]), "p", 1) for _ in range(600)]
    return rows + [(None, "en", None, None), ("", "zz", None, None), (" . ", "q", None, None),
                   ("a b " * 3000, "en", None, None)]


def test_phrases_of_any_shards(spark):
    docs = spark.createDataFrame(odd_texts(), TEXTS)
    want = expected(odd_texts(), 30, 50)
    assert len({lang for lang, *_ in want}) == 3
    for bounds in ({}, {"shard_words": 300}, {"shard_words": 1000, "max_held": 0}):
        assert sorted(map(tuple, phrases.collocations(docs, 30, 50, **bounds).collect())) == want
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_counts_of_many_shards_are_sent_once():
    shard = {"lang": ["en", "en", "fr"], "code": [1, None, 1], "times": [2, 3, 4]}
    shards = [pa.RecordBatch.from_pydict(shard)] * 50
    for most in (1000, 7, 1):  # with little room, some are sent earlier
        sent = [tuple(row.values()) for batch in phrases.summed(iter(shards), "times", most)
                for row in batch.to_pylist()]
        total = Counter()
        for lang, code, times in sent:
            total[lang, code] += times
        assert total == {("en", 1): 100, ("en", None): 150, ("fr", 1): 200}
        assert len(sent) == 3 or most < 6
    assert not list(phrases.summed(iter([]), "times"))


def test_scores_pass_64_bits(spark):
    # Counts of a corpus of ten trillion words, as no test could hold one.
    n = 10 ** 13
    counts = spark.createDataFrame(
        [("en", "a", 1, 3 * 10 ** 11), ("en", "b", 1, 7 * 10 ** 9), ("en", "a b", 2, 5 * 10 ** 9)],
        "lang string, phrase string, length int, times long")
    [row] = phrases._scored(counts, spark.createDataFrame([("en", n)], "lang string, n long")).collect()
    assert row.score == 1000 * 5 * 10 ** 9 * n // (3 * 10 ** 11 * 7 * 10 ** 9)
