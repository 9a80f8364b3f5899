"""Personal data in made-up texts. All names, addresses and numbers are invented for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from sabia.llm import personal_data as pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m.group() if c in "0123456789"]
            luhn = sum(sum(divmod(d * 2, 10)) if i % 2 else d for i, d in enumerate(reversed(digits)))
            if {"email": True, "ip": kind != "ip" or all(int(p) < 256 for p in m.group().split(".")),
                    "card": 13 <= len(digits) <= 19 and luhn % 10 == 0,
                    "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((kind, *m.span()))
    return found


def test_patterns_match_their_plain_form():
    draw = random.Random(4)
    pieces = ["a@b.c", "@", ".", "1.2.3.4", "0001.2.3.4", "256.1.1.1", "4111 1111-1111 1111", "+1 (2) 345-678",
              "+", "-", " ", "9", "55", "x", "é", "a.b@c", "1.1.1.1.1.1.1.1", "4111111111111111", "\n", "(", "@c.d"]
    for _ in range(3000):
        text = "".join(draw.choices(pieces, k=draw.randint(1, 12)))
        assert [(pii.KINDS[k], a, b) for k, a, b in pii.pattern_spans(text)] == plain_spans(text), text


def test_patterns_read_long_texts_once():
    for text in ("1" * 10 ** 6, "a" * 10 ** 6 + "@", "1." * 10 ** 6, "1 " * 10 ** 6, "+1" + "-" * 10 ** 6):
        pii.pattern_spans(text)


def made_up(draw: random.Random, as_written: bool) -> tuple[str, tuple[str, str]]:
    """A sentence with one item: by pattern, or in a form that the patterns don't know."""
    words = lambda: " ".join("".join(draw.choices("aeinrst", k=draw.randint(2, 8))) for _ in range(6))
    digits = lambda n: "".join(draw.choices("0123456789", k=n))
    kind = draw.choice(["card", "phone"])
    if kind == "card":
        value = digits(16) if as_written else "-".join(digits(4) for _ in range(4))
    else:
        value = ("+1 " if as_written else "") + f"({digits(3)}) {digits(3)}-{digits(4)}"
    return f"{words()} {value} {words()}", (kind, value)


def test_tagger_finds_what_patterns_miss():
    draw = random.Random(5)
    train = [text for text, _ in (made_up(draw, True) for _ in range(300))]
    tagger = pii.train_tagger([(text, pii.pattern_spans(text, checked=False)) for text in train])
    held = [made_up(draw, False) for _ in range(200)]
    texts = [text for text, _ in held] + ["version 3.0 of 2026-03-02", "no digits here"]
    *found, release, plain = pii.tagged_spans(texts, tagger)
    right = sum((pii.KINDS[k], text[a:b]) == item for (text, item), spans in zip(held, found)
                for k, a, b in spans)
    assert right >= 180 and sum(map(len, found)) <= 220
    assert release == plain == []


def test_gradients_of_the_tagger():
    draw = np.random.default_rng(1)
    tagger = pii.Tagger.fresh(3)
    tagger.weights = {name: w.astype(float) for name, w in tagger.weights.items()}
    codes, labels = draw.integers(1, 129, (4, 7)), draw.integers(0, pii.LABELS, (4, 7))
    _, slopes = tagger.gradients(codes, labels)
    for name, weights in tagger.weights.items():
        at = np.unravel_index(np.abs(slopes[name]).argmax(), weights.shape)
        value, losses = weights[at], []
        for shift in (1e-5, -1e-5):
            weights[at] = value + shift
            losses.append(tagger.gradients(codes, labels)[0])
        weights[at] = value
        assert abs((losses[0] - losses[1]) / 2e-5 - slopes[name][at]) < 1e-3, name


def test_spans_apart_weigh_most():
    draw = random.Random(6)
    for _ in range(200):
        spans = [(a, a + draw.randint(1, 6), 0, draw.random()) for a in draw.choices(range(20), k=7)]
        best = 0.0
        for mask in range(1 << 7):
            some = sorted(s for i, s in enumerate(spans) if mask >> i & 1)
            if all(x[1] <= y[0] for x, y in zip(some, some[1:])):
                best = max(best, sum(s[3] for s in some))
        weight = {(0, a, b): max(w for x, y, _, w in spans if (x, y) == (a, b)) for a, b, _, _ in spans}
        assert abs(sum(weight[s] for s in pii.best_apart(spans)) - best) < 1e-9


def test_every_row_and_odd_texts(spark):
    draw = random.Random(7)
    rows = [(i, made_up(draw, i % 2 == 0)[0], 1) for i in range(150)]
    rows += [(200, None, 1), (201, "", 1), (202, "é 4111 1111 1111 1111 a.b@c.de +44 (20) 555-0101 1.2.3.4", 1),
             (202, "again", 1), (203, "7" * 200_000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    found = pii.find_personal_data(docs)
    digests = pii.personal_data_digest(found).collect()
    assert len(digests) == len(rows)
    for (doc_id, text, _), got in zip(rows, sorted(digests, key=lambda r: r.doc_id)):
        if doc_id == 202:
            continue
        known = [":".join(map(str, s)) for s in (plain_spans(text or "") if doc_id != 203 else ())]
        assert got.base_sha256 == hashlib.sha256(",".join(known).encode()).hexdigest()
        assert set(known) <= set(got.spans.split(",")) | {""}
    assert sum(r.n_card == r.n_phone == r.n_email == r.n_ip == 1 for r in digests) == 1
    assert sum(bool(r.spans) for r in digests) >= 140
    assert pii.find_personal_data(docs.limit(0)).count() == 0
