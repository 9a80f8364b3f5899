"""Find personal data in texts: e-mail and network addresses, card and phone numbers.

Patterns find what is written by the book. A character-level tagger finds the
rest, such as phone numbers without a country code or card numbers with a typing
mistake: an LSTM reads each window of text in both directions, and a conditional
random field (CRF) picks the best sequence of labels. Windows overlap, so a span
may be found several times, whole or cut off; of all spans in a text those are
kept that don't overlap and together score highest.

The tagger is trained with numpy, on a bounded number of excerpts of the corpus.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sabia.llm.common import small_batches

KINDS = ("email", "ip", "card", "phone")
# Every span has a digit or an at sign, so only text around these is read by the tagger.
SIGN = re.compile("[0-9@]")
WINDOW, STEP = 128, 64
MARGIN = 24  # characters read on both sides of a sign

Span = tuple[int, int, int]  # kind, start, end


def passes_luhn(digits: str) -> bool:
    """Whether a card number's last digit fits the others."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_OTHER = re.compile(r"[^A-Za-z0-9._%+-]")


def _emails(text: str) -> Iterator[Span]:
    end = 0
    for domain in _DOMAIN.finditer(text):
        at = domain.start()
        # Walk back from the at sign, so that a long word is read once and not from each letter.
        start = at
        while start > end and not _OTHER.match(text, start - 1, start):
            start -= 1
        if start < at:
            end = domain.end()
            yield 0, start, end


def pattern_spans(text: str, checked: bool = True) -> list[Span]:
    """Spans by pattern, ordered by kind and start.

    Unless ``checked``, numbers that only look like a card count too.
    """
    found = list(_emails(text)) if "@" in text else []
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in m.group().split(".")]
        if all(len(part) < 4 and int(part) <= 255 for part in parts):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        if 13 <= len(m.group()) <= 37:
            digits = re.sub("[ -]", "", m.group())
            if 13 <= len(digits) <= 19 and (not checked or passes_luhn(digits)):
                found.append((2, *m.span()))
    found += [(3, *m.span()) for m in _PHONE.finditer(text)
              if 9 <= sum(c.isdigit() for c in m.group()) <= 15]
    return found


def stretches(text: str) -> Iterator[tuple[int, int]]:
    """The parts of a text near a digit or an at sign."""
    start = end = None
    for sign in SIGN.finditer(text):
        at = sign.start()
        if end is not None and at - MARGIN > end:
            yield start, end
            start = None
        if start is None:
            start = max(0, at - MARGIN)
        end = min(len(text), at + 1 + MARGIN)
    if start is not None:
        yield start, end


# Labels: 0 outside, then the first and the further characters of each kind.
LABELS = 1 + 2 * len(KINDS)
# Digits are read alike, and so are small letters (with all characters beyond ASCII) and
# capitals: what matters is the shape. 0 stands for what lies outside the window.
_SHAPE = np.array([1 + (ord("0") if chr(c).isdigit() else ord("a") if chr(c).islower() else
                        ord("A") if chr(c).isupper() else c) for c in range(128)] + [1 + ord("a")])


def shapes(text: str) -> np.ndarray:
    """Each character's shape as a number from 1."""
    return _SHAPE[np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32), 128)]


class Tagger:
    """A bidirectional LSTM over characters whose scores a CRF turns into labels.

    ``weights`` has ``inputs`` (a row for each direction and shape), ``state``, ``out`` and
    ``moves``, the CRF's scores from one label to the next.
    """

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights

    @classmethod
    def fresh(cls, units: int = 16, seed: int = 0) -> Tagger:
        draw = np.random.default_rng(seed)
        inputs = draw.normal(0, 0.3, (2, len(_SHAPE) + 1, 4 * units))
        inputs[..., units:2 * units] += 1  # remember at first
        return cls({name: values.astype(np.float32) for name, values in {
            "inputs": inputs, "state": draw.normal(0, units ** -0.5, (2, units, 4 * units)),
            "out": draw.normal(0, 0.1, (2 * units + 1, LABELS)),
            "moves": np.zeros((LABELS, LABELS))}.items()})

    def read(self, codes: np.ndarray) -> tuple[np.ndarray, list]:
        """Label scores by place and window, and what each step of the LSTM computed."""
        inputs, state = self.weights["inputs"], self.weights["state"]
        n, width = codes.shape
        units = state.shape[1]
        both = np.stack([codes, codes[:, ::-1]])
        hidden = cell = np.zeros((2, n, units), np.float32)
        outputs, steps = np.empty((width, 2, n, units), np.float32), []
        sides = np.arange(2)[:, None]
        for t in range(width):
            gates = inputs[sides, both[:, :, t]] + hidden @ state
            opened = 1 / (1 + np.exp(-gates[..., :3 * units]))
            new = np.tanh(gates[..., 3 * units:])
            take, keep, show = np.split(opened, 3, -1)
            before, was = cell, hidden
            cell = keep * before + take * new
            bent = np.tanh(cell)
            hidden = outputs[t] = show * bent
            steps.append((both[:, :, t], was, before, opened, new, bent))
        features = np.concatenate([outputs[:, 0], outputs[::-1, 1],
                                   np.ones((width, n, 1), np.float32)], -1)
        return features @ self.weights["out"], [features, steps]

    def labels(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best sequence of labels for each window, and how far each beats being outside."""
        scores, _ = self.read(codes)
        best, back = scores[0], []
        for score in scores[1:]:
            ways = best[:, :, None] + self.weights["moves"]
            back.append(ways.argmax(1))
            best = ways.max(1) + score
        path, rows = [best.argmax(1)], np.arange(len(codes))
        for step in reversed(back):
            path.append(step[rows, path[-1]])
        path = np.array(path[::-1])
        lead = np.take_along_axis(scores, path[..., None], 2)[..., 0] - scores[..., 0]
        return path.T, lead.T

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the windows' labels, and its gradients."""
        scores, (features, steps) = self.read(codes)
        moves, n = self.weights["moves"], len(codes)
        gold, rows = labels.T, np.arange(n)
        # Sums over all sequences of labels, from the left and from the right.
        top = scores.max(2, keepdims=True)
        here, step = np.exp(scores - top), np.exp(moves)
        ahead, behind = np.empty_like(here), np.ones_like(here)
        size = np.empty_like(top)
        for t in range(len(scores)):
            ahead[t] = here[t] * (ahead[t - 1] @ step if t else 1)
            size[t] = ahead[t].sum(1, keepdims=True)
            ahead[t] /= size[t]
        here /= size
        for t in range(len(scores) - 1, 0, -1):
            behind[t - 1] = (here[t] * behind[t]) @ step.T
        loss = (np.log(size) + top).sum() - moves[gold[:-1], gold[1:]].sum() \
            - np.take_along_axis(scores, gold[..., None], 2).sum()
        d_scores = ahead * behind
        d_moves = np.einsum("tnj,tnk->jk", ahead[:-1], (here * behind)[1:], optimize=True) * step
        np.subtract.at(d_moves, (gold[:-1], gold[1:]), 1)
        np.subtract.at(d_scores, (np.arange(len(scores))[:, None], rows, gold), 1)
        d_features = d_scores @ self.weights["out"].T
        units = self.weights["state"].shape[1]
        found = {"moves": d_moves, "out": np.tensordot(features, d_scores, ((0, 1), (0, 1))),
                 "inputs": np.zeros_like(self.weights["inputs"]),
                 "state": np.zeros_like(self.weights["state"])}
        d_out = np.stack([d_features[..., :units], d_features[::-1, :, units:2 * units]], 1)
        d_hidden = d_cell = np.zeros_like(d_out[0])
        turned, d_inputs = self.weights["state"].transpose(0, 2, 1), []
        for t in range(len(scores) - 1, -1, -1):
            _, was, before, opened, new, bent = steps[t]
            take, keep, show = np.split(opened, 3, -1)
            d_hidden = d_hidden + d_out[t]
            d_cell = d_cell + d_hidden * show * (1 - bent * bent)
            d_gates = np.concatenate([
                np.concatenate([d_cell * new, d_cell * before, d_hidden * bent], -1) * opened * (1 - opened),
                d_cell * take * (1 - new * new)], -1)
            d_inputs.append(d_gates)
            found["state"] += was.transpose(0, 2, 1) @ d_gates
            d_hidden, d_cell = d_gates @ turned, d_cell * keep
        read = np.concatenate([step[0] for step in reversed(steps)], 1)
        for side, slopes in enumerate(np.concatenate(d_inputs, 1)):
            order = np.argsort(read[side], kind="stable")
            shape, first = np.unique(read[side][order], return_index=True)
            found["inputs"][side, shape] = np.add.reduceat(slopes[order], first, 0)
        return float(loss) / n, {name: value / n for name, value in found.items()}


def _varied(text: str, spans: list[Span], draw: random.Random) -> tuple[str, list[Span]]:
    """The text with phone and card numbers also as people write them who follow no pattern."""
    parts, moved, end = [], [], 0
    for kind, start, stop in sorted(spans, key=lambda s: s[1]):
        if start < end:
            continue
        parts.append(text[end:start])
        value = text[start:stop]
        if KINDS[kind] == "phone" and draw.random() < 0.5:
            value = re.sub(r"^\+[0-9]+[ .-]*", "", value)
            if draw.random() < 0.5:
                value = re.sub("[ ().-]+", draw.choice("-. "), value.strip("()"))
        if KINDS[kind] == "card" and draw.random() < 0.5:
            value = draw.choice(" -.").join(re.findall("[0-9]{1,4}", value))
        at = sum(map(len, parts))
        moved.append((kind, at, at + len(value)))
        parts.append(value)
        end = stop
    return "".join([*parts, text[end:]]), moved


def train_tagger(examples: list[tuple[str, list[Span]]], steps: int = 200, batch: int = 32,
                 rate: float = 0.02, seed: int = 0) -> Tagger | None:
    """Learn from excerpts (up to ``WINDOW`` characters are read) with their spans.

    The same examples give the same tagger; without any there is none.
    """
    if not examples:
        return None
    draw, tagger = random.Random(seed), Tagger.fresh(seed=seed)
    mean = {name: np.zeros_like(w) for name, w in tagger.weights.items()}
    square = {name: np.zeros_like(w) for name, w in tagger.weights.items()}
    for step in range(1, steps + 1):
        some = [_varied(*draw.choice(examples), draw) for _ in range(batch)]
        width = min(WINDOW, max(len(text) for text, _ in some))
        codes, labels = np.zeros((2, batch, width), np.int64)
        for row, (text, spans) in enumerate(some):
            offset = draw.randint(0, max(0, width - len(text)))
            read = shapes(text)[:width - offset]
            codes[row, offset:offset + len(read)] = read
            for kind, start, end in spans:
                labels[row, offset + start:offset + end] = 2 + 2 * kind
                labels[row, offset + start:offset + start + 1] = 1 + 2 * kind
        _, slopes = tagger.gradients(codes, labels)
        size = float(np.sqrt(sum((s * s).sum() for s in slopes.values())))
        for name, slope in slopes.items():
            slope = slope * min(1, 5 / max(size, 1e-9))
            mean[name] += 0.1 * (slope - mean[name])
            square[name] += 0.01 * (slope * slope - square[name])
            tagger.weights[name] -= (rate * min(1, 2 - 2 * step / steps) * mean[name] / (1 - 0.9 ** step)
                                     / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return tagger


def _may_be(kind: int, text: str) -> bool:
    """Whether a span has what its kind can't do without."""
    digits = sum(c in "0123456789" for c in text)
    return (0 < text.find("@") < len(text) - 3, text.count(".") == 3 and digits >= 4, 12 <= digits <= 19,
            9 <= digits <= 15)[kind]


def best_apart(spans: list[tuple[int, int, int, float]]) -> list[Span]:
    """Of spans ``start, end, kind, weight`` those that don't overlap and weigh most together."""
    spans = sorted(spans, key=lambda s: (s[1], s[0]))
    ends, best = [s[1] for s in spans], [(0.0, None, -1)]
    for i, (start, _, _, weight) in enumerate(spans):
        before = bisect_right(ends, start, 0, i)
        with_it = best[before][0] + weight
        best.append((with_it, i, before) if with_it > best[-1][0] else (best[-1][0], None, i))
    found, at = [], len(spans)
    while at > 0:
        _, i, at = best[at]
        if i is not None:
            found.append((spans[i][2], spans[i][0], spans[i][1]))
    return found[::-1]


def tagged_spans(texts: list[str], tagger: Tagger, block: int = 1000) -> Iterator[list[Span]]:
    """The spans that the tagger finds in each text."""
    def windows() -> Iterator[tuple[int, int, np.ndarray]]:
        for row, text in enumerate(texts):
            for start, end in stretches(text):
                read = shapes(text[start:end])
                for at in range(0, max(1, len(read) - WINDOW + STEP), STEP):
                    part = read[at:at + WINDOW]
                    yield row, start + at, np.pad(part, (0, WINDOW - len(part)))

    def decoded(held: list[tuple[int, int, np.ndarray]]) -> None:
        labels, lead = tagger.labels(np.array([codes for _, _, codes in held]))
        for i in np.flatnonzero(labels.any(1)).tolist():
            row, offset, _ = held[i]
            path = labels[i]
            # A span goes on while its further characters have the label after that of its first.
            starts = np.flatnonzero((path % 2 == 1) | ((path > 0) & (np.diff(path, prepend=0) != 0)
                                                       & (np.diff(path, prepend=0) != 1)))
            for start in starts.tolist():
                inside = path[start] + path[start] % 2
                more = np.flatnonzero(path[start + 1:] != inside)
                end = start + 1 + int(more[0]) if len(more) else WINDOW
                kind = int(inside) // 2 - 1
                text = texts[row]
                # What reaches the window's edge is whole in the next window.
                cut = (start == 0 < offset and SIGN.match(text, offset - 1)) \
                    or (end == WINDOW and SIGN.match(text, offset + end))
                if not cut and _may_be(kind, text[offset + start:offset + end]):
                    found[row].append((offset + start, min(offset + end, len(text)), kind,
                                       float(lead[i, start:end].sum())))

    found: list[list[tuple[int, int, int, float]]] = [[] for _ in texts]
    held = []
    for window in windows():
        held.append(window)
        if len(held) == block:
            decoded(held)
            held = []
    if held:
        decoded(held)
    return map(best_apart, found)


def _unsure(text: str, spans: list[Span]) -> bool:
    """Whether a text has a long number outside the spans, which may be unlabelled personal data."""
    for _, start, end in spans:
        text = text[:start] + "x" * (end - start) + text[end:]
    return re.search(r"(?:[0-9][ ().-]*+){9}", text) is not None


def _examples(texts: DataFrame, most: int) -> list[tuple[str, list[Span]]]:
    """Up to ``most`` short excerpts around digits and at signs, with their spans by pattern."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for text in batch.column(0).to_pylist():
                found.update(text[start:end] for start, end in stretches(text) if end - start <= WINDOW)
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string())], ["excerpt"])

    rows = texts.where("text IS NOT NULL").select("text").mapInArrow(cut, "excerpt string").distinct() \
        .orderBy(F.xxhash64("excerpt"), "excerpt").limit(most).collect()
    labelled = ((row["excerpt"], pattern_spans(row["excerpt"], checked=False)) for row in rows)
    return [(text, spans) for text, spans in labelled if not _unsure(text, spans)]


def find_personal_data(docs: DataFrame, max_examples: int = 4000) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs``.

    ``spans`` are structs of ``kind`` (email, ip, card, phone), ``start``, ``end`` (characters, the
    end not included) and ``by_pattern``, ordered by kind and start. Those found by pattern
    are all kept; of the tagger's, those that overlap none of them. The tagger learns
    from ``max_examples`` excerpts of ``docs``, chosen by hash, without those that have a long number of no
    known kind. Null and empty texts have no spans, and repeated rows have the same. Only
    ``doc_id`` and ``text`` are read.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"),
                        F.when(F.col("text").rlike("[0-9@]"), F.col("text")).alias("text"))
    tagger = train_tagger(_examples(texts, max_examples))
    weights = tagger and tagger.weights

    def find(texts: pd.Series) -> pd.Series:
        some = texts.dropna()
        known = [pattern_spans(text) for text in some]
        more = tagged_spans(some.tolist(), Tagger(weights)) if weights else [[]] * len(some)
        out = pd.Series([[]] * len(texts), texts.index, dtype=object)
        for place, by_pattern, tagged in zip(some.index, known, more):
            taken = sorted((start, end) for _, start, end in by_pattern)
            ends = np.maximum.accumulate([end for _, end in taken]) if taken else []
            free = []
            for kind, start, end in tagged:
                before = bisect_right(taken, (end - 1, float("inf")))  # these start before its end
                if not before or ends[before - 1] <= start:
                    free.append((kind, start, end))
            out[place] = [{"kind": KINDS[kind], "start": start, "end": end, "by_pattern": known_one}
                          for kind, start, end, known_one in sorted(
                              [(*s, True) for s in by_pattern] + [(*s, False) for s in free])]
        return out

    schema = "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
    return texts.select("doc_id", F.pandas_udf(find, schema)("text").alias("spans"))


def personal_data_digest(found: DataFrame) -> DataFrame:
    """Counts of the spans found by pattern, a digest of them, and all spans as text."""
    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    by_pattern = F.filter("spans", lambda s: s["by_pattern"])
    return found.select(
        "doc_id", *[F.size(F.filter(by_pattern, lambda s: s["kind"] == kind)).cast("long")
                    .alias(f"n_{kind}") for kind in KINDS],
        F.sha2(joined(by_pattern), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
