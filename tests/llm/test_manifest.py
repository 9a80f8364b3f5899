"""Merkle proofs against a plain-Python tree."""

from __future__ import annotations

import hashlib
import random
import zlib

from pyspark.sql import functions as F

from sabia.llm import manifest

ROWS = "doc_id long, text string, lang string, source string, n_chars long, tree string, path string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple, text: str | None) -> str:
    values = (row[0], row[3], row[2], row[4], text)
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i:i + 8]) for i in range(0, len(out[-1]), 8)])
    return out


def expected(rows: list[tuple]) -> list[tuple]:
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = {x: sorted((r for r in rows if r[2] == x), key=lambda r: (r[0], leaf(r, r[1])))
              for x in langs}
    trees = {x: levels([leaf(r, r[1]) for r in groups[x]]) for x in langs}
    top = levels([trees[x][-1][0] for x in langs])
    out = []
    for place, lang in enumerate(langs):
        for i, row in enumerate(groups[lang]):
            text = row[1]
            if text and zlib.crc32(str(row[0]).encode()) % 3 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            node, siblings = leaf(row, text), []
            for tree, at in ((trees[lang], i), (top, place)):
                for nodes in tree[:-1]:
                    run = nodes[at // 8 * 8:at // 8 * 8 + 8]
                    before, after = run[:at % 8], run[at % 8 + 1:]
                    siblings += before + after
                    node = digest(*before, node, *after)
                    at //= 8
            root = top[-1][0]
            out.append((row[0], leaf(row, row[1]), trees[lang][-1][0], root, digest(*siblings), node,
                        node == root))
    return sorted(out)


def test_every_proof_of_odd_rows(spark):
    draw = random.Random(1)
    rows = [(i, draw.choice([None, "", "Été A", "abc", "Xy z" * 5]),
             draw.choice([None, "", "en", "en", "en", "fr", "é", f"z{i % 12}"]),
             draw.choice([None, "a"]), draw.choice([None, i]), "x", "y") for i in range(600)]
    rows += [(5, "A", "en", None, 1, "x", "y")] * 2
    proofs = manifest.check_manifest(spark.createDataFrame(rows, ROWS)).collect()
    assert sorted(map(tuple, proofs)) == expected(rows)
    assert {r.verified for r in proofs} == {True, False}


def test_one_row_and_no_row(spark):
    rows = [(7, "a", None, None, None, None, None)]
    [proof] = manifest.check_manifest(spark.createDataFrame(rows, ROWS)).collect()
    assert tuple(proof) == expected(rows)[0] and proof.leaf == proof.root
    assert manifest.check_manifest(spark.createDataFrame([], ROWS)).count() == 0


def test_nodes_cover_intervals_without_gaps(spark):
    leaves = spark.range(100).select(F.lit("t").alias("tree"), "id", F.sha2(
        F.col("id").cast("string"), 256).alias("digest"))
    forest = manifest.Forest(leaves, ["id"])
    spans = [sorted((r["first"], r["last"]) for r in level.collect()) for level in forest.levels]
    assert spans == [[(i, min(i + 7, 99)) for i in range(0, 100, 8)], [(0, 63), (64, 99)], [(0, 99)]]
