"""Chains and influence on made-up graphs, against direct solutions."""

from __future__ import annotations

import random

import numpy as np
import pytest

from sabia.operators import graph


def test_origins_of_long_chains_and_loops(spark):
    links = [(i, i - 1) for i in range(1, 1001)]  # 1000 -> ... -> 0
    links += [(2000, 2001), (2001, 2002), (2002, 2000), (2003, 2001), (2004, 2004)]  # loops
    links += [(i, 500) for i in range(3000, 3100)] + [(4000, 4001)]
    random.Random(1).shuffle(links)
    got = {r.id: (r.root, r.steps)
           for r in graph.origins(spark.createDataFrame(links, "id long, parent long")).collect()}
    want = {i: (0, i) for i in range(1, 1001)} | {i: (0, 501) for i in range(3000, 3100)}
    assert got == want | {4000: (4001, 1)}
    assert graph.origins(spark.createDataFrame([], "id long, parent long")).count() == 0


def solved(edges: list[tuple]) -> dict[int, float]:
    nodes = sorted({x for a, b, _ in edges for x in (a, b)})
    at, n = {x: i for i, x in enumerate(nodes)}, len(nodes)
    step = np.zeros((n, n))
    for a, b, weight in edges:
        if a != b:
            step[at[b], at[a]] += weight
    total = step.sum(0)
    step = np.where(total > 0, step / np.where(total > 0, total, 1), 1 / n)
    return dict(zip(nodes, np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))))


@pytest.mark.parametrize("kind", ["random", "ring", "two", "line", "alone"])
def test_influence_equals_the_direct_solution(spark, kind):
    draw = random.Random(2)
    edges = {
        # popular nodes, dead ends and links of a node to itself
        "random": [(draw.randint(1, 60), int(draw.paretovariate(1)) % 80, draw.randint(1, 5))
                   for _ in range(300)],
        "ring": [(i, (i + 1) % 7, 1) for i in range(7)],
        "two": [(1, 2, 1), (2, 1, 3), (3, 1, 1)],
        "line": [(i, i + 1, 1) for i in range(12)],
        "alone": [(5, 5, 2)],
    }[kind]
    got = {r.node: r.influence for r in graph.influence(
        spark.createDataFrame(edges, "src long, dst long, weight long")).collect()}
    assert got == pytest.approx(solved(edges), rel=1e-3)
    assert sum(got.values()) == pytest.approx(1, abs=1e-3)


def test_influence_of_nothing(spark):
    assert graph.influence(spark.createDataFrame([], "src long, dst long, weight long")).count() == 0
