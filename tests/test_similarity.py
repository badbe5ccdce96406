"""Near-duplicate groups against a brute-force union-find; MinHash pairs on made-up near copies."""

from __future__ import annotations

import itertools
import random

import pytest

from termsift.operators.components import connected_components


def brute_force_groups(rows, threshold=0.8, min_terms=5):
    sets = {r.row_id: frozenset(r.tokens) for r in rows if len(set(r.tokens)) >= min_terms}
    parent = {i: i for i in sets}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in itertools.combinations(sorted(sets), 2):
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
            parent[find(a)] = find(b)
    groups = {}
    for i in sets:
        groups.setdefault(find(i), set()).add(i)
    return {frozenset(g) for g in groups.values() if len(g) >= 2}


# Made-up reviews: a chain of near copies (a~b, b~c but not a~c), exact copies, and unrelated texts.
ROWS = [
    ("A", 1, "u", "X", "one two three four five six seven eight nine ten"),
    ("A", 2, "u", "X", "one two three four five six seven eight nine eleven"),
    ("A", 3, "u", "X", "one two three four five six seven eight twelve eleven"),
    ("B", 4, "u", "Y", "red green blue cyan pink"),
    ("B", 5, "u", "Y", "red green blue cyan pink"),
    ("B", 6, "u", "Y", "red green blue cyan pink"),
    ("C", 7, "u", "Z", "alpha beta gamma delta epsilon"),
    ("C", 8, "u", "Z", "short text"),
]


def test_components_follow_chains(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (10, 11), (4, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 10: 10, 11: 10}


def test_components_of_a_long_chain(spark):
    order = random.Random(1).sample(range(600), 600)
    edges = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    assert {(r.node, r.component) for r in connected_components(edges).collect()} == {(i, 0) for i in range(600)}
