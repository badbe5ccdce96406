"""SimHash groups against a brute-force comparison of all fingerprints. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from termsift.llm import simhash


def brute_components(values: dict[int, int], distance: int) -> dict[int, int]:
    parent = {doc: doc for doc in values}

    def root(doc: int) -> int:
        while parent[doc] != doc:
            doc = parent[doc]
        return doc

    for a in values:
        for b in values:
            if a < b and (values[a] ^ values[b]).bit_count() <= distance:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {doc: root(doc) for doc in values}


@pytest.mark.parametrize("distance", [0, 1, 2, 4, 5])
def test_views_meet_every_close_pair(distance):
    rng = random.Random(distance)
    plan = simhash.views(distance)
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), distance):
            b ^= 1 << bit
        values = np.array([a, b], np.uint64)
        met = False
        for view in plan:
            rows, found = simhash.anchors(values, view)
            met |= bool(set(found[rows == 0].tolist()) & set(found[rows == 1].tolist()))
        assert met


def test_links_match_brute_force(spark):
    rng = random.Random(7)
    values = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(400):  # chains of small steps, and one tight group
        values.append(rng.choice(values) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))))
    values += [values[0] ^ (1 << a | 1 << b) for a in range(12) for b in range(a)]
    values = {i: v for i, v in enumerate(dict.fromkeys(values))}
    signed = [(i, v - (1 << 64) if v >> 63 else v) for i, v in values.items()]
    frame = spark.createDataFrame(signed, "doc_id long, fingerprint long")
    groups = simhash.connected_components(simhash.fingerprint_links(frame, 4))
    ids = {v: i for i, v in signed}
    members: dict[int, set[int]] = {}
    for row in groups.collect():
        members.setdefault(row.component, set()).add(ids[row.node])
    want: dict[int, set[int]] = {}
    for doc, group in brute_components(values, 4).items():
        want.setdefault(group, set()).add(doc)
    assert sorted(map(sorted, members.values())) == sorted(sorted(g) for g in want.values() if len(g) > 1)


def test_odd_texts(spark):
    base = " ".join(f"word{i}" for i in range(300))
    rows = [
        (1, None), (2, ""), (3, " \n\t"), (4, "two words"), (5, "TWO  words"), (6, base), (7, base + " more"),
        (8, base), (None, base), (9, "é è ê ë à"), (10, "x" * 100_000),
    ]
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in rows], "doc_id long, text string, fingerprint string, component_id int")
    got = {(r.doc_id, r.component_id): r.fingerprint for r in simhash.near_duplicates(docs).collect()}
    assert set(got) == {(1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (6, 6), (7, 6), (8, 6), (None, 6), (9, 9), (10, 10)}
    assert got[1, 1] == 0
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
