"""Linked embeddings against all pairs. All vectors are made up."""

from __future__ import annotations

import numpy as np

from termsift.llm import vectors


def brute(rows, least=0.98):
    links = {row[0]: set() for row in rows}
    sound = [(i, label, np.array(v, float)) for i, label, v in rows
             if label is not None and v and None not in v and np.isfinite(np.array(v, float)).all() and np.any(v)]
    for i, a, x in sound:
        for j, b, y in sound:
            if i != j and a == b and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= least:
                links[i].add(j)
    return links


def component(links, node):
    seen, todo = {node}, [node]
    while todo:
        new = links[todo.pop()] - seen
        seen |= new
        todo += new
    return min(seen)


def test_links_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(vectors, "PART", 20)  # so that the large group is split
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((30, 24))
    rows = []
    for i in range(300):
        noise = rng.standard_normal(24) * rng.choice([0.0, 0.05, 0.15])
        rows.append((i, int(i % 3 == 0), (centres[0 if i < 90 else i % 30] + noise).tolist()))
    nan, inf = float("nan"), float("inf")
    rows += [(400, 1, None), (401, 1, []), (402, 1, [0.0] * 24), (403, 1, [nan] * 24), (404, 1, [inf] + [1.0] * 23),
             (405, None, rows[0][2]), (406, 1, [1.0]), (407, 1, [2.0]), (408, 1, [-1.0]), (409, 1, [None] + [1.0] * 23),
             (410, 1, [1e300, 1e300]), (411, 1, [1e-300, 1e-300])]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    got = {row.vec_id: row for row in vectors.near_duplicates(frame).collect()}
    want = brute(rows[:-2]) | {410: {411}, 411: {410}}
    assert len(got) == len(rows)
    assert {i: row.n_links for i, row in got.items()} == {i: len(found) for i, found in want.items()}
    assert all(row.component_id == component(want, i) and row.kept == (row.component_id == i) for i, row in got.items())
    assert vectors.near_duplicates(frame.limit(0)).count() == 0


def test_recall_near_the_limit(spark):
    rng = np.random.default_rng(2)
    first = rng.standard_normal((4000, 64))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    side = rng.standard_normal((4000, 64))
    side -= (side * first).sum(axis=1, keepdims=True) * first
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    second = 0.9805 * first + (1 - 0.9805**2) ** 0.5 * side
    rows = [(i, 1, v.tolist()) for i, v in enumerate(np.concatenate([first, second]))]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    found = vectors.near_duplicates(frame).where("n_links > 0").count()
    assert found >= 0.99 * len(rows)


def test_equal_vectors_and_shared_ids(spark):
    rng = np.random.default_rng(3)
    near = rng.standard_normal(24)
    rows = [(i, 1, near.tolist()) for i in range(10, 30_010)]  # one vector in nearly all rows
    rows += [(1, 1, (near + 0.01).tolist()), (2, 1, (-near).tolist()), (3, 2, near.tolist()), (2, 1, (-near).tolist())]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    got = {(r.vec_id, r.n_links, r.component_id, r.kept) for r in vectors.near_duplicates(frame).collect()}
    assert got == {(1, 30_000, 1, True), (2, 0, 2, True), (3, 0, 3, True)} | {(i, 30_000, 1, False) for i in range(10, 30_010)}

    # Rows that share an id but not their vector: one of them counts, whichever way the rows come.
    rows = [(5, 1, near.tolist()), (5, 1, (-near).tolist()), (6, 1, near.tolist()), (7, 1, (-near).tolist())]
    results = [sorted(map(tuple, vectors.near_duplicates(spark.createDataFrame(r, frame.schema)).collect())) for r in (rows, rows[::-1])]
    assert results[0] == results[1] and sorted(row[1] for row in results[0]) == [0, 1, 1, 1]


def test_cap_height_needs_no_table_of_all_directions():
    code = vectors.CapCode(64, 3000)  # nine million directions
    units = np.random.default_rng(5).standard_normal((200, 64))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    scores = zip(*code._scores(units))
    held = np.mean([np.count_nonzero(a[:, None] + b >= code.height) for a, b in scores])
    assert vectors.CAPS / 2 < held < vectors.CAPS * 2
