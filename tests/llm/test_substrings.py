"""Repeated passages against a brute-force search of all windows. All texts are made up."""

from __future__ import annotations

import random

import pytest

from termsift.llm import substrings


def brute(rows: list[tuple[int, str | None]], window: int) -> dict[int, str]:
    words = {doc: (text or "").encode().split() for doc, text in rows}
    grams = {doc: [tuple(w[i:i + window]) for i in range(len(w) - window + 1)] for doc, w in words.items()}
    first: dict[tuple, int] = {}
    for doc in sorted(grams):
        for gram in grams[doc]:
            first.setdefault(gram, doc)
    kept = {}
    for doc, own in grams.items():
        gone = {i + k for i, gram in enumerate(own) if first[gram] < doc for k in range(window)}
        kept[doc] = b" ".join(w for i, w in enumerate(words[doc]) if i not in gone).decode()
    return kept


@pytest.mark.parametrize("window", [1, 2, 5, 50])
def test_matches_brute_force(spark, window):
    rng = random.Random(window)
    passages = [[f"w{rng.randrange(400)}" for _ in range(rng.randint(1, 3 * window))] for _ in range(12)]
    rows: list[tuple[int, str | None]] = [(900, None), (901, ""), (902, "é " * 200), (903, "é " * 120), (904, "é " * 200)]
    for doc in rng.sample(range(800), 60):
        parts = [rng.choice(passages) if rng.random() < 0.5 else [f"w{rng.randrange(400)}" for _ in range(rng.randint(1, window))]
                 for _ in range(rng.randint(0, 8))]
        rows.append((doc, " \n".join(" ".join(part) for part in parts)))
    docs = spark.createDataFrame([(d, t, 1, "x") for d, t in rows], "doc_id long, text string, n_words int, window string")
    got = substrings.without_passages(docs, substrings.repeated_passages(docs, window)).collect()
    want = brute(rows, window)
    assert {row.doc_id: row.kept for row in got} == want and len(got) == len(rows)
    assert all(row.n_removed == row.n_words - len(row.kept.split()) for row in got)


def test_rows_without_a_clear_id(spark):
    long = " ".join(f"n{i}" for i in range(60))
    rows = [(None, long), (5, long), (5, long + " more"), (6, long), (6, long), (7, "short"), (8, long), (8, "a short text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = substrings.without_passages(docs, substrings.repeated_passages(docs)).collect()
    assert sorted((row.doc_id or 0, row.n_removed) for row in got) == [(0, 0), (5, 0), (5, 0), (6, 60), (6, 60), (7, 0), (8, 0), (8, 0)]
    assert substrings.repeated_passages(docs.limit(0)).count() == 0


def test_one_passage_in_most_documents(spark):
    passage = " ".join(f"p{i}" for i in range(70))
    rows = [(i, f"a{i} b{i} {passage} c{i}" if i % 4 else f"a{i} b{i}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = substrings.without_passages(docs, substrings.repeated_passages(docs)).collect()
    assert len(got) == len(rows)
    assert all(row.n_removed == (70 if row.doc_id % 4 and row.doc_id > 1 else 0) for row in got)


def test_both_hashes_of_a_window_ignore_its_place():
    words = substrings.word_hashes(b"a b c d e a b c d e")
    one, other = (substrings.window_hashes(words, 5, base) for base in (substrings.BASE, substrings.OTHER_BASE))
    assert one[0] == one[5] and other[0] == other[5]
    assert len(set(one.tolist()) | set(other.tolist())) == 10
