"""Benchmark windows against a brute-force search. All texts are made up."""

from __future__ import annotations

import random
import re

from termsift.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute(text: str | None, items: list[tuple[int | None, str | None]], window: int) -> tuple[int, set[int], set[str]]:
    own, hit, found = words(text), set(), set()
    for item, content in items:
        parts = words(content)
        for start in range(max(1, len(parts) - window + 1)) if parts else ():
            part = parts[start:start + window]
            for i in range(len(own) - len(part) + 1):
                if own[i:i + len(part)] == part:
                    hit.update(range(i, i + len(part)))
                    found.add(str(item))
    return len(own), hit, found


def test_matches_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    vocabulary = ["Été", "the", "THE", "of", "x1", "İs", "ß", "a-b", "don't"] + [f"w{i}" for i in range(12)]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(rng.choice([1, 3, 4, 9, 30]))) for i in range(12)] + [(12, None), (13, ""), (14, "!?"), (3, text(6))]
    docs = [(i, " ".join([text(rng.randint(0, 30)), rng.choice(items)[1] or "", text(5)])) for i in range(40)] + [(90, None), (91, "")]
    frame = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, n_words int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for size in (decontamination.PASS_CHARS, 40):  # all items in one pass, then in several
        monkeypatch.setattr(decontamination, "PASS_CHARS", size)
        rows = decontamination.benchmark_hits(frame, bench, window=4).collect()
        assert len(rows) == len(docs)
        for row in rows:
            hit = {i for span in row.spans for i in range(span.first, span.after)}
            assert (row.n_words, hit, {span["item"] for span in row.spans}) == brute(dict(docs)[row.doc_id], items, 4)
        kept = {row.doc_id for row in decontamination.without_benchmark(frame, bench, window=4).collect()}
        assert kept == {i for i, t in docs if not brute(t, items, 4)[1]}


def test_every_row_comes_back_from_several_passes(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (1, "x"), (None, "d e f g"), (None, "x y")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b"), (2, "d e f"), (3, "b c")], "item_id long, text string")
    found = []
    for size in (decontamination.PASS_CHARS, 1):
        monkeypatch.setattr(decontamination, "PASS_CHARS", size)
        rows = decontamination.benchmark_hits(docs, items).collect()
        found.append(sorted((row.doc_id or 0, row.n_words, sorted(map(tuple, row.spans))) for row in rows))
    assert found[0] == found[1] and len(found[0]) == 5


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(row) for row in decontamination.benchmark_hits(docs, none).collect()] == [(1, 2, [])]
    assert decontamination.benchmark_hits(docs.limit(0), none).count() == 0
