"""Losses against a plain model, and ranking of labelled documents. Small texts are made up."""

from __future__ import annotations

from collections import Counter
from math import log2

import pytest
from pyspark.sql import functions as F

from termsift.llm import language_model as lm
from termsift.llm import simhash


def plain_loss(words: list[bytes], models: list[list[list[bytes]]], total: int) -> float:
    """Loss per word by the last of ``models``, lists of texts; each one's single words are backed by those before."""
    loss = 0.0
    for i, word in enumerate(words):
        p = 1 / total
        for texts in models:
            single = Counter(w for text in texts for w in text)
            if single:
                p = (single[word] / single.total() + p) / 2
        if i and single[words[i - 1]]:
            pairs = Counter(pair for text in models[-1] for pair in zip(text, text[1:]))
            p = (pairs[words[i - 1], word] / single[words[i - 1]] + p) / 2
        loss -= log2(p)
    return loss / max(len(words), 1)


@pytest.mark.parametrize(("chunk", "words"), [(lm.CHUNK_BYTES, lm.RANGE_WORDS), (20, 3)])
def test_matches_a_plain_model(spark, monkeypatch, chunk, words):
    monkeypatch.setattr(lm, "CHUNK_BYTES", chunk)
    monkeypatch.setattr(lm, "RANGE_WORDS", words)
    texts = ["the cat sat", "THE CAT!!", None, "", "été the the", "a dog sat", "the dog", "cat", "a cat and a dog", "x" * 5000, " \t"]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(0, texts[0], 0), (None, "the cat", 0), (None, "dog the cat sat", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, wanted int")
    split = [(text or "").encode().lower().split() for _, text, _ in rows]
    good = [row[0] in (0, 5, 7) for row in rows]
    expected = []
    for i, own in enumerate(split):
        others = [text for j, text in enumerate(split) if j != i]
        wanted = [text for j, text in enumerate(split) if j != i and good[j]]
        total = sum(map(len, split))
        expected.append((str(rows[i][0]), len(own), plain_loss(own, [others, wanted], total), plain_loss(own, [others], total)))
    found = lm.cross_entropy_difference(docs, F.col("doc_id").isin(0, 5, 7)).collect()
    found = sorted((str(r.doc_id), r.n_tokens, r.target_loss, r.background_loss) for r in found)
    assert [r[:2] for r in found] == [r[:2] for r in sorted(expected)]
    for own, other in zip(found, sorted(expected)):
        assert own[2:] == pytest.approx(other[2:])
    assert lm.cross_entropy_difference(docs.limit(0), F.lit(True)).count() == 0


def test_wanted_documents_as_a_table(spark, monkeypatch):
    monkeypatch.setattr(lm, "CHUNK_BYTES", 40)
    rows = [(i % 30, f"word{i % 7} word{i % 5} word{i % 3}") for i in range(40)] + [(None, "word1 word2"), (31, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ids = spark.createDataFrame([(i,) for i in (3, 3, 8, 12, 31, 99, None)], "doc_id long")
    found, expected = (sorted(map(str, lm.cross_entropy_difference(docs, wanted).collect())) for wanted in (ids, F.col("doc_id").isin(3, 8, 12, 31)))
    assert found == expected and len(found) == len(rows)


def test_good_documents_score_higher(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    # A text that others repeat is known to the background model, so its score tells that and not its quality.
    single = simhash.one_of_each_group(docs, shingle=4, distance=4).join(labels, "doc_id", "left").checkpoint()
    rows = lm.cross_entropy_difference(single, F.col("quality") == 1).join(labels, "doc_id").select("quality", "score").collect()
    good = sorted(row.score for row in rows if row.quality == 1)
    bad = sorted(row.score for row in rows if row.quality == 0)
    assert good[len(good) // 10] > bad[len(bad) // 2]


def test_repeated_documents_are_scored_apart(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").where("length(text) > 200")
    times = docs.groupBy("text").agg(F.count("*").alias("times"), F.min("doc_id").alias("doc_id")).drop("text")
    rows = lm.language_model_scores(spark, medium_dir).join(times, "doc_id").select("times", "background_loss").collect()
    repeated = sorted(row.background_loss for row in rows if row.times > 1)
    others = sorted(row.background_loss for row in rows if row.times == 1)
    assert repeated and repeated[len(repeated) * 9 // 10] < others[len(others) // 10]
