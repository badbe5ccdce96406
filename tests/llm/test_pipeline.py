"""Stages of the corpus pipeline on rows without an id and on repeated rows. All texts are made up."""

from __future__ import annotations

import corpus_pipeline


def test_one_row_of_each_group_is_kept(spark):
    texts = {name: " ".join(f"{name}{i}" for i in range(300)) for name in "abcdef"}
    rows = [
        (None, texts["a"], "en"),  # no near copy
        (None, texts["b"], "en"), (7, texts["b"] + " more", "en"), (9, texts["b"], "en"),
        (3, texts["c"], "en"), (3, texts["c"], "en"), (3, texts["c"], None),  # repeated rows
        (None, texts["d"], "en"), (None, texts["d"], "en"),
        (5, texts["e"], "en"), (5, texts["f"], "en"),  # one id, two texts
        (None, None, None), (None, "", None),
    ]
    docs = spark.createDataFrame([(i, t, lang, "web", len(t or "")) for i, t, lang in rows],
                                 "doc_id long, text string, lang string, source string, n_chars int")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == corpus_pipeline.COLUMNS
    found = sorted((row.doc_id or 0, (row.text or "")[:1]) for row in kept.collect())
    assert found == [(0, ""), (0, "a"), (0, "d"), (3, "c"), (5, "e"), (5, "f"), (7, "b")]
    assert corpus_pipeline.keep_one_of_each_group(spark, docs.limit(0), "").count() == 0
