"""Lookups and searches over stored postings, the chain from JSON lines, and the mended review table."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from termsift.plans import stored, vectors
from tests.fixtures import CORPUS, write_reviews


def test_chain_from_a_folder_of_json_lines(spark, tmp_path):
    folder = write_reviews(str(tmp_path / "tables"), CORPUS)
    lines = [json.dumps({"asin": a, "unixReviewTime": t, "reviewerID": u, "category": c, "reviewText": text}) for a, t, u, c, text in CORPUS]
    (tmp_path / "lines").mkdir()
    # Two files; the second ends in lines that are bad on purpose.
    (tmp_path / "lines" / "a.json").write_text("\n".join(lines[:3]))
    (tmp_path / "lines" / "b.json").write_text("\n".join([*lines[3:], '{"a":1} {"b":2}', "{cut"]))
    root = str(tmp_path / "out")
    found = {r.asin: r for r in stored.feature_chain_from_lines(spark, folder, str(tmp_path / "lines"), root, k=2).collect()}
    expected = {r.doc_key.split(";")[0]: r.vector for r in vectors.full_document_vectors(spark, folder).collect()}
    assert {asin: row.full for asin, row in found.items() if row.full} == expected and len(found) == 8
    assert all([x for x in r.full if x in r.selected] == r.selected for r in found.values())
    assert {r.reason for r in spark.read.parquet(f"{root}/quarantine").collect()} == {"not_json"}
    assert spark.read.parquet(f"{root}/quarantine").count() == 2


@pytest.mark.parametrize("fixture", ["small_dir", "odd_dir"])
def test_stored_answers_equal_the_requested_vectors(spark, request, fixture):
    folder = request.getfixturevalue(fixture)
    wanted = vectors.requested_vectors(spark, folder)
    pairs = wanted.select("request_id", F.inline("vector")).collect()
    found = stored.stored_index_lookup(spark, folder).collect()
    assert Counter((r.request_id, r.term, round(r.tfidf, 9)) for r in found) == Counter((r.request_id, r.term, round(r.tfidf, 9)) for r in pairs)
    days = vectors.selected_vectors_by_request_day(spark, folder).collect()
    assert sum(r.requests for r in days) == spark.read.parquet(f"{folder}/vector_requests.parquet").count()
    assert sum(r.vectors for r in days) == wanted.count() and sum(r.entries for r in days) == len(pairs)


def test_search_ranks_by_summed_weight(spark, tmp_path):
    folder = write_reviews(str(tmp_path), [*CORPUS, CORPUS[3]])
    hits = stored.search_reviews(spark, folder, ["STEEL knife, knife", "nothing here"], k=1).collect()
    assert [(r["query"], r["rank"], r.asin) for r in hits] == [("STEEL knife, knife", 1, "K1")] * 2
