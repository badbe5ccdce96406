"""Stored results read back to what was written."""

from __future__ import annotations

from pyspark.sql import functions as F

from termsift.operators import tfidf
from termsift.plans.corpus import review_corpus


def test_index_has_one_row_per_term(spark, small_dir):
    corpus = review_corpus(spark, small_dir)
    index = tfidf.inverted_index(corpus.all_postings(), corpus.n)
    sizes = {(r.term, r.df) for r in index.select("term", "df").collect()}
    assert index.count() == len(sizes) == corpus.df().count()  # from terms seen once to those in most reviews
    assert {df for _, df in sizes} >= {1} and max(df for _, df in sizes) > corpus.n / 4
    assert index.select(F.explode("postings")).count() == corpus.postings().count()
