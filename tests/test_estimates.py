"""Estimates stay within their stated error bounds; the sample keeps every category."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from termsift.plans import approx, reports
from termsift.plans.corpus import review_corpus
from termsift.sources.reviews import read_reviews


def test_distinct_terms_within_five_percent(spark, small_dir):
    corpus = review_corpus(spark, small_dir)
    exact = {
        r.category: r.t
        for r in corpus.docs.select("category", F.explode_outer("tokens").alias("term"))
        .groupBy("category").agg(F.countDistinct("term").alias("t")).collect()
    }
    for r in approx.approx_distinct_terms(spark, small_dir).collect():
        want = exact.get(r.category, 0)
        assert abs(r.terms_estimate - want) <= 0.05 * want


def test_length_quantiles_within_one_percent_rank(spark, small_dir):
    corpus = review_corpus(spark, small_dir)
    lengths = {}
    for r in corpus.docs.select("category", F.size("tokens").alias("n")).collect():
        lengths.setdefault(r.category, []).append(r.n)
    for r in approx.approx_review_length_quantiles(spark, small_dir).collect():
        values = sorted(lengths[r.category])
        n = len(values)
        below = sum(v < r.tokens for v in values)
        at_most = sum(v <= r.tokens for v in values)
        target = r.q * n
        assert below - 0.01 * n - 1 <= target <= at_most + 0.01 * n + 1


def test_stratified_sample_bounds(spark):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    sample = reports.stratified_review_sample(spark, folder)
    sizes = {r.category: r.n_c for r in read_reviews(spark, folder).groupBy("category").agg(F.count("*").alias("n_c")).collect()}
    got = {r.category: r["count"] for r in sample.groupBy("category").count().collect()}
    assert set(got) == set(sizes)
    for category, n_c in sizes.items():
        expect = 0.01 * n_c
        assert got[category] >= 1
        assert abs(got[category] - expect) <= 3 * math.sqrt(expect) + 1 or got[category] == 1
    keys = ["asin", "unixReviewTime", "reviewerID", "category"]
    assert sample.select(keys).exceptAll(read_reviews(spark, folder).select(keys)).isEmpty()
