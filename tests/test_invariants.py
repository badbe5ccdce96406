"""Laws that hold for any corpus, checked on the small tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from termsift.functions.chi2 import CELLS_COMPAT, CELLS_TEXTBOOK
from termsift.operators import selection
from termsift.plans.corpus import corpus_from_reviews, review_corpus, stop_words
from termsift.sources.reviews import read_reviews


@pytest.fixture(scope="module")
def corpus(spark, small_dir):
    return review_corpus(spark, small_dir)


def test_a_sums_to_df_over_categories(corpus):
    counts = corpus.counts()
    bad = counts.groupBy("term", "df").agg(F.sum("a").alias("s")).where(F.col("s") != F.col("df"))
    assert bad.count() == 0


@pytest.mark.parametrize("kind", [CELLS_COMPAT, CELLS_TEXTBOOK])
def test_cells_sum_to_n(corpus, kind):
    cells = corpus.cells(kind)
    assert cells.where(F.col("a") + F.col("b") + F.col("c") + F.col("d") != corpus.n).count() == 0


def test_textbook_cells_are_never_negative(corpus):
    cells = corpus.cells(CELLS_TEXTBOOK)
    assert cells.where((F.col("a") < 1) | (F.col("b") < 0) | (F.col("c") < 0) | (F.col("d") < 0)).count() == 0
    assert corpus.scores(CELLS_TEXTBOOK).where(F.col("chi2") < 0).count() == 0


def test_compat_b_at_least_a(corpus):
    assert corpus.cells(CELLS_COMPAT).where(F.col("b") < F.col("a")).count() == 0


@pytest.mark.parametrize("k", [1, 5, 200])
def test_at_most_k_terms_per_category_with_dense_ranks(corpus, k):
    top = corpus.top_terms(CELLS_COMPAT, k)
    per = top.groupBy("category").agg(F.count("*").alias("n"), F.max("rank").alias("r"), F.countDistinct("term").alias("t"))
    assert per.where((F.col("n") > k) | (F.col("r") != F.col("n")) | (F.col("t") != F.col("n"))).count() == 0


def test_selected_postings_are_a_subset(corpus):
    postings = corpus.postings()
    chosen = selection.select_postings(postings, corpus.dictionary(CELLS_COMPAT, 200))
    assert chosen.exceptAll(postings).count() == 0


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    reviews = read_reviews(spark, small_dir)
    one = corpus_from_reviews(reviews.coalesce(1), stop_words(spark, small_dir))
    many = corpus_from_reviews(reviews.repartition(7), stop_words(spark, small_dir))
    a = one.top_terms(CELLS_TEXTBOOK, 50)
    b = many.top_terms(CELLS_TEXTBOOK, 50)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_row_ids_are_unique_and_stable(spark, small_dir):
    reviews = read_reviews(spark, small_dir)
    ids = reviews.select("row_id")
    assert ids.distinct().count() == reviews.count()
    assert ids.exceptAll(read_reviews(spark, small_dir).select("row_id")).count() == 0


def test_row_ids_across_several_files(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    folder = tmp_path / "reviews.parquet"
    folder.mkdir()
    for part in range(3):
        rows = {"asin": [f"p{part}-{i}" for i in range(5)], "reviewText": ["x"] * 5}
        pq.write_table(pa.table(rows), str(folder / f"part-{part}.parquet"))
    reviews = read_reviews(spark, str(tmp_path))
    ids = [r.row_id for r in reviews.collect()]
    assert len(ids) == 15 and len(set(ids)) == 15
    again = sorted(r.row_id for r in read_reviews(spark, str(tmp_path)).collect())
    assert sorted(ids) == again
