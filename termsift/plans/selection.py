"""Jobs of the chi-square selection: cells, scores, top terms, dictionaries and the filtered index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termsift.functions.chi2 import CELLS_COMPAT, CELLS_TEXTBOOK
from termsift.operators import selection, tfidf
from termsift.plans.corpus import DEFAULT_K, review_corpus
from termsift.session import materialize, new_work_dir
from termsift.sources.index_io import read_index, write_index
from termsift.sources.reviews import read_reviews
from termsift.sources.text_io import dictionary_lines, top_terms_lines, write_lines


def term_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(category, term, a)``: documents of the category containing the positive-weight term."""
    return review_corpus(spark, data_dir).counts().select("category", "term", "a")


def category_vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(category, v)``: distinct positive-weight terms per category."""
    return selection.category_vocabulary_sizes(review_corpus(spark, data_dir).counts())


def category_document_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(category, n_c)``: review rows per category value, tokenless ones included."""
    return selection.category_document_counts(read_reviews(spark, data_dir))


def contingency_cells_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells as the original chi-square step forms them (B = df, C = V - A)."""
    return review_corpus(spark, data_dir).cells(CELLS_COMPAT)


def contingency_cells_textbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard 2x2 cells of documents by category and term presence."""
    return review_corpus(spark, data_dir).cells(CELLS_TEXTBOOK)


def chi2_scores_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(category, term, chi2)`` under the original cells; scores may be negative."""
    return review_corpus(spark, data_dir).scores(CELLS_COMPAT)


def chi2_scores_textbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(category, term, chi2)`` under the standard cells."""
    return review_corpus(spark, data_dir).scores(CELLS_TEXTBOOK)


def top_terms_compat(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Each category's ``k`` best terms under the original score."""
    return review_corpus(spark, data_dir).top_terms(CELLS_COMPAT, k)


def select_top_terms(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, out: str | None = None) -> DataFrame:
    """Top ``k`` terms per category under the original score, also written as text lines."""
    top = materialize(top_terms_compat(spark, data_dir, k), "top-terms-rows")
    write_lines(top_terms_lines(top), out or new_work_dir(spark, "top-terms"))
    return top


def top_terms_textbook(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Each category's ``k`` best terms under the standard score."""
    return review_corpus(spark, data_dir).top_terms(CELLS_TEXTBOOK, k)


def merge_dictionary(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, out: str | None = None) -> DataFrame:
    """Distinct terms of every category's top ``k`` (original score), also written as one text line."""
    dictionary = materialize(selection.merge_dictionary(top_terms_compat(spark, data_dir, k)), "dictionary-rows")
    write_lines(dictionary_lines(dictionary), out or new_work_dir(spark, "dictionary"))
    return dictionary


def dictionary_textbook(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Distinct terms of every category's top ``k`` under the standard score."""
    return selection.merge_dictionary(top_terms_textbook(spark, data_dir, k))


def filter_index(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, out: str | None = None) -> DataFrame:
    """The index restricted to dictionary terms (weights unchanged), written in the index layout.

    Both the selection and the filter start from the corpus's stored term
    frequencies.
    """
    corpus = review_corpus(spark, data_dir)
    postings = corpus.all_postings(shared=True)
    positive = postings.where(F.col("tfidf") > 0)
    dictionary = selection.merge_dictionary(corpus.top_terms(CELLS_COMPAT, k, postings=positive))
    kept = selection.select_postings(postings, dictionary)
    path = out or new_work_dir(spark, "filtered-index")
    write_index(tfidf.inverted_index(kept, corpus.n), path)
    return read_index(spark, path)


def related_terms(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, most: int = 10) -> DataFrame:
    """Per term of the standard dictionary, the ``most`` other ones that share most of its documents.

    ``overlap`` is the number of documents with both terms over those with either. Pairs are formed inside each
    document, from dictionary terms only, and counted in each task before the shuffle: no more rows leave a task
    than the dictionary has pairs.
    """
    corpus = review_corpus(spark, data_dir)
    found = selection.select_postings(corpus.tf(), corpus.dictionary(CELLS_TEXTBOOK, k)).select("row_id", "term")
    sets = materialize(found.groupBy("row_id").agg(F.array_sort(F.collect_set("term")).alias("terms")), "selected-terms")

    documents = sets.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    firsts = sets.select("terms", F.posexplode("terms").alias("_at", "a"))
    pairs = firsts.select("a", F.explode(F.slice("terms", F.col("_at") + 2, F.size("terms"))).alias("b"))
    shared = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))
    scored = (
        shared.join(documents.select(F.col("term").alias("a"), F.col("n").alias("_a")), "a")
        .join(documents.select(F.col("term").alias("b"), F.col("n").alias("_b")), "b")
        .withColumn("overlap", F.col("shared") / (F.col("_a") + F.col("_b") - F.col("shared")))
    )
    both = scored.select(F.inline(F.array(*(
        F.struct(F.col(x).alias("term"), F.col(y).alias("related"), "shared", "overlap") for x, y in ("ab", "ba")))))
    rank = F.row_number().over(Window.partitionBy("term").orderBy(F.desc("overlap"), "related"))
    return both.withColumn("rank", rank).where(F.col("rank") <= most).select("term", "rank", "related", "shared", "overlap")
