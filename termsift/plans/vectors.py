"""Jobs that build document vectors and answer lookups against the index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termsift.functions.chi2 import CELLS_COMPAT
from termsift.functions.keys import full_doc_key, utc_day
from termsift.operators import selection
from termsift.operators.vectors import document_vectors, empty_vector
from termsift.plans.corpus import DEFAULT_K, Corpus, review_corpus
from termsift.session import materialize, new_work_dir
from termsift.sources.tables import read_table
from termsift.sources.text_io import vector_lines, write_lines

PRODUCT_TOP_TERMS = 10


def _vectors(postings: DataFrame) -> DataFrame:
    return document_vectors(postings, ("row_id", "doc_key"))


def _selected_postings(corpus: Corpus, postings: DataFrame, k: int) -> DataFrame:
    dictionary = corpus.dictionary(CELLS_COMPAT, k, postings=postings)
    return selection.select_postings(postings, dictionary)


def full_document_vectors(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """``(doc_key, vector)`` per review row with a positive-weight term; lines written without the key."""
    corpus = review_corpus(spark, data_dir)
    vectors = materialize(_vectors(corpus.postings()).select("doc_key", "vector"), "full-vectors")
    write_lines(vector_lines(vectors), out or new_work_dir(spark, "full-vectors"))
    return vectors


def selected_document_vectors(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, out: str | None = None) -> DataFrame:
    """``(doc_key, vector)`` restricted to the merged dictionary (original score, top ``k``)."""
    corpus = review_corpus(spark, data_dir)
    postings = corpus.postings(shared=True)
    vectors = materialize(_vectors(_selected_postings(corpus, postings, k)).select("doc_key", "vector"), "selected-vectors")
    write_lines(vector_lines(vectors), out or new_work_dir(spark, "selected-vectors"))
    return vectors


def _lookup_vectors(corpus: Corpus, postings: DataFrame, matched: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Full and selected vectors of the ``matched`` documents, weighted over the whole corpus.

    The selection reads all postings and the lookup those of the matched
    documents; both start from the corpus's stored term frequencies.
    """
    dictionary = corpus.dictionary(CELLS_COMPAT, k, postings=postings)
    mine = postings.join(matched.select("row_id").distinct(), "row_id", "left_semi")
    return _vectors(mine), _vectors(selection.select_postings(mine, dictionary))


def _with_vectors(matched: DataFrame, full: DataFrame, chosen: DataFrame) -> DataFrame:
    return (
        matched.join(full.select("row_id", F.col("vector").alias("full")), "row_id", "left")
        .join(chosen.select("row_id", F.col("vector").alias("selected")), "row_id", "left")
        .withColumn("full", F.coalesce("full", empty_vector()))
        .withColumn("selected", F.coalesce("selected", empty_vector()))
    )


def most_shared_key(corpus: Corpus) -> str | None:
    """The document key held by the most rows (ties: smallest key); a default lookup key."""
    top = (
        corpus.docs.groupBy("doc_key").count()
        .orderBy(F.col("count").desc(), F.col("doc_key").asc())
        .select("doc_key").limit(1).collect()
    )
    return top[0].doc_key if top else None


def document_lookup(spark: SparkSession, data_dir: str, key: str | None = None, k: int = DEFAULT_K) -> DataFrame:
    """``(doc_key, full, selected)`` for every review row whose key equals ``key`` exactly.

    Weights and the dictionary come from the whole corpus. Without ``key`` the
    most shared key of the corpus is looked up.
    """
    corpus = review_corpus(spark, data_dir)
    if key is None:
        key = most_shared_key(corpus)
    matched = corpus.docs.where(F.col("doc_key") == F.lit(key)).select("row_id", "doc_key")
    postings = corpus.postings(shared=True)
    full, chosen = _lookup_vectors(corpus, postings, matched, k)
    found = materialize(_with_vectors(matched, full, chosen).select("doc_key", "full", "selected"), "lookup")
    return found


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vector_requests").select("request_id", "doc_key", "scope")


def _full_keys(corpus: Corpus) -> DataFrame:
    return corpus.docs.select(
        "row_id", full_doc_key(F.col("asin"), F.col("unixReviewTime"), F.col("reviewerID")).alias("doc_key")
    ).where(F.col("doc_key").isNotNull())


def unmatched_vector_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(request_id, doc_key)`` of requests whose key equals no complete review key."""
    corpus = review_corpus(spark, data_dir)
    return _requests(spark, data_dir).join(_full_keys(corpus), "doc_key", "left_anti").select("request_id", "doc_key")


def requested_vectors(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, unmatched_out: str | None = None) -> DataFrame:
    """``(request_id, scope, vector)`` per request and matching review row.

    ``scope`` picks the full or the selected vector; requests with an unknown
    key are written to ``unmatched_out`` (default: a new work folder).
    """
    corpus = review_corpus(spark, data_dir)
    requests = _requests(spark, data_dir)
    keys = _full_keys(corpus)
    matched = keys.join(requests.select("doc_key").distinct(), "doc_key", "left_semi")
    postings = corpus.postings(shared=True)
    full, chosen = _lookup_vectors(corpus, postings, matched, k)
    answered = _with_vectors(matched, full, chosen)
    unmatched = requests.join(keys, "doc_key", "left_anti")
    unmatched.write.mode("errorifexists").parquet(unmatched_out or new_work_dir(spark, "unmatched-requests"))
    result = materialize(requests.join(answered, "doc_key").select(
        "request_id", "scope", F.when(F.col("scope") == "selected", F.col("selected")).otherwise(F.col("full")).alias("vector")
    ), "requested-vectors")
    return result


def selected_vectors_by_request_day(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Per UTC day and scope: requests, the vectors returned for them, and the entries of those vectors."""
    requests = read_table(spark, data_dir, "vector_requests").select(
        utc_day(F.unix_seconds("requested_at")).alias("day"), "scope", "doc_key")
    corpus = review_corpus(spark, data_dir)
    keys = _full_keys(corpus)
    matched = keys.join(requests.select("doc_key").distinct(), "doc_key", "left_semi")
    answered = _with_vectors(matched, *_lookup_vectors(corpus, corpus.postings(shared=True), matched, k))
    sizes = answered.groupBy("doc_key").agg(
        F.count(F.lit(1)).alias("vectors"), F.sum(F.size("full")).alias("full"), F.sum(F.size("selected")).alias("selected"))
    entries = F.when(F.col("scope") == "selected", F.col("selected")).otherwise(F.col("full"))
    counted = requests.join(sizes, "doc_key", "left").groupBy("day", "scope").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("vectors"), F.lit(0)).alias("vectors"),
        F.coalesce(F.sum(entries), F.lit(0)).alias("entries"))
    result = materialize(counted, "request-days")
    return result


def hot_product_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full vectors of every review of the most reviewed product (ties: smallest asin)."""
    corpus = review_corpus(spark, data_dir, carry=("doc_key", "category", "asin", "reviewerID", "unixReviewTime"))
    top = (
        corpus.docs.where(F.col("asin").isNotNull()).groupBy("asin").count()
        .orderBy(F.col("count").desc(), F.col("asin").asc()).limit(1).collect()
    )
    if not top:
        return spark.createDataFrame([], "reviewerID string, unixReviewTime bigint, vector " + "array<struct<term:string,tfidf:double>>")
    postings = corpus.postings().where(F.col("asin") == F.lit(top[0].asin))
    return document_vectors(postings, ("row_id", "reviewerID", "unixReviewTime")).select("reviewerID", "unixReviewTime", "vector")


def product_term_profiles(spark: SparkSession, data_dir: str, top: int = PRODUCT_TOP_TERMS) -> DataFrame:
    """``(asin, rank, term, weight)``: each product's ``top`` terms by summed TF-IDF.

    Sums of doubles depend on the order they are added in, which varies
    between runs; ranking on the sum rounded to 9 decimals makes weights that
    are equal in exact arithmetic tie, and ties go to the smaller term.
    """
    corpus = review_corpus(spark, data_dir, carry=("asin", "category"))
    weights = corpus.postings().where(F.col("asin").isNotNull()).groupBy("asin", "term").agg(F.sum("tfidf").alias("weight"))
    order = Window.partitionBy("asin").orderBy(F.round("weight", 9).desc(), F.col("term").asc())
    return (
        weights.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        .select("asin", F.col("rank").cast("int").alias("rank"), "term", "weight")
    )


def frequent_terms(corpus: Corpus, count: int = 10) -> list[str]:
    """The ``count`` positive-weight terms with the highest document frequency (ties: smaller term)."""
    rows = (
        corpus.df().where(F.col("df") * 2 <= F.lit(corpus.n))
        .orderBy(F.col("df").desc(), F.col("term").asc()).limit(count).collect()
    )
    return [r.term for r in rows]


def term_postings_lookup(spark: SparkSession, data_dir: str, terms: list[str] | None = None) -> DataFrame:
    """Postings ``(term, asin, unixReviewTime, reviewerID, category, tf, tfidf)`` of the given terms.

    The term filter reaches both the frequency and the posting side, so only
    rows of the requested terms are aggregated. Without ``terms`` the corpus's
    most frequent positive-weight terms are used.
    """
    flat = ("asin", "unixReviewTime", "reviewerID", "category")
    corpus = review_corpus(spark, data_dir, carry=flat)
    if terms is None:
        terms = frequent_terms(corpus)
    wanted = sorted(set(terms))
    postings = corpus.postings().where(F.col("term").isin(wanted))
    return postings.select("term", *flat, "tf", "tfidf")
