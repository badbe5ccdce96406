"""Jobs that store the weighted postings once and answer from the stored tables, and the chain from raw JSON lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termsift.functions.keys import full_doc_key
from termsift.operators import selection
from termsift.operators.tokens import document_tokens
from termsift.operators.vectors import document_vectors, empty_vector
from termsift.plans.chain import FeatureChain
from termsift.plans.corpus import DEFAULT_K, review_corpus, stop_words
from termsift.session import new_work_dir
from termsift.sources.feed import parsed_lines, quarantine, typed_records
from termsift.sources.keyed import join_stored, write_by_key
from termsift.sources.reviews import KEY_PARTS, with_row_id
from termsift.sources.tables import read_table, table_path

SEARCHES = ("Battery charger stopped working", "noisy coffee grinder", "guitar strings out of tune")


def feature_chain_from_lines(
    spark: SparkSession, data_dir: str, lines: str | None = None, out_root: str | None = None, k: int = DEFAULT_K
) -> DataFrame:
    """Run the feature chain over JSON lines; one row per valid line with its full and selected vector.

    ``lines`` is a folder of JSON-lines files; without it the folder's
    ``review_lines`` table is read. The output root gets the valid reviews,
    the bad lines with their reason (``quarantine``) and the chain's outputs.
    """
    root = out_root or new_work_dir(spark, "chain-from-lines")
    if lines:
        feed = spark.read.text(lines).select(F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("line"))
    else:
        feed = read_table(spark, data_dir, "review_lines").select("source_file", "line_no", "line")
    parsed = parsed_lines(feed).persist()
    typed_records(parsed, ()).write.parquet(f"{root}/reviews")
    quarantine(parsed, tuple(c for c in feed.columns if c != "line")).write.parquet(f"{root}/quarantine")
    parsed.unpersist()

    chain = FeatureChain(spark, f"{root}/reviews", table_path(data_dir, "stop_words"), root, k)
    chain.run()
    postings = chain.postings().where(F.col("tfidf") > 0)
    full = document_vectors(postings, ("row_id",)).withColumnRenamed("vector", "full")
    chosen = document_vectors(selection.select_postings(postings, chain.dictionary()), ("row_id",))
    documents = with_row_id(spark.read.parquet(f"{root}/reviews")).select("row_id", *KEY_PARTS, "category")
    found = documents.join(full, "row_id", "left").join(chosen.withColumnRenamed("vector", "selected"), "row_id", "left")
    return found.select(*KEY_PARTS, "category", *(F.coalesce(name, empty_vector()).alias(name) for name in ("full", "selected")))


def store_keyed_postings(spark: SparkSession, data_dir: str, out: str, k: int = DEFAULT_K) -> None:
    """Write ``<out>/full`` and ``<out>/selected``: the postings of all terms and of the dictionary's, sorted by review key.

    Reviews with an incomplete key can't be asked for and are left out.
    """
    corpus = review_corpus(spark, data_dir, carry=("category", *KEY_PARTS))
    postings = corpus.postings(shared=True)
    chosen = selection.select_postings(postings, corpus.dictionary(k=k, postings=postings))
    key = full_doc_key(*(F.col(part) for part in KEY_PARTS))
    for name, rows in (("full", postings), ("selected", chosen)):
        keyed = rows.select(key.alias("doc_key"), "term", F.col("tf").cast("long").alias("tf"), "tfidf")
        write_by_key(keyed, f"{out}/{name}", "doc_key", "term")


def answer_requests(requests: DataFrame, index: str) -> DataFrame:
    """``(request_id, term, tf, tfidf)`` of requests ``(request_id, doc_key, scope)`` from stored keyed postings alone.

    Up to some thousand different keys are answered from the files that may hold them.
    """
    full, selected = (
        join_stored(requests.where(F.col("scope") == scope), f"{index}/{scope}", "doc_key").select("request_id", "term", "tf", "tfidf")
        for scope in ("full", "selected")
    )
    return full.unionAll(selected)


def stored_index_lookup(spark: SparkSession, data_dir: str, index: str | None = None) -> DataFrame:
    """Answer the folder's vector requests from a stored index, which is built first unless its path is given."""
    if index is None:
        index = new_work_dir(spark, "keyed-postings")
        store_keyed_postings(spark, data_dir, index)
    return answer_requests(read_table(spark, data_dir, "vector_requests"), index)


def store_searchable_postings(spark: SparkSession, data_dir: str, out: str) -> None:
    """Write all weighted postings with their review's key parts, sorted by term."""
    corpus = review_corpus(spark, data_dir, carry=("category", *KEY_PARTS))
    write_by_key(corpus.postings().select("row_id", *KEY_PARTS, "category", "term", "tfidf"), out, "term", "row_id")


def search_reviews(
    spark: SparkSession, data_dir: str, queries: Sequence[str] = SEARCHES, k: int = 10, index: str | None = None
) -> DataFrame:
    """The reviews that best match each search text, by the summed TF-IDF of its distinct terms.

    Equal scores share a rank, and all hits up to rank ``k`` are returned.
    Without the path of a stored ``index``, one is built first.
    """
    if index is None:
        index = new_work_dir(spark, "searchable-postings")
        store_searchable_postings(spark, data_dir, index)
    texts = spark.createDataFrame(list(enumerate(dict.fromkeys(queries))), "row_id long, text string")
    terms = document_tokens(texts, stop_words(spark, data_dir)).select(
        F.col("text").alias("query"), F.explode(F.array_distinct("tokens")).alias("term"))
    hits = join_stored(terms, index, "term").groupBy("query", "row_id", *KEY_PARTS, "category").agg(
        F.round(F.sum("tfidf"), 6).alias("score")).where("score > 0")
    ranked = hits.withColumn("rank", F.rank().over(Window.partitionBy("query").orderBy(F.desc("score"))))
    return ranked.where(F.col("rank") <= k).select("query", "rank", "score", *KEY_PARTS, "category")
