"""Term frequencies, document frequencies, TF-IDF postings and the inverted index.

Postings are kept flat, one row per (document, term), with the columns
``row_id, <document columns>, term, tf, first_pos, df, tfidf``. The nested
index is an export format built from them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.functions.text import term_stats
from termsift.functions.weights import IDF_FLOOR, idf, positive_weight

#: Terms whose document frequencies are looked up in memory; a few megabytes.
MOST_FREQUENT = 100_000


def corpus_size(docs: DataFrame) -> int:
    """N: the number of documents, every row counted."""
    return docs.count()


def term_frequencies(docs: DataFrame, carry: Sequence[str] = ("doc_key", "category"), tokens: str = "tokens") -> DataFrame:
    """One row per document and distinct term: ``tf`` and 0-based ``first_pos``.

    Counting happens inside each document's row (see
    :func:`termsift.functions.text.term_stats`), so this step adds no shuffle
    however the input is split. The outer unnest keeps Spark from inferring a
    non-empty-array filter, which it would push below the tokenizer and so
    tokenize every text twice.
    """
    stats = docs.select("row_id", *carry, F.inline_outer(term_stats(F.col(tokens))))
    return stats.where(F.col("term").isNotNull())


def document_frequencies(tf: DataFrame) -> DataFrame:
    """``(term, df)``: documents containing each term (partial counts per task, then summed)."""
    return tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def join_by_frequency(rows: DataFrame, lookup: DataFrame, key: str, frequency: str, most: int = MOST_FREQUENT) -> DataFrame:
    """Inner join with a lookup table of one row per key, whatever share of all rows a key has.

    The up to ``most`` keys with the highest ``frequency`` are looked up in memory, so their rows stay where they
    are. Any other key has less than one in ``most`` of all rows, and those spread evenly when they are shuffled.
    ``lookup`` should be a stored table that also holds keys whose rows are dropped later.
    """
    if lookup.count() <= most:
        return rows.join(F.broadcast(lookup), key)
    limit = lookup.select(frequency).orderBy(F.desc(frequency)).limit(most).agg(F.min(frequency)).first()[0]
    frequent = F.broadcast(lookup.where(F.col(frequency) > limit))
    rare = lookup.where(F.col(frequency) <= limit)
    others = rows.join(frequent.select(key), key, "left_anti").join(rare, key)
    return rows.join(frequent, key).unionByName(others)


def tfidf_postings(tf: DataFrame, df: DataFrame, n: int, kind: str = IDF_FLOOR) -> DataFrame:
    """Postings with a positive weight: ``tf * idf(df)``. ``df`` is a stored table of all document frequencies."""
    return all_postings(tf, df, n, kind).where(positive_weight(n, F.col("df"), kind))


def all_postings(tf: DataFrame, df: DataFrame, n: int, kind: str = IDF_FLOOR) -> DataFrame:
    """Every (document, term) row with its ``df`` and ``tfidf``, zero weights included. ``df`` is a stored table."""
    return join_by_frequency(tf, df, "term", "df").withColumn("tfidf", F.col("tf") * idf(n, F.col("df"), kind))


def inverted_index(
    postings: DataFrame,
    n: int,
    element: Sequence[str] = ("doc_key", "category", "tf", "tfidf"),
    kind: str = IDF_FLOOR,
) -> DataFrame:
    """``(term, df, postings)`` from :func:`all_postings` rows, one row per term.

    ``postings`` holds one struct of ``element`` columns per document whose
    weight is positive, in no set order; a term whose weight vanishes keeps a
    row with an empty array. A row holds up to half the corpus's documents,
    so jobs that need single postings read the flat form instead.
    """
    entry = F.when(positive_weight(n, F.col("df"), kind), F.struct(*element))
    return postings.groupBy("term", "df").agg(F.collect_list(entry).alias("postings"))


def flatten_index(index: DataFrame) -> DataFrame:
    """One row per stored posting: ``term`` plus the fields of each element."""
    return index.select("term", F.inline("postings"))
