"""Chi-square term selection per class, the merged dictionary and the filtered index.

Two forms of the 2x2 contingency cells are offered:

- ``compat``: the cells of the original feature job. B is the term's whole
  document frequency, C is the class's vocabulary size V minus A, and D is
  what is left of N. C and D may be negative and so may the score; when V
  exceeds N the most typical terms rank last.
- ``textbook``: documents by class and term presence. B = df - A,
  C = n_c - A, D = N - df - n_c + A. Recommended for real feature selection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsift.functions.chi2 import CELLS_COMPAT, CELLS_TEXTBOOK, chi2
from termsift.functions.weights import IDF_FLOOR, positive_weight
from termsift.session import materialize


def term_category_counts(postings: DataFrame, label: str = "category") -> DataFrame:
    """``(category, term, df, a)``: documents of the class containing the term.

    ``df`` depends on the term only; grouping by it too carries it along
    without another join.
    """
    return postings.groupBy(label, "term", "df").agg(F.count(F.lit(1)).alias("a"))


def frequency_counts(tf: DataFrame, n: int, kind: str = IDF_FLOOR, label: str = "category") -> DataFrame:
    """:func:`term_category_counts` straight from term frequencies.

    Documents are counted per class and term first, combined in each task, and
    a term's document frequency is the sum over its classes. No join or shuffle
    sees single documents, however frequent a term is.
    """
    return weighted_counts(tf.groupBy(label, "term").agg(F.count(F.lit(1)).alias("a")), n, kind, label)


def weighted_counts(counts: DataFrame, n: int, kind: str = IDF_FLOOR, label: str = "category") -> DataFrame:
    """Add ``df`` to ``(category, term, a)`` rows, for terms whose weight is positive among ``n`` documents."""
    df = counts.groupBy("term").agg(F.sum("a").alias("df")).where(positive_weight(n, F.col("df"), kind))
    return counts.join(df, "term").select(label, "term", "df", "a")


def category_vocabulary_sizes(counts: DataFrame, label: str = "category") -> DataFrame:
    """``(category, v)``: distinct positive-weight terms per class."""
    return counts.groupBy(label).agg(F.count(F.lit(1)).alias("v"))


def category_document_counts(docs: DataFrame, label: str = "category") -> DataFrame:
    """``(category, n_c)``: documents per class, tokenless ones included."""
    return docs.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))


def contingency_cells(
    counts: DataFrame,
    n: int,
    cells: str = CELLS_COMPAT,
    vocabulary: DataFrame | None = None,
    class_sizes: DataFrame | None = None,
    label: str = "category",
) -> DataFrame:
    """``(category, term, a, b, c, d)`` for every pair of :func:`term_category_counts`.

    ``compat`` needs ``vocabulary`` (defaults to the V of ``counts``);
    ``textbook`` needs ``class_sizes`` from :func:`category_document_counts`.
    Both lookups have one row per class and are joined on the class.
    """
    a, df = F.col("a"), F.col("df")
    if cells == CELLS_COMPAT:
        sizes = vocabulary if vocabulary is not None else category_vocabulary_sizes(counts, label)
        joined = counts.join(sizes, label)
        b = df
        c = F.col("v") - a
    elif cells == CELLS_TEXTBOOK:
        if class_sizes is None:
            raise ValueError("textbook cells need the per-class document counts")
        joined = counts.join(class_sizes, label)
        b = df - a
        c = F.col("n_c") - a
    else:
        raise ValueError(f"unknown cells {cells!r}")
    d = F.lit(n) - a - b - c
    return joined.select(label, "term", a.alias("a"), b.alias("b"), c.alias("c"), d.alias("d"))


def chi2_scores(cells: DataFrame, n: int, label: str = "category") -> DataFrame:
    """``(category, term, chi2)`` from contingency cells."""
    score = chi2(F.lit(n), F.col("a"), F.col("b"), F.col("c"), F.col("d"))
    return cells.select(label, "term", score.alias("chi2"))


def top_terms(scores: DataFrame, k: int, label: str = "category", score: str = "chi2") -> DataFrame:
    """Each class's ``k`` best terms: ``(category, rank, term, chi2)``, rank 1 highest.

    Ties go to the term smaller in code-point order. Spark plans the rank
    filter as a group limit that keeps at most ``k`` rows per class on each
    task before the shuffle, so a large class does not funnel all its terms
    into one task.
    """
    order = Window.partitionBy(label).orderBy(F.col(score).desc(), F.col("term").asc())
    ranked = scores.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(label, F.col("rank").cast("int").alias("rank"), "term", score)


def merge_dictionary(top: DataFrame) -> DataFrame:
    """``(term)``: distinct terms selected in at least one class."""
    return top.select("term").distinct()


def select_postings(postings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Postings of dictionary terms only, weights unchanged (a semi-join on term).

    The dictionary is stored first: the selection behind it runs once, and
    Spark broadcasts the stored table only if its size permits.
    """
    return postings.join(materialize(dictionary.select("term"), "dictionary"), "term", "left_semi")
