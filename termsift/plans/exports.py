"""Jobs that write results in their plain-text layouts, and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termsift.operators import selection
from termsift.plans.corpus import DEFAULT_K, review_corpus
from termsift.plans.selection import top_terms_compat
from termsift.session import new_work_dir
from termsift.sources.text_io import (
    dictionary_lines,
    read_dictionary_lines,
    read_top_terms_lines,
    top_terms_lines,
    vector_lines,
    write_lines,
)
from termsift.operators.vectors import document_vectors


def _written(spark: SparkSession, lines: DataFrame, purpose: str, out: str | None) -> DataFrame:
    path = out or new_work_dir(spark, purpose)
    write_lines(lines, path)
    return spark.read.text(path).withColumnRenamed("value", "line")


def vector_text_export(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Full document vectors as ``term:weight `` lines, written to a new folder and returned."""
    vectors = document_vectors(review_corpus(spark, data_dir).postings(), ("row_id", "doc_key"))
    return _written(spark, vector_lines(vectors), "vector-lines", out)


def top_terms_text_export(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, out: str | None = None) -> DataFrame:
    """``category<TAB>terms `` lines of the original selection, written to a new folder and returned."""
    return _written(spark, top_terms_lines(top_terms_compat(spark, data_dir, k)), "top-terms-lines", out)


def dictionary_text_export(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, out: str | None = None) -> DataFrame:
    """The merged dictionary as one line (none when empty), written to a new folder and returned."""
    dictionary = selection.merge_dictionary(top_terms_compat(spark, data_dir, k))
    return _written(spark, dictionary_lines(dictionary), "dictionary-line", out)


def top_terms_roundtrip(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Write the top-terms lines to a new folder and read them back as ``(category, term)``."""
    path = new_work_dir(spark, "top-terms-roundtrip")
    write_lines(top_terms_lines(top_terms_compat(spark, data_dir, k)), path)
    return read_top_terms_lines(spark, path)


def dictionary_roundtrip(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Write the dictionary line to a new folder and read it back as ``(term)``."""
    path = new_work_dir(spark, "dictionary-roundtrip")
    write_lines(dictionary_lines(selection.merge_dictionary(top_terms_compat(spark, data_dir, k))), path)
    return read_dictionary_lines(spark, path)
