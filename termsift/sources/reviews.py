"""Review records and the documents derived from them.

A document is one review row: two rows with the same key are two documents.
Every row therefore gets a ``row_id`` that is unique and stable, so that the
same row keeps its id when a lost task is recomputed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termsift.functions.keys import doc_key
from termsift.session import spread
from termsift.sources.tables import read_table

# Rows per file are assumed below 2**36; the file ordinal fills the upper bits.
ROW_INDEX_BITS = 36
# File listings up to this size are broadcast when numbering files.
MAX_BROADCAST_FILES = 1_000_000

KEY_PARTS = ("asin", "unixReviewTime", "reviewerID")


def with_row_id(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Add a unique, recomputation-stable row id to a DataFrame read from files.

    The id is the row's position in its file (``_metadata.row_index``); with
    several files the file's ordinal in path order fills the upper bits.
    A DataFrame that does not come straight from files gets
    ``monotonically_increasing_id``, which is stable only for a fixed input
    partitioning.
    """
    try:
        df.select("_metadata.row_index", "_metadata.file_path").schema
    except AnalysisException:
        return df.withColumn(name, F.monotonically_increasing_id())
    files = df.inputFiles()
    if len(files) <= 1:
        return df.withColumn(name, F.col("_metadata.row_index"))
    located = df.withColumn("_file", F.col("_metadata.file_path")).withColumn("_row", F.col("_metadata.row_index"))
    # One row per input file, so this window is as small as the file listing.
    ordinals = (
        located.select("_file").distinct()
        .withColumn("_ordinal", F.row_number().over(Window.orderBy("_file")) - 1)
    )
    if len(files) <= MAX_BROADCAST_FILES:
        ordinals = F.broadcast(ordinals)
    return (
        located.join(ordinals, "_file")
        .withColumn(name, F.shiftleft(F.col("_ordinal").cast("long"), ROW_INDEX_BITS) + F.col("_row"))
        .drop("_file", "_row", "_ordinal")
    )


def read_reviews(spark: SparkSession, data_dir: str, table: str = "reviews") -> DataFrame:
    """The review table with a ``row_id`` column."""
    return with_row_id(read_table(spark, data_dir, table))


def keyed_reviews(reviews: DataFrame) -> DataFrame:
    """Add ``doc_key`` (``asin;unixReviewTime;reviewerID``, null parts replaced by ``row_id``)."""
    return reviews.withColumn(
        "doc_key",
        doc_key(F.col("asin"), F.col("unixReviewTime"), F.col("reviewerID"), F.col("row_id")),
    )


def review_documents(
    reviews: DataFrame,
    text: str = "reviewText",
    label: str = "category",
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Documents ``(row_id, doc_key, asin, unixReviewTime, reviewerID, category, text, *extra)``.

    ``label`` names the column used as the document's class (kept as
    ``category``); ``text`` the column tokenized later. Input that arrives in
    fewer partitions than task slots is spread by ``row_id`` first.
    """
    docs = keyed_reviews(reviews).select(
        "row_id",
        "doc_key",
        *KEY_PARTS,
        F.col(label).alias("category"),
        F.col(text).alias("text"),
        *extra,
    )
    return spread(docs, "row_id")
