"""Feature selection that follows a growing corpus: stored selections and what a refresh changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.functions.chi2 import CELLS_COMPAT
from termsift.operators import selection
from termsift.plans.corpus import DEFAULT_K, stop_words
from termsift.plans.growing import numbered_feed, stored_reviews
from termsift.session import materialize, new_work_dir
from termsift.sources import storage

TOP_TERMS, DICTIONARY = "top_terms", "dictionary"


def publish_selection(top: DataFrame, store: str) -> None:
    """Write top terms and their merged dictionary as one new version of ``store``.

    Both are one Spark write, so they become visible together, and readers keep
    the previous version until then. ``top`` is read twice and should be stored.
    """
    dictionary = selection.merge_dictionary(top).withColumn("kind", F.lit(DICTIONARY))
    both = top.withColumn("kind", F.lit(TOP_TERMS)).unionByName(dictionary, allowMissingColumns=True)
    both.write.partitionBy("kind").parquet(storage.new_version(store))


def stored_selection(spark: SparkSession, store: str, kind: str = TOP_TERMS) -> DataFrame | None:
    """The newest complete top terms (or ``DICTIONARY``) of ``store``; none if nothing was published yet."""
    version = storage.latest_version(spark, store)
    if version is None:
        return None
    rows = spark.read.parquet(version).where(F.col("kind") == kind)
    return rows.select("term") if kind == DICTIONARY else rows.drop("kind")


def selection_refresh(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, store: str | None = None) -> DataFrame:
    """``(category, term, change, rank)``: terms that enter or leave the selection once the feed joins the reviews.

    The old selection is the newest one in ``store``; an empty store first gets the selection over the reviews
    alone. Scores, document frequencies and N of the new one come from stored counts of the whole corpus, to which
    the feed's are added: no old review text is read again.
    """
    root = store or new_work_dir(spark, "selection-store")
    growing = stored_reviews(spark, data_dir, f"{root}/corpus")
    if storage.latest_version(spark, root) is None:
        publish_selection(materialize(growing.corpus().top_terms(CELLS_COMPAT, k), "top-terms"), root)
    old = stored_selection(spark, root)
    growing.add(numbered_feed(spark, data_dir), stop_words(spark, data_dir))
    new = materialize(growing.corpus().top_terms(CELLS_COMPAT, k), "top-terms")
    publish_selection(new, root)

    before = old.select("category", "term", F.col("rank").alias("_before"))
    after = new.select("category", "term", F.col("rank").alias("_after"))
    both = before.join(after, ["category", "term"], "full_outer").where(F.col("_before").isNull() | F.col("_after").isNull())
    return both.select(
        "category", "term", F.when(F.col("_before").isNull(), "added").otherwise("dropped").alias("change"),
        F.coalesce("_after", "_before").alias("rank"))
