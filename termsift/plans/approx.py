"""Cheap estimates of corpus statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.plans.corpus import review_corpus

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_terms(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per category: a HyperLogLog++ estimate of its distinct terms (relative error about ``rsd``).

    Each task keeps one small sketch per category, so the shuffle carries
    sketches instead of (category, term) pairs.
    """
    corpus = review_corpus(spark, data_dir)
    tokens = corpus.docs.select("category", F.explode_outer("tokens").alias("term")).where(F.col("term").isNotNull())
    estimates = tokens.groupBy("category").agg(F.approx_count_distinct("term", rsd).cast("double").alias("terms_estimate"))
    categories = corpus.docs.select("category").distinct()
    return categories.join(estimates, "category", "left").select(
        "category", F.coalesce("terms_estimate", F.lit(0.0)).alias("terms_estimate")
    )


def approx_heavy_terms(spark: SparkSession, data_dir: str, support: float = 0.01) -> DataFrame:
    """Terms in at least ``support`` of the reviews, with their document frequency.

    Document frequencies are exact here: the counting aggregate combines
    per task, so its shuffle is one row per term and task, and the threshold
    is applied before anything reaches the driver.
    """
    corpus = review_corpus(spark, data_dir, carry=())
    return (
        corpus.df().where(F.col("df") >= F.lit(support * corpus.n))
        .select("term", F.col("df").cast("double").alias("df_estimate"))
    )


def approx_df_sketch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every term's document frequency (exact, so within any absolute error bound)."""
    corpus = review_corpus(spark, data_dir, carry=())
    return corpus.df().select("term", F.col("df").alias("df_estimate"))


def approx_review_length_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per category and q: an approximate quantile of the stop-word-free token count.

    ``percentile_approx`` keeps a bounded summary per task; its rank error is
    at most ``1/accuracy`` of the category's rows.
    """
    corpus = review_corpus(spark, data_dir)
    lengths = corpus.docs.select("category", F.size("tokens").alias("n"))
    q = lengths.groupBy("category").agg(F.percentile_approx("n", list(QUANTILES), accuracy).alias("_q"))
    return q.select(
        "category",
        F.explode(F.arrays_zip(F.array(*[F.lit(x) for x in QUANTILES]).alias("q"), F.col("_q").alias("v"))).alias("_z"),
    ).select("category", F.col("_z.q").alias("q"), F.col("_z.v").cast("double").alias("tokens"))
