"""Joining weights to terms of which one is in a third of all documents. All rows are made up for the test."""

from __future__ import annotations

from statistics import median

import pytest
from pyspark.sql import functions as F

from termsift.operators import tfidf
from termsift.session import materialize


@pytest.fixture
def plain_shuffles(spark):
    """Nothing is broadcast but what asks for it, and no partition is merged or split at run time."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_a_frequent_term_does_not_fill_one_task(spark, plain_shuffles):
    number = F.col("id")
    term = F.when(number % 3 == 0, F.lit("the")).otherwise(F.concat(F.lit("w"), (F.xxhash64("id") % 5000).cast("string")))
    tf = materialize(spark.range(0, 240_000, 1, 8).select(number.alias("row_id"), term.alias("term"), F.lit(1).cast("long").alias("tf")), "test-terms")
    df = materialize(tfidf.document_frequencies(tf), "test-frequencies")
    joined = tfidf.join_by_frequency(tf, df, "term", "df", most=100)
    sizes = [row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 240_000 and max(sizes) < 4 * median(sizes)
    plain = tf.join(df, "term")
    assert joined.select(*plain.columns).exceptAll(plain).isEmpty()


def test_equal_frequencies_at_the_limit(spark):
    tf = materialize(spark.createDataFrame([(i, f"t{i % 7}", 1) for i in range(70)], "row_id long, term string, tf long"), "test-terms")
    df = materialize(tfidf.document_frequencies(tf), "test-frequencies")
    for most in (1, 3, 7):
        assert tfidf.join_by_frequency(tf, df, "term", "df", most).count() == 70
