"""Models scored on held-out reviews (dated 2016 or later) of the sf0.01 tables."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import IndexToString
from pyspark.sql import functions as F

from termsift.plans import models


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _train(spark, folder):
    return spark.read.parquet(f"{folder}/reviews.parquet").where(F.col("unixReviewTime") < models.SPLIT_SECONDS)


def test_category_classifier_beats_majority(spark, folder, tmp_path):
    rows = models.category_classifier(spark, folder, out=str(tmp_path / "model")).collect()
    majority = _train(spark, folder).groupBy("category").count().orderBy(F.desc("count")).first().category
    accuracy = sum(r.category == r.predicted for r in rows) / len(rows)
    baseline = sum(r.category == majority for r in rows) / len(rows)
    assert accuracy >= 0.6 and accuracy > baseline
    assert os.path.isdir(tmp_path / "model" / "vocabulary")
    names = IndexToString.load(str(tmp_path / "model" / "category_names"))
    model = LogisticRegressionModel.load(str(tmp_path / "model" / "model"))
    assert len(names.getLabels()) == model.numClasses and {r.predicted for r in rows} <= set(names.getLabels())


def test_sentiment_balanced_accuracy(spark, folder):
    rows = models.sentiment_classifier(spark, folder).collect()
    recalls = []
    for label in ("positive", "negative"):
        mine = [r for r in rows if r.label == label]
        recalls.append(sum(r.predicted == label for r in mine) / len(mine))
    assert sum(recalls) / 2 >= 0.7


def test_rating_regression_beats_the_mean(spark, folder):
    rows = models.rating_regression(spark, folder).collect()
    mean = _train(spark, folder).agg(F.avg("overall")).first()[0]
    rmse = math.sqrt(sum((r.predicted - r.overall) ** 2 for r in rows) / len(rows))
    base = math.sqrt(sum((mean - r.overall) ** 2 for r in rows) / len(rows))
    assert rmse <= 0.98 * base
    assert all(1.0 <= r.predicted <= 5.0 for r in rows)


def test_clusters_and_topics_cover_reviews(spark, small_dir):
    clusters = models.kmeans_review_clusters(spark, small_dir, clusters=5).collect()
    reviews = spark.read.parquet(f"{small_dir}/reviews.parquet").count()
    assert len(clusters) == reviews and all(0 <= r.cluster < 5 for r in clusters)
    topics = models.topic_model_reviews(spark, small_dir, topics=3).collect()
    assert len(topics) == reviews and all(abs(sum(r.topics) - 1.0) < 1e-6 for r in topics)


def test_stored_model_labels_the_feed(spark, folder):
    rows = models.categorize_feed_reviews(spark, folder).collect()
    shares = spark.read.parquet(f"{folder}/reviews.parquet").groupBy("category").count().orderBy(F.desc("count")).collect()
    known = [r for r in rows if r.category is not None]
    accuracy = sum(r.category == r.predicted for r in known) / len(known)
    assert accuracy >= 0.6 and accuracy > sum(r.category == shares[0].category for r in known) / len(known)
    assert {r.predicted for r in rows} <= {r.category for r in shares} and len(known) < len(rows)


def test_the_category_model_is_fitted_on_stored_features(spark, small_dir, monkeypatch):
    class Fitted(Exception):
        pass

    def fit(self, rows, params=None):
        raise Fitted(rows.inputFiles())

    monkeypatch.setattr(models.LogisticRegression, "fit", fit)
    with pytest.raises(Fitted) as fitted:
        models.categorize_feed_reviews(spark, small_dir)
    files = fitted.value.args[0]
    assert files and not any("reviews.parquet" in file for file in files)
