"""Quality scores on held-out labels and on odd input. Texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from termsift.llm import quality


def made_up(rng: random.Random, good: bool) -> str:
    if good:
        return " ".join(rng.choice(["rain", "falls", "over", "the", "quiet", "harbour", "while", "ships", "wait"]) for _ in range(80)) + "."
    return " ".join(rng.choice(["BUY", "NOW!!", "$$$", "CLICK", "FREE!!", "WIN"]) for _ in range(80))


def test_scores_tell_made_up_classes_apart(spark):
    rng = random.Random(5)
    rows = [(i, made_up(rng, i % 4 != 0), int(i % 4 != 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit(docs.drop("quality"), docs.where("doc_id < 200").select("doc_id", "quality"))
    scored = docs.where("doc_id >= 200").select("quality", quality.scorer(model)(F.col("text")).alias("score")).collect()
    assert sum((row.score >= quality.KEEP_FROM) == row.quality for row in scored) >= 0.97 * len(scored)
    odd = spark.createDataFrame([(None,), ("",), ("é" * 50_000,)], "text string")
    assert all(0 <= row[0] <= 1 for row in odd.select(quality.scorer(model)(F.col("text"))).collect())


def test_missing_labels_and_single_classes(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string")
    for labels, low, high in (([], 0.5, 0.5), ([(1, 1), (2, 1), (None, 0), (2, None)], 0.7, 1), ([(1, 0)], 0, 0.3)):
        model = quality.fit(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert all(low <= row[0] <= high for row in docs.select(quality.scorer(model)(F.col("text"))).collect())


def test_held_out_quality(spark, medium_dir):
    scored = quality.quality_scores(spark, medium_dir)
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    share = scored.where("held_out").join(labels, "doc_id").groupBy("quality").agg(F.avg("predicted")).collect()
    rates = dict(tuple(row) for row in share)
    assert rates[1] > 0.95 and rates[0] < 0.1
