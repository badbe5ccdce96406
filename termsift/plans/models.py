"""Models trained on the selected TF-IDF features: classifiers, a rating regression, clusters, topics.

Training rows are reviews dated before 2016-01-01 (UTC), test rows from that
day on; rows without a date are in neither. Every statistic (N, df, the
dictionary) comes from the training rows alone, and the fitted model is
stored together with the features it reads.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import LDA, KMeans
from pyspark.ml.feature import HashingTF, IndexToString, Normalizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.functions.chi2 import CELLS_TEXTBOOK
from termsift.operators.features import HASHED_FEATURES, hashed_tfidf, tfidf_stages, tfidf_vectors, vocabulary_weights
from termsift.operators.tokens import document_tokens
from termsift.plans.corpus import DEFAULT_K, Corpus, corpus_from_reviews, review_corpus, stop_words
from termsift.session import materialize, new_work_dir
from termsift.sources.feed import parsed_lines, string_field
from termsift.sources.reviews import read_reviews, with_row_id
from termsift.sources.tables import read_table

SPLIT_SECONDS = 1_451_606_400  # 2016-01-01T00:00:00Z
KEYS = ("asin", "unixReviewTime", "reviewerID")
CLUSTERS = 20
TOPICS = 10


def _split(spark: SparkSession, data_dir: str, extra=("overall",)):
    reviews = read_reviews(spark, data_dir)
    train = reviews.where(F.col("unixReviewTime") < SPLIT_SECONDS)
    test = reviews.where(F.col("unixReviewTime") >= SPLIT_SECONDS)
    stops = stop_words(spark, data_dir)
    return (
        corpus_from_reviews(train, stops, extra=tuple(extra)),
        corpus_from_reviews(test, stops, extra=tuple(extra)),
    )


def _dictionary_features(train: Corpus, test: Corpus, k: int) -> tuple[DataFrame, DataFrame, list[str], list[float]]:
    dictionary = train.dictionary(CELLS_TEXTBOOK, k)
    vocab, weights = vocabulary_weights(train.df(), dictionary, train.n)
    return tfidf_vectors(train.docs, vocab, weights), tfidf_vectors(test.docs, vocab, weights), vocab, weights


def category_classifier(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, out: str | None = None) -> DataFrame:
    """Predict the category of later reviews from the standard-score dictionary's TF-IDF weights.

    A multinomial logistic regression over the dictionary terms; the
    prediction is always a category seen in training. The model is stored with
    its vocabulary and the names of its classes.
    """
    train, test = _split(spark, data_dir)
    train_x, test_x, vocab, weights = _dictionary_features(train, test, k)
    labels = StringIndexer(inputCol="category", outputCol="label", stringOrderType="frequencyDesc").fit(train_x)
    model = LogisticRegression(maxIter=60, regParam=0.001, elasticNetParam=0.0, family="multinomial").fit(
        labels.transform(train_x)
    )
    names = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels.labels)
    root = out or new_work_dir(spark, "category-model")
    model.write().save(f"{root}/model")
    names.write().save(f"{root}/category_names")
    spark.createDataFrame(list(zip(vocab, weights)), "term string, idf double").write.parquet(f"{root}/vocabulary")
    scored = names.transform(model.transform(test_x))
    result = materialize(scored.select(*KEYS, "category", "predicted"), "category-predictions")
    return result


def store_category_model(spark: SparkSession, data_dir: str, out: str, k: int = DEFAULT_K) -> None:
    """Fit the category of all reviews on their dictionary terms; the stored model maps tokens to category names."""
    corpus = review_corpus(spark, data_dir)
    vocab, weights = vocabulary_weights(corpus.df(), corpus.dictionary(CELLS_TEXTBOOK, k), corpus.n)
    features = tfidf_stages(vocab, weights)
    weighted = PipelineModel(features).transform(corpus.docs.where("category is not null"))
    known = materialize(weighted.select("category", "features"), "category-features")
    labels = StringIndexer(inputCol="category", outputCol="label", stringOrderType="frequencyDesc").fit(known)
    model = LogisticRegression(maxIter=60, regParam=0.001, family="multinomial").fit(labels.transform(known))
    names = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels.labels)
    PipelineModel([*features, model, names]).write().save(out)


def categorize_feed_reviews(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """``(source_file, line_no, category, predicted)`` of every feed line with a review text, with or without a category.

    ``model`` is the path of a stored category model; without it, one is fitted on the reviews and stored first.
    """
    if model is None:
        model = new_work_dir(spark, "feed-category-model")
        store_category_model(spark, data_dir, model)
    lines = parsed_lines(with_row_id(read_table(spark, data_dir, "review_lines")))
    texts = lines.where("reason is null or reason = 'missing_category'").select(
        "row_id", "source_file", "line_no",
        string_field(F.col("_v"), "category").alias("category"), string_field(F.col("_v"), "reviewText").alias("text"))
    labelled = PipelineModel.load(model).transform(document_tokens(texts, stop_words(spark, data_dir)))
    return labelled.select("source_file", "line_no", "category", "predicted")


def sentiment_classifier(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Tell positive (4-5 stars) from negative (1-2 stars) reviews; 3-star reviews are left out.

    Logistic regression over every training term's TF-IDF weight, with the
    classes weighted inversely to their size so that both are recalled.
    """
    train, test = _split(spark, data_dir)
    label = F.when(F.col("overall") >= 4, "positive").when(F.col("overall") <= 2, "negative")
    train_x = train.docs.withColumn("sentiment", label).where(F.col("sentiment").isNotNull())
    test_x = test.docs.withColumn("sentiment", label).where(F.col("sentiment").isNotNull())
    counts = {r.sentiment: r["count"] for r in train_x.groupBy("sentiment").count().collect()}
    total = sum(counts.values())
    balance = F.when(F.col("sentiment") == "positive", total / (2.0 * counts.get("positive", 1))).otherwise(
        total / (2.0 * counts.get("negative", 1))
    )
    train_x = train_x.withColumn("label", (F.col("sentiment") == "positive").cast("double")).withColumn("weight", balance)
    fit = LogisticRegression(maxIter=100, regParam=0.01, standardization=False, weightCol="weight")
    model = Pipeline(stages=[hashed_tfidf(), fit]).fit(train_x)
    model.write().save(f"{out or new_work_dir(spark, 'sentiment-model')}/model")
    scored = model.transform(test_x).withColumn(
        "predicted", F.when(F.col("prediction") == 1.0, "positive").otherwise("negative")
    )
    result = materialize(scored.select(*KEYS, F.col("sentiment").alias("label"), "predicted"), "sentiment-predictions")
    return result


def rating_regression(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Predict the star rating of later reviews from their TF-IDF weights, clipped to 1..5."""
    train, test = _split(spark, data_dir)
    fit = LinearRegression(labelCol="overall", maxIter=100, regParam=0.003, standardization=False)
    model = Pipeline(stages=[hashed_tfidf(), fit]).fit(train.docs)
    model.write().save(f"{out or new_work_dir(spark, 'rating-model')}/model")
    scored = model.transform(test.docs).withColumn(
        "predicted", F.least(F.lit(5.0), F.greatest(F.lit(1.0), F.col("prediction")))
    )
    result = materialize(scored.select(*KEYS, "overall", "predicted"), "rating-predictions")
    return result


def kmeans_review_clusters(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, clusters: int = CLUSTERS, seed: int = 7) -> DataFrame:
    """Cluster reviews by their unit-length TF-IDF vectors over the standard dictionary (k-means).

    Reviews without a dictionary term have a zero vector and go to the centre nearest to it.
    """
    corpus = review_corpus(spark, data_dir)
    dictionary = corpus.dictionary(CELLS_TEXTBOOK, k)
    vocab, weights = vocabulary_weights(corpus.df(), dictionary, corpus.n)
    vectors = tfidf_vectors(corpus.docs, vocab, weights)
    unit = Normalizer(inputCol="features", outputCol="unit").transform(vectors)
    model = KMeans(featuresCol="unit", k=clusters, seed=seed, maxIter=30).fit(unit)
    result = materialize(
        model.transform(unit).select(*KEYS, "category", F.col("prediction").alias("cluster")), "review-clusters"
    )
    return result


def topic_model_reviews(spark: SparkSession, data_dir: str, topics: int = TOPICS, seed: int = 7) -> DataFrame:
    """Latent topics (online LDA) over review term counts, and each review's topic mixture, an even one for reviews without terms."""
    corpus = review_corpus(spark, data_dir)
    counts = HashingTF(inputCol="tokens", outputCol="counts", numFeatures=HASHED_FEATURES)
    docs = counts.transform(corpus.docs)
    model = LDA(featuresCol="counts", k=topics, seed=seed, maxIter=20, optimizer="online").fit(docs.where(F.size("tokens") > 0))
    found = F.when(F.size("tokens") > 0, vector_to_array("topicDistribution")).otherwise(F.array_repeat(F.lit(1.0 / topics), topics))
    mixture = model.transform(docs).select(*KEYS, "category", found.alias("topics"))
    result = materialize(mixture, "review-topics")
    return result
