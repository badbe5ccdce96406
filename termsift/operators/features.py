"""MLlib feature vectors with the library's own TF-IDF weights.

A dictionary of selected terms turns each document's tokens into term counts
(``CountVectorizerModel``); multiplying element-wise by the terms' IDF gives
exactly ``tf * idf`` as a sparse vector, which every MLlib estimator accepts.
Such a dictionary has at most k terms per category. All terms of a corpus have
no such bound; they are hashed into a fixed number of features instead.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import IDF, CountVectorizerModel, ElementwiseProduct, HashingTF, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame

from termsift.functions.weights import IDF_FLOOR

#: Features that the terms of a whole corpus are hashed into.
HASHED_FEATURES = 1 << 18


def vocabulary_weights(df: DataFrame, terms: DataFrame, n: int, kind: str = IDF_FLOOR) -> tuple[list[str], list[float]]:
    """The ``terms`` (sorted) with their IDF from ``df`` (``term, df``) over ``n`` documents."""
    rows = terms.select("term").distinct().join(df, "term").orderBy("term").collect()
    vocab = [r.term for r in rows]
    if kind == IDF_FLOOR:
        weights = [math.log(n // r.df) if r.df else 0.0 for r in rows]
    else:
        weights = [math.log(n / r.df) if r.df else 0.0 for r in rows]
    return vocab, weights


def tfidf_stages(vocab: list[str], weights: list[float], tokens: str = "tokens", out: str = "features") -> list[Transformer]:
    """Transformers that add ``out``: sparse ``tf * idf`` over ``vocab``; terms outside it are ignored."""
    return [
        CountVectorizerModel.from_vocabulary(vocab, inputCol=tokens, outputCol="_counts"),
        ElementwiseProduct(scalingVec=Vectors.dense(weights or [0.0]), inputCol="_counts", outputCol=out),
    ]


def tfidf_vectors(docs: DataFrame, vocab: list[str], weights: list[float], tokens: str = "tokens", out: str = "features") -> DataFrame:
    """``docs`` with the vectors of :func:`tfidf_stages`."""
    return PipelineModel(tfidf_stages(vocab, weights, tokens, out)).transform(docs).drop("_counts")


def hashed_tfidf(tokens: str = "tokens", out: str = "features") -> Pipeline:
    """Unit-length TF-IDF over every term, whatever its frequency, as the first stages of a model's pipeline.

    Scaling each document to unit length, rather than each feature to unit
    variance, keeps the many rare terms from dominating a fit.
    """
    return Pipeline(stages=[
        HashingTF(inputCol=tokens, outputCol="_counts", numFeatures=HASHED_FEATURES),
        IDF(inputCol="_counts", outputCol="_weights"),
        Normalizer(inputCol="_weights", outputCol=out),
    ])
