"""Quality classifier: how much better good text than bad text helps to compress a document.

Two zstandard dictionaries hold pieces of texts labelled good and bad. A
document is compressed in blocks against each of them; the difference of the
two sizes, relative to the text's own size, is turned into a probability by
a logistic fit on labelled documents that are in neither dictionary. The
labelled documents are cut in two halves, and each half has its turn as
dictionaries and as fit; a document's score is the mean of both models.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.session import materialize
from termsift.sources.tables import read_table

#: Labelled documents drawn per class, in the order of a hash of their ids; each half feeds dictionaries once and a fit once.
SAMPLE_DOCS = 4096
#: Characters of one dictionary piece, and the most pieces taken from a document.
PIECE_CHARS, PIECES = 1024, 4
DICTIONARY_BYTES = 1 << 20
#: Bytes compressed at a time, so that the dictionary counts throughout a long text.
BLOCK_BYTES = 2048
LEVEL = 3
#: Documents scored at this value or above are kept.
KEEP_FROM = 0.7


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    #: Logistic weights of 1 and the features of ``size_features``.
    weights: tuple[float, ...]


def size_features(texts: list[bytes], good: bytes, bad: bytes) -> np.ndarray:
    """Per text: size difference over text size, over both compressed sizes, and over a longer base for short texts."""
    compressors = []
    for content in (good, bad):
        words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(level=LEVEL)
        compressors.append(zstandard.ZstdCompressor(
            dict_data=words, level=LEVEL, write_checksum=False, write_content_size=False, write_dict_id=False))
    sizes = np.zeros((len(texts), 3))
    for row, text in enumerate(texts):
        view = memoryview(text)
        blocks = [view[i:i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)]
        sizes[row] = len(text), *(sum(len(c.compress(b)) for b in blocks) for c in compressors)
    size, with_good, with_bad = sizes.T
    gain = with_bad - with_good
    return np.stack([gain / np.maximum(size, 1), gain / np.maximum(with_good + with_bad, 1), gain / (size + 200)], axis=1)


def _logistic(features: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, ...]:
    """Weighted ridge logistic regression by Newton steps, in units of the given features."""
    scale = features.std(axis=0) + 1e-9
    x = np.column_stack([np.ones(len(features)), features / scale])
    ridge = np.diag([1e-6] + [1e-2] * features.shape[1]) * weights.sum() / 100
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weights * (labels - p)) - ridge @ beta
        step = np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + ridge, slope)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return tuple(float(b) for b in beta / np.r_[1, scale])


def fit(documents: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS, text: str = "text") -> tuple[QualityModel, ...]:
    """One model per half of at most ``2 * sample_docs`` labelled documents; ``labels`` holds ``doc_id`` and ``quality`` (0 or 1).

    Other or null labels are passed over. Class shares come from all labels. With one class only, every text
    gets that class's share as its score; without any label, 0.5.
    """
    labels = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col("quality").alias("_label"))
    counts = {row["_label"]: row["n"] for row in labels.groupBy("_label").agg(F.count(F.lit(1)).alias("n")).collect()}
    drawn = [labels.where(F.col("_label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)
             for label in (0, 1)]
    chosen = F.broadcast(drawn[0].unionByName(drawn[1]))  # at most twice sample_docs ids
    texts = documents.select("doc_id", F.coalesce(F.col(text), F.lit("")).alias("_text"))
    sample = materialize(texts.join(chosen, "doc_id").select("_text", "_label"), "quality-sample")
    # Copies of a text fall into the same half.
    half = F.pmod(F.xxhash64("_text"), F.lit(2))
    models = [_fit_half(sample.where(half == number), sample.where(half != number), counts) for number in (0, 1)]
    found = tuple(model for model in models if model is not None)
    if found:
        return found
    share = (counts.get(1, 0) + 0.5) / (sum(counts.values()) + 1)
    return (QualityModel(b"", b"", (float(np.log(share / (1 - share))), 0.0, 0.0, 0.0)),)


def _fit_half(for_words: DataFrame, for_fit: DataFrame, counts: dict[int, int]) -> QualityModel | None:
    """Dictionaries from one half of the sample and weights from the other; none if a class has no text to learn from."""
    span = F.greatest(F.length("_text") - PIECE_CHARS, F.lit(0)) + 1
    pieces = for_words.select("_label", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(PIECES - 1)),
        lambda i: F.substring("_text", (F.pmod(F.xxhash64("_text", i), span) + 1).cast("int"), F.lit(PIECE_CHARS)),
    )).alias("piece")).distinct()
    contents = []
    for label in (1, 0):
        rows = pieces.where(F.col("_label") == label).orderBy(F.xxhash64("piece"), "piece").limit(
            DICTIONARY_BYTES // PIECE_CHARS).collect()
        contents.append("\n".join(row["piece"] for row in rows).encode()[:DICTIONARY_BYTES])
    good, bad = contents
    if min(len(good), len(bad)) < 8:
        return None

    rows = for_fit.select("_label", _features_of(good, bad)(F.col("_text")).alias("f")).collect()
    y = np.array([row["_label"] for row in rows], float)
    if len(set(y.tolist())) < 2:
        return QualityModel(good, bad, (0.0, 100.0, 0.0, 0.0))
    weights = np.where(y == 1, counts[1] / y.sum(), counts[0] / (len(y) - y.sum()))
    x = np.array([row["f"] for row in rows])
    return QualityModel(good, bad, _logistic(x, y, weights * len(y) / weights.sum()))


def _features_of(good: bytes, bad: bytes):
    @F.arrow_udf("array<double>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values = size_features([v or b"" for v in batch.cast(pa.large_binary()).to_pylist()], good, bad)
            yield pa.array(list(values), pa.list_(pa.float64()))

    return features


def scorer(models: tuple[QualityModel, ...]):
    """A function of a text column: the probability that the text is good, as the mean over ``models``.

    Null counts as empty.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = [text or b"" for text in batch.cast(pa.large_binary()).to_pylist()]
            total = np.zeros(len(texts))
            for model in models:
                values = size_features(texts, model.good, model.bad) if model.good else np.zeros((len(texts), 3))
                logit = model.weights[0] + values @ np.array(model.weights[1:])
                total += 1 / (1 + np.exp(-np.clip(logit, -500, 500)))
            yield pa.array(total / len(models))

    return score


def held_out(doc_id: F.Column) -> F.Column:
    """True for the quarter of documents that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; the model learns from labels outside the held-out quarter only."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    models = fit(documents, labels)
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), scorer(models)(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))
