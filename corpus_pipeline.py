"""From raw documents to token files: score, deduplicate, decontaminate, mix and encode.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; all but
the last return the columns of ``documents``. ``run`` stores each stage's
result in the session's shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.llm import decontamination, mixture, quality, simhash, token_files
from termsift.session import materialize
from termsift.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose quality score is below the limit; the model learns from all labels."""
    model = quality.fit(docs, read_table(spark, data_dir, "labels"))
    return docs.where(quality.scorer(model)(F.col("text")) >= quality.KEEP_FROM).select(COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id, rows without an id last."""
    return simhash.one_of_each_group(docs.select(COLUMNS), shingle=4, distance=4).select(COLUMNS)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or a whole shorter item."""
    return decontamination.without_benchmark(docs, read_table(spark, data_dir, "benchmark"), window=10).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace the documents by the blocks of the mix; ``doc_id`` is a block's place in the training order."""
    blocks = mixture.mixed_blocks(docs)
    return blocks.select(F.col("slot").alias("doc_id"), "text", "lang", "source", F.length("text").alias("n_chars"))


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Store the token ids of all blocks in training order, and return them as read back."""
    return token_files.store_tokens(spark, docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixture", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the stored tokens."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
