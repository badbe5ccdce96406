"""Tokenizing documents and removing stop words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.functions.text import without_words, word_tokens
from termsift.sources.stoplist import inline_words


def tokenize(docs: DataFrame, text: str = "text", out: str = "tokens") -> DataFrame:
    """Add ``out``: the lower-cased word tokens of ``text`` in text order."""
    return docs.withColumn(out, word_tokens(F.col(text)))


def remove_stop_words(docs: DataFrame, stop_words: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Drop every token equal to a stop word; order and repeats of the rest are kept.

    ``stop_words`` has one column ``word``. A list of bounded size is inlined as
    a hash set and filtered inside each row with no shuffle. A longer list is
    applied with an anti-join on the exploded tokens, after which each
    document's remaining tokens are put back in order.
    """
    words = inline_words(stop_words)
    if words is not None:
        return docs.withColumn(tokens, without_words(F.col(tokens), words))
    exploded = docs.select("row_id", F.posexplode(tokens).alias("_pos", "_token"))
    kept = exploded.join(stop_words.select(F.col("word").alias("_token")), "_token", "left_anti")
    regrouped = kept.groupBy("row_id").agg(
        F.sort_array(F.collect_list(F.struct("_pos", "_token"))).alias("_kept")
    )
    return (
        docs.join(regrouped, "row_id", "left")
        .withColumn(
            tokens,
            F.coalesce(F.transform("_kept", lambda x: x["_token"]), F.array().cast("array<string>")),
        )
        .drop("_kept")
    )


def document_tokens(docs: DataFrame, stop_words: DataFrame | None, text: str = "text") -> DataFrame:
    """Tokenize ``text`` into ``tokens`` and remove stop words when a list is given."""
    out = tokenize(docs, text)
    if stop_words is not None:
        out = remove_stop_words(out, stop_words)
    return out
