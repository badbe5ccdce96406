"""The stop list: words removed from token sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Lists up to this many distinct words are inlined into the token filter as a
# hash set; longer lists are applied with a join.
MAX_INLINE_WORDS = 100_000


def stop_list(stop_words: DataFrame, column: str = "word") -> DataFrame:
    """Distinct stop words ``(word)`` exactly as stored: no trimming or case folding.

    An empty line stays as the empty string. Entries that no lower-cased token
    can equal (capitals, white space, apostrophes) are kept.
    """
    return stop_words.select(F.col(column).alias("word")).where(F.col("word").isNotNull()).distinct()


def read_stop_list_file(spark: SparkSession, path: str) -> DataFrame:
    """A UTF-8 file with one stop word per line, as ``(word)`` rows."""
    return stop_list(spark.read.text(path).withColumnRenamed("value", "word"))


def inline_words(words: DataFrame, limit: int = MAX_INLINE_WORDS) -> list[str] | None:
    """The words as a Python list when there are at most ``limit`` of them, else ``None``."""
    head = words.select("word").limit(limit + 1).collect()
    if len(head) > limit:
        return None
    return sorted(r.word for r in head)
