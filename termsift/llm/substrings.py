"""Repeated passages: words of a document that an earlier document already holds in the same order.

Windows of half the length are searched first, and only those that repeat in
another document are extended to twice their length. Coverage by windows of
the wanted length is all that is asked, so no longer level is needed.

At the half length one window stands for many: of the half windows within a
full window the one with the smallest hash is its mark, so equal full windows
have equal marks, and neighbouring ones mostly share theirs. A full window
can only repeat if its mark does.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from termsift.session import materialize
from termsift.sources.tables import read_table

#: Odd bases, whose powers have inverses modulo 2**64. Full windows are told apart by a hash of each.
BASE, OTHER_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
BATCH_ROWS = 500
#: Stands for a missing document id while comparing; smaller than any other.
NO_ID = -(1 << 63)


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a one-to-one map."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(words: np.ndarray, length: int, base: int = BASE) -> np.ndarray:
    """A 64-bit hash of each ``length`` consecutive word hashes, from differences of one running sum."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(base, len(words)))])
    return _mixed((sums[length:] - sums[:-length]) * _powers(pow(base, -1, 1 << 64), len(words) - length + 1))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values, by doubling."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def word_hashes(text: bytes) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)


def window_marks(words: np.ndarray, window: int) -> np.ndarray:
    """The mark of each full window: the smallest hash of the half windows in it."""
    if len(words) < window:
        return np.empty(0, np.uint64)
    half = max(1, window // 2)
    return _smallest(window_hashes(words, half), window - half + 1)


def _texts(batch: pa.Array) -> list[bytes]:
    return [text or b"" for text in batch.cast(pa.large_binary()).to_pylist()]


def _long_lists(rows: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0] + [len(row) for row in rows])
    values = np.concatenate(rows) if rows else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.astype(np.uint64).view(np.int64)))


def _outline(window: int):
    """Of a text: number of words, a hash of all words, and the distinct marks of its windows."""

    @F.arrow_udf("struct<n_words: long, whole: binary, marks: array<long>>")
    def outline(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (b.slice(i, BATCH_ROWS) for b in batches for i in range(0, len(b), BATCH_ROWS)):
            counts, wholes, marks = [], [], []
            for text in _texts(texts):
                words = word_hashes(text)
                counts.append(len(words))
                wholes.append(sha256(words.tobytes()).digest()[:16])
                marks.append(np.unique(window_marks(words, window)))
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(wholes, pa.binary()), _long_lists(marks)], ["n_words", "whole", "marks"])

    return outline


def _candidates(window: int):
    """Full windows worth comparing: ``(two hashes, first word)`` where the mark is among those asked for."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, BATCH_ROWS) for b in batches for i in range(0, b.num_rows, BATCH_ROWS)):
            docs, hashes, others, starts, tests, shows = [], [], [], [], [], []
            asked = [batch.column(i).to_pylist() for i in (2, 3)]
            for doc, text, test, show in zip(batch.column(0).to_pylist(), _texts(batch.column(1)), *asked):
                words = word_hashes(text)
                marks = window_marks(words, window).view(np.int64)
                sides = [np.isin(marks, np.array(side or [], np.int64)) for side in (test, show)]
                at = np.flatnonzero(sides[0] | sides[1])
                docs.append(np.full(len(at), doc, np.int64))
                hashes.append(window_hashes(words, window)[at])
                others.append(window_hashes(words, window, OTHER_BASE)[at])
                starts.append(at)
                tests.append(sides[0][at])
                shows.append(sides[1][at])
            columns = [np.concatenate(x) for x in (docs, hashes, others, starts, tests, shows)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0]), *(pa.array(column.astype(np.uint64).view(np.int64)) for column in columns[1:3]),
                 pa.array(columns[3].astype(np.int32)), pa.array(columns[4]), pa.array(columns[5])],
                ["doc_id", "window", "other", "start", "test", "show"])

    return windows


def _spans(window: int):
    """Ranges of words covered by windows at the given first words."""

    @F.arrow_udf("array<struct<first: int, after: int>>")
    def spans(batch: pa.Array) -> pa.Array:
        rows = []
        for starts in batch.to_pylist():
            at = np.sort(np.array(starts, np.int64))
            cut = np.flatnonzero(np.diff(at) > window)
            firsts, lasts = at[np.r_[0, cut + 1]], at[np.r_[cut, len(at) - 1]]
            rows.append([{"first": a, "after": b} for a, b in zip(firsts.tolist(), (lasts + window).tolist())])
        return pa.array(rows, pa.list_(pa.struct([("first", pa.int32()), ("after", pa.int32())])))

    return spans


def repeated_passages(docs: DataFrame, window: int = 50, text: str = "text") -> DataFrame:
    """``(doc_id, spans)`` of each document that repeats an earlier one; ``spans`` are ranges of word numbers.

    A word is in a span if a window of ``window`` words around it also starts in a document with a smaller
    ``doc_id``. Words are runs of anything but ASCII white space. A document of at least ``window`` words whose
    words are all those of an earlier document is one span, and is compared with no other. Rows without an id,
    and rows that share an id but not their words, show passages to others but get no spans.
    """
    texts = docs.select("doc_id", F.col(text).alias("_text"))
    outlines = materialize(texts.select("doc_id", _outline(window)(F.col("_text")).alias("o")).select("doc_id", "o.*"), "outlines")
    outlines = outlines.withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
    full = outlines.where(F.col("n_words") >= window)
    # What many rows are joined to is stored first: Spark then splits a text, mark or window that very many documents hold.
    firsts = materialize(full.groupBy("whole").agg(
        F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last")).where("_first < _last").drop("_last"), "first-copies")
    marked = full.join(firsts, "whole", "left").withColumn("_copy", F.coalesce(F.col("_first") < F.col("doc_id"), F.lit(False)))

    marks = marked.where(~F.col("_copy")).select("doc_id", F.explode("marks").alias("mark"))
    shared = materialize(
        marks.groupBy("mark").agg(F.min("doc_id").alias("_low"), F.max("doc_id").alias("_high")).where("_low < _high"), "shared-marks")
    asked = marks.join(shared, "mark").groupBy("doc_id").agg(
        F.collect_set(F.when(F.col("doc_id") > F.col("_low"), F.col("mark"))).alias("_test"),
        F.collect_set(F.when(F.col("doc_id") < F.col("_high"), F.col("mark"))).alias("_show"))
    windows = materialize(
        texts.withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID))).join(asked, "doc_id")
        .select("doc_id", "_text", "_test", "_show")
        .mapInArrow(_candidates(window), "doc_id long, window long, other long, start int, test boolean, show boolean"), "windows")
    shown = materialize(windows.where("show").groupBy("window", "other").agg(F.min("doc_id").alias("_first")), "first-windows")
    starts = windows.where("test").join(shown, ["window", "other"]).where(F.col("_first") < F.col("doc_id")).groupBy("doc_id").agg(
        F.collect_set("start").alias("starts"))

    whole = F.array(F.struct(F.lit(0).alias("first"), F.col("n_words").cast("int").alias("after")))
    copies = marked.where("_copy").groupBy("doc_id").agg(F.max("n_words").alias("n_words")).select("doc_id", whole.alias("spans"))
    found = starts.select("doc_id", _spans(window)(F.col("starts")).alias("spans")).unionByName(copies)
    # Rows of any length count here: a short one would be given the spans of a long one with its id.
    unclear = outlines.groupBy("doc_id").agg(F.min("whole").alias("_a"), F.max("whole").alias("_b")).where(
        (F.col("_a") != F.col("_b")) | (F.col("doc_id") == NO_ID))
    return found.join(unclear, "doc_id", "left_anti")


def _rest(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, removed in zip(_texts(texts), spans.to_pylist()):
        words = text.split()
        count = len(words)
        for span in reversed(removed or []):
            del words[span["first"]:span["after"]]
        rows.append({"n_words": count, "n_removed": count - len(words), "kept": b" ".join(words).decode()})
    return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))


def without_passages(docs: DataFrame, passages: DataFrame, text: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)``: each document's words outside its spans, joined by one space."""

    @F.arrow_udf("struct<n_words: long, n_removed: long, kept: string>")
    def rest(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            for i in range(0, len(texts), BATCH_ROWS):
                yield _rest(texts.slice(i, BATCH_ROWS), spans.slice(i, BATCH_ROWS))

    joined = docs.select("doc_id", F.col(text).alias("_text")).join(passages, "doc_id", "left")
    return joined.select("doc_id", rest(F.col("_text"), F.col("spans")).alias("r")).select("doc_id", "r.*")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop every word that a window of 50 words shares with an earlier document; a checksum tells what is left."""
    docs = read_table(spark, data_dir, "documents")
    rest = without_passages(docs, repeated_passages(docs, window=50))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
