"""Benchmark decontamination: documents that hold a window of a benchmark item's words.

A window can only occur where its rarest word does. So each window is filed
under that word (the prefix that an exact match needs), a document's words are
looked up there, and the words around each find are compared with the window,
provided the window fits between the document's ends.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.session import materialize
from termsift.sources.tables import read_table

#: Characters of benchmark text compared in one pass over the documents.
PASS_CHARS = 32 << 20
BATCH_ROWS = 500
#: A-Z become a-z; other ASCII characters but digits and letters become blanks; bytes of other characters stay.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

Index = dict[bytes, list[tuple[int, list[bytes], str | None]]]


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(FOLD).split()


def _batches(batches: Iterator[pa.Array]) -> Iterator[list[bytes | None]]:
    for batch in batches:
        for start in range(0, len(batch), BATCH_ROWS):
            yield batch.slice(start, BATCH_ROWS).cast(pa.large_binary()).to_pylist()


def word_counts(docs: DataFrame, vocabulary: set[bytes], text: str = "text") -> dict[bytes, int]:
    """How often each word of ``vocabulary`` occurs in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()
        for texts in _batches(batch.column(0) for batch in batches):
            seen: Counter[bytes] = Counter()
            for value in texts:
                seen.update(words_of(value))
            total.update({word: n for word, n in seen.items() if word in vocabulary})
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.binary()), pa.array(list(total.values()), pa.int64())], ["word", "n"])

    counts = docs.select(F.col(text).alias("_text")).mapInArrow(count, "word binary, n long")
    return {bytes(row.word): row.n for row in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def _passes(items: DataFrame, text: str) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """The items in groups of bounded size: ``(item_id, words)``."""
    group, size = [], 0
    for row in items.select(F.col("item_id").cast("string").alias("item"), F.col(text).alias("words")).toLocalIterator():
        words = words_of((row["words"] or "").encode())
        if words:
            group.append((row["item"], words))
            size += len(row["words"])
        if size >= PASS_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def window_index(items: list[tuple[str | None, list[bytes]]], counts: dict[bytes, int], window: int) -> Index:
    """Each distinct window of each item, filed under its rarest word: ``(place of that word, window, item)``."""
    index: Index = {}
    seen = set()
    for item, words in items:
        for start in range(max(1, len(words) - window + 1)):
            part = words[start:start + window]
            if (key := (item, *part)) in seen:
                continue
            seen.add(key)
            place = min(range(len(part)), key=lambda i: (counts.get(part[i], 0), part[i], i))
            index.setdefault(part[place], []).append((place, part, item))
    return index


def _finds(words: list[bytes], index: Index) -> list[dict]:
    spans: dict[str | None, list[list[int]]] = {}
    for at in [i for i, word in enumerate(words) if word in index]:
        for place, part, item in index[words[at]]:
            start = at - place
            after = start + len(part)
            if start >= 0 and after <= len(words) and words[start:after] == part:
                spans.setdefault(item, []).append([start, after])
    found = []
    for item, ranges in spans.items():
        merged: list[list[int]] = []
        for start, after in sorted(ranges):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], after)
            else:
                merged.append([start, after])
        found += [{"first": start, "after": after, "item": item} for start, after in merged]
    return found


SPANS = "array<struct<first: int, after: int, item: string>>"


def finder(index: Index):
    """A function of a text column: its number of words and the spans of words that are windows of an item."""
    kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(
        pa.struct([("first", pa.int32()), ("after", pa.int32()), ("item", pa.string())])))])

    @F.arrow_udf(f"struct<n_words: long, spans: {SPANS}>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _batches(batches):
            rows = []
            for value in texts:
                words = words_of(value)
                rows.append({"n_words": len(words), "spans": _finds(words, index)})
            yield pa.array(rows, kind)

    return find


def finders(docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text") -> list:
    """One function of a text column (see ``finder``) per pass; items of any total size are covered in turn."""
    found = []
    for group in _passes(items, text):
        counts = word_counts(docs, {word for _, words in group for word in words}, text)
        found.append(finder(window_index(group, counts, window)))
    return found or [finder({})]


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text") -> DataFrame:
    """``(doc_id, n_words, spans)`` per document; ``spans`` are word ranges found in an item, with its id as text.

    An item's windows are its runs of ``window`` words, or all its words if it has fewer. Words are runs of ASCII
    letters and digits and all other characters beyond ASCII, in lower case. Null texts have no words. Every row
    comes back, also where rows share a ``doc_id`` or have none.
    """
    passes = finders(docs, items, window, text)
    if len(passes) == 1:
        return docs.select("doc_id", passes[0](F.col(text)).alias("f")).select("doc_id", "f.*")
    # Row numbers are stored, so that all passes see the same; a task then holds the items of one pass only.
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("_row"), "doc_id", F.col(text).alias("_text")), "numbered-documents")
    parts = [rows.select("_row", "doc_id", find(F.col("_text")).alias("f")).select("_row", "doc_id", "f.*") for find in passes]
    both = parts[0]
    for part in parts[1:]:
        both = both.unionByName(part)
    merged = both.groupBy("_row", "doc_id").agg(F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"))
    return merged.drop("_row")


def without_benchmark(docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text") -> DataFrame:
    """The documents that hold no window of any item."""
    for find in finders(docs, items, window, text):
        docs = docs.where(F.size(find(F.col(text))["spans"]) == 0)
    return docs


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words lie in ten-word windows of benchmark items, and which items those are."""
    hits = benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), window=10)
    hit = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["first"], s["after"] - 1))))
    items = F.array_sort(F.array_distinct(F.filter(F.col("spans")["item"], lambda item: item.isNotNull())))
    return hits.select(
        "doc_id", "n_words", F.size(hit).cast("long").alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
