"""Token files: documents as lists of token ids in Parquet, ordered by document id.

Each row is one document: ``doc_id``, ``part`` (the range of document ids it
is in), ``offset`` (ids before it in its part), ``n_tokens`` and ``ids``. Ids are
dictionary-encoded (a page holds them in as many bits as its dictionary
needs), document ids and lengths are delta-encoded, row groups are small and
pages carry an index. A reader that asks for some documents skips other row
groups and pages; one that asks for lengths never touches the ids.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from termsift.session import new_work_dir
from termsift.sources.tables import read_table

#: Ends each document.
END_ID = 1
#: Words, words without punctuation, and punctuation whose ids a worker keeps; beyond that it starts afresh.
KNOWN_WORDS, KNOWN_ROOTS, CLOSINGS = 200_000, 800_000, 10_000
#: Punctuation after a word that the tokenizer keeps in one piece. An apostrophe may start a contraction.
CLOSING = ".,!?;:*$%&|#"
#: Texts encoded at a time.
BATCH_ROWS = 200
TOKENIZER_FILE = "word_bpe_49k.json"
FILE_OPTIONS = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#ids.list.element": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "compression": "zstd",
}


class WordEncoder:
    """Token ids of texts, with each distinct word between blanks encoded once.

    A new word that is letters and closing punctuation is put together from both parts, the letters in lower
    case, since the tokenizer splits it there too. Words of letters are encoded many at a time: each ends in exactly
    one token that carries the end-of-word mark. All others are encoded one by one.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.words: dict[str, bytes] = {}
        self.roots: dict[str, bytes] = {}
        self.closing: dict[str, bytes] = {"": b""}
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        size = self.tokenizer.get_vocab_size()
        self.ends = np.array([bool(suffix) and (self.tokenizer.id_to_token(i) or "").endswith(suffix) for i in range(size)])

    def _ids(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, np.int32).tobytes()

    def _learn_roots(self, roots: list[str]) -> None:
        if len(self.roots) + len(roots) > KNOWN_ROOTS:
            self.roots.clear()
        for start in range(0, len(roots), 1000):
            some = roots[start:start + 1000]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, np.int32)
            ends = (np.flatnonzero(self.ends[ids]) + 1) * 4
            if len(ends) != len(some):
                self.roots.update((root, self._ids(root)) for root in some)
                continue
            content = ids.tobytes()
            self.roots.update(zip(some, map(content.__getitem__, map(slice, [0, *ends[:-1].tolist()], ends.tolist()))))

    def _learn(self, new: set[str]) -> None:
        split = []
        for word in new:
            root = word.rstrip(CLOSING)
            if root.isalpha():
                mark = word[len(root):]
                if mark not in self.closing:
                    if len(self.closing) > CLOSINGS:
                        self.closing = {"": b""}
                    self.closing[mark] = self._ids(mark)
                split.append((word, root.lower() if root.isascii() else root, mark))
            else:
                self.words[word] = self._ids(word)
        unknown = list({root for _, root, _ in split if root not in self.roots})
        self._learn_roots(unknown)
        for word, root, mark in split:
            ids = self.roots.get(root)
            self.words[word] = (self._ids(root) if ids is None else ids) + (self.closing[mark] if mark in self.closing else self._ids(mark))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as 32-bit integers."""
        rows = []
        for text in texts:
            words = (text or "").replace("\n", " ").split(" ")
            try:
                rows.append(b"".join(map(self.words.__getitem__, words)))
            except KeyError:
                if len(self.words) > KNOWN_WORDS:
                    self.words.clear()
                self._learn({word for word in words if word not in self.words})
                rows.append(b"".join(map(self.words.__getitem__, words)))
        return rows


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder per worker process, so that words stay known from task to task."""
    return WordEncoder(definition)


def encoder(tokenizer_json: str, end_id: int = END_ID):
    """A function of a text column: ``ids``, the text's token ids and ``end_id``, and ``offset``.

    ``offset`` counts the ids of the rows before in the same partition. A null text has the end id alone.
    ``tokenizer_json`` is the tokenizer's definition. It must treat white space as a border between tokens and
    give it no tokens, and split letters from punctuation, as word-level BPE does.
    """

    @F.arrow_udf("struct<offset: long, ids: array<int>>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = word_encoder(tokenizer_json)
        end = np.int32(end_id).tobytes()
        before = 0
        for texts in (batch.slice(start, BATCH_ROWS) for batch in batches for start in range(0, len(batch), BATCH_ROWS)):
            rows = known.encode(texts.to_pylist())
            offsets = np.cumsum([0] + [len(row) // 4 + 1 for row in rows])
            content = pa.py_buffer(b"".join(part for row in rows for part in (row, end)))
            ids = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, content])
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)
            yield pa.StructArray.from_arrays([pa.array(before + offsets[:-1], pa.int64()), lists], ["offset", "ids"])
            before += int(offsets[-1])

    return encode


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = END_ID, text: str = "text") -> None:
    """Write all documents to ``path`` in ascending ``doc_id`` order (nulls first, ties in the order of a hash of the text).

    Parts are numbered in that order. Each is sorted, and may be several files if the session limits their rows.
    """
    spark = docs.sparkSession
    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    order = ["doc_id", "_tie"]  # many rows without an id are spread over several parts
    rows = docs.select("doc_id", F.col(text).alias("_text"), F.xxhash64(text).alias("_tie"))
    ordered = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    tokens = ordered.select("doc_id", F.spark_partition_id().alias("part"), encoder(tokenizer_json, end_id)(F.col("_text")).alias("t"))
    tokens.select("doc_id", "part", "t.offset", F.size("t.ids").alias("n_tokens"), "t.ids").write.options(**FILE_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str, where: F.Column | None = None) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)``: ``start`` counts the ids of all documents before this one.

    ``where`` is a filter on ``doc_id``: row groups and pages without a match are not read. Every document's
    length is, since starts depend on them, but ids only of the documents and columns asked for.
    """
    rows = spark.read.parquet(path)
    sums = rows.groupBy("part").agg(F.sum("n_tokens").alias("_sum"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sums.select("part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_base"))
    if where is not None:
        rows = rows.where(where)
    # One row per part; there are no more of them than files, of which the driver lists all anyway.
    return rows.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("_base") + F.col("offset")).alias("start"), F.col("n_tokens").cast("long").alias("n_tokens"), "ids")


@F.arrow_udf(LongType())
def ids_crc32(batch: pa.Array) -> pa.Array:
    """Unsigned CRC-32 of each row's ids as little-endian unsigned 32-bit integers."""
    ids = np.ascontiguousarray(batch.values.to_numpy(zero_copy_only=False), "<u4").view(np.uint8)
    offsets = batch.offsets.to_numpy().astype(np.int64) * 4
    return pa.array([crc32(ids[a:b]) for a, b in zip(offsets[:-1], offsets[1:])], pa.int64())


def token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents, store them as token files and list each document's place, length and checksum.

    ``tokenizer_dir`` holds ``word_bpe_49k.json`` and defaults to the environment's ``TOKENIZER_DIR``.
    """
    stored = store_tokens(spark, read_table(spark, data_dir, "documents"), tokenizer_dir)
    return stored.select("doc_id", "start", "n_tokens", ids_crc32(F.col("ids")).alias("ids_crc32"))


def store_tokens(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write ``docs`` as token files in a new shared folder and return them as read back."""
    definition = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text(encoding="utf-8")
    path = new_work_dir(spark, "token-files")
    write_token_files(docs, path, definition)
    return read_token_files(spark, path)
