"""Byte-level BPE for texts of any length, by tree concatenation.

A long text is cut into parts of equal length, which are encoded apart from
each other, on different executors. Neighbouring parts are then joined, two by
two. Near a cut the tokens may be wrong, so a window around it is encoded
again, and grows until its outer tokens are those that both sides have there.
Whether two tokens may stand side by side depends on them alone, so nothing
beyond that point can differ from the encoding of the whole text.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
#: How a byte-level tokenizer splits text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a text that are encoded at once.
PART_CHARS = 1 << 15
#: Tokens on either side of a cut that are encoded again at first.
WINDOW = 16
CONTINUES = frozenset(range(0x80, 0xC0))


def byte_of_character() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: visible Latin-1 characters are themselves, the
    other bytes take the characters from U+0100 on, in order."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = (b for b in range(256) if b not in visible)
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """A byte-level BPE tokenizer from its JSON definition, without truncation and padding.

    ``special`` tells whether the strings of special tokens stand for these tokens when they occur in a text.
    """

    def __init__(self, definition: str, special: bool = True):
        described = json.loads(definition)
        to_byte = byte_of_character()
        added = {token["content"]: token["id"] for token in described["added_tokens"]}
        ranks = {bytes(map(to_byte.__getitem__, t)): i for t, i in described["model"]["vocab"].items() if t not in added}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)
        self.special = set(added) if special else set()
        self.tokens = [b""] * (max([*ranks.values(), *added.values()]) + 1)
        for token, number in [*ranks.items(), *((t.encode(), i) for t, i in added.items())]:
            self.tokens[number] = token
        self.numerals = list(map(str, range(len(self.tokens))))
        #: A special token that a cut splits has to lie inside the first window.
        self.window = max([WINDOW, *(2 * len(t.encode()) for t in added)])

    def encode(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special=self.special, disallowed_special=()).view(np.int32)

    def text_of(self, ids: list[int]) -> str:
        """The text behind token ids, special tokens included; broken characters are replaced."""
        return b"".join(map(self.tokens.__getitem__, ids)).decode(errors="replace")

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The tokens of two texts written one after the other, from the tokens of each."""
        if not len(left) or not len(right):
            return np.concatenate([left, right])
        size = self.window
        while True:
            start, stop = max(0, len(left) - size), min(len(right), size)
            while start and self.tokens[left[start]][0] in CONTINUES:
                start -= 1
            while stop < len(right) and self.tokens[right[stop]][0] in CONTINUES:
                stop += 1
            before, after = left[start:], right[:stop]
            again = self.encode(self.text_of([*before.tolist(), *after.tolist()]))
            same_left, same_right = len(before) // 2, len(after) // 2
            if (start == 0 or np.array_equal(again[:same_left], before[:same_left])) and (
                stop == len(right) or np.array_equal(again[-same_right:], after[-same_right:])
            ):
                return np.concatenate([left[:start], again, right[stop:]])
            size *= 2

    def concatenated(self, parts: list[np.ndarray]) -> np.ndarray:
        """The tokens of a text from those of its parts, joined two by two."""
        while len(parts) > 1:
            parts = [self.joined(*parts[i:i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        return parts[0]


@lru_cache(maxsize=2)
def byte_bpe(definition: str, special: bool = True) -> ByteBpe:
    """One tokenizer per worker process."""
    return ByteBpe(definition, special)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0] + [len(row) for row in rows])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([*rows, np.empty(0, np.int32)]), pa.int32()))


def encoded_texts(docs: DataFrame, definition: str, keep: tuple[str, ...] = ("doc_id",), text: str = "text", part_chars: int = PART_CHARS) -> DataFrame:
    """``keep`` and ``ids``, the token ids of each whole text, without special tokens at its ends.

    A null text counts as empty and has no ids. Rows are not told apart by any column, so ids may repeat.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _lists([byte_bpe(definition).encode(t.as_py()) for t in texts])

    @F.arrow_udf("array<int>")
    def concatenate(rows: pa.Array) -> pa.Array:
        return _lists([byte_bpe(definition).concatenated([part.values.to_numpy() for part in row]) for row in rows])

    rows = docs.select(*(F.col(name).alias(f"_{i}") for i, name in enumerate(keep)), F.coalesce(text, F.lit("")).alias("_text"))
    names = [F.col(f"_{i}").alias(name) for i, name in enumerate(keep)]
    long = F.length("_text") > part_chars
    short = rows.where(~long).select(*names, encode("_text").alias("ids"))
    starts = F.sequence(F.lit(1), F.length("_text"), F.lit(part_chars))
    parts = rows.where(long).withColumn("_row", F.monotonically_increasing_id()).select(
        F.col("_row"), *(f"_{i}" for i in range(len(keep))),
        F.posexplode(F.transform(starts, lambda at: F.substring(F.col("_text"), at, F.lit(part_chars)))).alias("_place", "_part"))
    # Dealt out, so that the parts of one text are encoded at the same time.
    tokens = parts.repartition("_row", "_place").withColumn("_ids", encode("_part"))
    whole = tokens.groupBy("_row").agg(
        *(F.any_value(f"_{i}").alias(f"_{i}") for i in range(len(keep))), F.array_sort(F.collect_list(F.struct("_place", "_ids"))).alias("_parts"))
    return short.unionByName(whole.select(*names, concatenate(F.col("_parts")["_ids"]).alias("ids")))


def _ids(rows: pa.Array) -> Iterator[list[int]]:
    offsets, ids = rows.offsets.to_pylist(), rows.values.to_numpy()
    return (ids[start:end].tolist() for start, end in zip(offsets, offsets[1:]))


def digests(definition: str):
    """A function of a column of token ids: SHA-256 of the ids as decimal numbers joined by commas, and of the text they stand for."""

    @F.arrow_udf("struct<ids: string, text: string>")
    def digest(rows: pa.Array) -> pa.Array:
        bpe = byte_bpe(definition)
        found = [(",".join(map(bpe.numerals.__getitem__, ids)).encode(), bpe.text_of(ids).encode()) for ids in _ids(rows)]
        return pa.StructArray.from_arrays(
            [pa.array([hashlib.sha256(content).hexdigest() for content in column], pa.string()) for column in (zip(*found) if found else ((), ()))],
            ["ids", "text"])

    return digest


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode all documents; the number of tokens and checksums of the ids and the decoded text.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json`` and defaults to the environment's ``TOKENIZER_DIR``.
    """
    definition = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text(encoding="utf-8")
    tokens = encoded_texts(read_table(spark, data_dir, "documents"), definition)
    found = tokens.withColumn("_digests", digests(definition)("ids"))
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.col("_digests.ids").alias("ids_sha256"), F.col("_digests.text").alias("decoded_sha256"))
