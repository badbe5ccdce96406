"""How two tokenizers cut the same texts: aligned groups of tokens, and how often tokens of both end together.

Byte offsets where a token of either tokenizer ends cut a text into groups.
The two tokens that end there are linked, and links are counted over the
corpus. There may be as many different pairs as both vocabularies have
together, so their counts live in plain vectors: a minimal perfect hash over
all pairs that occur gives each its place, the pairs themselves are stored
there too and checked on every look-up. Each task's counts are added up along
a tree. A second pass aligns the texts again and looks the counts up.

Both tokenizers always cut between a visible character and a blank, so a text
is the sum of its words, and each worker aligns a word it knows only once.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.llm.byte_bpe import TOKENIZER_FILE, ByteBpe
from termsift.session import materialize
from termsift.sources.tables import read_table

PIECE_FILE = "piece_bpe_32k.model"
#: The pairs of one token of the second tokenizer are in one segment.
SEGMENTS = 64
#: Vectors added up at a time.
FAN_IN = 16
#: Pairs whose counts workers hold at a time; beyond that the second pass is repeated for the next segments.
MOST_PAIRS = 4_000_000
#: Words, and their characters, that a worker keeps; then it starts afresh.
KNOWN_WORDS, KNOWN_CHARS = 400_000, 40_000_000
#: Texts aligned at a time.
BATCH_ROWS = 200
WORD_BORDER = re.compile(r"(?<=\S) ")
#: Columns of a word's numbers.
N_A, N_B, N_GROUPS, N_BEST, COUNT_SUM, FIRST_PAIR = range(6)


def mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """Well-spread 64-bit numbers, different for each level."""
    x = keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Gives each of n different keys a number below n.

    Keys that have a slot of their own on the first level take it, the others go on to the next one. A key's number
    is that of its slot among all slots taken. Other keys get any number or -1.
    """

    def __init__(self, sizes: list[int], taken: np.ndarray):
        self.sizes, self.taken = sizes, taken
        self.numbers = np.cumsum(taken, dtype=np.int64) - 1

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        sizes, taken = [], [np.empty(0, bool)]
        while len(keys):
            slots = (mixed(keys, len(sizes)) % np.uint64(2 * len(keys))).astype(np.int64)
            used = np.bincount(slots, minlength=2 * len(keys))
            sizes.append(2 * len(keys))
            taken.append(used == 1)
            keys = keys[used[slots] > 1]
        return cls(sizes, np.concatenate(taken))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1)
        left, base = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            slots = base + (mixed(keys[left], level) % np.uint64(size)).astype(np.int64)
            hit = self.taken[slots]
            found[left[hit]] = self.numbers[slots[hit]]
            left, base = left[~hit], base + size
        return found


class Counts:
    """The counts of all pairs of one segment, and the highest count of each token of the second tokenizer."""

    def __init__(self, sizes: list[int], taken: bytes, pairs: list[int], counts: list[int], n_b: int):
        self.place = PerfectHash(list(sizes), np.unpackbits(np.frombuffer(taken, np.uint8), count=sum(sizes)).astype(bool))
        self.pairs, self.counts, self.n_b = np.array(pairs, np.int64), np.array(counts, np.int64), n_b
        self.highest = np.zeros(n_b // SEGMENTS + 1, np.int64)
        np.maximum.at(self.highest, self.pairs % n_b // SEGMENTS, self.counts)

    def __call__(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each pair's count, and whether it is the highest; zero for a pair that never occurred."""
        places = self.place(pairs)
        counts = np.where((places >= 0) & (self.pairs[places] == pairs), self.counts[places], 0)
        return counts, (counts > 0) & (counts == self.highest[pairs % self.n_b // SEGMENTS])


class Aligner:
    """Aligns texts as a byte-level BPE tokenizer and a sentencepiece model cut them."""

    def __init__(self, definition: str, model: bytes):
        self.bpe = ByteBpe(definition, special=False)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.n_b = self.pieces.get_piece_size()
        names = [self.pieces.id_to_piece(i) for i in range(self.n_b)]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        self.a_size, self.b_size = (np.array([len(t) for t in tokens]) for tokens in (self.bpe.tokens, self.b_bytes))
        self.by_words = not any("▁" in name.lstrip("▁") for name in names)
        self.most_ids = max(len(self.a_size), self.n_b)
        self.marked = [f"{i}{mark}" for mark in ",|;" for i in range(self.most_ids)]
        #: Without the corpus's counts, the links of each word are kept, and with them its written groups.
        self.counts: dict[int, Counts] | None = None
        self.forget()

    def forget(self) -> None:
        self.words: dict[str, int] = {}
        self.groups: list[str] = []
        self.unequal: set[int] = set()
        self.pairs, self.n_pairs = np.zeros(1 << 16, np.int64), 0
        self.numbers = np.zeros((1 << 16, 6), np.int64)
        self.chars = 0

    def _learn(self, words: list[str]) -> None:
        """Align new words, each with the blank before it, as one text."""
        text = " ".join(words)
        content = (" " + text).encode()
        # The model puts a blank before a text, but not before an empty one.
        b = np.array(self.pieces.encode(text) if text else [self.pieces.piece_to_id("▁")], np.int64)
        equal = b"".join(map(self.b_bytes.__getitem__, b.tolist())) == content
        if not equal and len(words) > 1:
            self._learn(words[:len(words) // 2])
            self._learn(words[len(words) // 2:])
            return
        a = self.bpe.encode(" " + text).astype(np.int64)
        if not equal:
            a = b = np.empty(0, np.int64)
        a_ends, b_ends = self.a_size[a].cumsum(), self.b_size[b].cumsum()
        ends, last_a, last_b = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)
        pairs = a[last_a] * self.n_b + b[last_b]

        borders = np.cumsum([0] + [len(word) + 1 if word.isascii() else len(word.encode()) + 1 for word in words])
        to_a, to_b, to_group = (np.searchsorted(x, borders, "right") for x in (a_ends, b_ends, ends))
        counts, best = self._looked_up(pairs)
        first = len(self.words)
        while first + len(words) > len(self.numbers):
            self.numbers = np.concatenate([self.numbers, np.zeros_like(self.numbers)])
        sums = [np.concatenate([[0], np.cumsum(x)])[to_group] for x in (best, counts)]
        self.numbers[first:first + len(words)] = np.stack(
            [*(np.diff(x) for x in (to_a, to_b, to_group, *sums)), self.n_pairs + to_group[:-1]], axis=1)
        self.words.update(zip(words, range(first, first + len(words))))
        if not equal:
            self.unequal.add(first)
        if self.counts is None:
            while self.n_pairs + len(pairs) > len(self.pairs):
                self.pairs = np.concatenate([self.pairs, np.zeros_like(self.pairs)])
            self.pairs[self.n_pairs:self.n_pairs + len(pairs)] = pairs
            self.n_pairs += len(pairs)
        else:
            at = (to_a + to_b).tolist()
            written = self._written(a, b, np.searchsorted(ends, a_ends), np.searchsorted(ends, b_ends), last_a, last_b)
            self.groups += ["".join(written[start:end])[:-1] for start, end in zip(at, at[1:])]
        self.chars += len(text)

    def _written(self, a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> list[str]:
        """All tokens in the order of their groups, the first tokenizer's before the second's, each with the mark after it."""
        codes = np.empty(len(a) + len(b), np.int64)
        a_place = np.arange(len(a)) + np.searchsorted(b_group, a_group)
        b_place = np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")
        codes[a_place], codes[b_place] = a, b
        codes[a_place[last_a]] += self.most_ids
        codes[b_place[last_b]] += 2 * self.most_ids
        return list(map(self.marked.__getitem__, codes.tolist()))

    def _looked_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
        segments = pairs % self.n_b % SEGMENTS
        for segment, known in (self.counts or {}).items():
            mine = np.flatnonzero(segments == segment)
            counts[mine], best[mine] = known(pairs[mine])
        return counts, best

    def align(self, texts: list[str | None]) -> list[list[int]]:
        """Each text's words as numbers; none for a text that the tokenizers don't give back as it is."""
        split = [(WORD_BORDER.split(text) if self.by_words else [text]) if text else [] for text in texts]
        if len(self.words) > KNOWN_WORDS or self.chars > KNOWN_CHARS:
            self.forget()
        new = set().union(*split).difference(self.words)
        # White space at a text's end would merge with a blank after it.
        alone = [word for word in new if not word or word[-1].isspace()]
        for word in alone:
            self._learn([word])
        if together := list(new.difference(alone)):
            self._learn(together)
        rows = [list(map(self.words.__getitem__, words)) for words in split]
        return [[] if self.unequal and not self.unequal.isdisjoint(row) else row for row in rows]

    def link_counts(self, rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        """The links of some texts, given as words, with how often each occurs; the same pair may come several times."""
        times = np.bincount(np.fromiter(chain.from_iterable(rows), np.int64))
        words = np.flatnonzero(times)
        lengths, firsts = self.numbers[words, N_GROUPS], self.numbers[words, FIRST_PAIR]
        places = np.arange(lengths.sum()) + np.repeat(firsts - np.cumsum(lengths) + lengths, lengths)
        return self.pairs[places], np.repeat(times[words], lengths)

    def sums(self, rows: list[list[int]]) -> np.ndarray:
        """The numbers of each text, added up over its words."""
        words = np.fromiter(chain.from_iterable(rows), np.int64)
        ends = np.cumsum([0] + [len(row) for row in rows])
        return np.diff(np.concatenate([np.zeros((1, 6), np.int64), self.numbers[words].cumsum(axis=0)])[ends], axis=0)


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes, name: str) -> Aligner:
    """One aligner per worker process and pass, so that words stay known from task to task."""
    return Aligner(definition, model)


def _slices(batches: Iterator[pa.Array]) -> Iterator[list[str | None]]:
    for batch in batches:
        for start in range(0, len(batch), BATCH_ROWS):
            yield batch.slice(start, BATCH_ROWS).to_pylist()


def added_up(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    different, places = np.unique(pairs, return_inverse=True)
    sums = np.zeros(len(different), np.int64)
    np.add.at(sums, places, counts)
    return different, sums


def link_counts(docs: DataFrame, definition: str, model: bytes, text: str = "text") -> DataFrame:
    """``(segment, node, pairs, counts)``: each task's different pairs and their counts, by segment."""
    name = uuid.uuid4().hex

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(definition, model, name)
        pairs, counts, waiting = np.empty(0, np.int64), np.empty(0, np.int64), []
        for texts in _slices(batch.column(0) for batch in batches):
            waiting.append(aligner.link_counts(aligner.align(texts)))
            if sum(len(x) for x, _ in waiting) > max(1_000_000, len(pairs)):
                pairs, counts = added_up(*map(np.concatenate, zip((pairs, counts), *waiting)))
                waiting = []
        pairs, counts = added_up(*map(np.concatenate, zip((pairs, counts), *waiting)))
        segments = pairs % aligner.n_b % SEGMENTS
        for segment in np.unique(segments).tolist():
            mine = segments == segment
            yield pa.RecordBatch.from_pydict({
                "segment": pa.array([segment], pa.int32()), "node": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "pairs": pa.array([pairs[mine]], pa.list_(pa.int64())), "counts": pa.array([counts[mine]], pa.list_(pa.int64()))})

    return docs.select(F.col(text).alias("_text")).mapInArrow(count, "segment int, node int, pairs array<long>, counts array<long>")


def _hashed(rows: pd.DataFrame) -> pd.DataFrame:
    found = PerfectHash.of(rows["pair"].to_numpy(np.int64))
    return pd.DataFrame({"segment": rows["segment"].iloc[:1], "sizes": [found.sizes], "taken": [np.packbits(found.taken).tobytes()]})


def _placed(rows: pd.DataFrame) -> pd.DataFrame:
    """Add up the counts of some tasks in a vector with one place for each pair of the segment."""
    sizes = [int(size) for size in rows["sizes"].iloc[0]]
    place = PerfectHash(sizes, np.unpackbits(np.frombuffer(rows["taken"].iloc[0], np.uint8), count=sum(sizes)).astype(bool))
    pairs, counts = (np.full(int(place.taken.sum()), start, np.int64) for start in (-1, 0))
    for some, times in zip(rows["pairs"], rows["counts"]):
        places = place(some)
        pairs[places] = some
        counts[places] += times
    return pd.DataFrame({"segment": rows["segment"].iloc[:1], "node": rows["node"].iloc[:1], "pairs": [pairs], "counts": [counts]})


def _summed(rows: pd.DataFrame) -> pd.DataFrame:
    pairs, counts = np.maximum.reduce(list(rows["pairs"])), np.add.reduce(list(rows["counts"]))
    return pd.DataFrame({"segment": rows["segment"].iloc[:1], "node": rows["node"].iloc[:1], "pairs": [pairs], "counts": [counts]})


def corpus_counts(links: DataFrame) -> DataFrame:
    """``(segment, sizes, taken, pairs, counts)``: the perfect hash of each segment and its vectors over the whole corpus.

    ``links`` comes from ``link_counts`` and should be stored. A group holds the pairs of one segment, of which the
    vocabularies bound the number, from ``FAN_IN`` tasks or vectors at most.
    """
    vector = "segment int, node int, pairs array<long>, counts array<long>"
    different = links.select("segment", F.explode("pairs").alias("pair")).distinct()
    hashes = materialize(different.groupBy("segment").applyInPandas(_hashed, "segment int, sizes array<long>, taken binary"), "pair-hashes")
    above = F.floor(F.col("node") / FAN_IN).cast("int")
    nodes = (links.agg(F.max("node")).first()[0] or 0) // FAN_IN
    sums = links.join(hashes, "segment").withColumn("node", above).groupBy("segment", "node").applyInPandas(_placed, vector)
    while nodes:
        sums, nodes = sums.withColumn("node", above).groupBy("segment", "node").applyInPandas(_summed, vector), nodes // FAN_IN
    return materialize(sums.drop("node").join(hashes, "segment"), "pair-counts")


ALIGNED = "struct<n_a: long, n_b: long, n_groups: long, n_best: long, count_sum: long, groups: string>"


def aligned_texts(
    docs: DataFrame, definition: str, model: bytes, keep: tuple[str, ...] = ("doc_id",), text: str = "text", most_pairs: int = MOST_PAIRS
) -> DataFrame:
    """``keep`` and how both tokenizers cut each text, which gets a blank before it.

    ``n_a`` and ``n_b`` count tokens and ``n_groups`` groups, each of which ends in one link. ``count_sum`` adds up the
    corpus-wide counts of the text's links, and ``n_best`` counts links that no other of the same second token
    exceeds. ``groups`` lists the ids, like ``a1,a2|b1;a3|b2,b3``. A text that is null, empty, or not given back
    exactly by both tokenizers has no tokens. Rows may repeat, ids too.
    """
    spark = docs.sparkSession
    table = corpus_counts(materialize(link_counts(docs, definition, model, text), "link-counts"))
    passes: list[list[int]] = [[]]
    held = 0
    for segment, size in table.select("segment", F.size("pairs")).orderBy("segment").collect():
        if held and held + size > most_pairs:
            passes.append([])
            held = 0
        passes[-1].append(segment)
        held += size

    rows = docs.select(*(F.col(name).alias(f"_{i}") for i, name in enumerate(keep)), F.col(text).alias("_text"),
                       F.lit(0).cast("long").alias("_best"), F.lit(0).cast("long").alias("_sum"))
    for number, segments in enumerate(passes):
        found = rows.withColumn("_found", _alignment(spark, table.where(F.col("segment").isin(segments)), definition, model)("_text")).withColumns(
            {"_best": F.col("_best") + F.col("_found.n_best"), "_sum": F.col("_sum") + F.col("_found.count_sum")})
        if number + 1 < len(passes):
            rows = materialize(found.drop("_found"), "aligned-in-part")
    return found.select(
        *(F.col(f"_{i}").alias(name) for i, name in enumerate(keep)), "_found.n_a", "_found.n_b", "_found.n_groups",
        F.col("_best").alias("n_best"), F.col("_sum").alias("count_sum"), "_found.groups")


def _alignment(spark: SparkSession, table: DataFrame, definition: str, model: bytes):
    """A function of a text column that looks up the counts in ``table``, which holds a limited number of pairs."""
    name = uuid.uuid4().hex
    shared = spark.sparkContext.broadcast([
        (row["segment"].as_py(), row["sizes"].as_py(), row["taken"].as_py(), row["pairs"].values.to_numpy(), row["counts"].values.to_numpy())
        for batch in table.toArrow().to_batches() for row in (dict(zip(batch.schema.names, values)) for values in zip(*batch.columns))])

    @F.arrow_udf(ALIGNED)
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = _aligner(definition, model, name)
        if aligner.counts is None:
            aligner.counts = {segment: Counts(*rest, aligner.n_b) for segment, *rest in shared.value}
        for texts in _slices(batches):
            rows = aligner.align(texts)
            numbers = aligner.sums(rows)
            groups = pa.array([";".join(map(aligner.groups.__getitem__, row)) for row in rows], pa.string())
            columns = [pa.array(numbers[:, i]) for i in (N_A, N_B, N_GROUPS, N_BEST, COUNT_SUM)]
            yield pa.StructArray.from_arrays([*columns, groups], ["n_a", "n_b", "n_groups", "n_best", "count_sum", "groups"])

    return align


def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align all documents, with a checksum of each one's groups (empty without tokens).

    ``tokenizer_dir`` holds ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` and defaults to the environment's
    ``TOKENIZER_DIR``.
    """
    folder = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    definition, model = (folder / TOKENIZER_FILE).read_text(encoding="utf-8"), (folder / PIECE_FILE).read_bytes()
    aligned = aligned_texts(read_table(spark, data_dir, "documents"), definition, model)
    return aligned.select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum",
        F.when(F.col("n_groups") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("").alias("groups_sha256"))
