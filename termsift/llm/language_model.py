"""Language-model scoring: how much better a model of wanted text predicts a document than a model of all text.

Both models are word bigram models over one open vocabulary, each with tables
of its own: one counts all documents, the other the wanted ones. A document
is scored by what all others hold, since its own counts are taken off first.

Documents are packed in chunks of a few megabytes. A chunk asks for the counts
of its distinct words and pairs of words, as sorted hashes cut into ranges;
each range adds up what all chunks hold and answers each in the order it
asked. So no word or pair is a row of its own, and a frequent one reaches its
range once per chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from termsift.session import materialize
from termsift.sources.tables import read_table

#: Weight of an estimate in its model; the rest goes to the estimate from a shorter context.
OWN_SHARE = 0.5
#: Bits of a hash that tell words and pairs apart; the last one says which of the two it is.
KEY_BITS = 56
#: Bytes of text in a chunk; a longer text is a chunk of its own.
CHUNK_BYTES = 4 << 20
#: Words of all texts per range of hashes.
RANGE_WORDS = 2_000_000
#: An odd number that makes the hash of a pair depend on the order of its words.
TURN = np.uint64(0x9E3779B97F4A7C15)


def _packed(values: np.ndarray) -> bytes:
    """Small or similar integers in few bytes: equal places of all values lie together."""
    return zstandard.compress(values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpacked(content: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(content), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``(doc_id, wanted, text)`` packed together, with their ids and word counts, and the places of the wanted ones."""
    for batch in batches:
        sizes = np.array([size or 0 for size in pc.binary_length(batch.column(2)).to_pylist()], np.int64)
        parts = np.cumsum(sizes) // CHUNK_BYTES
        edges = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(sizes)]
        for start, after in zip(edges[:-1], edges[1:]):
            if start == after:
                continue
            rows = batch.slice(start, after - start)
            ids, texts = rows.column(0), rows.select([0, 2])
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, texts.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as stream:
                stream.write_batch(texts)
            words = np.array([len((text or b"").split()) for text in rows.column(2).cast(pa.large_binary()).to_pylist()], np.int64)
            wanted = np.flatnonzero(rows.column(1).to_numpy(zero_copy_only=False)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array([sink.getvalue().to_pybytes()]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                 pa.array([words]), pa.array([wanted]), pa.array([int(words[wanted].sum())])],
                ["rows", "ids", "words", "wanted", "wanted_words"])


def _places(chunks: DataFrame, ids: DataFrame) -> DataFrame:
    """``(chunk, wanted, wanted_words)``: where each chunk holds documents of ``ids``, and their number of words.

    Only ids are shuffled, and a few bits a document are stored, so the texts stay where they are.
    """
    members = chunks.select("chunk", F.posexplode(F.arrays_zip("ids", "words")).alias("place", "_doc")).select(
        "chunk", "place", F.col("_doc.ids").alias("doc_id"), F.col("_doc.words").alias("words"))
    found = members.join(ids, "doc_id", "left_semi").groupBy("chunk")
    return materialize(found.agg(F.collect_list("place").alias("wanted"), F.sum("words").alias("wanted_words")), "wanted-places")


class Chunk:
    """The words of some documents: ``keys``, the sorted hashes of words and pairs, and where each word finds its own."""

    def __init__(self, content: bytes, wanted: list[int] | None):
        rows = pa.ipc.open_stream(content).read_all().combine_chunks()
        self.ids, self.wanted = rows.column(0).combine_chunks(), np.zeros(len(rows), bool)
        self.wanted[wanted or []] = True
        split = [(text or b"").lower().split() for text in rows.column(1).cast(pa.large_binary()).to_pylist()]
        self.sizes = np.array([len(words) for words in split], np.int64)
        self.owner = np.repeat(np.arange(len(split)), self.sizes)
        hashes = np.fromiter(map(xxh64_intdigest, chain.from_iterable(split)), np.uint64, len(self.owner))
        #: Words that follow another one in their text.
        self.later = np.flatnonzero(np.diff(self.owner) == 0) + 1
        pairs = hashes[self.later - 1] * TURN ^ hashes[self.later]
        pairs = (pairs ^ (pairs >> np.uint64(32))) * TURN
        away, last = np.uint64(64 - KEY_BITS), np.uint64(1)
        self.keys, self.place = np.unique(np.concatenate([hashes >> away | last, pairs >> away & ~last]), return_inverse=True)

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """How often all and wanted documents of the chunk hold each key."""
        wanted = self.wanted[np.concatenate([self.owner, self.owner[self.later]])]
        return tuple(np.bincount(places, minlength=len(self.keys)) for places in (self.place, self.place[wanted]))

    def own(self) -> np.ndarray:
        """For each word and pair, how often its own document holds it."""
        owner = np.concatenate([self.owner, self.owner[self.later]])
        _, place, n = np.unique(owner * len(self.keys) + self.place, return_inverse=True, return_counts=True)
        return n[place]


def _asked(ranges: int):
    """Each chunk's keys and counts by range; keys as differences, which are small."""
    bounds = np.array([(i << KEY_BITS) // ranges for i in range(1, ranges)], np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, content, places in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                found = Chunk(content.as_py(), places.as_py())
                n, wanted = found.counts()
                edges = np.r_[0, np.searchsorted(found.keys, bounds), len(found.keys)]
                used = np.flatnonzero(np.diff(edges))
                cuts = [slice(edges[i], edges[i + 1]) for i in used]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(used.astype(np.int32)), pa.array(np.full(len(used), number, np.int64)),
                     pa.array([_packed(np.diff(found.keys[cut], prepend=np.uint64(0))) for cut in cuts], pa.binary()),
                     *(pa.array([_packed(values[cut]) for cut in cuts], pa.binary()) for values in (n, wanted))],
                    ["range", "chunk", "keys", "n", "wanted"])

    return ask


def _answered(rows: pa.Table) -> pa.Table:
    """For each chunk of a range, what all chunks together hold of the keys it asked for."""
    keys = [np.cumsum(_unpacked(content), dtype=np.uint64) for content in rows["keys"].to_pylist()]
    _, place = np.unique(np.concatenate(keys), return_inverse=True)
    edges = np.cumsum([0, *map(len, keys)])
    answers = []
    for name in ("n", "wanted"):
        counts = np.concatenate([_unpacked(content) for content in rows[name].to_pylist()])
        total = np.bincount(place, counts).astype(np.int64)[place]
        answers.append(pa.array([_packed(total[a:b]) for a, b in zip(edges[:-1], edges[1:])], pa.binary()))
    return pa.table([rows["range"], rows["chunk"], *answers], ["range", "chunk", "n", "wanted"])


def _share(n: np.ndarray, total: np.ndarray, below: np.ndarray) -> np.ndarray:
    """Probability of what was seen ``n`` times among ``total``, over that from a shorter context."""
    return np.where(total > 0, OWN_SHARE * n / np.maximum(total, 1) + (1 - OWN_SHARE) * below, below)


def _scored(words: int, wanted_words: int):
    """Both models' losses of each document of a chunk, from the counts it was answered."""

    def score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        found = Chunk(chunk["rows"][0].as_py(), chunk["wanted"][0].as_py())
        probability = np.full(len(found.owner), 1 / max(words, 1))
        losses = []
        if len(found.owner):
            answers, own = answers.sort_by("range"), found.own()
            first, later = len(found.owner), found.later
            for name, total in (("n", words), ("wanted", wanted_words)):
                counted = np.ones(len(found.ids), bool) if name == "n" else found.wanted
                mine = np.where(counted[np.concatenate([found.owner, found.owner[later]])], own, 0)
                seen = np.concatenate([_unpacked(content) for content in answers[name].to_pylist()]).astype(np.int64)[found.place] - mine
                others = (total - np.where(counted, found.sizes, 0))[found.owner]
                # The wanted text's single words are backed by those of all texts, and these by one share for any word.
                probability = _share(seen[:first], others, probability)
                paired = probability.copy()
                paired[later] = _share(seen[first:], seen[later - 1], probability[later])
                losses.append(np.bincount(found.owner, -np.log2(paired), len(found.ids)) / np.maximum(found.sizes, 1))
        background, target = losses or [np.zeros(len(found.ids))] * 2
        return pa.table([found.ids, found.sizes, target, background, background - target],
                        ["doc_id", "n_tokens", "target_loss", "background_loss", "score"])

    return score


def cross_entropy_difference(docs: DataFrame, wanted: Column | DataFrame, text: str = "text") -> DataFrame:
    """``(doc_id, n_tokens, target_loss, background_loss, score)``: losses in bits per word, and their difference.

    The background model counts all ``docs``, the target model those where ``wanted`` is true, or whose ``doc_id``
    it lists if it is a table; a higher score means closer to the wanted text. Words are parted by ASCII white space
    and lower-cased in ASCII. Null and empty texts have no tokens and score 0. Every row comes back; of repeated
    rows, each is known from the others.
    """
    kind, listed = docs.schema["doc_id"].dataType.simpleString(), isinstance(wanted, DataFrame)
    flag = F.lit(False) if listed else F.coalesce(wanted, F.lit(False))
    rows = docs.select("doc_id", flag.alias("wanted"), F.col(text).cast("binary").alias("text"))
    packed = rows.mapInArrow(_chunks, f"rows binary, ids array<{kind}>, words array<long>, wanted array<int>, wanted_words long")
    chunks = materialize(packed.select(F.monotonically_increasing_id().alias("chunk"), "*"), "text-chunks")
    places = _places(chunks, wanted.select("doc_id")) if listed else chunks
    words = chunks.select(F.explode("words").alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    wanted_words = places.agg(F.coalesce(F.sum("wanted_words"), F.lit(0))).first()[0]
    if listed:
        chunks = chunks.drop("wanted").join(places, "chunk", "left")
    chunks = chunks.select("chunk", "rows", "wanted")
    asked = chunks.mapInArrow(
        _asked(max(1, ceil(words / RANGE_WORDS))), "range int, chunk long, keys binary, n binary, wanted binary")
    answers = asked.groupBy("range").applyInArrow(_answered, "range int, chunk long, n binary, wanted binary")
    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        _scored(words, wanted_words), f"doc_id {kind}, n_tokens long, target_loss double, background_loss double, score double")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents by how much more they resemble those labelled good than the corpus as a whole."""
    good = read_table(spark, data_dir, "labels").where("quality = 1")
    return cross_entropy_difference(read_table(spark, data_dir, "documents"), good)
