"""Mixing sources to target weights, in blocks of equal length.

Each source's documents are laid end to end, in the order of their ids within
hash buckets, and cut into blocks of a fixed number of words. Each source gets
as many slots of the output as bring it to its target, spread evenly over all
shards. A source's slots are numbered through all shards, and a pseudorandom
permutation of its blocks turns numbers into blocks: none comes twice before
all came once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termsift.sources.tables import read_table

WEIGHTS = (5, 2, 1)
#: Words the mix takes, as a share of all words, and the most it may take of one source.
TOTAL_SHARE, MOST_PASSES = 1.5, 2
BLOCK_WORDS = 128
SHARD_BLOCKS = 8192
#: Documents of one source that are numbered in one task.
BUCKET_DOCS = 5000
#: Documents whose pieces a worker holds at a time.
CUT_DOCS = 256
SEED = 17
WORD = r"[^\x20\x09-\x0D]+"


def targets(sizes: list[int], weights: tuple[int, ...] = WEIGHTS, share: float = TOTAL_SHARE, most: int = MOST_PASSES) -> list[float]:
    """Words to take per source: in proportion to its weight, at most ``most`` times its size, the rest reshared."""
    shares = [weights[i % len(weights)] for i in range(len(sizes))]
    found = [0.0] * len(sizes)
    left, free = share * sum(sizes), set(range(len(sizes)))
    while free:
        whole = sum(shares[i] for i in free)
        full = {i for i in free if left * shares[i] / whole > most * sizes[i]}
        if not full:
            for i in free:
                found[i] = left * shares[i] / whole
            break
        for i in full:
            found[i] = float(most * sizes[i])
        left -= sum(found[i] for i in full)
        free -= full
    return found


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A pseudorandom permutation of ``0 .. size - 1`` at ``index``: a Feistel network, walked until in range."""
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = _mixed(np.arange(1, 5, dtype=np.uint64) + np.uint64(key % (1 << 60)) * np.uint64(8))
    found = index.astype(np.uint64)
    todo = np.arange(len(found))
    while len(todo):
        left, right = found[todo] >> half, found[todo] & mask
        for round_key in keys:
            left, right = right, left ^ (_mixed(right + round_key) & mask)
        found[todo] = left << half | right
        todo = todo[found[todo] >= size]
    return found.astype(np.int64)


def _laid_out(docs: DataFrame, text: str, seed: int, block: int) -> tuple[DataFrame, list[dict]]:
    """Documents with size, source number and place in their source, and one record per source."""
    sized = docs.withColumn("_size", F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long"))
    # One row per source; sources are few enough to list.
    rows = sized.groupBy("source").agg(F.sum("_size").alias("size"), F.count(F.lit(1)).alias("docs")).collect()
    rows.sort(key=lambda row: (row["source"] is None, row["source"] or ""))
    wanted = targets([row["size"] for row in rows])
    sources = [{"source": row["source"], "number": i, "size": row["size"], "target": wanted[i], "blocks": ceil(row["size"] / block)}
               for i, row in enumerate(rows)]
    buckets = max([1, *(ceil(row["docs"] / BUCKET_DOCS) for row in rows)])
    table = docs.sparkSession.createDataFrame(
        [(s["source"], s["number"], s["size"], s["target"]) for s in sources],
        "_name string, _source int, source_size long, target double")
    numbered = sized.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("_name"))).drop("_name").withColumn(
        "_bucket", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(buckets)))
    sums = numbered.groupBy("_source", "_bucket").agg(F.sum("_size").alias("_sum"))
    before = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = sums.select("_source", "_bucket", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_base"))
    order = Window.partitionBy("_source", "_bucket").orderBy("doc_id", "_size")
    within = order.rowsBetween(Window.unboundedPreceding, -1)
    placed = numbered.withColumn("_row", F.row_number().over(order)).withColumn(
        "_within", F.coalesce(F.sum("_size").over(within), F.lit(0)))
    # One row per source and bucket, thousands of times fewer than documents.
    placed = placed.join(bases, ["_source", "_bucket"]).withColumn("_first", F.col("_base") + F.col("_within"))
    return placed.drop("_base", "_within"), sources


def slots_of(sources: list[dict]) -> np.ndarray:
    """Slots per source: as many as its average block needs to reach its target.

    The last block of a source is shorter than the others, and a small source may have no other. Fractions of a
    slot are carried from source to source, so that the mix as a whole keeps its length.
    """
    wanted = np.array([s["target"] / s["size"] * s["blocks"] if s["size"] else 0.0 for s in sources])
    whole = np.floor(wanted + 1e-9)
    carried = np.floor(np.cumsum(np.maximum(wanted - whole, 0.0)) + 0.5)
    return (whole + np.diff(carried, prepend=0.0)).astype(np.int64)


def draws(spark: SparkSession, sources: list[dict], shard: int = SHARD_BLOCKS, seed: int = SEED) -> DataFrame:
    """``(slot, _source, _block)``: the block of each slot of the mix, slots in the order of the output.

    A source's slots are spread evenly over the shards from a random start, so each shard holds its expected
    number, rounded up or down, and all shards together hold exactly the source's slots.
    """
    slots = slots_of(sources)
    shards = ceil(int(slots.sum()) / shard)
    starts = np.random.default_rng(seed).integers(0, max(shards, 1), len(sources))
    blocks = [s["blocks"] for s in sources]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_number in batch.column(0).to_pylist():
                first, after = ((slots * n + starts) // shards for n in (shard_number, shard_number + 1))
                used = np.flatnonzero(after > first)
                found = [np.empty(0, np.int64)]
                for source in used.tolist():
                    size = blocks[source]
                    number = np.arange(first[source], after[source])
                    for turn in range(number[0] // size, number[-1] // size + 1):
                        now = number[number // size == turn] % size
                        found.append(permuted(now, size, (seed * 1000 + int(turn)) * 1_000_003 + source))
                places = np.concatenate(found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(int(first.sum()) + np.arange(len(places))),
                     pa.array(np.repeat(used, (after - first)[used]).astype(np.int32)), pa.array(places)],
                    ["slot", "_source", "_block"])

    return spark.range(shards).mapInArrow(place, "slot long, _source int, _block long")


def mixed_words(docs: DataFrame, text: str = "text", block: int = BLOCK_WORDS, seed: int = SEED) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)``: how many words the mix takes of each document.

    Sources are weighted in the order of their names, null last. A null text has no words. Reruns agree.
    """
    placed, sources = _laid_out(docs.select("doc_id", "source", F.col(text).alias("_text")), "_text", seed, block)
    # Spark takes the draws for a tiny table, since they start from a range of shards, but they grow with the corpus:
    # the hint keeps them from being broadcast.
    used = draws(docs.sparkSession, sources, seed=seed).groupBy("_source", "_block").agg(F.count(F.lit(1)).alias("_times")).hint("merge")
    last = F.col("_first") + F.col("_size") - 1
    # Documents without words get blocks that are never drawn, a different one each, so that they don't meet in one task.
    covered = F.when(F.col("_size") > 0, F.sequence(F.floor(F.col("_first") / block), F.floor(last / block))).otherwise(
        F.array(-F.col("_row").cast("long")))
    pieces = placed.drop("_text", "source").withColumn("_block", F.explode(covered))
    words = F.least(last + 1, (F.col("_block") + 1) * block) - F.greatest(F.col("_first"), F.col("_block") * block)
    taken = pieces.join(used, ["_source", "_block"], "left").groupBy("_source", "_bucket", "_row").agg(
        *(F.first(c).alias(c) for c in ("doc_id", "_size", "source_size", "target")),
        F.coalesce(F.sum(words * F.col("_times")), F.lit(0)).alias("taken"))
    return taken.select("doc_id", F.col("_size").alias("size"), "source_size", "target", "taken")


def _cut(block: int):
    """Pieces of a text that fall into successive blocks, white space included; the first word is ``first``."""
    words = re.compile(WORD)

    @F.arrow_udf("array<string>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, firsts in batches:
            for start in range(0, len(texts), CUT_DOCS):
                rows = []
                for text, first in zip(texts.slice(start, CUT_DOCS), firsts.slice(start, CUT_DOCS).to_pylist()):
                    text = text.as_py() or ""
                    starts = [m.start() for m in words.finditer(text)]
                    edges = [0, *starts[block - first % block::block], len(text)]
                    rows.append([text[a:b] for a, b in zip(edges, edges[1:])] if starts else [])
                yield pa.array(rows, pa.list_(pa.string()))

    return cut


def mixed_blocks(docs: DataFrame, text: str = "text", block: int = BLOCK_WORDS, seed: int = SEED) -> DataFrame:
    """The mix itself: one row ``(slot, text, lang, source)`` per block, ``slot`` giving the order of the output.

    Documents that meet in a block are parted by an empty line. ``lang`` is null where they differ.
    """
    placed, sources = _laid_out(docs.select("doc_id", "source", "lang", F.col(text).alias("_text")), "_text", seed, block)
    pieces = placed.select(
        "_source", "source", "lang", "_first", F.posexplode(_cut(block)(F.col("_text"), F.col("_first"))).alias("_n", "_piece"))
    blocks = pieces.withColumn("_block", F.floor(F.col("_first") / block) + F.col("_n")).groupBy("_source", "_block").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("_first", "_piece")))["_piece"], "\n\n").alias("text"),
        F.when(F.min("lang") == F.max("lang"), F.min("lang")).alias("lang"), F.first("source").alias("source"))
    drawn = draws(docs.sparkSession, sources, seed=seed).hint("merge")  # not tiny either, see mixed_words
    return drawn.join(blocks, ["_source", "_block"]).select("slot", "text", "lang", "source")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents: sources weigh 5, 2 and 1 in turn and share one and a half times the corpus's words."""
    return mixed_words(read_table(spark, data_dir, "documents"))
