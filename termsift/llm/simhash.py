"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Fingerprints are compared around the anchor points of a covering code. The 64
bits are cut into blocks, and some blocks are joined into one view, so that
any two fingerprints within the permitted distance differ in at most one bit
of at least one view. In a view, the code words of a Hamming code are the
anchors: every value lies within one bit (the covering radius) of an anchor,
so a fingerprint is copied to all anchors within two bits (radius plus
threshold), and two fingerprints one bit apart meet at an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from termsift.operators.components import connected_components
from termsift.session import materialize
from termsift.sources.tables import read_table

BITS = 64
HASH_SEED = 42
#: Anchors with more fingerprints than this are searched by growing groups instead of comparing all pairs.
SMALL_GROUP = 32
#: Rows of the sorted anchor table that are compared at a time.
CHUNK_ROWS = 1 << 20


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text's word shingles; a bit is set if more than half the shingles' hashes set it.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A text with fewer words than
    ``shingle`` is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((xxh64_intdigest(gram, HASH_SEED) for gram in grams), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        octets = hashes[start:start + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << bit for bit in np.flatnonzero(2 * ones > len(hashes)).tolist())


def fingerprints(docs: DataFrame, shingle: int = 4, text: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)``: the 64-bit SimHash of each text as a signed long; null texts count as empty."""

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values = (fingerprint(value.as_buffer().to_pybytes() if value.is_valid else b"", shingle)
                      for value in batch.cast(pa.large_binary()))
            yield pa.array(np.fromiter(values, np.uint64, len(batch)).view(np.int64))

    return docs.select("doc_id", simhash(F.col(text)).alias("fingerprint"))


def views(distance: int) -> list[list[tuple[int, int]]]:
    """Joined blocks ``(first bit, length)``: values within ``distance`` differ in at most one bit of some view.

    ``distance + 2`` blocks are taken three at a time. At least two blocks are equal and a third differs in at
    most one bit, so all triples would do; a greedy choice keeps a few that still meet every spread of the bits.
    """
    count = distance + 2
    edges = [round(BITS * i / count) for i in range(count + 1)]
    spreads = {s for s in product(range(distance + 1), repeat=count) if sum(s) == distance}
    kept = []
    while spreads:
        triple = max(combinations(range(count), 3), key=lambda t: sum(sum(s[i] for i in t) <= 1 for s in spreads)) \
            if count > 2 else (0, 1)
        spreads = {s for s in spreads if sum(s[i] for i in triple) > 1}
        kept.append([(edges[i], edges[i + 1] - edges[i]) for i in triple])
    return kept


def anchors(values: np.ndarray, view: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """``(row, anchor)`` of every code word within two bits of each value's bits in ``view``.

    The code is a Hamming code on as many bits as one fits on, and all words on the remaining bits.
    """
    word, width = np.zeros(len(values), np.uint64), 0
    for first, length in view:
        part = (values >> np.uint64(first)) & np.uint64((1 << length) - 1)
        word |= part << np.uint64(width)
        width += length
    checks = (width + 1).bit_length() - 1
    coded = (1 << checks) - 1
    syndrome = np.zeros(len(values), np.int64)
    for check in range(checks):
        mask = sum(1 << (place - 1) for place in range(1, coded + 1) if place >> check & 1)
        syndrome |= (np.bitwise_count(word & np.uint64(mask)).astype(np.int64) & 1) << check
    # Flips that lead from a value to code words, by syndrome: one bit to the nearest, two bits to the others.
    single = np.array([0] + [1 << (s - 1) for s in range(1, coded + 1)], np.uint64)
    pairs = np.array([[0] * (coded // 2)] + [
        [1 << (i - 1) | 1 << ((i ^ s) - 1) for i in range(1, coded + 1) if i < i ^ s] for s in range(1, coded + 1)
    ], np.uint64)
    nearest = word ^ single[syndrome]
    rows, found = [np.arange(len(values))], [nearest]
    for bit in range(coded, width):
        rows.append(rows[0])
        found.append(nearest ^ np.uint64(1 << bit))
    off = np.flatnonzero(syndrome)
    rows.append(np.repeat(off, coded // 2))
    found.append((word[off, None] ^ pairs[syndrome[off]]).ravel())
    return np.concatenate(rows), np.concatenate(found)


def _grow(points: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join all points of each group within reach: a tree per group instead of all its pairs."""
    links = []
    while len(points) > 1:
        frontier, points = [points[0]], points[1:]
        while frontier and len(points):
            centre = frontier.pop()
            near = np.bitwise_count(points ^ centre) <= distance
            if near.any():
                reached, points = points[near], points[~near]
                links.append((np.full(len(reached), centre), reached))
                frontier.extend(reached)
    return links


def _links(anchor: np.ndarray, points: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among the points of each anchor; ``anchor`` is sorted."""
    starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    sizes = np.diff(np.r_[starts, len(anchor)])
    found = []
    for start, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
        found += _grow(points[start:start + size], distance)
    keep = np.repeat((sizes > 1) & (sizes <= SMALL_GROUP), sizes)
    anchor, points = anchor[keep], points[keep]
    step = 1
    while len(anchor) > step and (same := anchor[step:] == anchor[:-step]).any():
        near = same & (np.bitwise_count(points[step:] ^ points[:-step]) <= distance)
        found.append((points[:-step][near], points[step:][near]))
        step += 1
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    a, b = (np.concatenate(side) for side in zip(*found))
    pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0)
    return pairs[:, 0], pairs[:, 1]


def fingerprint_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """``(a, b)``: links that connect all distinct fingerprints at most ``distance`` bits apart.

    Groups of many close fingerprints get a spanning tree, not all pairs. ``prints`` holds distinct values, so
    copies of a text weigh nothing here, and an anchor meets no more of them than lie within a few bits.
    """
    plan = views(distance)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for number, view in enumerate(plan):
                rows, found = anchors(values, view)
                key = found | np.uint64(number << 56)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(values[rows].view(np.int64))], ["anchor", "point"]
                )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        count = 0

        def linked(rows: np.ndarray) -> pa.RecordBatch:
            a, b = _links(rows[0], rows[1].view(np.uint64), distance)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            held.append(np.stack([column.to_numpy(zero_copy_only=False) for column in batch.columns]))
            count += batch.num_rows
            if count >= CHUNK_ROWS and held[-1][0, -1] != held[0][0, 0]:
                rows = np.concatenate(held, axis=1)
                cut = np.searchsorted(rows[0], rows[0, -1])
                yield linked(rows[:, :cut])
                held = [rows[:, cut:]]
                count = rows.shape[1] - cut
        if count:
            yield linked(np.concatenate(held, axis=1))

    placed = prints.select("fingerprint").mapInArrow(place, "anchor long, point long")
    sorted_rows = placed.repartition("anchor").sortWithinPartitions("anchor")
    return sorted_rows.mapInArrow(compare, "a long, b long").distinct()


def _grouped(distinct: DataFrame, distance: int) -> DataFrame:
    """``(fingerprint, _first, _group)``: the distinct fingerprints with the group that each belongs to."""
    groups = connected_components(fingerprint_links(distinct, distance))
    return distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "_first", F.coalesce("component", "fingerprint").alias("_group"))


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, text: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: the smallest ``doc_id`` reachable over links of close fingerprints.

    Every document comes back once, linked or not. Texts without words share fingerprint 0 and link like any
    other. Rows without a ``doc_id`` are compared too, but never name a component unless all its ids are null.
    """
    prints = materialize(fingerprints(docs, shingle, text), "fingerprints")
    grouped = _grouped(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("_first")), distance)
    names = grouped.groupBy("_group").agg(F.min("_first").alias("component_id"))
    named = grouped.join(names, "_group").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, shingle: int = 4, distance: int = 4, text: str = "text") -> DataFrame:
    """Exactly one row of ``docs`` per group of near duplicates: the one with the smallest ``doc_id``, null last.

    Rows that share the smallest id are ordered by their other columns, so reruns agree.
    """
    others = [F.col(name) for name in docs.columns if name not in ("doc_id", text)]
    # Tells any two rows apart that differ in some column, without the length of their texts.
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id"), F.sha2(F.col(text).cast("binary"), 256).alias("digest"), *others)
    marked = docs.withColumn("_row", row)
    prints = materialize(fingerprints(marked.select(F.col("_row").alias("doc_id"), text), shingle, text), "fingerprints")
    grouped = _grouped(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("_first")), distance)
    chosen = grouped.groupBy("_group").agg(F.min("_first").alias("_row")).select("_row")
    return marked.join(chosen, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, at most four differing bits."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"), shingle=4, distance=4)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
