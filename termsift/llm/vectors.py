"""Near-duplicate embeddings, found through spherical caps.

Filter directions form a product code: the vector's dimensions are cut in two
blocks, each with its own random unit vectors, and every pair of them is one
direction. A vector is decoded to all directions whose cap holds it, from the
blocks' scores alone. Vectors that share a cap, and a label, are compared
exactly; a pair counts only in its first common cap, so pairs are never
written out. Equal vectors take part as one, with their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.operators.components import connected_components
from termsift.session import materialize
from termsift.sources.tables import read_table

SEED = 23
#: Vectors per direction that the code's size aims at, and the fewest unit vectors in a block.
PER_DIRECTION, LEAST_CODE = 16, 48
#: Caps that hold a random vector on average, and random vectors that this is measured on.
CAPS, SAMPLE = 16, 100
#: A vector is also in each cap whose score is this close to its best one, so that none is left without a cap.
MARGIN = 0.09
#: Vectors of a cap compared at a time; larger caps are split into tiles of two such parts.
PART = 1024


def _height(first: np.ndarray, second: np.ndarray) -> float:
    """The score that a vector reaches in ``CAPS`` directions on average, by bisection over vectors' scores in both blocks.

    Directions are counted, not listed: memory follows the size of a block, not the number of pairs.
    """
    second = np.sort(second, axis=1)
    low, high = -1.0, 1.0
    for _ in range(24):
        middle = (low + high) / 2
        held = sum(b.size * a.size - int(np.searchsorted(b, middle - a).sum()) for a, b in zip(first, second))
        low, high = (middle, high) if held > CAPS * len(first) else (low, middle)
    return low


class CapCode:
    """The directions for vectors of one length."""

    def __init__(self, dimensions: int, size: int):
        rng = np.random.default_rng([SEED, dimensions])
        self.cut = (dimensions + 1) // 2
        self.blocks = []
        for width in (self.cut, dimensions - self.cut):
            block = rng.standard_normal((size, max(width, 1)))
            self.blocks.append(block / np.linalg.norm(block, axis=1, keepdims=True) / np.sqrt(2))
        sample = rng.standard_normal((SAMPLE, dimensions))
        self.height = _height(*self._scores(sample / np.linalg.norm(sample, axis=1, keepdims=True)))

    def _scores(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parts = units[:, :self.cut], units[:, self.cut:]
        first, second = (part @ block[:, :part.shape[1]].T for part, block in zip(parts, self.blocks))
        return first, second

    def decode(self, units: np.ndarray) -> list[np.ndarray]:
        """Sorted numbers of the caps that hold each unit vector."""
        found = []
        for first, second in zip(*self._scores(units)):
            least = min(self.height, first.max() + second.max() - MARGIN)
            # Only words that reach the cap with the other block's best word take part.
            rows = np.flatnonzero(first + second.max() >= least)
            at, other = np.nonzero(first[rows, None] + second >= least)
            found.append(np.sort(rows[at] * len(second) + other))
        return found


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _caps_of(size: int):
    @F.arrow_udf("array<int>")
    def caps(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codes: dict[int, CapCode] = {}
        for batch in batches:
            lengths = np.diff(batch.offsets.to_numpy())
            rows: list[np.ndarray | None] = [None] * len(batch)
            for length in np.unique(lengths).tolist():
                at = np.flatnonzero(lengths == length)
                code = codes.setdefault(length, None) or CapCode(length, size)
                codes[length] = code
                for row, found in zip(at, code.decode(_units(_matrix(batch.take(pa.array(at)))))):
                    rows[row] = found
            yield pa.array(rows, pa.list_(pa.int32()))

    return caps


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Rows that agree in the first ``keys`` columns, from batches sorted by them."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(keys)])
        cuts = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1
        edges = [0, *cuts.tolist(), batch.num_rows]
        for start, after in zip(edges, edges[1:]):
            key = values[:, start].tolist()
            if key != last and held:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, after - start))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def _compare(least: float):
    """Exact comparison within each tile: links counted per vector, and each linked group tied to one member."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, 6):
            if group.num_rows < 2:
                continue
            cap, tile, other = (group[name][0].as_py() for name in ("cap", "tile", "other"))
            ids, copies = group["vec_id"].to_numpy(), group["copies"].to_numpy()
            units = _units(_matrix(group["embedding"].combine_chunks()))
            near = (units @ units.T >= least) & (ids[:, None] != ids)
            if tile != other:  # each part alone has a tile of its own
                part = group["part"].to_numpy()
                near &= part[:, None] != part
            if not near.any():
                continue
            caps = group["caps"].combine_chunks()
            numbers = caps.flatten().to_numpy()
            row = np.repeat(np.arange(len(ids)), np.diff(caps.offsets.to_numpy()))
            names, place = np.unique(numbers[numbers < cap], return_inverse=True)
            earlier = np.zeros((len(ids), len(names)), np.float32)
            earlier[row[numbers < cap], place] = 1
            counts = (near & (earlier @ earlier.T == 0)) @ copies
            label = np.arange(len(ids))
            while True:  # smallest row within reach
                lower = np.minimum(label, np.where(near, label, len(ids)).min(axis=1))
                lower = lower[lower]
                if (lower == label).all():
                    break
                label = lower
            linked = near.any(axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[linked]), pa.array(counts[linked].astype(np.int64)), pa.array(ids[label][linked])],
                ["vec_id", "links", "centre"])

    return compare


def near_duplicates(vectors: DataFrame, similarity: float = 0.98, embedding: str = "embedding") -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``(vec_id, label, embedding)``.

    Vectors link if their labels are equal and not null, their lengths are equal and their cosine is at least
    ``similarity``. A vector that is null, empty or zero, or that has a null or non-finite component, links with
    nothing; nor does a row without an id. The search is approximate: links it reports are exact, and it misses
    a link only if the two vectors share no cap. Rows with the same id count as one vector; if they differ, one of
    them stands for the id, the same in each run.
    """
    plain = vectors.select("vec_id", "label", F.col(embedding).alias("embedding"))
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = plain.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0)
                        & ~odd & F.exists("embedding", lambda x: x != 0))
    equal = ["_first", "_second"]  # two hashes of label and vector: 128 bits tell vectors apart
    keyed = sound.withColumns({"_first": F.xxhash64("label", "embedding"), "_second": F.xxhash64(F.lit("second"), "label", "embedding")})
    ids = materialize(keyed.groupBy("vec_id").agg(F.min(F.struct(*equal)).alias("_key")).select("vec_id", "_key.*"), "vector-ids")
    kinds = materialize(ids.groupBy(*equal).agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")), "vector-kinds")
    size = max(LEAST_CODE, round((kinds.count() / PER_DIRECTION) ** 0.5))
    different = keyed.join(kinds, ["vec_id", *equal]).dropDuplicates(["vec_id", *equal])
    decoded = materialize(different.select(
        "vec_id", "copies", F.xxhash64("label").alias("_label"), F.size("embedding").alias("_length"), "embedding",
        _caps_of(size)(F.col("embedding")).alias("caps")), "caps")

    members = decoded.select("vec_id", "_label", "_length", F.explode("caps").alias("cap"))
    key = ["_label", "_length", "cap"]
    large = members.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / PART).cast("int").alias("_parts")).where("_parts > 1")
    parts = F.coalesce("_parts", F.lit(1))
    placed = members.join(large, key, "left").withColumn("part", F.pmod(F.xxhash64("vec_id"), parts).cast("int")).withColumn(
        "_with", F.explode(F.sequence(F.lit(0), parts - 1)))
    tiles = placed.select("vec_id", *key, F.least("part", "_with").alias("tile"), F.greatest("part", "_with").alias("other"), "part")
    rows = tiles.join(decoded.select("vec_id", "copies", "embedding", "caps"), "vec_id").select(
        *key, "tile", "other", F.lit(0).alias("_end"), "part", "vec_id", "copies", "embedding", "caps")
    order = [*key, "tile", "other"]
    compared = rows.repartition(*order).sortWithinPartitions(*order).mapInArrow(
        _compare(similarity), "vec_id long, links long, centre long")
    found = materialize(compared.groupBy("vec_id", "centre").agg(F.sum("links").alias("links")), "vector-links")

    links = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    groups = connected_components(found, "vec_id", "centre").withColumnRenamed("node", "vec_id")
    # Stored, so that Spark can split the join of a vector with very many copies.
    judged = materialize(kinds.join(links, "vec_id", "left").join(groups, "vec_id", "left").select(
        *equal, (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id")), "vector-groups")
    return plain.select("vec_id").join(ids.join(judged, equal).drop(*equal), "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of 0.98 or more."""
    return near_duplicates(read_table(spark, data_dir, "embeddings"))
