"""Domain and path rules for URLs, answered from a cascade of Bloom filters.

The keys that matter are all known: every host suffix and path start that the
pages' URLs have and a rule could name. The first filter holds the listed
keys. Of the other keys, those it lets through by mistake go into a second
filter, the listed keys that pass that one into a third, and so on until a
filter lets nothing through wrongly. The number of filters a key passes then
tells exactly whether it is listed, without a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.session import materialize
from termsift.sources.tables import read_table

#: ``(host, path, verdict)``: holds for the host and its subdomains, where the path starts with the rule's.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
#: For URLs without a rule: a key that the cascade doesn't list is not blocked.
UNLISTED = "allow"


@dataclass(frozen=True)
class BloomFilter:
    words: np.ndarray
    probes: int
    level: int

    def holds(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        found = np.ones(len(first), bool)
        for bit in bits(first, second, self.probes, len(self.words) * 64, self.level):
            found &= (self.words[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
        return found


def bits(first: np.ndarray, second: np.ndarray, probes: int, size: int, level: int) -> Iterator[np.ndarray]:
    """Bit numbers of keys with two 64-bit hashes each; levels place the same key independently."""
    for probe in range(probes):
        value = first + np.uint64(level * 64 + probe + 1) * (second | np.uint64(1))
        value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        yield (value ^ (value >> np.uint64(32))) % np.uint64(size)


def listed(levels: list[BloomFilter], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Whether each key is listed: it is if it passes an odd number of filters before it fails one."""
    passed = np.zeros(len(first), np.int64)
    inside = np.ones(len(first), bool)
    for level in levels:
        inside &= level.holds(first, second)
        passed += inside
    return passed % 2 == 1


def _columns(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [batch.column(i).to_numpy(zero_copy_only=False).view(np.uint64) for i in range(2)]


def _bloom(keys: DataFrame, count: int, rate: float, number: int) -> BloomFilter:
    """A filter of ``count`` keys that lets other keys through at ``rate``; its bits are joined by word first."""
    size = 64 * ceil(max(64, count * log(1 / rate) / log(2) ** 2) / 64)
    probes = max(1, round(log2(1 / rate)))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = np.concatenate(list(bits(*_columns(batch), probes, size, number)))
            yield pa.RecordBatch.from_arrays(
                [pa.array((bit >> np.uint64(6)).view(np.int64)), pa.array((np.uint64(1) << (bit & np.uint64(63))).view(np.int64))],
                ["word", "bits"])

    filled = keys.select("first", "second").mapInArrow(fill, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits"))
    words = np.zeros(size // 64, np.uint64)
    for row in filled.toLocalIterator():
        words[row.word] = row.bits % (1 << 64)
    return BloomFilter(words, probes, number)


def _passing(keys: DataFrame, level: BloomFilter) -> DataFrame:
    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(level.holds(*_columns(batch))))

    return keys.select("first", "second").mapInArrow(passing, "first long, second long")


def cascade(keys: DataFrame) -> list[BloomFilter]:
    """Filters that tell the listed keys from all others of ``(first, second, listed)``, a table of distinct keys.

    Their total size follows the number of listed keys, and the logarithm of the number of others.
    """
    inside, outside = keys.where("listed"), keys.where(~F.col("listed"))
    count, others = inside.count(), outside.count()
    levels: list[BloomFilter] = []
    while count:
        rate = min(0.5, max(count / max(others, 1) / 2**0.5, 1e-9)) if not levels else 0.5
        levels.append(_bloom(inside, count, rate, len(levels)))
        wrong = materialize(_passing(outside, levels[-1]), "false-positives")
        inside, outside = wrong, inside
        count, others = wrong.count(), count
    return levels


def _keys(host: F.Column, path: F.Column, lengths: list[int]) -> F.Column:
    """All keys a rule for the URL could have, longest first: a host suffix and a path start of a rule's length."""
    parts = F.split(host, r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    starts = F.filter(F.array(*(F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths)), lambda p: p.isNotNull())
    keys = F.flatten(F.transform(suffixes, lambda suffix: F.transform(starts, lambda start: F.concat(suffix, start))))
    return F.reverse(F.array_sort(F.transform(keys, lambda key: F.struct(F.length(key).alias("n"), key.alias("key")))))["key"]


def _hashes(key: F.Column) -> tuple[F.Column, F.Column]:
    """Two hashes of a key. Each column's hash starts from that of the columns before, so what makes them differ comes first."""
    return F.xxhash64(key), F.xxhash64(F.lit("second"), key)


def parts_of(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host, with A-Z in lower case, and path of a URL; both empty without ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url)))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    folded = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(folded, F.lit("")), F.coalesce(path, F.lit(""))


def judge(pages: DataFrame, rules: DataFrame, unlisted: str = UNLISTED, url: str = "url") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for each URL: the longest fitting rule and its verdict.

    ``rules`` holds ``(host, path, verdict)``, hosts in lower case and paths starting with ``/``; a rule given
    twice counts once, with the verdict that sorts first. A URL without a rule gets a null rule and ``unlisted``.
    """
    key = F.concat("host", "path")
    rules = materialize(rules.where(key.isNotNull()).groupBy(key.alias("key")).agg(
        F.min("verdict").alias("verdict"), F.first(F.length("path")).alias("length")), "rules")
    # Few at any number of rules: path lengths and kinds of verdict.
    lengths = sorted(row[0] for row in rules.select("length").distinct().collect())
    verdicts = sorted(row[0] for row in rules.select("verdict").distinct().collect())

    host, path = parts_of(F.col(url))
    parted = pages.select("page_id", host.alias("host"), path.alias("path"))
    if not verdicts:
        return parted.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(unlisted)})
    first, second = _hashes(F.col("key"))
    named = parted.select(F.explode(_keys(F.col("host"), F.col("path"), lengths)).alias("key")).select(
        first.alias("first"), second.alias("second"), F.lit(None).cast("string").alias("verdict"))
    both = named.unionByName(rules.select(first.alias("first"), second.alias("second"), "verdict"))
    universe = materialize(both.groupBy("first", "second").agg(F.max("verdict").alias("verdict")), "url-keys")
    filters = [(verdict, cascade(universe.select("first", "second", F.coalesce(F.col("verdict") == verdict, F.lit(False)).alias("listed"))))
               for verdict in verdicts]

    @F.arrow_udf("struct<at: int, verdict: string>")
    def longest(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for firsts, seconds in batches:
            hashes = [a.flatten().to_numpy(zero_copy_only=False).view(np.uint64) for a in (firsts, seconds)]
            found = np.full(len(hashes[0]), -1)
            for number, (_, levels) in enumerate(filters):
                found[listed(levels, *hashes)] = number
            edges = np.r_[0, np.cumsum(firsts.value_lengths().to_numpy(zero_copy_only=False))].astype(int)
            rows = []
            for start, after in zip(edges[:-1], edges[1:]):
                hit = np.flatnonzero(found[start:after] >= 0)
                rows.append({"at": int(hit[0]) + 1, "verdict": filters[found[start + hit[0]]][0]} if len(hit) else None)
            yield pa.array(rows, pa.struct([("at", pa.int32()), ("verdict", pa.string())]))

    keyed = parted.withColumn("_keys", _keys(F.col("host"), F.col("path"), lengths))
    judged = keyed.withColumn("_found", longest(
        F.transform("_keys", lambda k: _hashes(k)[0]), F.transform("_keys", lambda k: _hashes(k)[1])))
    return judged.select(
        "page_id", "host", "path", F.get("_keys", F.col("_found.at") - 1).alias("rule"),
        F.coalesce("_found.verdict", F.lit(unlisted)).alias("verdict"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of ``RULES`` on every page's URL."""
    return judge(read_table(spark, data_dir, "pages"), spark.createDataFrame(RULES, "host string, path string, verdict string"))
