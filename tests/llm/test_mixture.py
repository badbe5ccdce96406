"""Mixes of made-up documents: exact coverage, targets and repeatable draws."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from termsift.llm import mixture


def test_targets_are_reshared():
    assert mixture.targets([10, 100, 100]) == [20.0, pytest.approx(295 * 2 / 3), pytest.approx(295 / 3)]
    assert mixture.targets([]) == [] and mixture.targets([0, 0]) == [0.0, 0.0]


@pytest.mark.parametrize("size", [1, 2, 3, 100, 4097])
def test_permutations(size):
    found = mixture.permuted(np.arange(size), size, 5)
    assert sorted(found.tolist()) == list(range(size))
    assert size < 100 or found.tolist() != mixture.permuted(np.arange(size), size, 6).tolist()


def documents(spark):
    rows = [(i, " \n".join(f"d{i}w{k}" for k in range(i * 7 % 300)), f"s{i % 5 and i % 3}", "en", 0) for i in range(400)]
    rows += [(900, None, None, None, 1), (901, "é " * 500, None, "fr", 1), (901, "é " * 500, None, "fr", 1), (902, "", "", None, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, size int"), rows


def test_words_taken(spark):
    docs, rows = documents(spark)
    got = mixture.mixed_words(docs, block=16).collect()
    assert Counter((r.doc_id, r["size"]) for r in got) == Counter((r[0], len((r[1] or "").split())) for r in rows)
    names = {r[0]: r[2] for r in rows}
    for source in set(names.values()):
        own = [r for r in got if names[r.doc_id] == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(48, 0.02 * own[0].target)
    assert all(0 <= r.taken <= 2 * r["size"] for r in got)
    assert Counter(got) == Counter(mixture.mixed_words(docs.repartition(7), block=16).collect())
    assert mixture.mixed_words(docs.limit(0)).count() == 0


def test_blocks_hold_the_words_taken(spark):
    docs, _ = documents(spark)
    blocks = mixture.mixed_blocks(docs, block=16).collect()
    taken = Counter()
    for row in mixture.mixed_words(docs, block=16).collect():
        taken[row.doc_id] += row.taken
    words = Counter(word for row in blocks for word in row.text.split())
    assert sum(words.values()) == sum(taken.values())
    assert all(sum(words[f"d{i}w{k}"] for k in range(300)) == taken[i] for i in (1, 7, 40, 399))
    assert len({row.slot for row in blocks}) == len(blocks) and max(len(row.text.split()) for row in blocks) == 16


def test_texts_are_cut_a_few_at_a_time(spark):
    texts = pa.array([None if i % 9 == 0 else f" a{i} b c d e" for i in range(1000)])
    parts = list(mixture._cut(2).func(iter([(texts, pa.array([1] * 1000))])))
    assert max(map(len, parts)) <= mixture.CUT_DOCS
    expected = [[] if i % 9 == 0 else [f" a{i} ", "b c ", "d e"] for i in range(1000)]
    assert [row for part in parts for row in part.to_pylist()] == expected


def test_small_sources_reach_their_targets(spark):
    rows = [(0, "w " * 30_000, "large")]
    rows += [(i, "w " * (130 if i % 4 == 0 else 20), f"site{i}") for i in range(1, 81)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {row.doc_id: row for row in mixture.mixed_words(docs).collect()}
    assert all(got[i].taken == got[i].target == 2 * got[i]["size"] for i in range(1, 81))
    assert abs(got[0].taken - got[0].target) <= mixture.BLOCK_WORDS


def test_shards_share_out_all_slots(spark):
    sizes, targets = [1000, 3, 17, 0, 16, 5], [1234.0, 6.0, 34.0, 0.0, 8.0, 2.5]
    sources = [{"size": s, "target": t, "blocks": -(-s // 16)} for s, t in zip(sizes, targets)]
    rows = mixture.draws(spark, sources, shard=9).collect()
    times = Counter((row._source, row._block) for row in rows)
    assert sorted(row.slot for row in rows) == list(range(len(rows)))
    assert {times[1, 0], times[2, 0], times[2, 1]} == {2} and times[4, 0] + times[5, 0] == 1
    assert {times[0, i] for i in range(63)} == {1, 2} and sum(times[0, i] for i in range(63)) in (77, 78)


def test_draws_are_not_broadcast(spark):
    docs, _ = documents(spark)
    for mix in (mixture.mixed_words(docs), mixture.mixed_blocks(docs)):
        plan = mix._jdf.queryExecution().optimizedPlan().toString()
        joins = [line for line in plan.splitlines() if "Join" in line and "_block" in line]
        assert len(joins) == 1 and "strategy=merge" in joins[0]
