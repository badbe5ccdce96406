"""Aligned tokenizers against a plain version that takes whole texts. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from termsift.llm import alignment

FOLDER = Path(os.environ["TOKENIZER_DIR"])
DEFINITION, MODEL = (FOLDER / alignment.TOKENIZER_FILE).read_text(encoding="utf-8"), (FOLDER / alignment.PIECE_FILE).read_bytes()


def texts() -> list[str | None]:
    dice = random.Random(4)
    words = ["the", "tokenizer's", "한국어", "naïve", "x\ny", "\t", "", "  ", "<|endoftext|>", "</s>", "12345", "🙂", "\x1c", "a b", "<0x41>", "z\n"]
    made = [" ".join(dice.choices(words, k=dice.randrange(12))) for _ in range(150)]
    return [*made, *made[:9], None, "", " ", "with ▁ inside", "blank at the end \n ", "a" * 3000]


def plain(rows: list[str | None]) -> list[tuple]:
    first, second = Tokenizer.from_str(DEFINITION), sentencepiece.SentencePieceProcessor(model_proto=MODEL)
    first.encode_special_tokens = True
    size = alignment.ByteBpe(DEFINITION).tokens
    counts, found = Counter(), []
    for text in rows:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        pieces = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if text and b"".join(pieces) != (" " + text).encode():
            a, b, pieces = [], [], []
        a_ends = dict(zip(np.cumsum([len(size[i]) for i in a]).tolist(), range(len(a))))
        b_ends = dict(zip(np.cumsum([len(p) for p in pieces]).tolist(), range(len(b))))
        groups, links, i, j = [], [], 0, 0
        for end in sorted(a_ends.keys() & b_ends.keys()):
            to_a, to_b = a_ends[end] + 1, b_ends[end] + 1
            groups.append(",".join(map(str, a[i:to_a])) + "|" + ",".join(map(str, b[j:to_b])))
            links.append((a[to_a - 1], b[to_b - 1]))
            i, j = to_a, to_b
        counts.update(links)
        found.append((len(a), len(b), links, ";".join(groups)))
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [(a, b, len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), groups) for a, b, links, groups in found]


def test_alignment_equals_the_plain_version(spark, tmp_path):
    rows = texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, n_a string").repartition(20)
    want = dict(enumerate(plain(rows)))
    for most_pairs in (alignment.MOST_PAIRS, 40):
        got = alignment.aligned_texts(docs, DEFINITION, MODEL, most_pairs=most_pairs).collect()
        assert {row.doc_id: tuple(row)[1:] for row in got} == want and len(got) == len(rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    digests = {row.doc_id: row.groups_sha256 for row in alignment.aligned_documents(spark, str(tmp_path)).collect()}
    assert digests == {i: hashlib.sha256(groups.encode()).hexdigest() if groups else "" for i, (*_, groups) in want.items()}


def test_hash_is_minimal_and_perfect():
    keys = np.random.default_rng(1).choice(10**9, 50_000, replace=False)
    place = alignment.PerfectHash.of(keys)
    assert np.array_equal(np.sort(place(keys)), np.arange(len(keys)))
    assert len(alignment.PerfectHash.of(keys[:0])(keys[:3])) == 3


def test_no_texts(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id long, text string")
    assert [tuple(row) for row in alignment.aligned_texts(docs, DEFINITION, MODEL).collect()] == [(1, 0, 0, 0, 0, 0, "")]
    assert alignment.aligned_texts(docs.limit(0), DEFINITION, MODEL).collect() == []
