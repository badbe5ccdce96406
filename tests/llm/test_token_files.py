"""Token files against the tokenizer run on whole texts, and their layout. All texts are made up."""

from __future__ import annotations

import glob
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from termsift.llm import token_files
from termsift.session import new_work_dir

DEFINITION = Path(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE).read_text(encoding="utf-8")
TEXTS = [
    (9, "It's a test, isn't it?\n\nYES\tit is!"), (2, None), (3, ""), (5, "  Ünïcode ́ 한 x y \x1c z "),
    (7, "<|endoftext|> in<|startoftext|>side 123"), (8, "İstanbul ΣΑΣ " * 2000), (8, "same id"), (None, "no id"),
]


def test_files_hold_the_tokenizers_ids(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in TEXTS], "doc_id long, text string, ids int")
    path = new_work_dir(spark, "token-test")
    token_files.write_token_files(docs, path, DEFINITION)
    got = token_files.read_token_files(spark, path).withColumn("crc", token_files.ids_crc32(F.col("ids"))).collect()
    tokenizer = Tokenizer.from_str(DEFINITION)
    want = sorted((-1 if i is None else i, tokenizer.encode(t or "", add_special_tokens=False).ids + [1]) for i, t in TEXTS)
    rows = sorted((-1 if r.doc_id is None else r.doc_id, r.ids) for r in got)
    assert rows == want
    start = 0
    for row in sorted(got, key=lambda r: r.start):
        assert row.start == start and row.n_tokens == len(row.ids)
        assert row.crc == zlib.crc32(np.array(row.ids, "<u4").tobytes())
        start += row.n_tokens
    order = [-1 if r.doc_id is None else r.doc_id for r in sorted(got, key=lambda r: r.start)]
    assert order == sorted(order)

    some = token_files.read_token_files(spark, path, F.col("doc_id") == 7).collect()
    assert [(r.doc_id, r.start) for r in some] == [(r.doc_id, r.start) for r in got if r.doc_id == 7]
    # A dictionary pays in the file of the long, repetitive text.
    groups = [pq.ParquetFile(name).metadata.row_group(0) for name in glob.glob(f"{path}/*.parquet")]
    group = max(groups, key=lambda g: g.total_byte_size)
    column = {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
    assert "RLE_DICTIONARY" in column["ids.list.element"].encodings
    assert "DELTA_BINARY_PACKED" in column["doc_id"].encodings
    assert column["doc_id"].has_column_index and column["ids.list.element"].has_offset_index


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_files.store_tokens(spark, docs).collect() == []


def test_starts_with_small_files_and_missing_ids(spark):
    rows = [(i // 2, f"word {i} " * (i % 5)) for i in range(40)] + [(None, f"no id {i}") for i in range(200)]
    path = new_work_dir(spark, "token-test")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 3)
    try:
        token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), path, DEFINITION)
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    got = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    assert [r.doc_id for r in got] == [None] * 200 + sorted(i for i, _ in rows if i is not None)
    parts = spark.read.parquet(path).where("doc_id is null").select("part").distinct().count()
    assert parts > 1  # rows without an id do not all lie in one part
