"""Tokenizer and stop-word rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from termsift.functions.text import term_stats, word_tokens
from termsift.operators.tokens import remove_stop_words

CASES = [
    ("It's 3.5-inch, USB_C!", ["it", "s", "3", "5", "inch", "usb", "c"]),
    ("Don't you'll we're", ["don", "t", "you", "ll", "we", "re"]),
    ("Größe ÉTÉ niño", ["größe", "été", "niño"]),
    ("cafe\u0301s", ["cafe", "s"]),
    ("日本語 ٣ x²", ["日本語", "x"]),
    ("a&amp;b", ["a", "amp", "b"]),
    ("İstanbul", ["i", "stanbul"]),
    ("ΟΔΟΣ", ["οδος"]),
    ("", []),
    ("  \t\n ", []),
    ("ＡＢＣ 😀 e-mail", ["ａｂｃ", "e", "mail"]),
]


@pytest.mark.parametrize("text,expected", CASES)
def test_word_tokens(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(word_tokens(F.col("t")).alias("x")).first()
    assert row.x == expected


def test_null_text_gives_no_tokens(spark):
    row = spark.createDataFrame([(None,)], "t string").select(word_tokens(F.col("t")).alias("x")).first()
    assert row.x == []


def test_stop_words_keep_order_and_repeats(spark):
    docs = spark.createDataFrame([(0, ["the", "red", "the", "Red", "red", "don"])], "row_id long, tokens array<string>")
    # Entries with capitals, white space or an apostrophe never equal a token.
    stops = spark.createDataFrame([("the",), ("Red",), ("don't",), ("red ",)], "word string")
    assert remove_stop_words(docs, stops).first().tokens == ["red", "red", "don"]


def test_long_stop_list_takes_the_join_path(spark, monkeypatch):
    import termsift.operators.tokens as tokens

    monkeypatch.setattr(tokens, "inline_words", lambda words: None)
    docs = spark.createDataFrame(
        [(0, ["a", "x", "b", "x", "a"]), (1, ["x"]), (2, [])], "row_id long, tokens array<string>"
    )
    stops = spark.createDataFrame([("x",)], "word string")
    got = {r.row_id: r.tokens for r in tokens.remove_stop_words(docs, stops).collect()}
    assert got == {0: ["a", "b", "a"], 1: [], 2: []}


def test_term_stats_counts_and_first_positions(spark):
    row = spark.createDataFrame([(["b", "a", "b", "c", "a", "b"],)], "t array<string>").select(
        term_stats(F.col("t")).alias("s")
    ).first()
    got = sorted((e.term, e.tf, e.first_pos) for e in row.s)
    assert got == [("a", 2, 1), ("b", 3, 0), ("c", 1, 3)]


def test_term_stats_brute_force(spark):
    import random

    rng = random.Random(3)
    rows = [[rng.choice("abcdefg") for _ in range(rng.randint(0, 40))] for _ in range(200)]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "i long, t array<string>")
    got = {r.i: r.s for r in df.select("i", term_stats(F.col("t")).alias("s")).collect()}
    for i, tokens in enumerate(rows):
        want = {}
        for pos, tok in enumerate(tokens):
            tf, first = want.get(tok, (0, pos))
            want[tok] = (tf + 1, first)
        have = {e.term: (e.tf, e.first_pos) for e in (got[i] or [])}
        assert have == want


def test_stop_list_file_keeps_lines_verbatim(spark, tmp_path):
    from termsift.sources.stoplist import read_stop_list_file

    path = tmp_path / "stops.txt"
    path.write_text("the\nThe\nthe\nhowever \n\nà\ndon't\n", encoding="utf-8")
    words = sorted(r.word for r in read_stop_list_file(spark, str(path)).collect())
    assert words == ["", "The", "don't", "however ", "the", "à"]
