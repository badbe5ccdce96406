"""The eight-review corpus end to end: weights, cells, scores, selections, dictionary, vectors."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from termsift.functions.chi2 import CELLS_COMPAT, CELLS_TEXTBOOK
from termsift.operators import selection
from termsift.plans.corpus import review_corpus
from tests.fixtures import CORPUS, write_reviews


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    return write_reviews(str(tmp_path_factory.mktemp("corpus")), CORPUS)


@pytest.fixture(scope="module")
def corpus(spark, corpus_dir):
    return review_corpus(spark, corpus_dir)


def test_document_count_includes_stop_word_only_review(corpus):
    assert corpus.n == 8


def test_weights(corpus):
    postings = corpus.all_postings().collect()
    assert len(postings) == 30
    positive = [p for p in postings if p.tfidf > 0]
    assert len(positive) == 25
    df = {p.term: p.df for p in postings}
    assert df["good"] == 5 and df["great"] == 4 and df["book"] == 3 and df["plot"] == 2 and df["kids"] == 1
    weight = {(p.doc_key, p.term): p.tfidf for p in postings}
    assert weight[("B1;100;U1", "good")] == 0.0
    assert weight[("B1;100;U1", "great")] == pytest.approx(math.log(2))
    assert weight[("B1;100;U1", "book")] == pytest.approx(math.log(2))
    assert weight[("B1;100;U1", "plot")] == pytest.approx(2 * math.log(4))
    assert weight[("T2;700;U6", "isn")] == pytest.approx(math.log(8))
    assert {p.term for p in postings} >= {"a", "s", "t", "isn"}


COMPAT = {
    ("Book", "great"): ((2, 4, 5, -3), 64.380952),
    ("Book", "book"): ((3, 3, 4, -2), 30.857143),
    ("Book", "plot"): ((2, 2, 5, -1), 10.285714),
    ("Book", "slow"): ((1, 1, 6, 0), 3.428571),
    ("Kitchen", "great"): ((1, 4, 4, -1), 10.275556),
    ("Kitchen", "knife"): ((2, 2, 3, 1), 0.533333),
    ("Kitchen", "pan"): ((1, 1, 4, 2), 0.177778),
    ("Toy", "great"): ((1, 4, 6, -3), 55.542857),
    ("Toy", "toy"): ((2, 2, 5, -1), 10.285714),
    ("Toy", "fun"): ((1, 1, 6, 0), 3.428571),
}
TEXTBOOK = {
    ("Book", "great"): ((2, 2, 1, 3), 0.533333),
    ("Book", "book"): ((3, 0, 0, 5), 8.0),
    ("Book", "plot"): ((2, 0, 1, 5), 4.444444),
    ("Book", "slow"): ((1, 0, 2, 5), 1.904762),
    ("Kitchen", "great"): ((1, 3, 1, 3), 0.0),
    ("Kitchen", "knife"): ((2, 0, 0, 6), 8.0),
    ("Kitchen", "pan"): ((1, 0, 1, 6), 3.428571),
    ("Toy", "great"): ((1, 3, 2, 2), 0.533333),
    ("Toy", "toy"): ((2, 0, 1, 5), 4.444444),
    ("Toy", "fun"): ((1, 0, 2, 5), 1.904762),
}


@pytest.mark.parametrize("kind,expected", [(CELLS_COMPAT, COMPAT), (CELLS_TEXTBOOK, TEXTBOOK)])
def test_cells_and_scores(corpus, kind, expected):
    cells = {(r.category, r.term): (r.a, r.b, r.c, r.d) for r in corpus.cells(kind).collect()}
    scores = {(r.category, r.term): r.chi2 for r in corpus.scores(kind).collect()}
    for key, (abcd, score) in expected.items():
        assert cells[key] == abcd
        assert scores[key] == pytest.approx(score, abs=1e-6)


def test_vocabulary_sizes(corpus):
    sizes = {r.category: r.v for r in selection.category_vocabulary_sizes(corpus.counts()).collect()}
    assert sizes == {"Book": 7, "Kitchen": 5, "Toy": 7}


def test_textbook_dictionary_breaks_ties_by_term(corpus):
    terms = sorted(r.term for r in corpus.dictionary(CELLS_TEXTBOOK, 2).collect())
    assert terms == ["book", "cheap", "knife", "pan", "plot", "toy"]


def test_vocabulary_larger_than_corpus(spark, tmp_path):
    rows = [
        ("p", 1, "u1", "P", "p1 p2 p3 p4 p5 p6"),
        ("p", 2, "u2", "P", "p1"),
        ("q", 3, "u3", "Q", "q1 q2 q3 q4"),
        ("r", 4, "u4", "R", "r1"),
        ("r", 5, "u5", "R", "r1"),
    ]
    corpus = review_corpus(spark, write_reviews(str(tmp_path), rows, []))
    scores = {(r.category, r.term): r.chi2 for r in corpus.scores(CELLS_COMPAT).collect()}
    assert scores[("P", "p2")] == pytest.approx(-6.805556, abs=1e-6)
    assert scores[("P", "p1")] == pytest.approx(-40.833333, abs=1e-6)
    assert scores[("Q", "q1")] == pytest.approx(1.875)
    assert scores[("R", "r1")] == pytest.approx(11.25)
    top = corpus.top_terms(CELLS_COMPAT, 10).where(F.col("category") == "P").orderBy("rank").collect()
    assert top[-1].term == "p1"


@pytest.mark.parametrize("n,a,df,v,expected", [
    (4, 1, 1, 4, 0.0),
    (4, 2, 2, 3, 0.0),
    (1_000_000, 100, 200, 50_000, 507.169695),
])
def test_score_arithmetic_never_wraps(spark, n, a, df, v, expected):
    counts = spark.createDataFrame([("c", "t", df, a)], "category string, term string, df long, a long")
    sizes = spark.createDataFrame([("c", v)], "category string, v long")
    cells = selection.contingency_cells(counts, n, CELLS_COMPAT, vocabulary=sizes)
    assert selection.chi2_scores(cells, n).first().chi2 == pytest.approx(expected, abs=1e-6)
