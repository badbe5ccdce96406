"""Physical plans: no Python evaluation, bounded broadcasts, group limits, pushed-down scans."""

from __future__ import annotations

import pytest

from termsift.functions.chi2 import CELLS_COMPAT
from termsift.operators import selection, tfidf
from termsift.plans.corpus import review_corpus


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def corpus(spark, small_dir):
    return review_corpus(spark, small_dir)


def test_no_python_in_the_chain(corpus):
    text = plan(corpus.top_terms(CELLS_COMPAT, 200))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_top_k_uses_a_group_limit(corpus):
    assert "WindowGroupLimit" in plan(corpus.top_terms(CELLS_COMPAT, 200))


def test_dictionary_is_broadcast_in_the_semi_join(corpus):
    postings = corpus.postings()
    chosen = selection.select_postings(postings, corpus.dictionary(CELLS_COMPAT, 200))
    assert "BroadcastHashJoin" in plan(chosen)
    assert plan(chosen).count("WindowGroupLimit") == 0  # the selection ran once, before the join


def test_counting_terms_adds_no_shuffle(corpus):
    assert plan(tfidf.term_frequencies(corpus.docs)).count("Exchange") == plan(corpus.docs).count("Exchange")
