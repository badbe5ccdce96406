"""Shared inputs of the jobs: documents, stop list, term statistics of the review corpus."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.functions.chi2 import CELLS_COMPAT, CELLS_TEXTBOOK
from termsift.functions.weights import IDF_FLOOR
from termsift.operators import selection, tfidf
from termsift.operators.tokens import document_tokens
from termsift.session import materialize
from termsift.sources.reviews import read_reviews, review_documents
from termsift.sources.stoplist import stop_list
from termsift.sources.tables import read_table

DEFAULT_K = 200


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return stop_list(read_table(spark, data_dir, "stop_words"))


@dataclass
class Corpus:
    """Tokenized documents of one corpus and the statistics derived from them.

    ``docs`` has ``row_id, doc_key, asin, unixReviewTime, reviewerID,
    category, text, tokens`` (stop words removed) plus any extra columns.
    """

    docs: DataFrame
    n: int
    carry: tuple[str, ...] = ("doc_key", "category")
    idf_kind: str = IDF_FLOOR
    _tf: DataFrame | None = field(default=None, repr=False)
    _df: DataFrame | None = field(default=None, repr=False)
    _postings: DataFrame | None = field(default=None, repr=False)

    def tf(self) -> DataFrame:
        """Term frequencies, stored on first use.

        Document frequencies and postings both read them, so tokenizing runs
        once, and a lost executor costs a re-read.
        """
        if self._tf is None:
            self._tf = materialize(tfidf.term_frequencies(self.docs, self.carry), "term-frequencies")
        return self._tf

    def df(self) -> DataFrame:
        """Document frequencies of all terms, stored on first use."""
        if self._df is None:
            self._df = materialize(tfidf.document_frequencies(self.tf()), "document-frequencies")
        return self._df

    def all_postings(self, shared: bool = False) -> DataFrame:
        """Every (document, term) row with ``df`` and ``tfidf``, zero weights included.

        With ``shared`` the rows are stored once and reused: a job that
        branches from the postings several times (scores, dictionary,
        vectors) then repeats neither the document-frequency aggregate nor its
        join. A job that reads them once is faster without the extra pass.
        """
        if shared:
            if self._postings is None:
                self._postings = materialize(self.all_postings(), "postings")
            return self._postings
        return tfidf.all_postings(self.tf(), self.df(), self.n, self.idf_kind)

    def postings(self, shared: bool = False) -> DataFrame:
        """Positive-weight postings with ``tf, first_pos, df, tfidf``."""
        if shared:
            return self.all_postings(shared=True).where(F.col("tfidf") > 0)
        return tfidf.tfidf_postings(self.tf(), self.df(), self.n, self.idf_kind)

    def counts(self) -> DataFrame:
        return selection.frequency_counts(self.tf(), self.n, self.idf_kind)

    def class_sizes(self) -> DataFrame:
        return selection.category_document_counts(self.docs)

    def cells(self, kind: str = CELLS_COMPAT, postings: DataFrame | None = None) -> DataFrame:
        counts = self.counts() if postings is None else selection.term_category_counts(postings)
        if kind == CELLS_TEXTBOOK:
            return selection.contingency_cells(
                counts, self.n, kind, class_sizes=self.class_sizes()
            )
        return selection.contingency_cells(counts, self.n, kind)

    def scores(self, kind: str = CELLS_COMPAT, postings: DataFrame | None = None) -> DataFrame:
        return selection.chi2_scores(self.cells(kind, postings), self.n)

    def top_terms(self, kind: str = CELLS_COMPAT, k: int = DEFAULT_K, postings: DataFrame | None = None) -> DataFrame:
        return selection.top_terms(self.scores(kind, postings), k)

    def dictionary(self, kind: str = CELLS_COMPAT, k: int = DEFAULT_K, postings: DataFrame | None = None) -> DataFrame:
        return selection.merge_dictionary(self.top_terms(kind, k, postings))


def corpus_from_reviews(
    reviews: DataFrame,
    stop_words: DataFrame | None,
    text: str = "reviewText",
    label: str = "category",
    carry: Sequence[str] = ("doc_key", "category"),
    extra: Sequence[str] = (),
    idf_kind: str = IDF_FLOOR,
) -> Corpus:
    """Build a :class:`Corpus` from review rows that already carry ``row_id``."""
    docs = document_tokens(review_documents(reviews, text, label, tuple(extra)), stop_words)
    return Corpus(docs=docs, n=tfidf.corpus_size(reviews), carry=tuple(carry), idf_kind=idf_kind)


def review_corpus(
    spark: SparkSession,
    data_dir: str,
    text: str = "reviewText",
    label: str = "category",
    carry: Sequence[str] = ("doc_key", "category"),
    extra: Sequence[str] = (),
    idf_kind: str = IDF_FLOOR,
) -> Corpus:
    """The review table of ``data_dir`` as a tokenized corpus with stop words removed."""
    return corpus_from_reviews(
        read_reviews(spark, data_dir), stop_words(spark, data_dir), text, label, carry, extra, idf_kind
    )
