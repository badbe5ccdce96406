"""Corpus profiles, audits, comparisons of the two selections and alternative class labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.functions.chi2 import CELLS_COMPAT, CELLS_TEXTBOOK
from termsift.operators import selection
from termsift.operators.sampling import stratified_sample
from termsift.operators.tfidf import term_frequencies
from termsift.plans.corpus import DEFAULT_K, Corpus, corpus_from_reviews, review_corpus, stop_words
from termsift.plans.indexing import KEY_COLUMNS
from termsift.session import materialize
from termsift.sources.reviews import read_reviews
from termsift.sources.stoplist import inline_words
from termsift.functions.keys import full_doc_key, utc_day
from termsift.operators.tokens import document_tokens
from termsift.sources.reviews import review_documents

SWEEP_KS = (10, 50, 100, 200, 500, 1000)
TARGET_DICTIONARY_SIZE = 2000
SAMPLE_FRACTION = 0.01


def vocabulary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: ``documents``, ``tokens``, distinct ``terms`` and ``empty`` rows after stop words."""
    corpus = review_corpus(spark, data_dir)
    docs = corpus.docs.groupBy("category").agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum(F.size("tokens")).alias("tokens"),
        F.count(F.when(F.size("tokens") == 0, 1)).alias("empty"),
    )
    terms = corpus.tf().select("category", "term").distinct().groupBy("category").agg(F.count(F.lit(1)).alias("terms"))
    return (
        docs.join(terms, "category", "left")
        .select("category", "documents", "tokens", F.coalesce("terms", F.lit(0)).cast("bigint").alias("terms"), "empty")
    )


def empty_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows left without tokens after tokenizing and removing stop words."""
    corpus = review_corpus(spark, data_dir)
    return corpus.docs.where(F.size("tokens") == 0).select(*KEY_COLUMNS, F.col("text").alias("reviewText"))


def normal_category(category: F.Column) -> F.Column:
    """``&amp;`` as ``&``, white-space runs as one space, trimmed, lower-cased."""
    collapsed = F.regexp_replace(F.replace(category, F.lit("&amp;"), F.lit("&")), r"\s+", " ")
    return F.lower(F.trim(collapsed))


def category_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category spellings that normalize to the same name as another spelling, with row counts."""
    counts = read_reviews(spark, data_dir).groupBy("category").agg(F.count(F.lit(1)).alias("documents"))
    named = counts.withColumn("normal", normal_category(F.col("category")))
    shared = named.groupBy("normal").agg(F.count(F.lit(1)).alias("_spellings")).where(F.col("_spellings") >= 2)
    return named.join(shared, "normal", "left_semi").select("normal", "category", "documents")


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete document keys held by two or more rows: ``rows`` and distinct ``texts``."""
    reviews = read_reviews(spark, data_dir)
    keyed = reviews.select(
        full_doc_key(F.col("asin"), F.col("unixReviewTime"), F.col("reviewerID")).alias("doc_key"), "reviewText"
    ).where(F.col("doc_key").isNotNull())
    return (
        keyed.groupBy("doc_key")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("reviewText").alias("texts"))
        .where(F.col("rows") >= 2)
    )


def stop_word_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stop word: tokens it removes (``hits``) and review rows containing it (``documents``).

    Tokens are counted inside each row and then summed per word, so a word's
    rows combine in every task before the shuffle. With a list of bounded size,
    all other tokens are dropped first.
    """
    words = stop_words(spark, data_dir)
    docs = document_tokens(review_documents(read_reviews(spark, data_dir)), None)
    inline = inline_words(words)
    if inline is not None:
        docs = docs.withColumn("tokens", F.filter("tokens", lambda t: t.isin(inline)))
    per_doc = term_frequencies(docs, carry=())
    counted = per_doc.groupBy(F.col("term").alias("word")).agg(F.sum("tf").alias("hits"), F.count(F.lit(1)).alias("documents"))
    return (
        words.join(counted, "word", "left")
        .select("word", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
                F.coalesce("documents", F.lit(0)).cast("bigint").alias("documents"))
    )


def stratified_review_sample(spark: SparkSession, data_dir: str, fraction: float = SAMPLE_FRACTION, seed: int = 17) -> DataFrame:
    """About ``fraction`` of every category's rows, at least one per category; rows unchanged."""
    reviews = read_reviews(spark, data_dir)
    columns = [c for c in reviews.columns if c != "row_id"]
    return stratified_sample(reviews, fraction, "category", seed).select(*columns)


def compat_textbook_overlap(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Per category: terms picked by each selection, by both, and negative original scores."""
    corpus = review_corpus(spark, data_dir)
    postings = corpus.postings(shared=True)
    compat_scores = corpus.scores(CELLS_COMPAT, postings)
    compat = selection.top_terms(compat_scores, k).select("category", "term", F.lit(1).alias("_c"))
    textbook = corpus.top_terms(CELLS_TEXTBOOK, k, postings).select("category", "term", F.lit(1).alias("_t"))
    both = compat.join(textbook, ["category", "term"], "full_outer").groupBy("category").agg(
        F.count("_c").alias("compat"),
        F.count("_t").alias("textbook"),
        F.count(F.when(F.col("_c").isNotNull() & F.col("_t").isNotNull(), 1)).alias("both"),
    )
    negative = compat_scores.groupBy("category").agg(F.count(F.when(F.col("chi2") < 0, 1)).alias("negative"))
    result = materialize(both.join(negative, "category", "left").select(
        "category", "compat", "textbook", "both", F.coalesce("negative", F.lit(0)).cast("bigint").alias("negative")
    ), "selection-overlap")
    return result


def best_ranks(scores: DataFrame, k_max: int) -> DataFrame:
    """``(term, best)``: a term's best rank over all categories, for ranks up to ``k_max``."""
    return selection.top_terms(scores, k_max).groupBy("term").agg(F.min("rank").alias("best"))


def k_sweep_dictionary_sizes(spark: SparkSession, data_dir: str, ks: tuple[int, ...] = SWEEP_KS) -> DataFrame:
    """``(variant, k, terms)``: merged dictionary size for each k under both scores.

    A term is in the k-dictionary exactly when its best rank is at most k, so
    one ranking up to the largest k answers every k.
    """
    corpus = review_corpus(spark, data_dir)
    postings = corpus.postings(shared=True)
    out = None
    for variant in (CELLS_COMPAT, CELLS_TEXTBOOK):
        ranks = best_ranks(corpus.scores(variant, postings), max(ks))
        sizes = ranks.agg(*[F.count(F.when(F.col("best") <= k, 1)).alias(f"k{k}") for k in ks])
        stacked = sizes.select(
            F.lit(variant).alias("variant"),
            F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"k{k}").alias("terms")) for k in ks])).alias("_s"),
        ).select("variant", "_s.k", "_s.terms")
        out = stacked if out is None else out.unionByName(stacked)
    result = materialize(out, "k-sweep")
    return result


def choose_k_for_dictionary_size(spark: SparkSession, data_dir: str, target: int = TARGET_DICTIONARY_SIZE) -> DataFrame:
    """``(k, terms)``: the smallest per-category k whose merged standard dictionary has ``target`` terms.

    Sizes grow with k and a term joins at its best rank, so the answer is the
    ``target``-th smallest best rank. Ranks are computed up to a bound that
    doubles until it is large enough or covers every category's terms.
    """
    corpus = review_corpus(spark, data_dir)
    postings = corpus.postings(shared=True)
    scores = corpus.scores(CELLS_TEXTBOOK, postings).persist()
    largest = scores.groupBy("category").count().agg(F.max("count")).collect()[0][0] or 0
    bound = 1000
    while True:
        ranks = best_ranks(scores, bound)
        smallest = ranks.orderBy("best").select("best").limit(target).collect()
        if len(smallest) >= target:
            k = smallest[-1].best
            break
        if bound >= largest:
            k = largest
            break
        bound *= 2
    terms = best_ranks(scores, max(k, 1)).where(F.col("best") <= k).count() if k else 0
    scores.unpersist()
    return spark.createDataFrame([(int(k), int(terms))], "k int, terms bigint")


def _relabelled_top_terms(corpus: Corpus, k: int, label: str, cast: str) -> DataFrame:
    top = corpus.top_terms(CELLS_TEXTBOOK, k)
    return top.select(F.col("category").cast(cast).alias(label), "rank", "term", "chi2")


def top_terms_by_rating(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Each star rating's ``k`` terms with the highest standard chi-square score."""
    corpus = review_corpus(spark, data_dir, label="overall")
    return _relabelled_top_terms(corpus, k, "rating", "double")


def top_terms_by_year(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Each review year's ``k`` best terms; rows without a review time are left out, N included."""
    reviews = read_reviews(spark, data_dir).where(F.col("unixReviewTime").isNotNull())
    reviews = reviews.withColumn("year", F.year(utc_day(F.col("unixReviewTime"))))
    corpus = corpus_from_reviews(reviews, stop_words(spark, data_dir), label="year")
    return _relabelled_top_terms(corpus, k, "year", "int")


def summary_top_terms(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Each category's ``k`` best terms of the review titles (a null title is an empty text)."""
    return review_corpus(spark, data_dir, text="summary").top_terms(CELLS_TEXTBOOK, k)


def dictionary_coverage(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Per category: documents, and those keeping a term of each merged dictionary."""
    corpus = review_corpus(spark, data_dir)
    postings = corpus.postings(shared=True)

    def covered(kind: str, name: str) -> DataFrame:
        kept = selection.select_postings(postings, corpus.dictionary(kind, k, postings))
        return kept.select("row_id", "category").distinct().groupBy("category").agg(F.count(F.lit(1)).alias(name))

    sizes = selection.category_document_counts(corpus.docs)
    result = materialize(
        sizes.join(covered(CELLS_COMPAT, "covered_compat"), "category", "left")
        .join(covered(CELLS_TEXTBOOK, "covered_textbook"), "category", "left")
        .select(
            "category", F.col("n_c").alias("documents"),
            F.coalesce("covered_compat", F.lit(0)).cast("bigint").alias("covered_compat"),
            F.coalesce("covered_textbook", F.lit(0)).cast("bigint").alias("covered_textbook"),
        ),
        "dictionary-coverage",
    )
    return result


LIFT_MIN_SUPPORT = 5


def category_term_lift(spark: SparkSession, data_dir: str, min_support: int = LIFT_MIN_SUPPORT) -> DataFrame:
    """Per category and positive-weight term held by at least ``min_support`` of its reviews:
    ``lift = (a / n_c) / (df / N)``, how much more often the term occurs inside the category
    than in the corpus as a whole.

    Unlike the chi-square score, lift reads directly as a ratio of shares, which makes the
    selection easier to explain; the support floor keeps one-off terms out.
    """
    corpus = review_corpus(spark, data_dir)
    counts = corpus.counts().where(F.col("a") >= min_support)
    sizes = selection.category_document_counts(corpus.docs)
    share_in = F.col("a") / F.col("n_c")
    share_all = F.col("df") / F.lit(corpus.n)
    return counts.join(sizes, "category").select(
        "category", "term", "a", "df", (share_in / share_all).alias("lift")
    )
