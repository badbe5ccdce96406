"""Reference SQL (DuckDB dialect) for the indexing and selection jobs.

Each constant states, over the tables ``reviews`` and ``stop_words``, what
the job of the same name returns; the tests run both and compare. The SQL is
a specification, not an execution path of the library.

DuckDB lower-cases a dotted capital I and a word-final capital sigma
differently from the full Unicode rules the library uses, so the text is
adjusted for those two letters before ``lower``.
"""

from __future__ import annotations

# Documents with their row position as row id and the compound key.
DOCS_CTE = r"""
docs AS (
  SELECT (row_number() OVER ()) - 1 AS row_id, asin, unixReviewTime, reviewerID, category,
         reviewText AS text, overall, summary
  FROM reviews
),
keyed AS (
  SELECT *, concat_ws(';', coalesce(asin, CAST(row_id AS VARCHAR)),
                           coalesce(CAST(unixReviewTime AS VARCHAR), CAST(row_id AS VARCHAR)),
                           coalesce(reviewerID, CAST(row_id AS VARCHAR))) AS doc_key
  FROM docs
)"""


def tokens_cte(text: str = "text", docs: str = "docs", prefix: str = "") -> str:
    """CTEs ``toks`` (all tokens), ``kept`` (stop-free tokens with positions), ``tf``, ``dfs``, ``nn``.

    ``docs`` names a relation with ``row_id`` and the ``text`` column; ``prefix``
    is put before every CTE name so that two corpora can be tokenized side by side.
    """
    p = prefix
    return rf"""
{p}toks AS (
  SELECT row_id, regexp_extract_all(lower(regexp_replace(regexp_replace(coalesce({text}, ''),
           'İ', 'i' || chr(775), 'g'), '(\p{{L}})Σ($|\P{{L}})', '\1ς\2', 'g')), '[\p{{L}}0-9]+') AS tokens
  FROM {docs}
),
{p}raw AS (
  SELECT row_id, unnest(tokens) AS term, unnest(range(len(tokens))) AS raw_pos FROM {p}toks
),
{p}kept AS (
  SELECT row_id, term, row_number() OVER (PARTITION BY row_id ORDER BY raw_pos) - 1 AS pos
  FROM {p}raw WHERE term NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
),
{p}tf AS (SELECT row_id, term, count(*) AS tf, CAST(min(pos) AS INTEGER) AS first_pos FROM {p}kept GROUP BY row_id, term),
{p}dfs AS (SELECT term, count(*) AS df FROM {p}tf GROUP BY term),
{p}nn AS (SELECT count(*) AS n FROM {docs})"""


POSTINGS_CTE = r"""
postings AS (
  SELECT tf.row_id, tf.term, tf.tf, tf.first_pos, dfs.df, tf.tf * ln(nn.n // dfs.df) AS tfidf
  FROM tf JOIN dfs USING (term) CROSS JOIN nn WHERE 2 * dfs.df <= nn.n
)"""


def with_ctes(*parts: str) -> str:
    return "WITH " + ",".join(parts)


BASE = with_ctes(DOCS_CTE, tokens_cte(), POSTINGS_CTE)

COUNT_REVIEWS = "SELECT count(*) AS n FROM reviews"

COMPOUND_DOC_KEYS = with_ctes(DOCS_CTE) + """
SELECT row_id, asin, unixReviewTime, reviewerID, doc_key FROM keyed"""

LOAD_STOP_LIST = "SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL"

TOKENIZE_REVIEWS = BASE + """
SELECT asin, unixReviewTime, reviewerID, category, tokens FROM docs JOIN toks USING (row_id)"""

FILTER_STOP_WORDS = BASE + """,
regrouped AS (SELECT row_id, list(term ORDER BY pos) AS tokens FROM kept GROUP BY row_id)
SELECT asin, unixReviewTime, reviewerID, category, coalesce(tokens, []::VARCHAR[]) AS tokens
FROM docs LEFT JOIN regrouped USING (row_id)"""

TERM_FREQUENCIES = BASE + """
SELECT asin, unixReviewTime, reviewerID, category, term, tf, first_pos FROM docs JOIN tf USING (row_id)"""

DOCUMENT_FREQUENCIES = BASE + """
SELECT term, df FROM dfs"""

TFIDF_POSTINGS = BASE + """
SELECT asin, unixReviewTime, reviewerID, category, term, tf, df, tfidf FROM docs JOIN postings USING (row_id)"""

TFIDF_POSTINGS_REAL_IDF = BASE + """
SELECT asin, unixReviewTime, reviewerID, category, term, tf, df, tf * ln(CAST(nn.n AS DOUBLE) / df) AS tfidf
FROM docs JOIN tf USING (row_id) JOIN dfs USING (term) CROSS JOIN nn WHERE df < nn.n"""

INVERTED_INDEX = BASE + """,
lists AS (
  SELECT term, list(struct_pack(asin := asin, unixReviewTime := unixReviewTime, reviewerID := reviewerID,
                                category := category, tf := tf, tfidf := tfidf)) AS postings
  FROM postings JOIN docs USING (row_id) GROUP BY term
)
SELECT term, df, list_sort(coalesce(postings, [])) AS postings FROM dfs LEFT JOIN lists USING (term)"""

INDEX_ROUNDTRIP = BASE + """
SELECT term, asin, unixReviewTime, reviewerID, category, tf, tfidf FROM docs JOIN postings USING (row_id)"""

TERM_CATEGORY_COUNTS_CTE = r"""
tcc AS (SELECT category, term, any_value(df) AS df, count(*) AS a FROM postings JOIN docs USING (row_id) GROUP BY category, term),
vsize AS (SELECT category, count(*) AS v FROM tcc GROUP BY category),
ncat AS (SELECT category, count(*) AS n_c FROM docs GROUP BY category),
cells_compat AS (
  SELECT category, term, a, df AS b, v - a AS c, nn.n - a - df - (v - a) AS d
  FROM tcc JOIN vsize USING (category) CROSS JOIN nn
),
cells_textbook AS (
  SELECT category, term, a, df - a AS b, n_c - a AS c, nn.n - df - n_c + a AS d
  FROM tcc JOIN ncat USING (category) CROSS JOIN nn
)"""


def chi2_sql(cells: str) -> str:
    return f"""
  SELECT category, term,
         CASE WHEN (CAST(a AS DOUBLE) + b) * (CAST(a AS DOUBLE) + c) * (CAST(b AS DOUBLE) + d) * (CAST(c AS DOUBLE) + d) = 0
              THEN 0.0
              ELSE CAST(nn.n AS DOUBLE) * ((CAST(a AS DOUBLE) * d - CAST(b AS DOUBLE) * c) * (CAST(a AS DOUBLE) * d - CAST(b AS DOUBLE) * c))
                   / ((CAST(a AS DOUBLE) + b) * (CAST(a AS DOUBLE) + c) * (CAST(b AS DOUBLE) + d) * (CAST(c AS DOUBLE) + d))
         END AS chi2
  FROM {cells} CROSS JOIN nn"""


SCORES_CTE = TERM_CATEGORY_COUNTS_CTE + f""",
scores_compat AS ({chi2_sql("cells_compat")}),
scores_textbook AS ({chi2_sql("cells_textbook")})"""


def top_sql(scores: str, k: int) -> str:
    return f"""
  SELECT category, CAST(rank AS INTEGER) AS rank, term, chi2 FROM (
    SELECT *, row_number() OVER (PARTITION BY category ORDER BY chi2 DESC, term ASC) AS rank FROM {scores}
  ) WHERE rank <= {k}"""


def selection_sql(docs_cte: str = DOCS_CTE, k: int = 200) -> str:
    """All CTEs from documents to both selections, over any ``docs`` relation."""
    return with_ctes(docs_cte, tokens_cte(), POSTINGS_CTE) + "," + SCORES_CTE + f""",
top_compat AS ({top_sql("scores_compat", k)}),
top_textbook AS ({top_sql("scores_textbook", k)}),
dict_compat AS (SELECT DISTINCT term FROM top_compat),
dict_textbook AS (SELECT DISTINCT term FROM top_textbook)"""


SELECTION = selection_sql()

TERM_CATEGORY_COUNTS = SELECTION + "\nSELECT category, term, a FROM tcc"
CATEGORY_VOCABULARY_SIZES = SELECTION + "\nSELECT category, v FROM vsize"
CATEGORY_DOCUMENT_COUNTS = "SELECT category, count(*) AS n_c FROM reviews GROUP BY category"
CONTINGENCY_CELLS_COMPAT = SELECTION + "\nSELECT category, term, a, b, c, d FROM cells_compat"
CONTINGENCY_CELLS_TEXTBOOK = SELECTION + "\nSELECT category, term, a, b, c, d FROM cells_textbook"
CHI2_SCORES_COMPAT = SELECTION + "\nSELECT category, term, chi2 FROM scores_compat"
CHI2_SCORES_TEXTBOOK = SELECTION + "\nSELECT category, term, chi2 FROM scores_textbook"
SELECT_TOP_TERMS = SELECTION + "\nSELECT category, rank, term, chi2 FROM top_compat"
TOP_TERMS_TEXTBOOK = SELECTION + "\nSELECT category, rank, term, chi2 FROM top_textbook"
MERGE_DICTIONARY = SELECTION + "\nSELECT term FROM dict_compat"
DICTIONARY_TEXTBOOK = SELECTION + "\nSELECT term FROM dict_textbook"

RELATED_TERMS = SELECTION + """,
held AS (SELECT row_id, term FROM tf JOIN dict_textbook USING (term)),
sizes AS (SELECT term, count(*) AS n FROM held GROUP BY term),
pairs AS (
  SELECT a.term, b.term AS related, count(*) AS shared
  FROM held a JOIN held b ON a.row_id = b.row_id AND a.term <> b.term GROUP BY ALL
),
scored AS (
  SELECT p.*, shared / (x.n + y.n - shared) AS overlap
  FROM pairs p JOIN sizes x ON x.term = p.term JOIN sizes y ON y.term = p.related
)
SELECT term, CAST(rank AS INTEGER) AS rank, related, shared, overlap FROM (
  SELECT *, row_number() OVER (PARTITION BY term ORDER BY overlap DESC, related ASC) AS rank FROM scored
) WHERE rank <= 10"""

FILTER_INDEX = SELECTION + """,
lists AS (
  SELECT term, any_value(df) AS df,
         list(struct_pack(doc_key := doc_key, category := category, tf := tf, tfidf := tfidf)) AS postings
  FROM postings JOIN keyed USING (row_id) WHERE term IN (SELECT term FROM dict_compat) GROUP BY term
)
SELECT term, df, list_sort(postings) AS postings FROM lists"""

BUILD_TFIDF_INDEX = BASE + """,
lists AS (
  SELECT term, list(struct_pack(doc_key := doc_key, category := category, tf := tf, tfidf := tfidf)) AS postings
  FROM postings JOIN keyed USING (row_id) GROUP BY term
)
SELECT term, df, list_sort(coalesce(postings, [])) AS postings FROM dfs LEFT JOIN lists USING (term)"""
