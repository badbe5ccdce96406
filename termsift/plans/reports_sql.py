"""Reference SQL (DuckDB dialect) for the report jobs."""

from __future__ import annotations

from termsift.plans.indexing_sql import BASE, SELECTION, selection_sql

VOCABULARY_STATS = BASE + """,
stats AS (
  SELECT d.category, count(*) AS documents, coalesce(sum(k.n), 0) AS tokens, count(*) FILTER (WHERE k.n IS NULL) AS empty
  FROM docs d LEFT JOIN (SELECT row_id, count(*) AS n FROM kept GROUP BY row_id) k USING (row_id)
  GROUP BY d.category
),
terms AS (SELECT category, count(DISTINCT term) AS terms FROM kept JOIN docs USING (row_id) GROUP BY category)
SELECT category, documents, CAST(tokens AS BIGINT) AS tokens, coalesce(terms, 0) AS terms, empty
FROM stats LEFT JOIN terms USING (category)"""

EMPTY_DOCUMENTS = BASE + """
SELECT asin, unixReviewTime, reviewerID, category, text AS reviewText
FROM docs WHERE row_id NOT IN (SELECT row_id FROM kept)"""

CATEGORY_NAME_AUDIT = r"""
WITH counts AS (
  SELECT category, count(*) AS documents,
         lower(trim(regexp_replace(replace(category, '&amp;', '&'), '[\t\n\v\f\r ]+', ' ', 'g'))) AS normal
  FROM reviews GROUP BY category
)
SELECT normal, category, documents FROM counts
WHERE normal IN (SELECT normal FROM counts GROUP BY normal HAVING count(*) >= 2)"""

DUPLICATE_KEY_REPORT = """
SELECT asin || ';' || CAST(unixReviewTime AS VARCHAR) || ';' || reviewerID AS doc_key,
       count(*) AS rows, count(DISTINCT reviewText) AS texts
FROM reviews WHERE asin IS NOT NULL AND unixReviewTime IS NOT NULL AND reviewerID IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2"""

STOP_WORD_HITS = BASE + """,
words AS (SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL),
hits AS (SELECT term AS word, count(*) AS hits, count(DISTINCT row_id) AS documents FROM raw GROUP BY term)
SELECT word, coalesce(hits, 0) AS hits, coalesce(documents, 0) AS documents FROM words LEFT JOIN hits USING (word)"""

COMPAT_TEXTBOOK_OVERLAP = SELECTION + """,
pairs AS (
  SELECT coalesce(c.category, t.category) AS category, c.term IS NOT NULL AS in_c, t.term IS NOT NULL AS in_t
  FROM top_compat c FULL OUTER JOIN top_textbook t ON c.category = t.category AND c.term = t.term
),
counts AS (
  SELECT category, count(*) FILTER (WHERE in_c) AS compat, count(*) FILTER (WHERE in_t) AS textbook,
         count(*) FILTER (WHERE in_c AND in_t) AS "both" FROM pairs GROUP BY category
),
neg AS (SELECT category, count(*) FILTER (WHERE chi2 < 0) AS negative FROM scores_compat GROUP BY category)
SELECT category, compat, textbook, "both", coalesce(negative, 0) AS negative FROM counts LEFT JOIN neg USING (category)"""


def _best(scores: str) -> str:
    return f"""(SELECT term, min(rank) AS best FROM (
      SELECT term, row_number() OVER (PARTITION BY category ORDER BY chi2 DESC, term ASC) AS rank FROM {scores}
    ) GROUP BY term)"""


K_SWEEP_DICTIONARY_SIZES = SELECTION + f""",
best_compat AS {_best("scores_compat")},
best_textbook AS {_best("scores_textbook")},
ks AS (SELECT unnest([10, 50, 100, 200, 500, 1000]) AS k)
SELECT 'compat' AS variant, CAST(k AS INTEGER) AS k, (SELECT count(*) FROM best_compat WHERE best <= ks.k) AS terms FROM ks
UNION ALL
SELECT 'textbook', CAST(k AS INTEGER), (SELECT count(*) FROM best_textbook WHERE best <= ks.k) FROM ks"""

CHOOSE_K_FOR_DICTIONARY_SIZE = SELECTION + f""",
best AS {_best("scores_textbook")},
kk AS (
  SELECT coalesce((SELECT best FROM best ORDER BY best LIMIT 1 OFFSET 1999),
                  (SELECT max(c) FROM (SELECT count(*) AS c FROM scores_textbook GROUP BY category))) AS k
)
SELECT CAST(k AS INTEGER) AS k, (SELECT count(*) FROM best WHERE best <= kk.k) AS terms FROM kk"""

_RATING_DOCS = """
docs AS (
  SELECT (row_number() OVER ()) - 1 AS row_id, overall AS category, reviewText AS text FROM reviews
)"""

_YEAR_DOCS = """
docs AS (
  SELECT (row_number() OVER ()) - 1 AS row_id, CAST(year(to_timestamp(unixReviewTime)) AS INTEGER) AS category,
         reviewText AS text
  FROM reviews WHERE unixReviewTime IS NOT NULL
)"""

_SUMMARY_DOCS = """
docs AS (
  SELECT (row_number() OVER ()) - 1 AS row_id, category, summary AS text FROM reviews
)"""

TOP_TERMS_BY_RATING = selection_sql(_RATING_DOCS, 50) + """
SELECT category AS rating, rank, term, chi2 FROM top_textbook"""

TOP_TERMS_BY_YEAR = selection_sql(_YEAR_DOCS, 50) + """
SELECT category AS year, rank, term, chi2 FROM top_textbook"""

SUMMARY_TOP_TERMS = selection_sql(_SUMMARY_DOCS, 200) + """
SELECT category, rank, term, chi2 FROM top_textbook"""

DICTIONARY_COVERAGE = SELECTION + """,
cov_c AS (SELECT category, count(DISTINCT row_id) AS n FROM postings JOIN docs USING (row_id)
          WHERE term IN (SELECT term FROM dict_compat) GROUP BY category),
cov_t AS (SELECT category, count(DISTINCT row_id) AS n FROM postings JOIN docs USING (row_id)
          WHERE term IN (SELECT term FROM dict_textbook) GROUP BY category)
SELECT ncat.category, ncat.n_c AS documents, coalesce(cov_c.n, 0) AS covered_compat, coalesce(cov_t.n, 0) AS covered_textbook
FROM ncat LEFT JOIN cov_c USING (category) LEFT JOIN cov_t USING (category)"""

APPROX_DF_SKETCH = BASE + "\nSELECT term, df AS df_estimate FROM dfs"

APPROX_HEAVY_TERMS = BASE + "\nSELECT term, CAST(df AS DOUBLE) AS df_estimate FROM dfs CROSS JOIN nn WHERE df >= 0.01 * nn.n"

CATEGORY_TERM_LIFT = SELECTION + """
SELECT category, term, a, df, (CAST(a AS DOUBLE) / n_c) / (CAST(df AS DOUBLE) / nn.n) AS lift
FROM tcc JOIN ncat USING (category) CROSS JOIN nn WHERE a >= 5"""
