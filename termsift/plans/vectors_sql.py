"""Reference SQL (DuckDB dialect) for the vector, lookup and text-export jobs.

Built on the shared CTEs of :mod:`termsift.plans.indexing_sql`.
"""

from __future__ import annotations

from termsift.plans.indexing_sql import SELECTION

VECTOR_OF = "list(struct_pack(term := term, tfidf := tfidf) ORDER BY first_pos)"

FULL_DOCUMENT_VECTORS = SELECTION + f"""
SELECT doc_key, {VECTOR_OF} AS vector FROM postings JOIN keyed USING (row_id) GROUP BY row_id, doc_key"""

SELECTED_DOCUMENT_VECTORS = SELECTION + f"""
SELECT doc_key, {VECTOR_OF} AS vector FROM postings JOIN keyed USING (row_id)
WHERE term IN (SELECT term FROM dict_compat) GROUP BY row_id, doc_key"""

_LOOKUP_VECTORS = f""",
fullv AS (SELECT row_id, {VECTOR_OF} AS v FROM postings GROUP BY row_id),
selv AS (SELECT row_id, {VECTOR_OF} AS v FROM postings WHERE term IN (SELECT term FROM dict_compat) GROUP BY row_id)"""

EMPTY_VECTOR = "[]::STRUCT(term VARCHAR, tfidf DOUBLE)[]"

DOCUMENT_LOOKUP = SELECTION + _LOOKUP_VECTORS + f""",
wanted AS (SELECT doc_key FROM keyed GROUP BY doc_key ORDER BY count(*) DESC, doc_key ASC LIMIT 1)
SELECT k.doc_key, coalesce(fullv.v, {EMPTY_VECTOR}) AS full, coalesce(selv.v, {EMPTY_VECTOR}) AS selected
FROM keyed k LEFT JOIN fullv USING (row_id) LEFT JOIN selv USING (row_id)
WHERE k.doc_key = (SELECT doc_key FROM wanted)"""

_FULL_KEYS = """,
fullkeys AS (
  SELECT row_id, asin || ';' || CAST(unixReviewTime AS VARCHAR) || ';' || reviewerID AS doc_key FROM docs
  WHERE asin IS NOT NULL AND unixReviewTime IS NOT NULL AND reviewerID IS NOT NULL
)"""

REQUESTED_VECTORS = SELECTION + _LOOKUP_VECTORS + _FULL_KEYS + f"""
SELECT r.request_id, r.scope,
       CASE WHEN r.scope = 'selected' THEN coalesce(selv.v, {EMPTY_VECTOR}) ELSE coalesce(fullv.v, {EMPTY_VECTOR}) END AS vector
FROM vector_requests r JOIN fullkeys f ON r.doc_key = f.doc_key
LEFT JOIN fullv ON fullv.row_id = f.row_id LEFT JOIN selv ON selv.row_id = f.row_id"""

UNMATCHED_VECTOR_REQUESTS = "WITH " + _FULL_KEYS.lstrip(",\n").replace("FROM docs", "FROM (SELECT (row_number() OVER ()) - 1 AS row_id, * FROM reviews) docs") + """
SELECT request_id, doc_key FROM vector_requests WHERE doc_key NOT IN (SELECT doc_key FROM fullkeys)"""

HOT_PRODUCT_VECTORS = SELECTION + f""",
hot AS (SELECT asin FROM docs WHERE asin IS NOT NULL GROUP BY asin ORDER BY count(*) DESC, asin ASC LIMIT 1)
SELECT reviewerID, unixReviewTime, {VECTOR_OF} AS vector
FROM postings JOIN docs USING (row_id) WHERE asin = (SELECT asin FROM hot)
GROUP BY row_id, reviewerID, unixReviewTime"""

PRODUCT_TERM_PROFILES = SELECTION + """,
weights AS (SELECT asin, term, sum(tfidf) AS weight FROM postings JOIN docs USING (row_id) WHERE asin IS NOT NULL GROUP BY asin, term)
SELECT asin, CAST(rank AS INTEGER) AS rank, term, weight FROM (
  SELECT *, row_number() OVER (PARTITION BY asin ORDER BY round(weight, 9) DESC, term ASC) AS rank FROM weights
) WHERE rank <= 10"""

TERM_POSTINGS_LOOKUP = SELECTION + """,
wanted AS (SELECT term FROM dfs CROSS JOIN nn WHERE 2 * df <= nn.n ORDER BY df DESC, term ASC LIMIT 10)
SELECT term, asin, unixReviewTime, reviewerID, category, tf, tfidf
FROM postings JOIN docs USING (row_id) WHERE term IN (SELECT term FROM wanted)"""

TOP_TERMS_TEXT_EXPORT = SELECTION + """
SELECT category || chr(9) || string_agg(term || ' ', '' ORDER BY rank) AS line FROM top_compat GROUP BY category"""

DICTIONARY_TEXT_EXPORT = SELECTION + """
SELECT string_agg(term || ' ', '' ORDER BY term) AS line FROM dict_compat HAVING count(*) > 0"""

TOP_TERMS_ROUNDTRIP = SELECTION + "\nSELECT category, term FROM top_compat"

DICTIONARY_ROUNDTRIP = SELECTION + "\nSELECT term FROM dict_compat"

# All pairs of reviews that share a selected term, compared one by one.
REVIEW_SIMILARITY_TOPK = SELECTION + """,
chosen AS (SELECT row_id, term, tfidf FROM postings WHERE term IN (SELECT term FROM dict_textbook)),
norms AS (SELECT row_id, sqrt(sum(tfidf * tfidf)) AS norm FROM chosen GROUP BY row_id),
products AS (
  SELECT a.row_id, b.row_id AS similar_row_id, sum(a.tfidf * b.tfidf) AS product
  FROM chosen a JOIN chosen b ON a.term = b.term AND a.row_id <> b.row_id GROUP BY ALL
),
cosines AS (
  SELECT p.row_id, similar_row_id, round(product / (x.norm * y.norm), 9) AS cosine
  FROM products p JOIN norms x ON x.row_id = p.row_id JOIN norms y ON y.row_id = similar_row_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY cosine DESC, similar_row_id) AS rank FROM cosines WHERE cosine >= 0.8
)
SELECT row_id, k.doc_key, CAST(rank AS INTEGER) AS rank, similar_row_id, o.doc_key AS similar_doc_key, cosine
FROM ranked JOIN keyed k USING (row_id) JOIN keyed o ON o.row_id = similar_row_id WHERE rank <= 10"""

# Every position of every review is tried as the start of each phrase.
PHRASE_SEARCH = SELECTION + r""",
phrases AS (
  SELECT phrase, regexp_extract_all(lower(phrase), '[\p{L}0-9]+') AS words
  FROM (VALUES ('great product'), ('phone case'), ('USB-C'), ('don''t work')) AS listed(phrase)
),
starts AS (
  SELECT phrase, row_id, list_filter(range(len(tokens)), lambda i: tokens[i + 1:i + len(words)] = words) AS positions
  FROM toks CROSS JOIN phrases
)
SELECT phrase, asin, unixReviewTime, reviewerID, category, positions
FROM starts JOIN docs USING (row_id) WHERE len(positions) > 0"""
