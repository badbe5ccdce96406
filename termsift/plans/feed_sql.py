"""Reference SQL (DuckDB dialect) for the feed jobs over ``review_lines``."""

from __future__ import annotations

from termsift.plans.indexing_sql import DOCS_CTE, SELECT_TOP_TERMS, selection_sql, tokens_cte, with_ctes
from termsift.plans.vectors_sql import EMPTY_VECTOR, VECTOR_OF


def _str(name: str) -> str:
    return f"CASE WHEN json_type(line, '$.{name}') = 'VARCHAR' THEN json_extract_string(line, '$.{name}') END AS {name}"


PARSED_CTE = r"""
lines AS (SELECT (row_number() OVER ()) - 1 AS row_id, * FROM review_lines),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(line, '\s*') THEN 'blank'
         WHEN NOT coalesce(json_valid(line), false) THEN 'not_json'
         WHEN json_type(line) <> 'OBJECT' THEN 'not_json'
         WHEN coalesce(json_type(line, '$.reviewText'), '') <> 'VARCHAR' THEN 'missing_text'
         WHEN coalesce(json_type(line, '$.category'), '') <> 'VARCHAR' THEN 'missing_category'
    END AS reason
  FROM lines
),
valid AS (SELECT * FROM parsed WHERE reason IS NULL),
records AS (
  SELECT row_id, source_file, line_no, ingested_at, """ + ", ".join(
    [_str("reviewerID"), _str("asin"), _str("reviewerName"), _str("reviewText")]
) + r""",
    CASE WHEN json_type(line, '$.overall') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract(line, '$.overall') AS DOUBLE) END AS overall,
    """ + _str("summary") + r""",
    CASE WHEN json_type(line, '$.unixReviewTime') IN ('BIGINT', 'UBIGINT')
           THEN TRY_CAST(json_extract(line, '$.unixReviewTime') AS BIGINT)
         WHEN json_type(line, '$.unixReviewTime') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(line, '$.unixReviewTime'), '[0-9]+')
           THEN TRY_CAST(json_extract_string(line, '$.unixReviewTime') AS BIGINT)
    END AS unixReviewTime,
    """ + ", ".join([_str("reviewTime"), _str("category")]) + r"""
  FROM valid
)"""

RECORD_COLUMNS = "reviewerID, asin, reviewerName, reviewText, overall, summary, unixReviewTime, reviewTime, category"

INGEST_REVIEW_LINES = with_ctes(PARSED_CTE) + f"""
SELECT source_file, line_no, ingested_at, {RECORD_COLUMNS} FROM records"""

REVIEW_LINE_QUARANTINE = with_ctes(PARSED_CTE) + """
SELECT source_file, line_no, line, reason FROM parsed WHERE reason IS NOT NULL"""

FEED_LATE_ARRIVALS = with_ctes(PARSED_CTE) + """
SELECT source_file, line_no, asin, category, unixReviewTime, ingested_at,
       CAST(floor((epoch_us(ingested_at) - unixReviewTime * 1000000) / 86400000000.0) AS INTEGER) AS delay_days
FROM records
WHERE unixReviewTime IS NOT NULL
  AND floor((epoch_us(ingested_at) - unixReviewTime * 1000000) / 86400000000.0) > 7"""

DEDUPE_REVIEWS = "SELECT DISTINCT * FROM reviews"

REVIEW_UPSERT = with_ctes(PARSED_CTE) + f""",
complete AS (SELECT * FROM records WHERE asin IS NOT NULL AND unixReviewTime IS NOT NULL AND reviewerID IS NOT NULL),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY asin, unixReviewTime, reviewerID
                                 ORDER BY ingested_at DESC, source_file DESC, line_no DESC) AS rn
    FROM complete
  ) WHERE rn = 1
)
SELECT {RECORD_COLUMNS} FROM reviews r
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.asin = r.asin AND l.unixReviewTime = r.unixReviewTime
                                          AND l.reviewerID = r.reviewerID)
UNION ALL SELECT {RECORD_COLUMNS} FROM latest
UNION ALL SELECT {RECORD_COLUMNS} FROM records
  WHERE NOT (asin IS NOT NULL AND unixReviewTime IS NOT NULL AND reviewerID IS NOT NULL)"""

SCORE_NEW_REVIEWS = with_ctes(
    DOCS_CTE, tokens_cte(), PARSED_CTE,
    "feeddocs AS (SELECT row_id, source_file, line_no, reviewText AS text FROM records)",
    tokens_cte(docs="feeddocs", prefix="f_"),
) + """
SELECT d.source_file, d.line_no, t.term, t.tf, t.tf * ln(nn.n // dfs.df) AS tfidf
FROM f_tf t JOIN feeddocs d USING (row_id) JOIN dfs USING (term) CROSS JOIN nn WHERE 2 * dfs.df <= nn.n"""

# The corpus of index_upsert: review rows, then feed records with ids above 2**62.
COMBINED_DOCS_CTE = r"""
docs AS (
  SELECT (row_number() OVER ()) - 1 AS row_id, asin, unixReviewTime, reviewerID, category, reviewText AS text FROM reviews
  UNION ALL
  SELECT row_id + 4611686018427387904, asin, unixReviewTime, reviewerID, category, reviewText FROM records
),
keyed AS (
  SELECT *, concat_ws(';', coalesce(asin, CAST(row_id AS VARCHAR)),
                           coalesce(CAST(unixReviewTime AS VARCHAR), CAST(row_id AS VARCHAR)),
                           coalesce(reviewerID, CAST(row_id AS VARCHAR))) AS doc_key
  FROM docs
)"""

INDEX_UPSERT = with_ctes(PARSED_CTE, COMBINED_DOCS_CTE, tokens_cte()) + """,
postings AS (
  SELECT tf.row_id, tf.term, tf.tf, dfs.df, tf.tf * ln(nn.n // dfs.df) AS tfidf
  FROM tf JOIN dfs USING (term) CROSS JOIN nn WHERE 2 * dfs.df <= nn.n
),
lists AS (
  SELECT term, list(struct_pack(doc_key := doc_key, category := category, tf := tf, tfidf := tfidf)) AS postings
  FROM postings JOIN keyed USING (row_id) GROUP BY term
)
SELECT term, df, list_sort(coalesce(postings, [])) AS postings FROM dfs LEFT JOIN lists USING (term)"""

FEATURE_CHAIN_UPDATE = selection_sql(PARSED_CTE + "," + COMBINED_DOCS_CTE) + f""",
fullv AS (SELECT row_id, {VECTOR_OF} AS v FROM postings GROUP BY row_id),
selv AS (SELECT row_id, {VECTOR_OF} AS v FROM postings WHERE term IN (SELECT term FROM dict_compat) GROUP BY row_id)
SELECT source_file, line_no, coalesce(fullv.v, {EMPTY_VECTOR}) AS "full", coalesce(selv.v, {EMPTY_VECTOR}) AS selected
FROM records r LEFT JOIN fullv ON fullv.row_id = r.row_id + 4611686018427387904
LEFT JOIN selv ON selv.row_id = r.row_id + 4611686018427387904"""

SELECTION_REFRESH = f"""
WITH before AS ({SELECT_TOP_TERMS}),
after AS ({selection_sql(PARSED_CTE + "," + COMBINED_DOCS_CTE)}
  SELECT category, rank, term FROM top_compat
)
SELECT category, term, CASE WHEN b.rank IS NULL THEN 'added' ELSE 'dropped' END AS change, coalesce(a.rank, b.rank) AS rank
FROM before b FULL JOIN after a USING (category, term) WHERE b.rank IS NULL OR a.rank IS NULL"""
