"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs.

A stream that has read the whole feed must equal these batch answers over
the valid feed records.
"""

from __future__ import annotations

from termsift.plans.feed_sql import INGEST_REVIEW_LINES, PARSED_CTE, RECORD_COLUMNS
from termsift.plans.indexing_sql import selection_sql, tokens_cte, with_ctes

_FEED_DOCS = PARSED_CTE + """,
docs AS (SELECT row_id, source_file, line_no, category, reviewText AS text FROM records)"""

STREAM_REVIEW_INGEST = INGEST_REVIEW_LINES

STREAM_DOCUMENT_FREQUENCY = with_ctes(_FEED_DOCS, tokens_cte()) + "\nSELECT term, df FROM dfs"

STREAM_CATEGORY_TERM_COUNTS = with_ctes(_FEED_DOCS, tokens_cte()) + """
SELECT category, term, count(*) AS a FROM tf JOIN docs USING (row_id) GROUP BY category, term"""

STREAM_DAILY_CATEGORY_COUNTS = with_ctes(PARSED_CTE) + """
SELECT category, CAST(to_timestamp(unixReviewTime) AS DATE) AS day, count(*) AS reviews
FROM records
WHERE unixReviewTime IS NOT NULL AND epoch_us(ingested_at) - unixReviewTime * 1000000 <= 604800000000
GROUP BY 1, 2"""

STREAM_DEDUPE_REVIEWS = with_ctes(PARSED_CTE) + f"""
SELECT source_file, line_no, ingested_at, {RECORD_COLUMNS} FROM (
  SELECT r.*, row_number() OVER (PARTITION BY v.line ORDER BY r.ingested_at, r.source_file, r.line_no) AS rn
  FROM records r JOIN valid v USING (row_id)
) WHERE rn = 1"""

STREAM_TFIDF_SNAPSHOT = selection_sql(_FEED_DOCS) + """
SELECT source_file, line_no, category, term, tf, df, tfidf FROM postings JOIN docs USING (row_id)"""

STREAM_TOP_TERMS = selection_sql(_FEED_DOCS) + """
SELECT category, rank, term, chi2 FROM top_textbook"""
