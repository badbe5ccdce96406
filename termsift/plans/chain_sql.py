"""Reference SQL (DuckDB dialect) for the records of a whole chain run."""

from __future__ import annotations

from termsift.plans.indexing_sql import SELECTION

FEATURE_CHAIN_RECORDS = SELECTION + """
SELECT 'index' AS output, count(*) AS records FROM dfs
UNION ALL SELECT 'top_terms', count(*) FROM top_compat
UNION ALL SELECT 'dictionary', count(*) FROM dict_compat
UNION ALL SELECT 'filtered_index', count(DISTINCT term) FROM postings WHERE term IN (SELECT term FROM dict_compat)
UNION ALL SELECT 'full_vectors', count(DISTINCT row_id) FROM postings
UNION ALL SELECT 'selected_vectors', count(DISTINCT row_id) FROM postings WHERE term IN (SELECT term FROM dict_compat)"""
