"""Shared settings and SQL fragments of the named queries.

Each reference SQL text states, for DuckDB over the lake tables registered as views,
what its query returns. Tests compare the Spark job with it.
"""

from __future__ import annotations

# The tracked account the single-account reports are about, and its label.
ACCOUNT_ID = "30718822"
ACCOUNT_LABEL = "harborline"

# The creation-date rule in SQL: the literal yyyy-MM-dd prefix when it is a real date
# followed by the end of the text or 'T'.
CREATED_DATE_SQL = (
    "CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}(T|$)') "
    "THEN CAST(try_strptime(substr(created_at, 1, 10), '%Y-%m-%d') AS DATE) END"
)

# The valid-creation-time rule in SQL: exact yyyy-MM-ddTHH:mm:ss.SSSZ naming a real instant.
VALID_CREATED_AT_SQL = (
    "(regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{3}Z') "
    "AND try_strptime(created_at, '%Y-%m-%dT%H:%M:%S.%gZ') IS NOT NULL)"
)
