"""DuckDB SQL for the queries on other schemas, computed from plaintext values."""

from petalvault.queries.terms_sql import (
    box_stats_sql,
    unpivot_finite_sql,
    histogram_sql,
)

PURCHASE_HISTOGRAM = histogram_sql(
    "SELECT value AS v FROM events WHERE event_type = 'purchase' AND isfinite(value)"
)

LINE_ITEM_BOX_PLOTS = box_stats_sql(
    unpivot_finite_sql(
        "SELECT * FROM lineitem WHERE l_returnflag IS NOT NULL",
        "l_returnflag",
        "l_quantity, l_extendedprice, l_discount, l_tax",
    ),
    "l_returnflag",
)

EVENTS = "SELECT event_id, ts, user_id, event_type, value, props FROM events"

DOCUMENTS_WITH_TOKEN_LENGTH = """
    SELECT doc_id, text, coalesce(4 * ((strlen(text) + 28 + 2) // 3), 0) AS token_chars
    FROM documents"""
