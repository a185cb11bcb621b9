"""Reference SQL (DuckDB dialect) for the staging extraction summaries."""

from __future__ import annotations

STAGE_CURRENT_BILLING_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, count(*) AS staged_rows,
       count(*) FILTER (WHERE billing_id IS NULL) AS null_billing_ids,
       count(DISTINCT billing_id) AS distinct_billing_ids
FROM {t}"""
    for t in ("billing_headers", "billing_lines")
)

STAGE_BILLING_HISTORY_SQL = """
SELECT count(*) AS staged_rows, count(*) FILTER (WHERE billing_id IS NULL) AS null_billing_ids,
       min(sold_at) AS min_sold_at, max(sold_at) AS max_sold_at
FROM billing_history"""

STAGE_PRICE_AND_DISCOUNT_FEEDS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS staged_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) d) AS distinct_rows"""
    for t in ("price_list", "discount_rules")
)
