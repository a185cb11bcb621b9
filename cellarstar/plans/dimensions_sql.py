"""Reference SQL (DuckDB dialect) for the customer-feed audit."""

from __future__ import annotations

_ROW = "struct_pack(a := customer_id, b := full_name, c := birth_date, d := city, e := state, f := zipcode)"

CUSTOMER_FEED_CONFLICTS_SQL = f"""
WITH r AS (
  SELECT *, trim(customer_id) AS id FROM (
    SELECT 'wholesale' AS feed, * FROM wholesale_customers
    UNION ALL SELECT 'retail' AS feed, * FROM retail_customers) u
  WHERE trim(customer_id) <> ''
),
agg AS (
  SELECT id, bool_or(feed = 'wholesale') AS in_wholesale, bool_or(feed = 'retail') AS in_retail,
         count(DISTINCT {_ROW}) AS distinct_rows, count(DISTINCT trim(full_name)) AS distinct_names
  FROM r GROUP BY id
),
per_feed AS (
  SELECT id, max(n) AS most FROM (SELECT id, feed, count(DISTINCT {_ROW}) AS n FROM r GROUP BY id, feed) x GROUP BY id
)
SELECT agg.id AS customer_id, in_wholesale, in_retail, distinct_rows, distinct_names
FROM agg JOIN per_feed ON agg.id = per_feed.id
WHERE (in_wholesale AND in_retail) OR most >= 2"""
