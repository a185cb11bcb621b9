"""Reference SQL (DuckDB dialect) for the stock jobs.

The running balance here is one window per product over raw movements, the
direct definition; the Spark job computes it in two levels to spread a hot
product, so the two implementations check each other.
"""

from __future__ import annotations

MOVES = """
mv AS (
  SELECT CAST(trim(product_code) AS BIGINT) AS product_id,
         CAST(strptime(substr(trim(moved_at), 1, 10), '%m/%d/%Y') AS DATE) AS stock_date,
         CAST(variation AS DECIMAL(18,2)) AS variation
  FROM stock_moves
),
dm AS (
  SELECT product_id, stock_date, max(variation) AS mx, sum(variation) AS net,
         sum(CASE WHEN variation > 0 THEN variation END) AS rec,
         sum(CASE WHEN variation < 0 THEN variation END) AS iss,
         count(variation) AS moves
  FROM mv GROUP BY product_id, stock_date
),
ds AS (
  SELECT product_id, stock_date, CAST(mx AS DECIMAL(18,2)) AS max_variation, rec, iss, moves,
         CAST(sum(net) OVER (PARTITION BY product_id ORDER BY stock_date NULLS FIRST
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS closing_stock
  FROM dm
)"""


def with_stock(select: str) -> str:
    return "WITH " + MOVES + "\n" + select


DAILY_STOCK_SQL = with_stock("SELECT stock_date, product_id, max_variation, closing_stock FROM ds")

RUNNING_STOCK_SQL = with_stock(
    """SELECT product_id, stock_date, variation,
       CAST(sum(variation) OVER (PARTITION BY product_id ORDER BY stock_date NULLS FIRST, variation NULLS FIRST
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS running_balance
FROM mv"""
)

STOCK_ON_DATE_SQL = with_stock(
    """SELECT product_id, max(stock_date) AS last_move_date, arg_max(closing_stock, stock_date) AS stock
FROM ds WHERE stock_date <= DATE '2015-06-30' GROUP BY product_id"""
)

NEGATIVE_STOCK_DAYS_SQL = with_stock(
    """SELECT product_id, count(*) AS negative_days, min(stock_date) AS first_negative_date,
       min(closing_stock) AS lowest_stock
FROM ds WHERE closing_stock < 0 GROUP BY product_id"""
)

MONTHLY_STOCK_FLOW_SQL = with_stock(
    """SELECT product_id, CAST(date_trunc('month', stock_date) AS DATE) AS month_start,
       CAST(coalesce(sum(rec), 0) AS DECIMAL(18,2)) AS receipts,
       CAST(coalesce(sum(iss), 0) AS DECIMAL(18,2)) AS issues,
       CAST(coalesce(sum(rec), 0) + coalesce(sum(iss), 0) AS DECIMAL(18,2)) AS net_change,
       sum(moves) AS moves,
       arg_max(closing_stock, coalesce(stock_date, DATE '0001-01-01')) AS month_end_stock
FROM ds GROUP BY product_id, date_trunc('month', stock_date)"""
)
