"""Reference SQL (DuckDB dialect) for the customer and product analyses."""

from __future__ import annotations

from cellarstar.plans.reports_sql import CUSTOMER_PURCHASE_SUMMARY_SQL, over_sales
from cellarstar.plans.sales_sql import PRICES, sql_int
from cellarstar.plans.stock_sql import MOVES

CUSTOMER_RETENTION_SQL = over_sales(
    """SELECT f.cohort_month,
       CAST(date_diff('month', f.cohort_month, date_trunc('month', p.sale_date)) AS INTEGER) AS month_number,
       any_value(s.n) AS cohort_size, count(DISTINCT p.customer_id) AS active_customers,
       count(DISTINCT p.customer_id) / any_value(s.n) AS retention,
       CAST(coalesce(sum(p.gross_amount), 0) AS DECIMAL(28,2)) AS gross_amount
FROM processed p JOIN firsts f USING (customer_id)
JOIN (SELECT cohort_month, count(*) AS n FROM firsts GROUP BY 1) s ON s.cohort_month = f.cohort_month
GROUP BY 1, 2""",
    """
firsts AS (
  SELECT customer_id, CAST(date_trunc('month', min(sale_date)) AS DATE) AS cohort_month
  FROM processed WHERE customer_id IS NOT NULL GROUP BY customer_id
)""",
)

# rank() - 1 is the number of customers with a strictly lower value.
CUSTOMER_VALUE_SCORES_SQL = f"""
WITH customers AS (
  SELECT customer_id, last_sale, invoices, coalesce(invoice_net, 0) AS invoice_net FROM ({CUSTOMER_PURCHASE_SUMMARY_SQL}) s
)
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_sale) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY invoices) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY invoice_net) - 1) // count(*) OVER () AS INTEGER) AS value_score
FROM customers"""

REVENUE_CHANGE_DRIVERS_SQL = over_sales(
    """SELECT product_id, year, quantity, previous_quantity, gross_amount, previous_gross,
       CAST(base - previous_gross AS DECIMAL(28,2)) AS volume_effect, CAST(gross_amount - base AS DECIMAL(28,2)) AS price_effect
FROM (SELECT *, CASE WHEN previous_quantity = 0 THEN gross_amount ELSE CAST(
        (CAST(previous_gross * 100 AS HUGEINT) * quantity * 2 + previous_quantity) // (2 * previous_quantity) AS DECIMAL(28,0)) / 100
      END::DECIMAL(28,2) AS base FROM paired) b""",
    """
yearly AS (
  SELECT product_id, CAST(year(sale_date) AS INTEGER) AS year, CAST(coalesce(sum(quantity), 0) AS HUGEINT) AS quantity,
         CAST(coalesce(sum(gross_amount), 0) AS DECIMAL(28,2)) AS gross_amount
  FROM processed GROUP BY 1, 2
)""",
    """
paired AS (
  SELECT coalesce(a.product_id, b.product_id) AS product_id, coalesce(a.year, b.year + 1) AS year,
         coalesce(a.quantity, 0) AS quantity, coalesce(b.quantity, 0) AS previous_quantity,
         coalesce(a.gross_amount, 0) AS gross_amount, coalesce(b.gross_amount, 0) AS previous_gross
  FROM yearly a FULL JOIN yearly b ON a.product_id = b.product_id AND a.year = b.year + 1
  WHERE coalesce(a.year, b.year + 1) > (SELECT min(year) FROM yearly)
    AND coalesce(a.year, b.year + 1) <= (SELECT max(year) FROM yearly)
)""",
)

MONTH_END_STOCK_VALUE_SQL = (
    f"WITH {MOVES},{PRICES},"
    + f"""
fact AS (
  SELECT product_id, stock_date, closing_stock FROM ds
  WHERE stock_date BETWEEN DATE '2000-01-01' AND DATE '2099-12-31' AND max_variation IS NOT NULL AND closing_stock IS NOT NULL
    AND product_id IN (SELECT {sql_int('product_code')} FROM product_file)
),
months AS (
  SELECT product_id, CAST(unnest(generate_series(date_trunc('month', min(stock_date)),
         (SELECT date_trunc('month', max(stock_date)) FROM fact), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM fact GROUP BY product_id
),
valued AS (
  SELECT product_id, last_day(month) AS month_end,
         (SELECT arg_max(closing_stock, stock_date) FROM fact f
          WHERE f.product_id = m.product_id AND f.stock_date <= last_day(m.month)) AS stock,
         CAST(coalesce((SELECT arg_max(price, valid_from) FROM pts p
                        WHERE p.product_id = m.product_id AND p.valid_from < m.month + INTERVAL 1 MONTH), 0) AS DECIMAL(18,2)) AS unit_price
  FROM months m
)
SELECT *, CAST(round(stock * unit_price, 2) AS DECIMAL(28,2)) AS stock_value FROM valued"""
)
