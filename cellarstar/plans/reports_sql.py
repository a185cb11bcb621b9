"""Reference SQL (DuckDB dialect) for the reports and audits.

Every query starts from the processed sales chain of :mod:`sales_sql`.
"""

from __future__ import annotations

from cellarstar.plans.calendar_sql import HOLIDAYS
from cellarstar.plans.sales_sql import SALES_CTES, sql_int
from cellarstar.plans.stock_sql import MOVES

REGION_NAME = (
    "(CASE WHEN region IS NULL OR lower(trim(region)) IN ('', 'n/a') THEN 'N/A' "
    "ELSE upper(substr(lower(trim(region)), 1, 1)) || substr(lower(trim(region)), 2) END)"
)

INVOICES = """
invoices AS (
  SELECT billing_id, min(sale_date) AS sale_date, count(*) AS line_count, sum(quantity) AS quantity,
         min(branch_id) AS branch_id, min(customer_id) AS customer_id,
         max(invoice_total) AS invoice_total, max(discount_pct) AS discount_pct,
         max(invoice_discount) AS invoice_discount, max(invoice_net) AS invoice_net
  FROM processed GROUP BY billing_id
)"""


def over_sales(select: str, *extra: str) -> str:
    """Sales chain, the invoice CTE and ``extra`` CTEs, then ``select``."""
    return "WITH " + ",".join([SALES_CTES, INVOICES, *extra]) + "\n" + select


MONTHLY_SALES_BY_REGION_SQL = over_sales(
    f"""SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month_start, {REGION_NAME} AS region_name,
       count(DISTINCT billing_id) AS invoices, sum(quantity) AS quantity,
       CAST(sum(litres) AS DECIMAL(18,2)) AS litres, CAST(sum(gross_amount) AS DECIMAL(18,2)) AS gross_amount
FROM processed GROUP BY 1, 2"""
)

YEARLY_NET_BY_BRANCH_SQL = over_sales(
    """SELECT CAST(year(sale_date) AS INTEGER) AS year,
       CASE branch_id WHEN 1 THEN 'Retail' WHEN 2 THEN 'Wholesale' ELSE 'N/A' END AS branch_type,
       count(*) AS invoices, count(*) FILTER (WHERE discount_pct > 0) AS discounted_invoices,
       CAST(sum(invoice_total) AS DECIMAL(28,2)) AS invoice_total,
       CAST(sum(invoice_discount) AS DECIMAL(28,2)) AS invoice_discount,
       CAST(sum(invoice_net) AS DECIMAL(28,2)) AS invoice_net
FROM invoices GROUP BY 1, 2"""
)

TOP_PRODUCTS_BY_LITRES_SQL = over_sales(
    """SELECT year, rank, product_id, litres, quantity FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY litres DESC, product_id) AS INTEGER) AS rank
  FROM (SELECT CAST(year(sale_date) AS INTEGER) AS year, product_id,
               CAST(sum(litres) AS DECIMAL(28,2)) AS litres, sum(quantity) AS quantity
        FROM processed GROUP BY 1, 2) per
) r WHERE rank <= 10"""
)

TOP_EMPLOYEES_BY_GROSS_SQL = over_sales(
    """SELECT year, rank, employee_id, gross_amount, invoices FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY gross_amount DESC, employee_id) AS INTEGER) AS rank
  FROM (SELECT CAST(year(sale_date) AS INTEGER) AS year, employee_id,
               CAST(sum(gross_amount) AS DECIMAL(28,2)) AS gross_amount, count(DISTINCT billing_id) AS invoices
        FROM processed WHERE employee_id IS NOT NULL GROUP BY 1, 2) per
) r WHERE rank <= 5"""
)

HOLIDAY_VS_REGULAR_SALES_SQL = over_sales(
    """SELECT CAST(year(p.sale_date) AS INTEGER) AS year, hd.holiday_date IS NOT NULL AS is_holiday,
       count(DISTINCT p.sale_date) AS sales_days,
       CAST(sum(p.gross_amount) AS DECIMAL(28,2)) AS gross_amount, CAST(sum(p.litres) AS DECIMAL(28,2)) AS litres,
       CAST(sum(p.gross_amount) AS DOUBLE) / count(DISTINCT p.sale_date) AS gross_per_day
FROM processed p LEFT JOIN hd ON hd.holiday_date = p.sale_date
WHERE p.sale_date BETWEEN DATE '2000-01-01' AND DATE '2099-12-31'
GROUP BY 1, 2""",
    HOLIDAYS,
)

WEEKEND_SALES_SHARE_SQL = over_sales(
    """SELECT year, weekend_gross, total_gross,
       CASE WHEN total_gross = 0 THEN NULL ELSE CAST(weekend_gross AS DOUBLE) / CAST(total_gross AS DOUBLE) END
         AS weekend_share
FROM (SELECT CAST(year(sale_date) AS INTEGER) AS year,
             CAST(coalesce(sum(gross_amount) FILTER (WHERE dayofweek(sale_date) IN (0, 6)), 0) AS DECIMAL(28,2))
               AS weekend_gross,
             CAST(sum(gross_amount) AS DECIMAL(28,2)) AS total_gross
      FROM processed GROUP BY 1) y"""
)

DISCOUNT_COST_BY_MONTH_SQL = over_sales(
    """SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month_start, discount_pct, count(*) AS invoices,
       CAST(sum(invoice_total) AS DECIMAL(28,2)) AS invoice_total,
       CAST(sum(invoice_discount) AS DECIMAL(28,2)) AS invoice_discount
FROM invoices WHERE discount_pct > 0 GROUP BY 1, 2"""
)

CUSTOMER_PURCHASE_SUMMARY_SQL = over_sales(
    """SELECT l.customer_id, first_sale, last_sale, invoices, quantity, gross_amount, invoice_net FROM
 (SELECT customer_id, min(sale_date) AS first_sale, max(sale_date) AS last_sale,
         count(DISTINCT billing_id) AS invoices, sum(quantity) AS quantity,
         CAST(sum(gross_amount) AS DECIMAL(28,2)) AS gross_amount
  FROM processed WHERE customer_id IS NOT NULL GROUP BY customer_id) l
JOIN
 (SELECT customer_id, CAST(sum(net) AS DECIMAL(28,2)) AS invoice_net
  FROM (SELECT customer_id, billing_id, max(invoice_net) AS net FROM processed
        WHERE customer_id IS NOT NULL GROUP BY 1, 2) x GROUP BY customer_id) n
ON l.customer_id = n.customer_id"""
)

NEW_CUSTOMERS_BY_MONTH_SQL = over_sales(
    """SELECT f.month_start, count(*) AS new_customers, CAST(sum(g.gross) AS DECIMAL(28,2)) AS first_month_gross
FROM (SELECT customer_id, CAST(date_trunc('month', min(sale_date)) AS DATE) AS month_start
      FROM processed WHERE customer_id IS NOT NULL GROUP BY customer_id) f
JOIN (SELECT customer_id, CAST(date_trunc('month', sale_date) AS DATE) AS month_start, sum(gross_amount) AS gross
      FROM processed WHERE customer_id IS NOT NULL GROUP BY 1, 2) g
  ON f.customer_id = g.customer_id AND f.month_start = g.month_start
GROUP BY f.month_start"""
)

REGION_YEAR_OVER_YEAR_SQL = over_sales(
    f"""SELECT a.region_name, a.year, a.gross_amount, b.gross_amount AS previous_gross,
       CASE WHEN b.gross_amount IS NULL OR b.gross_amount = 0 THEN NULL
            ELSE CAST(a.gross_amount AS DOUBLE) / CAST(b.gross_amount AS DOUBLE) - 1 END AS growth
FROM (SELECT {REGION_NAME} AS region_name, CAST(year(sale_date) AS INTEGER) AS year,
             CAST(sum(gross_amount) AS DECIMAL(28,2)) AS gross_amount FROM processed GROUP BY 1, 2) a
LEFT JOIN (SELECT {REGION_NAME} AS region_name, CAST(year(sale_date) AS INTEGER) AS year,
             CAST(sum(gross_amount) AS DECIMAL(28,2)) AS gross_amount FROM processed GROUP BY 1, 2) b
  ON a.region_name = b.region_name AND b.year = a.year - 1"""
)

LITRES_BY_CAPACITY_YEAR_SQL = over_sales(
    """SELECT CAST(year(p.sale_date) AS INTEGER) AS year, CAST(coalesce(c.capacity_ml, 0) AS INTEGER) AS capacity_ml,
       sum(p.quantity) AS quantity, CAST(sum(p.litres) AS DECIMAL(28,2)) AS litres
FROM processed p LEFT JOIN (SELECT product_id, max(capacity_ml) AS capacity_ml FROM cap GROUP BY 1) c
  ON p.product_id = c.product_id
GROUP BY 1, 2"""
)

STOCK_SALES_RECONCILIATION_SQL = over_sales(
    """SELECT coalesce(s.product_id, i.product_id) AS product_id, coalesce(s.month_start, i.month_start) AS month_start,
       CAST(coalesce(s.sold, 0) AS BIGINT) AS sold, CAST(coalesce(i.issued, 0) AS DECIMAL(28,2)) AS issued,
       CAST(coalesce(i.issued, 0) - coalesce(s.sold, 0) AS DECIMAL(28,2)) AS gap
FROM (SELECT product_id, CAST(date_trunc('month', sale_date) AS DATE) AS month_start, sum(quantity) AS sold
      FROM processed GROUP BY 1, 2) s
FULL JOIN (SELECT product_id, CAST(date_trunc('month', stock_date) AS DATE) AS month_start,
                  sum(CASE WHEN variation < 0 THEN -variation END) AS issued
           FROM mv GROUP BY 1, 2) i
  ON s.product_id = i.product_id AND s.month_start = i.month_start""",
    MOVES,
)

CHECK_SALES_FACT_KEY_SQL = over_sales(
    """SELECT billing_id, product_id, count(*) AS rows, count(DISTINCT customer_id) AS customers
FROM processed GROUP BY billing_id, product_id
HAVING count(*) > 1 OR billing_id IS NULL OR product_id IS NULL"""
)

BILLING_ORPHANS_SQL = """
WITH h AS (SELECT billing_id, count(*) AS n FROM billing_headers WHERE billing_id IS NOT NULL GROUP BY 1),
     l AS (SELECT billing_id, count(*) AS n, sum(quantity) AS q FROM billing_lines WHERE billing_id IS NOT NULL GROUP BY 1)
SELECT h.billing_id, 'no_lines' AS side, h.n AS rows, CAST(NULL AS BIGINT) AS quantity
FROM h WHERE h.billing_id NOT IN (SELECT billing_id FROM l)
UNION ALL
SELECT l.billing_id, 'no_header' AS side, l.n AS rows, l.q AS quantity
FROM l WHERE l.billing_id NOT IN (SELECT billing_id FROM h)"""

STAGING_DUPLICATE_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS total_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows"
    for t in (
        "billing_headers billing_lines billing_history price_list discount_rules wholesale_customers "
        "retail_customers staff holiday_sheet product_file region_file stock_moves"
    ).split()
)

UNPRICED_SALES_LINES_SQL = (
    "WITH "
    + SALES_CTES
    + """,
gov AS (
  SELECT m.billing_id, m.product_id, m.sold_at, m.quantity,
         (SELECT arg_max(struct_pack(price := p.price, has := p.has_price), p.valid_from) FROM pts p
          WHERE p.product_id = m.product_id AND p.valid_from <= m.sold_at) AS g
  FROM merged m WHERE m.billing_id IS NOT NULL AND m.sold_at IS NOT NULL
)
SELECT product_id,
       count(*) FILTER (WHERE g IS NULL) AS before_first_price,
       count(*) FILTER (WHERE g IS NOT NULL AND NOT g.has) AS bad_price,
       count(*) FILTER (WHERE g IS NOT NULL AND g.has) AS zero_price,
       sum(quantity) AS quantity
FROM gov WHERE g IS NULL OR g.price = 0
GROUP BY product_id"""
)

UNMATCHED_SALES_REFERENCES_SQL = (
    "WITH "
    + SALES_CTES
    + f""",
lines AS (SELECT * FROM merged WHERE billing_id IS NOT NULL AND sold_at IS NOT NULL),
kp AS (SELECT DISTINCT {sql_int('product_code')} AS id FROM product_file),
kc AS (SELECT DISTINCT {sql_int('customer_id')} AS id FROM
       (SELECT customer_id FROM wholesale_customers UNION ALL SELECT customer_id FROM retail_customers)),
ke AS (SELECT DISTINCT {sql_int('employee_id')} AS id FROM staff)
SELECT 'product' AS kind, product_id AS id, count(*) AS lines, sum(quantity) AS quantity
FROM lines WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM kp WHERE id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'customer', customer_id, count(*), sum(quantity)
FROM lines WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM kc WHERE id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'employee', employee_id, count(*), sum(quantity)
FROM lines WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT id FROM ke WHERE id IS NOT NULL) GROUP BY 2"""
)


CUSTOMER_TYPES = """
types AS (
  SELECT id AS customer_id, CASE WHEN bool_or(feed = 'wholesale') THEN 'Wholesale' ELSE 'Retail' END AS customer_type
  FROM (SELECT 'wholesale' AS feed, trim(customer_id) AS id FROM wholesale_customers
        UNION ALL SELECT 'retail' AS feed, trim(customer_id) AS id FROM retail_customers) f
  WHERE id <> ''
  GROUP BY id
)"""

BASKET_BY_CUSTOMER_TYPE_SQL = over_sales(
    """SELECT CAST(year(i.sale_date) AS INTEGER) AS year, coalesce(t.customer_type, 'Unknown') AS customer_type,
       count(*) AS invoices, avg(CAST(i.line_count AS DOUBLE)) AS avg_lines,
       avg(CAST(i.quantity AS DOUBLE)) AS avg_quantity, avg(CAST(i.invoice_total AS DOUBLE)) AS avg_total
FROM invoices i LEFT JOIN types t ON i.customer_id = t.customer_id
GROUP BY 1, 2""",
    CUSTOMER_TYPES,
)

PRODUCTS_BOUGHT_TOGETHER_SQL = over_sales(
    """SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS invoices,
       count(*) / any_value(na.n) AS share_of_a, count(*) / any_value(nb.n) AS share_of_b,
       (count(*) / any_value(na.n)) / (any_value(nb.n) / (SELECT count(DISTINCT billing_id) FROM held)) AS lift
FROM held a JOIN held b ON a.billing_id = b.billing_id AND a.product_id < b.product_id
JOIN sold na ON na.product_id = a.product_id JOIN sold nb ON nb.product_id = b.product_id
GROUP BY 1, 2""",
    "held AS (SELECT DISTINCT billing_id, product_id FROM merged WHERE billing_id IS NOT NULL AND sold_at IS NOT NULL)",
    "sold AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id)",
)

DIM_BRANCH_SQL = """
WITH members AS (SELECT * FROM (VALUES (-1, -1, 'N/A'), (1, 1, 'Retail'), (2, 2, 'Wholesale')) v(branch_key, branch_id, branch_type)),
feed AS (SELECT branch_id FROM billing_headers UNION ALL SELECT NULL FROM billing_history)
SELECT *, (SELECT count(*) FROM feed WHERE CASE WHEN feed.branch_id IN (1, 2) THEN feed.branch_id ELSE -1 END = m.branch_id) AS sales_rows,
       CASE WHEN branch_id = -1 THEN (SELECT count(DISTINCT branch_id) FROM feed WHERE branch_id NOT IN (-1, 1, 2)) ELSE 0 END AS unmatched_ids
FROM members m"""
