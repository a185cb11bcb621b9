"""Reference SQL (DuckDB dialect) for the sales jobs, written independently of the Spark plans.

Each constant is a complete query over the staging tables registered as views
under their own names.  Tests run them in DuckDB and compare with the Spark
jobs.  The pricing lookup here is a brute-force correlated subquery, not an
interval join, so the two implementations share no logic.
"""

from __future__ import annotations


def sql_int(x: str) -> str:
    """Trimmed digit string to BIGINT, else NULL."""
    return f"(CASE WHEN regexp_full_match(trim({x}), '[0-9]+') THEN TRY_CAST(trim({x}) AS BIGINT) END)"


def sql_dec(x: str, p: int = 18, s: int = 2) -> str:
    """Trimmed decimal text rounded half away from zero, else NULL."""
    pattern = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)"
    return (
        f"(CASE WHEN regexp_full_match(trim({x}), '{pattern}') "
        f"THEN TRY_CAST(round(TRY_CAST(trim({x}) AS DECIMAL(38,10)), {s}) AS DECIMAL({p},{s})) END)"
    )


def sql_ts(x: str, t_sep: bool = False, us_time: bool = True) -> str:
    """Trimmed text in the accepted layouts to TIMESTAMP, else NULL."""
    t = f"trim({x})"
    arms = [
        ("[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"),
        ("[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", "%Y-%m-%d %H:%M:%S"),
        ("[0-9]{2}/[0-9]{2}/[0-9]{4}", "%m/%d/%Y"),
        ("[0-9]{8}", "%Y%m%d"),
    ]
    if us_time:
        arms.append(("[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}", "%m/%d/%Y %H:%M:%S"))
    if t_sep:
        arms.append(("[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}", "%Y-%m-%dT%H:%M:%S"))
    body = " ".join(f"WHEN regexp_full_match({t}, '{p}') THEN try_strptime({t}, '{f}')" for p, f in arms)
    return f"(CASE {body} END)"



CAPACITY_CASE = (
    "CASE upper(trim(presentation)) WHEN '1 LITER' THEN 1000 WHEN '2 LITER' THEN 2000 "
    "WHEN '670 CM3' THEN 670 WHEN '330 CM3 CAN' THEN 330 WHEN '500 CM3 CAN' THEN 500 ELSE 0 END"
)

HISTORY_ROWS = """
hist AS (
  SELECT billing_id, sold_at, customer_id, employee_id, product_id,
         CAST(quantity AS BIGINT) AS quantity, -1 AS branch_id, 'N/A' AS region
  FROM billing_history WHERE product_id IS NOT NULL
)"""

CURRENT_ROWS = """
cur_raw AS (
  SELECT h.billing_id, h.sold_at, h.customer_id, h.employee_id, l.product_id,
         CAST(l.quantity AS BIGINT) AS quantity, h.branch_id, h.region AS raw_region
  FROM billing_headers h JOIN billing_lines l ON h.billing_id = l.billing_id
  WHERE l.product_id IS NOT NULL
),
cur AS (
  SELECT billing_id, sold_at, customer_id, employee_id, product_id, quantity, branch_id,
         CASE WHEN upper(raw_region) = 'NORTH' THEN 'Central' ELSE raw_region END AS region
  FROM cur_raw
)"""

MERGED = """
merged AS (
  SELECT billing_id, customer_id, employee_id, product_id,
         min(sold_at) AS sold_at, sum(quantity) AS quantity, min(branch_id) AS branch_id,
         min(CASE WHEN region IS NOT NULL THEN struct_pack(k := lower(rtrim(region)), v := region) END).v AS region
  FROM (SELECT * FROM hist UNION ALL SELECT * FROM cur) u
  GROUP BY billing_id, customer_id, employee_id, product_id
)"""

PRICES = f"""
pl AS (
  SELECT {sql_int('product_id')} AS product_id, {sql_ts('valid_from')} AS valid_from,
         {sql_dec('price')} AS price, price AS raw_price
  FROM price_list
),
pts AS (
  SELECT product_id, valid_from, CAST(coalesce(max(price), 0) AS DECIMAL(18,2)) AS price,
         max(price) IS NOT NULL AS has_price, count(DISTINCT raw_price) AS tied_rows
  FROM pl WHERE product_id IS NOT NULL AND valid_from IS NOT NULL
  GROUP BY product_id, valid_from
)"""

PRICED = """
priced AS (
  SELECT m.*,
         CAST(coalesce((SELECT arg_max(p.price, p.valid_from) FROM pts p
                        WHERE p.product_id = m.product_id AND p.valid_from <= m.sold_at), 0)
              AS DECIMAL(18,2)) AS unit_price
  FROM merged m
),
priced2 AS (
  SELECT *, CAST(round(quantity * unit_price, 2) AS DECIMAL(18,2)) AS gross_amount FROM priced
)"""

TOTALS = """
totals AS (
  SELECT billing_id, min(sold_at) AS invoice_date, CAST(sum(gross_amount) AS DECIMAL(18,2)) AS invoice_total
  FROM priced2 WHERE billing_id IS NOT NULL GROUP BY billing_id
)"""

RULES = f"""
rules AS (
  SELECT {sql_ts('valid_from')} AS vf, {sql_ts('valid_until')} AS vu, valid_until IS NULL AS open_ended,
         {sql_dec('min_total')} AS min_total, {sql_dec('percentage', 5, 2)} AS pct
  FROM discount_rules
),
disc AS (
  SELECT t.billing_id, t.invoice_date, t.invoice_total,
         CAST(coalesce(max(r.pct), 0) AS DECIMAL(5,2)) AS discount_pct
  FROM totals t LEFT JOIN rules r
    ON t.invoice_date >= r.vf AND (r.open_ended OR t.invoice_date <= r.vu) AND t.invoice_total >= r.min_total
  GROUP BY t.billing_id, t.invoice_date, t.invoice_total
),
inv AS (
  SELECT billing_id, invoice_date, invoice_total, discount_pct,
         CAST(round(invoice_total * discount_pct * 0.01, 2) AS DECIMAL(18,2)) AS invoice_discount,
         CAST(round(invoice_total * (100 - discount_pct) * 0.01, 2) AS DECIMAL(18,2)) AS invoice_net
  FROM disc
)"""

CAPACITY = f"""
cap AS (
  SELECT {sql_int('product_code')} AS product_id, presentation, CAST({CAPACITY_CASE} AS INTEGER) AS capacity_ml
  FROM product_file WHERE {sql_int('product_code')} IS NOT NULL
)"""

PROCESSED = """
processed AS (
  SELECT CAST(p.sold_at AS DATE) AS sale_date, p.billing_id,
         CAST(p.customer_id AS VARCHAR) AS customer_id, CAST(p.employee_id AS VARCHAR) AS employee_id,
         p.product_id, CAST(p.branch_id AS INTEGER) AS branch_id, p.region, CAST(p.quantity AS BIGINT) AS quantity,
         CAST(round(p.quantity * coalesce(c.capacity_ml, 0) * 0.001, 2) AS DECIMAL(18,2)) AS litres,
         p.gross_amount, i.invoice_total, i.discount_pct, i.invoice_discount, i.invoice_net
  FROM priced2 p JOIN inv i ON p.billing_id = i.billing_id
  LEFT JOIN cap c ON p.product_id = c.product_id
  WHERE p.sold_at IS NOT NULL
)"""

SALES_CTES = ",".join([HISTORY_ROWS, CURRENT_ROWS, MERGED, PRICES, PRICED, TOTALS, RULES, CAPACITY, PROCESSED])


def with_sales(select: str) -> str:
    """A full query: the sales CTE chain followed by ``select``."""
    return "WITH " + SALES_CTES + "\n" + select


HISTORY_LINES_SQL = (
    "WITH "
    + HISTORY_ROWS
    + """
SELECT billing_id, sold_at, customer_id, employee_id, product_id, sum(quantity) AS quantity,
       -1 AS branch_id, 'N/A' AS region
FROM hist GROUP BY billing_id, sold_at, customer_id, employee_id, product_id"""
)

CURRENT_LINES_SQL = (
    "WITH "
    + CURRENT_ROWS
    + """
SELECT billing_id, sold_at, customer_id, employee_id, product_id, sum(quantity) AS quantity, branch_id,
       CASE WHEN upper(raw_region) = 'NORTH' THEN 'Central' ELSE raw_region END AS region
FROM cur_raw GROUP BY billing_id, sold_at, customer_id, employee_id, product_id, branch_id, raw_region"""
)

MERGED_SALES_LINES_SQL = (
    "WITH "
    + ",".join([HISTORY_ROWS, CURRENT_ROWS, MERGED])
    + "\nSELECT billing_id, customer_id, employee_id, product_id, sold_at, quantity, branch_id, region FROM merged"
)

PRICED_LINES_SQL = with_sales(
    "SELECT billing_id, customer_id, employee_id, product_id, sold_at, quantity, unit_price, gross_amount FROM priced2"
)

INVOICE_TOTALS_SQL = with_sales("SELECT billing_id, invoice_date, invoice_total FROM totals")

INVOICE_DISCOUNTS_SQL = with_sales(
    "SELECT billing_id, invoice_date, invoice_total, discount_pct, invoice_discount, invoice_net FROM inv"
)

PRODUCT_CAPACITY_SQL = "WITH " + CAPACITY + "\nSELECT product_id, presentation, capacity_ml FROM cap"

PROCESSED_SALES_SQL = with_sales("SELECT * FROM processed")

PRICE_INTERVALS_SQL = (
    "WITH "
    + PRICES
    + """
SELECT product_id, valid_from,
       lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to,
       price, tied_rows
FROM pts"""
)

INVOICE_SUMMARY_SQL = with_sales(
    """SELECT billing_id, min(sale_date) AS sale_date, count(*) AS line_count, sum(quantity) AS quantity,
       CAST(sum(litres) AS DECIMAL(18,2)) AS litres, CAST(sum(gross_amount) AS DECIMAL(18,2)) AS gross_amount,
       max(invoice_total) AS invoice_total, max(discount_pct) AS discount_pct,
       max(invoice_discount) AS invoice_discount, max(invoice_net) AS invoice_net
FROM processed GROUP BY billing_id"""
)

LINES_IN_BOTH_SYSTEMS_SQL = (
    "WITH "
    + ",".join([HISTORY_ROWS, CURRENT_ROWS])
    + """,
h AS (SELECT billing_id, customer_id, employee_id, product_id, sum(quantity) AS q, min(sold_at) AS t
      FROM hist GROUP BY ALL),
c AS (SELECT billing_id, customer_id, employee_id, product_id, sum(quantity) AS q, min(sold_at) AS t
      FROM cur GROUP BY ALL)
SELECT h.billing_id, h.customer_id, h.employee_id, h.product_id,
       h.q AS history_quantity, c.q AS current_quantity, h.t AS history_sold_at, c.t AS current_sold_at
FROM h JOIN c ON h.billing_id IS NOT DISTINCT FROM c.billing_id
  AND h.customer_id IS NOT DISTINCT FROM c.customer_id
  AND h.employee_id IS NOT DISTINCT FROM c.employee_id
  AND h.product_id IS NOT DISTINCT FROM c.product_id"""
)

PARSE_PRICE_LIST_SQL = f"""
SELECT pid AS product_id, vf AS valid_from, pr AS price,
       product_id AS raw_product_id, valid_from AS raw_valid_from, price AS raw_price,
       CASE WHEN pid IS NULL THEN 'bad_product' WHEN vf IS NULL THEN 'bad_date' WHEN pr IS NULL THEN 'bad_price' END
         AS reason
FROM (SELECT *, {sql_int('product_id')} AS pid, {sql_ts('valid_from')} AS vf, {sql_dec('price')} AS pr
      FROM price_list) p"""

PARSE_DISCOUNT_RULES_SQL = f"""
SELECT trim(discount_id) AS discount_id, vf AS valid_from, vu AS valid_until, valid_until IS NULL AS open_ended,
       mt AS min_total, pc AS percentage,
       CASE WHEN vf IS NULL OR mt IS NULL OR (valid_until IS NOT NULL AND vu IS NULL) THEN 'never'
            WHEN pc IS NULL THEN 'no_percentage' ELSE 'ok' END AS state
FROM (SELECT *, {sql_ts('valid_from')} AS vf, {sql_ts('valid_until')} AS vu, {sql_dec('min_total')} AS mt,
             {sql_dec('percentage', 5, 2)} AS pc
      FROM discount_rules) d"""
