"""Business reports over the processed sales lines and the dimensions.

Invoice amounts (total, discount, net) repeat on every line of an invoice, so
every report that adds them first reduces the lines to one row per invoice.
Quantities, litres and gross amounts are additive over lines.

All reports are aggregations with partial (map-side) aggregation; top-k lists
rank the small aggregated rows with a window per year, never the raw lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarstar.functions.measures import MONEY, WIDE_MONEY, is_weekend, month_start
from cellarstar.functions.parsing import region_name
from cellarstar.plans.stock import parse_moves

BRANCH_NAMES = {-1: "N/A", 1: "Retail", 2: "Wholesale"}
SALES_MEASURES = ("quantity", "litres", "gross_amount")
# Product categories of the sales reports, in order of precedence.
PRODUCT_LINES = ("Cola", "Soda", "Juice", "Water", "Tonic", "Drink", "Lager", "Ale", "Stout", "Cider", "Tea")


def _branch_type(col):
    out = None
    for k, v in BRANCH_NAMES.items():
        out = F.when(col == k, F.lit(v)) if out is None else out.when(col == k, F.lit(v))
    return out.otherwise(F.lit("N/A"))


def invoices(sales: DataFrame) -> DataFrame:
    """One row per invoice: earliest sale date, line count, quantity, lowest branch and customer,
    and the invoice amounts taken once."""
    return sales.groupBy("billing_id").agg(
        F.min("sale_date").alias("sale_date"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").alias("quantity"),
        F.min("branch_id").alias("branch_id"),
        # Lowest customer id as text; collecting the few ids of an invoice keeps the aggregate hash-based.
        F.array_min(F.collect_set("customer_id")).alias("customer_id"),
        F.max("invoice_total").alias("invoice_total"),
        F.max("discount_pct").alias("discount_pct"),
        F.max("invoice_discount").alias("invoice_discount"),
        F.max("invoice_net").alias("invoice_net"),
    )


def monthly_sales_by_region(sales: DataFrame) -> DataFrame:
    """Monthly invoices, quantity, litres and gross per unified region name."""
    return (
        sales.withColumn("month_start", month_start(F.col("sale_date")))
        .withColumn("region_name", region_name("region"))
        .groupBy("month_start", "region_name")
        .agg(
            F.count_distinct("billing_id").alias("invoices"),
            F.sum("quantity").alias("quantity"),
            F.sum("litres").cast(MONEY).alias("litres"),
            F.sum("gross_amount").cast(MONEY).alias("gross_amount"),
        )
    )


def yearly_net_by_branch(sales: DataFrame) -> DataFrame:
    """Yearly invoice totals, discounts and nets per branch type, each invoice once."""
    inv = invoices(sales)
    return (
        inv.withColumn("year", F.year("sale_date"))
        .withColumn("branch_type", _branch_type(F.col("branch_id")))
        .groupBy("year", "branch_type")
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            F.count_if(F.col("discount_pct") > 0).alias("discounted_invoices"),
            F.sum("invoice_total").cast(WIDE_MONEY).alias("invoice_total"),
            F.sum("invoice_discount").cast(WIDE_MONEY).alias("invoice_discount"),
            F.sum("invoice_net").cast(WIDE_MONEY).alias("invoice_net"),
        )
    )


def top_products_by_litres(sales: DataFrame, k: int = 10) -> DataFrame:
    """Each year's ``k`` products with the most litres (ties by lower product id)."""
    per = sales.groupBy(F.year("sale_date").alias("year"), "product_id").agg(
        F.sum("litres").cast(WIDE_MONEY).alias("litres"), F.sum("quantity").alias("quantity")
    )
    w = Window.partitionBy("year").orderBy(F.col("litres").desc(), F.col("product_id").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("year", "rank", "product_id", "litres", "quantity")


def top_employees_by_gross(sales: DataFrame, k: int = 5) -> DataFrame:
    """Each year's ``k`` employees with the highest gross (ties by employee id text)."""
    per = (
        sales.where(F.col("employee_id").isNotNull())
        .groupBy(F.year("sale_date").alias("year"), "employee_id")
        .agg(F.sum("gross_amount").cast(WIDE_MONEY).alias("gross_amount"),
             F.count_distinct("billing_id").alias("invoices"))
    )
    w = Window.partitionBy("year").orderBy(F.col("gross_amount").desc(), F.col("employee_id").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("year", "rank", "employee_id", "gross_amount", "invoices")


def holiday_vs_regular_sales(sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per year and holiday flag: days with sales, gross, litres and gross per day.

    The calendar is a fixed-size table and is broadcast.
    """
    d = dim_date.select(F.col("date").alias("sale_date"), "is_holiday")
    joined = sales.join(F.broadcast(d), "sale_date", "inner")
    out = joined.groupBy(F.year("sale_date").alias("year"), "is_holiday").agg(
        F.count_distinct("sale_date").alias("sales_days"),
        F.sum("gross_amount").cast(WIDE_MONEY).alias("gross_amount"),
        F.sum("litres").cast(WIDE_MONEY).alias("litres"),
    )
    return out.withColumn("gross_per_day", (F.col("gross_amount").cast("double") / F.col("sales_days")))


def weekend_sales_share(sales: DataFrame) -> DataFrame:
    """Share of each year's gross made on Saturdays and Sundays."""
    g = F.col("gross_amount")
    out = sales.groupBy(F.year("sale_date").alias("year")).agg(
        F.coalesce(F.sum(F.when(is_weekend(F.col("sale_date")), g)), F.lit(0)).cast(WIDE_MONEY).alias("weekend_gross"),
        F.sum(g).cast(WIDE_MONEY).alias("total_gross"),
    )
    share = F.when(F.col("total_gross") == 0, F.lit(None).cast("double")).otherwise(
        F.col("weekend_gross").cast("double") / F.col("total_gross").cast("double")
    )
    return out.withColumn("weekend_share", share)


def discount_cost_by_month(sales: DataFrame) -> DataFrame:
    """Monthly discount granted per discount percentage, each invoice once."""
    inv = invoices(sales).where(F.col("discount_pct") > 0)
    return inv.groupBy(month_start(F.col("sale_date")).alias("month_start"), "discount_pct").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("invoice_total").cast(WIDE_MONEY).alias("invoice_total"),
        F.sum("invoice_discount").cast(WIDE_MONEY).alias("invoice_discount"),
    )


def customer_purchase_summary(sales: DataFrame) -> DataFrame:
    """Per customer: first and last sale, invoices, quantity, gross and the net of their invoices."""
    per_invoice = (
        sales.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "billing_id")
        .agg(
            F.min("sale_date").alias("first_sale"),
            F.max("sale_date").alias("last_sale"),
            F.sum("quantity").alias("quantity"),
            F.sum("gross_amount").alias("gross_amount"),
            F.max("invoice_net").alias("invoice_net"),
        )
    )
    return per_invoice.groupBy("customer_id").agg(
        F.min("first_sale").alias("first_sale"),
        F.max("last_sale").alias("last_sale"),
        F.count("billing_id").alias("invoices"),
        F.sum("quantity").alias("quantity"),
        F.sum("gross_amount").cast(WIDE_MONEY).alias("gross_amount"),
        F.sum("invoice_net").cast(WIDE_MONEY).alias("invoice_net"),
    )


def new_customers_by_month(sales: DataFrame) -> DataFrame:
    """Customers making their first purchase in each month, with their gross in that month."""
    lines = sales.where(F.col("customer_id").isNotNull()).withColumn("month_start", month_start(F.col("sale_date")))
    per_month = lines.groupBy("customer_id", "month_start").agg(F.sum("gross_amount").alias("gross"))
    first = Window.partitionBy("customer_id").orderBy("month_start")
    firsts = per_month.withColumn("_n", F.row_number().over(first)).where(F.col("_n") == 1)
    return firsts.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("new_customers"),
        F.sum("gross").cast(WIDE_MONEY).alias("first_month_gross"),
    )


def region_year_over_year(sales: DataFrame) -> DataFrame:
    """Gross per unified region and year with the change against the previous year."""
    per = sales.groupBy(region_name("region").alias("region_name"), F.year("sale_date").alias("year")).agg(
        F.sum("gross_amount").cast(WIDE_MONEY).alias("gross_amount")
    )
    year_before = Window.partitionBy("region_name").orderBy("year").rangeBetween(-1, -1)
    out = per.withColumn("previous_gross", F.first("gross_amount").over(year_before))
    growth = F.when(
        F.col("previous_gross").isNull() | (F.col("previous_gross") == 0), F.lit(None).cast("double")
    ).otherwise(F.col("gross_amount").cast("double") / F.col("previous_gross").cast("double") - 1)
    return out.select("region_name", "year", "gross_amount", "previous_gross", growth.alias("growth"))


def basket_by_customer_type(sales: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Average lines, quantity and invoice total per invoice, by year and customer type.

    An invoice takes the type of its lowest customer id (as text); customers
    missing from the dimension are ``Unknown``.
    """
    inv = invoices(sales)
    types = dim_customer.select("customer_id", "customer_type")
    typed = inv.join(types, "customer_id", "left").withColumn(
        "customer_type", F.coalesce("customer_type", F.lit("Unknown"))
    )
    return typed.groupBy(F.year("sale_date").alias("year"), "customer_type").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.avg(F.col("line_count").cast("double")).alias("avg_lines"),
        F.avg(F.col("quantity").cast("double")).alias("avg_quantity"),
        F.avg(F.col("invoice_total").cast("double")).alias("avg_total"),
    )


def litres_by_capacity_year(sales: DataFrame, capacity: DataFrame) -> DataFrame:
    """Yearly litres and units per package capacity (a product's highest listed capacity, 0 if none)."""
    cap = capacity.groupBy("product_id").agg(F.max("capacity_ml").alias("capacity_ml"))
    joined = sales.join(cap, "product_id", "left").withColumn("capacity_ml", F.coalesce("capacity_ml", F.lit(0)))
    return joined.groupBy(F.year("sale_date").alias("year"), "capacity_ml").agg(
        F.sum("quantity").alias("quantity"), F.sum("litres").cast(WIDE_MONEY).alias("litres")
    )


def stock_sales_reconciliation(sales: DataFrame, moves: DataFrame) -> DataFrame:
    """Units sold versus units issued from stock, per product and month; a missing side is 0."""
    sold = sales.groupBy("product_id", month_start(F.col("sale_date")).alias("month_start")).agg(
        F.sum("quantity").alias("sold")
    )
    parsed = parse_moves(moves)
    issued = parsed.groupBy("product_id", month_start(F.col("stock_date")).alias("month_start")).agg(
        F.sum(F.when(F.col("variation") < 0, -F.col("variation"))).alias("issued")
    )
    joined = sold.join(issued, ["product_id", "month_start"], "full")
    s = F.coalesce(F.col("sold"), F.lit(0)).cast("bigint")
    i = F.coalesce(F.col("issued"), F.lit(0)).cast(WIDE_MONEY)
    return joined.select(
        "product_id", "month_start", s.alias("sold"), i.alias("issued"), (i - s).cast(WIDE_MONEY).alias("gap")
    )


def product_line(description: Column) -> Column:
    """The first of ``PRODUCT_LINES`` that occurs anywhere in a description, in any case, else ``N/A``."""
    text = F.lower(description)
    return F.coalesce(*[F.when(text.contains(line.lower()), F.lit(line)) for line in PRODUCT_LINES], F.lit("N/A"))


def package(presentation: Column, capacity: Column) -> Column:
    """``Can`` or ``Bottle`` as the presentation's last word says; a known capacity otherwise means a bottle."""
    text = F.lower(presentation)
    bottle = text.endswith("bottle") | (capacity > 0)
    return F.when(text.endswith("can"), F.lit("Can")).when(bottle, F.lit("Bottle")).otherwise(F.lit("N/A"))


def sales_by_category_month(fact_sales: DataFrame, dim_date: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Monthly units, litres and gross sales per product category and container.

    The fact is added up by its keys first, so the joins see one row per product and day.
    """
    daily = fact_sales.groupBy("date_key", "product_key").agg(*[F.sum(c).alias(c) for c in SALES_MEASURES])
    days = dim_date.select("date_key", month_start(F.col("date")).alias("month_start"))
    products = dim_product.select(
        "product_key",
        product_line(F.col("description")).alias("category"),
        package(F.col("presentation"), F.col("capacity_ml")).alias("container"),
    )
    return (
        daily.join(days, "date_key")
        .join(products, "product_key")
        .groupBy("month_start", "category", "container")
        .agg(
            F.sum("quantity").alias("quantity"),
            F.sum("litres").cast(WIDE_MONEY).alias("litres"),
            F.sum("gross_amount").cast(WIDE_MONEY).alias("gross_amount"),
        )
    )


def products_bought_together(merged: DataFrame) -> DataFrame:
    """Every pair of products that an invoice holds together, with how much more often than by chance.

    ``merged`` are the merged sales lines; undated ones and those without an invoice
    do not count.  Both sides of the pair join are partitioned by invoice, so a best
    seller is spread over all tasks, and pairs are counted before they are shuffled.
    """
    held = merged.where(F.col("billing_id").isNotNull() & F.col("sold_at").isNotNull())
    held = held.select("billing_id", "product_id").distinct()
    known = held.where(F.col("product_id").isNotNull())
    a, b = (known.select("billing_id", F.col("product_id").alias(name)) for name in ("product_a", "product_b"))
    pairs = a.join(b, "billing_id").where("product_a < product_b").groupBy("product_a", "product_b").count()
    sold = known.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    invoices = held.agg(F.count_distinct("billing_id")).scalar()
    counted = pairs.join(sold.toDF("product_a", "n_a"), "product_a").join(sold.toDF("product_b", "n_b"), "product_b")
    share_of_a = F.col("count") / F.col("n_a")
    return counted.select(
        "product_a",
        "product_b",
        F.col("count").alias("invoices"),
        share_of_a.alias("share_of_a"),
        (F.col("count") / F.col("n_b")).alias("share_of_b"),
        (share_of_a / (F.col("n_b") / invoices)).alias("lift"),
    )
