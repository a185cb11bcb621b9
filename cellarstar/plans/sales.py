"""Sales lines: both sales systems merged, priced as of the sale, discounted per invoice.

The flagship output is :func:`processed_sales`, one row per merged line with its
litres, gross amount and the invoice's total, discount and net.  Every step is
also exposed on its own (history and current lines, the merge, pricing, invoice
totals and discounts) so reports and audits can reuse exactly the same rules.

Plan shape at scale (lines are shuffled once):

1. Current headers join their lines on ``billing_id`` (a shuffle join when both
   are large); history rows are hash-partitioned on ``billing_id`` too, so the
   union of the two keeps that partitioning.
2. Both are merged by one aggregation, in place.  Summing and taking minima
   compose, so the per-system sums are folded into this single aggregation.
3. Price and capacities come from one as-of equi-join on ``product_id`` against the
   small table of product periods; adaptive execution broadcasts it when it fits,
   keeping the ``billing_id`` partitioning, and else splits products with very many lines.
4. Invoice totals are windows over ``billing_id`` and discounts one expression
   over the small rule table, so no further shuffle of lines is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarstar.functions.measures import (
    MONEY,
    PERCENT,
    capacity_ml,
    invoice_discount,
    invoice_net,
    line_gross,
    line_litres,
)
from cellarstar.functions.parsing import (
    min_collated,
    recode_region,
    try_decimal,
    try_integer,
    try_timestamp,
)
from cellarstar.operators.asof import asof_join, to_intervals
from cellarstar.sources.tables import Staging

HISTORY_BRANCH = -1
HISTORY_REGION = "N/A"
MERGE_KEY = ["billing_id", "customer_id", "employee_id", "product_id"]


# ---------------------------------------------------------------- raw line sources


def _partitions(df: DataFrame) -> int:
    """The session's shuffle partition count.

    History and the merged rows are partitioned on ``billing_id`` into this same
    count, the count a shuffle join of headers and lines uses too.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


# A task joins and sums about so many rows, whatever the size of the tables.
ROWS_PER_TASK = 500_000


def _by_invoice(*tables: DataFrame) -> list[DataFrame]:
    """``tables`` partitioned alike on ``billing_id``, in more partitions the more rows they have.

    Left to itself adaptive execution merges partitions by their compressed size, and
    these narrow rows take many times that in memory once they are sorted and grouped.
    """
    rows = sum(table.count() for table in tables)
    n = max(_partitions(tables[0]), -(-rows // ROWS_PER_TASK))
    return [table.where(F.col("billing_id").isNotNull()).repartition(n, "billing_id") for table in tables]


def _history_rows(history: DataFrame) -> DataFrame:
    """History rows with a product, in the common line shape."""
    return history.where(F.col("product_id").isNotNull()).select(
        "billing_id",
        "sold_at",
        "customer_id",
        "employee_id",
        "product_id",
        F.col("quantity").cast("bigint").alias("quantity"),
        F.lit(HISTORY_BRANCH).cast("int").alias("branch_id"),
        F.lit(HISTORY_REGION).alias("region"),
    )


def _current_pairs(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Every header-line pair with equal non-NULL ``billing_id`` and a line product.

    A header present twice pairs twice with each of its lines, as the source
    join does.  ``region`` is the raw header text.
    """
    h = headers.where(F.col("billing_id").isNotNull()).select(
        "billing_id", "sold_at", "customer_id", "employee_id", "branch_id", "region"
    )
    ln = lines.where(F.col("billing_id").isNotNull() & F.col("product_id").isNotNull()).select(
        "billing_id", "product_id", F.col("quantity").cast("bigint").alias("quantity")
    )
    return ln.join(h, "billing_id", "inner")


def history_lines(history: DataFrame) -> DataFrame:
    """Old-system lines summed per invoice, time, customer, employee and product.

    Repeated rows and lines stored in two pieces add up.  Every row gets the
    history branch (-1) and region ('N/A').
    """
    return (
        history.where(F.col("product_id").isNotNull())
        .groupBy("billing_id", "sold_at", "customer_id", "employee_id", "product_id")
        .agg(F.sum("quantity").alias("quantity"))
        .select(
            "billing_id",
            "sold_at",
            "customer_id",
            "employee_id",
            "product_id",
            "quantity",
            F.lit(HISTORY_BRANCH).cast("int").alias("branch_id"),
            F.lit(HISTORY_REGION).alias("region"),
        )
    )


def current_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Current-system header-line pairs summed per invoice, header fields, product and raw region.

    The output region recodes ``NORTH`` in any case (untrimmed) to ``Central``;
    two raw spellings that both recode stay separate rows.
    """
    pairs = _current_pairs(*_by_invoice(headers, lines))
    return (
        pairs.groupBy("billing_id", "sold_at", "customer_id", "employee_id", "product_id", "branch_id", "region")
        .agg(F.sum("quantity").alias("quantity"))
        .select(
            "billing_id",
            "sold_at",
            "customer_id",
            "employee_id",
            "product_id",
            "quantity",
            "branch_id",
            recode_region("region").alias("region"),
        )
    )


def merge_lines(rows: DataFrame) -> DataFrame:
    """Merge line rows to one per invoice, customer, employee and product.

    Quantity is summed (a line in both systems gets both quantities), the sale
    time is the earliest non-NULL one, branch the minimum (history wins with -1)
    and region the lowest ignoring case and trailing blanks, spelled as found.
    """
    return rows.groupBy(*MERGE_KEY).agg(
        F.min("sold_at").alias("sold_at"),
        F.sum("quantity").alias("quantity"),
        F.min("branch_id").alias("branch_id"),
        min_collated("region").alias("region"),
    )


def merged_sales_lines(history: DataFrame, headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Union of both systems' lines merged per invoice, customer, employee and product.

    The per-system sums are folded into the merge (sums and minima compose), so
    the raw rows are aggregated once.
    """
    current = _current_pairs(headers, lines).select(
        "billing_id",
        "sold_at",
        "customer_id",
        "employee_id",
        "product_id",
        "quantity",
        "branch_id",
        recode_region("region").alias("region"),
    )
    # Lines must end up partitioned on billing_id for the merge and the invoice
    # windows.  When the header-line join is a shuffle join its output already
    # is, history is partitioned the same way, the union keeps it and Spark
    # drops the final repartition as redundant; when the headers are broadcast,
    # that repartition is the one shuffle of the lines.
    n = _partitions(history)
    rows = _history_rows(history).repartition(n, "billing_id").unionByName(current).repartition(n, "billing_id")
    return merge_lines(rows).select(*MERGE_KEY, "sold_at", "quantity", "branch_id", "region")


def lines_in_both_systems(history: DataFrame, headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Merged lines that both systems carry, with each system's quantity and earliest time.

    One aggregation over the rows of both systems, which lie together by invoice.
    """
    history, headers, lines = _by_invoice(history, headers, lines)
    old = _history_rows(history).withColumn("_old", F.lit(True))
    current = _current_pairs(headers, lines).withColumn("_old", F.lit(False))
    sides = {"history": F.col("_old"), "current": ~F.col("_old")}
    sums = [F.sum(F.when(side, F.col("quantity"))).alias(f"{name}_quantity") for name, side in sides.items()]
    times = [F.min(F.when(side, F.col("sold_at"))).alias(f"{name}_sold_at") for name, side in sides.items()]
    both = old.unionByName(current.select(old.columns)).groupBy(*MERGE_KEY)
    found = both.agg(*sums, *times, (F.max("_old") != F.min("_old")).alias("_both"))
    return found.where("_both").drop("_both")


# ---------------------------------------------------------------- prices


def parse_price_list(prices: DataFrame) -> DataFrame:
    """Typed price rows with a quarantine reason.

    ``bad_product`` and ``bad_date`` rows never match a sale; a ``bad_price`` row
    still governs its interval and prices it at 0.
    """
    pid = try_integer("product_id")
    valid_from = try_timestamp("valid_from")
    price = try_decimal("price", 18, 2)
    reason = (
        F.when(pid.isNull(), F.lit("bad_product"))
        .when(valid_from.isNull(), F.lit("bad_date"))
        .when(price.isNull(), F.lit("bad_price"))
    )
    return prices.select(
        pid.alias("product_id"),
        valid_from.alias("valid_from"),
        price.alias("price"),
        F.col("product_id").alias("raw_product_id"),
        F.col("valid_from").alias("raw_valid_from"),
        F.col("price").alias("raw_price"),
        reason.alias("reason"),
    )


def price_intervals(prices: DataFrame) -> DataFrame:
    """Effective price intervals ``[valid_from, valid_to)`` per product.

    One row per distinct (product, instant).  ``price`` is the highest parsable
    price at that instant, 0 when none parses (never an earlier price);
    ``tied_rows`` counts the distinct raw prices there; ``has_price`` tells
    whether any of them parsed.
    """
    usable = parse_price_list(prices).where(F.col("product_id").isNotNull() & F.col("valid_from").isNotNull())
    points = usable.groupBy("product_id", "valid_from").agg(
        F.max("price").alias("_max_price"),
        F.count_distinct("raw_price").alias("tied_rows"),
    )
    points = points.select(
        "product_id",
        "valid_from",
        F.coalesce(F.col("_max_price"), F.lit(0).cast(MONEY)).alias("price"),
        "tied_rows",
        F.col("_max_price").isNotNull().alias("has_price"),
    )
    return to_intervals(points, ["product_id"], "valid_from", "valid_to").select(
        "product_id", "valid_from", "valid_to", "price", "tied_rows", "has_price"
    )


def price_lines(merged: DataFrame, intervals: DataFrame) -> DataFrame:
    """Merged lines with the price interval in force at ``sold_at`` (internal columns kept).

    Adds ``unit_price`` (0 without a governing interval or without a parsable
    price there), ``gross_amount`` and ``price_state``: ``'none'`` when no
    price governs the line, ``'bad'`` when its interval has no parsable
    price, else ``'ok'``.  Further columns of ``intervals`` are appended.
    """
    iv = intervals.drop("tied_rows").withColumnsRenamed({"price": "_price", "has_price": "_has_price"})
    joined = asof_join(merged, iv, ["product_id"], "sold_at")
    unit = F.coalesce(F.col("_price"), F.lit(0).cast(MONEY)).cast(MONEY)
    state = (
        F.when(F.col("_has_price").isNull(), F.lit("none"))
        .when(~F.col("_has_price"), F.lit("bad"))
        .otherwise(F.lit("ok"))
    )
    return (
        joined.withColumn("unit_price", unit)
        .withColumn("gross_amount", line_gross(F.col("quantity"), F.col("unit_price")))
        .withColumn("price_state", state)
        .drop("valid_from", "valid_to", "_price", "_has_price")
    )


def priced_lines(merged: DataFrame, prices: DataFrame) -> DataFrame:
    """As-of pricing: each merged line with the unit price in force at its sale time."""
    return price_lines(merged, price_intervals(prices)).select(
        *MERGE_KEY, "sold_at", "quantity", "unit_price", "gross_amount"
    )


# ---------------------------------------------------------------- invoices and discounts


def invoice_totals(priced: DataFrame) -> DataFrame:
    """Per non-NULL invoice: earliest sale time and the sum of its lines' gross amounts.

    Undated lines add their 0; lines of different customers share one total.
    """
    return (
        priced.where(F.col("billing_id").isNotNull())
        .groupBy("billing_id")
        .agg(F.min("sold_at").alias("invoice_date"), F.sum("gross_amount").alias("_total"))
        .select("billing_id", "invoice_date", F.col("_total").cast(MONEY).alias("invoice_total"))
    )


def parse_discount_rules(rules: DataFrame) -> DataFrame:
    """Typed discount rules and whether each can ever match.

    ``state`` is ``'never'`` when the start or minimum total is unusable or a
    non-NULL end does not parse, ``'no_percentage'`` when only the percentage
    is unusable, else ``'ok'``.
    """
    valid_from = try_timestamp("valid_from")
    valid_until = try_timestamp("valid_until")
    open_ended = F.col("valid_until").isNull()
    min_total = try_decimal("min_total", 18, 2)
    pct = try_decimal("percentage", 5, 2)
    state = (
        F.when(valid_from.isNull() | min_total.isNull() | (~open_ended & valid_until.isNull()), F.lit("never"))
        .when(pct.isNull(), F.lit("no_percentage"))
        .otherwise(F.lit("ok"))
    )
    return rules.select(
        F.trim("discount_id").alias("discount_id"),
        valid_from.alias("valid_from"),
        valid_until.alias("valid_until"),
        open_ended.alias("open_ended"),
        min_total.alias("min_total"),
        pct.alias("percentage"),
        state.alias("state"),
    )


# Rules and rows meet by month, counted from the year 0; months outside these count as the nearest of them.
FIRST_RULE_MONTH, LAST_RULE_MONTH = 1999 * 12, 2101 * 12


def _rule_month(date):
    return F.greatest(F.lit(FIRST_RULE_MONTH), F.least(F.lit(LAST_RULE_MONTH), F.year(date) * 12 + F.month(date) - 1))


def discount_steps(rules: DataFrame) -> DataFrame:
    """What the discount rules come to: for each month ``_month`` the ``_periods`` in which the same rules hold.

    A period lasts from its start until the next one's.  Its steps are the totals at
    which the best percentage rises, so an invoice needs one look at the last period
    that has begun and there at the last step that its total reaches.
    """
    usable = parse_discount_rules(rules).where("state <> 'never' AND percentage IS NOT NULL")
    # A rule holds up to and including its last instant.
    over = F.when(~F.col("open_ended"), F.col("valid_until") + F.expr("INTERVAL '0.000001' SECOND"))
    last = F.coalesce(_rule_month(over), F.lit(LAST_RULE_MONTH))
    held = usable.withColumn("over", over).withColumn("_month", F.explode(F.sequence(_rule_month(F.col("valid_from")), last)))
    begins = F.when(F.col("_month") == _rule_month(F.col("valid_from")), F.col("valid_from")).otherwise(
        F.expr("make_timestamp_ntz(_month div 12, _month % 12 + 1, 1, 0, 0, 0)")
    )
    ends = F.when(F.col("_month") == _rule_month(F.col("over")), F.col("over"))
    by_month = held.groupBy("_month").agg(
        F.collect_set(F.struct("min_total", "percentage", "valid_from", "over")).alias("rules"),
        F.array_union(F.collect_set(begins), F.collect_set(ends)).alias("starts"),
    )
    none = F.array().cast("array<struct<min_total:decimal(18,2),percentage:decimal(5,2)>>")

    def steps(start):
        holds = F.filter("rules", lambda r: (r["valid_from"] <= start) & (r["over"].isNull() | (start < r["over"])))
        by_total = F.array_sort(F.transform(holds, lambda r: F.struct(r["min_total"], r["percentage"])))
        rises = lambda found, r: r["percentage"] > F.coalesce(F.try_element_at(found, F.lit(-1))["percentage"], F.lit(-1000))
        return F.aggregate(by_total, none, lambda found, r: F.when(rises(found, r), F.array_append(found, r)).otherwise(found))

    periods = F.transform(F.array_sort("starts"), lambda start: F.struct(start.alias("start"), steps(start).alias("steps")))
    return by_month.select("_month", periods.alias("_periods"))


def best_discount(df: DataFrame, rules: DataFrame, date_col: str = "invoice_date", total_col: str = "invoice_total") -> DataFrame:
    """Add ``discount_pct``: the highest percentage among the rules a row meets, else 0.

    A rule matches when its start is at or before the date, its end (if any) at
    or after it, and the total reaches its minimum; discounts never stack.

    Each row is joined to the steps of its month.  The row count never changes,
    whatever the number of rules, and no rule is read on the driver.
    """
    date, total = F.col(date_col), F.col(total_col)
    period = F.try_element_at(F.filter("_periods", lambda p: p["start"] <= date), F.lit(-1))
    step = F.try_element_at(F.filter(period["steps"], lambda s: s["min_total"] <= total), F.lit(-1))
    joined = df.withColumn("_month", _rule_month(date)).join(discount_steps(rules), "_month", "left")
    return joined.withColumn("discount_pct", F.coalesce(step["percentage"], F.lit(0)).cast(PERCENT)).drop("_month", "_periods")


def with_invoice_amounts(df: DataFrame) -> DataFrame:
    """Add ``invoice_discount`` and ``invoice_net`` from ``invoice_total`` and ``discount_pct``."""
    return df.withColumn(
        "invoice_discount", invoice_discount(F.col("invoice_total"), F.col("discount_pct"))
    ).withColumn("invoice_net", invoice_net(F.col("invoice_total"), F.col("discount_pct")))


def invoice_discounts(totals: DataFrame, rules: DataFrame) -> DataFrame:
    """Invoice totals with the best discount and the discount and net amounts."""
    out = with_invoice_amounts(best_discount(totals, rules))
    return out.select(
        "billing_id", "invoice_date", "invoice_total", "discount_pct", "invoice_discount", "invoice_net"
    )


# ---------------------------------------------------------------- products


def product_capacity(products: DataFrame) -> DataFrame:
    """Millilitres per product-file row whose trimmed code is an integer.

    Repeated codes stay repeated, as the lookup in the sales view multiplies by them.
    """
    pid = try_integer("product_code")
    return products.where(pid.isNotNull()).select(
        pid.alias("product_id"),
        F.col("presentation"),
        capacity_ml(F.col("presentation")).alias("capacity_ml"),
    )


# ---------------------------------------------------------------- flagship


PROCESSED_SALES_COLUMNS = [
    "sale_date",
    "billing_id",
    "customer_id",
    "employee_id",
    "product_id",
    "branch_id",
    "region",
    "quantity",
    "litres",
    "gross_amount",
    "invoice_total",
    "discount_pct",
    "invoice_discount",
    "invoice_net",
]


def capacities_by_product(products: DataFrame) -> DataFrame:
    """One row per product id with the list of its capacities (one entry per product-file row)."""
    return product_capacity(products).groupBy("product_id").agg(F.collect_list("capacity_ml").alias("_capacities"))


def product_periods(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Each product's price intervals with its capacities, so that one lookup finds both.

    Every product also has a period without a price before its first one, or for all time.
    """
    intervals = price_intervals(prices).drop("tied_rows", "valid_to")
    capacities = capacities_by_product(products)
    start = F.lit("0001-01-01").cast(intervals.schema["valid_from"].dataType)
    every = intervals.select("product_id").unionByName(capacities.select("product_id")).distinct()
    points = intervals.unionByName(every.withColumn("valid_from", start), allowMissingColumns=True)
    return to_intervals(points.join(capacities, "product_id", "left"), ["product_id"], "valid_from")


def processed_lines(staging: Staging, merged: DataFrame | None = None) -> DataFrame:
    """Processed sales lines with the pricing state kept (used by audits).

    One lookup by product finds price and capacities.  Where it is a shuffle join, the
    lines go on to be shuffled by invoice, so adaptive execution is free to split a
    product with very many lines over several tasks.  Capacities arrive as one list per
    product and are expanded only after the invoice totals, so a product listed
    twice repeats its lines without inflating its invoice.  Invoice date and
    total are window aggregates over ``billing_id``.  ``merged`` are the merged lines
    of ``staging`` if they are already written.
    """
    if merged is None:
        merged = merged_sales_lines(staging.billing_history, staging.billing_headers, staging.billing_lines)
    priced = price_lines(merged, product_periods(staging.price_list, staging.product_file))
    per_invoice = Window.partitionBy("billing_id")
    lines = (
        priced.where(F.col("billing_id").isNotNull())
        .withColumn("invoice_date", F.min("sold_at").over(per_invoice))
        .withColumn("invoice_total", F.sum("gross_amount").over(per_invoice).cast(MONEY))
        .where(F.col("sold_at").isNotNull())
    )
    lines = with_invoice_amounts(best_discount(lines, staging.discount_rules))
    lines = lines.select("*", F.explode_outer("_capacities").alias("capacity_ml"))
    return lines.select(
        F.to_date("sold_at").alias("sale_date"),
        "billing_id",
        F.col("customer_id").cast("string").alias("customer_id"),
        F.col("employee_id").cast("string").alias("employee_id"),
        "product_id",
        "branch_id",
        "region",
        "quantity",
        line_litres(F.col("quantity"), F.col("capacity_ml")).alias("litres"),
        F.col("gross_amount").cast(MONEY).alias("gross_amount"),
        "invoice_total",
        "discount_pct",
        "invoice_discount",
        "invoice_net",
        "sold_at",
        "unit_price",
        "price_state",
    )


def processed_sales(
    staging: Staging, view_name: str | None = "processed_sales", merged: DataFrame | None = None
) -> DataFrame:
    """Merged, priced and discounted lines of both systems with litres.

    One row per dated merged line (times the product's capacity rows, as the
    capacity lookup multiplies).  The invoice amounts repeat on every line of
    the invoice: reduce to one row per invoice before adding them up.  When
    ``view_name`` is given the result is also published as a temporary view.
    ``merged`` are the merged lines of ``staging`` if they are already written.
    """
    out = processed_lines(staging, merged).select(*PROCESSED_SALES_COLUMNS)
    if view_name:
        out.createOrReplaceTempView(view_name)
    return out


def invoice_summary(sales: DataFrame) -> DataFrame:
    """One row per invoice of processed sales: date, line count, quantities and amounts.

    Invoice amounts are taken once (they repeat on every line), never summed.
    """
    return sales.groupBy("billing_id").agg(
        F.min("sale_date").alias("sale_date"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").alias("quantity"),
        F.sum("litres").cast(MONEY).alias("litres"),
        F.sum("gross_amount").cast(MONEY).alias("gross_amount"),
        F.max("invoice_total").alias("invoice_total"),
        F.max("discount_pct").alias("discount_pct"),
        F.max("invoice_discount").alias("invoice_discount"),
        F.max("invoice_net").alias("invoice_net"),
    )
