"""Incremental maintenance of stored results when late rows arrive.

Only the keys touched by the late batch are recomputed, from all their rows, so
the work grows with the late batch and the touched keys, not with the whole
history.  ``sources.buckets`` merges the changes into a stored table and rewrites only
the buckets they fall into.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarstar.plans.calendar import CALENDAR_END, CALENDAR_START
from cellarstar.plans.sales import MERGE_KEY, invoice_summary, parse_discount_rules, parse_price_list, price_intervals, processed_sales
from cellarstar.sources.tables import Staging

SUMMARY_COLUMNS = [
    "billing_id",
    "sale_date",
    "line_count",
    "quantity",
    "litres",
    "gross_amount",
    "invoice_total",
    "discount_pct",
    "invoice_discount",
    "invoice_net",
]
CHANGE_COLUMNS = [
    "billing_id",
    "action",
    "sale_date",
    "line_count",
    "quantity",
    "gross_amount",
    "invoice_total",
    "discount_pct",
    "invoice_net",
]


# What a price or a discount rule decides about a sales line.
AMOUNTS = ["gross_amount", "invoice_total", "discount_pct", "invoice_discount", "invoice_net"]


def touched_invoices(late_headers: DataFrame, late_lines: DataFrame) -> DataFrame:
    """Distinct non-NULL invoice ids that a late batch of headers and lines touches."""
    ids = late_headers.select("billing_id").unionByName(late_lines.select("billing_id"))
    return ids.where(F.col("billing_id").isNotNull()).distinct()


def staging_of_invoices(staging: Staging, ids: DataFrame) -> Staging:
    """``staging`` with only the sales rows of the invoices in ``ids``."""
    for name in ("billing_headers", "billing_lines", "billing_history"):
        staging = staging.with_table(name, staging.table(name).join(ids, "billing_id", "left_semi"))
    return staging


def invoice_changes(
    stored: DataFrame, staging: Staging, late_headers: DataFrame, late_lines: DataFrame
) -> DataFrame:
    """Invoices whose summary changes or appears once the late rows are included.

    ``staging`` holds all rows (stored and late).  Only touched invoices are
    recomputed; each output row carries the new values and ``action`` =
    ``'insert'`` (not stored yet) or ``'update'`` (any value differs, NULL-safe).
    """
    ids = touched_invoices(late_headers, late_lines)
    new = invoice_summary(processed_sales(staging_of_invoices(staging, ids), view_name=None))
    old = stored.join(ids, "billing_id", "left_semi").select(
        "billing_id", *[F.col(c).alias(f"_old_{c}") for c in SUMMARY_COLUMNS[1:]], F.lit(True).alias("_stored")
    )
    cmp = new.join(old, "billing_id", "left")
    differs = None
    for c in SUMMARY_COLUMNS[1:]:
        d = ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
        differs = d if differs is None else differs | d
    action = F.when(F.col("_stored").isNull(), F.lit("insert")).otherwise(F.lit("update"))
    changed = cmp.where(F.col("_stored").isNull() | differs).withColumn("action", action)
    return changed.select(*SUMMARY_COLUMNS, "action")


def invoices_to_restate(lines: DataFrame, prices: DataFrame, late_prices: DataFrame, late_rules: DataFrame) -> DataFrame:
    """Distinct ids of the invoices whose amounts late price rows or discount rules may change.

    ``lines`` are stored sales lines and ``prices`` is the whole price list.  A late price matters
    to its product from its start until the product's next price; a late rule to invoices of
    its days that reach its minimum total.  Invoices that a late price lifts over a
    minimum are found by that price.
    """
    starts = parse_price_list(late_prices).select("product_id", "valid_from").distinct()
    periods = price_intervals(prices).join(starts, ["product_id", "valid_from"], "left_semi").select(
        F.col("product_id").alias("priced_id"), F.to_date("valid_from").alias("first_day"), F.to_date("valid_to").alias("last_day")
    )
    in_period = (F.col("sale_date") >= F.col("first_day")) & (F.col("last_day").isNull() | (F.col("sale_date") <= F.col("last_day")))
    repriced = lines.join(periods, (F.col("product_id") == F.col("priced_id")) & in_period, "left_semi")
    rules = parse_discount_rules(late_rules).where("state = 'ok'").select(
        "min_total",
        F.greatest(F.to_date("valid_from"), F.lit(CALENDAR_START)).alias("first_day"),
        F.least(F.to_date("valid_until"), F.lit(CALENDAR_END)).alias("last_day"),  # an open end is the calendar's
    )
    # A rule that ends before it begins has one day here, which changes nothing.
    held = F.sequence("first_day", F.greatest("first_day", "last_day"))
    days = rules.select("min_total", F.explode(held).alias("sale_date"))
    lowest = days.groupBy("sale_date").agg(F.min("min_total").alias("lowest"))  # no more rows than the calendar has days
    discounted = lines.join(F.broadcast(lowest), "sale_date").where("invoice_total >= lowest")
    return repriced.select("billing_id").unionByName(discounted.select("billing_id")).distinct()


def restated_lines(stored: DataFrame, staging: Staging, ids: DataFrame, partitions: int) -> DataFrame:
    """The ``stored`` sales lines with the amounts of the invoices in ``ids`` computed anew.

    ``restated`` tells which lines differ; these have their old amounts in ``old_`` columns.  Both
    sides meet by invoice, in the ``partitions`` that ``stored`` has.
    """
    fresh = processed_sales(staging_of_invoices(staging, ids), view_name=None)
    # A product listed twice repeats its lines, with equal amounts.
    fresh = fresh.select(*[F.col(c).alias(f"new_{c}") for c in [*MERGE_KEY, *AMOUNTS]]).distinct()
    same_line = [F.col("billing_id") == F.col("new_billing_id")]
    same_line += [F.col(c).eqNullSafe(F.col(f"new_{c}")) for c in MERGE_KEY if c != "billing_id"]
    both = stored.join(fresh.repartition(partitions, "new_billing_id"), same_line, "left")
    differs = [~F.col(c).eqNullSafe(F.col(f"new_{c}")) for c in AMOUNTS]
    both = both.withColumn("restated", F.col("new_billing_id").isNotNull() & reduce(Column.__or__, differs))
    amounts = {c: F.when(F.col("restated"), F.col(f"new_{c}")).otherwise(F.col(c)) for c in AMOUNTS}
    old = [F.when(F.col("restated"), F.col(c)).alias(f"old_{c}") for c in AMOUNTS]
    return both.select(*[amounts.get(c, F.col(c)).alias(c) for c in stored.columns], "restated", *old)
