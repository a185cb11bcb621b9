"""Approximate dashboard aggregates: distinct counts and quantiles.

Distinct counts use mergeable HyperLogLog sketches (``hll_sketch_agg``), which
aggregate partially on each partition, so a hot key never gathers raw values
in one task.  The sketch keeps an exact list of values while a group is small,
so small counts come out exact; with ``lg_k`` 14 the relative standard error of
large counts is under 1%.  Quantiles use ``percentile_approx`` with a rank
accuracy of 1/``accuracy`` of the group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarstar.functions.measures import month_start
from cellarstar.functions.parsing import region_name

HLL_LG_K = 14
QUANTILE_ACCURACY = 10000


def approx_distinct(col: str, lg_k: int = HLL_LG_K):
    """Estimated number of distinct non-NULL values of ``col`` (a double)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).cast("double")


def approx_distinct_customers_by_month(sales: DataFrame) -> DataFrame:
    """Estimated distinct buying customers and exact line count per month and region."""
    lines = sales.where(F.col("customer_id").isNotNull())
    return lines.groupBy(
        month_start(F.col("sale_date")).alias("month_start"), region_name("region").alias("region_name")
    ).agg(approx_distinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("lines"))


def approx_gross_quantiles_by_region(sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact line count and approximate median, 90th and 99th percentile of line gross per region."""
    q = F.percentile_approx(F.col("gross_amount"), [0.5, 0.9, 0.99], accuracy)
    out = sales.groupBy(region_name("region").alias("region_name")).agg(
        F.count(F.lit(1)).alias("lines"), q.alias("_q")
    )
    return out.select(
        "region_name",
        "lines",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def approx_invoices_per_product(lines: DataFrame) -> DataFrame:
    """Exact line count and estimated distinct invoices per product over current-system lines."""
    rows = lines.where(F.col("billing_id").isNotNull() & F.col("product_id").isNotNull())
    return rows.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), approx_distinct("billing_id").alias("invoices")
    )
