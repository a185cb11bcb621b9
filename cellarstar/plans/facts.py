"""Fact tables: surrogate-key lookups, reject reasons and the grain check.

Lookups are left joins against the dimensions.  The calendar and the branches
have a fixed, small size and are broadcast; the other dimensions grow with the
business, so their join strategy is left to adaptive execution, which broadcasts
those whose size allows it.

Every sales row ends up either in the fact or in the rejects with the first
reason that applies, so loaded plus rejected rows always equal the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarstar.functions.parsing import collation_key
from cellarstar.plans.dimensions import UNKNOWN_KEY
from cellarstar.plans.sales import PROCESSED_SALES_COLUMNS
from cellarstar.sources.buckets import BUCKET, bucket_of

SALES_FACT_COLUMNS = [
    "date_key",
    "product_key",
    "customer_key",
    "employee_key",
    "geography_key",
    "branch_key",
    "billing_id",
    "quantity",
    "litres",
    "gross_amount",
    "invoice_total",
    "discount_pct",
    "invoice_discount",
    "invoice_net",
]
SALES_REJECT_COLUMNS = ["billing_id", "product_id", "customer_id", "employee_id", "sale_date", "quantity", "reason"]
STOCK_REJECT_COLUMNS = ["stock_date", "product_id", "max_variation", "closing_stock", "reason"]
# Keys of the dimensions that grow with the business.
MEMBER_KEYS = ("product_key", "customer_key", "employee_key")
SALES_REQUIRED_MEASURES = ["quantity", "litres", "gross_amount", "invoice_total", "invoice_discount", "invoice_net"]


def geography_by_region(dim_geography: DataFrame) -> DataFrame:
    """Lowest geography key per region, compared ignoring case and trailing blanks.

    Sales know only their region, while the dimension holds one row per city;
    this reduces it to one row per region so the lookup never multiplies rows.
    """
    return dim_geography.groupBy(collation_key("region").alias("_region_key")).agg(
        F.min("geography_key").alias("geography_key")
    )


def with_member_keys(lines: DataFrame, *dims: DataFrame) -> DataFrame:
    """``lines`` with the surrogate key of each of ``dims``, found by the id that both have; NULL if unknown.

    A dimension has its key in a column ``NAME_key`` and its id in ``NAME_id``.
    """
    for dim in dims:
        key = next(c for c in MEMBER_KEYS if c in dim.columns)
        name = key.replace("_key", "_id")
        lines = lines.join(dim.select(name, key), name, "left")
    return lines


def resolve_sales(
    sales: DataFrame,
    dim_date: DataFrame,
    dim_product: DataFrame,
    dim_customer: DataFrame,
    dim_employee: DataFrame,
    dim_geography: DataFrame,
    dim_branch: DataFrame,
    buckets: int | None = None,
) -> DataFrame:
    """Processed sales lines with all six keys and ``reason`` (NULL for loadable rows).

    Date, product and customer misses are rejected; employee, geography and
    branch misses (or NULLs) take the unknown member -1.  Rows with a NULL
    required measure are rejected, and so is every row of a (billing_id,
    product_key) pair that occurs more than once among the remaining rows.  With ``buckets``
    the rows come partitioned for a bucketed table, in a column ``bucket``.  Other columns of
    ``sales`` are kept.  Product, customer and employee keys that it already has are taken as they are.
    """
    d = dim_date.select(F.col("date").alias("sale_date"), "date_key")
    members = zip(MEMBER_KEYS, (dim_product, dim_customer, dim_employee))
    g = geography_by_region(dim_geography)
    b = dim_branch.select("branch_id", "branch_key")
    unknown = F.lit(UNKNOWN_KEY)
    looked = (
        with_member_keys(sales, *[dim for key, dim in members if key not in sales.columns])
        .join(F.broadcast(d), "sale_date", "left")
        .withColumn("_region_key", collation_key("region"))
        .join(g, "_region_key", "left")
        .drop("_region_key")
        .join(F.broadcast(b), "branch_id", "left")
        .withColumn("employee_key", F.coalesce("employee_key", unknown))
        .withColumn("geography_key", F.coalesce("geography_key", unknown))
        .withColumn("branch_key", F.coalesce("branch_key", unknown))
    )
    missing_measure = None
    for m in SALES_REQUIRED_MEASURES:
        cond = F.col(m).isNull()
        missing_measure = cond if missing_measure is None else missing_measure | cond
    reason = (
        F.when(F.col("date_key").isNull(), F.lit("date"))
        .when(F.col("product_key").isNull(), F.lit("product"))
        .when(F.col("customer_key").isNull(), F.lit("customer"))
        .when(missing_measure, F.lit("measure"))
    )
    staged = looked.withColumn("reason", reason)
    grain = Window.partitionBy("billing_id", "product_key")
    if buckets:
        # An invoice lies in one bucket, so one shuffle serves this window and the write.  Lines that
        # come partitioned by invoice and were only looked up in broadcast dimensions need none.
        staged = staged.repartition(buckets, "billing_id").withColumn(BUCKET, bucket_of("billing_id", buckets))
    repeats = F.count_if(F.col("reason").isNull()).over(grain)
    return staged.withColumn(
        "reason",
        F.when(F.col("reason").isNull() & (repeats > 1), F.lit("duplicate_key")).otherwise(F.col("reason")),
    )


def sales_fact_rows(resolved: DataFrame) -> DataFrame:
    """Loadable rows of :func:`resolve_sales` in the fact's column order."""
    return resolved.where(F.col("reason").isNull()).select(
        *[F.col(c).cast("int").alias(c) if c.endswith("_key") else F.col(c) for c in SALES_FACT_COLUMNS]
    )


def sales_reject_rows(resolved: DataFrame) -> DataFrame:
    """Rejected rows of :func:`resolve_sales`: the whole sales line and its reason."""
    return resolved.where(F.col("reason").isNotNull()).select(*PROCESSED_SALES_COLUMNS, "reason")


def resolve_stock(daily: DataFrame, dim_date: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Daily stock with date and product keys and ``reason`` (``date``, ``product``, ``measure`` or NULL)."""
    d = dim_date.select(F.col("date").alias("stock_date"), "date_key")
    p = dim_product.select("product_id", "product_key")
    looked = daily.join(F.broadcast(d), "stock_date", "left").join(p, "product_id", "left")
    reason = (
        F.when(F.col("date_key").isNull(), F.lit("date"))
        .when(F.col("product_key").isNull(), F.lit("product"))
        .when(F.col("max_variation").isNull() | F.col("closing_stock").isNull(), F.lit("measure"))
    )
    return looked.withColumn("reason", reason)


def stock_fact_rows(resolved: DataFrame) -> DataFrame:
    return resolved.where(F.col("reason").isNull()).select(
        F.col("date_key").cast("int"), F.col("product_key").cast("int"), "max_variation", "closing_stock"
    )


def stock_reject_rows(resolved: DataFrame) -> DataFrame:
    return resolved.where(F.col("reason").isNotNull()).select(*STOCK_REJECT_COLUMNS)
