"""Customer analysis over processed sales: who stays, and who is worth most."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarstar.functions.measures import WIDE_MONEY, month_start
from cellarstar.operators.ranks import group_bounds


def customer_retention(sales: DataFrame) -> DataFrame:
    """Of the customers won in each month, how many buy in every later month and what they spend.

    Lines without a customer do not count.  A customer's lines are added up by month
    before anything else, so one with very many lines is a few rows from then on.
    """
    known = sales.where(F.col("customer_id").isNotNull())
    months = known.groupBy("customer_id", month_start(F.col("sale_date")).alias("month")).agg(F.sum("gross_amount").alias("gross"))
    won = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    number = F.months_between("month", "cohort_month").cast("int").alias("month_number")
    active = won.groupBy("cohort_month", number).agg(
        F.count(F.lit(1)).alias("active_customers"), F.coalesce(F.sum("gross"), F.lit(0)).cast(WIDE_MONEY).alias("gross_amount")
    )
    # Every customer of a cohort buys in its first month.
    size = F.first("active_customers").over(Window.partitionBy("cohort_month").orderBy("month_number"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month",
        "month_number",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        "gross_amount",
    )


def customer_value_scores(summary: DataFrame) -> DataFrame:
    """Score each customer from 1 to 5 among all, by last sale, number of invoices and net amount.

    ``summary`` is the customer purchase summary; it is read several times.  A score is
    1 plus the fifths of all customers that have a lower value, so equal values score the same.
    """
    customers = summary.select("customer_id", "last_sale", "invoices", F.coalesce("invoice_net", F.lit(0)).cast(WIDE_MONEY).alias("invoice_net"))
    measures = {
        "recency_score": F.unix_date("last_sale").cast(WIDE_MONEY),
        "frequency_score": F.col("invoices").cast(WIDE_MONEY),
        "value_score": F.col("invoice_net"),
    }
    pairs = [part for name, value in measures.items() for part in (F.lit(name), value)]
    found = group_bounds(customers.select(F.explode(F.create_map(*pairs)).alias("measure", "value")), 5)
    bounds = found.agg(F.map_from_entries(F.collect_list(F.struct("measure", "bounds")))).scalar()

    def score(name, value):
        return sum((F.when(value >= bounds[name][k], 1).otherwise(0) for k in range(4)), F.lit(1))

    return customers.select("*", *[score(name, value).alias(name) for name, value in measures.items()])
