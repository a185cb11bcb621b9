"""Product planning: what moves revenue, what the stock is worth and what will sell."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarstar.functions.measures import MONEY, WIDE_MONEY, month_start, proportion
from cellarstar.operators.asof import asof_join

DEFAULT_CUTOFF = dt.date(2024, 1, 1)
LEVEL_MONTHS = 36  # how far back a forecast looks


def product_years(sales: DataFrame) -> DataFrame:
    """Units and gross sales per product and year of processed sales; missing measures count as 0."""
    return sales.groupBy("product_id", F.year("sale_date").alias("year")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity"),
        F.coalesce(F.sum("gross_amount"), F.lit(0)).cast(WIDE_MONEY).alias("gross_amount"),
    )


def revenue_change_drivers(years: DataFrame) -> DataFrame:
    """Split each product's yearly change in gross sales into a volume and a price effect.

    ``years`` are the :func:`product_years`.  The volume effect values the year's units at last
    year's average price; the price effect is the rest, so both add up to the change exactly.
    Each year also counts as the previous one of the next, which takes no join.
    """
    zero, money = F.lit(0).cast("bigint"), F.lit(0).cast(WIDE_MONEY)
    names = ("year", "quantity", "previous_quantity", "gross_amount", "previous_gross")
    as_year = (F.col("year"), F.col("quantity"), zero, F.col("gross_amount"), money)
    as_previous = (F.col("year") + 1, zero, F.col("quantity"), money, F.col("gross_amount"))
    sides = [F.struct(*[value.alias(name) for name, value in zip(names, side)]) for side in (as_year, as_previous)]
    pairs = years.select("product_id", F.inline(F.array(*sides)))
    span = years.agg(F.struct(F.min("year").alias("first"), F.max("year").alias("last"))).scalar()
    sums = pairs.where((F.col("year") > span["first"]) & (F.col("year") <= span["last"])).groupBy("product_id", "year").agg(
        *[F.sum(name).alias(name) for name in ("quantity", "previous_quantity")],
        *[F.sum(name).cast(WIDE_MONEY).alias(name) for name in ("gross_amount", "previous_gross")],
    )
    at_old_price = proportion(F.col("previous_gross"), F.col("quantity"), F.col("previous_quantity"))
    base = F.coalesce(at_old_price, F.col("gross_amount"))
    return sums.select(
        "*",
        (base - F.col("previous_gross")).cast(WIDE_MONEY).alias("volume_effect"),
        (F.col("gross_amount") - base).cast(WIDE_MONEY).alias("price_effect"),
    )


def month_end_stock_value(fact_stock: DataFrame, dim_date: DataFrame, dim_product: DataFrame, intervals: DataFrame) -> DataFrame:
    """Stock of every product at each month end, valued at the list price then in force.

    Months run without gaps from a product's first movement to the last month of the
    whole fact; a month without movements keeps the balance before it.
    """
    # The calendar has a fixed size.
    days = fact_stock.join(F.broadcast(dim_date.select("date_key", "date")), "date_key")
    balances = days.groupBy("product_key", month_start(F.col("date")).alias("month")).agg(F.max_by("closing_stock", "date").alias("stock"))
    latest = days.agg(month_start(F.max("date"))).scalar()
    following = F.lead("month").over(Window.partitionBy("product_key").orderBy("month"))
    held = balances.withColumn("until", F.coalesce(F.add_months(following, -1), latest))
    months = held.select("product_key", "stock", F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    months = months.join(dim_product.select("product_key", "product_id"), "product_key")
    last_instant = F.add_months("month", 1).cast("timestamp_ntz") - F.expr("INTERVAL '0.000001' SECOND")
    priced = asof_join(months.withColumn("last_instant", last_instant), intervals, ["product_id"], "last_instant")
    unit_price = F.coalesce("price", F.lit(0)).cast(MONEY)
    return priced.select(
        "product_id",
        F.last_day("month").alias("month_end"),
        "stock",
        unit_price.alias("unit_price"),
        F.round(F.col("stock") * unit_price, 2).cast(WIDE_MONEY).alias("stock_value"),
    )


def monthly_units(merged: DataFrame) -> DataFrame:
    """Units of the merged sales lines per product and month; undated lines and those without an invoice do not count."""
    dated = merged.where(F.col("billing_id").isNotNull() & F.col("sold_at").isNotNull())
    return dated.groupBy("product_id", month_start(F.col("sold_at")).alias("month_start")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")
    )


def forecast_product_demand(monthly: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Expected units per product for the twelve months from ``cutoff``, the first day of a month.

    ``monthly`` are the :func:`monthly_units`.  The forecast is the product's average month of the
    last three years, or since its first sale, times the season: how a calendar month
    of all products together compares with their average month.  Single products sell too
    unevenly to have a season of their own.  Only months before ``cutoff`` have a part in it.

    Products without a line in the year before ``cutoff`` are left out.  ``actual`` and
    ``last_year`` are the units sold in the month itself and a year earlier.
    """
    ahead = F.months_between("month_start", F.lit(cutoff)).cast("int")
    numbered = monthly.select("product_id", "units", ahead.alias("ahead"))
    n = F.col("ahead")
    known = n.between(-LEVEL_MONTHS, -1)
    near = F.when(n.between(-12, 11), F.struct("ahead", "units"))
    products = numbered.groupBy("product_id").agg(
        F.sum(F.when(known, F.col("units"))).alias("sold"),
        F.least(F.lit(LEVEL_MONTHS), -F.min(F.when(n < 0, n))).alias("months"),
        F.count_if(n.between(-12, -1)).alias("recent"),
        F.map_from_entries(F.collect_list(near)).alias("near"),
    )
    totals = numbered.where(known).groupBy("ahead").agg(F.sum("units").alias("units"))
    average = totals.agg(F.avg("units")).scalar()
    seasons = totals.groupBy(F.pmod("ahead", F.lit(12)).alias("ahead")).agg((F.avg("units") / F.nullif(average, F.lit(0))).alias("season"))
    year = products.where("recent > 0").withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(11))))
    level = F.greatest(F.col("sold") / F.col("months"), F.lit(0.0))  # more returns than sales forecast none
    units = lambda month: F.coalesce(F.try_element_at("near", month), F.lit(0))
    return year.join(F.broadcast(seasons), "ahead", "left").select(  # twelve rows
        "product_id",
        F.add_months(F.lit(cutoff), n).alias("month_start"),
        (level * F.greatest(F.coalesce("season", F.lit(1.0)), F.lit(0.0))).alias("forecast"),
        units(n).alias("actual"),
        units(n - 12).alias("last_year"),
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Summed absolute error of a forecast, beside that of repeating last year."""
    error = lambda guess: F.sum(F.abs(F.col(guess) - F.col("actual"))).cast("double")
    return forecast.agg(error("forecast").alias("forecast_error"), error("last_year").alias("last_year_error"))
