"""Stock: daily closing balances from the signed movement ledger.

The ledger can be huge and one product holds a large share of it, so no window
ever runs over raw movements partitioned by product alone:

* :func:`daily_movements` first aggregates to one row per product-day (partial
  aggregation absorbs the hot product before the shuffle), and the cumulative
  balance is a window over those daily rows, whose count per product is bounded
  by the calendar, not by the data volume.
* :func:`running_stock` needs a balance per movement; it adds the balance
  carried in from earlier days to a running sum inside each product-day, a
  window partitioned by (product, day), which spreads a hot product over many
  tasks.

Parsing is strict: a product code or date that does not parse fails the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarstar.functions.measures import MONEY, month_start
from cellarstar.functions.parsing import strict_integer, strict_us_day

DEFAULT_AS_OF = dt.date(2015, 6, 30)
KEY = ["product_id", "stock_date"]

UNDATED = "0001-01-01"  # undated movements come before every day


def day_order():
    """Undated movements come before every day, so all balances of their product include them."""
    return F.col("stock_date").asc_nulls_first()


def null_safe_on(left: DataFrame, right: DataFrame, keys=KEY):
    """Join condition equating ``keys`` with NULL equal to NULL."""
    cond = None
    for k in keys:
        eq = left[k].eqNullSafe(right[k])
        cond = eq if cond is None else cond & eq
    return cond


def parse_moves(moves: DataFrame) -> DataFrame:
    """Movements with integer ``product_id`` and ``stock_date`` (time of day dropped).

    ``'2'``, ``'002'`` and ``' 2'`` are one product.  Any code or date that does
    not parse raises an error when the job runs.
    """
    return moves.select(
        strict_integer("product_code", "product_code").alias("product_id"),
        strict_us_day("moved_at", "moved_at").alias("stock_date"),
        F.col("variation").cast(MONEY).alias("variation"),
    )


def daily_movements(moves: DataFrame) -> DataFrame:
    """One row per product-day with movements and the end-of-day balance.

    Columns: ``product_id, stock_date, max_variation`` (largest single movement),
    ``day_net``, ``receipts``, ``issues``, ``moves`` (non-NULL movements) and
    ``closing_stock`` (all movements of the product up to that day's end).
    NULL variations are ignored; a value with nothing to sum is NULL.
    """
    return daily_movements_parsed(parse_moves(moves))


def daily_stock(moves: DataFrame, view_name: str | None = None) -> DataFrame:
    """Per product-day with movements: largest single movement and closing balance.

    Days without movement are absent; balances may be negative.  When
    ``view_name`` is given the result is also published as a temporary view.
    """
    out = daily_movements(moves).select("stock_date", "product_id", "max_variation", "closing_stock")
    if view_name:
        out.createOrReplaceTempView(view_name)
    return out


def running_stock(moves: DataFrame) -> DataFrame:
    """Balance after each movement, per product by day then variation (NULL first).

    Rows tied on product, day and variation take successive sums.
    """
    # Equal movements of a day are counted before the shuffle, so even a day with very many
    # has only its distinct variations in one task.
    before = Window.partitionBy("product_id").orderBy(day_order()).rowsBetween(Window.unboundedPreceding, -1)
    ties = parse_moves(moves).groupBy(*KEY, "variation").agg(F.count(F.lit(1)).alias("_ties"))
    tied_sum = F.col("variation") * F.col("_ties")
    carried = ties.groupBy(*KEY).agg(F.sum(tied_sum).alias("_day_net")).withColumn("_carried", F.sum("_day_net").over(before))
    smaller = Window.partitionBy(*KEY).orderBy(F.col("variation").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    rows = ties.withColumn("_smaller", F.sum(tied_sum).over(smaller))
    joined = rows.join(carried, null_safe_on(rows, carried), "inner").select(
        rows["product_id"], rows["stock_date"], "variation", "_smaller", "_carried", F.explode(F.sequence(F.lit(1), "_ties")).alias("_nth")
    )
    parts = [F.col("_carried"), F.col("_smaller"), F.col("variation") * F.col("_nth")]
    balance = F.when(F.coalesce(*parts).isNotNull(), sum(F.coalesce(part, F.lit(0)) for part in parts)).cast(MONEY)
    return joined.select("product_id", "stock_date", "variation", balance.alias("running_balance"))


def stock_on_date(moves: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each product's balance at the end of its latest movement day on or before ``as_of``."""
    daily = daily_stock(moves).where(F.col("stock_date") <= F.lit(as_of))
    return daily.groupBy("product_id").agg(
        F.max("stock_date").alias("last_move_date"),
        F.max_by("closing_stock", "stock_date").alias("stock"),
    )


def negative_stock_days(moves: DataFrame) -> DataFrame:
    """Products whose end-of-day balance went below zero: how often, since when, how low."""
    neg = daily_stock(moves).where(F.col("closing_stock") < 0)
    return neg.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("negative_days"),
        F.min("stock_date").alias("first_negative_date"),
        F.min("closing_stock").alias("lowest_stock"),
    )


def monthly_stock_flow(moves: DataFrame) -> DataFrame:
    """Monthly receipts, issues, net change and movement count per product, with month-end balance."""
    daily = daily_movements(moves).withColumn("month_start", month_start(F.col("stock_date")))
    zero = F.lit(0).cast(MONEY)
    out = daily.groupBy("product_id", "month_start").agg(
        F.sum("receipts").alias("_r"),
        F.sum("issues").alias("_i"),
        F.sum("moves").alias("moves"),
        # Undated movements form a month of their own, with one balance.
        F.max_by("closing_stock", F.coalesce("stock_date", F.to_date(F.lit(UNDATED)))).alias("month_end_stock"),
    )
    receipts = F.coalesce(F.col("_r"), zero).cast(MONEY)
    issues = F.coalesce(F.col("_i"), zero).cast(MONEY)
    return out.select(
        "product_id",
        "month_start",
        receipts.alias("receipts"),
        issues.alias("issues"),
        (receipts + issues).cast(MONEY).alias("net_change"),
        "moves",
        "month_end_stock",
    )


def restate_daily_stock(old_daily: DataFrame, all_moves: DataFrame, late_moves: DataFrame) -> DataFrame:
    """Product-days whose daily stock changes or appears when ``late_moves`` arrive.

    Only products touched by the late batch are recomputed, over all their
    movements (a late row restates every later day of its product).  Returns
    the new values with ``change`` = ``'new'`` or ``'changed'``.
    """
    touched = parse_moves(late_moves).select("product_id").distinct()
    moves = parse_moves(all_moves)
    affected_moves = moves.join(touched, null_safe_on(moves, touched, ["product_id"]), "left_semi")
    new = (
        daily_movements_parsed(affected_moves)
        .select("stock_date", "product_id", "max_variation", "closing_stock")
    )
    old = old_daily.join(touched, null_safe_on(old_daily, touched, ["product_id"]), "left_semi").select(
        "stock_date",
        "product_id",
        F.col("max_variation").alias("_old_max"),
        F.col("closing_stock").alias("_old_close"),
        F.lit(True).alias("_present"),
    )
    cmp = new.join(old, null_safe_on(new, old), "left").select(
        new["stock_date"], new["product_id"], "max_variation", "closing_stock", "_old_max", "_old_close", "_present"
    )
    differs = ~F.col("max_variation").eqNullSafe(F.col("_old_max")) | ~F.col("closing_stock").eqNullSafe(
        F.col("_old_close")
    )
    return cmp.where(F.col("_present").isNull() | differs).select(
        "stock_date",
        "product_id",
        "max_variation",
        "closing_stock",
        F.when(F.col("_present").isNull(), F.lit("new")).otherwise(F.lit("changed")).alias("change"),
    )


def daily_movements_parsed(parsed: DataFrame) -> DataFrame:
    """:func:`daily_movements` over already-parsed movements."""
    v = F.col("variation")
    daily = parsed.groupBy("product_id", "stock_date").agg(
        F.max(v).cast(MONEY).alias("max_variation"),
        F.sum(v).alias("day_net"),
        F.sum(F.when(v > 0, v)).alias("receipts"),
        F.sum(F.when(v < 0, v)).alias("issues"),
        F.count(v).alias("moves"),
    )
    upto = Window.partitionBy("product_id").orderBy(day_order()).rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("closing_stock", F.sum("day_net").over(upto).cast(MONEY))
