"""Calendar dimension and the holiday list that marks it.

The calendar is generated with ``spark.range`` (one row per day, keys derived
from the date so a rerun gives identical keys), then holidays are attached by a
left join on the exact date.  The holiday sheet has a fixed, small size, so it
is broadcast.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarstar.functions.parsing import min_collated

CALENDAR_START = dt.date(2000, 1, 1)
CALENDAR_END = dt.date(2099, 12, 31)

_HOLIDAY_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?$"


def holiday_dates(holidays: DataFrame) -> DataFrame:
    """One holiday name per date.

    Dates are trimmed ``yyyy-MM-dd``, optionally followed by `` 00:00:00``; rows
    without a date are dropped and any other unparsable date fails the job.  The
    name is the lowest non-NULL one ignoring case and trailing blanks (spelled as
    found); ``names_count`` counts the distinct raw names of the date.
    """
    raw = F.trim(F.col("holiday_date"))
    day = F.try_to_date(F.substring(raw, 1, 10), "yyyy-MM-dd")
    checked = F.when(raw.rlike(_HOLIDAY_DATE) & day.isNotNull(), day).otherwise(
        F.raise_error(F.concat(F.lit("unparsable holiday_date: "), raw)).cast("date")
    )
    rows = holidays.where(F.col("holiday_date").isNotNull()).select(
        checked.alias("holiday_date"), F.col("holiday_name")
    )
    return rows.groupBy("holiday_date").agg(
        min_collated("holiday_name").alias("holiday_name"),
        F.count_distinct("holiday_name").alias("names_count"),
    )


def calendar(
    spark: SparkSession,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
    month_names: Sequence[str] | None = None,
    weekday_names: Sequence[str] | None = None,
) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with date parts and names.

    ``date_key`` is days since ``start`` plus one; weekday runs Sunday 1 to
    Saturday 7.  Names are full English names unless ``month_names`` (January
    first, 12 entries) or ``weekday_names`` (Sunday first, 7 entries) give
    another language.
    """
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    base = spark.range(days).select((F.col("id") + 1).cast("int").alias("date_key"), d.alias("date"))
    month_name = F.date_format("date", "MMMM")
    if month_names is not None:
        month_name = F.element_at(F.array(*[F.lit(n) for n in month_names]), F.month("date"))
    weekday_name = F.date_format("date", "EEEE")
    if weekday_names is not None:
        weekday_name = F.element_at(F.array(*[F.lit(n) for n in weekday_names]), F.dayofweek("date"))
    q = F.quarter("date")
    return base.select(
        "date_key",
        "date",
        F.dayofmonth("date").alias("day"),
        F.month("date").alias("month"),
        month_name.alias("month_name"),
        q.alias("quarter"),
        ((q + 1) / 2).cast("int").alias("semester"),
        F.year("date").alias("year"),
        F.dayofweek("date").alias("weekday"),
        weekday_name.alias("weekday_name"),
        F.dayofweek("date").isin(1, 7).alias("is_weekend"),
    )


def dim_date(
    spark: SparkSession,
    holidays: DataFrame,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
    month_names: Sequence[str] | None = None,
    weekday_names: Sequence[str] | None = None,
) -> DataFrame:
    """Calendar dimension with weekend and holiday flags; holidays do not repeat yearly."""
    cal = calendar(spark, start, end, month_names, weekday_names)
    h = holiday_dates(holidays).select(
        F.col("holiday_date").alias("date"), F.col("holiday_name").alias("_name"), F.lit(True).alias("_hit")
    )
    joined = cal.join(h, "date", "left")
    return joined.select(
        "date_key",
        "date",
        "day",
        "month",
        "month_name",
        "quarter",
        "semester",
        "year",
        "weekday",
        "weekday_name",
        "is_weekend",
        F.coalesce(F.col("_hit"), F.lit(False)).alias("is_holiday"),
        F.col("_name").alias("holiday_name"),
    )
