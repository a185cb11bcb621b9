"""Customer and product analyses beyond what their reference SQL shows.

All small rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from cellarstar import jobs
from cellarstar.functions.measures import proportion
from cellarstar.operators.ranks import group_bounds
from cellarstar.plans import products


def test_proportion_rounds_once_and_away_from_zero(spark):
    rows = [("100.00", 1, 3), ("0.01", 1, 2), ("-0.01", 1, 2), ("0.03", -1, 2), ("10.00", 2, -3), ("5.00", 1, 0), ("0.00", 7, 9),
            ("0.01", 4999999, 10000000), ("99999999999999.99", 123456, 7)]
    df = spark.createDataFrame([(Decimal(a), b, c) for a, b, c in rows], "a decimal(28,2), b bigint, c bigint")
    got = [r[0] for r in df.select(proportion(F.col("a"), F.col("b"), F.col("c"))).collect()]

    def exact(a, b, c):
        cents = Fraction(a) * 100 * b / c
        whole, rest = divmod(abs(cents), 1)
        return Decimal(int(whole + (rest >= Fraction(1, 2))) * (-1 if cents < 0 else 1)).scaleb(-2)

    assert got == [exact(*row) if row[2] else None for row in rows]


@pytest.mark.parametrize("values", [[5], [1, 1, 1, 1], [1, 2, 2, 2, 2, 2, 2, 2, 3, 9], [(i * i) % 1013 for i in range(3000)]])
def test_group_bounds_equal_counting_lower_values(spark, values):
    df = spark.createDataFrame([("m", v) for v in values], "measure string, value bigint")
    bounds = group_bounds(df, 5).first().bounds
    for v in set(values):
        lower = sum(other < v for other in values)
        assert 1 + sum(b is not None and v >= b for b in bounds) == 1 + 5 * lower // len(values)


def test_forecast_beats_last_year_on_unseen_months(spark, sf_dir):
    forecast = jobs.forecast_product_demand(spark, sf_dir)
    rows = forecast.collect()
    assert len({(r.product_id, r.month_start) for r in rows}) == len(rows) == 12 * len({r.product_id for r in rows})
    assert all(0 <= r.forecast < float("inf") for r in rows)
    errors = spark.table("forecast_errors").first()
    assert errors.last_year_error == sum(abs(r.last_year - r.actual) for r in rows)
    assert errors.forecast_error <= 0.9 * errors.last_year_error


def month_rows(spark, rows):
    return spark.createDataFrame([(p, dt.date(y, m, 1), n) for p, y, m, n in rows], "product_id bigint, month_start date, units bigint")


def test_forecast_ignores_months_from_the_cutoff_on(spark):
    past = [(1, 2022, 3, 10), (1, 2023, 3, 30), (1, 2023, 12, 5), (2, 2023, 12, 0), (3, 2021, 5, 9), (4, 2023, 11, -4)]
    later = [(1, 2024, 1, 1000), (2, 2024, 3, 70), (5, 2024, 2, 8), (1, 2025, 1, 6)]
    result = lambda rows: {(r.product_id, r.month_start.month): r for r in products.forecast_product_demand(month_rows(spark, rows)).collect()}
    before, after = result(past), result(past + later)
    assert {p for p, _ in after} == {1, 2, 4}
    assert {k: r.forecast for k, r in before.items()} == {k: r.forecast for k, r in after.items()}
    assert (after[1, 1].actual, after[1, 3].last_year, after[2, 3].actual, after[2, 4].actual) == (1000, 30, 70, 0)
    # Product 1 sold 45 in the 22 months since its first sale; a March is 20 on average, a month with sales 10.
    assert after[1, 3].forecast == pytest.approx(45 / 22 * 20 / 10)
    assert all(r.forecast == 0 for (p, _), r in after.items() if p in (2, 4))


def test_month_end_stock_fills_months_and_takes_the_price_then_in_force(spark):
    dim_date = spark.sql("SELECT CAST(date_format(d, 'yyyyMMdd') AS INT) AS date_key, d AS date FROM "
                         "(SELECT explode(sequence(DATE'2020-01-01', DATE'2020-12-31')) AS d)")
    fact = spark.createDataFrame([(20200131, 7, Decimal("3.50")), (20200105, 7, Decimal("9.00")), (20200401, 8, Decimal("-1.00"))],
                                 "date_key int, product_key int, closing_stock decimal(18,2)")
    dim_product = spark.createDataFrame([(7, 70), (8, 80)], "product_key int, product_id bigint")
    at = dt.datetime
    intervals = spark.createDataFrame(
        [(70, at(2020, 2, 29, 23, 59, 59), at(2020, 4, 1), Decimal("1.01")), (70, at(2020, 4, 1), None, Decimal("2.00"))],
        "product_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, price decimal(18,2)")
    rows = products.month_end_stock_value(fact, dim_date, dim_product, intervals).orderBy("product_id", "month_end").collect()
    cents = lambda x: Decimal(x).quantize(Decimal("0.01"), ROUND_HALF_UP)
    assert [tuple(r) for r in rows] == [
        (70, dt.date(2020, 1, 31), cents("3.5"), cents(0), cents(0)),
        (70, dt.date(2020, 2, 29), cents("3.5"), cents("1.01"), cents("3.54")),
        (70, dt.date(2020, 3, 31), cents("3.5"), cents("1.01"), cents("3.54")),
        (70, dt.date(2020, 4, 30), cents("3.5"), cents(2), cents(7)),
        (80, dt.date(2020, 4, 30), cents(-1), cents(0), cents(0)),
    ]
