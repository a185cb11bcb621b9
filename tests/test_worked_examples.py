"""Small hand-built inputs covering the edge cases of pricing, discounts, merging, stock and calendar.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from cellarstar.plans import calendar, sales, stock
from cellarstar.sources.tables import STAGING_SCHEMAS, Staging

T = dt.datetime


def frame(spark, name, rows):
    return spark.createDataFrame(rows, STAGING_SCHEMAS[name])


@pytest.fixture(scope="module")
def staging(spark):
    products = [("1", "Cola", "1 Liter"), ("2", "Diet Cola", " 330 cm3 can "), ("3", "Beer", "670 CM3"),
                ("4", "Juice", "2 Liter"), ("5", "Soda", "500 cm3 can"), ("6", "Syrup", "keg")]
    prices = [("1", "2008-01-01", "2.00"), ("1", "2009-01-10 10:00:00", "2.50"), ("1", "2010-01-01", "9.00"),
              ("2", "2008-01-01", "1.00"), ("2", "2009-02-01", "n/a"), ("3", "2009-06-01", "3.00"),
              ("4", "2008-01-01", "10.05"), ("5", "2008-01-01", "1.20"), ("5", "2008-01-01", "1.50"),
              ("6", "bad", "7.00"), ("x", "2008-01-01", "5.00")]
    discounts = [("1", "2008-01-01", "2008-12-31", "20", "5"), ("2", "2009-01-01", None, "10", "10"),
                 ("3", "2009-01-01", "2009-01-31", "50", "15"), ("4", "2008-01-01", "bad", "0", "90")]
    history = [(1, 100, T(2008, 6, 1), 1, 536871149, 1, 4), (2, 100, T(2008, 6, 1), 1, 536871149, 1, 6),
               (3, 100, T(2008, 6, 1), 1, 536871149, None, 3), (4, 101, T(2008, 12, 31, 15), 1, 7, 1, 20),
               (5, 102, T(2008, 12, 30), 2, 7, 2, 5), (6, 103, None, 1, 7, 1, 1), (7, None, T(2008, 6, 1), 1, 7, 1, 1),
               (8, 104, None, 2, 7, 1, 1)]
    headers = [(1, 102, T(2009, 1, 2), 2, 7, None, None, "east", 2), (2, 104, T(2009, 1, 5), 2, 7, None, None, "West", 2),
               (3, 200, T(2009, 1, 10, 10), 1, 7, None, None, "north", 1), (4, 201, T(2009, 3, 1), 2, 7, None, None, "West", 2),
               (5, 202, T(2009, 3, 1), 1, 7, None, None, "South", 1), (6, 203, T(2009, 3, 1), 1, 7, None, None, "South", 1),
               (7, 204, T(2009, 3, 1), 1, 7, None, None, "South", 1)]
    lines = [(102, 2, 7), (104, 1, 2), (200, 1, 20), (200, 2, 10), (201, 2, 3), (201, 3, 2), (201, 6, 1),
             (201, 99, 1), (202, 4, 1), (203, 5, 2), (999, 1, 1)]
    tables = {
        "product_file": frame(spark, "product_file", products),
        "price_list": frame(spark, "price_list", prices),
        "discount_rules": frame(spark, "discount_rules", discounts),
        "billing_history": frame(spark, "billing_history", history),
        "billing_headers": frame(spark, "billing_headers", headers),
        "billing_lines": frame(spark, "billing_lines", lines),
    }
    return Staging(spark, None, tables)


EXPECTED_SALES = {
    # (billing, product): (date, branch, region, qty, litres, gross, total, pct, discount, net)
    (100, 1): ("2008-06-01", -1, "N/A", 10, "10.00", "20.00", "20.00", "5.00", "1.00", "19.00"),
    (101, 1): ("2008-12-31", -1, "N/A", 20, "20.00", "40.00", "40.00", "0.00", "0.00", "40.00"),
    (102, 2): ("2008-12-30", -1, "east", 12, "3.96", "12.00", "12.00", "0.00", "0.00", "12.00"),
    (104, 1): ("2009-01-05", -1, "N/A", 3, "3.00", "6.00", "6.00", "0.00", "0.00", "6.00"),
    (200, 1): ("2009-01-10", 1, "Central", 20, "20.00", "50.00", "60.00", "15.00", "9.00", "51.00"),
    (200, 2): ("2009-01-10", 1, "Central", 10, "3.30", "10.00", "60.00", "15.00", "9.00", "51.00"),
    (201, 2): ("2009-03-01", 2, "West", 3, "0.99", "0.00", "0.00", "0.00", "0.00", "0.00"),
    (201, 3): ("2009-03-01", 2, "West", 2, "1.34", "0.00", "0.00", "0.00", "0.00", "0.00"),
    (201, 6): ("2009-03-01", 2, "West", 1, "0.00", "0.00", "0.00", "0.00", "0.00", "0.00"),
    (201, 99): ("2009-03-01", 2, "West", 1, "0.00", "0.00", "0.00", "0.00", "0.00", "0.00"),
    (202, 4): ("2009-03-01", 1, "South", 1, "2.00", "10.05", "10.05", "10.00", "1.01", "9.05"),
    (203, 5): ("2009-03-01", 1, "South", 2, "1.00", "3.00", "3.00", "0.00", "0.00", "3.00"),
}


def test_processed_sales_worked_example(staging):
    rows = sales.processed_sales(staging, view_name=None).collect()
    got = {
        (r.billing_id, r.product_id): (
            r.sale_date.isoformat(), r.branch_id, r.region, r.quantity, str(r.litres), str(r.gross_amount),
            str(r.invoice_total), str(r.discount_pct), str(r.invoice_discount), str(r.invoice_net),
        )
        for r in rows
    }
    assert len(rows) == len(EXPECTED_SALES)
    assert got == EXPECTED_SALES


def test_any_number_of_discount_rules(spark):
    """Rules that cannot match change nothing, whatever their number or dates; NULL ids do not matter."""
    when = dt.datetime(2009, 5, 1, 12)
    rows = [(1, None, when, D("100.00")), (2, 7, when, D("9.99")), (3, None, when, None), (4, 1, None, D("100.00"))]
    invoices = spark.createDataFrame(rows, "billing_id int, customer_id int, invoice_date timestamp_ntz, invoice_total decimal(18,2)")
    rule = [("1", "2009-01-01", "2009-12-31", "10", "10"), ("2", "2009-05-01", None, "10", "5")]
    idle = [("0", "0000-01-01", "0001-01-01", "0", "90"), *((str(i), "2009-05-02", None, "0", "50") for i in range(3, 1003))]
    for rules in (rule, rule + idle):
        got = sales.best_discount(invoices, frame(spark, "discount_rules", rules))
        assert {r.billing_id: r.discount_pct for r in got.collect()} == {1: 10, 2: 0, 3: 0, 4: 0}


def test_daily_stock_worked_example(spark):
    moves = frame(spark, "stock_moves", [
        ("1", "01/05/2009 08:00:00", D("100.00")), ("1", "01/05/2009 17:00:00", D("-30.00")),
        ("1", " 01/07/2009 09:00:00", D("-5.00")), ("1", "01/07/2009 10:00:00", D("-20.00")),
        ("2", "01/05/2009 08:00:00", D("10.00")), ("2", "01/05/2009 09:00:00", D("10.00")),
        ("002", "01/06/2009 08:00:00", D("1.00")), ("3", "01/05/2009 08:00:00", None),
    ])
    got = {(r.stock_date.isoformat(), r.product_id): (r.max_variation, r.closing_stock)
           for r in stock.daily_stock(moves).collect()}
    assert got == {
        ("2009-01-05", 1): (D("100.00"), D("70.00")),
        ("2009-01-07", 1): (D("-5.00"), D("45.00")),
        ("2009-01-05", 2): (D("10.00"), D("20.00")),
        ("2009-01-06", 2): (D("1.00"), D("21.00")),
        ("2009-01-05", 3): (None, None),
    }
    running = sorted((r.product_id, r.stock_date.isoformat(), r.running_balance)
                     for r in stock.running_stock(moves).collect() if r.product_id == 2)
    assert [r[2] for r in running] == [D("10.00"), D("20.00"), D("21.00")]


@pytest.mark.parametrize("code,when", [("x", "01/05/2009 08:00:00"), ("1", "13/45/2009 08:00:00")])
def test_daily_stock_fails_on_bad_input(spark, code, when):
    moves = frame(spark, "stock_moves", [(code, when, D("1.00"))])
    with pytest.raises(Exception):
        stock.daily_stock(moves).collect()


def test_calendar_worked_example(spark):
    holidays = frame(spark, "holiday_sheet", [("2000-01-01", "New Year"), ("2000-01-01 00:00:00", "Millennium"),
                                              ("1999-12-25", "Christmas"), (None, "Nothing")])
    dim = calendar.dim_date(spark, holidays)
    assert dim.count() == 36525
    rows = {r.date_key: r for r in dim.where("date_key in (1, 2, 60, 182, 183, 36525)").collect()}
    expect = {
        1: ("2000-01-01", "January", 1, 1, 7, "Saturday", True, True, "Millennium"),
        2: ("2000-01-02", "January", 1, 1, 1, "Sunday", True, False, None),
        60: ("2000-02-29", "February", 1, 1, 3, "Tuesday", False, False, None),
        182: ("2000-06-30", "June", 2, 1, 6, "Friday", False, False, None),
        183: ("2000-07-01", "July", 3, 2, 7, "Saturday", True, False, None),
        36525: ("2099-12-31", "December", 4, 2, 5, "Thursday", False, False, None),
    }
    for k, e in expect.items():
        r = rows[k]
        assert (r.date.isoformat(), r.month_name, r.quarter, r.semester, r.weekday, r.weekday_name,
                r.is_weekend, r.is_holiday, r.holiday_name) == e


def test_calendar_names_in_another_language(spark):
    months = ["enero", "febrero", "marzo", "abril", "mayo", "junio", "julio", "agosto", "septiembre", "octubre",
              "noviembre", "diciembre"]
    days = ["domingo", "lunes", "martes", "miercoles", "jueves", "viernes", "sabado"]
    cal = calendar.calendar(spark, dt.date(2000, 1, 1), dt.date(2000, 1, 2), months, days)
    assert [(r.month_name, r.weekday_name) for r in cal.orderBy("date").collect()] == [
        ("enero", "sabado"), ("enero", "domingo")]


def test_undated_movements_count_in_every_balance(spark):
    moves = frame(spark, "stock_moves", [("1", "01/05/2009 08:00:00", D("10.00")), ("1", None, D("3.00"))])
    assert {r.stock_date and r.stock_date.day: r.closing_stock for r in stock.daily_stock(moves).collect()} == {None: D("3.00"), 5: D("13.00")}
    assert [(r.month_start, r.month_end_stock) for r in stock.monthly_stock_flow(moves).orderBy("month_start").collect()] == [
        (None, D("3.00")), (dt.date(2009, 1, 1), D("13.00")),
    ]


def test_running_balance_takes_equal_movements_one_by_one(spark):
    day = "01/05/2009 08:00:00"
    rows = [("1", None, D("3.00")), ("1", day, None), ("1", day, D("-2.00")), ("1", day, D("-2.00")), ("1", day, D("5.00")), ("2", day, None)]
    found = stock.running_stock(frame(spark, "stock_moves", rows * 2)).collect()
    balances = sorted((r.product_id, r.stock_date is not None, -1 if r.variation is None else 0, r.variation or D(0), r.running_balance or D(0)) for r in found)
    assert [row[-1] for row in balances if row[:3] == (1, True, 0)] == [D("-2.00"), D("0.00"), D("2.00"), D("4.00"), D("3.00"), D("8.00")]
    assert [row[-1] for row in balances if row[:2] == (1, False)] == [D("3.00"), D("6.00")]
    assert [r.running_balance for r in found if r.product_id == 2] == [None, None]
