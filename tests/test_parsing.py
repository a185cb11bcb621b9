"""Lenient and strict text parsers on made-up odd values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cellarstar.functions import parsing as P


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,expected",
    [("12", 12), (" 007 ", 7), ("", None), ("1.5", None), ("-3", None), ("x", None), (None, None)],
)
def test_try_integer(spark, text, expected):
    assert one(spark, P.try_integer, text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2.26", Decimal("2.26")),
        (" 3", Decimal("3.00")),
        ("1.255", Decimal("1.26")),
        ("-1.245", Decimal("-1.25")),
        ("1,25", None),
        ("n/a", None),
        ("-", None),
        ("", None),
        (None, None),
    ],
)
def test_try_decimal_rounds_half_away_from_zero(spark, text, expected):
    assert one(spark, P.try_decimal, text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2009-01-10", dt.datetime(2009, 1, 10)),
        ("2009-01-10 10:00:00", dt.datetime(2009, 1, 10, 10)),
        ("01/02/2009", dt.datetime(2009, 1, 2)),
        ("01/02/2009 23:59:59", dt.datetime(2009, 1, 2, 23, 59, 59)),
        ("20090102", dt.datetime(2009, 1, 2)),
        (" 2009-01-10 ", dt.datetime(2009, 1, 10)),
        ("2009-02-30", None),
        ("13/01/2009", None),
        ("1/2/2009", None),
        ("tbd", None),
        ("", None),
    ],
)
def test_try_timestamp_layouts(spark, text, expected):
    assert one(spark, P.try_timestamp, text) == expected


def test_person_dates_accept_t_separator(spark):
    assert one(spark, P.try_date, "1981-07-02T00:00:00") == dt.date(1981, 7, 2)
    assert one(spark, P.try_date, "12/30/1943") == dt.date(1943, 12, 30)


def test_strict_parsers_fail_the_job(spark):
    df = spark.createDataFrame([("x",)], "v string")
    with pytest.raises(Exception):
        df.select(P.strict_integer(F.col("v"), "code")).collect()
    bad = spark.createDataFrame([("13/45/2009 08:00:00",)], "v string")
    with pytest.raises(Exception):
        bad.select(P.strict_us_day(F.col("v"), "date")).collect()
    ok = spark.createDataFrame([(" 01/07/2009 09:00:00",)], "v string")
    assert ok.select(P.strict_us_day(F.col("v"), "date").alias("d")).first()["d"] == dt.date(2009, 1, 7)


def test_min_collated_ignores_case_and_trailing_blanks(spark):
    rows = [(1, "West"), (1, "N/A"), (1, "east"), (2, "north "), (2, "NORTH"), (3, None)]
    df = spark.createDataFrame(rows, "k int, r string")
    got = {r["k"]: r["m"] for r in df.groupBy("k").agg(P.min_collated("r").alias("m")).collect()}
    assert got == {1: "east", 2: "NORTH", 3: None}
    # One value for each group: no sets of spellings are built up.
    assert "collect_set" not in df.groupBy("k").agg(P.min_collated("r"))._jdf.queryExecution().toString()


def test_region_name_and_recode(spark):
    df = spark.createDataFrame([("EAST ",), ("east",), ("",), (None,), ("n/A ",), ("north ",), ("NoRtH",)], "r string")
    names = [r[0] for r in df.select(P.region_name("r")).collect()]
    assert names == ["East", "East", "N/A", "N/A", "N/A", "North", "North"]
    recoded = [r[0] for r in df.select(P.recode_region("r")).collect()]
    assert recoded == ["EAST ", "east", "", None, "n/A ", "north ", "Central"]


def test_seconds_and_cents_are_read_once(spark):
    df = spark.createDataFrame([("2009-01-07 10:00:60", "1.00499999999999"), ("2009-01-07 10:00:59", "-1.005")], "t string, d string")
    got = df.select(P.try_timestamp("t").alias("t"), P.try_decimal("d").cast("string").alias("d")).collect()
    assert [(r["t"], r["d"]) for r in got] == [(None, "1.00"), (dt.datetime(2009, 1, 7, 10, 0, 59), "-1.01")]
