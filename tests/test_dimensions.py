"""Dimension rules on small made-up feeds: winners, trimming, unknown members, keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cellarstar.plans import dimensions
from cellarstar.sources.tables import STAGING_SCHEMAS


def frame(spark, name, rows):
    return spark.createDataFrame(rows, STAGING_SCHEMAS[name])


def test_dim_product_rules(spark):
    # Made-up product file rows, including a repeated code, padding and junk codes.
    rows = [("1", "Brisa Cola", "1 Liter"), ("001", "Agua Water", " 330 cm3 can "), ("2", "DIET Tonic", "2 liter"),
            ("3", None, None), ("x", "Junk", "1 Liter"), (" 4", "Dietary Stout", "keg")]
    dim = {r.product_id: r for r in dimensions.dim_product(frame(spark, "product_file", rows)).collect()}
    assert sorted(dim) == [1, 2, 3, 4]
    assert (dim[1].description, dim[1].presentation, dim[1].capacity_ml, dim[1].container) == (
        "Agua Water", "330 cm3 can", 330, "Can")
    assert dim[2].is_diet and dim[2].category == "Soft Drink" and dim[2].container == "Bottle"
    assert (dim[3].description, dim[3].presentation, dim[3].capacity_ml, dim[3].container) == ("N/A", "N/A", 0, "N/A")
    assert not dim[4].is_diet and dim[4].category == "Beer"
    assert sorted(r.product_key for r in dim.values()) == [1, 2, 3, 4]


def test_dim_customer_prefers_wholesale_and_lowest_row(spark):
    # Made-up customer feeds: one id in both feeds, one repeated with different names.
    wholesale = frame(spark, "wholesale_customers", [(" 7 ", "Zed Ltd", "1970-01-02", "Town", "ST ", "01234"),
                                                     ("7", "Abe Ltd", None, "Town", "ST", "1234")])
    retail = frame(spark, "retail_customers", [("7", "Retail Seven", "1980-05-05", "Town", "ST", "1234"),
                                               ("8", None, "13/45/1990", None, None, None), ("", "Blank", None, None, None, None)])
    regions = frame(spark, "region_file", [("NORTH ", "St", "town", "1234")])
    dim = {r.customer_id: r for r in dimensions.dim_customer(wholesale, retail, regions).collect()}
    assert sorted(dim) == ["7", "8"]
    assert (dim["7"].customer_type, dim["7"].full_name, dim["7"].birth_date, dim["7"].region) == (
        "Wholesale", "Abe Ltd", None, "North")
    assert (dim["8"].customer_type, dim["8"].full_name, dim["8"].birth_date) == ("Retail", "N/A", None)


def test_dim_employee_ages_and_unknown_member(spark):
    # Made-up staff rows: the second sheet row for 100 loses on name order.
    staff = frame(spark, "staff", [("100", "Ann", "Seller ", "2010-03-01", "1990-06-15", "University", "F"),
                                   ("100", "Bob", "Seller", "2011-01-01", "1991-01-01", None, "M"),
                                   ("101", None, None, "bad", "12/31/1960", None, None)])
    dim = {r.employee_id: r for r in dimensions.dim_employee(staff, as_of=dt.date(2025, 6, 15)).collect()}
    assert set(dim) == {"100", "101", dimensions.UNKNOWN_EMPLOYEE_ID}
    assert (dim["100"].full_name, dim["100"].category, dim["100"].age, dim["100"].seniority, dim["100"].age_band) == (
        "Ann", "Seller", 35, 15, "30-39")
    assert (dim["101"].full_name, dim["101"].hire_date, dim["101"].age, dim["101"].age_band) == ("N/A", None, 64, "60+")
    unknown = dim[dimensions.UNKNOWN_EMPLOYEE_ID]
    assert unknown.employee_key == -1 and unknown.full_name == "N/A" and unknown.age is None
    assert sorted(r.employee_key for r in dim.values()) == [-1, 1, 2]


def test_dim_geography_merges_spellings(spark):
    # Made-up region file rows differing only in case and trailing blanks.
    regions = frame(spark, "region_file", [("North", "Brazan", "Oripo", "98549"), ("NORTH ", "Brazan", "oripo", "98549"),
                                           ("East", "X", "Y", None), ("East", "X", "Y", None), ("West", None, "Z", "1")])
    dim = dimensions.dim_geography(regions)
    rows = {(r.region, r.state, r.city, r.zipcode): r.geography_key for r in dim.collect()}
    assert ("NORTH ", "Brazan", "Oripo", "98549") in rows and ("East", "X", "Y", None) in rows
    assert rows[("N/A", "N/A", "N/A", "N/A")] == -1
    assert len(rows) == 3 and dim.where(F.col("geography_key") == -1).count() == 1
