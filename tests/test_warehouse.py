"""Warehouse load laws: counts add up, keys hold, reruns and resumes give the same tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cellarstar import jobs
from cellarstar.plans import sales, warehouse
from cellarstar.plans.reports import package, product_line, sales_by_category_month
from cellarstar.plans.sales import processed_sales
from cellarstar.sources.tables import Staging
from compare import as_multiset


@pytest.fixture(scope="module")
def loaded(spark, small_dir):
    import tempfile

    target = tempfile.mkdtemp(prefix="cellarstar-wh-")
    load = warehouse.WarehouseLoad(spark, Staging(spark, small_dir), target)
    report = {r.table_name: (r.written_rows, r.rejected_rows) for r in load.run().collect()}
    return load, report, target


def test_every_table_published(loaded):
    _, report, _ = loaded
    assert list(report) == list(warehouse.TABLES)
    assert report["dim_date"] == (36525, 0)


def test_fact_rows_plus_rejects_equal_processed_sales(spark, loaded, small_dir):
    load, report, _ = loaded
    n = processed_sales(Staging(spark, small_dir), view_name=None).count()
    assert sum(report["fact_sales"]) == n
    fact = load.table("fact_sales")
    assert fact.groupBy("billing_id", "product_key").count().where("count > 1").count() == 0
    reasons = {r.reason for r in load.rejects("fact_sales").select("reason").distinct().collect()}
    assert reasons <= {"date", "product", "customer", "measure", "duplicate_key"}


def test_resuming_a_second_load_reloads_every_table(spark, small_dir, scratch):
    """Tables of an earlier load do not pass for those of the stopped one."""
    first = Staging(spark, small_dir)
    changed = first.with_table("billing_headers", first.billing_headers.where("billing_id % 3 <> 0"))
    warehouse.WarehouseLoad(spark, first, f"{scratch}/stopped").run()
    warehouse.WarehouseLoad(spark, changed, f"{scratch}/stopped").run(stop_after=3)
    resumed = warehouse.WarehouseLoad(spark, changed, f"{scratch}/stopped")
    resumed.run(resume=True)
    whole = warehouse.WarehouseLoad(spark, changed, f"{scratch}/whole")
    whole.run()
    for name in warehouse.TABLES:
        assert as_multiset(resumed.table(name).collect()) == as_multiset(whole.table(name).collect()), name


def test_category_report_adds_up_to_the_fact(spark, loaded):
    load, _, _ = loaded
    report = sales_by_category_month(*[load.table(t) for t in ("fact_sales", "dim_date", "dim_product")])
    sums = [F.sum(c) for c in ("quantity", "litres", "gross_amount")]
    assert report.agg(*sums).first() == load.table("fact_sales").agg(*sums).first()
    assert report.groupBy("month_start", "category", "container").count().where("count > 1").isEmpty()


def test_categories_and_containers(spark):
    rows = [("Diet COLA water", "500 cm3 CAN", 500), ("Pale Ale", "1 Liter", 1000), ("Steak", "crate", 0), ("Milk", "Old Bottle", 0)]
    df = spark.createDataFrame(rows, "d string, p string, ml int")
    got = df.select(product_line(F.col("d")), package(F.col("p"), F.col("ml"))).collect()
    assert [tuple(r) for r in got] == [("Cola", "Can"), ("Ale", "Bottle"), ("Tea", "N/A"), ("N/A", "Bottle")]


def test_control_totals_add_up(spark, odd_dir):
    steps = {r.step: r for r in jobs.sales_load_control_totals(spark, odd_dir).collect()}
    assert [steps[i].stage for i in (1, 7, 9)] == ["billing_history", "processed_sales", "fact_sales"]
    assert steps[3].quantity + steps[4].quantity == steps[5].quantity
    assert steps[5][2:5] == steps[6][2:5]
    for column in ("rows", "quantity", "gross_amount"):
        assert steps[8][column] + steps[9][column] == steps[7][column]
    assert steps[5].gross_amount is None and steps[9].rows > 0


def test_row_count_check_does_not_merge_the_sales_again(spark, small_dir, loaded):
    load, report, _ = loaded
    assert load.processed_rows == processed_sales(Staging(spark, small_dir), view_name=None).count() == sum(report["fact_sales"])
    checked = jobs.check_fact_row_count(spark, small_dir)
    assert not [path for path in checked.inputFiles() if "billing" in path]
    assert tuple(checked.first()) == (report["fact_sales"][0], report["fact_sales"][0], True)


def test_control_totals_merge_the_sales_once(spark, small_dir, monkeypatch):
    merges, merge = [], sales.merged_sales_lines
    monkeypatch.setattr(sales, "merged_sales_lines", lambda *tables: merges.append(1) or merge(*tables))
    assert jobs.sales_load_control_totals(spark, small_dir).count() == 9
    assert len(merges) == 1
