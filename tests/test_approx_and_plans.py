"""Approximate aggregates stay within their error bounds; plans avoid Python and cartesian products."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellarstar import jobs
from cellarstar.functions.parsing import region_name
from cellarstar.plans import sales
from cellarstar.plans.sales import processed_sales
from cellarstar.sources.tables import STAGING_SCHEMAS, Staging


def test_approx_invoices_per_product(spark, sf_dir):
    approx = {r.product_id: r.invoices for r in jobs.approx_invoices_per_product(spark, sf_dir).collect()}
    lines = Staging(spark, sf_dir).billing_lines.where("billing_id IS NOT NULL AND product_id IS NOT NULL")
    exact = {r.product_id: r.n for r in lines.groupBy("product_id").agg(F.count_distinct("billing_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert approx[k] == n if n < 100 else abs(approx[k] - n) <= 0.06 * n


def test_approx_distinct_customers(spark, sf_dir):
    got = {(r.month_start, r.region_name): r.customers
           for r in jobs.approx_distinct_customers_by_month(spark, sf_dir).collect()}
    s = processed_sales(Staging(spark, sf_dir), view_name=None).where("customer_id IS NOT NULL")
    exact = s.groupBy(F.trunc("sale_date", "month").alias("m"), region_name("region").alias("r")).agg(
        F.count_distinct("customer_id").alias("n"))
    for r in exact.collect():
        a = got[(r.m, r.r)]
        assert a == r.n if r.n < 100 else abs(a - r.n) <= 0.06 * r.n


def test_approx_quantiles_rank_error(spark, sf_dir):
    got = {r.region_name: r for r in jobs.approx_gross_quantiles_by_region(spark, sf_dir).collect()}
    s = processed_sales(Staging(spark, sf_dir), view_name=None).withColumn("rn", region_name("region"))
    values = {}
    for r in s.select("rn", "gross_amount").collect():
        if r.gross_amount is not None:
            values.setdefault(r.rn, []).append(float(r.gross_amount))
    for name, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, est in ((0.5, got[name].p50), (0.9, got[name].p90), (0.99, got[name].p99)):
            assert est in vals
            lo = sum(v < est for v in vals)
            hi = sum(v <= est for v in vals)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


@pytest.mark.parametrize("name", ["processed_sales", "daily_stock", "running_stock"])
def test_plans_stay_in_the_jvm(spark, sf_dir, name):
    plan = getattr(jobs, name)(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_flagship_plan_shuffles_lines_once(spark, sf_dir):
    """The merge and the invoice windows reuse the billing_id partitioning: no exchange on the
    four merge keys, and billing_id exchanges only for history and the merged union."""
    df = processed_sales(Staging(spark, sf_dir), view_name=None)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.split("\n") if "Exchange hashpartitioning(" in line]
    assert not [e for e in exchanges if "customer_id" in e and "employee_id" in e]
    assert len([e for e in exchanges if "hashpartitioning(billing_id" in e]) <= 2


@pytest.mark.parametrize("both_systems", [False, True])
def test_tasks_over_sales_lines_keep_their_size(spark, monkeypatch, both_systems):
    # Invoices made up for the test, one line each; invoice 1 is in both systems.
    def table(name, **columns):
        ids = spark.range(1, 61).withColumnRenamed("id", "billing_id").withColumns({k: F.lit(v) for k, v in columns.items()})
        fields = STAGING_SCHEMAS[name]
        return ids.select(*[(F.col(f.name) if f.name in ids.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in fields])

    monkeypatch.setattr(sales, "ROWS_PER_TASK", 3)
    headers, lines = table("billing_headers", customer_id=7), table("billing_lines", product_id=10, quantity=2)
    found = sales.current_lines(headers, lines)
    if both_systems:
        history = table("billing_history", customer_id=7, product_id=10, quantity=5).where("billing_id = 1")
        found = sales.lines_in_both_systems(history, headers, lines)
        assert [(r.billing_id, r.history_quantity, r.current_quantity) for r in found.collect()] == [(1, 5, 2)]
    assert found.rdd.getNumPartitions() >= 40
