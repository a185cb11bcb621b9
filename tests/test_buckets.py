"""Bucketed tables: a change rewrites only the buckets it falls into; rejected sales are tried again."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from cellarstar.sources.buckets import read_buckets, replace_rows, rewrite_rows, write_buckets
from cellarstar.sources.tables import STAGING_SCHEMAS, Staging
from compare import as_multiset


def files_below(folder):
    return {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns for at, _, names in os.walk(folder) for name in names}


def test_changes_leave_other_buckets_alone(spark, scratch):
    rows = spark.range(1000).select(F.when(F.col("id") > 4, F.col("id")).alias("id"), (F.col("id") % 3 == 0).alias("odd"), F.lit("old").alias("state"))
    table = write_buckets(rows, "id", scratch, 16, ["odd"])
    before = files_below(scratch)
    assert as_multiset(read_buckets(spark, table, scratch).collect()) == as_multiset(rows.collect())

    gone = spark.createDataFrame([(7,), (None,)], "id long")
    new = spark.createDataFrame([(7, True, "new"), (5000, False, "new")], "id long, odd boolean, state string")
    after = replace_rows(spark, table, scratch, "id", gone, new, ["id"], ["odd"])
    expected = rows.filter("id IS NOT NULL AND id <> 7").unionByName(new)
    assert as_multiset(read_buckets(spark, after, scratch).collect()) == as_multiset(expected.collect())
    kept = [n for n in range(16) if after.folders[n] == table.folders[n]]
    assert len(kept) >= 13 and before.items() <= files_below(scratch).items()
    assert replace_rows(spark, after, scratch, "id", gone.limit(0), new.limit(0), ["id"]) == after


def test_tables_with_empty_buckets(spark, scratch):
    none = spark.createDataFrame([], "id long, state string")
    table = write_buckets(none, "id", scratch, 4)
    assert table.folders == [None] * 4 and read_buckets(spark, table, scratch).isEmpty()
    after = replace_rows(spark, table, scratch, "id", none, spark.createDataFrame([(1, "x")], none.schema), ["id"])
    assert [tuple(row) for row in read_buckets(spark, after, scratch).collect()] == [(1, "x")]


def test_rewritten_rows_are_shuffled_once(spark, scratch):
    rows = spark.range(1000).select("id", (F.col("id") % 3).alias("part"), F.lit("old").alias("state"))
    table = write_buckets(rows, "id", scratch, 16)
    fixes = spark.createDataFrame([(7, 1, "new"), (8, 1, "new")], "fixed_id long, fixed_part long, fixed_state string")
    plans = []

    def fix(stored):
        line = [F.col("id") == F.col("fixed_id"), F.col("part").eqNullSafe(F.col("fixed_part"))]
        both = stored.join(fixes.repartition(16, "fixed_id"), line, "left")
        fixed = both.select("id", "part", F.coalesce("fixed_state", "state").alias("state"), F.col("fixed_id").isNotNull().alias("fixed"))
        plans.append(fixed.repartition(16, "id")._jdf.queryExecution().executedPlan().toString())
        return fixed

    after, seen = rewrite_rows(spark, table, scratch, "id", fixes.select(F.col("fixed_id").alias("id")), fix)
    assert plans[0].count("Exchange hashpartitioning") == 2  # the stored rows and the fixes
    expected = rows.withColumn("state", F.when(F.col("id") == 7, "new").otherwise("old"))
    assert as_multiset(read_buckets(spark, after, scratch).collect()) == as_multiset(expected.collect())
    assert [row.id for row in seen.where("fixed").collect()] == [7]
    assert 14 <= sum(now == then for now, then in zip(after.folders, table.folders)) < 16


def sales_of_two_customers(spark):
    """One invoice on which two customers bought the same product, and one with an unknown product; made up for the test."""
    at = dt.datetime(2010, 5, 3, 12)
    rows = {
        "billing_headers": [(1, 1, at, 10, 5, None, None, "North", 1), (2, 1, at, 17, 5, None, None, "North", 1), (3, 2, at, 10, 5, None, None, "North", 1)],
        "billing_lines": [(1, 100, 2), (2, 107, 3), (2, 100, 1)],
        "product_file": [("100", "Soda", "1 Liter"), ("107", "Juice", "2 Liter")],
        "retail_customers": [(c, f"Customer {c}", None, None, None, None) for c in ("10", "17")],
        "region_file": [("North", "S", "C", "1")],
        "staff": [("5", "Seller", None, None, None, None, None)],
    }
    return Staging(spark, None, {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in STAGING_SCHEMAS.items()})
