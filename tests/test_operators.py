"""Properties of the general operators: as-of join, surrogate keys, upsert, checks, ranges."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from cellarstar.operators.asof import asof_join, to_intervals
from cellarstar.operators.checks import column_violations, orphans, primary_key_violations, row_count_check
from cellarstar.operators.keys import assign_surrogate_keys, upsert_keep_keys
from cellarstar.plans.sales import best_discount, price_lines, product_periods
from cellarstar.sources.relational import key_range_predicates, range_bounds
from cellarstar.sources.tables import STAGING_SCHEMAS


def test_asof_join_equals_brute_force(spark):
    rnd = random.Random(7)
    base = dt.datetime(2020, 1, 1)
    series = {(k, base + dt.timedelta(days=rnd.randrange(0, 60))) for k in range(5) for _ in range(6)}
    series = [(k, t, float(i)) for i, (k, t) in enumerate(sorted(series))]
    left = [(i, rnd.randrange(0, 6), base + dt.timedelta(days=rnd.randrange(-5, 70), hours=rnd.randrange(24)))
            for i in range(400)] + [(400, 1, None), (401, None, base)]
    s = spark.createDataFrame(series, "k int, valid_from timestamp_ntz, v double")
    lf = spark.createDataFrame(left, "id int, k int, t timestamp_ntz")
    got = {r.id: r.v for r in asof_join(lf, to_intervals(s, ["k"], "valid_from"), ["k"], "t").collect()}
    assert len(got) == len(left)
    for i, k, t in left:
        cands = [(vf, v) for kk, vf, v in series if kk == k and t is not None and vf <= t]
        assert got[i] == (max(cands)[1] if cands else None)


def test_asof_join_sorts_by_columns(spark):
    """A sort by an expression would compute it again for every comparison."""
    day = F.expr("timestamp_ntz'2020-01-01' + make_interval(0, 0, 0, cast(id as int))")
    times = spark.range(5).select(F.col("id").alias("k"), day.alias("t"))
    series = to_intervals(times.withColumnRenamed("t", "valid_from"), ["k"], "valid_from")
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        plan = asof_join(times, series, ["k"], "t")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)
    sorts = [line for line in plan.splitlines() if "Sort [" in line or "SortMergeJoin" in line]
    assert any("_asof_decade" in line for line in sorts)
    assert not any("year(" in line.split("], ")[0] for line in sorts)


def test_surrogate_keys_are_dense_unique_and_stable(spark):
    ids = list(range(0, 3000, 3))
    random.Random(1).shuffle(ids)
    df = spark.createDataFrame([(i, f"n{i}") for i in ids], "nk int, name string")
    # Shuffled input order, as after an aggregation, must not change the keys.
    shuffled = df.repartition(5).orderBy(F.rand(3))
    first = {r.nk: r.sk for r in assign_surrogate_keys(shuffled, ["nk"], "sk", buckets=7).collect()}
    second = {r.nk: r.sk for r in assign_surrogate_keys(df.repartition(3), ["nk"], "sk", buckets=7).collect()}
    assert sorted(first.values()) == list(range(1, len(ids) + 1))
    assert first == second


def test_upsert_keeps_keys_and_numbers_new_after_max(spark):
    existing = spark.createDataFrame([("a", 1, "x"), ("c", 2, "y"), ("z", 5, "old")], "nk string, sk int, attr string")
    incoming = spark.createDataFrame([("a", "x2"), ("b", "n"), ("c", "y"), ("d", "n")], "nk string, attr string")
    got = {r.nk: (r.sk, r.attr, r.first_load) for r in upsert_keep_keys(existing, incoming, "nk", "sk").collect()}
    assert {got["b"], got["d"]} == {(6, "n", False), (7, "n", False)}
    assert {k: got[k] for k in "acz"} == {"a": (1, "x2", True), "c": (2, "y", True), "z": (5, "old", True)}


def test_no_member_is_lost_in_a_large_dimension(spark):
    """Aggregated on the same key, with the partitions that adaptive execution picks."""
    n = 300_000
    members = spark.range(2 * n).select((F.col("id") % n).alias("nk")).groupBy("nk").agg(F.count("*").alias("seen"))

    def summary(df):
        return df.agg(F.count("*"), F.min("sk"), F.max("sk"), F.countDistinct("sk"), F.countDistinct("nk")).first()

    assert tuple(summary(assign_surrogate_keys(members, ["nk"], "sk"))) == (n, 1, n, n, n)
    stored = spark.createDataFrame([(5, 1, 1)], "nk bigint, sk int, seen bigint")
    assert tuple(summary(upsert_keep_keys(stored, members, "nk", "sk"))) == (n, 1, n, n, n)


def test_checks(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, "dddd")], "k int, s string")
    assert {(r.k, r.n) for r in primary_key_violations(df, ["k"]).collect()} == {(1, 2), (None, 1)}
    dim = spark.createDataFrame([(1,)], "k int")
    assert orphans(df, "k", dim, "k").count() == 1
    v = {(r.column_name, r.rule): r.violations for r in column_violations("t", df, ["k"], {"s": 3}).collect()}
    assert v == {("k", "null"): 1, ("s", "too_long"): 1}
    one = spark.createDataFrame([(4,)], "n bigint")
    assert row_count_check(df, one).first().asDict() == {"actual": 4, "expected": 4, "ok": True}


def test_key_range_predicates_cover_every_row_once(spark):
    vals = [None, -5, 0, 1, 49, 50, 99, 100, 1000] + list(range(0, 100, 7))
    df = spark.createDataFrame([(v,) for v in vals], "id bigint")
    preds = key_range_predicates("id", [25, 50, 75])
    assert sum(df.where(p).count() for p in preds) == len(vals)
    hit = df.select(sum(F.expr(f"CASE WHEN {p} THEN 1 ELSE 0 END") for p in preds).alias("n"))
    assert {r.n for r in hit.collect()} == {1}


def test_key_ranges_are_balanced_whatever_the_ids(spark):
    """Most ids lie close together, one lies very far out, and one id has a third of all rows."""
    ids = spark.range(2000).select((F.col("id") + 10**6).alias("id")).union(spark.createDataFrame([(10**15,), (None,)], "id long"))
    sizes = [ids.where(p).count() for p in key_range_predicates("id", range_bounds(ids, "id", 8))]
    assert sum(sizes) == 2002 and len(sizes) == 8 and max(sizes) < 300
    hot = ids.union(spark.range(1000).select(F.lit(5).cast("long").alias("id")))
    sizes = [hot.where(p).count() for p in key_range_predicates("id", range_bounds(hot, "id", 8))]
    assert sum(sizes) == 3002 and sorted(sizes)[-2] < 500


def test_hot_product_is_priced_by_several_tasks(spark):
    """Nine lines in ten have one product; without broadcasts, its lines must not all meet in one task."""
    rows = 200_000
    lines = spark.range(rows).select(
        "id", F.when(F.col("id") % 10 > 0, 1).otherwise(F.col("id")).cast("long").alias("product_id"),
        F.expr("timestamp_ntz'2020-01-01' + make_interval(0, 0, 0, cast(id % 300 as int))").alias("sold_at"), F.lit(2).alias("quantity"), F.sha2(F.col("id").cast("string"), 256).alias("note"),
    )
    prices = spark.createDataFrame([("1", f"2020-{month:02}-01", str(month)) for month in range(1, 13)], STAGING_SCHEMAS["price_list"])
    products = spark.createDataFrame([("1", "Cola", "1 Liter"), ("20", "Beer", "670 cm3")], STAGING_SCHEMAS["product_file"])
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1000000",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1000000",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        priced = price_lines(lines.repartition(8), product_periods(prices, products)).withColumn("task", F.spark_partition_id())
        totals = priced.groupBy("task").agg(F.count("*").alias("n"), F.sum("gross_amount").alias("gross"), F.max("note")).collect()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert sum(row.n for row in totals) == rows and max(row.n for row in totals) < rows // 3
    months = [(dt.datetime(2020, 1, 1) + dt.timedelta(days=i % 300)).month for i in range(rows) if i % 10]
    assert sum(row.gross or 0 for row in totals) == 2 * sum(months)


def test_discounts_equal_brute_force_on_many_overlapping_rules(spark):
    rnd = random.Random(11)
    day = lambda: dt.datetime(2000, 1, 1) + dt.timedelta(days=rnd.randrange(1500))
    rules = []
    for i in range(1000):
        start = day()
        end = None if i % 50 == 0 else start + dt.timedelta(days=rnd.randrange(-5, 400), hours=rnd.choice([0, 7]))
        rules.append((start, end, rnd.randrange(0, 2000), rnd.randrange(-2, 60)))
    text = [(str(i), f"{a:%Y-%m-%d %H:%M:%S}", b and f"{b:%Y-%m-%d %H:%M:%S}", str(t), str(p)) for i, (a, b, t, p) in enumerate(rules)]
    ends = [end for _, end, _, _ in rules if end][:100]
    dates = [None, dt.datetime(1990, 1, 1), dt.datetime(2150, 1, 1), *ends, *(end + dt.timedelta(microseconds=1) for end in ends), *(day() for _ in range(300))]
    invoices = [(i, date, Decimal(rnd.randrange(0, 250000)) / 100 if i % 40 else None) for i, date in enumerate(dates)]
    df = spark.createDataFrame(invoices, "id int, invoice_date timestamp_ntz, invoice_total decimal(18,2)")
    found = {r.id: r.discount_pct for r in best_discount(df, spark.createDataFrame(text, STAGING_SCHEMAS["discount_rules"])).collect()}
    for i, date, total in invoices:
        met = [p for a, b, t, p in rules if date and total is not None and a <= date and (b is None or date <= b) and total >= t]
        assert found[i] == max(met, default=0), (date, total)
