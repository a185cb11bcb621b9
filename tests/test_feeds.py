"""Staging: every row once, earlier contents replaced, bad prices quarantined, and a load from staged tables alone."""

from __future__ import annotations

from cellarstar.operators.checks import count_orphans
from cellarstar.plans.feeds import PRICE_QUARANTINE, load_from_feeds
from cellarstar.plans.warehouse import TABLES, WarehouseLoad
from cellarstar.sources.registry import StagingArea
from cellarstar.sources.relational import read_key_ranges
from cellarstar.sources.tables import STAGING_SCHEMAS, Staging
from compare import as_multiset


def test_ranges_hold_every_row_once(spark):
    rows = [(None,), (None,), (-5,), (0,), (7,), (7,), (1 << 40,)]
    source = spark.createDataFrame(rows, "id bigint")
    for parts in (1, 3, 8):
        assert as_multiset(read_key_ranges(source, "id", parts).collect()) == as_multiset(source.collect())
    assert read_key_ranges(source.where("id IS NULL"), "id").count() == 2
    assert read_key_ranges(source.limit(0), "id").count() == 0


def test_a_later_copy_replaces_the_earlier_one(spark, scratch):
    area = StagingArea(spark, scratch)
    for n in (5, 3, 0):
        area.replace("numbers", spark.range(n))
        assert StagingArea(spark, scratch).table("numbers").count() == n


def test_orphans_are_counted_for_each_key(spark):
    fact = spark.createDataFrame([(1, 1), (1, 9), (8, 9), (None, 1)], "a int, b int")
    dim = spark.createDataFrame([(1,), (1,), (2,)], "k int")
    assert count_orphans(fact, [("a", dim, "k"), ("b", dim, "k")]).first().asDict() == {"rows": 4, "a": 1, "b": 2}


def test_load_from_feeds_equals_a_load_from_the_tables(spark, odd_dir, scratch):
    """Also a second time into the same folders, which changes nothing."""
    source = Staging(spark, odd_dir)
    feeds = {name: source.table(name) for name in STAGING_SCHEMAS}
    direct = WarehouseLoad(spark, source, f"{scratch}/direct")
    expected = {("warehouse", r[0]): (r[1], r[2]) for r in direct.run().collect()}
    area = StagingArea(spark, f"{scratch}/staging")
    for _ in range(2):
        rows = {(r[0], r[1]): (r[2], r[3]) for r in load_from_feeds(spark, feeds, area, f"{scratch}/loaded").collect()}
        bad = area.table(PRICE_QUARANTINE)
        assert bad.count() > 0 and bad.where("reason IS NULL").isEmpty()
        staged = {("staging", n): (df.count(), bad.count() if n == "price_list" else 0) for n, df in feeds.items()}
        assert rows == expected | staged
    loaded = WarehouseLoad(spark, source, f"{scratch}/loaded")
    for name in TABLES:
        assert as_multiset(loaded.table(name).collect()) == as_multiset(direct.table(name).collect()), name


def test_over_long_values_are_reported(spark, odd_dir, scratch):
    source = Staging(spark, odd_dir)
    # A product made up for this test, with a description over the declared length.
    long = spark.createDataFrame([("987654321", "x" * 500, "1 Liter")], STAGING_SCHEMAS["product_file"])
    load = WarehouseLoad(spark, source.with_table("product_file", source.product_file.union(long)), scratch)
    load.run(tables=["dim_product"])
    assert load.too_long_values().where("table_name = 'dim_product' AND column_name = 'description'").first().violations > 0
