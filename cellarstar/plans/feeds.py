"""The whole load from delivered feeds: staging, quarantine of bad prices, then the warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarstar.plans.sales import parse_price_list
from cellarstar.plans.warehouse import WarehouseLoad
from cellarstar.sources.registry import StagingArea
from cellarstar.sources.relational import read_key_ranges
from cellarstar.sources.tables import STAGING_SCHEMAS, conform

PRICE_QUARANTINE = "price_list_quarantine"
RANGED = ("billing_headers", "billing_lines", "billing_history")


def stage_feed(area: StagingArea, name: str, source: DataFrame) -> DataFrame:
    """Stage one source table with its declared types; sales tables are read in ranges of ``billing_id``."""
    typed = conform(source, STAGING_SCHEMAS[name])
    return area.replace(name, read_key_ranges(typed, "billing_id") if name in RANGED else typed)


def quarantine_prices(area: StagingArea, prices: DataFrame) -> DataFrame:
    """Write the price rows that have a reason to the quarantine table; they stay in the price list too."""
    return area.replace(PRICE_QUARANTINE, parse_price_list(prices).where("reason IS NOT NULL"))


def load_from_feeds(spark: SparkSession, feeds: dict[str, DataFrame], area: StagingArea, target: str) -> DataFrame:
    """Stage every feed, then load the warehouse under ``target`` from the staged tables alone.

    ``feeds`` has a DataFrame for each staging table, as its reader in ``sources``
    returns it.  The result has one row for each staged and each warehouse table:
    ``layer``, ``table_name``, ``written_rows`` and ``quarantined_rows``.
    """
    staged = {name: stage_feed(area, name, feeds[name]) for name in STAGING_SCHEMAS}
    bad = {"price_list": quarantine_prices(area, staged["price_list"])}
    counts = [
        df.select(F.lit(name).alias("table_name"), F.lit(quarantined).alias("quarantined"))
        for name in staged
        for df, quarantined in [(staged[name], 0), *([(bad[name], 1)] if name in bad else [])]
    ]
    # Grouping by a constant would drop empty tables, so each starts with a row that counts as none.
    names = spark.createDataFrame([(name, None) for name in staged], "table_name string, quarantined int")
    report = reduce(DataFrame.unionByName, counts, names).groupBy("table_name").agg(
        F.count_if(F.col("quarantined") == 0).alias("written_rows"),
        F.count_if(F.col("quarantined") == 1).alias("quarantined_rows"),
    )
    loaded = WarehouseLoad(spark, area.staging(), target).run()
    return report.select(F.lit("staging").alias("layer"), "*").unionByName(
        loaded.select(F.lit("warehouse").alias("layer"), "table_name", "written_rows", F.col("rejected_rows").alias("quarantined_rows"))
    )
