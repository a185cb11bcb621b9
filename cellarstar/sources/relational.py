"""Parallel extraction of relational source tables into staging.

A source table is read in key ranges, one task per range, so a large table
comes in through many connections at once.  The ranges are built so that every
row lands in exactly one of them: the first range also takes NULL keys, the last one
all keys from its bound on.
Nothing is lost or read twice, whatever the key distribution.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarstar.sources.tables import conform

READS = 8  # ranges that a source table is read in


def range_bounds(source: DataFrame, key: str, parts: int) -> list[int]:
    """Keys at which ``source`` falls into ``parts`` ranges with about as many rows each.

    They come from a sketch of the keys' quantiles, so single ids far out and gaps do
    not matter.  A key with many rows gets a range of its own, so there may be fewer.
    """
    shares = [i / parts for i in range(1, parts)]
    if not shares:
        return []
    quantiles = source.agg(F.percentile_approx(key, shares, 10_000)).first()[0]
    return sorted(set(quantiles or []))


def key_range_predicates(column: str, bounds: Sequence[int]) -> list[str]:
    """SQL predicates splitting ``column`` at ascending ``bounds`` into ranges that cover every row once."""
    if not bounds:
        return ["1 = 1"]
    between = [f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)]
    return [f"{column} < {bounds[0]} OR {column} IS NULL", *between, f"{column} >= {bounds[-1]}"]


def read_jdbc_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    schema: T.StructType,
    key: str,
    parts: int = READS,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a database table in up to ``parts`` parallel key ranges, conformed to ``schema``.

    The key column is read once beforehand to find ranges of like size.
    """
    options = properties or {}
    keys = spark.read.jdbc(url, f"(SELECT {key} FROM {table}) AS table_keys", properties=options)
    predicates = key_range_predicates(key, range_bounds(keys, key, parts))
    return conform(spark.read.jdbc(url, table, predicates=predicates, properties=options), schema)


def read_key_ranges(source: DataFrame, key: str, parts: int = READS) -> DataFrame:
    """``source`` as one filtered read for each range of ``key``, without a shuffle.

    The filters reach the source, which serves the ranges side by side; rows with a
    NULL key come with the first range.
    """
    return reduce(DataFrame.union, [source.where(p) for p in key_range_predicates(key, range_bounds(source, key, parts))])


def extract_summary(name: str, staged: DataFrame, key: str) -> DataFrame:
    """Row count, NULL-key rows and distinct non-NULL keys of a staged table."""
    return staged.agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.count_if(F.col(key).isNull()).alias("null_billing_ids"),
        F.count_distinct(key).alias("distinct_billing_ids"),
    ).select(F.lit(name).alias("table_name"), "staged_rows", "null_billing_ids", "distinct_billing_ids")
