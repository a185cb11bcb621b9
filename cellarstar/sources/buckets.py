"""Stored tables in buckets by key, so that a change rewrites only the buckets it falls into.

A bucket is a folder.  A table is the list of its buckets' present folders together
with the schema of its rows; whoever publishes the table keeps that list.  A change
writes new folders for the buckets it touches and takes over all others, so readers
of the earlier list are not disturbed and nothing is deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "bucket"


class Buckets(NamedTuple):
    """Where the rows of a table are: a folder for each bucket, None if it has no rows, and the rows' schema as JSON."""

    folders: list[str | None]
    row_schema: str


def bucket_count(spark: SparkSession) -> int:
    """Buckets of a new table: one for each shuffle partition."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bucket_of(key: str, count: int) -> Column:
    return F.pmod(F.hash(key), F.lit(count))


def write_buckets(rows: DataFrame, key: str, root: str, count: int, split: Sequence[str] = ()) -> Buckets:
    """Write ``rows`` to a new folder below ``root``, in ``count`` buckets by ``key``; ``split`` columns get folders of their own.

    Rows that already have a column ``bucket`` are taken to be partitioned by it.
    """
    schema = T.StructType([field for field in rows.schema if field.name != BUCKET])
    if BUCKET not in rows.columns:
        # Spark deals rows by the same hash, so every task writes one bucket.
        rows = rows.repartition(count, key).withColumn(BUCKET, bucket_of(key, count))
    path = f"{root}/run={uuid.uuid4().hex[:12]}"
    rows.write.mode("errorifexists").partitionBy(BUCKET, *split).parquet(path)
    # The folders' names tell which buckets have rows; no file is opened.
    spark = rows.sparkSession
    found = spark.read.schema(T.StructType([*schema, T.StructField(BUCKET, T.IntegerType())])).parquet(path)
    filled = {row[BUCKET] for row in found.select(BUCKET).distinct().collect()}
    return Buckets([f"{path}/{BUCKET}={n}" if n in filled else None for n in range(count)], schema.json())


def read_buckets(spark: SparkSession, table: Buckets, root: str, only: set[int] | None = None) -> DataFrame:
    """The rows of ``table``, which was written below ``root``, or of some of its buckets."""
    schema = T.StructType.fromJson(json.loads(table.row_schema))
    paths = [folder for n, folder in enumerate(table.folders) if folder and (only is None or n in only)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*paths).select(schema.fieldNames())


def replace_rows(
    spark: SparkSession, table: Buckets, root: str, key: str, old: DataFrame, new: DataFrame, match: Sequence[str], split: Sequence[str] = ()
) -> Buckets:
    """``table`` without the rows whose ``match`` columns are in ``old``, and with those of ``new``.

    ``match`` includes ``key``, and nulls equal each other.  Only buckets with keys in ``old`` or
    ``new`` are read and written.
    """
    count = len(table.folders)
    keys = old.select(key).unionByName(new.select(key)).select(bucket_of(key, count).alias(BUCKET)).distinct()
    touched = {row[BUCKET] for row in keys.collect()}  # one number for each bucket at most
    if not touched:
        return table
    stored = read_buckets(spark, table, root, touched)
    gone = old.select(*[F.col(name).alias(f"_gone_{name}") for name in match]).distinct()
    condition = [F.col(name).eqNullSafe(F.col(f"_gone_{name}")) for name in match]
    kept = stored.join(gone, condition, "left_anti")
    written = write_buckets(kept.unionByName(new.select(stored.columns)), key, root, count, split)
    return _with_buckets(table, written, touched)


def _with_buckets(table: Buckets, written: Buckets, touched: set[int]) -> Buckets:
    return Buckets([written.folders[n] if n in touched else folder for n, folder in enumerate(table.folders)], table.row_schema)


def rewrite_rows(
    spark: SparkSession,
    table: Buckets,
    root: str,
    key: str,
    keys: DataFrame,
    change: Callable[[DataFrame], DataFrame],
    split: Sequence[str] = (),
) -> tuple[Buckets, DataFrame]:
    """``table`` with ``change`` applied to the buckets that the ``keys`` fall into, and the rows of those buckets.

    ``change`` gets their rows partitioned by ``key`` and keeps the key of each.  Columns that it adds are
    in the rows returned but not in the table.  ``split`` is that of the table.
    """
    count = len(table.folders)
    touched = {row[BUCKET] for row in keys.select(bucket_of(key, count).alias(BUCKET)).distinct().collect()}
    # Rows that lie together by ``key`` do so for joins by more columns too; Spark would shuffle them again by all.
    setting = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        changed = change(read_buckets(spark, table, root, touched).repartition(count, key))
        written = write_buckets(changed, key, root, count, split)
    finally:
        spark.conf.set(setting, before)
    return _with_buckets(table, written, touched), read_buckets(spark, written, root)
