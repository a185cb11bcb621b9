"""Surrogate keys for dimensions.

Keys are dense integers 1, 2, 3, ..., and a rerun over the same members gives the
same key to the same member.  A global ``row_number`` would pull every row into
one task; instead members are dealt into buckets by a hash of the natural key,
numbered inside their bucket, and shifted by the sizes of all earlier buckets.

A member's bucket follows from its own key alone.  Where the rows physically lie
plays no part, so numbering and bucket sizes agree however Spark partitions them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024


def assign_surrogate_keys(
    df: DataFrame, order_by: Sequence[str], key: str, first_key: int = 1, buckets: int = BUCKETS
) -> DataFrame:
    """Add ``key`` numbering rows ``first_key, first_key + 1, ...`` without gaps.

    ``order_by`` must be unique per row (the natural key), which makes the
    numbering deterministic.  Keys follow natural-key order inside a bucket, not
    across buckets.  Only one row per bucket (its size) is combined in a single
    task to compute the offsets.
    """
    placed = df.withColumn("_sk_bucket", F.pmod(F.xxhash64(*order_by), F.lit(buckets)))
    sizes = placed.groupBy("_sk_bucket").agg(F.count(F.lit(1)).alias("_sk_n"))
    earlier = Window.orderBy("_sk_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_sk_bucket", F.coalesce(F.sum("_sk_n").over(earlier), F.lit(0)).alias("_sk_offset"))
    nth = F.row_number().over(Window.partitionBy("_sk_bucket").orderBy(*order_by))
    keyed = placed.withColumn("_sk_row", nth).join(F.broadcast(offsets), "_sk_bucket")
    keyed = keyed.withColumn(key, (F.lit(first_key - 1) + F.col("_sk_offset") + F.col("_sk_row")).cast("int"))
    return keyed.drop("_sk_bucket", "_sk_row", "_sk_offset")


def upsert_keep_keys(
    existing: DataFrame, incoming: DataFrame, natural_key: str, key: str
) -> DataFrame:
    """Merge ``incoming`` members into a keyed dimension without renumbering.

    * A member already in ``existing`` keeps its key and takes the incoming
      attributes.
    * New members are numbered ``max(existing key) + 1`` onwards without gaps.
    * Members missing from ``incoming`` stay as they were, so a key is never
      reused.  Keys below 1 (unknown members) are kept as they are.

    Returns the merged dimension with ``incoming``'s columns plus ``key`` and a
    boolean ``first_load`` telling whether the member already existed.
    """
    attrs = [c for c in incoming.columns if c != key]
    old_keys = existing.select(F.col(natural_key), F.col(key))
    kept = incoming.drop(key).join(old_keys, natural_key, "inner").withColumn("first_load", F.lit(True))
    untouched = (
        existing.join(incoming.select(natural_key), natural_key, "left_anti")
        .select(*attrs, key)
        .withColumn("first_load", F.lit(True))
    )
    new = incoming.drop(key).join(old_keys, natural_key, "left_anti")
    # The current maximum is a single number; it seeds the numbering of new members.
    top = existing.agg(F.max(key).alias("m")).first()["m"]
    start = int(top or 0) + 1
    numbered = assign_surrogate_keys(new, [natural_key], key, first_key=start).withColumn("first_load", F.lit(False))
    cols = [*attrs, key, "first_load"]
    return kept.select(cols).unionByName(untouched.select(cols)).unionByName(numbered.select(cols))
