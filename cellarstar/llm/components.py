"""Connected components of a graph that only ever lives in distributed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarstar.session import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` for every node of ``links`` (columns ``u`` and ``v``).

    ``root`` is the smallest node of the component.  The links are rewritten in
    turns: each node first points its larger neighbours at its smallest one, then
    each node points its smaller neighbours at the smallest of them.  Both keep
    the components, and the links end as one star around each root after a number
    of turns that grows with the logarithm of the component's size.  Every turn is
    an aggregation with a map-side minimum and an equality join, so a node with
    very many links is spread like any skewed join key.  Each turn's links are
    written under the session's checkpoint folder, which bounds the lineage.
    """
    spark = links.sparkSession
    folder = work_dir(spark, "components")

    def stored(df: DataFrame, turn: int) -> DataFrame:
        df.write.parquet(f"{folder}/{turn}")
        return spark.read.parquet(f"{folder}/{turn}")

    def fingerprint(df: DataFrame) -> tuple:
        row = df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        return row[0], row[1]

    # u is the larger end of every link from here on.
    pairs = stored(
        links.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), 0
    )
    seen, turn = fingerprint(pairs), 0
    while True:
        turn += 1
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
        large = (
            both.filter("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        )
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        ends = F.explode(F.array("u", "v"))
        small = large.join(low, "u").select(ends.alias("u"), F.col("low").alias("v")).filter("u <> v").distinct()
        pairs = stored(small, turn)
        now = fingerprint(pairs)
        if now == seen:
            break
        seen = now
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)
