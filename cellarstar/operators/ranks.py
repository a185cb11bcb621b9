"""Equal-sized groups of a whole population by value, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICES = 200  # parts of the value range that are ranked on their own


def group_bounds(values: DataFrame, groups: int) -> DataFrame:
    """Where each of ``groups`` groups begins: ``measure`` and ``bounds``, one for every group after the first.

    ``values`` has one row for each member and ``measure``, with a numeric ``value``.  A value
    belongs to group ``1 + floor(groups * lower / all)``, ``lower`` being the members with a
    strictly lower value, so equal values share a group.  A bound is NULL if its group and all
    later ones are empty.

    Members are counted by value before they are shuffled.  Approximate quantiles only cut the
    values into slices of similar size; the ranks inside and across slices are exact.
    """
    counts = values.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n"))
    cuts = counts.groupBy("measure").agg(F.percentile_approx("value", [i / SLICES for i in range(1, SLICES)]).alias("cuts"))
    sliced = counts.join(F.broadcast(cuts), "measure")  # one row for each measure
    sliced = sliced.select("measure", "value", "n", F.size(F.filter("cuts", lambda cut: cut < F.col("value"))).alias("slice"))
    in_order = Window.partitionBy("measure").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = sliced.groupBy("measure", "slice").agg(F.sum("n").alias("members"))
    slices = slices.withColumn("before", F.coalesce(F.sum("members").over(in_order), F.lit(0)))
    slices = slices.withColumn("all", F.sum("members").over(Window.partitionBy("measure"))).drop("members")
    smaller = Window.partitionBy("measure", "slice").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    inside = sliced.withColumn("inside", F.coalesce(F.sum("n").over(smaller), F.lit(0)))
    ranked = inside.join(F.broadcast(slices), ["measure", "slice"])  # SLICES rows for each measure
    reached = (F.col("before") + F.col("inside")) * groups
    bounds = [F.min(F.when(reached >= F.col("all") * k, F.col("value"))) for k in range(1, groups)]
    return ranked.groupBy("measure").agg(F.array(*bounds).alias("bounds"))
