"""Daily closing stock maintained from the movement file read as a stream.

Each micro-batch is reduced to per product-day partial aggregates (largest
movement, net change, count), merged into the stored daily table, and the
closing balances of the touched products are recomputed, since a late movement
restates every later day of its product.  Untouched products keep their rows.
The stored table is versioned per micro-batch (see :mod:`versioned`), so a
restart from the checkpoint resumes without loss or double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellarstar.functions.measures import MONEY
from cellarstar.plans.stock import day_order, null_safe_on, parse_moves
from cellarstar.sources.tables import STAGING_SCHEMAS
from cellarstar.streaming.versioned import latest_before, write_version

DAILY_STATE_SCHEMA = (
    "product_id bigint, stock_date date, max_variation decimal(18,2), day_net decimal(28,2), "
    "closing_stock decimal(18,2)"
)


def merge_moves_batch(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Stored daily rows updated with one batch of raw movements."""
    parsed = parse_moves(batch)
    delta = parsed.groupBy("product_id", "stock_date").agg(
        F.max("variation").alias("max_variation"), F.sum("variation").alias("day_net")
    )
    touched = delta.select("product_id").distinct()
    if previous is None:
        base = delta
        untouched = None
    else:
        prev = previous.select("product_id", "stock_date", "max_variation", "day_net")
        affected_prev = prev.join(touched, null_safe_on(prev, touched, ["product_id"]), "left_semi")
        base = (
            affected_prev.unionByName(delta)
            .groupBy("product_id", "stock_date")
            .agg(F.max("max_variation").alias("max_variation"), F.sum("day_net").alias("day_net"))
        )
        untouched = previous.join(touched, null_safe_on(previous, touched, ["product_id"]), "left_anti")
    upto = Window.partitionBy("product_id").orderBy(day_order()).rowsBetween(Window.unboundedPreceding, 0)
    recomputed = base.select(
        "product_id",
        "stock_date",
        F.col("max_variation").cast(MONEY).alias("max_variation"),
        F.col("day_net").cast("decimal(28,2)").alias("day_net"),
        F.sum("day_net").over(upto).cast(MONEY).alias("closing_stock"),
    )
    return recomputed if untouched is None else untouched.select(recomputed.columns).unionByName(recomputed)


def start_daily_stock_stream(
    spark: SparkSession,
    source: str,
    state_root: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over parquet movement files in ``source``.

    ``state_root`` receives one version of the daily table per micro-batch;
    ``checkpoint`` keeps the stream's progress.  With ``available_now`` the
    query processes what is there, in batches of ``files_per_batch`` files,
    and stops.
    """
    moves = (
        spark.readStream.schema(STAGING_SCHEMAS["stock_moves"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        previous = latest_before(batch.sparkSession, state_root, batch_id)
        write_version(merge_moves_batch(previous, batch), state_root, batch_id)

    writer = moves.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_daily_stock(spark: SparkSession, state_root: str) -> DataFrame:
    """The newest complete daily stock table maintained by the stream."""
    latest = latest_before(spark, state_root)
    if latest is None:
        return spark.createDataFrame([], DAILY_STATE_SCHEMA).select(
            "stock_date", "product_id", "max_variation", "closing_stock"
        )
    return latest.select("stock_date", "product_id", "max_variation", "closing_stock")
