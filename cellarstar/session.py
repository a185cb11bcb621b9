"""Session settings the jobs expect, and the shared folder for durable intermediates."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI casts (bad input fails loudly unless a
# ``try_`` parser is used), adaptive execution for run-time broadcast, partition
# coalescing and skew splitting, a fixed time zone for date functions, and the
# state of streams on disk instead of the heap.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def local_session(app_name: str = "cellarstar", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the recommended settings, for tests and single-node runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "16g")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The cluster's shared folder for checkpoints and written intermediates.

    It is the session's ``spark.checkpoint.dir``.  Only when that is unset is a
    folder installed as the checkpoint folder: ``fallback`` if given, else (on a
    local master only) a new temporary folder.  A cluster session without the
    setting is an error, since a machine-local folder is not shared.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if fallback is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder on shared storage")
        fallback = tempfile.mkdtemp(prefix="cellarstar-shared-")
    os.makedirs(fallback, exist_ok=True)
    spark.sparkContext.setCheckpointDir(fallback)
    spark.conf.set("spark.checkpoint.dir", fallback)
    return fallback.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the shared folder for one job run."""
    return f"{shared_dir(spark)}/cellarstar/{name}-{uuid.uuid4().hex[:12]}"
