"""Numbered entries in a folder, of which the latest counts: how written tables get published.

An entry is added, never replaced, so publishing deletes nothing and a stop
between two entries leaves the earlier one in force.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarstar.sources.tables import STAGING_SCHEMAS, Staging


def latest_entry(spark: SparkSession, folder: str, schema: str) -> dict | None:
    """The latest entry under ``folder``, or None if there is none."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return None  # nothing was ever published here
    entries = spark.read.schema(f"entry bigint, {schema}").json(folder)
    found = entries.orderBy(F.desc("entry")).first()
    return found.asDict() if found else None


def add_entry(spark: SparkSession, folder: str, schema: str, values: tuple) -> dict:
    """Add an entry after the latest one and return it."""
    before = latest_entry(spark, folder, "ignored string")
    entry = spark.createDataFrame([(before["entry"] + 1 if before else 1, *values)], f"entry bigint, {schema}")
    entry.coalesce(1).write.mode("append").json(folder)
    return entry.first().asDict()


class StagingArea:
    """Staged copies of source tables in a folder that all executors share.

    ``replace`` writes a table to a new folder and then publishes it, so readers
    see either the earlier contents or all of the new ones.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Make ``df`` the contents of table ``name`` and return it as written."""
        path = f"{self.root}/{name}/run={uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(path)
        add_entry(self.spark, f"{self.root}/_published/{name}", "path string", (path,))
        return self.spark.read.parquet(path)

    def table(self, name: str) -> DataFrame:
        """The present contents of table ``name``."""
        entry = latest_entry(self.spark, f"{self.root}/_published/{name}", "path string")
        if entry is None:
            raise KeyError(f"{name} is not staged under {self.root}")
        return self.spark.read.parquet(entry["path"])

    def staging(self) -> Staging:
        """All staging tables as they are now."""
        return Staging(self.spark, None, {name: self.table(name) for name in STAGING_SCHEMAS})
