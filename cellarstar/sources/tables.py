"""Declared schemas of the staging feeds and a reader that enforces them.

Staging tables have no keys and every column is nullable.  Text feeds keep
every field as text; typing happens in the jobs that read them, so a bad value
in one row never stops the landing of the others.  Schemas are always declared,
never inferred: inference would turn ``007`` into ``7``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _text(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


LONG = T.LongType()
INT = T.IntegerType()
TS = T.TimestampNTZType()

STAGING_SCHEMAS: dict[str, T.StructType] = {
    # Current sales system: invoice headers (one per invoice) and invoice lines.
    "billing_headers": T.StructType(
        [
            T.StructField("id", LONG),
            T.StructField("billing_id", LONG),
            T.StructField("sold_at", TS),
            T.StructField("customer_id", LONG),
            T.StructField("employee_id", LONG),
            T.StructField("product_id", LONG),
            T.StructField("quantity", INT),
            T.StructField("region", T.StringType()),
            T.StructField("branch_id", INT),
        ]
    ),
    "billing_lines": T.StructType(
        [
            T.StructField("billing_id", LONG),
            T.StructField("product_id", LONG),
            T.StructField("quantity", INT),
        ]
    ),
    # Old sales system: one row per line with its invoice fields.
    "billing_history": T.StructType(
        [
            T.StructField("id", LONG),
            T.StructField("billing_id", LONG),
            T.StructField("sold_at", TS),
            T.StructField("customer_id", LONG),
            T.StructField("employee_id", LONG),
            T.StructField("product_id", LONG),
            T.StructField("quantity", INT),
        ]
    ),
    "price_list": _text("product_id", "valid_from", "price"),
    "discount_rules": _text("discount_id", "valid_from", "valid_until", "min_total", "percentage"),
    "wholesale_customers": _text("customer_id", "full_name", "birth_date", "city", "state", "zipcode"),
    "retail_customers": _text("customer_id", "full_name", "birth_date", "city", "state", "zipcode"),
    "staff": _text(
        "employee_id", "full_name", "category", "employment_date", "birth_date", "education_level", "gender"
    ),
    "holiday_sheet": _text("holiday_date", "holiday_name"),
    "product_file": _text("product_code", "description", "presentation"),
    "region_file": _text("region", "state", "city", "zipcode"),
    "stock_moves": T.StructType(
        [
            T.StructField("product_code", T.StringType()),
            T.StructField("moved_at", T.StringType()),
            T.StructField("variation", T.DecimalType(18, 2)),
        ]
    ),
}

STAGING_TABLES = tuple(STAGING_SCHEMAS)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns in its order, cast to its types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_staging(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read staging table ``name`` stored as ``{root}/{name}.parquet`` with its declared schema."""
    schema = STAGING_SCHEMAS[name]
    return conform(spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet"), schema)


class Staging:
    """Named access to the staging tables under one root folder.

    ``Staging(spark, root).billing_lines`` reads ``{root}/billing_lines.parquet``.
    A table can be replaced by any DataFrame with ``with_table``, which is how
    incremental and test runs feed partial inputs through the same jobs.
    """

    def __init__(self, spark: SparkSession, root: str | None, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._overrides = dict(overrides or {})
        self._read: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """The staging table ``name`` with its declared schema (read once per instance)."""
        if name not in self._read:
            if name in self._overrides:
                self._read[name] = conform(self._overrides[name], STAGING_SCHEMAS[name])
            elif self.root is None:
                raise KeyError(f"no staging table {name!r}")
            else:
                self._read[name] = read_staging(self.spark, self.root, name)
        return self._read[name]

    def with_table(self, name: str, df: DataFrame) -> "Staging":
        merged = dict(self._overrides)
        merged[name] = df
        return Staging(self.spark, self.root, merged)

    def __getattr__(self, name: str) -> DataFrame:
        if name in STAGING_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
