"""The warehouse load: dimensions first, then both facts, each checked before it is written.

Publishing protocol (safe to stop at any point and run again):

* Every table is written to a fresh folder ``{target}/tables/{table}/run={token}``
  that no reader knows about yet, so a table is never overwritten while it is
  being read and a half-written folder is never visible.
* Only after the write succeeds is a one-row manifest added to
  ``{target}/_published/{table}``; it records the folder, the written row count
  and the rejected row count.  Readers resolve tables through the latest manifest.
* A resumed load skips the tables that the stopped load published and redoes the
  rest.
* Members of a dimension that an earlier load published keep their surrogate
  keys; new ones are numbered after the highest.  Both depend on the published
  table and the natural keys alone, so a redone dimension gets the same keys.

Facts are built from the *published* dimensions, after the sentinel check, and
their resolved rows are written once, in buckets by invoice or product, loaded and
rejected ones in folders of their own.  So the fact and its quarantine always add up,
and a later change rewrites only the buckets it touches.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cellarstar.operators.checks import (
    column_violations,
    count_orphans,
    primary_key_violations,
    sentinel_count,
)
from cellarstar.functions.parsing import collation_key
from cellarstar.operators.keys import upsert_keep_keys
from cellarstar.plans import calendar, dimensions, facts, incremental, sales, stock
from cellarstar.sources.buckets import Buckets, bucket_count, read_buckets, rewrite_rows, write_buckets
from cellarstar.sources.registry import add_entry, latest_entry
from cellarstar.sources.tables import Staging

DIMENSIONS = ("dim_date", "dim_product", "dim_customer", "dim_employee", "dim_geography", "dim_branch")
FACTS = ("fact_stock", "fact_sales")
TABLES = DIMENSIONS + FACTS
SALES_TABLES = (*DIMENSIONS, "fact_sales")
STOCK_TABLES = ("dim_date", "dim_product", "fact_stock")

# Declared string limits (characters) and required columns of the dimensions.
DIMENSION_SPECS: dict[str, tuple[list[str], dict[str, int]]] = {
    "dim_product": (
        ["product_key", "product_id", "description", "category", "presentation", "is_diet", "capacity_ml", "container"],
        {"description": 100, "category": 50, "presentation": 100, "container": 20},
    ),
    "dim_customer": (
        ["customer_key", "customer_id", "full_name", "customer_type"],
        {"customer_id": 50, "full_name": 100, "customer_type": 100, "city": 100, "state": 100, "region": 100,
         "zipcode": 100},
    ),
    "dim_employee": (
        ["employee_key", "employee_id", "full_name"],
        {"employee_id": 50, "full_name": 100, "gender": 10, "category": 50, "education_level": 50, "age_band": 30},
    ),
    "dim_geography": (
        ["geography_key", "region", "state", "city"],
        {"region": 100, "state": 100, "city": 100, "zipcode": 100},
    ),
    "dim_date": (
        ["date_key", "date", "day", "month", "month_name", "quarter", "semester", "year", "weekday", "weekday_name",
         "is_weekend", "is_holiday"],
        {"month_name": 20, "weekday_name": 20, "holiday_name": 100},
    ),
    "dim_branch": (["branch_key", "branch_id", "branch_type"], {"branch_type": 50}),
}
PRIMARY_KEYS = {
    "dim_date": ["date_key"],
    "dim_product": ["product_key"],
    "dim_customer": ["customer_key"],
    "dim_employee": ["employee_key"],
    "dim_geography": ["geography_key"],
    "dim_branch": ["branch_key"],
    "fact_stock": ["date_key", "product_key"],
    "fact_sales": ["billing_id", "product_key"],
}
SENTINEL_DIMENSIONS = {"dim_employee": "employee_key", "dim_geography": "geography_key", "dim_branch": "branch_key"}
# What identifies a member of each dimension across loads.  Keys of days and branches follow from a rule.
MEMBER_COLUMNS = {
    "dim_date": ["date"],
    "dim_product": ["product_id"],
    "dim_customer": ["customer_id"],
    "dim_employee": ["employee_id"],
    "dim_geography": ["region", "state", "city", "zipcode"],
    "dim_branch": ["branch_id"],
}
KEYS_BY_RULE = ("dim_date", "dim_branch")
MANIFEST_SCHEMA = (
    "table_name string, path string, written_rows bigint, rejected_rows bigint, row_schema string, load_id string, "
    "kept_keys bigint, new_keys bigint, too_long map<string, bigint>, folders array<string>"
)
FACT_BUCKET_KEYS = {"fact_stock": "product_id", "fact_sales": "billing_id"}
# The dimension of each key column.
FOREIGN_KEYS = {
    "fact_sales": {PRIMARY_KEYS[dim][0]: dim for dim in DIMENSIONS},
    "fact_stock": {"date_key": "dim_date", "product_key": "dim_product"},
}
# What readers see of the written rows of a fact: those loaded and those rejected.
FACT_ROWS = {
    "fact_stock": (facts.stock_fact_rows, facts.stock_reject_rows),
    "fact_sales": (facts.sales_fact_rows, facts.sales_reject_rows),
}


class IntegrityError(RuntimeError):
    """A table failed a key, column or sentinel check and was not written."""


def dimension_frames(
    spark: SparkSession,
    staging: Staging,
    calendar_start: dt.date = calendar.CALENDAR_START,
    calendar_end: dt.date = calendar.CALENDAR_END,
    as_of: dt.date = dimensions.DEFAULT_AS_OF,
) -> dict[str, Callable[[], DataFrame]]:
    """Builders of the six dimensions over ``staging``, by table name."""
    return {
        "dim_date": lambda: calendar.dim_date(spark, staging.holiday_sheet, calendar_start, calendar_end),
        "dim_product": lambda: dimensions.dim_product(staging.product_file),
        "dim_customer": lambda: dimensions.dim_customer(
            staging.wholesale_customers, staging.retail_customers, staging.region_file
        ),
        "dim_employee": lambda: dimensions.dim_employee(staging.staff, as_of),
        "dim_geography": lambda: dimensions.dim_geography(staging.region_file),
        "dim_branch": lambda: dimensions.dim_branch(spark),
    }


def with_member(name: str, dim: DataFrame) -> DataFrame:
    """``dim`` with ``_member``, one text per member: its natural key, ignoring case and trailing blanks for places."""
    place = name == "dim_geography"
    parts = [collation_key(c) if place else F.col(c).cast("string") for c in MEMBER_COLUMNS[name]]
    return dim.withColumn("_member", F.to_json(F.array(*parts)))


def dimension_column_report(dims: dict[str, DataFrame]) -> DataFrame:
    """NULL and over-long violations of every dimension given, as one DataFrame."""
    parts = [column_violations(name, df, *DIMENSION_SPECS[name]) for name, df in dims.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class WarehouseLoad:
    """Builds, checks and publishes the star schema under ``target``.

    ``target`` must be a folder every executor can reach (the cluster's shared
    storage); it is taken as given and never deleted.  ``merged_lines`` are the merged sales
    lines of ``staging`` if they are already written; else the load merges them.
    """

    def __init__(
        self,
        spark: SparkSession,
        staging: Staging,
        target: str,
        calendar_start: dt.date = calendar.CALENDAR_START,
        calendar_end: dt.date = calendar.CALENDAR_END,
        as_of: dt.date = dimensions.DEFAULT_AS_OF,
        merged_lines: DataFrame | None = None,
    ):
        self.spark = spark
        self.staging = staging
        self.target = target.rstrip("/")
        self.token = uuid.uuid4().hex[:12]
        self.load_id = self.token
        self.builders = dimension_frames(spark, staging, calendar_start, calendar_end, as_of)
        self.merged_lines = merged_lines
        self.processed_rows: int | None = None  # sales lines that went into the fact's key lookups
        self._manifests: dict[str, dict] = {}

    # ------------------------------------------------------------ manifests

    def _manifest_path(self, table: str) -> str:
        return f"{self.target}/_published/{table}"

    def manifest(self, table: str) -> dict | None:
        """The published entry of ``table`` (path, rows, rejects), or None if unpublished.

        Entries found are remembered: a published manifest only changes when
        this load republishes the table, which updates the memory too.
        """
        if table in self._manifests:
            return self._manifests[table]
        entry = latest_entry(self.spark, self._manifest_path(table), MANIFEST_SCHEMA)
        if entry is not None:
            self._manifests[table] = entry
        return entry

    def _publish(
        self,
        table: str,
        path: str,
        rows: int,
        rejects: int = 0,
        row_schema: str | None = None,
        kept_keys: int | None = None,
        too_long: dict[str, int] | None = None,
        folders: list[str | None] | None = None,
    ) -> None:
        new_keys = None if kept_keys is None else rows - kept_keys
        row = (table, path, rows, rejects, row_schema, self.load_id, kept_keys, new_keys, too_long, folders)
        self._manifests[table] = add_entry(self.spark, self._manifest_path(table), MANIFEST_SCHEMA, row)

    def publish_report(self, name: str, path: str, rows: int) -> None:
        """Publish a report dataset written at ``path`` under the same manifest protocol."""
        self._publish(f"report_{name}", path, rows)

    def table(self, name: str) -> DataFrame:
        """A published table."""
        m = self.manifest(name)
        if m is None:
            raise KeyError(f"{name} is not published under {self.target}")
        if name in FACT_ROWS:
            return FACT_ROWS[name][0](self.fact_rows(name).where("NOT rejected"))
        return self.spark.read.parquet(m["path"])

    def rejects(self, name: str) -> DataFrame:
        """The rejected rows of a published fact, with their reasons."""
        m = self.manifest(name)
        if m is None or name not in FACT_ROWS:
            raise KeyError(f"{name} has no published rejects under {self.target}")
        return FACT_ROWS[name][1](self.fact_rows(name).where("rejected"))

    def buckets(self, name: str) -> Buckets:
        """Where the rows of a published fact are."""
        m = self.manifest(name)
        return Buckets(m["folders"], m["row_schema"])

    def fact_rows(self, name: str, buckets: Buckets | None = None) -> DataFrame:
        """All written rows of a fact, with their surrogate keys, ``reason`` and ``rejected``."""
        return read_buckets(self.spark, buckets or self.buckets(name), f"{self.target}/tables/{name}")

    def _fresh(self, kind: str, table: str) -> str:
        return f"{self.target}/{kind}/{table}/run={self.token}"

    # ------------------------------------------------------------ steps

    def _check_key(self, name: str, df: DataFrame) -> None:
        bad = primary_key_violations(df, PRIMARY_KEYS[name]).limit(1).collect()
        if bad:
            raise IntegrityError(f"{name}: primary key {PRIMARY_KEYS[name]} violated, e.g. {bad[0].asDict()}")

    def load_dimension(self, name: str) -> None:
        """Write a dimension to a fresh folder, check the written copy, then publish it.

        Members that are already published keep their keys.  Checking the written
        rows (not the plan) evaluates the dimension once.
        """
        path, key = self._fresh("tables", name), PRIMARY_KEYS[name][0]
        stored = with_member(name, self.table(name)) if self.manifest(name) else None
        dim = self.builders[name]()
        if stored is not None and name not in KEYS_BY_RULE:
            work, columns = self._fresh("_work", name), dim.columns
            dim.write.mode("errorifexists").parquet(work)
            incoming = with_member(name, self.spark.read.parquet(work))
            dim = upsert_keep_keys(stored, incoming, "_member", key).select(columns)
        dim.write.mode("errorifexists").parquet(path)
        written = self.spark.read.parquet(path)
        required, limits = DIMENSION_SPECS[name]
        found = column_violations(name, written, required, limits).collect()
        nulls = [r.column_name for r in found if r.rule == "null"]
        if nulls:
            raise IntegrityError(f"{name}: NULL in required columns {nulls}")
        too_long = {r.column_name: r.violations for r in found}
        self._check_key(name, written)
        kept = 0
        if stored is not None:
            kept = with_member(name, written).join(stored.select("_member", key), ["_member", key], "left_semi").count()
            if name not in KEYS_BY_RULE and kept != stored.count():
                raise IntegrityError(f"{name}: members lost their surrogate keys")
        self._publish(name, path, written.count(), kept_keys=kept, too_long=too_long)

    def check_sentinels(self) -> None:
        """Each dimension with an unknown member holds it exactly once (one job for all three)."""
        parts = [sentinel_count(dim, self.table(dim), key) for dim, key in SENTINEL_DIMENSIONS.items()]
        counts = parts[0]
        for p in parts[1:]:
            counts = counts.unionByName(p)
        wrong = [(r.dimension, r.members) for r in counts.where("members != 1").collect()]
        if wrong:
            raise IntegrityError(f"unknown members not exactly once: {wrong}")

    def _load_fact(self, name: str, resolved: DataFrame) -> None:
        """Write a fact once, check the written copy, then publish it."""
        root = f"{self.target}/tables/{name}"
        resolved = resolved.withColumn("rejected", F.col("reason").isNotNull())
        counted = Observation()
        resolved = resolved.observe(counted, F.count(F.lit(1)).alias("rows"), F.count("reason").alias("rejects"))
        buckets = write_buckets(resolved, FACT_BUCKET_KEYS[name], root, bucket_count(self.spark), ["rejected"])
        written = self.fact_rows(name, buckets)
        loadable = FACT_ROWS[name][0](written.where("NOT rejected"))
        self._check_key(name, loadable)
        counts = count_orphans(loadable, [(key, self.table(dim), key) for key, dim in FOREIGN_KEYS[name].items()]).first().asDict()
        rows, rejects = counts.pop("rows"), counted.get["rejects"]
        if any(counts.values()):
            raise IntegrityError(f"{name}: orphan keys in {[key for key, n in counts.items() if n]}")
        if rows + rejects != counted.get["rows"]:
            raise IntegrityError(f"{name}: {counted.get['rows']} rows were resolved, {rows + rejects} written")
        self._publish(name, root, rows, rejects, buckets.row_schema, folders=buckets.folders)

    def load_fact_stock(self) -> None:
        resolved = facts.resolve_stock(
            stock.daily_stock(self.staging.stock_moves), self.table("dim_date"), self.table("dim_product")
        )
        self._load_fact("fact_stock", resolved)

    def load_fact_sales(self) -> None:
        counted = Observation()
        lines = sales.processed_sales(self.staging, view_name=None, merged=self.merged_lines)
        lines = lines.observe(counted, F.count(F.lit(1)).alias("rows"))
        resolved = facts.resolve_sales(lines, *[self.table(d) for d in DIMENSIONS], buckets=bucket_count(self.spark))
        self._load_fact("fact_sales", resolved)
        self.processed_rows = counted.get["rows"]

    def replay_rejected_sales(self) -> DataFrame:
        """Try the quarantined sales lines again whose product or customer is a member by now.

        Returns every line whose status changes: the columns of the processed line,
        ``old_status`` and ``new_status``, ``loaded`` or the reason of the reject.  A loaded line
        becomes ``duplicate_key`` when an accepted line of its invoice has the same product.

        An invoice's lines lie in one bucket and only they share keys, so only the buckets of the
        invoices concerned are resolved again.  Their rows are read, dealt and written once, and only
        those without a product, customer or employee are looked up in these dimensions again.
        """
        name, rows = "fact_sales", self.fact_rows("fact_sales")
        missing = rows.where("rejected AND reason IN ('product', 'customer')")
        for column, dim in (("product_id", "dim_product"), ("customer_id", "dim_customer")):
            known = self.table(dim).select(column, F.lit(True).alias(f"known_{column}"))
            missing = missing.join(known, column, "left")
        found = F.when(F.col("reason") == "product", F.col("known_product_id")).otherwise(F.col("known_customer_id"))
        status = lambda reason: F.coalesce(reason, F.lit("loaded"))
        dims, before, root = [self.table(d) for d in DIMENSIONS], self.buckets(name), f"{self.target}/tables/{name}"

        def resolve_again(lines: DataFrame) -> DataFrame:
            count, keys = len(before.folders), facts.MEMBER_KEYS
            lines = lines.select(*facts.PROCESSED_SALES_COLUMNS, *keys, status(F.col("reason")).alias("old_status"))
            unknown = F.col("product_key").isNull() | F.col("customer_key").isNull() | (F.col("employee_key") == dimensions.UNKNOWN_KEY)
            members = [dim for dim in dims if set(keys) & set(dim.columns)]
            again = facts.with_member_keys(lines.where(unknown).drop(*keys), *members).repartition(count, "billing_id")
            resolved = facts.resolve_sales(lines.where(~unknown).unionByName(again), *dims, buckets=count)
            return resolved.withColumn("rejected", F.col("reason").isNotNull())

        invoices = missing.where(found).select("billing_id")
        after, lines = rewrite_rows(self.spark, before, root, "billing_id", invoices, resolve_again, ["rejected"])
        changes = lines.withColumn("new_status", status(F.col("reason"))).where("old_status <> new_status")
        moved = changes.agg(F.count_if(F.col("new_status") == "loaded"), F.count_if(F.col("old_status") == "loaded")).first()
        m = self.manifest(name)
        accepted = moved[0] - moved[1]
        self._publish(
            name, root, m["written_rows"] + accepted, m["rejected_rows"] - accepted, after.row_schema, folders=after.folders
        )
        return changes.select(*facts.PROCESSED_SALES_COLUMNS, "old_status", "new_status")

    def apply_late_corrections(self, late_prices: DataFrame, late_rules: DataFrame) -> DataFrame:
        """Bring late price rows, discount rules and holidays into the loaded sales fact and calendar.

        The load's staging tables already hold the late rows.  Returns the loaded lines whose
        amounts change, with the old ones as ``old_`` columns; a second call returns none.

        Only invoices that the late rows can affect are computed again, and only their buckets are
        rewritten.  Nothing but amounts changes, so no line comes, goes or changes its keys.
        """
        self.token = uuid.uuid4().hex[:12]  # every call writes to folders of its own
        self.load_dimension("dim_date")
        name, work = "fact_sales", self._fresh("_work", "fact_sales_corrections")
        stored, m = self.fact_rows(name), self.manifest(name)
        ids = incremental.invoices_to_restate(stored, self.staging.price_list, late_prices, late_rules)
        ids.write.parquet(f"{work}/invoices")
        ids, before, root = self.spark.read.parquet(f"{work}/invoices"), self.buckets(name), f"{self.target}/tables/{name}"
        restate = lambda lines: incremental.restated_lines(lines, self.staging, ids, len(before.folders))
        after, lines = rewrite_rows(self.spark, before, root, "billing_id", ids, restate, ["rejected"])
        self._publish(name, root, m["written_rows"], m["rejected_rows"], after.row_schema, folders=after.folders)
        return lines.where("restated AND NOT rejected").drop("restated")

    # ------------------------------------------------------------ run

    def _begin(self, resume: bool) -> None:
        """Note a new load under the target, or take up the one noted there."""
        path = f"{self.target}/_published/_load"
        begun = latest_entry(self.spark, path, "load_id string") if resume else None
        self.load_id = begun["load_id"] if begun else self.token
        if not begun:
            add_entry(self.spark, path, "load_id string", (self.load_id,))

    def _loaded(self, table: str) -> bool:
        entry = self.manifest(table)
        return entry is not None and entry["load_id"] == self.load_id

    def run(self, resume: bool = False, stop_after: int | None = None, tables: Sequence[str] = TABLES) -> DataFrame:
        """Load ``tables``, every one by default, and return ``table_name, written_rows, rejected_rows``.

        Dimensions are independent of each other, and so are the two facts once
        every dimension is published, so each group is submitted as concurrent
        Spark jobs.  With ``resume`` the last load goes on: tables that it has
        published are kept, those of earlier loads are loaded again.  ``stop_after``
        loads only the first that many tables in load order (an interrupted load).
        """
        self._begin(resume)
        todo = [t for t in tables[:stop_after] if not (resume and self._loaded(t))]
        dims = [t for t in todo if t in DIMENSIONS]
        if dims:
            with ThreadPoolExecutor(max_workers=len(dims)) as pool:
                list(pool.map(self.load_dimension, dims))
        fact_tables = [t for t in todo if t in FACTS]
        if fact_tables:
            if "fact_sales" in fact_tables:
                self.check_sentinels()
            loaders = {"fact_stock": self.load_fact_stock, "fact_sales": self.load_fact_sales}
            with ThreadPoolExecutor(max_workers=len(fact_tables)) as pool:
                list(pool.map(lambda t: loaders[t](), fact_tables))
        return self.report()

    def report(self, with_keys: bool = False) -> DataFrame:
        """Row and reject counts of every published table, in load order.

        ``with_keys`` adds how many members kept their key of the load before
        (``kept_keys``) and how many are new (``new_keys``); both are NULL for facts.
        """
        counts = ["written_rows", "rejected_rows", *(["kept_keys", "new_keys"] if with_keys else [])]
        published = [m for m in map(self.manifest, TABLES) if m]
        rows = [(m["table_name"], *[m[c] for c in counts]) for m in published]
        return self.spark.createDataFrame(rows, ", ".join(["table_name string", *(f"{c} bigint" for c in counts)])).coalesce(1)

    def too_long_values(self) -> DataFrame:
        """Values over the declared length in the published dimensions: ``table_name, column_name, violations``."""
        published = [m for m in map(self.manifest, DIMENSIONS) if m]
        rows = [(m["table_name"], column, n) for m in published for column, n in (m["too_long"] or {}).items()]
        return self.spark.createDataFrame(rows, "table_name string, column_name string, violations bigint")


def load_warehouse(spark: SparkSession, staging: Staging, target: str, **options) -> DataFrame:
    """Load the whole warehouse under ``target`` from scratch and report counts per table."""
    return WarehouseLoad(spark, staging, target, **options).run(resume=False)


def resume_warehouse_load(spark: SparkSession, staging: Staging, target: str, **options) -> DataFrame:
    """Finish an interrupted load under ``target``: published tables are kept, the rest redone."""
    return WarehouseLoad(spark, staging, target, **options).run(resume=True)
