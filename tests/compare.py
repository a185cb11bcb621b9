"""Compare a Spark result with a DuckDB query over the same staging tables, as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

STAGING = (
    "billing_headers billing_lines billing_history price_list discount_rules wholesale_customers "
    "retail_customers staff holiday_sheet product_file region_file stock_moves"
).split()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, Decimal):
        return str(v.normalize()) if v != 0 else "0"
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def duck_rows(sql: str, tables_dir: str, tables=STAGING):
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def as_multiset(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(df, sql: str, tables_dir: str, columns: list[str] | None = None):
    """Assert the Spark DataFrame and the DuckDB query return the same rows, in any order."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, tables_dir)
    if columns is not None:
        assert s_cols == columns, (s_cols, columns)
    assert s_cols == d_cols, (s_cols, d_cols)
    a, b = as_multiset(s_rows), as_multiset(d_rows)
    if a != b:
        only_s = list((a - b).elements())[:5]
        only_d = list((b - a).elements())[:5]
        raise AssertionError(
            f"{sum(a.values())} spark rows vs {sum(b.values())} duckdb rows; "
            f"only in spark: {only_s}; only in duckdb: {only_d}"
        )
