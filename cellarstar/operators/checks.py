"""Integrity checks that stand in for the warehouse's declared constraints.

Parquet tables enforce neither primary keys, foreign keys, ``NOT NULL`` nor
string lengths, so each constraint is a job that returns its violations.  Every
check is an aggregation or an anti-join; none collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def primary_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values that repeat or hold a NULL, with their row count ``n``."""
    has_null = None
    for k in key:
        c = F.col(k).isNull()
        has_null = c if has_null is None else has_null | c
    counted = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    return counted.where((F.col("n") > 1) | has_null)


def orphans(fact: DataFrame, fk: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """Fact rows whose non-NULL ``fk`` has no row in ``dim``; NULL keys pass."""
    keys = dim.select(F.col(dim_key).alias(fk)).distinct()
    return fact.where(F.col(fk).isNotNull()).join(keys, fk, "left_anti")


def count_orphans(fact: DataFrame, references: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """One row with the ``rows`` of ``fact`` and, for each ``(fk, dim, dim_key)``, its orphans in column ``fk``.

    Reads the fact once for all its foreign keys; NULL keys pass.
    """
    orphan = []
    for fk, dim, dim_key in references:
        known = dim.select(F.col(dim_key).alias(fk)).distinct().withColumn(f"_known_{fk}", F.lit(True))
        fact = fact.join(known, fk, "left")
        orphan.append(F.count_if(F.col(fk).isNotNull() & F.col(f"_known_{fk}").isNull()).alias(fk))
    return fact.agg(F.count(F.lit(1)).alias("rows"), *orphan)


def foreign_key_report(facts: dict[str, tuple[DataFrame, Sequence[tuple[str, DataFrame, str]]]]) -> DataFrame:
    """One row per foreign key of the ``facts``, ``constraint_name`` and ``orphans``; each fact is read once.

    Every fact comes with its references as :func:`count_orphans` takes them.
    """
    reports = []
    for name, (fact, references) in facts.items():
        keys = [F.struct(F.lit(f"{name}.{fk}").alias("constraint_name"), F.col(fk).alias("orphans")) for fk, _, _ in references]
        reports.append(count_orphans(fact, references).select(F.inline(F.array(*keys))))
    return reduce(DataFrame.unionByName, reports)


def column_violations(table_name: str, df: DataFrame, required: Sequence[str], limits: dict[str, int]) -> DataFrame:
    """NULLs in ``required`` columns and strings longer than ``limits``, in one pass.

    Returns ``table_name, column_name, rule, violations`` for counts above 0;
    lengths count characters, not bytes.
    """
    exprs = []
    labels = []
    for c in required:
        exprs.append(F.count_if(F.col(c).isNull()).alias(f"null__{c}"))
        labels.append((c, "null"))
    for c, n in limits.items():
        exprs.append(F.count_if(F.char_length(F.col(c)) > n).alias(f"too_long__{c}"))
        labels.append((c, "too_long"))
    counts = df.agg(*exprs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"), F.col(f"{rule}__{c}").alias("violations"))
                for c, rule in labels
            ]
        )
    )
    out = counts.select(stacked.alias("v")).select(F.lit(table_name).alias("table_name"), "v.*")
    return out.where(F.col("violations") > 0)


def sentinel_count(name: str, dim: DataFrame, key: str, sentinel: int = -1) -> DataFrame:
    """Rows of ``dim`` whose ``key`` is the unknown-member key, as ``dimension, members``."""
    return dim.where(F.col(key) == sentinel).agg(F.count(F.lit(1)).alias("members")).select(
        F.lit(name).alias("dimension"), "members"
    )


def row_count_check(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """One row comparing the row count of ``actual`` with a one-row, one-column ``expected`` count."""
    a = actual.agg(F.count(F.lit(1)).cast("bigint").alias("n")).select(F.lit("actual").alias("side"), "n")
    e = expected.select(F.lit("expected").alias("side"), F.col(expected.columns[0]).cast("bigint").alias("n"))
    both = a.unionByName(e).agg(
        F.max(F.when(F.col("side") == "actual", F.col("n"))).alias("actual"),
        F.max(F.when(F.col("side") == "expected", F.col("n"))).alias("expected"),
    )
    return both.select("actual", "expected", (F.col("actual") == F.col("expected")).alias("ok"))
