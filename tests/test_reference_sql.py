"""Every job with reference SQL returns the same rows as DuckDB, on regular and odd tables."""

from __future__ import annotations

import pytest

from cellarstar import jobs
from cellarstar.plans.reference_sql import REFERENCE_SQL
from compare import assert_same

NAMES = sorted(REFERENCE_SQL)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf_dir, name):
    assert_same(getattr(jobs, name)(spark, sf_dir), REFERENCE_SQL[name], sf_dir)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_tables(spark, odd_dir, name):
    assert_same(getattr(jobs, name)(spark, odd_dir), REFERENCE_SQL[name], odd_dir)
