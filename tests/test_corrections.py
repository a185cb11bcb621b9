"""Late prices, discount rules and holidays leave the warehouse as a load with all rows from the start."""

from __future__ import annotations

from cellarstar.plans import warehouse
from cellarstar.plans.incremental import AMOUNTS
from cellarstar.sources.tables import Staging
from compare import as_multiset

LATE = {
    "price_list": "trim(price) LIKE '%5'",
    "discount_rules": "trim(discount_id) IN ('2', '4', '7')",
    "holiday_sheet": "holiday_date LIKE '%-05-%'",
}


def test_late_corrections_equal_a_load_with_all_rows(spark, small_dir, tmp_path):
    st = early = Staging(spark, small_dir)
    for name, late in LATE.items():
        early = early.with_table(name, st.table(name).where(f"NOT coalesce({late}, false)"))
    warehouse.WarehouseLoad(spark, early, str(tmp_path / "wh")).run(tables=warehouse.SALES_TABLES)
    load = warehouse.WarehouseLoad(spark, st, str(tmp_path / "wh"))
    before = as_multiset(load.table("fact_sales").collect())
    late = [st.table(name).where(LATE[name]) for name in ("price_list", "discount_rules")]
    restated = load.apply_late_corrections(*late).collect()

    full = warehouse.WarehouseLoad(spark, st, str(tmp_path / "full"))
    full.run(tables=warehouse.SALES_TABLES)
    after = as_multiset(load.table("fact_sales").collect())
    assert after == as_multiset(full.table("fact_sales").collect())
    assert as_multiset(load.table("dim_date").collect()) == as_multiset(full.table("dim_date").collect())
    assert len(restated) == sum((after - before).values()) > 0
    assert all(any(r[c] != r[f"old_{c}"] for c in AMOUNTS) for r in restated)
    assert load.apply_late_corrections(*late).count() == 0
