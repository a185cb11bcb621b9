"""Ready-to-run jobs: each takes a session and the folder holding the staging tables.

Every function here reads the staging tables under ``staging_root`` (one
``{name}.parquet`` per feed), runs one plan of the library and returns its
result as a DataFrame.  Jobs that write tables (the warehouse load and the
facts) write under the session's shared folder, ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarstar.operators.checks import foreign_key_report, row_count_check, sentinel_count
from cellarstar.plans import approx, audits, calendar, customers, dimensions, facts, feeds, products, reports, sales, stock, warehouse
from cellarstar.session import shared_dir, work_dir
from cellarstar.sources.registry import StagingArea
from cellarstar.sources.relational import extract_summary
from cellarstar.sources.tables import Staging


def _st(spark: SparkSession, staging_root: str) -> Staging:
    return Staging(spark, staging_root)


def _sales(spark: SparkSession, staging_root: str) -> DataFrame:
    return sales.processed_sales(_st(spark, staging_root), view_name=None)


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once to the shared folder, for plans that read them several times."""
    spark = rows.sparkSession
    path = work_dir(spark, name)
    rows.write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- sales lines


def processed_sales(spark: SparkSession, staging_root: str) -> DataFrame:
    """The flagship sales lines, also published as the temporary view ``processed_sales``."""
    return sales.processed_sales(_st(spark, staging_root), view_name="processed_sales")


def history_lines(spark, staging_root):
    return sales.history_lines(_st(spark, staging_root).billing_history)


def current_lines(spark, staging_root):
    st = _st(spark, staging_root)
    return sales.current_lines(st.billing_headers, st.billing_lines)


def merged_sales_lines(spark, staging_root):
    st = _st(spark, staging_root)
    return sales.merged_sales_lines(st.billing_history, st.billing_headers, st.billing_lines)


def priced_lines(spark, staging_root):
    st = _st(spark, staging_root)
    return sales.priced_lines(merged_sales_lines(spark, staging_root), st.price_list)


def invoice_totals(spark, staging_root):
    return sales.invoice_totals(priced_lines(spark, staging_root))


def invoice_discounts(spark, staging_root):
    st = _st(spark, staging_root)
    return sales.invoice_discounts(invoice_totals(spark, staging_root), st.discount_rules)


def product_capacity(spark, staging_root):
    return sales.product_capacity(_st(spark, staging_root).product_file)


def invoice_summary(spark, staging_root):
    return sales.invoice_summary(_sales(spark, staging_root))


def lines_in_both_systems(spark, staging_root):
    st = _st(spark, staging_root)
    return sales.lines_in_both_systems(st.billing_history, st.billing_headers, st.billing_lines)


def price_intervals(spark, staging_root):
    return sales.price_intervals(_st(spark, staging_root).price_list).drop("has_price")


def parse_price_list(spark, staging_root):
    """The typed price list; rows with a reason also go to the quarantine table of the staging area."""
    prices = _st(spark, staging_root).price_list
    feeds.quarantine_prices(_area(spark), prices)
    return sales.parse_price_list(prices)


def parse_discount_rules(spark, staging_root):
    return sales.parse_discount_rules(_st(spark, staging_root).discount_rules)


# ---------------------------------------------------------------- stock


def daily_stock(spark, staging_root):
    """Daily closing stock, also published as the temporary view ``daily_stock``."""
    return stock.daily_stock(_st(spark, staging_root).stock_moves, view_name="daily_stock")


def running_stock(spark, staging_root):
    return stock.running_stock(_st(spark, staging_root).stock_moves)


def stock_on_date(spark, staging_root):
    return stock.stock_on_date(_st(spark, staging_root).stock_moves)


def negative_stock_days(spark, staging_root):
    return stock.negative_stock_days(_st(spark, staging_root).stock_moves)


def monthly_stock_flow(spark, staging_root):
    return stock.monthly_stock_flow(_st(spark, staging_root).stock_moves)


# ---------------------------------------------------------------- calendar and dimensions


def load_dimension(spark, staging, name):
    """Write one dimension with its declared columns, report over-long values, and return it as published."""
    load = warehouse.WarehouseLoad(spark, staging, work_dir(spark, name))
    load.load_dimension(name)
    return load.table(name)


def dim_date(spark, staging_root):
    return load_dimension(spark, _st(spark, staging_root), "dim_date")


def holiday_dates(spark, staging_root):
    return calendar.holiday_dates(_st(spark, staging_root).holiday_sheet)


def dim_product(spark, staging_root):
    return load_dimension(spark, _st(spark, staging_root), "dim_product")


def dim_customer(spark, staging_root):
    return load_dimension(spark, _st(spark, staging_root), "dim_customer")


def dim_employee(spark, staging_root):
    return load_dimension(spark, _st(spark, staging_root), "dim_employee")


def dim_geography(spark, staging_root):
    return dimensions.dim_geography(_st(spark, staging_root).region_file)


def dim_branch(spark, staging_root):
    """Write the branch dimension; its members with the feed rows that belong to each."""
    path = f"{work_dir(spark, 'dim-branch')}/dim_branch"
    dimensions.dim_branch(spark).write.parquet(path)
    st = _st(spark, staging_root)
    return audits.branch_usage(spark.read.parquet(path), st.billing_headers, st.billing_history)


def customer_feed_conflicts(spark, staging_root):
    st = _st(spark, staging_root)
    return dimensions.customer_feed_conflicts(st.wholesale_customers, st.retail_customers)


# ---------------------------------------------------------------- warehouse


def _loaded(spark, staging_root, tables=warehouse.TABLES, **options) -> warehouse.WarehouseLoad:
    load = warehouse.WarehouseLoad(spark, _st(spark, staging_root), work_dir(spark, "warehouse"), **options)
    load.run(tables=tables)
    return load


def load_warehouse(spark, staging_root):
    """Load the whole warehouse into a new folder under the shared folder; one row per table."""
    return _loaded(spark, staging_root).report()


def fact_sales(spark, staging_root):
    """The sales fact, written with the dimensions it needs."""
    return _loaded(spark, staging_root, warehouse.SALES_TABLES).table("fact_sales")


def fact_sales_rejects(spark, staging_root):
    """The quarantined lines of a sales load, with reasons."""
    return _loaded(spark, staging_root, warehouse.SALES_TABLES).rejects("fact_sales").select(*facts.SALES_REJECT_COLUMNS)


def fact_stock(spark, staging_root):
    """The stock fact, written with the dimensions it needs; reads no sales."""
    return _loaded(spark, staging_root, warehouse.STOCK_TABLES).table("fact_stock")


def check_foreign_keys(spark, staging_root):
    """Orphan counts of the eight fact foreign keys after a load."""
    load = _loaded(spark, staging_root)
    return foreign_key_report(
        {
            fact: (load.table(fact), [(key, load.table(dim), key) for key, dim in keys.items()])
            for fact, keys in warehouse.FOREIGN_KEYS.items()
        }
    )


def check_fact_row_count(spark, staging_root):
    """Rows in the written sales fact against processed sales minus rejects.

    The load counts the processed sales lines on their way into the key lookups.
    """
    load = _loaded(spark, staging_root, warehouse.SALES_TABLES)
    expected = load.rejects("fact_sales").agg((F.lit(load.processed_rows) - F.count(F.lit(1))).alias("expected"))
    return row_count_check(load.table("fact_sales"), expected)


def check_required_columns(spark, staging_root):
    """NULL and over-long values in the dimension outputs before writing."""
    st = _st(spark, staging_root)
    return warehouse.dimension_column_report(
        {
            "dim_product": dimensions.dim_product(st.product_file),
            "dim_customer": dimensions.dim_customer(st.wholesale_customers, st.retail_customers, st.region_file),
            "dim_employee": dimensions.dim_employee(st.staff),
            "dim_geography": dimensions.dim_geography(st.region_file),
        }
    )


def check_sentinels(spark, staging_root):
    """Unknown members (key -1) in the employee, geography and branch dimensions."""
    st = _st(spark, staging_root)
    return (
        sentinel_count("dim_employee", dimensions.dim_employee(st.staff), "employee_key")
        .unionByName(sentinel_count("dim_geography", dimensions.dim_geography(st.region_file), "geography_key"))
        .unionByName(sentinel_count("dim_branch", dimensions.dim_branch(spark), "branch_key"))
    )


def check_sales_fact_key(spark, staging_root):
    return audits.sales_fact_key_violations(_sales(spark, staging_root))


def sales_load_control_totals(spark, staging_root):
    """Control totals of a sales load, from the raw feeds to the written fact and its quarantine.

    The load and the later stages read the same merged lines.
    """
    st, merged = _st(spark, staging_root), _stored(merged_sales_lines(spark, staging_root), "merged-sales-lines")
    load = _loaded(spark, staging_root, warehouse.SALES_TABLES, merged_lines=merged)
    return audits.sales_load_control_totals(
        [
            ("billing_history", st.billing_history),
            ("billing_lines", st.billing_lines),
            ("history_lines", sales.history_lines(st.billing_history)),
            ("current_lines", sales.current_lines(st.billing_headers, st.billing_lines)),
            ("merged_sales_lines", merged),
            ("priced_lines", sales.price_lines(merged, sales.price_intervals(st.price_list))),
            ("processed_sales", sales.processed_sales(st, view_name=None, merged=merged)),
            ("fact_sales_rejects", load.rejects("fact_sales")),
            ("fact_sales", load.table("fact_sales")),
        ]
    )


# ---------------------------------------------------------------- reports


def sales_by_category_month(spark, staging_root):
    load = _loaded(spark, staging_root, warehouse.SALES_TABLES)
    return reports.sales_by_category_month(*[load.table(t) for t in ("fact_sales", "dim_date", "dim_product")])


def products_bought_together(spark, staging_root):
    return reports.products_bought_together(merged_sales_lines(spark, staging_root))


def monthly_sales_by_region(spark, staging_root):
    return reports.monthly_sales_by_region(_sales(spark, staging_root))


def yearly_net_by_branch(spark, staging_root):
    return reports.yearly_net_by_branch(_sales(spark, staging_root))


def top_products_by_litres(spark, staging_root):
    return reports.top_products_by_litres(_sales(spark, staging_root))


def top_employees_by_gross(spark, staging_root):
    return reports.top_employees_by_gross(_sales(spark, staging_root))


def holiday_vs_regular_sales(spark, staging_root):
    return reports.holiday_vs_regular_sales(_sales(spark, staging_root), dim_date(spark, staging_root))


def weekend_sales_share(spark, staging_root):
    return reports.weekend_sales_share(_sales(spark, staging_root))


def discount_cost_by_month(spark, staging_root):
    return reports.discount_cost_by_month(_sales(spark, staging_root))


def customer_purchase_summary(spark, staging_root):
    return reports.customer_purchase_summary(_sales(spark, staging_root))


def new_customers_by_month(spark, staging_root):
    return reports.new_customers_by_month(_sales(spark, staging_root))


def region_year_over_year(spark, staging_root):
    return reports.region_year_over_year(_sales(spark, staging_root))


def basket_by_customer_type(spark, staging_root):
    return reports.basket_by_customer_type(_sales(spark, staging_root), dim_customer(spark, staging_root))


def litres_by_capacity_year(spark, staging_root):
    return reports.litres_by_capacity_year(_sales(spark, staging_root), product_capacity(spark, staging_root))


def stock_sales_reconciliation(spark, staging_root):
    return reports.stock_sales_reconciliation(_sales(spark, staging_root), _st(spark, staging_root).stock_moves)


# ---------------------------------------------------------------- customers and products


def customer_retention(spark, staging_root):
    return customers.customer_retention(_sales(spark, staging_root))


def customer_value_scores(spark, staging_root):
    return customers.customer_value_scores(_stored(customer_purchase_summary(spark, staging_root), "customer-summary"))


def revenue_change_drivers(spark, staging_root):
    return products.revenue_change_drivers(_stored(products.product_years(_sales(spark, staging_root)), "product-years"))


def month_end_stock_value(spark, staging_root):
    load = _loaded(spark, staging_root, warehouse.STOCK_TABLES)
    tables = [load.table(name) for name in ("fact_stock", "dim_date", "dim_product")]
    return products.month_end_stock_value(*tables, sales.price_intervals(load.staging.price_list))


def forecast_product_demand(spark, staging_root):
    """Demand forecast per product; its error is published as the temporary view ``forecast_errors``."""
    monthly = _stored(products.monthly_units(merged_sales_lines(spark, staging_root)), "monthly-units")
    forecast = products.forecast_product_demand(monthly)
    products.forecast_errors(forecast).createOrReplaceTempView("forecast_errors")
    return forecast


# ---------------------------------------------------------------- audits and approximations


def staging_duplicate_report(spark, staging_root):
    return audits.staging_duplicate_report(_st(spark, staging_root))


def billing_orphans(spark, staging_root):
    st = _st(spark, staging_root)
    return audits.billing_orphans(st.billing_headers, st.billing_lines)


def unmatched_sales_references(spark, staging_root):
    return audits.unmatched_sales_references(_st(spark, staging_root))


def unpriced_sales_lines(spark, staging_root):
    return audits.unpriced_sales_lines(_st(spark, staging_root))


def approx_distinct_customers_by_month(spark, staging_root):
    return approx.approx_distinct_customers_by_month(_sales(spark, staging_root))


def approx_gross_quantiles_by_region(spark, staging_root):
    return approx.approx_gross_quantiles_by_region(_sales(spark, staging_root))


def approx_invoices_per_product(spark, staging_root):
    return approx.approx_invoices_per_product(_st(spark, staging_root).billing_lines)


# ---------------------------------------------------------------- extraction into staging


def _area(spark: SparkSession) -> StagingArea:
    return StagingArea(spark, f"{shared_dir(spark)}/cellarstar/staging")


def stage_current_billing(spark, staging_root):
    """Copy current-system headers and lines into staging in parallel key ranges; counts per table."""
    st, area = _st(spark, staging_root), _area(spark)
    headers, lines = [
        extract_summary(name, feeds.stage_feed(area, name, st.table(name)), "billing_id")
        for name in ("billing_headers", "billing_lines")
    ]
    return headers.unionByName(lines)


def stage_billing_history(spark, staging_root):
    """Copy old-system lines into staging in parallel key ranges; row, NULL-key and date-range summary."""
    staged = feeds.stage_feed(_area(spark), "billing_history", _st(spark, staging_root).billing_history)
    return staged.agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.count_if(F.col("billing_id").isNull()).alias("null_billing_ids"),
        F.min("sold_at").alias("min_sold_at"),
        F.max("sold_at").alias("max_sold_at"),
    )


def stage_price_and_discount_feeds(spark, staging_root):
    """Copy the price and discount feeds into staging as raw text; row and distinct-row counts."""
    st, area = _st(spark, staging_root), _area(spark)
    prices, rules = [
        audits.duplicate_counts(name, feeds.stage_feed(area, name, st.table(name))) for name in ("price_list", "discount_rules")
    ]
    return prices.unionByName(rules).select("table_name", F.col("total_rows").alias("staged_rows"), "distinct_rows")


def report_dataset_refresh(spark, staging_root):
    """Load the warehouse, then refresh every report dataset from it; one row per dataset."""
    from cellarstar.plans.report_datasets import refresh_report_datasets

    return refresh_report_datasets(_loaded(spark, staging_root))
