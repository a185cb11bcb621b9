"""Registry of the reference SQL texts, by the name of the job each one states."""

from __future__ import annotations

from cellarstar.plans import calendar_sql, dimensions_sql, planning_sql, reports_sql, sales_sql, stock_sql
from cellarstar.sources import relational_sql

REFERENCE_SQL: dict[str, str] = {
    "processed_sales": sales_sql.PROCESSED_SALES_SQL,
    "history_lines": sales_sql.HISTORY_LINES_SQL,
    "current_lines": sales_sql.CURRENT_LINES_SQL,
    "merged_sales_lines": sales_sql.MERGED_SALES_LINES_SQL,
    "priced_lines": sales_sql.PRICED_LINES_SQL,
    "invoice_totals": sales_sql.INVOICE_TOTALS_SQL,
    "invoice_discounts": sales_sql.INVOICE_DISCOUNTS_SQL,
    "product_capacity": sales_sql.PRODUCT_CAPACITY_SQL,
    "invoice_summary": sales_sql.INVOICE_SUMMARY_SQL,
    "lines_in_both_systems": sales_sql.LINES_IN_BOTH_SYSTEMS_SQL,
    "price_intervals": sales_sql.PRICE_INTERVALS_SQL,
    "daily_stock": stock_sql.DAILY_STOCK_SQL,
    "running_stock": stock_sql.RUNNING_STOCK_SQL,
    "stock_on_date": stock_sql.STOCK_ON_DATE_SQL,
    "negative_stock_days": stock_sql.NEGATIVE_STOCK_DAYS_SQL,
    "monthly_stock_flow": stock_sql.MONTHLY_STOCK_FLOW_SQL,
    "dim_date": calendar_sql.DIM_DATE_SQL,
    "holiday_dates": calendar_sql.HOLIDAY_DATES_SQL,
    "monthly_sales_by_region": reports_sql.MONTHLY_SALES_BY_REGION_SQL,
    "yearly_net_by_branch": reports_sql.YEARLY_NET_BY_BRANCH_SQL,
    "top_products_by_litres": reports_sql.TOP_PRODUCTS_BY_LITRES_SQL,
    "top_employees_by_gross": reports_sql.TOP_EMPLOYEES_BY_GROSS_SQL,
    "holiday_vs_regular_sales": reports_sql.HOLIDAY_VS_REGULAR_SALES_SQL,
    "weekend_sales_share": reports_sql.WEEKEND_SALES_SHARE_SQL,
    "discount_cost_by_month": reports_sql.DISCOUNT_COST_BY_MONTH_SQL,
    "customer_purchase_summary": reports_sql.CUSTOMER_PURCHASE_SUMMARY_SQL,
    "new_customers_by_month": reports_sql.NEW_CUSTOMERS_BY_MONTH_SQL,
    "region_year_over_year": reports_sql.REGION_YEAR_OVER_YEAR_SQL,
    "litres_by_capacity_year": reports_sql.LITRES_BY_CAPACITY_YEAR_SQL,
    "stock_sales_reconciliation": reports_sql.STOCK_SALES_RECONCILIATION_SQL,
    "check_sales_fact_key": reports_sql.CHECK_SALES_FACT_KEY_SQL,
    "billing_orphans": reports_sql.BILLING_ORPHANS_SQL,
    "staging_duplicate_report": reports_sql.STAGING_DUPLICATE_REPORT_SQL,
    "unpriced_sales_lines": reports_sql.UNPRICED_SALES_LINES_SQL,
    "unmatched_sales_references": reports_sql.UNMATCHED_SALES_REFERENCES_SQL,
    "basket_by_customer_type": reports_sql.BASKET_BY_CUSTOMER_TYPE_SQL,
    "products_bought_together": reports_sql.PRODUCTS_BOUGHT_TOGETHER_SQL,
    "dim_branch": reports_sql.DIM_BRANCH_SQL,
    "customer_retention": planning_sql.CUSTOMER_RETENTION_SQL,
    "customer_value_scores": planning_sql.CUSTOMER_VALUE_SCORES_SQL,
    "revenue_change_drivers": planning_sql.REVENUE_CHANGE_DRIVERS_SQL,
    "month_end_stock_value": planning_sql.MONTH_END_STOCK_VALUE_SQL,
    "parse_price_list": sales_sql.PARSE_PRICE_LIST_SQL,
    "parse_discount_rules": sales_sql.PARSE_DISCOUNT_RULES_SQL,
    "customer_feed_conflicts": dimensions_sql.CUSTOMER_FEED_CONFLICTS_SQL,
    "stage_current_billing": relational_sql.STAGE_CURRENT_BILLING_SQL,
    "stage_billing_history": relational_sql.STAGE_BILLING_HISTORY_SQL,
    "stage_price_and_discount_feeds": relational_sql.STAGE_PRICE_AND_DISCOUNT_FEEDS_SQL,
}
