"""Every job equals its independent SQL (DuckDB over the raw exports), row for row."""

import os

import pytest

from brewbooks.operators import analytics_sql, clean_sql, facts_sql, monthly_sql, products_sql, quality_sql, reports_sql
from brewbooks.plans import jobs, warehouse
from compare import diff

CASES = {
    "clean_main_ledger": (jobs.clean_main, clean_sql.CLEAN_MAIN_LEDGER_SQL),
    "clean_secondary_ledger": (jobs.clean_secondary, clean_sql.CLEAN_SECONDARY_LEDGER_SQL),
    "clean_card_ledger": (jobs.clean_card, clean_sql.CLEAN_CARD_LEDGER_SQL),
    "clean_till_lines": (jobs.clean_till, clean_sql.CLEAN_TILL_LINES_SQL),
    "clean_payroll": (jobs.clean_payroll, clean_sql.CLEAN_PAYROLL_SQL),
    "audit_unparsed_dates": (jobs.audit_unparsed_dates, clean_sql.AUDIT_UNPARSED_DATES_SQL),
    "monthly_checking_totals": (jobs.monthly_checking_totals, monthly_sql.MONTHLY_CHECKING_TOTALS_SQL),
    "monthly_card_spend": (jobs.monthly_card_spend, monthly_sql.MONTHLY_CARD_SPEND_SQL),
    "monthly_payroll_totals": (jobs.monthly_payroll_totals, monthly_sql.MONTHLY_PAYROLL_TOTALS_SQL),
    "monthly_cash_flow": (jobs.monthly_cash_flow, monthly_sql.MONTHLY_CASH_FLOW_SQL),
    "fact_monthly_summary": (jobs.fact_monthly_summary, monthly_sql.FACT_MONTHLY_SUMMARY_SQL),
    "dim_employee": (jobs.dim_employee, facts_sql.DIM_EMPLOYEE_SQL),
    "dim_product": (jobs.dim_product, facts_sql.DIM_PRODUCT_SQL),
    "fact_transactions": (jobs.fact_transactions, facts_sql.FACT_TRANSACTIONS_SQL),
    "fact_sales": (jobs.fact_sales, facts_sql.FACT_SALES_SQL),
    "fact_payroll": (jobs.fact_payroll, facts_sql.FACT_PAYROLL_SQL),
    "monthly_pos_revenue": (jobs.monthly_pos_revenue, facts_sql.MONTHLY_POS_REVENUE_SQL),
    "monthly_financial_overview": (jobs.monthly_financial_overview, reports_sql.MONTHLY_FINANCIAL_OVERVIEW_SQL),
    "quarterly_performance": (jobs.quarterly_performance, reports_sql.QUARTERLY_PERFORMANCE_SQL),
    "yoy_comparison": (jobs.yoy_comparison, reports_sql.YOY_COMPARISON_SQL),
    "cash_runway": (jobs.cash_runway, reports_sql.CASH_RUNWAY_SQL),
    "expense_breakdown": (jobs.expense_breakdown, reports_sql.EXPENSE_BREAKDOWN_SQL),
    "credit_card_vendor_spend": (jobs.credit_card_vendor_spend, reports_sql.CREDIT_CARD_VENDOR_SPEND_SQL),
    "payroll_analysis": (jobs.payroll_analysis, reports_sql.PAYROLL_ANALYSIS_SQL),
    "sales_product_performance": (jobs.sales_product_performance, reports_sql.SALES_PRODUCT_PERFORMANCE_SQL),
    "shortage_detection": (jobs.shortage_detection, reports_sql.SHORTAGE_DETECTION_SQL),
    "business_kpi_summary": (jobs.business_kpi_summary, reports_sql.BUSINESS_KPI_SUMMARY_SQL),
    "daily_account_balance": (jobs.daily_account_balance, analytics_sql.DAILY_ACCOUNT_BALANCE_SQL),
    "account_monthly_activity": (jobs.account_monthly_activity, analytics_sql.ACCOUNT_MONTHLY_ACTIVITY_SQL),
    "monthly_category_totals": (jobs.monthly_category_totals, analytics_sql.MONTHLY_CATEGORY_TOTALS_SQL),
    "vendor_spend_ranking": (jobs.vendor_spend_ranking, analytics_sql.VENDOR_SPEND_RANKING_SQL),
    "top_products_by_month": (jobs.top_products_by_month, analytics_sql.TOP_PRODUCTS_BY_MONTH_SQL),
    "product_price_history": (jobs.product_price_history, analytics_sql.PRODUCT_PRICE_HISTORY_SQL),
    "sales_by_weekday_hour": (jobs.sales_by_weekday_hour, analytics_sql.SALES_BY_WEEKDAY_HOUR_SQL),
    "weekend_weekday_sales": (jobs.weekend_weekday_sales, analytics_sql.WEEKEND_WEEKDAY_SALES_SQL),
    "store_monthly_sales": (jobs.store_monthly_sales, analytics_sql.STORE_MONTHLY_SALES_SQL),
    "revenue_cube": (jobs.revenue_cube, analytics_sql.REVENUE_CUBE_SQL),
    "daily_sales_summary": (jobs.daily_sales_summary, analytics_sql.DAILY_SALES_SUMMARY_SQL),
    "category_revenue_share": (jobs.category_revenue_share, analytics_sql.CATEGORY_REVENUE_SHARE_SQL),
    "employee_pay_summary": (jobs.employee_pay_summary, analytics_sql.EMPLOYEE_PAY_SUMMARY_SQL),
    "role_monthly_payroll": (jobs.role_monthly_payroll, analytics_sql.ROLE_MONTHLY_PAYROLL_SQL),
    "cumulative_cash_flow": (jobs.cumulative_cash_flow, analytics_sql.CUMULATIVE_CASH_FLOW_SQL),
    "shortage_streaks": (jobs.shortage_streaks, analytics_sql.SHORTAGE_STREAKS_SQL),
    "bank_till_revenue_gap": (jobs.bank_till_revenue_gap, analytics_sql.BANK_TILL_REVENUE_GAP_SQL),
    "quarterly_expense_breakdown": (jobs.quarterly_expense_breakdown, analytics_sql.QUARTERLY_EXPENSE_BREAKDOWN_SQL),
    "raw_duplicate_keys": (jobs.raw_duplicate_keys, quality_sql.RAW_DUPLICATE_KEYS_SQL),
    "quarantine_ledger_rows": (jobs.quarantine_ledger_rows, quality_sql.QUARANTINE_LEDGER_ROWS_SQL),
    "quarantine_till_rows": (jobs.quarantine_till_rows, quality_sql.QUARANTINE_TILL_ROWS_SQL),
    "ledger_balance_breaks": (jobs.ledger_balance_breaks, quality_sql.LEDGER_BALANCE_BREAKS_SQL),
    "late_posted_lines": (jobs.late_posted_lines, quality_sql.LATE_POSTED_LINES_SQL),
    "unmapped_card_vendors": (jobs.unmapped_card_vendors, quality_sql.UNMAPPED_CARD_VENDORS_SQL),
    "vendor_spelling_variants": (jobs.vendor_spelling_variants, quality_sql.VENDOR_SPELLING_VARIANTS_SQL),
    "unlisted_ledger_categories": (jobs.unlisted_ledger_categories, quality_sql.UNLISTED_LEDGER_CATEGORIES_SQL),
    "product_attribute_conflicts": (jobs.product_attribute_conflicts, quality_sql.PRODUCT_ATTRIBUTE_CONFLICTS_SQL),
    "employee_attribute_conflicts": (jobs.employee_attribute_conflicts, quality_sql.EMPLOYEE_ATTRIBUTE_CONFLICTS_SQL),
    "same_day_pay_collisions": (jobs.same_day_pay_collisions, quality_sql.SAME_DAY_PAY_COLLISIONS_SQL),
    "unusual_ledger_amounts": (jobs.unusual_ledger_amounts, quality_sql.UNUSUAL_LEDGER_AMOUNTS_SQL),
    "sales_with_product_version": (jobs.sales_with_product_version, products_sql.SALES_WITH_PRODUCT_VERSION_SQL),
    "products_bought_together": (jobs.products_bought_together, products_sql.PRODUCTS_BOUGHT_TOGETHER_SQL),
}

# Tables with nulls, repeated rows and repeated keys exercise the survivor rules hardest.
ODD_CASES = (
    "clean_main_ledger", "clean_card_ledger", "clean_till_lines", "clean_payroll", "fact_monthly_summary",
    "shortage_detection", "fact_sales", "fact_payroll", "dim_product", "dim_employee", "raw_duplicate_keys",
    "same_day_pay_collisions", "late_posted_lines", "ledger_balance_breaks", "employee_pay_summary",
    "unusual_ledger_amounts", "sales_with_product_version", "products_bought_together",
    "revenue_cube", "vendor_spelling_variants",
)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, small_dir, name):
    job, sql = CASES[name]
    assert diff(job(spark, small_dir), small_dir, sql) == ""


@pytest.mark.parametrize("name", ODD_CASES)
def test_job_matches_sql_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    job, sql = CASES[name]
    assert diff(job(spark, odd), odd, sql) == ""


def test_stored_clean_table_matches_sql(spark, small_dir):
    stored = warehouse.clean_main_ledger(spark, small_dir)
    assert diff(stored, small_dir, clean_sql.CLEAN_MAIN_LEDGER_SQL) == ""
