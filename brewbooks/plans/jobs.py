"""Jobs over a folder of exports, Parquet or CSV: each takes a session and the folder, and returns a DataFrame.

A job reads only the exports it needs, cleans them, and composes the operators into one lazy plan;
Spark optimizes and runs it when the caller writes or collects the result. Jobs that must store a
table (the clean and modelled layers) live in ``plans.warehouse``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewbooks.config import CARD, DEFAULT_RULES, MAIN, SECONDARY, Rules
from brewbooks.operators import accounts, clean, dimensions, facts, forecast, levels, matching, monthly, percentiles, products, quality, reports, trends
from brewbooks.operators import payroll as payroll_ops
from brewbooks.operators import sales as sales_ops
from brewbooks.sources import load_export, raw_export


# --- clean tables -------------------------------------------------------------------------------

def clean_main(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return clean.clean_ledger(load_export(spark, exports_dir, "bank_main"), rules)


def clean_secondary(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return clean.clean_ledger(load_export(spark, exports_dir, "bank_secondary"), rules)


def clean_card(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return clean.clean_card(load_export(spark, exports_dir, "card_account"), rules)


def clean_till(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return clean.clean_till(load_export(spark, exports_dir, "till_lines"))


def clean_payroll(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return clean.clean_payroll(load_export(spark, exports_dir, "payroll_runs"))


CLEANERS = {
    "bank_main": (clean_main, "date"),
    "bank_secondary": (clean_secondary, "date"),
    "card_account": (clean_card, "date"),
    "till_lines": (clean_till, "transaction_date"),
    "payroll_runs": (clean_payroll, "pay_date"),
}


def audit_unparsed_dates(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows per clean table whose date could not be parsed."""
    cleaned = {name: (fn(spark, exports_dir, rules), col) for name, (fn, col) in CLEANERS.items()}
    return clean.audit_unparsed_dates(cleaned)


# --- dimensions and facts ------------------------------------------------------------------------

def dim_employee(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return dimensions.dim_employee(clean_payroll(spark, exports_dir, rules))


def dim_product(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return dimensions.dim_product(clean_till(spark, exports_dir, rules))


def ledger_lines(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return facts.consolidate_ledgers(
        clean_main(spark, exports_dir, rules), clean_secondary(spark, exports_dir, rules), clean_card(spark, exports_dir, rules), rules
    )


def fact_transactions(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return facts.fact_transactions(ledger_lines(spark, exports_dir, rules), rules)


def fact_sales(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    sales = clean_till(spark, exports_dir, rules)
    return facts.fact_sales(sales, dimensions.product_keys(sales), rules)


def fact_payroll(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    payroll = clean_payroll(spark, exports_dir, rules)
    return facts.fact_payroll(payroll, dimensions.employee_keys(payroll))


def monthly_pos_revenue(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return facts.monthly_pos_revenue(clean_till(spark, exports_dir, rules))


# --- monthly model -------------------------------------------------------------------------------

def monthly_checking_totals(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return monthly.monthly_checking_totals(clean_main(spark, exports_dir, rules), rules)


def monthly_card_spend(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return monthly.monthly_card_spend(clean_card(spark, exports_dir, rules), rules)


def monthly_payroll_totals(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return monthly.monthly_payroll_totals(clean_payroll(spark, exports_dir, rules), rules)


def monthly_cash_flow(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return monthly.monthly_cash_flow(
        monthly_checking_totals(spark, exports_dir, rules),
        monthly_card_spend(spark, exports_dir, rules),
        monthly_payroll_totals(spark, exports_dir, rules),
    )


def fact_monthly_summary(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return monthly.summary_from_cash_flow(monthly_cash_flow(spark, exports_dir, rules), rules)


# --- reports -------------------------------------------------------------------------------------

def monthly_financial_overview(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return reports.monthly_financial_overview(fact_monthly_summary(spark, exports_dir, rules))


def quarterly_performance(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return reports.quarterly_performance(fact_monthly_summary(spark, exports_dir, rules))


def yoy_comparison(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return reports.yoy_comparison(fact_monthly_summary(spark, exports_dir, rules))


def cash_runway(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return reports.cash_runway(fact_monthly_summary(spark, exports_dir, rules))


def expense_breakdown(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return reports.expense_breakdown(fact_monthly_summary(spark, exports_dir, rules))


def credit_card_vendor_spend(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    card = facts.fact_transactions(facts.card_lines(clean_card(spark, exports_dir, rules), rules), rules)
    return reports.credit_card_vendor_spend(card, rules)


def payroll_analysis(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    pay = facts.monthly_pay(clean_payroll(spark, exports_dir, rules))
    return reports.payroll_analysis(pay, fact_monthly_summary(spark, exports_dir, rules))


def sales_product_performance(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    # Sale lines equal the sale fact without its product key, which this report does not use.
    return reports.sales_product_performance(sales_ops.sale_lines(clean_till(spark, exports_dir, rules), rules), rules)


def shortage_detection(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return reports.shortage_detection(fact_monthly_summary(spark, exports_dir, rules), rules)


def business_kpi_summary(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return reports.business_kpi_summary(fact_monthly_summary(spark, exports_dir, rules), monthly_pos_revenue(spark, exports_dir, rules))


# --- account, sales, payroll and trend analytics -------------------------------------------------



def daily_account_balance(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return accounts.daily_account_balance(fact_transactions(spark, exports_dir, rules))


def account_monthly_activity(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return accounts.account_monthly_activity(fact_transactions(spark, exports_dir, rules))


def monthly_category_totals(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return accounts.monthly_category_totals(fact_transactions(spark, exports_dir, rules))


def vendor_spend_ranking(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    card = facts.fact_transactions(facts.card_lines(clean_card(spark, exports_dir, rules), rules), rules)
    return accounts.vendor_spend_ranking(card, rules)


def sale_lines(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return sales_ops.sale_lines(clean_till(spark, exports_dir, rules), rules)


def top_products_by_month(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return sales_ops.top_products_by_month(sale_lines(spark, exports_dir, rules))


def product_price_history(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return sales_ops.product_price_history(clean_till(spark, exports_dir, rules))


def sales_by_weekday_hour(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return sales_ops.sales_by_weekday_hour(sale_lines(spark, exports_dir, rules))


def weekend_weekday_sales(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return sales_ops.weekend_weekday_sales(sale_lines(spark, exports_dir, rules))


def store_monthly_sales(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return sales_ops.store_monthly_sales(sale_lines(spark, exports_dir, rules))


def revenue_cube(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return sales_ops.revenue_cube(sale_lines(spark, exports_dir, rules))


def revenue_change_points(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return levels.revenue_change_points(clean_till(spark, exports_dir, rules))


def daily_sales_summary(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return sales_ops.daily_sales_summary(clean_till(spark, exports_dir, rules))


def category_revenue_share(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return sales_ops.category_revenue_share(sale_lines(spark, exports_dir, rules))


def employee_pay_summary(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return payroll_ops.employee_pay_summary(clean_payroll(spark, exports_dir, rules))


def role_monthly_payroll(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return payroll_ops.role_monthly_payroll(clean_payroll(spark, exports_dir, rules))


def cumulative_cash_flow(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return trends.cumulative_cash_flow(fact_monthly_summary(spark, exports_dir, rules))


def shortage_streaks(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return trends.shortage_streaks(fact_monthly_summary(spark, exports_dir, rules))


def bank_till_revenue_gap(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return trends.bank_till_revenue_gap(monthly_checking_totals(spark, exports_dir, rules), monthly_pos_revenue(spark, exports_dir, rules))


def quarterly_expense_breakdown(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return trends.quarterly_expense_breakdown(fact_monthly_summary(spark, exports_dir, rules))


def till_line_value_percentiles(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return percentiles.till_line_value_percentiles(clean_till(spark, exports_dir, rules))


def ledger_amount_percentiles(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return percentiles.ledger_amount_percentiles(fact_transactions(spark, exports_dir, rules))


# --- data quality --------------------------------------------------------------------------------

DEDUP_KEYS = {
    "bank_main": ("transaction_id", None),
    "bank_secondary": ("transaction_id", None),
    "card_account": ("transaction_id", None),
    "till_lines": ("transaction_id", None),
    "payroll_runs": ("employee_id", "pay_date"),
}


def raw_duplicate_keys(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    out = None
    for name, (id_col, date_col) in DEDUP_KEYS.items():
        part = quality.duplicate_keys(raw_export(spark, exports_dir, name), name, id_col, date_col)
        out = part if out is None else out.unionByName(part)
    return out


def quarantine_ledger_rows(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    parts = [
        quality.quarantine_ledger(load_export(spark, exports_dir, "bank_main"), MAIN, rules),
        quality.quarantine_ledger(load_export(spark, exports_dir, "bank_secondary"), SECONDARY, rules),
        quality.quarantine_ledger(load_export(spark, exports_dir, "card_account"), CARD, rules),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def quarantine_till_rows(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return quality.quarantine_till(load_export(spark, exports_dir, "till_lines"))


def ledger_balance_breaks(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return quality.ledger_balance_breaks(ledger_lines(spark, exports_dir, rules))


def late_posted_lines(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    def dated(df: DataFrame, source: str, date_col: str) -> DataFrame:
        return df.select(F.lit(source).alias("source_name"), "transaction_id", F.col(date_col).alias("date"))

    rows = (
        dated(clean_main(spark, exports_dir, rules), MAIN, "date")
        .unionByName(dated(clean_secondary(spark, exports_dir, rules), SECONDARY, "date"))
        .unionByName(dated(clean_card(spark, exports_dir, rules), CARD, "date"))
        .unionByName(dated(clean_till(spark, exports_dir, rules), "Till", "transaction_date"))
    )
    return quality.late_posted_lines(rows)


def unmapped_card_vendors(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return quality.unmapped_card_vendors(clean_card(spark, exports_dir, rules), rules)


def vendor_spelling_variants(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return quality.vendor_spelling_variants(clean_card(spark, exports_dir, rules))


def unlisted_ledger_categories(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return quality.unlisted_ledger_categories(fact_transactions(spark, exports_dir, rules), rules)


def product_attribute_conflicts(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return quality.product_attribute_conflicts(clean_till(spark, exports_dir, rules))


def employee_attribute_conflicts(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return quality.employee_attribute_conflicts(clean_payroll(spark, exports_dir, rules))


def same_day_pay_collisions(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return quality.same_day_pay_collisions(load_export(spark, exports_dir, "payroll_runs"))


def bank_payroll_gap(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    columns = ["date", "category", "amount"]
    ledgers = clean_main(spark, exports_dir, rules).select(columns).union(clean_secondary(spark, exports_dir, rules).select(columns))
    return trends.bank_payroll_gap(ledgers, monthly_payroll_totals(spark, exports_dir, rules))


def vendor_monthly_trend(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return trends.vendor_monthly_trend(clean_card(spark, exports_dir, rules), fact_monthly_summary(spark, exports_dir, rules))


def _account_lines(spark: SparkSession, exports_dir: str, rules: Rules) -> DataFrame:
    columns = ["transaction_id", "date", "signed_amount", "balance"]
    ledgers = {MAIN: clean_main, SECONDARY: clean_secondary, CARD: clean_card}
    named = [clean(spark, exports_dir, rules).select(F.lit(account).alias("account_name"), *columns) for account, clean in ledgers.items()]
    return named[0].union(named[1]).union(named[2])


def account_balance_reconciliation(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return trends.account_balance_reconciliation(_account_lines(spark, exports_dir, rules))


def daily_cash_position(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    columns = {MAIN: "checking_main", SECONDARY: "checking_secondary", CARD: "credit_card"}
    return trends.daily_cash_position(_account_lines(spark, exports_dir, rules), columns)


def shortage_drivers(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return trends.shortage_drivers(fact_monthly_summary(spark, exports_dir, rules), rules.trailing_months)


def possible_double_charges(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return accounts.possible_double_charges(clean_card(spark, exports_dir, rules))


def till_sales_forecast(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return sales_ops.till_sales_forecast(clean_till(spark, exports_dir, rules))


def unusual_ledger_amounts(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return accounts.unusual_ledger_amounts(fact_transactions(spark, exports_dir, rules))


# --- money and goods that belong together --------------------------------------------------------

def account_transfer_pairs(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return matching.account_transfer_pairs(fact_transactions(spark, exports_dir, rules), rules.transfer_category)


def deposit_settlement(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return matching.deposit_settlement(clean_main(spark, exports_dir, rules), clean_till(spark, exports_dir, rules))


def sales_with_product_version(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return products.sales_with_product_version(clean_till(spark, exports_dir, rules))


def products_bought_together(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return products.products_bought_together(clean_till(spark, exports_dir, rules))


# --- months ahead --------------------------------------------------------------------------------

def shortage_forecast(spark: SparkSession, exports_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return forecast.shortage_forecast(fact_monthly_summary(spark, exports_dir, rules), rules)
