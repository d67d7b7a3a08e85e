"""The ten business reports over the monthly summary and the sales and payroll facts.

Reports that read the monthly summary work on one row per month; their windows run in one task over
that small table. The sales report aggregates the sale-grain fact with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewbooks.config import CARD, DEFAULT_RULES, Rules
from brewbooks.functions import mean, money_sum, month_key, pct, pct_change, round_money, round_ratio
from brewbooks.operators.monthly import month_order

def runway(balance: str = "month_end_balance", expenses: str = "avg_3m_expenses") -> Column:
    """Months of cover: balance over trailing mean expenses, one decimal; null unless the mean is positive."""
    return F.when(F.col(expenses) > 0, round_ratio(balance, expenses, 1))


def monthly_financial_overview(monthly: DataFrame) -> DataFrame:
    """Monthly totals with month-over-month change of revenue and expenses."""
    order = month_order()
    prev_rev = F.lag("cash_revenue").over(order)
    prev_exp = F.lag("total_expenses").over(order)
    return monthly.select(
        "month_key",
        "calendar_year",
        "quarter",
        round_money("cash_revenue").alias("revenue"),
        round_money("total_expenses").alias("total_expenses"),
        round_money("net_cash_flow").alias("net_cash_flow"),
        round_money("month_end_balance").alias("closing_balance"),
        pct_change(F.col("cash_revenue"), prev_rev).alias("revenue_mom_change_pct"),
        pct_change(F.col("total_expenses"), prev_exp).alias("expenses_mom_change_pct"),
    ).orderBy(F.col("month_key").asc_nulls_first())


def quarterly_performance(monthly: DataFrame) -> DataFrame:
    """Quarter totals, ranked by revenue over all years (ties share a rank and leave a gap)."""
    q = monthly.groupBy("calendar_year", "quarter").agg(
        money_sum("cash_revenue").alias("total_revenue"),
        money_sum("total_expenses").alias("total_expenses"),
        money_sum("net_cash_flow").alias("total_net_cash_flow"),
        mean("cash_revenue", 2).alias("avg_monthly_revenue"),
    )
    label = F.concat(F.lit("Q"), F.col("quarter").cast("string"), F.lit(" "), F.col("calendar_year").cast("string"))
    return q.select(
        "calendar_year",
        "quarter",
        label.alias("quarter_label"),
        "total_revenue",
        "total_expenses",
        "total_net_cash_flow",
        "avg_monthly_revenue",
        F.rank().over(Window.orderBy(F.col("total_revenue").desc())).cast("int").alias("revenue_rank"),
    ).orderBy(F.col("calendar_year").asc_nulls_first(), F.col("quarter").asc_nulls_first())


def yoy_comparison(monthly: DataFrame) -> DataFrame:
    """Yearly totals, mean monthly payroll share and revenue growth over the prior year."""
    y = monthly.groupBy("calendar_year").agg(
        money_sum("cash_revenue").alias("total_revenue"),
        money_sum("total_expenses").alias("total_expenses"),
        money_sum("net_cash_flow").alias("total_net_cash_flow"),
        mean("payroll_pct_of_revenue", 1).alias("avg_payroll_pct_of_revenue"),
    )
    prev = F.lag("total_revenue").over(Window.orderBy(F.col("calendar_year").asc_nulls_first()))
    return y.select(
        "calendar_year",
        "total_revenue",
        "total_expenses",
        "total_net_cash_flow",
        "avg_payroll_pct_of_revenue",
        pct_change(F.col("total_revenue"), prev).alias("revenue_growth_pct_vs_prior_year"),
    ).orderBy(F.col("calendar_year").asc_nulls_first())


def cash_runway(monthly: DataFrame) -> DataFrame:
    """Months of cover per month."""
    return monthly.select(
        "month_key",
        round_money("month_end_balance").alias("closing_balance"),
        round_money("avg_3m_expenses").alias("avg_3m_expenses"),
        runway().alias("runway_months"),
    ).orderBy(F.col("month_key").asc_nulls_first())


def _expense_shares(df: DataFrame) -> list[Column]:
    total = F.col("total_expenses")
    return [
        pct("payroll", total).alias("payroll_pct"),
        pct("cogs", total).alias("cogs_pct"),
        pct("credit_card_spend", total).alias("credit_card_pct"),
        pct("operating_expense", total).alias("operating_pct"),
    ]


def expense_breakdown(monthly: DataFrame) -> DataFrame:
    """Four expense groups per month and each one's share of total expenses."""
    groups = monthly.select(
        "month_key",
        round_money("cogs_expense").alias("cogs"),
        round_money("operating_expense").alias("operating_expense"),
        round_money("total_payroll").alias("payroll"),
        round_money("total_cc_spend").alias("credit_card_spend"),
        round_money("total_expenses").alias("total_expenses"),
    )
    return groups.select("*", *_expense_shares(groups)).orderBy(F.col("month_key").asc_nulls_first())


def credit_card_vendor_spend(transactions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Card charges per month and vendor, leaving out transfers to the card."""
    rows = transactions.filter(
        (F.col("account_name") == CARD)
        & (F.col("type") == rules.debit_type)
        & (F.col("category_name") != rules.transfer_category)
    )
    return (
        rows.groupBy(month_key("date").alias("month_key"), F.col("description").alias("vendor"), "category_name")
        .agg(money_sum("amount").alias("total_spend"), F.count(F.lit(1)).alias("num_transactions"))
        .orderBy(F.col("month_key").asc_nulls_first(), F.col("total_spend").desc())
    )


def payroll_analysis(payroll_fact: DataFrame, monthly: DataFrame) -> DataFrame:
    """Each person's monthly pay beside the month's revenue, pay as a share of it, and the month's flag."""
    months = monthly.select("month_key", "cash_revenue", "shortage_flag")
    joined = payroll_fact.join(F.broadcast(months), "month_key", "left")
    share = F.when(F.col("cash_revenue") > 0, pct("total_paid", "cash_revenue")).otherwise(F.lit(0).cast("decimal(18,1)"))
    return joined.select(
        "month_key",
        "employee_name",
        "role",
        F.col("type").alias("pay_type"),
        "total_paid",
        "cash_revenue",
        share.alias("pct_of_monthly_revenue"),
        "shortage_flag",
    ).orderBy(F.col("month_key").asc_nulls_first(), F.col("total_paid").desc())


def time_of_day(hour: Column, rules: Rules = DEFAULT_RULES) -> Column:
    expr = None
    for lo, hi, label in rules.time_of_day_bands:
        cond = hour.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(rules.other_time_of_day))


def sales_product_performance(sales_fact: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Till sales per month, product category, product type and hour, with a time-of-day label."""
    g = sales_fact.groupBy("month_key", "product_category", "product_type", "hour").agg(
        money_sum("revenue").alias("total_revenue"),
        F.sum("transaction_qty").cast("bigint").alias("total_units_sold"),
        F.count("transaction_id").alias("num_transactions"),
        mean("unit_price", 2).alias("avg_unit_price"),
    )
    return g.select(
        "month_key",
        "product_category",
        "product_type",
        "total_revenue",
        "total_units_sold",
        "num_transactions",
        "avg_unit_price",
        "hour",
        time_of_day(F.col("hour"), rules).alias("time_of_day"),
    ).orderBy(F.col("month_key").asc_nulls_first(), F.col("total_revenue").desc())


def flag_explanation(rules: Rules = DEFAULT_RULES) -> Column:
    flag = F.col("shortage_flag")
    expr = None
    for r in rules.shortage_rules:
        cond = flag == r.flag
        expr = F.when(cond, F.lit(r.explanation)) if expr is None else expr.when(cond, F.lit(r.explanation))
    return expr


def shortage_detection(monthly: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every month's flag with its deviation from the baselines and a fixed explanation, worst first."""

    def deviation(x: str, m: str) -> Column:
        return F.when(F.col(m) > 0, pct_change(F.col(x), F.col(m)))

    return monthly.select(
        "month_key",
        "shortage_flag",
        "shortage_severity",
        round_money("cash_revenue").alias("monthly_income"),
        round_money("total_expenses").alias("monthly_expenses"),
        round_money("net_cash_flow").alias("net_cash_flow"),
        round_money("month_end_balance").alias("closing_balance"),
        round_money("avg_3m_revenue").alias("avg_3m_income"),
        round_money("avg_3m_expenses").alias("avg_3m_expenses"),
        deviation("cash_revenue", "avg_3m_revenue").alias("income_vs_avg_pct"),
        deviation("total_expenses", "avg_3m_expenses").alias("expense_vs_avg_pct"),
        "needs_ai_suggestion",
        flag_explanation(rules).alias("flag_explanation"),
    ).orderBy(F.col("shortage_severity").desc(), F.col("month_key").asc_nulls_first())


def business_kpi_summary(monthly: DataFrame, pos_months: DataFrame) -> DataFrame:
    """One row per month: headline bank figures, runway, till revenue beside bank revenue, and the flag."""
    joined = monthly.join(F.broadcast(pos_months), "month_key", "left")
    return joined.select(
        "month_key",
        "quarter",
        round_money("cash_revenue").alias("revenue"),
        round_money("total_expenses").alias("expenses"),
        round_money("net_cash_flow").alias("net_cash_flow"),
        round_money("month_end_balance").alias("closing_balance"),
        "payroll_pct_of_revenue",
        runway().alias("cash_runway_months"),
        "pos_gross_revenue",
        "shortage_flag",
        "needs_ai_suggestion",
    ).orderBy(F.col("month_key").asc_nulls_first())
