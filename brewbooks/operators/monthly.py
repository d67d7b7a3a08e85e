"""The monthly cash model: bank, card and payroll months combined, baselines and shortage flags.

Each monthly measure is a grouped conditional sum, so Spark combines partial sums inside every map
task and shuffles at most one row per month and task. The combined table has one row per month; the
trailing-baseline window runs over those rows only (a few hundred at most), never over transactions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewbooks.config import DEFAULT_RULES, Rules
from brewbooks.functions import first_day_of_month, last_value_by, money_sum, month_key, pct, round_ratio

MONEY_COLUMNS = (
    "cash_revenue", "cogs_expense", "operating_expense", "month_end_balance", "total_cc_spend", "marketing_spend",
    "utilities_spend", "supplies_spend", "total_payroll", "employee_payroll", "contractor_payroll",
)

CASH_FLOW_COLUMNS = MONEY_COLUMNS + ("total_expenses", "net_cash_flow", "payroll_pct_of_revenue", "quarter", "calendar_year")
SUMMARY_COLUMNS = ("month_key",) + CASH_FLOW_COLUMNS + (
    "avg_3m_revenue", "avg_3m_expenses", "avg_3m_balance", "month_number", "shortage_flag", "shortage_severity",
    "needs_ai_suggestion",
)


def _sum_if(cond: Column, value: str = "amount") -> Column:
    return money_sum(F.when(cond, F.col(value)))


def month_order() -> Window:
    """Months in key order with the unparsed (null) month first."""
    return Window.orderBy(F.col("month_key").asc_nulls_first())


def checking_measures(rules: Rules = DEFAULT_RULES) -> list[Column]:
    """Revenue, cost of goods, operating expense and closing balance of a group of main ledger lines."""
    cat = F.col("category")
    return [
        _sum_if(cat == rules.revenue_category).alias("cash_revenue"),
        _sum_if(cat == rules.cogs_category).alias("cogs_expense"),
        _sum_if(cat == rules.operating_category).alias("operating_expense"),
        last_value_by("balance", ["date", "transaction_id"]).alias("month_end_balance"),
    ]


def card_measures(rules: Rules = DEFAULT_RULES) -> list[Column]:
    """Spend of a group of card charges: in total and for marketing, utilities and supplies vendors."""
    vendor = F.col("vendor")
    return [
        money_sum("amount").alias("total_cc_spend"),
        _sum_if(vendor.isin(rules.vendors_for(rules.marketing_category))).alias("marketing_spend"),
        _sum_if(vendor.isin(rules.vendors_for(rules.utilities_category))).alias("utilities_spend"),
        _sum_if(vendor.isin(rules.vendors_for(rules.supplies_category))).alias("supplies_spend"),
    ]


def payroll_measures(rules: Rules = DEFAULT_RULES) -> list[Column]:
    """Pay of a group of payments: in total and the employee and contractor parts (exact type text)."""
    t = F.col("type")
    return [
        money_sum("amount").alias("total_payroll"),
        _sum_if(t == rules.employee_pay_type).alias("employee_payroll"),
        _sum_if(t == rules.contractor_pay_type).alias("contractor_payroll"),
    ]


def monthly_checking_totals(main: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per month of the clean main ledger: revenue, cost of goods, operating expense, closing balance.

    Category sums ignore the line type, as the business books them. The closing balance is the one
    supplied on the line with the greatest (date, transaction id); a null id ranks lowest.
    """
    return main.groupBy(month_key("date").alias("month_key")).agg(*checking_measures(rules))


def monthly_card_spend(card: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per month, card charges (exact debit type): in total and for marketing, utilities and supplies vendors."""
    charges = card.filter(F.col("type") == rules.debit_type)
    return charges.groupBy(month_key("date").alias("month_key")).agg(*card_measures(rules))


def monthly_payroll_totals(payroll: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per month of clean payroll: total paid and the employee and contractor parts (exact type text)."""
    return payroll.groupBy(month_key("pay_date").alias("month_key")).agg(*payroll_measures(rules))


def monthly_cash_flow(checking: DataFrame, card_months: DataFrame, payroll_months: DataFrame) -> DataFrame:
    """Main-account months with card and payroll totals, expenses, net flow and payroll share.

    Months come from the main account only; the null month matches no card or payroll month. The
    monthly inputs hold one row per month, so the joins broadcast them.
    """
    joined = checking.join(F.broadcast(card_months), "month_key", "left").join(F.broadcast(payroll_months), "month_key", "left")
    filled = joined.select("month_key", *[F.coalesce(F.col(c), F.lit(0).cast("decimal(18,2)")).alias(c) for c in MONEY_COLUMNS])
    total = (F.col("cogs_expense") + F.col("operating_expense") + F.col("total_payroll") + F.col("total_cc_spend")).cast(
        "decimal(18,2)"
    )
    first_day = first_day_of_month("month_key")
    return filled.withColumn("total_expenses", total).select(
        "month_key",
        *MONEY_COLUMNS,
        "total_expenses",
        (F.col("cash_revenue") - F.col("total_expenses")).cast("decimal(18,2)").alias("net_cash_flow"),
        F.when(F.col("cash_revenue") > 0, pct("total_payroll", "cash_revenue")).alias("payroll_pct_of_revenue"),
        F.quarter(first_day).alias("quarter"),
        F.year(first_day).alias("calendar_year"),
    )


def trailing_baselines(monthly: DataFrame, months: int = 3) -> DataFrame:
    """Means of revenue, expenses and balance over up to ``months`` preceding rows, and row numbers.

    Frames count rows, not calendar months. Means are rounded half up to cents; the first row has none.
    """
    order = month_order()
    frame = order.rowsBetween(-months, -1)
    sources = {"avg_3m_revenue": "cash_revenue", "avg_3m_expenses": "total_expenses", "avg_3m_balance": "month_end_balance"}
    # Window sums and counts are computed once as columns, then rounded in a plain projection.
    framed = monthly.select(
        "*",
        *[F.sum(c).over(frame).alias(f"_sum_{c}") for c in sources.values()],
        *[F.count(c).over(frame).alias(f"_n_{c}") for c in sources.values()],
        F.row_number().over(order).alias("month_number"),
    )
    return framed.select(
        *monthly.columns,
        *[round_ratio(F.col(f"_sum_{c}"), F.col(f"_n_{c}"), 2).alias(name) for name, c in sources.items()],
        "month_number",
    )


def flag_shortages(monthly: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """First-match shortage flag, its severity and whether the month needs attention.

    Rule order is the business's, not severity order. Comparisons are exact decimal comparisons;
    one against a missing mean is false.
    """
    conditions = {
        "CRITICAL": F.col("net_cash_flow") < 0,
        "STARTUP_PERIOD": F.col("month_number") <= rules.startup_months,
        "WARNING": F.col("month_end_balance") < F.col("avg_3m_expenses") * F.lit(rules.warning_balance_ratio),
        "EXPENSE_SPIKE": F.col("total_expenses") > F.col("avg_3m_expenses") * F.lit(rules.expense_spike_ratio),
        "INCOME_DROP": F.col("cash_revenue") < F.col("avg_3m_revenue") * F.lit(rules.income_drop_ratio),
    }
    flag = None
    default = None
    for r in rules.shortage_rules:
        cond = conditions.get(r.flag)
        if cond is None:
            default = r
            continue
        cond = F.coalesce(cond, F.lit(False))
        flag = F.when(cond, F.lit(r.flag)) if flag is None else flag.when(cond, F.lit(r.flag))
    flag = flag.otherwise(F.lit(default.flag))
    # Severity is a lookup of the flag, so the flag expression is referenced once.
    severities = F.create_map(*[x for r in rules.shortage_rules for x in (F.lit(r.flag), F.lit(r.severity))])
    return (
        monthly.withColumn("shortage_flag", flag)
        .withColumn("shortage_severity", severities[F.col("shortage_flag")].cast("int"))
        .withColumn("needs_ai_suggestion", F.col("shortage_severity") > 0)
    )


def fact_monthly_summary(main: DataFrame, card: DataFrame, payroll: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The flagship monthly table from clean main, card and payroll rows, as one lazy plan."""
    flow = monthly_cash_flow(
        monthly_checking_totals(main, rules), monthly_card_spend(card, rules), monthly_payroll_totals(payroll, rules)
    )
    return summary_from_cash_flow(flow, rules)


def summary_from_cash_flow(flow: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Baselines and flags over monthly cash-flow rows."""
    out = flag_shortages(trailing_baselines(flow, rules.trailing_months), rules)
    return out.select(*SUMMARY_COLUMNS)
