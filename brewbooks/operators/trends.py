"""Trends by month: running totals, shortage streaks, quarterly spend, vendors, and accounts that should agree.

Most work on one row per month; those that start from ledger lines first sum them per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewbooks.functions import first_day_of_month, money_sum, month_key, pct, round_ratio
from brewbooks.operators.monthly import month_order
from brewbooks.operators.sequence import with_prior_max


def _dated(monthly: DataFrame) -> DataFrame:
    return monthly.filter(F.col("month_key").isNotNull())


def cumulative_cash_flow(monthly: DataFrame) -> DataFrame:
    """Running net cash flow since the first month, and year-to-date revenue and expenses."""
    since_start = Window.orderBy("month_key").rowsBetween(Window.unboundedPreceding, 0)
    ytd = Window.partitionBy("calendar_year").orderBy("month_key").rowsBetween(Window.unboundedPreceding, 0)
    return _dated(monthly).select(
        "month_key",
        "calendar_year",
        "net_cash_flow",
        F.sum("net_cash_flow").over(since_start).cast("decimal(18,2)").alias("cumulative_net_cash_flow"),
        F.sum("cash_revenue").over(ytd).cast("decimal(18,2)").alias("ytd_revenue"),
        F.sum("total_expenses").over(ytd).cast("decimal(18,2)").alias("ytd_expenses"),
    )


def shortage_streaks(monthly: DataFrame) -> DataFrame:
    """Maximal runs of calendar-consecutive months that need attention.

    A month's calendar index minus its position among flagged months is constant along a run, so
    runs are groups of that difference; a missing or healthy month breaks the run.
    """
    first = first_day_of_month("month_key")
    flagged = _dated(monthly).filter(F.col("needs_ai_suggestion")).withColumn(
        "_idx", F.year(first) * 12 + F.month(first)
    )
    runs = flagged.withColumn("_run", F.col("_idx") - F.row_number().over(Window.orderBy("_idx")))
    return runs.groupBy("_run").agg(
        F.min("month_key").alias("streak_start"),
        F.max("month_key").alias("streak_end"),
        F.count(F.lit(1)).cast("int").alias("months"),
        F.max("shortage_severity").cast("int").alias("worst_severity"),
        F.count_if(F.col("shortage_flag") == "CRITICAL").cast("int").alias("critical_months"),
        money_sum("net_cash_flow").alias("total_net_cash_flow"),
    ).drop("_run")


def bank_till_revenue_gap(checking_months: DataFrame, pos_months: DataFrame) -> DataFrame:
    """Per month in either source, bank sales revenue against till revenue, the gap and its share."""
    bank = checking_months.filter(F.col("month_key").isNotNull()).select("month_key", F.col("cash_revenue").alias("bank_revenue"))
    till = pos_months.filter(F.col("month_key").isNotNull()).select("month_key", F.col("pos_gross_revenue").alias("till_revenue"))
    both = bank.join(till, "month_key", "full_outer")
    gap = (F.col("bank_revenue") - F.col("till_revenue")).cast("decimal(18,2)")
    return both.select("month_key", "bank_revenue", "till_revenue", gap.alias("gap")).withColumn(
        "gap_pct", F.when(F.col("till_revenue") > 0, pct("gap", "till_revenue"))
    )


def quarterly_expense_breakdown(monthly: DataFrame) -> DataFrame:
    """Per quarter: the four expense groups, total expenses and each group's share."""
    q = _dated(monthly).groupBy("calendar_year", "quarter").agg(
        money_sum("cogs_expense").alias("cogs"),
        money_sum("operating_expense").alias("operating_expense"),
        money_sum("total_payroll").alias("payroll"),
        money_sum("total_cc_spend").alias("credit_card_spend"),
        money_sum("total_expenses").alias("total_expenses"),
    )
    total = F.col("total_expenses")
    return q.select(
        "*",
        pct("payroll", total).alias("payroll_pct"),
        pct("cogs", total).alias("cogs_pct"),
        pct("credit_card_spend", total).alias("credit_card_pct"),
        pct("operating_expense", total).alias("operating_pct"),
    )


def bank_payroll_gap(ledgers: DataFrame, payroll_months: DataFrame, category: str = "Payroll") -> DataFrame:
    """Per month in either source, payroll that left the bank against what the provider reports."""
    lines = ledgers.where((F.col("category") == category) & F.col("date").isNotNull())
    bank = lines.groupBy(month_key("date").alias("month_key")).agg(money_sum("amount").alias("bank_payroll"))
    provider = payroll_months.where("month_key IS NOT NULL").select("month_key", F.col("total_payroll").alias("provider_payroll"))
    both = bank.join(provider, "month_key", "full_outer")
    gap = (F.col("bank_payroll") - F.col("provider_payroll")).cast("decimal(18,2)")
    return both.withColumn("gap", gap).withColumn("gap_pct", F.when(F.col("provider_payroll") > 0, pct("gap", "provider_payroll")))


def vendor_monthly_trend(card: DataFrame, monthly: DataFrame, payment: str = "Payment to CC", debit: str = "Debit") -> DataFrame:
    """Charges per card vendor and month, their change from the calendar month before, and the month's flag.

    A vendor without charges in the month before had 0; the first month of all has no month before.
    """
    charges = card.where((F.col("type") == debit) & F.col("date").isNotNull() & ~F.col("vendor").eqNullSafe(payment))
    spend = charges.groupBy(month_key("date").alias("month_key"), "vendor").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(18,2)").alias("spend")
    )
    months = Window.partitionBy("vendor").orderBy("month_key")
    follows = F.months_between(first_day_of_month("month_key"), first_day_of_month(F.lag("month_key").over(months))) == 1
    before = F.when(follows, F.lag("spend").over(months)).otherwise(F.lit(0).cast("decimal(18,2)"))
    first = spend.agg(F.min("month_key").alias("first_month"))
    trend = (
        spend.withColumn("before", before)
        .join(first, F.col("month_key") == F.col("first_month"), "left")
        .withColumn("previous_spend", F.when(F.col("first_month").isNull(), F.col("before")))
        .withColumn("change", (F.col("spend") - F.col("previous_spend")).cast("decimal(18,2)"))
        .join(monthly.select("month_key", "shortage_flag"), "month_key", "left")
    )
    share = pct("change", "previous_spend")
    return trend.select("month_key", "vendor", "spend", "previous_spend", "change", share.alias("change_pct"), "shortage_flag")


def account_balance_reconciliation(lines: DataFrame) -> DataFrame:
    """Per account and posting month, the supplied closing balance against what its lines add up to.

    A line is posted in the month of the latest date seen up to it in id order, so late-dated and undated
    lines count when they were posted. `lines` has account_name, transaction_id, date, signed_amount and
    balance.
    """
    known = lines.where("transaction_id IS NOT NULL")
    posted = with_prior_max(known, ["account_name"], "transaction_id", "date", "latest")
    months = posted.groupBy("account_name", month_key(F.greatest("latest", "date")).alias("month_key")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("signed_amount"), F.lit(0)).cast("decimal(18,2)").alias("net_change"),
        F.max_by(F.struct("balance"), "transaction_id")["balance"].alias("closing_balance"),
    )
    opening = F.lag("closing_balance").over(Window.partitionBy("account_name").orderBy(F.asc_nulls_first("month_key")))
    expected = (F.col("opening_balance") + F.col("net_change")).cast("decimal(18,2)")
    return (
        months.withColumn("opening_balance", opening)
        .withColumn("expected_balance", expected)
        .withColumn("difference", (F.col("closing_balance") - F.col("expected_balance")).cast("decimal(18,2)"))
        .select("account_name", "month_key", "lines", "opening_balance", "net_change", "expected_balance", "closing_balance", "difference")
    )


def daily_cash_position(lines: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Money held and owed on every calendar day from the first posting to the last.

    `lines` is as for `account_balance_reconciliation`; `columns` names each account's column: two of money
    held, then one of money owed. A balance stands until the account's next one; it is null before the first.
    """
    known = lines.where("transaction_id IS NOT NULL")
    posted = with_prior_max(known, ["account_name"], "transaction_id", "date", "latest")
    last = {
        column: F.max_by("balance", F.when((F.col("account_name") == account) & F.col("balance").isNotNull(), F.col("transaction_id")))
        for account, column in columns.items()
    }
    days = posted.groupBy(F.greatest("latest", "date").alias("first_day")).agg(*[value.alias(c) for c, value in last.items()])
    # From here on there is one row per day with postings.
    order = Window.orderBy("first_day")
    standing = days.where("first_day IS NOT NULL").select(
        "first_day",
        F.lead("first_day").over(order).alias("next_day"),
        *[F.last(c, ignorenulls=True).over(order).alias(c) for c in columns.values()],
    )
    until = F.coalesce(F.date_sub("next_day", 1), F.col("first_day"))
    first, second, owed = (F.coalesce(c, F.lit(0)) for c in columns.values())
    return standing.select(
        F.explode(F.sequence("first_day", until)).alias("date"),
        *columns.values(),
        (first + second).cast("decimal(18,2)").alias("total_cash"),
        (first + second + owed).cast("decimal(18,2)").alias("net_position"),
    )


DRIVERS = {
    "revenue": "cash_revenue",
    "cogs": "cogs_expense",
    "operating_expense": "operating_expense",
    "payroll": "total_payroll",
    "credit_card_spend": "total_cc_spend",
}


def shortage_drivers(monthly: DataFrame, months: int = 3) -> DataFrame:
    """For each month that needs attention, revenue and the expense groups by how much they hurt cash.

    Each is compared with its mean over up to `months` preceding rows; less revenue or more expense than
    that has a negative effect. The first month of all has nothing to compare with.
    """
    before = month_order().rowsBetween(-months, -1)
    framed = monthly.select(
        "*",
        *[F.sum(c).over(before).alias(f"sum_{name}") for name, c in DRIVERS.items()],
        *[F.count(c).over(before).alias(f"n_{name}") for name, c in DRIVERS.items()],
    )
    drivers = [
        F.struct(F.lit(name).alias("driver"), F.col(c).alias("amount"), round_ratio(f"sum_{name}", f"n_{name}", 2).alias("avg_3m_amount"))
        for name, c in DRIVERS.items()
    ]
    more = F.col("amount") - F.col("avg_3m_amount")
    effect = F.when(F.col("driver") == "revenue", more).otherwise(-more).cast("decimal(18,2)")
    rank = F.rank().over(Window.partitionBy("month_key").orderBy("cash_effect"))
    return (
        framed.where("needs_ai_suggestion")
        .select("month_key", "shortage_flag", F.inline(F.array(*drivers)))
        .withColumn("cash_effect", effect)
        .withColumn("driver_rank", F.when(F.col("cash_effect").isNotNull(), rank).cast("int"))
    )
