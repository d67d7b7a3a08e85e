"""Facts: every ledger line with its keys, every till line with its keys, and payroll per month.

Calendar, account and category keys come from the configured rules as column expressions, which is
what a broadcast join to those small literal dimensions computes, without the join. Product and
employee keys are joined from their key tables (broadcast when their counted size allows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewbooks.config import CARD, DEFAULT_RULES, MAIN, SECONDARY, Rules
from brewbooks.functions import date_key, money_sum, month_key

LEDGER_COLUMNS = ("transaction_id", "date", "description", "category", "type", "amount", "signed_amount", "balance", "account_name")
FACT_TRANSACTION_COLUMNS = (
    "transaction_id", "date_key", "date", "account_key", "account_name", "category_key", "category_name", "type",
    "description", "amount", "signed_amount", "balance",
)
FACT_SALES_COLUMNS = (
    "transaction_id", "date_key", "date", "month_key", "product_key", "product_id", "product_category", "product_type",
    "product_detail", "transaction_qty", "unit_price", "revenue", "hour",
)


def categorize_vendors(vendor: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Category of a card vendor by exact name; anything else, or no vendor, gets the default category."""
    expr = None
    for name, category in rules.vendor_categories:
        cond = vendor == name
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return expr.otherwise(F.lit(rules.default_category)) if expr is not None else F.lit(rules.default_category)


def category_key(name: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Key of the category with exactly this name, else the catch-all key."""
    expr = None
    for c in rules.categories:
        cond = name == c.name
        expr = F.when(cond, F.lit(c.key)) if expr is None else expr.when(cond, F.lit(c.key))
    return expr.otherwise(F.lit(rules.default_category_key)).cast("bigint")


def checking_lines(df: DataFrame, account: str) -> DataFrame:
    """Clean checking-ledger rows tagged with their account name."""
    return df.select(*LEDGER_COLUMNS[:-1], F.lit(account).alias("account_name"))


def card_lines(card: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Clean card rows as ledger lines: the vendor becomes description and decides the category."""
    return card.select(
        "transaction_id",
        "date",
        F.col("vendor").alias("description"),
        categorize_vendors(F.col("vendor"), rules).alias("category"),
        "type",
        "amount",
        "signed_amount",
        "balance",
        F.lit(CARD).alias("account_name"),
    )


def consolidate_ledgers(main: DataFrame, secondary: DataFrame, card: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Stack the three clean ledgers with their account name."""
    return checking_lines(main, MAIN).unionByName(checking_lines(secondary, SECONDARY)).unionByName(card_lines(card, rules))


def account_key(name: Column, rules: Rules = DEFAULT_RULES) -> Column:
    expr = None
    for a in rules.accounts:
        cond = name == a.name
        expr = F.when(cond, F.lit(a.key)) if expr is None else expr.when(cond, F.lit(a.key))
    return expr.cast("bigint")


def fact_transactions(ledger: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Transaction-grain fact over consolidated ledgers: date, account and category keys attached."""
    return ledger.select(
        "transaction_id",
        date_key("date", rules.calendar_start, rules.calendar_end).alias("date_key"),
        "date",
        account_key(F.col("account_name"), rules).alias("account_key"),
        "account_name",
        category_key(F.col("category"), rules).alias("category_key"),
        F.col("category").alias("category_name"),
        "type",
        "description",
        "amount",
        "signed_amount",
        "balance",
    )


def fact_sales(sales: DataFrame, product_keys: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sale-grain fact over clean till lines, with date key, month and product key.

    Joins to distinct (product id, key) pairs, so a product with two spellings never repeats a line.
    """
    d = F.col("transaction_date")
    joined = sales.join(product_keys, "product_id", "left")
    return joined.select(
        "transaction_id",
        date_key(d, rules.calendar_start, rules.calendar_end).alias("date_key"),
        d.alias("date"),
        month_key(d).alias("month_key"),
        "product_key",
        "product_id",
        "product_category",
        "product_type",
        "product_detail",
        "transaction_qty",
        "unit_price",
        "revenue",
        "hour",
    )


def fact_payroll(payroll: DataFrame, employee_keys: DataFrame) -> DataFrame:
    """Monthly pay with each employee's key, which is null for a null id."""
    keys = employee_keys.withColumnRenamed("employee_id", "_id")
    columns = ["month_key", "employee_id", "employee_key", "employee_name", "role", "type", "total_paid", "num_payments"]
    return monthly_pay(payroll).join(keys, F.col("employee_id") == F.col("_id"), "left").select(columns)


def monthly_pay(payroll: DataFrame) -> DataFrame:
    """Pay total and payment count per month, employee id, name, role and pay type."""
    months = payroll.groupBy(month_key("pay_date").alias("month_key"), "employee_id", "employee_name", "role", "type")
    return months.agg(money_sum("amount").alias("total_paid"), F.count(F.lit(1)).alias("num_payments"))


def monthly_pos_revenue(sales: DataFrame) -> DataFrame:
    """Till revenue per month of clean till lines; unparsed dates form the null month."""
    return (
        sales.withColumn("month_key", month_key("transaction_date"))
        .groupBy("month_key")
        .agg(money_sum("revenue").alias("pos_gross_revenue"))
    )
