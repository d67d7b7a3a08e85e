"""Cleaning: strict dates, exact money, signed amounts and one surviving row per key.

Each cleaner takes the typed export (``sources.typed_export``) and returns the clean table. The
survivor of a repeated key is the first row in a fixed column order with nulls last, so the result
does not depend on file order or partitioning. Keys are reduced inside each map task before the
shuffle, which keeps a hot key (or the null key) from piling up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewbooks.config import DEFAULT_RULES, Rules
from brewbooks.functions import clock_parts, keep_first, parse_date, to_money, to_price

LEDGER_ORDER = ("date", "description", "category", "type", "amount", "balance")
CARD_ORDER = ("date", "vendor", "type", "amount", "balance")
TILL_ORDER = (
    "transaction_date",
    "transaction_time",
    "transaction_qty",
    "unit_price",
    "product_id",
    "product_category",
    "product_type",
    "product_detail",
    "store_id",
    "store_location",
)
PAYROLL_ORDER = ("employee_name", "role", "account", "type", "amount")

CLEAN_LEDGER_COLUMNS = (
    "transaction_id", "date", "description", "category", "type", "amount", "balance", "day", "month", "year", "signed_amount",
)
CLEAN_CARD_COLUMNS = ("transaction_id", "date", "vendor", "type", "amount", "balance", "day", "month", "year", "signed_amount")
CLEAN_TILL_COLUMNS = (
    "transaction_id", "transaction_date", "transaction_time", "transaction_qty", "store_id", "store_location", "product_id",
    "unit_price", "product_category", "product_type", "product_detail", "year", "month", "day", "hour", "revenue", "time_full",
)
CLEAN_PAYROLL_COLUMNS = (
    "employee_id", "employee_name", "role", "type", "account", "pay_date", "amount", "year", "month", "day", "silver_dq_flag",
)


def signed(amount: str, type_col: str = "type", debit: str = DEFAULT_RULES.debit_type):
    """-amount for an exact debit type (case and spaces matter), else amount; null with amount."""
    return F.when(F.col(type_col) == debit, -F.col(amount)).otherwise(F.col(amount))


def typed_ledger_rows(raw: DataFrame, text_columns: tuple[str, ...] = ("description", "category")) -> DataFrame:
    """Parse the date and type money of ledger rows, before any dedup."""
    return raw.select(
        "transaction_id",
        parse_date("date").alias("date"),
        *text_columns,
        "type",
        to_money("amount").alias("amount"),
        to_money("balance").alias("balance"),
    )


def finish_ledger(deduped: DataFrame, text_columns: tuple[str, ...], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add calendar parts and the signed amount to deduplicated ledger rows."""
    return deduped.select(
        "transaction_id",
        "date",
        *text_columns,
        "type",
        "amount",
        "balance",
        F.dayofmonth("date").alias("day"),
        F.month("date").alias("month"),
        F.year("date").alias("year"),
        signed("amount", debit=rules.debit_type).alias("signed_amount"),
    )


def dedup_ledger(typed: DataFrame, text_columns: tuple[str, ...]) -> DataFrame:
    order = ("date", *text_columns, "type", "amount", "balance")
    return keep_first(typed, ["transaction_id"], order)


def clean_ledger(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Clean a checking ledger (main or secondary): one row per transaction id."""
    text = ("description", "category")
    return finish_ledger(dedup_ledger(typed_ledger_rows(raw, text), text), text, rules)


def clean_card(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Clean the card ledger: like a checking ledger, with ``vendor`` and no category."""
    text = ("vendor",)
    return finish_ledger(dedup_ledger(typed_ledger_rows(raw, text), text), text, rules)


def typed_till_rows(raw: DataFrame) -> DataFrame:
    return raw.select(
        "transaction_id",
        parse_date("transaction_date").alias("transaction_date"),
        "transaction_time",
        "transaction_qty",
        "store_id",
        "store_location",
        "product_id",
        to_price("unit_price").alias("unit_price"),
        "product_category",
        "product_type",
        "product_detail",
    )


def finish_till(deduped: DataFrame) -> DataFrame:
    hour, full = clock_parts("transaction_time")
    revenue = F.round(F.col("transaction_qty") * F.col("unit_price"), 2).cast("decimal(18,2)")
    return deduped.select(
        "transaction_id",
        "transaction_date",
        "transaction_time",
        "transaction_qty",
        "store_id",
        "store_location",
        "product_id",
        "unit_price",
        "product_category",
        "product_type",
        "product_detail",
        F.year("transaction_date").alias("year"),
        F.month("transaction_date").alias("month"),
        F.dayofmonth("transaction_date").alias("day"),
        hour.alias("hour"),
        revenue.alias("revenue"),
        full.alias("time_full"),
    )


def clean_till(raw: DataFrame) -> DataFrame:
    """Clean till lines: parsed date, clock hour and text, line revenue; one row per transaction id."""
    return finish_till(keep_first(typed_till_rows(raw), ["transaction_id"], TILL_ORDER))


def typed_payroll_rows(raw: DataFrame) -> DataFrame:
    return raw.select(
        "employee_id",
        "employee_name",
        "role",
        "type",
        "account",
        parse_date("pay_date").alias("pay_date"),
        to_money("amount").alias("amount"),
    )


def finish_payroll(deduped: DataFrame) -> DataFrame:
    return deduped.select(
        "employee_id",
        "employee_name",
        "role",
        "type",
        "account",
        "pay_date",
        "amount",
        F.year("pay_date").alias("year"),
        F.month("pay_date").alias("month"),
        F.dayofmonth("pay_date").alias("day"),
        F.lit(None).cast("string").alias("silver_dq_flag"),
    )


def clean_payroll(raw: DataFrame) -> DataFrame:
    """Clean payroll: parsed pay date, typed amount; one payment per employee and day."""
    return finish_payroll(keep_first(typed_payroll_rows(raw), ["employee_id", "pay_date"], PAYROLL_ORDER))


def audit_unparsed_dates(cleaned: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """One row per cleaned table: the date column checked and how many rows have no parsed date.

    ``cleaned`` maps a table name to (clean DataFrame, date column). Each count is one aggregate,
    and the counts are stacked, so a table without bad dates reports 0.
    """
    parts = [
        df.agg(F.count_if(F.col(col).isNull()).alias("unparsed_count")).select(
            F.lit(name).alias("table_name"), F.lit(col).alias("date_column"), "unparsed_count"
        )
        for name, (df, col) in cleaned.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
