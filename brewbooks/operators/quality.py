"""Data-quality checks: duplicate keys, rows the figures cannot use, broken balances, late postings,
unmapped vendors and categories, conflicting attributes and payments lost to deduplication.

Each check is a distributed job whose output lists only the problems.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewbooks.config import DEFAULT_RULES, Rules
from brewbooks.functions import is_valid_clock, money_sum, parse_date, to_money
from brewbooks.functions.ordering import nulls_last_key
from brewbooks.operators.clean import PAYROLL_ORDER
from brewbooks.operators.sequence import with_previous, with_prior_max


def duplicate_keys(raw: DataFrame, table: str, id_col: str, date_col: str | None = None) -> DataFrame:
    """Keys held by two or more raw rows, with copies and the number of distinct raw rows.

    Rows are first counted per distinct whole row (nulls equal), then per key: two partial
    aggregations, so a key repeated many times is reduced before it is shuffled.
    """
    key_date = parse_date(date_col) if date_col else F.lit(None).cast("date")
    keyed = raw.select(F.col(id_col).alias("_id"), key_date.alias("_key_date"), *[F.col(c) for c in raw.columns])
    per_row = keyed.groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy("_id", "_key_date").agg(
        F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_key.filter(F.col("copies") >= 2).select(
        F.lit(table).alias("table_name"),
        F.col("_id").cast("bigint").alias("id"),
        F.col("_key_date").alias("key_date"),
        "copies",
        "distinct_rows",
        (F.col("distinct_rows") > 1).alias("conflicting"),
    )


def _first_reason(checks: list[tuple[Column, str]]) -> Column:
    expr = None
    for cond, reason in checks:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def quarantine_ledger(raw: DataFrame, account: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Raw ledger rows the money figures cannot use, each with the first reason that applies."""
    reason = _first_reason(
        [
            (F.col("transaction_id").isNull(), "missing_id"),
            (parse_date("date").isNull(), "bad_date"),
            (F.col("amount").isNull(), "missing_amount"),
            (F.col("amount") < 0, "negative_amount"),
            (~F.col("type").isin(rules.debit_type, rules.credit_type) | F.col("type").isNull(), "unknown_type"),
        ]
    )
    return (
        raw.select(
            F.lit(account).alias("account_name"),
            "transaction_id",
            F.col("date").alias("raw_date"),
            "type",
            F.col("amount").cast("double").alias("amount"),
            reason.alias("reason"),
        )
        .filter(F.col("reason").isNotNull())
    )


def quarantine_till(raw: DataFrame) -> DataFrame:
    """Raw till lines the sales figures cannot use, each with the first reason that applies."""
    qty = F.col("transaction_qty")
    reason = _first_reason(
        [
            (parse_date("transaction_date").isNull(), "bad_date"),
            (~is_valid_clock("transaction_time"), "bad_time"),
            (qty.isNull(), "missing_qty"),
            (qty <= 0, "nonpositive_qty"),
            (F.col("unit_price").isNull(), "missing_price"),
            (F.col("product_id").isNull() | F.col("product_detail").isNull(), "missing_product"),
        ]
    )
    return raw.select(
        "transaction_id",
        "transaction_date",
        "transaction_time",
        "transaction_qty",
        F.col("unit_price").cast("double").alias("unit_price"),
        reason.alias("reason"),
    ).filter(F.col("reason").isNotNull())


def ledger_balance_breaks(ledgers: DataFrame) -> DataFrame:
    """Lines whose supplied balance differs from the previous line's balance plus this line's signed amount.

    ``ledgers`` holds clean rows of several accounts with ``account_name``; lines are ordered by id
    within their account, and lines without an id are left out.
    """
    rows = ledgers.filter(F.col("transaction_id").isNotNull()).select(
        "account_name", "transaction_id", "signed_amount", "balance"
    )
    prev = with_previous(rows, ["account_name"], "transaction_id", ["balance"])
    expected = F.col("previous_balance") + F.col("signed_amount")
    breaks = prev.filter(
        F.col("balance").isNotNull()
        & F.col("previous_balance").isNotNull()
        & F.col("signed_amount").isNotNull()
        & (F.col("balance") != expected)
    )
    return breaks.select(
        "account_name",
        "transaction_id",
        "previous_transaction_id",
        "previous_balance",
        "signed_amount",
        "balance",
        (F.col("balance") - F.col("previous_balance") - F.col("signed_amount")).cast("decimal(18,2)").alias("difference"),
    )


def late_posted_lines(dated: DataFrame) -> DataFrame:
    """Rows dated before the latest date already seen at a smaller id of the same source.

    ``dated`` has ``source_name``, ``transaction_id`` and ``date``; rows missing either are ignored.
    """
    rows = dated.filter(F.col("transaction_id").isNotNull() & F.col("date").isNotNull())
    seen = with_prior_max(rows, ["source_name"], "transaction_id", "date", "max_prior_date")
    return seen.filter(F.col("date") < F.col("max_prior_date")).select(
        "source_name",
        "transaction_id",
        "date",
        "max_prior_date",
        F.datediff("max_prior_date", "date").alias("days_late"),
    )


def _near(value: Column, names: list[str]) -> Column:
    """The one name equal to ``value`` after trimming spaces and ignoring case, else null."""
    folded = F.lower(F.trim(value))
    expr = None
    for n in names:
        cond = folded == n.strip().lower()
        expr = F.when(cond, F.lit(n)) if expr is None else expr.when(cond, F.lit(n))
    return expr if expr is not None else F.lit(None).cast("string")


def unmapped_card_vendors(card: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Card vendors that fall into the default category, with volume and the rule they nearly match."""
    names = [v for v, _ in rules.vendor_categories]
    rows = card.filter(~F.col("vendor").isin(names) | F.col("vendor").isNull())
    g = rows.groupBy("vendor").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("type") == rules.debit_type).alias("debit_lines"),
        money_sum("amount").alias("total_amount"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return g.withColumn("near_rule", _near(F.col("vendor"), names))


def vendor_spelling_variants(card: DataFrame) -> DataFrame:
    """Vendor names that are probably another spelling of a more frequent one.

    Names are compared in lower case with single spaces. Two are alike if at most one character is added, left
    out or replaced. Each name is set beside the most frequent one that it is alike, of equally frequent ones the first.

    Names that differ by one character become equal, or equal to the other, when one is left out; so the names
    meet on what is left, and no other pairs are built.
    """
    plain = F.trim(F.regexp_replace(F.lower("vendor"), r"\s+", " "))
    names = card.where("vendor IS NOT NULL").groupBy("vendor").agg(F.count(F.lit(1)).alias("lines"), money_sum("amount").alias("amount"))
    names = names.withColumn("plain", plain)
    rank = F.struct((-F.col("lines")).alias("rarity"), F.col("vendor").alias("name"))
    usual = names.groupBy("plain").agg(F.min(rank).alias("usual"))
    left = F.transform(
        F.sequence(F.lit(0), F.length("plain")), lambda i: F.concat(F.substring("plain", F.lit(1), i), F.substring("plain", i + 2, F.length("plain")))
    )
    keyed = usual.select("plain", "usual", F.explode(F.array_distinct(F.array_append(left, F.col("plain")))).alias("left"))
    other = keyed.select(F.col("plain").alias("other"), F.col("usual").alias("other_usual"), "left")
    alike = keyed.join(other, "left").where(F.levenshtein("plain", "other") <= 1)
    best = alike.groupBy("plain").agg(F.min("other_usual").alias("best"))
    return (
        names.join(best, "plain")
        .where(F.col("vendor") != F.col("best.name"))
        .select("vendor", F.col("best.name").alias("usual_vendor"), "lines", (-F.col("best.rarity")).alias("usual_lines"), "amount")
    )


def unlisted_ledger_categories(transactions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Category texts that get the catch-all key without being the catch-all name, per account."""
    rows = transactions.filter(
        (F.col("category_key") == rules.default_category_key)
        & (F.col("category_name").isNull() | (F.col("category_name") != rules.default_category))
    )
    g = rows.groupBy("account_name", "category_name").agg(
        F.count(F.lit(1)).alias("lines"),
        money_sum("signed_amount").alias("total_signed_amount"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return g.withColumn("near_category", _near(F.col("category_name"), [c.name for c in rules.categories]))


def attribute_conflicts(df: DataFrame, id_col: str, attrs: list[str], count_name: str, date_col: str, first: str, last: str) -> DataFrame:
    """Ids seen with two or more distinct attribute combinations, one row per id and combination."""
    g = (
        df.filter(F.col(id_col).isNotNull())
        .groupBy(id_col, *attrs)
        .agg(F.count(F.lit(1)).alias(count_name), F.min(date_col).alias(first), F.max(date_col).alias(last))
    )
    with_variants = g.withColumn("variants", F.count(F.lit(1)).over(Window.partitionBy(id_col)).cast("int"))
    return with_variants.filter(F.col("variants") >= 2)


def product_attribute_conflicts(sales: DataFrame) -> DataFrame:
    """Products sold under more than one category, type or name."""
    return attribute_conflicts(
        sales, "product_id", ["product_category", "product_type", "product_detail"], "lines", "transaction_date", "first_date", "last_date"
    )


def employee_attribute_conflicts(payroll: DataFrame) -> DataFrame:
    """Employees paid under more than one name, role, pay type or account."""
    out = attribute_conflicts(
        payroll.withColumnRenamed("type", "pay_type"),
        "employee_id",
        ["employee_name", "role", "pay_type", "account"],
        "payments",
        "pay_date",
        "first_pay_date",
        "last_pay_date",
    )
    return out


def same_day_pay_collisions(typed_payroll: DataFrame) -> DataFrame:
    """Distinct payments to one person on one day that payroll cleaning collapses into one.

    Payments are distinct (name, role, type, account, amount) tuples per (employee, parsed day).
    The kept payment is the one cleaning keeps; the dropped amount sums the others. Everything is
    computed with aggregates, so no group is gathered into one place.
    """
    rows = typed_payroll.select(
        "employee_id", parse_date("pay_date").alias("pay_date"), "employee_name", "role", "type", "account",
        to_money("amount").alias("amount"),
    )
    keys = ["employee_id", "pay_date"]
    payments = rows.groupBy(*keys, "employee_name", "role", "type", "account", "amount").agg(F.count(F.lit(1)).alias("_n"))
    kept = F.min(F.struct(*nulls_last_key(PAYROLL_ORDER))).alias("_kept")
    g = payments.groupBy(*keys).agg(
        F.sum("_n").alias("raw_rows"),
        F.count(F.lit(1)).alias("payments"),
        kept,
        F.sum("amount").alias("_sum"),
        F.count("amount").alias("_nonnull"),
    )
    kept_amount = F.col("_kept._v4")
    others = F.col("_nonnull") - F.when(kept_amount.isNotNull(), 1).otherwise(0)
    dropped = F.when(others > 0, F.col("_sum") - F.coalesce(kept_amount, F.lit(0))).cast("decimal(18,2)")
    return g.filter(F.col("payments") >= 2).select(
        *keys, "raw_rows", "payments", kept_amount.cast("decimal(18,2)").alias("kept_amount"), dropped.alias("dropped_amount")
    )
