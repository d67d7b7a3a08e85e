"""Payroll analytics: per-employee history and per-role monthly cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewbooks.functions import mean, money_sum, month_key


def employee_pay_summary(payroll: DataFrame) -> DataFrame:
    """Per employee id: payments, total, first and last pay day, months paid, roles and latest role."""
    return (
        payroll.filter(F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            money_sum("amount").alias("total_paid"),
            F.min("pay_date").alias("first_pay_date"),
            F.max("pay_date").alias("last_pay_date"),
            F.countDistinct(month_key("pay_date")).alias("months_paid"),
            F.countDistinct("role").alias("roles"),
            F.max_by("role", "pay_date").alias("latest_role"),
        )
    )


def role_monthly_payroll(payroll: DataFrame) -> DataFrame:
    """Per month, role and pay type: people paid, payments, total and mean payment."""
    return payroll.groupBy(month_key("pay_date").alias("month_key"), "role", "type").agg(
        F.countDistinct("employee_id").alias("people"),
        F.count(F.lit(1)).alias("payments"),
        money_sum("amount").alias("total_paid"),
        mean("amount", 2).alias("avg_payment"),
    )
