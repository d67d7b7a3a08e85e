"""Business rules on small hand-built rows: dates, survivors, signs, baselines, flags and report labels."""

import datetime as dt
import random
from decimal import Decimal as D

from pyspark.sql import functions as F

from brewbooks.config import DEFAULT_RULES
from brewbooks.functions import clock_parts, keep_first, parse_date, round_ratio
from brewbooks.operators import clean, facts, monthly, reports


def test_strict_dates(spark):
    good = ["2020-03-07", "3/7/2020", "03/07/2020"]
    bad = ["2020-3-7", "2/30/2020", "3/7/20", "2020-03-07 10:00:00", " 2020-03-07", "", "n/a", "07.03.2020", None,
           "003/07/2022", "3/007/2022", "+12022-01-01", "2022-01-01\n"]
    df = spark.createDataFrame([(s,) for s in good + bad], "s string")
    got = [r[0] for r in df.select(parse_date("s")).collect()]
    assert got[:3] == [dt.date(2020, 3, 7)] * 3
    assert got[3:] == [None] * len(bad)


def test_clock_parts(spark):
    df = spark.createDataFrame([(s,) for s in ["7:05:09", "07:05:09", "23:59:59", "24:00:00", "12:30", "25:61:00", "NaN", "", None, "12:30:00\n"]], "t string")
    hour, full = clock_parts("t")
    got = [tuple(r) for r in df.select(hour, full).collect()]
    assert got[:3] == [(7, "07:05:09"), (7, "07:05:09"), (23, "23:59:59")]
    assert got[3:] == [(None, None)] * 7


def test_round_ratio_is_half_up_and_exact(spark):
    df = spark.createDataFrame(
        [(D("1.005"), D("1")), (D("-2.5"), D("1")), (D("1"), D("3")), (D("2"), D("3")), (D("5"), D("0")), (None, D("1"))],
        "n decimal(18,3), d decimal(18,2)",
    )
    got = [r[0] for r in df.select(round_ratio("n", "d", 2)).collect()]
    assert got == [D("1.01"), D("-2.50"), D("0.33"), D("0.67"), None, None]


def test_keep_first_is_independent_of_order_and_partitioning(spark):
    # Made-up ledger lines: two different rows with one id, two null ids, and a null in the order.
    rows = [
        (1, "b", 5), (1, "a", 7), (1, None, 1), (None, "z", 1), (None, "y", 2), (2, "q", None), (2, "q", 3),
    ]
    results = set()
    for seed in range(4):
        shuffled = rows[:]
        random.Random(seed).shuffle(shuffled)
        df = spark.createDataFrame(shuffled, "id long, s string, v int").repartition(seed + 1)
        results.add(tuple(sorted(map(tuple, keep_first(df, ["id"], ["s", "v"]).collect()), key=str)))
    assert len(results) == 1
    got = {r[0]: r[1:] for r in next(iter(results))}
    assert got[1] == ("a", 7) and got[None] == ("y", 2) and got[2] == ("q", 3)


def test_only_exact_debit_is_negated(spark):
    df = spark.createDataFrame([(t,) for t in ["Debit", "debit", "Credit", None]], "type string").withColumn(
        "amount", F.lit(D("10.00"))
    )
    got = [r[0] for r in df.select(clean.signed("amount")).collect()]
    assert got == [D("-10.00"), D("10.00"), D("10.00"), D("10.00")]


def test_unlisted_category_gets_catch_all_key_and_keeps_name(spark):
    df = spark.createDataFrame([("Rent",), ("COGS",), ("COGS ",), (None,)], "category string")
    got = [tuple(r) for r in df.select(facts.category_key(F.col("category")), "category").collect()]
    assert got == [(109, "Rent"), (102, "COGS"), (109, "COGS "), (109, None)]


def _golden_months(spark):
    # Made-up months that walk through every rule; August is missing on purpose.
    rows = [
        ("2022-01", "1000", "1100", "5000"), ("2022-02", "1000", "500", "5000"), ("2022-03", "1000", "500", "100"),
        ("2022-04", "1000", "900", "1000"), ("2022-05", "790", "770", "5000"), ("2022-06", "700", "600", "5000"),
        ("2022-07", "830", "830", "5000"), ("2022-09", "0", "0", "5000"), ("2022-10", "408", "400", "715.01"),
    ]
    df = spark.createDataFrame(
        [(m, D(r), D(e), D(b)) for m, r, e, b in rows],
        "month_key string, cash_revenue decimal(18,2), total_expenses decimal(18,2), month_end_balance decimal(18,2)",
    )
    return df.withColumn("net_cash_flow", (F.col("cash_revenue") - F.col("total_expenses")).cast("decimal(18,2)"))


def test_baselines_and_first_matching_flag(spark):
    out = monthly.flag_shortages(monthly.trailing_baselines(_golden_months(spark)), DEFAULT_RULES).orderBy("month_key")
    got = [(r.month_key, r.avg_3m_revenue, r.avg_3m_expenses, r.shortage_flag) for r in out.collect()]
    assert got == [
        ("2022-01", None, None, "CRITICAL"),
        ("2022-02", D("1000.00"), D("1100.00"), "STARTUP_PERIOD"),
        ("2022-03", D("1000.00"), D("800.00"), "STARTUP_PERIOD"),
        ("2022-04", D("1000.00"), D("700.00"), "WARNING"),
        ("2022-05", D("1000.00"), D("633.33"), "EXPENSE_SPIKE"),
        ("2022-06", D("930.00"), D("723.33"), "INCOME_DROP"),
        ("2022-07", D("830.00"), D("756.67"), "HEALTHY"),
        ("2022-09", D("773.33"), D("733.33"), "INCOME_DROP"),
        ("2022-10", D("510.00"), D("476.67"), "HEALTHY"),
    ]
    sev = {r.shortage_flag: (r.shortage_severity, r.needs_ai_suggestion) for r in out.collect()}
    assert sev["CRITICAL"] == (4, True) and sev["WARNING"] == (1, True) and sev["HEALTHY"] == (0, False)


def test_runway(spark):
    months = monthly.trailing_baselines(_golden_months(spark))
    got = {r.month_key: r.runway_months for r in reports.cash_runway(months).collect()}
    assert got["2022-01"] is None
    assert [got[m] for m in ("2022-02", "2022-03", "2022-04", "2022-05", "2022-10")] == [
        D("4.5"), D("0.1"), D("1.4"), D("7.9"), D("1.5"),
    ]


def test_time_of_day_bands(spark):
    hours = [5, 6, 11, 12, 14, 15, 17, 18, 21, 22, None]
    df = spark.createDataFrame([(h,) for h in hours], "hour int")
    got = [r[0] for r in df.select(reports.time_of_day(F.col("hour"))).collect()]
    assert got == ["Other", "Morning (6-11am)", "Morning (6-11am)", "Lunch (12-2pm)", "Lunch (12-2pm)", "Afternoon (3-5pm)",
                   "Afternoon (3-5pm)", "Evening (6-9pm)", "Evening (6-9pm)", "Other", "Other"]


def test_quarter_rank_ties_leave_gaps(spark):
    df = spark.createDataFrame(
        [(2022, 1, D("10")), (2022, 2, D("10")), (2022, 3, D("5"))],
        "calendar_year int, quarter int, cash_revenue decimal(18,2)",
    ).select("*", *[F.lit(D("0")).cast("decimal(18,2)").alias(c) for c in ("total_expenses", "net_cash_flow")])
    got = [r.revenue_rank for r in reports.quarterly_performance(df).collect()]
    assert got == [1, 1, 3]
