"""Monthly trends against plain Python over the clean lines."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from brewbooks.config import CARD, MAIN, SECONDARY
from brewbooks.operators import accounts, trends
from brewbooks.plans import jobs


def _month(day):
    return day and day.strftime("%Y-%m")


def test_account_balances_follow_posting_order(spark, small_dir):
    got = {(r.account_name, r.month_key): r for r in jobs.account_balance_reconciliation(spark, small_dir).collect()}
    expected = {}
    for account, clean in ((MAIN, jobs.clean_main), (SECONDARY, jobs.clean_secondary), (CARD, jobs.clean_card)):
        latest, months = None, {}
        lines = [r for r in clean(spark, small_dir).collect() if r.transaction_id is not None]
        for r in sorted(lines, key=lambda r: r.transaction_id):
            latest = max(filter(None, (latest, r.date)), default=None)
            n, total, _ = months.get(_month(latest), (0, Decimal(0), None))
            months[_month(latest)] = (n + 1, total + (r.signed_amount or 0), r.balance)
        before = None
        for month, (n, total, last) in months.items():
            wanted = None if before is None else before + total
            expected[account, month] = (n, before, total, wanted, last, None if None in (wanted, last) else last - wanted)
            before = last
    assert {k: tuple(r)[2:] for k, r in got.items()} == expected


def test_vendor_trend(spark, small_dir):
    spend = defaultdict(Decimal)
    for r in jobs.clean_card(spark, small_dir).collect():
        if r.type == "Debit" and r.date and r.vendor != "Payment to CC":
            spend[r.vendor, _month(r.date)] += r.amount or 0
    months = sorted({m for _, m in spend})
    before = lambda m: f"{int(m[:4]) - (m[5:] == '01')}-{(int(m[5:]) - 2) % 12 + 1:02d}"
    got = {(r.vendor, r.month_key): (r.spend, r.previous_spend) for r in jobs.vendor_monthly_trend(spark, small_dir).collect()}
    assert got == {(v, m): (s, None if m == months[0] else spend.get((v, before(m)), 0)) for (v, m), s in spend.items()}


def test_bank_payroll_gap(spark, small_dir):
    bank = defaultdict(Decimal)
    for r in jobs.clean_main(spark, small_dir).collect() + jobs.clean_secondary(spark, small_dir).collect():
        if r.category == "Payroll" and r.date:
            bank[_month(r.date)] += r.amount or 0
    provider = {r.month_key: r.total_payroll for r in jobs.monthly_payroll_totals(spark, small_dir).collect() if r.month_key}
    got = {r.month_key: (r.bank_payroll, r.provider_payroll) for r in jobs.bank_payroll_gap(spark, small_dir).collect()}
    assert got == {m: (bank.get(m), provider.get(m)) for m in {*bank, *provider}}


def test_daily_cash_position_carries_balances(spark, small_dir):
    posted, days = {}, set()
    for account, clean in (("checking_main", jobs.clean_main), ("checking_secondary", jobs.clean_secondary), ("credit_card", jobs.clean_card)):
        latest = None
        for r in sorted((r for r in clean(spark, small_dir).collect() if r.transaction_id is not None), key=lambda r: r.transaction_id):
            latest = max(filter(None, (latest, r.date)), default=None)
            if latest:
                days.add(latest)
                if r.balance is not None:
                    posted[account, latest] = r.balance
    expected, held = [], dict.fromkeys(("checking_main", "checking_secondary", "credit_card"))
    for n in range((max(days) - min(days)).days + 1):
        day = min(days) + timedelta(n)
        held = {a: posted.get((a, day), b) for a, b in held.items()}
        main, second, card = (b or 0 for b in held.values())
        expected.append((day, *held.values(), main + second, main + second + card))
    assert sorted(map(tuple, jobs.daily_cash_position(spark, small_dir).collect())) == expected


def test_shortage_drivers_rank_what_hurts(spark, small_dir):
    summary = sorted(jobs.fact_monthly_summary(spark, small_dir).collect(), key=lambda r: r.month_key or "")
    got = {(r.month_key, r.driver): r for r in jobs.shortage_drivers(spark, small_dir).collect()}
    assert len(got) == 5 * sum(r.needs_ai_suggestion for r in summary) > 0
    for i, month in enumerate(summary):
        if not month.needs_ai_suggestion:
            continue
        effects = {}
        for driver, column in trends.DRIVERS.items():
            before = [r[column] for r in summary[max(0, i - 3) : i]]
            mean = (sum(before) / len(before)).quantize(Decimal("0.01"), ROUND_HALF_UP) if before else None
            effects[driver] = None if mean is None else (month[column] - mean) * (1 if driver == "revenue" else -1)
            row = got[month.month_key, driver]
            assert (row.amount, row.avg_3m_amount, row.cash_effect) == (month[column], mean, effects[driver])
        for driver, effect in effects.items():
            rank = None if effect is None else 1 + sum(e < effect for e in effects.values())
            assert got[month.month_key, driver].driver_rank == rank


def test_double_charges_point_to_the_latest_earlier_one(spark):
    rows = [  # id, day of March, vendor, amount, type; made up for the test
        (1, 1, "Roaster", "9.50", "Debit"),
        (3, 1, "Roaster", "9.50", "Debit"),
        (2, 8, "Roaster", "9.50", "Debit"),
        (4, 16, "Roaster", "9.50", "Debit"),
        (5, 16, "roaster", "9.50", "Debit"),
        (6, 17, "Roaster", "9.51", "Debit"),
        (7, 17, "Roaster", "9.50", "Credit"),
        (8, 17, "Payment to CC", "5.00", "Debit"),
        (9, 17, "Payment to CC", "5.00", "Debit"),
        (10, 17, "Refund", "-5.00", "Debit"),
        (11, 17, "Refund", "-5.00", "Debit"),
        (12, None, "Roaster", "9.50", "Debit"),
        (None, 17, "Roaster", "9.50", "Debit"),
        (13, 17, None, "9.50", "Debit"),
        (14, 17, None, "9.50", "Debit"),
    ]
    data = [(i, d and date(2024, 3, d), v, Decimal(a), t) for i, d, v, a, t in rows]
    card = spark.createDataFrame(data, "transaction_id long, date date, vendor string, amount decimal(18,2), type string")
    got = {(r.transaction_id, r.previous_transaction_id, r.previous_date.day, r.days_apart) for r in accounts.possible_double_charges(card).collect()}
    assert got == {(3, 1, 1, 0), (2, 3, 1, 7)}


def test_forecast_beats_the_day_four_weeks_before(spark, data_root):
    folder = f"{data_root}/sf0.01"
    revenue = defaultdict(Decimal)
    for r in jobs.clean_till(spark, folder).select("store_id", "transaction_date", "revenue").collect():
        if r.store_id is not None and r.transaction_date:
            revenue[r.store_id, r.transaction_date] += r.revenue or 0
    last = max(day for _, day in revenue)
    got = jobs.till_sales_forecast(spark, folder).collect()
    days = {last + timedelta(n) for n in range(-27, 29)}
    assert Counter((r.store_id, r.date) for r in got) == Counter((s, d) for s in {s for s, _ in revenue} for d in days)
    known = [r for r in got if r.date <= last]
    assert all(r.actual_revenue == revenue.get((r.store_id, r.date), 0) for r in known)
    assert all(r.actual_revenue is None and r.predicted_revenue >= 0 for r in got if r.date > last)
    error = sum(abs(float(r.actual_revenue) - r.predicted_revenue) for r in known)
    assert error <= sum(abs(r.actual_revenue - revenue.get((r.store_id, r.date - timedelta(28)), 0)) for r in known)
    day = known[0]
    before = [revenue.get((day.store_id, day.date - timedelta(7 * n)), 0) for n in range(1, 9) if day.date - timedelta(7 * n) < last - timedelta(27)]
    assert day.predicted_revenue == pytest.approx(float(sum(before[:4])) / 4)
