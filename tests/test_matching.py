"""Transfers and deposits matched with their other half, against plain versions on made-up rows."""

import random
from datetime import date, timedelta
from decimal import Decimal

from brewbooks.operators import matching
from brewbooks.plans import jobs

ACCOUNTS = {1: "Checking Main", 2: "Checking Secondary", 3: "Credit Card"}


def _pairs(lines, days=7):
    """Each departure in turn takes the first free arrival that fits."""
    order = sorted(lines, key=lambda r: (r.date, r.account_key, r.transaction_id))
    free, out = [r for r in order if r.signed_amount > 0], []
    for d in (r for r in order if r.signed_amount < 0):
        fits = (a for a in free if a.account_key != d.account_key and a.signed_amount == -d.signed_amount and 0 <= (a.date - d.date).days <= days)
        a = next(fits, None)
        if a:
            free.remove(a)
        out.append((d.account_name, d.transaction_id, d.date, *((a.account_name, a.transaction_id, a.date) if a else (None,) * 3), -d.signed_amount, (a.date - d.date).days if a else None))
    return sorted(out + [(None, None, None, a.account_name, a.transaction_id, a.date, a.signed_amount, None) for a in free], key=str)


def test_transfers_pair_as_one_by_one(spark):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        account = rng.choice([1, 1, 1, 2, 3])
        amount = rng.choice(["5.00", "5.00", "5.00", "7.25", "0.00", None])
        amount = amount and Decimal(amount) * rng.choice([1, -1])
        rows.append((None if i == 9 else i, date(2023, 1, 1) + timedelta(rng.randrange(60)) if i % 50 else None, account, ACCOUNTS[account], rng.choice(["Internal Transfer"] * 5 + ["internal transfer", None]), amount))
    table = spark.createDataFrame(rows, "transaction_id long, date date, account_key long, account_name string, category_name string, signed_amount decimal(18,2)")
    lines = [r for r in table.collect() if r.category_name == "Internal Transfer" and r.date and r.signed_amount and r.transaction_id is not None]
    found = sorted(map(tuple, matching.account_transfer_pairs(table).collect()), key=str)
    assert found == _pairs(lines)
    assert sum(None not in r for r in found) > 50


def test_transfers_of_the_exports(spark, data_root):
    folder = f"{data_root}/sf0.01"
    lines = jobs.fact_transactions(spark, folder).where("category_name = 'Internal Transfer' AND date IS NOT NULL AND signed_amount <> 0 AND transaction_id IS NOT NULL").collect()
    assert sorted(map(tuple, jobs.account_transfer_pairs(spark, folder).collect()), key=str) == _pairs(lines)


def _least(deposits, takings, days):
    """The least difference over all ways to settle."""
    if not deposits:
        return sum(abs(c) for _, c in takings)
    (day, cents), best = deposits[0], None
    for start in range(len(takings) + 1):
        for end in range(start, len(takings) + 1):
            if all(day - days <= d <= day for d, _ in takings[start:end]):
                rest = _least(deposits[1:], takings[end:], days)
                cost = sum(abs(c) for _, c in takings[:start]) + abs(cents - sum(c for _, c in takings[start:end])) + rest
                best = cost if best is None else min(best, cost)
    return best


def test_settlement_is_the_best_of_all():
    rng = random.Random(4)
    for _ in range(150):
        takings = [(d, rng.randint(-3, 30)) for d in sorted(rng.sample(range(12), rng.randint(0, 5)))]
        deposits = [(d, rng.randint(0, 60)) for d in sorted(rng.sample(range(14), rng.randint(0, 4)))]
        spans, cost = matching.settle(deposits, takings, 4)
        assert cost == _least(deposits, takings, 4)
        paid = [i for span in spans for i in range(*span)]
        assert paid == sorted(set(paid)) and len(spans) == len(deposits)
        for (day, _), (start, end) in zip(deposits, spans, strict=True):
            assert all(day - 4 <= d <= day for d, _ in takings[start:end])


def test_deposits_pay_out_known_days_and_name_missing_ones(spark):
    day = lambda d: date(2023, 5, d)
    bank = [  # made up for the test
        (day(3), "Till settlement North batch 1", "30.00"),
        (day(3), "Till settlement North batch 2", "12.00"),
        (day(8), "Till settlement North batch 3", "9.50"),
        (day(8), "Loan", "100.00"),
        (None, "Till settlement North batch 4", "1.00"),
        (day(9), "Till settlement South batch 1", "5.00"),
    ]
    till = [("North", day(1), "20.00"), ("North", day(2), "15.00"), ("North", day(2), "7.00"), ("North", day(10), "80.00"), ("North", day(7), "9.00"), (None, day(7), "3.00"), ("South", None, "5.00")]
    ledger = spark.createDataFrame([(d, t, Decimal(a)) for d, t, a in bank], "date date, description string, signed_amount decimal(18,2)")
    sales = spark.createDataFrame([(s, d, Decimal(a)) for s, d, a in till], "store_location string, transaction_date date, revenue decimal(18,2)")
    found = sorted(map(tuple, matching.deposit_settlement(ledger, sales).collect()), key=str)
    money = Decimal
    assert found == sorted(
        [
            ("North", day(3), 2, money("42.00"), day(1), day(2), 2, money("42.00"), money("0.00")),
            ("North", None, 0, money("0.00"), day(10), day(10), 1, money("80.00"), money("-80.00")),
            ("North", day(8), 1, money("9.50"), day(7), day(7), 1, money("9.00"), money("0.50")),
            ("South", day(9), 1, money("5.00"), None, None, 0, money("0.00"), money("5.00")),
        ],
        key=str,
    )
