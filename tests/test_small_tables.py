"""Percentiles, the dimensions that come from the business rules, and the stored quarantine tables."""

from collections import defaultdict
from datetime import date
from brewbooks.plans import jobs, warehouse
from brewbooks.sources import Warehouse


def _within_one_percent(values, share, got):
    """Whether `got` is a value whose rank lies within one percent of the group around `share`."""
    values = sorted(values)
    below, upto = sum(v < got for v in values), sum(v <= got for v in values)
    slack = 0.01 * len(values) + 1
    return below < upto and below - slack <= share * len(values) <= upto + slack


def test_till_percentiles_have_the_right_rank(spark, small_dir):
    groups = defaultdict(list)
    for r in jobs.clean_till(spark, small_dir).select("transaction_date", "store_id", "revenue").collect():
        if r.transaction_date and r.revenue is not None:
            groups[r.transaction_date.strftime("%Y-%m"), r.store_id].append(r.revenue)
    got = {(r.month_key, r.store_id): r for r in jobs.till_line_value_percentiles(spark, small_dir).collect()}
    assert {k: r.lines for k, r in got.items()} == {k: len(v) for k, v in groups.items()}
    for key, r in got.items():
        assert all(_within_one_percent(groups[key], s, p) for s, p in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)))


def test_ledger_percentiles_have_the_right_rank(spark, small_dir):
    groups = defaultdict(list)
    for r in jobs.fact_transactions(spark, small_dir).select("account_name", "category_name", "amount").collect():
        if r.amount is not None:
            groups[r.account_name, r.category_name].append(r.amount)
    got = {(r.account_name, r.category_name): r for r in jobs.ledger_amount_percentiles(spark, small_dir).collect()}
    assert {k: r.lines for k, r in got.items()} == {k: len(v) for k, v in groups.items()}
    for key, r in got.items():
        assert all(_within_one_percent(groups[key], s, p) for s, p in ((0.5, r.p50), (0.95, r.p95)))


def test_quarantined_rows_are_stored(spark, small_dir, tmp_path):
    wh = Warehouse(spark, root=str(tmp_path), prefix="quarantined")
    for name in ("quarantine_ledger_rows", "quarantine_till_rows"):
        returned = getattr(warehouse, name)(spark, small_dir, wh)
        expected = getattr(jobs, name)(spark, small_dir)
        assert returned.columns == expected.columns
        assert returned.exceptAll(expected).count() == expected.exceptAll(returned).count() == 0
        assert wh.count("quality", name) == expected.count()
