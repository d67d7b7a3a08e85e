"""Levels of revenue against a search of all cuts, and vendor names against a plain comparison of all pairs."""

from datetime import date, timedelta
from decimal import Decimal
from itertools import combinations

import numpy as np

from brewbooks.operators import levels, quality


def _cost(values, starts, penalty):
    return sum(((part - part.mean()) ** 2).sum() + penalty for part in np.split(values, starts[1:]))


def test_levels_cost_least_of_all_cuts():
    rng = np.random.default_rng(4)
    for n in (3, 5, 9, 12):
        for _ in range(20):
            values = rng.normal(size=n) + 4 * (np.arange(n) > rng.integers(n))
            every = [[0, *cut] for k in range(n) for cut in combinations(range(1, n), k)]
            allowed = [s for s in every if all(b - a >= 3 for a, b in zip(s, [*s[1:], n], strict=True))]
            found = levels.level_starts(values, 3, 2.0)
            assert found in allowed
            assert np.isclose(_cost(values, found, 2.0), min(_cost(values, s, 2.0) for s in allowed))
    assert levels.level_starts(np.ones(2), 3, 1.0) == [0]


def test_a_change_of_level_is_found_on_its_day(spark):
    first, rng = date(2023, 1, 2), np.random.default_rng(1)
    # shop 1 loses a third of its takings on day 90, shop 2 never changes; both sell more at weekends
    level = lambda shop, day: (300 if shop == 1 and day < 90 else 200) + (80 if day % 7 > 4 else 0) + int(rng.integers(-9, 10))
    rows = [(shop, first + timedelta(day), Decimal(level(shop, day))) for shop in (1, 2) for day in range(180)]
    rows += [(None, first, Decimal(5)), (1, None, Decimal(5)), (3, first, None)]
    sales = spark.createDataFrame(rows, "store_id int, transaction_date date, revenue decimal(18,2)")
    found = sorted(levels.revenue_change_points(sales).collect())
    assert [(r.store_id, r.valid_from, r.days) for r in found] == [(1, first, 90), (1, first + timedelta(90), 90), (2, first, 180), (3, first, 1)]
    assert found[0].change_pct is None and -34 < found[1].change_pct < -28
    assert sum(r.revenue for r in found) == sum(r[2] for r in rows[:360])
    assert levels.revenue_change_points(sales.limit(0)).count() == 0


def test_spellings_lead_to_the_most_frequent_name(spark):
    # made-up names with typing errors
    lines = {"Lura Signs": 5, "Lura Sings": 1, "lura  signs ": 2, "Lura Sign": 1, "Luna Signs": 3, "XLura Signs": 1, "Mita": 4, "Mit": 4, "M": 1, "": 1, None: 2}
    rows = [(name, Decimal(1)) for name, n in lines.items() for _ in range(n)]
    card = spark.createDataFrame(rows, "vendor string, amount decimal(18,2)")
    found = {r.vendor: (r.usual_vendor, r.lines, r.usual_lines) for r in quality.vendor_spelling_variants(card).collect()}
    assert found == {
        "lura  signs ": ("Lura Signs", 2, 5), "Lura Sign": ("Lura Signs", 1, 5), "Luna Signs": ("Lura Signs", 3, 5),
        "XLura Signs": ("Lura Signs", 1, 5), "Mita": ("Mit", 4, 4), "M": ("", 1, 1),
    }
