"""Money that moves between places: which departure belongs to which arrival, and which takings a deposit pays out."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewbooks.config import DEFAULT_RULES

#: Per amount: `n` lines of one account and day, from number `first` on, go to lines of another account and day.
_SHARES = pa.schema(
    [("cents", pa.int64()), ("account_key", pa.int64()), ("day", pa.int64()), ("first", pa.int64()), ("to_key", pa.int64()), ("to_day", pa.int64()), ("to_first", pa.int64()), ("n", pa.int64())]
)


def assign_transfers(groups: Sequence[tuple[int, int, bool, int]], days: int) -> Iterator[tuple[int, ...]]:
    """Departures of one amount, each given the first arrival that fits and is free.

    `groups` are (day, account, leaves, n): n equal lines of an account and day, which leave or arrive. All
    departures of a group fit the same arrivals, so they take them in runs. Yields such runs as (account, day,
    first, to account, to day, to first, n), where `first` counts a group's lines from 0.
    """
    arrivals = sorted([day, account, n, 0] for day, account, leaves, n in groups if not leaves)
    for day, account, _, n in sorted(g for g in groups if g[2]):
        first = 0
        for arrival in arrivals[bisect_left(arrivals, [day]) :]:
            if first == n or arrival[0] > day + days:
                break
            if arrival[1] != account and arrival[3] < arrival[2]:
                taken = min(n - first, arrival[2] - arrival[3])
                yield account, day, first, arrival[1], arrival[0], arrival[3], taken
                first, arrival[3] = first + taken, arrival[3] + taken


def _shares(days: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for cents, groups in groupby(rows, lambda r: r[0]):
            shares = [(cents, *share) for share in assign_transfers([g[1:] for g in groups], days)]
            if shares:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*shares, strict=True)], schema=_SHARES)

    return run


def account_transfer_pairs(transactions: DataFrame, category: str = DEFAULT_RULES.transfer_category, days: int = 7) -> DataFrame:
    """Transfers that left one account beside their arrival in another, and those without the other half.

    `transactions` is as `facts.fact_transactions` gives it. A departure fits an arrival of the same amount in
    another account on the same day or up to `days` later. Departures take turns by date, account and id; each
    takes the first free arrival that fits, in the same order. So no line is used twice.

    Lines of one amount, account and day are alike but for their ids. They are only counted to decide who goes
    with whom, and matched by their number in id order afterwards; a common amount never meets in one task.
    """
    group = ["cents", "account_key", "day", "leaves"]
    moved = (
        transactions.where((F.col("category_name") == category) & F.expr("transaction_id IS NOT NULL AND date IS NOT NULL AND signed_amount <> 0"))
        .select(
            F.expr("CAST(abs(signed_amount) * 100 AS bigint)").alias("cents"),
            F.col("account_key").cast("long").alias("account_key"),
            F.unix_date("date").cast("long").alias("day"),
            F.expr("signed_amount < 0").alias("leaves"),
            "account_name",
            "transaction_id",
            "date",
        )
        .withColumn("number", F.row_number().over(Window.partitionBy(*group).orderBy("transaction_id")) - 1)
    )
    counts = moved.groupBy(*group).count().select("cents", "day", "account_key", "leaves", "count")
    kinds = ", ".join(f"{name} long" for name in _SHARES.names)
    shares = counts.repartition("cents").sortWithinPartitions("cents").mapInArrow(_shares(days), kinds)

    left = moved.where("leaves").select(
        "cents", "account_key", "day", "number", F.col("account_name").alias("from_account"), F.col("transaction_id").alias("departure_id"), F.col("date").alias("departure_date")
    )
    sent = left.join(shares, ["cents", "account_key", "day"]).where("number >= first AND number < first + n")
    sent = sent.select("cents", F.col("to_key").alias("account_key"), F.col("to_day").alias("day"), F.expr("to_first + number - first").alias("number"), "from_account", "departure_id", "departure_date")
    arrived = moved.where("NOT leaves").select(
        "cents", "account_key", "day", F.col("number").cast("long").alias("number"), F.col("account_name").alias("to_account"), F.col("transaction_id").alias("arrival_id"), F.col("date").alias("arrival_date")
    )
    pairs = arrived.join(sent, ["cents", "account_key", "day", "number"], "left")
    lost = left.join(sent.select("from_account", "departure_id"), ["from_account", "departure_id"], "left_anti")
    return pairs.unionByName(lost, allowMissingColumns=True).select(
        "from_account",
        "departure_id",
        "departure_date",
        "to_account",
        "arrival_id",
        "arrival_date",
        F.expr("CAST(CAST(cents AS decimal(20,0)) / 100 AS decimal(18,2))").alias("amount"),
        F.date_diff("arrival_date", "departure_date").alias("days_apart"),
    )


def settle(deposits: Sequence[tuple[int, int]], takings: Sequence[tuple[int, int]], days: int) -> tuple[list[tuple[int, int]], int]:
    """Which takings each deposit pays out, so that as little money as possible is left unexplained.

    Both are (day, cents) in order of days. A deposit pays out the takings of some days in a row, or none, from
    its own day back to `days` before; later deposits pay out later days. Returns for each deposit the positions
    (from, to) in `takings` without `to`, and the sum of all differences and of the takings never paid out.
    """
    at = [day for day, _ in takings]
    total, missed = ([0, *accumulate(f(cents) for _, cents in takings)] for f in (int, abs))
    # per number of takings that are settled or given up: the least difference so far, and how it came about
    states: dict[int, tuple[int, tuple | None]] = {0: (0, None)}
    for day, cents in deposits:
        oldest, newest = bisect_left(at, day - days), bisect_right(at, day)
        reached: dict[int, tuple[int, tuple | None]] = {}
        for done, (cost, path) in states.items():
            for start in range(max(done, oldest), max(done, newest) + 1):
                given_up = cost + missed[start] - missed[done]
                for end in range(start, max(start, newest) + 1):
                    now = given_up + abs(cents - total[end] + total[start])
                    if end not in reached or now < reached[end][0]:
                        reached[end] = now, (path, start, end)
        states = reached
    cost, path = min(((cost + missed[-1] - missed[done], done, path) for done, (cost, path) in states.items()), key=lambda s: s[:2])[::2]
    paid = []
    while path:
        path, *span = path
        paid.append(tuple(span))
    return paid[::-1], cost


_SETTLED = (
    "store_location string, deposit_date date, deposits long, deposited long, first_till_day date, last_till_day date, till_days int, taken long"
)


def _settled(days: int) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["day"])
        banked, taken = [r for r in rows if r["deposits"]], [r for r in rows if r["takings"] is not None]
        spans, _ = settle([(r["day"], r["deposited"]) for r in banked], [(r["day"], r["takings"]) for r in taken], days)
        out, paid = [], set()
        for deposit, (start, end) in zip(banked, spans, strict=True):
            own = taken[start:end]
            paid.update(range(start, end))
            days_paid = (own[0]["day"], own[-1]["day"]) if own else (None, None)
            out.append((deposit["store_location"], deposit["day"], deposit["deposits"], deposit["deposited"], *days_paid, len(own), sum(r["takings"] for r in own)))
        out += [(r["store_location"], None, 0, 0, r["day"], r["day"], 1, r["takings"]) for i, r in enumerate(taken) if i not in paid]
        kinds = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64()]
        columns = [pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)]
        names = [c.split()[0] for c in _SETTLED.split(", ")]
        return pa.table([c.cast(pa.date32()) if n.endswith(("_date", "_day")) else c for c, n in zip(columns, names, strict=True)], names)

    return run


def deposit_settlement(bank: DataFrame, till: DataFrame, pattern: str = r"^Till settlement (.+) batch \d+$", days: int = 7) -> DataFrame:
    """Per shop and day with deposits, the till days whose takings they pay out; and till days never paid out.

    `bank` and `till` are the clean main ledger and clean till lines. `pattern` finds the shop's name in the
    description of a deposit. A day's deposits pay out the takings of till days in a row, at most `days` old,
    each till day once and in order, so that the differences are least in sum (see `settle`). `difference` is
    what was deposited less what was taken: below 0, takings are missing. Only sums per shop and day meet in
    one task. Lines without shop, date or amount are left out.
    """
    shop = F.regexp_extract("description", pattern, 1)
    cents = lambda c: F.sum(F.expr(f"CAST({c} * 100 AS bigint)"))
    banked = (
        bank.where("date IS NOT NULL AND signed_amount IS NOT NULL")
        .groupBy(shop.alias("store_location"), F.unix_date("date").alias("day"))
        .agg(F.count("*").alias("deposits"), cents("signed_amount").alias("deposited"))
        .where("store_location <> ''")
    )
    taken = (
        till.where("store_location IS NOT NULL AND transaction_date IS NOT NULL AND revenue IS NOT NULL")
        .groupBy("store_location", F.unix_date("transaction_date").alias("day"))
        .agg(cents("revenue").alias("takings"))
    )
    series = banked.join(taken, ["store_location", "day"], "full_outer")
    money = lambda c: F.expr(f"CAST(CAST({c} AS decimal(20,0)) / 100 AS decimal(18,2))")
    return series.groupBy("store_location").applyInArrow(_settled(days), _SETTLED).select(
        "store_location",
        "deposit_date",
        "deposits",
        money("deposited").alias("deposited"),
        "first_till_day",
        "last_till_day",
        "till_days",
        money("taken").alias("till_revenue"),
        money("(deposited - taken)").alias("difference"),
    )
