"""Days on which a shop's level of revenue changed: a rival opened, a road was closed, prices rose."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewbooks.functions import money_sum, pct_change, round_ratio


def level_starts(values: np.ndarray, shortest: int, penalty: float) -> list[int]:
    """Where the levels start that describe a series best.

    Of all ways to cut the series into levels of at least `shortest` values, it takes the one with the least
    sum of squared distances from the levels' means plus `penalty` per level. A shorter series is one level.
    """
    n = len(values)
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values, values**2))
    best, start = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = 0
    for end in range(shortest, n + 1):
        starts = np.arange(end - shortest + 1)
        apart = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        costs = best[starts] + apart + penalty
        start[end] = costs.argmin()
        best[end] = costs[start[end]]
    found, at = [], n
    while at:
        at = int(start[at])
        found.append(at)
    return found[::-1]


def _without_weekdays(revenue: np.ndarray) -> np.ndarray:
    """Daily revenue without what its day of the week usually adds or takes."""
    usual = np.array([revenue[d::7].mean() if len(revenue) > d else 0.0 for d in range(7)])
    return revenue - usual[np.arange(len(revenue)) % 7]


def _levels(shortest: int, strictness: float):
    def run(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date", ignore_index=True)
        calendar = pd.date_range(days["date"].iloc[0], days["date"].iloc[-1])
        revenue = days.assign(date=pd.to_datetime(days["date"])).set_index("date")["revenue"].astype(float).reindex(calendar, fill_value=0.0)
        series = _without_weekdays(revenue.to_numpy())
        # day-to-day differences tell the noise, because few of them cross a change
        noise = np.median(np.abs(np.diff(series))) / 0.954 if len(series) > 1 else 0.0
        starts = level_starts(series, shortest, strictness * max(noise, 0.01) ** 2 * np.log(max(2, len(series))))
        ends = [*starts[1:], len(series)]
        return pd.DataFrame(
            {"store_id": days["store_id"].iloc[0], "valid_from": calendar[starts].date, "valid_to": calendar[np.array(ends) - 1].date}
        )

    return run


def revenue_change_points(sales: DataFrame, *, shortest: int = 14, strictness: float = 6.0) -> DataFrame:
    """Per shop, the periods in which its daily revenue kept one level, and the change from the one before.

    A level lasts at least `shortest` days; a higher `strictness` finds fewer changes. Days of the week are
    evened out first, and days without sales between a shop's first and last count as 0. Lines without shop
    or date are left out. The levels are found on one row per shop and day, one task per shop.
    """
    known = sales.where("store_id IS NOT NULL AND transaction_date IS NOT NULL")
    revenue = F.coalesce(money_sum("revenue"), F.lit(0).cast("decimal(18,2)"))
    days = known.groupBy("store_id", F.col("transaction_date").alias("date")).agg(revenue.alias("revenue"))
    periods = days.groupBy("store_id").applyInPandas(_levels(shortest, strictness), "store_id int, valid_from date, valid_to date")
    n_days = F.datediff("valid_to", "valid_from") + 1
    within = (F.col("date") >= F.col("valid_from")) & (F.col("date") <= F.col("valid_to"))
    levels = (
        days.join(periods, "store_id")
        .where(within)
        .groupBy("store_id", "valid_from", "valid_to")
        .agg(money_sum("revenue").alias("revenue"))
        .withColumn("days", n_days)
        .withColumn("daily_revenue", round_ratio("revenue", "days", 2))
    )
    before = F.lag("daily_revenue").over(Window.partitionBy("store_id").orderBy("valid_from"))
    return levels.withColumn("change_pct", pct_change("daily_revenue", before)).select(
        "store_id", "valid_from", "valid_to", "days", "revenue", "daily_revenue", "change_pct"
    )
