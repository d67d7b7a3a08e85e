"""Column expressions shared by every job: strict date parsing, exact money and ordered picks."""

from brewbooks.functions.dates import clock_parts, date_key, first_day_of_month, is_valid_clock, month_key, parse_date
from brewbooks.functions.money import MONEY, PRICE, mean, money_sum, pct, pct_change, round_money, round_ratio, to_money, to_price
from brewbooks.functions.ordering import keep_first, last_value_by, nulls_last_key

__all__ = [
    "MONEY",
    "PRICE",
    "clock_parts",
    "date_key",
    "first_day_of_month",
    "is_valid_clock",
    "keep_first",
    "last_value_by",
    "mean",
    "money_sum",
    "month_key",
    "nulls_last_key",
    "parse_date",
    "pct",
    "pct_change",
    "round_money",
    "round_ratio",
    "to_money",
    "to_price",
]
