"""Row-for-row comparison of a Spark result with the same result computed by DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

SOURCES = ("bank_main", "bank_secondary", "card_account", "till_lines", "payroll_runs")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in SOURCES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool) or v is None or isinstance(v, (int, str, dt.date)):
        return v
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_df, data_dir: str, sql: str, limit: int = 5) -> str:
    """Empty string when the Spark rows equal the SQL rows as a multiset, else a short report."""
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    if list(s_cols) != list(d_cols):
        return f"columns differ: spark {s_cols} sql {d_cols}"
    a, b = normalized(s_rows), normalized(d_rows)
    if a == b:
        return ""
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return f"{sum((a - b).values())} rows only in spark, {sum((b - a).values())} only in sql\n spark: {only_s}\n sql: {only_d}"
