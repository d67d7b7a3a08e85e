"""Streaming ingest of the exports with Structured Streaming.

Each export is read as an append-only file stream. Every micro-batch is merged into a ``MergedTable``
under the micro-batch id; Spark's checkpoint records which files each id covered, so a restarted query
replays an unfinished id with the same files: nothing is lost or counted twice. A merge also renews the
totals per hour, day or month of the parts that it touches, from one row per key over everything seen so
far, so a repeated id counts once however late its copy arrives. Results combine these totals.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewbooks.config import CARD, DEFAULT_RULES, MAIN, SECONDARY, Rules
from brewbooks.functions import money_sum
from brewbooks.operators import clean
from brewbooks.operators.accounts import money_in, money_out
from brewbooks.operators.sales import joined_spells, trade_spells
from brewbooks.plans.incremental import MergedTable, MonthlySummaryStore, id_range, ledger_table
from brewbooks.sources import EXPORTS, Warehouse, typed_export

TILL_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("transaction_time", T.StringType()),
        T.StructField("transaction_qty", T.IntegerType()),
        T.StructField("store_id", T.IntegerType()),
        T.StructField("store_location", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("unit_price", T.DecimalType(18, 4)),
        T.StructField("product_category", T.StringType()),
        T.StructField("product_type", T.StringType()),
        T.StructField("product_detail", T.StringType()),
    ]
)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, else a folder beside the warehouse tables."""
    configured = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return configured or os.path.join(Warehouse(spark).root, "_checkpoints")


def _run_dirs(spark: SparkSession, job: str, location: str | None, checkpoint: str | None) -> tuple[str, str]:
    run = uuid.uuid4().hex
    location = location or os.path.join(Warehouse(spark).root, "brewbooks_streams.db", job, f"run-{run}")
    checkpoint = checkpoint or os.path.join(checkpoint_root(spark), job, f"run-{run}")
    return location, checkpoint


def read_export_stream(spark: SparkSession, exports_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """An export folder as an append-only stream of the named export's files, with declared columns."""
    reader = spark.readStream.schema(EXPORTS[name].schema()).option("pathGlobFilter", f"{name}*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return typed_export(reader.parquet(exports_dir), name)


def _run(stream: DataFrame, handler: Callable[[DataFrame, str], None], checkpoint: str) -> None:
    """Process everything available now, micro-batch by micro-batch, then stop.

    The handler gets each batch with an id that holds the checkpoint's own id: a new checkpoint numbers
    its batches from 0 again, and they must not be taken for those of an earlier one.
    """

    def named(batch: DataFrame, epoch: int) -> None:
        stored = batch.sparkSession.read.text(f"{checkpoint}/metadata").first()[0]
        handler(batch, f"{json.loads(stored)['id']}-{epoch}")

    query = stream.writeStream.foreachBatch(named).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# --- ledger ingest --------------------------------------------------------------------------------

def stream_ledger_ingest(
    spark: SparkSession, exports_dir: str, location: str | None = None, checkpoint: str | None = None,
    rules: Rules = DEFAULT_RULES, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the main ledger into a deduplicated clean table; return the table once the stream is drained."""
    location, checkpoint = _run_dirs(spark, "stream_ledger_ingest", location, checkpoint)
    ledger = ledger_table(spark, location, rules=rules)

    def merge(batch: DataFrame, batch_id: str) -> None:
        ledger.merge(batch_id, clean.typed_ledger_rows(batch))

    _run(read_export_stream(spark, exports_dir, "bank_main", max_files_per_trigger), merge, checkpoint)
    return ledger.table()


# --- till revenue per day, hour and shop ----------------------------------------------------------

HOUR = ["transaction_date", "hour", "store_id"]


def hourly_revenue(lines: DataFrame) -> DataFrame:
    """Per part, sale day, hour and shop: lines, units and revenue of clean till lines with a date and an hour."""
    return lines.where("transaction_date IS NOT NULL AND hour IS NOT NULL").groupBy("part", *HOUR).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("transaction_qty").alias("units"), money_sum("revenue").alias("revenue")
    )


def stream_till_hourly_revenue(
    spark: SparkSession, exports_dir: str, location: str | None = None, checkpoint: str | None = None,
    rules: Rules = DEFAULT_RULES, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream till lines and keep revenue per day, hour and shop current; return it once drained."""
    location, checkpoint = _run_dirs(spark, "stream_till_hourly_revenue", location, checkpoint)
    sales = MergedTable(
        spark, location, ["transaction_id"], clean.TILL_ORDER, TILL_SCHEMA, id_range(), clean.finish_till, hourly_revenue
    )

    def merge(batch: DataFrame, batch_id: str) -> None:
        sales.merge(batch_id, clean.typed_till_rows(batch))

    _run(read_export_stream(spark, exports_dir, "till_lines", max_files_per_trigger), merge, checkpoint)
    return sales.totals().groupBy(*HOUR).agg(
        F.sum("lines").alias("lines"),
        F.sum("units").alias("units"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
    )


# --- spells of unbroken trade ---------------------------------------------------------------------

def till_rush_sessions(
    spark: SparkSession, exports_dir: str, location: str | None = None, checkpoint: str | None = None,
    rules: Rules = DEFAULT_RULES, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream till lines and keep each shop's spells of unbroken trade current; return them once drained.

    Every part of the stored lines has spells of its own, renewed when a batch touches it. Joined, they are
    the spells of all lines, so a late line may still extend a spell or make two of them one.
    """
    location, checkpoint = _run_dirs(spark, "till_rush_sessions", location, checkpoint)
    sales = MergedTable(
        spark, location, ["transaction_id"], clean.TILL_ORDER, TILL_SCHEMA, id_range(), clean.finish_till, lambda lines: trade_spells(lines, ["part"])
    )

    def merge(batch: DataFrame, batch_id: str) -> None:
        sales.merge(batch_id, clean.typed_till_rows(batch))

    _run(read_export_stream(spark, exports_dir, "till_lines", max_files_per_trigger), merge, checkpoint)
    return joined_spells(sales.totals())


# --- daily cash per account -----------------------------------------------------------------------

LEDGER_STREAMS = {
    MAIN: ("bank_main", ("description", "category")),
    SECONDARY: ("bank_secondary", ("description", "category")),
    CARD: ("card_account", ("vendor",)),
}


def daily_cash(lines: DataFrame) -> DataFrame:
    """Per part and day: lines, money in and money out of a clean ledger."""
    return lines.where("date IS NOT NULL").groupBy("part", "date").agg(
        F.count(F.lit(1)).alias("lines"), money_in().alias("money_in"), money_out().alias("money_out")
    )


def stream_daily_cash_totals(
    spark: SparkSession, exports_dir: str, location: str | None = None, checkpoint: str | None = None,
    rules: Rules = DEFAULT_RULES, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the three ledgers and keep daily money in and out per account; return it once drained."""
    location, checkpoint = _run_dirs(spark, "stream_daily_cash_totals", location, checkpoint)
    results = []
    for account, (name, text) in LEDGER_STREAMS.items():
        ledger = ledger_table(spark, f"{location}/clean_{name}", text, daily_cash, rules)

        def merge(batch: DataFrame, batch_id: str, ledger=ledger, text=text) -> None:
            ledger.merge(batch_id, clean.typed_ledger_rows(batch, text))

        _run(read_export_stream(spark, exports_dir, name, max_files_per_trigger), merge, f"{checkpoint}/{name}")
        results.append(ledger.totals().select(F.lit(account).alias("account_name"), "*"))
    return results[0].union(results[1]).union(results[2]).groupBy("account_name", "date").agg(
        F.sum("lines").alias("lines"), money_sum("money_in").alias("money_in"), money_sum("money_out").alias("money_out")
    )


# --- shortage alerts ------------------------------------------------------------------------------

def stream_shortage_alerts(
    spark: SparkSession, exports_dir: str, location: str | None = None, checkpoint: str | None = None,
    rules: Rules = DEFAULT_RULES, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream bank, card and payroll lines into the monthly summary; return the months needing attention."""
    location, checkpoint = _run_dirs(spark, "stream_shortage_alerts", location, checkpoint)
    summary = MonthlySummaryStore(spark, location, rules)
    for name in ("bank_main", "card_account", "payroll_runs"):

        def merge(batch: DataFrame, epoch: str, name=name) -> None:
            summary.apply(f"{name}-{epoch}", {name: batch})

        _run(read_export_stream(spark, exports_dir, name, max_files_per_trigger), merge, f"{checkpoint}/{name}")
    return summary.summary().filter("needs_ai_suggestion").select(
        "month_key", "shortage_flag", "shortage_severity", "net_cash_flow", "month_end_balance"
    )
