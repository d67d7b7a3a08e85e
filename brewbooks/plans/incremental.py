"""Incremental maintenance: merge export batches into clean tables and keep the monthly summary current.

``MergedTable`` holds a clean table with one row per key, cut into parts by key (ledger lines by ranges
of ids, payments by month). Each part is a few slices, one for each batch that brought it rows. A batch adds
slices with their totals per month or day, and rewrites only older slices that hold one of its keys. So its
work follows its own rows even if every part has rows of every month; of the history it reads the keys of its
parts. Reports combine the small totals of all slices.

``MonthlySummaryStore`` keeps the monthly summary of three such tables. After a batch it rewrites the
months whose summary changed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewbooks.config import DEFAULT_RULES, Rules
from brewbooks.functions import keep_first, money_sum, month_key
from brewbooks.operators import clean, monthly
from brewbooks.operators.sequence import IDS_PER_RANGE
from brewbooks.sources.tables import matching_paths

Transform = Callable[[DataFrame], DataFrame]

#: A part with so many slices is rewritten as one, so that small batches don't leave ever more files to look through.
MOST_SLICES = 32


class BatchLog:
    """Which batches are applied. A batch counts once its log rows, written last, are there."""

    SCHEMA = "batch_id string, version string, part string, slices array<string>"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        if not matching_paths(self.spark, self.path):
            return self.spark.createDataFrame([], self.SCHEMA)
        return self.spark.read.schema(self.SCHEMA).parquet(self.path)

    def holds(self, batch_id: str) -> bool:
        return bool(self.read().where(F.col("batch_id") == batch_id).take(1))

    def add(self, batch_id: str, version: str | None = None, parts: dict[str, list[str]] | None = None) -> None:
        """`parts` gives for each part of the batch the versions whose slices it now consists of."""
        rows = [(batch_id, version, part, slices) for part, slices in (parts or {None: None}).items()]
        self.spark.createDataFrame(rows, self.SCHEMA).coalesce(1).write.mode("append").parquet(self.path)


class MergedTable:
    """A stored clean table: for each key the first row, in the cleaning order, of all merged batches.

    Taking that first row is associative and idempotent, so batches may come in any order and again.
    ``part`` is a text computed from the key; ``finish`` adds the clean table's further columns; ``totals``
    sums finished rows by ``part`` and whatever else reports need. Each merge writes new folders and then
    logs them: a stopped merge leaves the table as it was. Replaced folders stay until you delete them.
    One merge at a time may write to a table.
    """

    def __init__(
        self, spark: SparkSession, location: str, keys: Sequence[str], order: Sequence[str], schema: T.StructType,
        part: Column, finish: Transform, totals: Transform | None = None,
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.keys = list(keys)
        self.order = list(order)
        self.part = F.coalesce(part.cast("string"), F.lit("none"))
        self.finish = finish
        self.sum_up = totals
        self.log = BatchLog(spark, f"{self.location}/_merged")
        self.empty = finish(spark.createDataFrame([], schema))

    def _current(self, log: DataFrame | None = None) -> DataFrame:
        """The versions whose slices each part consists of. A log row without such a list stands for its own version."""
        slices = F.max_by(F.coalesce("slices", F.array("version")), "version").alias("slices")
        return (log or self.log.read()).where("part IS NOT NULL").groupBy("part").agg(slices)

    def _rows(self, parts: dict[str, list[str]]) -> DataFrame:
        paths = [f"{self.location}/rows/{version}/part={part}" for part, versions in parts.items() for version in versions]
        return self.spark.read.schema(self.empty.schema).parquet(*paths) if paths else self.empty

    def _slices_with_keys_of(self, typed: DataFrame, parts: dict[str, list[str]]) -> set[tuple[str, str]]:
        """(version, part) of the slices that hold a key of these rows."""
        if not parts:
            return set()
        folder = F.regexp_extract("_metadata.file_path", "/rows/([^/]+/part=[^/]+)/[^/]+$", 1)
        stored = self._rows(parts).select(folder.alias("_slice"), *self.keys)
        keys = typed.select(*[F.col(k).alias(f"_{k}") for k in self.keys])
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in self.keys]
        return {tuple(r._slice.split("/part=")) for r in stored.join(keys, same, "left_semi").select("_slice").distinct().collect()}

    def merge(self, batch_id: str, typed: DataFrame) -> None:
        """Merge a batch of typed rows; one that is merged already changes nothing."""
        parts = [r.part for r in typed.select(self.part.alias("part")).distinct().collect()]
        if self.log.holds(batch_id):
            return
        if not parts:
            self.log.add(batch_id)
            return
        known = {r.part: r.slices for r in self._current(self.log.read().where(F.col("part").isin(parts))).collect()}
        touched = self._slices_with_keys_of(typed, known)
        old = {p: [v for v in vs if len(vs) >= MOST_SLICES or (v, p) in touched] for p, vs in known.items()}
        newest = max((int(v.partition("-")[0]) for vs in known.values() for v in vs), default=0)
        version = f"{newest + 1:012d}-{uuid.uuid4().hex[:8]}"
        merged = self.finish(keep_first(self._rows(old).select(typed.columns).union(typed), self.keys, self.order))
        folder = f"{self.location}/rows/{version}"
        merged.withColumn("part", self.part).write.partitionBy("part").parquet(folder)
        if self.sum_up:
            written = self.spark.read.schema(self.empty.schema).parquet(folder).withColumn("part", self.part)
            self.sum_up(written).withColumn("version", F.lit(version)).write.parquet(f"{self.location}/totals/{version}")
        self.log.add(batch_id, version, {p: [v for v in known.get(p, []) if v not in old[p]] + [version] for p in parts})

    def table(self) -> DataFrame:
        """The clean table as of the last merge."""
        return self._rows({r.part: r.slices for r in self._current().collect()})

    def totals(self) -> DataFrame:
        """The totals of every slice; a month or day may have rows in several."""
        current = self._current().select("part", F.explode("slices").alias("version"))
        schema = self.sum_up(self.empty.withColumn("part", self.part)).withColumn("version", F.lit("")).schema
        paths = [f"{self.location}/totals/{r.version}" for r in current.select("version").distinct().collect()]
        stored = self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
        return stored.join(current, ["part", "version"], "left_semi").drop("part", "version")


def ledger_schema(text_columns: tuple[str, ...]) -> T.StructType:
    fields = [T.StructField("transaction_id", T.LongType()), T.StructField("date", T.DateType())]
    fields += [T.StructField(c, T.StringType()) for c in text_columns]
    fields += [T.StructField("type", T.StringType()), T.StructField("amount", T.DecimalType(18, 2)), T.StructField("balance", T.DecimalType(18, 2))]
    return T.StructType(fields)


PAYROLL_SCHEMA = T.StructType(
    [
        T.StructField("employee_id", T.LongType()),
        T.StructField("employee_name", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("account", T.StringType()),
        T.StructField("pay_date", T.DateType()),
        T.StructField("amount", T.DecimalType(18, 2)),
    ]
)


def id_range(width: int = IDS_PER_RANGE) -> Column:
    """The part of a transaction id: ids are unique in a clean table, so no part outgrows `width` rows."""
    return F.expr(f"transaction_id div {width}")


def ledger_table(
    spark: SparkSession, location: str, text_columns: tuple[str, ...] = ("description", "category"),
    totals: Transform | None = None, rules: Rules = DEFAULT_RULES, width: int = IDS_PER_RANGE,
) -> MergedTable:
    order = ("date", *text_columns, "type", "amount", "balance")
    finish = lambda rows: clean.finish_ledger(rows, text_columns, rules)
    return MergedTable(spark, location, ["transaction_id"], order, ledger_schema(text_columns), id_range(width), finish, totals)


def upsert_ledger_batches(
    spark: SparkSession, batches: Iterable[tuple[str, DataFrame]], location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Merge raw main-ledger batches into the stored clean ledger at ``location``; return the clean table.

    Batches already merged (by id) are skipped, so a stopped run resumes where it left off.
    """
    ledger = ledger_table(spark, location, rules=rules)
    for batch_id, raw in batches:
        ledger.merge(batch_id, clean.typed_ledger_rows(raw))
    return ledger.table()


# --- monthly summary -----------------------------------------------------------------------------

class MonthlySummaryStore:
    """Stored clean bank, card and payroll tables, and the monthly summary over them."""

    def __init__(self, spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES):
        self.spark = spark
        self.location = location.rstrip("/")
        self.rules = rules
        self.log = BatchLog(spark, f"{self.location}/_batches")
        self.summary_path = f"{self.location}/summary"
        by_month = ["part", month_key("date").alias("month_key")]
        closing = F.max(F.struct("date", "transaction_id")).alias("closing_line")
        bank = lambda rows: rows.groupBy(*by_month).agg(*monthly.checking_measures(rules), closing)
        card = lambda rows: rows.where(F.col("type") == rules.debit_type).groupBy(*by_month).agg(*monthly.card_measures(rules))
        pay = lambda rows: rows.groupBy("part", month_key("pay_date").alias("month_key")).agg(*monthly.payroll_measures(rules))
        self.tables = {
            "bank_main": ledger_table(spark, f"{self.location}/clean_bank_main", totals=bank, rules=rules),
            "card_account": ledger_table(spark, f"{self.location}/clean_card_account", ("vendor",), card, rules),
            "payroll_runs": MergedTable(
                spark, f"{self.location}/clean_payroll_runs", ["employee_id", "pay_date"], clean.PAYROLL_ORDER, PAYROLL_SCHEMA,
                month_key("pay_date"), clean.finish_payroll, pay,
            ),
        }

    def _typed(self, source: str, raw: DataFrame) -> DataFrame:
        if source == "payroll_runs":
            return clean.typed_payroll_rows(raw)
        return clean.typed_ledger_rows(raw, ("vendor",) if source == "card_account" else ("description", "category"))

    def apply(self, batch_id: str, sources: dict[str, DataFrame]) -> None:
        """Merge one batch (raw rows per source) and bring the stored summary up to date."""
        if self.log.holds(batch_id):
            return
        with ThreadPoolExecutor(len(self.tables)) as pool:  # the tables don't depend on each other
            list(pool.map(lambda s: self.tables[s].merge(batch_id, self._typed(s, sources[s])), sources))
        self._refresh_summary()
        self.log.add(batch_id)

    def _months(self, source: str) -> DataFrame:
        """A source's measures per month, from the totals of all parts."""
        totals = self.tables[source].totals()
        sums = [money_sum(c).alias(c) for c in totals.columns if c not in ("month_key", "month_end_balance", "closing_line")]
        if source == "bank_main":
            sums.append(F.max_by("month_end_balance", "closing_line").alias("month_end_balance"))
        return totals.groupBy("month_key").agg(*sums)

    def _computed(self) -> DataFrame:
        with ThreadPoolExecutor(len(self.tables)) as pool:
            flow = monthly.monthly_cash_flow(*pool.map(self._months, ("bank_main", "card_account", "payroll_runs")))
        return monthly.summary_from_cash_flow(flow, self.rules)

    def _refresh_summary(self) -> None:
        """Rewrite the months whose summary differs from the stored one.

        A month that no longer has main-account lines gets a placeholder row, hidden on read.
        """
        new = self._computed()
        old = self._stored(new.schema)
        fresh = new.select(F.col("month_key").alias("_month"), F.struct("*").alias("_new"))
        stored = old.select(F.col("month_key").alias("_stored_month"), F.struct("*").alias("_old"))
        both = fresh.join(stored, F.col("_month").eqNullSafe(F.col("_stored_month")), "full_outer")
        changed = both.where(~F.col("_new").eqNullSafe(F.col("_old"))).select(
            F.coalesce("_month", "_stored_month").alias("month_key"),
            *[F.col(f"_new.{c}") for c in new.columns if c != "month_key"],
            F.col("_new").isNotNull().alias("_present"),
        )
        # One row per month: a single file per month partition. Spark replaces these once all is read.
        writer = changed.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("month_key").parquet(self.summary_path)

    def _stored(self, schema: T.StructType) -> DataFrame:
        if not matching_paths(self.spark, self.summary_path):
            return self.spark.createDataFrame([], schema)
        full = T.StructType([*schema.fields, T.StructField("_present", T.BooleanType())])
        return self.spark.read.schema(full).parquet(self.summary_path).where("_present").select(schema.names)

    def summary(self) -> DataFrame:
        """The stored monthly summary."""
        return self._stored(self._computed().schema)


def incremental_monthly_summary(
    spark: SparkSession, batches: Iterable[tuple[str, dict[str, DataFrame]]], location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Apply batches of raw bank, card and payroll rows in order; return the stored monthly summary."""
    store = MonthlySummaryStore(spark, location, rules)
    for batch_id, sources in batches:
        store.apply(batch_id, sources)
    return store.summary()
