"""Stored-table jobs: ingest the exports, rebuild the clean and modelled layers, publish report views.

``refresh_warehouse`` is the entry point a scheduler runs: raw exports in, nineteen tables and ten
report views out. Every table is fully replaced on each run, so a rerun after a failure at any
point rebuilds the same tables. Modelled tables are computed from the stored clean tables, and
facts join the stored dimensions, so each layer is read once from storage instead of recomputed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewbooks.config import DEFAULT_RULES, Rules
from brewbooks.operators import clean, dimensions, facts, monthly
from brewbooks.plans import jobs
from brewbooks.plans.views import report_views
from brewbooks.sources import EXPORTS, Warehouse, export_path, read_export, typed_export

SOURCES = tuple(EXPORTS)
FACT_TABLES = ("fact_transactions", "fact_monthly_summary", "fact_sales", "fact_payroll")
MODELLED_TABLES = (
    "dim_date", "dim_accounts", "dim_categories", "dim_employee", "dim_product",
    "fact_transactions", "fact_monthly_summary", "fact_sales", "fact_payroll",
)


def _warehouse(spark: SparkSession, warehouse: Warehouse | None) -> Warehouse:
    return warehouse if warehouse is not None else Warehouse(spark)


def _counts(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small run report (one row per table or view written)."""
    return spark.createDataFrame(rows, schema)


def _together(tasks: Iterable[Callable[[], object]]) -> list:
    """Results of tasks that don't need each other, run at once: small tables use the cores that a large one leaves idle."""
    with ThreadPoolExecutor(10) as pool:
        return [running.result() for running in [pool.submit(task) for task in tasks]]


def clean_table(name: str, typed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The clean version of a typed export."""
    if name in ("bank_main", "bank_secondary"):
        return clean.clean_ledger(typed, rules)
    if name == "card_account":
        return clean.clean_card(typed, rules)
    if name == "till_lines":
        return clean.clean_till(typed)
    return clean.clean_payroll(typed)


def ingest_raw_exports(
    spark: SparkSession, exports_dir: str, warehouse: Warehouse | None = None, fmt: str = "parquet", line_breaks: bool | None = None
) -> DataFrame:
    """Store the five exports unchanged as raw tables; one row per source with the rows stored.

    All sources are checked for their required columns before anything is written. ``line_breaks`` is as
    for ``read_export``.
    """
    wh = _warehouse(spark, warehouse)
    wh.create_databases()
    raws = {name: read_export(spark, export_path(exports_dir, name, fmt), name, fmt, line_breaks) for name in SOURCES}
    rows = _together(lambda name=name, raw=raw: (name, wh.write(raw, "raw", name).count()) for name, raw in raws.items())
    return _counts(spark, rows, "table_name string, row_count bigint")


def build_clean_layer(spark: SparkSession, wh: Warehouse, rules: Rules = DEFAULT_RULES) -> list[tuple]:
    def store(name: str) -> tuple:
        stored = wh.write(clean_table(name, typed_export(wh.read("raw", name), name), rules), "clean", name)
        return "clean", name, stored.count()

    return _together(lambda name=name: store(name) for name in SOURCES)


def build_modelled_layer(spark: SparkSession, wh: Warehouse, rules: Rules = DEFAULT_RULES) -> list[tuple]:
    main, secondary, card = wh.read("clean", "bank_main"), wh.read("clean", "bank_secondary"), wh.read("clean", "card_account")
    till, payroll = wh.read("clean", "till_lines"), wh.read("clean", "payroll_runs")
    counts: dict[str, int] = {}

    def store(df: DataFrame, table: str) -> DataFrame:
        out = wh.write(df, "modelled", table, allow_schema_change=table in FACT_TABLES)
        counts[table] = out.count()
        return out

    def products_and_sales() -> None:
        product_keys = _key_pairs(store(dimensions.dim_product(till), "dim_product"), "product_id", "product_key")
        store(facts.fact_sales(till, product_keys, rules), "fact_sales")

    def employees_and_payroll() -> None:
        employee_keys = _key_pairs(store(dimensions.dim_employee(payroll), "dim_employee"), "employee_id", "employee_key")
        store(facts.fact_payroll(payroll, employee_keys), "fact_payroll")

    _together(
        [
            products_and_sales,
            employees_and_payroll,
            lambda: store(facts.fact_transactions(facts.consolidate_ledgers(main, secondary, card, rules), rules), "fact_transactions"),
            lambda: store(monthly.fact_monthly_summary(main, card, payroll, rules), "fact_monthly_summary"),
            lambda: store(dimensions.dim_date(spark, rules.calendar_start, rules.calendar_end), "dim_date"),
            lambda: store(dimensions.dim_accounts(spark, rules), "dim_accounts"),
            lambda: store(dimensions.dim_categories(spark, rules), "dim_categories"),
        ]
    )
    return [("modelled", t, counts[t]) for t in MODELLED_TABLES]


def _key_pairs(dim: DataFrame, id_col: str, key_col: str) -> DataFrame:
    """Distinct (id, key) pairs of a stored dimension."""
    return dim.select(id_col, key_col).distinct()


def publish_views(spark: SparkSession, wh: Warehouse, rules: Rules = DEFAULT_RULES) -> list[str]:
    """Create or replace the ten ``vw_`` report views beside the modelled tables; returns their names.

    They are catalog views over table names, so they show what the tables hold whenever they are read.
    This session can also read them by their plain names.
    """
    database = wh.database("modelled")
    texts = report_views(database, rules)
    for name, text in texts.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {text}")
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT * FROM {database}.{name}")
    return list(texts)


def view_counts(spark: SparkSession, wh: Warehouse, views: list[str]) -> DataFrame:
    """One row per view with the rows that reading it returns now."""
    database = wh.database("modelled")
    counts = _together(lambda view=view: (view, spark.table(f"{database}.{view}").count()) for view in views)
    return _counts(spark, counts, "view_name string, row_count bigint")


def refresh_warehouse(
    spark: SparkSession, exports_dir: str, warehouse: Warehouse | None = None, rules: Rules = DEFAULT_RULES,
    fmt: str = "parquet", line_breaks: bool | None = None,
) -> DataFrame:
    """Rebuild raw, clean and modelled tables from the exports and publish the report views.

    Returns one row per stored table: layer, table name and the rows it holds when read back.
    """
    wh = _warehouse(spark, warehouse)
    raw = ingest_raw_exports(spark, exports_dir, wh, fmt, line_breaks).collect()
    rows = [("raw", r["table_name"], r["row_count"]) for r in raw]
    rows += build_clean_layer(spark, wh, rules)
    rows += build_modelled_layer(spark, wh, rules)
    publish_views(spark, wh, rules)
    return _counts(spark, rows, "layer string, table_name string, row_count bigint")


def publish_report_views(
    spark: SparkSession, exports_dir: str, warehouse: Warehouse | None = None, rules: Rules = DEFAULT_RULES, fmt: str = "parquet"
) -> DataFrame:
    """Build the modelled tables from the exports, then publish the ten report views."""
    wh = _warehouse(spark, warehouse)
    refresh_warehouse(spark, exports_dir, wh, rules, fmt)
    return view_counts(spark, wh, publish_views(spark, wh, rules))


# --- single-table jobs that store their result ---------------------------------------------------

def _store_clean(spark: SparkSession, exports_dir: str, name: str, warehouse: Warehouse | None, rules: Rules) -> DataFrame:
    wh = _warehouse(spark, warehouse)
    typed = typed_export(read_export(spark, export_path(exports_dir, name), name), name)
    return wh.write(clean_table(name, typed, rules), "clean", name)


def clean_main_ledger(spark: SparkSession, exports_dir: str, warehouse: Warehouse | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Clean the main checking ledger and store it as the clean ``bank_main`` table."""
    return _store_clean(spark, exports_dir, "bank_main", warehouse, rules)


def clean_secondary_ledger(spark: SparkSession, exports_dir: str, warehouse: Warehouse | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Clean the payroll-funding ledger and store it as the clean ``bank_secondary`` table."""
    return _store_clean(spark, exports_dir, "bank_secondary", warehouse, rules)


def clean_card_ledger(spark: SparkSession, exports_dir: str, warehouse: Warehouse | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Clean the card ledger and store it as the clean ``card_account`` table."""
    return _store_clean(spark, exports_dir, "card_account", warehouse, rules)


def clean_till_lines(spark: SparkSession, exports_dir: str, warehouse: Warehouse | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Clean till lines and store them as the clean ``till_lines`` table."""
    return _store_clean(spark, exports_dir, "till_lines", warehouse, rules)


def clean_payroll(spark: SparkSession, exports_dir: str, warehouse: Warehouse | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Clean payroll payments and store them as the clean ``payroll_runs`` table."""
    return _store_clean(spark, exports_dir, "payroll_runs", warehouse, rules)


def _store_modelled(df: DataFrame, spark: SparkSession, table: str, warehouse: Warehouse | None) -> DataFrame:
    return _warehouse(spark, warehouse).write(df, "modelled", table, allow_schema_change=table in FACT_TABLES)


def store_dim_employee(spark: SparkSession, exports_dir: str, warehouse: Warehouse | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the employee dimension from the payroll export and store it."""
    return _store_modelled(jobs.dim_employee(spark, exports_dir, rules), spark, "dim_employee", warehouse)


def store_dim_product(spark: SparkSession, exports_dir: str, warehouse: Warehouse | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the product dimension from the till export and store it."""
    return _store_modelled(jobs.dim_product(spark, exports_dir, rules), spark, "dim_product", warehouse)


def store_fact_transactions(spark: SparkSession, exports_dir: str, warehouse: Warehouse | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the transaction fact from the three ledger exports and store it."""
    return _store_modelled(jobs.fact_transactions(spark, exports_dir, rules), spark, "fact_transactions", warehouse)


def store_fact_sales(spark: SparkSession, exports_dir: str, warehouse: Warehouse | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the sale fact from the till export and store it."""
    return _store_modelled(jobs.fact_sales(spark, exports_dir, rules), spark, "fact_sales", warehouse)


def store_fact_payroll(spark: SparkSession, exports_dir: str, warehouse: Warehouse | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the payroll fact from the payroll export and store it."""
    return _store_modelled(jobs.fact_payroll(spark, exports_dir, rules), spark, "fact_payroll", warehouse)


def store_fact_monthly_summary(spark: SparkSession, exports_dir: str, warehouse: Warehouse | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the monthly summary from the bank, card and payroll exports and store it."""
    return _store_modelled(jobs.fact_monthly_summary(spark, exports_dir, rules), spark, "fact_monthly_summary", warehouse)


def quarantine_ledger_rows(spark: SparkSession, exports_dir: str, warehouse: Warehouse | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Set aside unusable raw ledger lines and store them as the ledger quarantine table."""
    wh = _warehouse(spark, warehouse)
    return wh.write(jobs.quarantine_ledger_rows(spark, exports_dir, rules), "quality", "quarantine_ledger_rows")


def quarantine_till_rows(spark: SparkSession, exports_dir: str, warehouse: Warehouse | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Set aside unusable raw till lines and store them as the till quarantine table."""
    wh = _warehouse(spark, warehouse)
    return wh.write(jobs.quarantine_till_rows(spark, exports_dir, rules), "quality", "quarantine_till_rows")
