"""The five raw exports: what columns each must carry, and how to read them.

Exports arrive as Parquet or CSV files with text dates, double money and possibly extra columns in
any order. ``read_export`` checks the required columns and returns the file as it is;
``typed_export`` selects the required columns with their declared types, which is what cleaning
starts from. Both are lazy scans, so Spark prunes columns and pushes filters into the file reader.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewbooks.sources.tables import matching_paths


@dataclass(frozen=True)
class ExportSpec:
    name: str
    columns: tuple[tuple[str, str], ...]  # (column, declared Spark type) in export order
    date_column: str

    @property
    def required(self) -> list[str]:
        return [c for c, _ in self.columns]

    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, T._parse_datatype_string(t), True) for c, t in self.columns])


_LEDGER = (
    ("transaction_id", "bigint"),
    ("date", "string"),
    ("description", "string"),
    ("category", "string"),
    ("type", "string"),
    ("amount", "double"),
    ("balance", "double"),
)

EXPORTS: dict[str, ExportSpec] = {
    "bank_main": ExportSpec("bank_main", _LEDGER, "date"),
    "bank_secondary": ExportSpec("bank_secondary", _LEDGER, "date"),
    "card_account": ExportSpec(
        "card_account",
        (
            ("transaction_id", "bigint"),
            ("date", "string"),
            ("vendor", "string"),
            ("type", "string"),
            ("amount", "double"),
            ("balance", "double"),
        ),
        "date",
    ),
    "till_lines": ExportSpec(
        "till_lines",
        (
            ("transaction_id", "bigint"),
            ("transaction_date", "string"),
            ("transaction_time", "string"),
            ("transaction_qty", "int"),
            ("store_id", "int"),
            ("store_location", "string"),
            ("product_id", "bigint"),
            ("unit_price", "double"),
            ("product_category", "string"),
            ("product_type", "string"),
            ("product_detail", "string"),
        ),
        "transaction_date",
    ),
    "payroll_runs": ExportSpec(
        "payroll_runs",
        (
            ("employee_id", "bigint"),
            ("employee_name", "string"),
            ("role", "string"),
            ("type", "string"),
            ("account", "string"),
            ("pay_date", "string"),
            ("amount", "double"),
        ),
        "pay_date",
    ),
}

# Columns a source must carry before anything of it is stored. store_id and store_location are
# optional in till exports: they only feed per-shop reports.
REQUIRED: dict[str, tuple[str, ...]] = {
    "bank_main": ("transaction_id", "date", "type", "amount", "balance", "description", "category"),
    "bank_secondary": ("transaction_id", "date", "type", "amount", "balance", "description", "category"),
    "card_account": ("transaction_id", "date", "type", "amount", "balance", "vendor"),
    "till_lines": (
        "transaction_id",
        "transaction_date",
        "transaction_time",
        "transaction_qty",
        "unit_price",
        "product_id",
        "product_category",
        "product_type",
        "product_detail",
    ),
    "payroll_runs": ("employee_id", "pay_date", "employee_name", "role", "type", "account", "amount"),
}


class MissingColumnError(ValueError):
    """A source lacks a column its jobs need."""


def export_path(exports_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(exports_dir, f"{name}.{fmt}")


def export_format(spark: SparkSession, exports_dir: str, name: str) -> str:
    """``csv`` if the folder holds the export only in that form, else ``parquet``."""
    exists = lambda fmt: bool(matching_paths(spark, export_path(exports_dir, name, fmt)))
    return "csv" if not exists("parquet") and exists("csv") else "parquet"


def _has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a text in CSV files may hold a line break: some line is not a whole record by itself."""
    line = F.regexp_replace("value", r"\r\z", "")
    unquoted = F.regexp_replace(line, r'(?<![^,])"[^"]*+(?:""[^"]*+)*+"(?![^,])', "")
    unclear = unquoted.contains('"') | line.contains("\r") | ((line != "") & (F.trim(line) == ""))
    found = spark.read.text(path, lineSep="\n").agg(F.bool_or(unclear), F.count_if(F.col("value").endswith("\r")), F.count("*")).first()
    return bool(found[0]) or 0 < found[1] < found[2]


def read_export(spark: SparkSession, path: str, name: str, fmt: str = "parquet", line_breaks: bool | None = None) -> DataFrame:
    """Read one export as it is, after checking its required columns.

    CSV is read with a header and every column as text (no inference pass); types are applied by
    ``typed_export``. A CSV file whose texts hold line breaks is read by one task, so supply a very large
    one in several files; all others are read by many tasks. A first pass finds out which it is, unless
    ``line_breaks`` says so.
    """
    reader = spark.read
    if fmt == "csv":
        if line_breaks is None:
            line_breaks = _has_line_breaks(spark, path)
        # texts may hold quotes and line breaks; an empty field is null, a quoted one an empty text
        df = reader.csv(path, header=True, inferSchema=False, multiLine=line_breaks, quote='"', escape='"', enforceSchema=False)
    else:
        df = reader.format(fmt).load(path)
    missing = [c for c in REQUIRED[name] if c not in df.columns]
    if missing:
        raise MissingColumnError(f"{name}: missing required column {missing[0]!r} in {path}")
    return df


def typed_export(raw: DataFrame, name: str) -> DataFrame:
    """The declared columns of an export, cast to their declared types.

    A timestamp clock column (as CSV inference produces) becomes ``HH:mm:ss`` text; optional columns
    that are absent become nulls.
    """
    spec = EXPORTS[name]
    fields = dict((f.name, f.dataType) for f in raw.schema.fields)
    cols = []
    for c, t in spec.columns:
        if c not in fields:
            cols.append(F.lit(None).cast(t).alias(c))
        elif t == "string" and isinstance(fields[c], (T.TimestampType, T.TimestampNTZType)):
            fmt = "HH:mm:ss" if c == "transaction_time" else "yyyy-MM-dd"
            cols.append(F.date_format(F.col(c), fmt).alias(c))
        elif t == "string" and isinstance(fields[c], T.DateType):
            cols.append(F.date_format(F.col(c), "yyyy-MM-dd").alias(c))
        else:
            cols.append(F.col(c).cast(t).alias(c))
    return raw.select(*cols)


def load_export(spark: SparkSession, exports_dir: str, name: str, fmt: str | None = None, line_breaks: bool | None = None) -> DataFrame:
    """Typed columns of ``{exports_dir}/{name}.{fmt}``; without ``fmt``, of the form that is there."""
    fmt = fmt or export_format(spark, exports_dir, name)
    return typed_export(read_export(spark, export_path(exports_dir, name, fmt), name, fmt, line_breaks), name)


def raw_export(spark: SparkSession, exports_dir: str, name: str) -> DataFrame:
    """An export's rows as supplied. CSV holds nothing but text, so its columns get their declared types."""
    if export_format(spark, exports_dir, name) == "csv":
        return load_export(spark, exports_dir, name, "csv")
    return read_export(spark, export_path(exports_dir, name), name)
