"""The layered table store: raw, clean and modelled tables as Parquet, named in the catalog.

Every write goes to a new folder ``{root}/{prefix}_{layer}.db/{table}/run-<time>-<id>``; only when it is
complete does the catalog table ``{prefix}_{layer}.{table}`` move there. So readers never see half a
table, a reader that has begun keeps the files it began with, and two runs at once don't disturb each
other: the last to finish wins, for every session. A session whose catalog doesn't know a table yet finds
that folder by itself; one that has read a table before sees another session's write after ``REFRESH TABLE``.
Earlier folders are kept: ``replaced_runs`` lists those that you can delete.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LAYERS = ("raw", "clean", "modelled")


class SchemaChangeError(ValueError):
    """A write would change the schema of a stored table that must keep it."""


def _matching(spark: SparkSession, pattern: str) -> list:
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return list(path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or [])


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Existing paths that match a glob pattern, in order; empty if there are none."""
    return sorted(s.getPath().toString() for s in _matching(spark, pattern))


class Warehouse:
    """Catalog databases and storage locations for one deployment of the jobs."""

    def __init__(self, spark: SparkSession, root: str | None = None, prefix: str = "brewbooks", fmt: str = "parquet"):
        self.spark = spark
        self.root = (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
        self.prefix = prefix
        self.fmt = fmt

    def database(self, layer: str) -> str:
        return f"{self.prefix}_{layer}"

    def table_name(self, layer: str, table: str) -> str:
        return f"{self.database(layer)}.{table}"

    def location(self, layer: str, table: str) -> str:
        return f"{self.root}/{self.database(layer)}.db/{table}"

    def create_databases(self, layers: tuple[str, ...] = LAYERS) -> None:
        for layer in layers:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database(layer)}")

    def _finished_runs(self, layer: str, table: str) -> list[tuple[int, str]]:
        """(when finished, folder) of every complete write, in the order in which they finished."""
        done = _matching(self.spark, f"{self.location(layer, table)}/run-*/_SUCCESS")
        return sorted((s.getModificationTime(), s.getPath().getParent().toString()) for s in done)

    def newest_run(self, layer: str, table: str) -> str | None:
        """The folder of the write that finished last, or None when nothing is stored yet."""
        runs = self._finished_runs(layer, table)
        return runs[-1][1] if runs else None

    def replaced_runs(self, layer: str, table: str, hours: float) -> list[str]:
        """Folders of a table that a later write replaced at least so many hours ago.

        Give it more hours than any reader takes, and delete what it lists. The current folder never is.
        """
        runs = self._finished_runs(layer, table)
        limit = (time.time() - 3600 * hours) * 1000
        return [folder for (_, folder), (replaced, _) in zip(runs, runs[1:]) if replaced <= limit]

    def stored_schema(self, layer: str, table: str) -> T.StructType | None:
        run = self.newest_run(layer, table)
        return self.spark.read.format(self.fmt).load(run).schema if run else None

    def read(self, layer: str, table: str) -> DataFrame:
        name = self.table_name(layer, table)
        if not self.spark.catalog.tableExists(name) and (run := self.newest_run(layer, table)):
            self.create_databases((layer,))
            self.spark.catalog.createTable(name, path=run, source=self.fmt)
        return self.spark.table(name)

    def write(self, df: DataFrame, layer: str, table: str, allow_schema_change: bool = False) -> DataFrame:
        """Replace a table's content with ``df`` and return what was stored.

        A schema change is refused unless allowed. A write that fails leaves the table as it was.
        """
        name = self.table_name(layer, table)
        old = self.stored_schema(layer, table)
        changed = old is not None and not _same_columns(old, df.schema)
        if changed and not allow_schema_change:
            raise SchemaChangeError(f"{name}: refusing to change schema {old.simpleString()} to {df.schema.simpleString()}")
        run = f"{self.location(layer, table)}/run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        df.write.format(self.fmt).save(run)
        self.create_databases((layer,))
        if changed:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        stored = self.spark.read.format(self.fmt).load(run)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored.schema.fields)
        current = self.newest_run(layer, table)  # another write may have finished later
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING {self.fmt} LOCATION '{current}'")
        self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{current}'")
        self.spark.catalog.refreshTable(name)
        return stored

    def count(self, layer: str, table: str) -> int:
        return self.read(layer, table).count()


def _same_columns(a: T.StructType, b: T.StructType) -> bool:
    return [(f.name, f.dataType) for f in a.fields] == [(f.name, f.dataType) for f in b.fields]
