"""Intermediate tables in the folder that all executors share.

A table written there survives lost executors and cuts the plan's lineage. The folder is the one the
cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

_SETTING = "spark.checkpoint.dir"


@cache
def _local_folder(application: str) -> str:
    return tempfile.mkdtemp(prefix="brewbooks-")


def shared_folder(spark: SparkSession) -> str:
    """The shared folder. A local session without the setting gets a temporary folder of its own;
    a cluster without it is an error, because executors could not see each other's files."""
    folder = spark.conf.get(_SETTING, None)
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
        raise ValueError(f"set {_SETTING} to a folder that every executor can reach")
    return _local_folder(spark.sparkContext.applicationId)


class Scratch:
    """Tables of one job. `drop` removes only tables that this object wrote."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{shared_folder(spark)}/{job}-{uuid.uuid4().hex}"
        self._paths: dict[int, str] = {}
        self._count = 0

    def path(self, name: str) -> str:
        self._count += 1
        return f"{self.root}/{self._count:03d}-{name}"

    def table(self, df: DataFrame, name: str) -> DataFrame:
        """Writes `df` and returns a reader of what was written."""
        path = self.path(name)
        df.write.parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(out)] = path
        return out

    def drop(self, df: DataFrame) -> None:
        path = self._paths.pop(id(df), None)
        if path:
            jvm_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            jvm_path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(jvm_path, True)
