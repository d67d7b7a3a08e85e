import os
from types import SimpleNamespace

import pytest

from brewbooks.llm.scratch import Scratch, shared_folder


def _session(master, **settings):
    context = SimpleNamespace(master=master, applicationId="app-1")
    return SimpleNamespace(conf=SimpleNamespace(get=lambda name, default: settings.get("folder", default)), sparkContext=context)


def test_the_clusters_folder_comes_first():
    assert shared_folder(_session("yarn", folder="hdfs://shared/")) == "hdfs://shared"
    local = shared_folder(_session("local[2]"))
    assert os.path.isdir(local) and shared_folder(_session("local[2]")) == local
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(_session("yarn"))


def test_only_own_tables_are_dropped(spark):
    scratch = Scratch(spark, "test")
    table, other = scratch.table(spark.range(3), "t"), spark.range(2)
    assert table.count() == 3
    scratch.drop(other)
    scratch.drop(table)
    assert other.count() == 2
    assert not os.listdir(scratch.root.removeprefix("file:")) or not os.path.exists(f"{scratch.root.removeprefix('file:')}/001-t")
