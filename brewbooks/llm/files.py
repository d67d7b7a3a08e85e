"""Files of the library's own formats, on any file system that Arrow reaches by URI."""

from __future__ import annotations

import pyarrow.fs as fs
from pyspark import TaskContext


def open_new(folder: str, kind: str):
    """A new file for the running task, and its name.

    The name holds the task attempt, so that a repeated or speculative attempt never touches another's
    file. Only names that a finished task reports belong to the data.
    """
    task = TaskContext.get()
    name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}.{kind}"
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    return system.open_output_stream(f"{path}/{name}", compression=None), name


def open_file(folder: str, name: str):
    system, path = fs.FileSystem.from_uri(folder)
    return system.open_input_file(f"{path}/{name}")
