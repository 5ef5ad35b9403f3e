"""Opening files of a shared folder from tasks, wherever the folder lies.

Paths are URIs or absolute local paths; pyarrow picks the file system, so the
same code serves a mounted folder, HDFS or an object store.
"""

from __future__ import annotations

import posixpath

from pyarrow import fs
from pyspark.sql import DataFrame


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def create(uri: str):
    """An output stream for a new file; missing parent folders are made."""
    system, path = _locate(uri)
    system.create_dir(posixpath.dirname(path), recursive=True)
    return system.open_output_stream(path)


def open_file(uri: str):
    """A file for reads at any position; it knows its ``size()``."""
    system, path = _locate(uri)
    return system.open_input_file(path)


def one_task_each(files: DataFrame) -> DataFrame:
    """A written list of files dealt out to as many tasks as it has rows.

    The list itself is tiny, so Spark would otherwise join its partitions and
    leave the reading of all files to one task.
    """
    return files.repartition(max(1, files.count()))
