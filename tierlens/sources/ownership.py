"""Track the files written by this run, which are the only files the library ever deletes.

Ownership is tracked in process memory. A path alone, whether it comes from a caller, a setting
or a manifest, never proves that the library owns a file. Files left by earlier runs are therefore only
listed, and expiring them is left to the storage system's own tools.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tierlens.sources import folders

_WRITTEN_FILES: dict[str, list[folders.FileInfo]] = {}


def record_written_files(spark: SparkSession, path: str) -> None:
    """Record the files at a `path` that this run has just created."""
    _WRITTEN_FILES[folders.qualify_path(spark, path)] = folders.list_files(spark, path)


@contextmanager
def own_folder(spark: SparkSession, parent: str, prefix: str = "") -> Iterator[str]:
    """Yield a unique path and record its files as written by this run on exit, even if the block raises."""
    folder = f"{parent}/{prefix}{uuid.uuid4().hex}"
    try:
        yield folder
    finally:
        record_written_files(spark, folder)


def delete_written_files(spark: SparkSession, path: str) -> None:
    """Delete the unmodified files that this run wrote at `path`, and any directories left empty as a result."""
    root = folders.qualify_path(spark, path)
    if root not in _WRITTEN_FILES:
        return
    parents = set()
    for file in set(_WRITTEN_FILES[root]) & set(folders.list_files(spark, root)):
        folders.remove(spark, parent := file.path)
        while parent != root:
            parents.add(parent := posixpath.dirname(parent))
    for parent in sorted(parents, reverse=True):
        if not folders.children(spark, parent):
            folders.remove(spark, parent)
    del _WRITTEN_FILES[root]
