"""Replay store maintenance: compact files and vacuum those the manifest no longer references."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tierlens.sources import folders
from tierlens.sources.ownership import delete_written_files
from tierlens.sources.replay_store import FILE_BYTES, ReplayStore, open_existing

# Match the names of a store's batches, index runs and manifests, and the paths of the files that make them up.
_MANAGED_NAME_PATTERN = re.compile(r"(batch=)?[0-9a-f]{32}(\.draft)?|\d{12}\.json")
_MANAGED_FILE_PATTERN = re.compile(
    r".*/(part-\d+-[0-9a-f-]{36}[^/]*\.parquet|_SUCCESS|[0-9a-f]{32}\.draft|\d{12}\.json)"
)


@dataclass(frozen=True)
class MaintenanceReport:
    """A store's file and byte counts before and after maintenance, and the unreferenced files left in place."""

    files_before: int
    bytes_before: int
    files_after: int
    bytes_after: int
    reclaimable: list[folders.FileInfo]

    def __str__(self) -> str:
        return (
            f"{self.files_before} files of {self.bytes_before} bytes before, "
            f"{self.files_after} files of {self.bytes_after} bytes after, of which "
            f"{len(self.reclaimable)} files of {sum(file.size for file in self.reclaimable)} bytes can be expired"
        )


def find_unreferenced_paths(store: ReplayStore) -> list[str]:
    """List a store's superseded batches, compacted index runs, old manifests and leftovers from failed merges."""
    return [
        f"{folder}/{name}"
        for folder, referenced in store.parts().items()
        for name in folders.children(store.spark, folder)
        if name not in referenced and _MANAGED_NAME_PATTERN.fullmatch(name)
    ]


def maintain_store(
    spark: SparkSession,
    path: str,
    keep_versions: Sequence[int] = (),
    file_bytes: int = FILE_BYTES,
) -> MaintenanceReport:
    """Compact and vacuum the store at `path`, retaining only the current version and `keep_versions`.

    Nothing is deleted until the new manifest is published, so the job is safe to interrupt and rerun. It
    must be the store's only writer, and queries that started before it must have finished.

    Unreferenced files are deleted only if this application wrote them, e.g. in a stream or scheduler that
    merges and then runs maintenance. Files from earlier applications are returned as `reclaimable`, to be
    expired with the storage system's own tools. The base table and unmanaged files are neither deleted nor listed.
    """
    store = open_existing(spark, path)
    before = folders.list_files(spark, path)
    store.compact(keep_versions, file_bytes)
    reclaimable = []
    for stale_path in find_unreferenced_paths(store):
        delete_written_files(spark, stale_path)
        reclaimable += [
            file
            for file in folders.list_files(spark, stale_path)
            if _MANAGED_FILE_PATTERN.fullmatch(file.path)
        ]
    after = folders.list_files(spark, path)
    return MaintenanceReport(
        len(before),
        sum(file.size for file in before),
        len(after),
        sum(file.size for file in after),
        reclaimable,
    )
