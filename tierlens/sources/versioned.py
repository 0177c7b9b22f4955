"""Versioned Parquet tables.

Each change is written to a new version directory and is committed once Spark marks that directory as
complete. Readers therefore never see partial writes, and retries are idempotent. Old versions are
not deleted; cleanup is left to the storage retention policy.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.distributed.ordered import first_per_group
from tierlens.sources import folders
from tierlens.sources.publishing import is_complete, write_once

_VERSION_PREFIX = "version="


@dataclass(frozen=True)
class SnapshotTable:
    """A table that stores each version as a full snapshot."""

    spark: SparkSession
    path: str

    def folder(self, version: int) -> str:
        return f"{self.path}/{_VERSION_PREFIX}{version}"

    def _numbers(self) -> list[int]:
        names = folders.children(self.spark, self.path)
        return [
            int(name.removeprefix(_VERSION_PREFIX))
            for name in names
            if name.startswith(_VERSION_PREFIX)
        ]

    def versions(self) -> Iterator[int]:
        """Yield the committed versions, newest first."""
        for version in sorted(self._numbers(), reverse=True):
            if is_complete(self.spark, self.folder(version)):
                yield version

    def latest(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return next(self.versions(), -1)

    def write(self, df: DataFrame, version: int | None = None) -> None:
        """Write `df` as `version` (by default the next one), unless that version is already committed."""
        version = max(self._numbers(), default=-1) + 1 if version is None else version
        write_once(df, self.folder(version))

    def read(self, version: int | None = None) -> DataFrame:
        version = self.latest() if version is None else version
        if version < 0:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return self.spark.read.parquet(self.folder(version))


@dataclass(frozen=True)
class UpsertTable:
    """A keyed merge-on-read table where each batch writes only its changed rows.

    Reads return the latest row per key. The table is compacted every `compact_every` batches to limit
    the number of directories that a read has to merge.
    """

    spark: SparkSession
    path: str
    keys: list[str]
    compact_every: int = 20

    @property
    def _changes(self) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.path}/changes")

    @property
    def _compacted(self) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.path}/compacted")

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        self._changes.write(df, batch_id)
        if batch_id - self._compacted.latest() >= self.compact_every:
            self._compacted.write(self.read(), batch_id)

    def read(self) -> DataFrame:
        base_version = self._compacted.latest()
        uncompacted_versions = takewhile(
            lambda version: version > base_version, self._changes.versions()
        )
        paths = [self._changes.folder(version) for version in uncompacted_versions]
        if base_version >= 0:
            paths.append(self._compacted.folder(base_version))
        if not paths:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        version = F.regexp_extract(
            "_metadata.file_path", rf"{_VERSION_PREFIX}(\d+)/[^/]+$", 1
        ).cast("long")
        df = self.spark.read.parquet(*paths).withColumn("version", version)
        return first_per_group(df, self.keys, [F.desc("version")]).drop("version")
