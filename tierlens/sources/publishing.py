"""Publish output safely across reruns and crashes, without overwriting or deleting anything.

A step writes to a hidden staging directory next to its target and renames it on completion. On storage with
atomic renames, an existing target is therefore complete. Readers ignore the output of failed attempts.

A job that replaces its output on rerun writes all its tables to a new generation in its output directory. A small
commit file then makes that generation current. Readers call `resolve_path` first, so they see a consistent
snapshot of all tables from one completed run and can keep reading it while later runs commit.
"""

import json
import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tierlens.sources import folders
from tierlens.sources.ownership import record_written_files

_COMMITS_DIR = "_commits"
_GENERATION_PREFIX = "generation-"

# Directories that this process is writing to and that are not yet visible to readers.
_ACTIVE_STAGING_DIRS: set[str] = set()


@dataclass(frozen=True)
class CommitLog:
    """A directory of versioned JSON records, each committed atomically."""

    spark: SparkSession
    folder: str

    def path(self, version: int) -> str:
        return f"{self.folder}/{version:012}.json"

    def numbers(self) -> list[int]:
        stems = (
            name[:-5]
            for name in folders.children(self.spark, self.folder)
            if name.endswith(".json")
        )
        return [int(stem) for stem in stems if len(stem) == 12 and stem.isdecimal()]

    def last(self) -> int:
        """Return the latest version, or -1 if the log is empty."""
        return max(self.numbers(), default=-1)

    def read(self, version: int) -> dict:
        return json.loads(folders.read_text(self.spark, self.path(version)))

    def write(self, version: int, record: dict) -> None:
        temp_path = f"{self.folder}/{uuid.uuid4().hex}.draft"
        folders.write_text(self.spark, temp_path, json.dumps(record))
        record_written_files(self.spark, temp_path)
        if self.last() >= version:
            raise FileExistsError(
                f"another writer has committed to {self.folder} in the meantime"
            )
        folders.move(self.spark, temp_path, self.path(version))
        record_written_files(self.spark, self.path(version))


@contextmanager
def _track_staging_dir(folder: str) -> Iterator[str]:
    _ACTIVE_STAGING_DIRS.add(f"{folder}/")
    try:
        yield folder
    finally:
        _ACTIVE_STAGING_DIRS.remove(f"{folder}/")


def publish(spark: SparkSession, path: str, write: Callable[[str], object]) -> None:
    """Call `write` with a new staging directory, then rename it to `path`, which must not exist."""
    with _track_staging_dir(
        posixpath.join(posixpath.dirname(path), f"_attempt-{uuid.uuid4().hex}")
    ) as staging_dir:
        write(staging_dir)
    if folders.exists(spark, path):
        raise FileExistsError(
            f"{path} already exists; the new output is in {staging_dir}"
        )
    folders.move(spark, staging_dir, path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether Spark has finished writing a table at `path`."""
    return folders.exists(spark, f"{path}/_SUCCESS")


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Publish `df` as Parquet unless an earlier attempt succeeded, and return the table at `path`."""
    spark = df.sparkSession
    if is_complete(spark, path):
        # A stream commits its state only if the batch is evaluated, even when the batch is a retry.
        df.write.save(format="noop", mode="append")
    else:
        publish(spark, path, df.write.parquet)
    return spark.read.schema(df.schema).parquet(path)


def _claim_output_dir(spark: SparkSession, place: str, content: str) -> None:
    marker_path = f"{place}/_holds-{content}"
    if not folders.exists(spark, marker_path):
        if folders.children(spark, place):
            raise FileExistsError(
                f"{place} already exists and holds no {content}; name another folder"
            )
        folders.touch(spark, marker_path)


@contextmanager
def new_generation(spark: SparkSession, place: str, content: str) -> Iterator[str]:
    """Yield a new directory and commit it as the current generation of `place` if the block succeeds.

    The output directory `place` must be new, empty, or already hold the same type of `content`. A job nested in
    another job's staging directory writes there directly and is published with the outer job.
    """
    place = place.rstrip("/")
    if f"{place}/".startswith(tuple(_ACTIVE_STAGING_DIRS)):
        yield place
        return
    _claim_output_dir(spark, place, content)
    generation = f"{_GENERATION_PREFIX}{uuid.uuid4().hex}"
    commit_log = CommitLog(spark, f"{place}/{_COMMITS_DIR}")
    with _track_staging_dir(f"{place}/{generation}") as folder:
        yield folder
    commit_log.write(commit_log.last() + 1, {"generation": generation})


def resolve_path(
    spark: SparkSession, path: str, pinned: dict[str, str] | None = None
) -> str:
    """Resolve a job's output directory, or a path inside it, to its location in the current generation.

    Other paths are returned unchanged. Calls sharing a `pinned` dictionary see the same generation of each output.
    """
    pinned, (parent, name) = {} if pinned is None else pinned, posixpath.split(
        path.rstrip("/")
    )
    if not folders.exists(spark, path):
        resolved_parent = (
            resolve_path(spark, parent, pinned)
            if parent and not parent.endswith(":")
            else parent
        )
        return path if resolved_parent == parent else f"{resolved_parent}/{name}"
    qualified_path = folders.qualify_path(spark, path)
    commit_log = CommitLog(spark, posixpath.join(path, _COMMITS_DIR))
    if (
        qualified_path not in pinned
        and folders.is_folder(spark, qualified_path)
        and (version := commit_log.last()) >= 0
    ):
        pinned[qualified_path] = commit_log.read(version)["generation"]
    return (
        f"{path.rstrip('/')}/{pinned[qualified_path]}"
        if qualified_path in pinned
        else path
    )


def list_inactive_generations(spark: SparkSession, place: str) -> dict[str, str]:
    """Map each non-current generation directory in `place` to its status, `replaced` or `unfinished`.

    An unfinished generation belongs to a run that failed or is still writing.
    """
    commit_log = CommitLog(spark, f"{place}/{_COMMITS_DIR}")
    committed = [
        commit_log.read(version)["generation"] for version in commit_log.numbers()
    ]
    return {
        f"{place}/{name}": "replaced" if name in committed else "unfinished"
        for name in folders.children(spark, place)
        if name.startswith(_GENERATION_PREFIX) and name not in committed[-1:]
    }
