"""Staging of intermediate results on shared storage, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tierlens.sources import folders

# Scratch directories and checkpoints created in the innermost active scope.
_SCOPED_SCRATCH_PATHS: ContextVar[list[str]] = ContextVar("made_in_scope")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tierlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch tables and checkpoints created inside the block.

    Write job output to a permanent path inside the block, since DataFrames built there may depend on scratch data.
    """
    token = _SCOPED_SCRATCH_PATHS.set(scratch_paths := [])
    try:
        yield
    finally:
        _SCOPED_SCRATCH_PATHS.reset(token)
        for path in scratch_paths:
            folders.remove(spark, path, recursive=True)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    path = f"{get_checkpoint_dir(spark)}/tierlens/{prefix}-{uuid.uuid4().hex}"
    _SCOPED_SCRATCH_PATHS.get([]).append(path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute `rows` once and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if (scratch_paths := _SCOPED_SCRATCH_PATHS.get(None)) is not None:
        scratch_paths.append(
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed_df


def write_and_read(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write `rows` as Parquet to `path`, which must not exist, and read it back."""
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage_table(
    rows: DataFrame, prefix: str, partition_by: str | None = None
) -> DataFrame:
    """Materialize `rows` as a scratch Parquet table, which gives Spark size statistics and allows column pruning."""
    return write_and_read(
        rows, new_scratch_path(rows.sparkSession, prefix), partition_by
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within the block and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
