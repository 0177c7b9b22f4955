"""Helpers for reading input streams and for running and backfilling streaming jobs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tierlens.distributed.staging import new_scratch_path
from tierlens.schema import REPLAY
from tierlens.sources import folders

Writers = DataStreamWriter | Sequence[DataStreamWriter]


def read_landing_stream(
    spark: SparkSession,
    landing_path: str,
    schema: StructType | str = REPLAY,
    max_files: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream the files that arrive under `landing_path`, at most `max_files` per micro-batch."""
    # By default Spark would ignore a file that is a week older than the newest one it has seen.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(landing_path, file_format)


def checkpointed_writer(
    stream: DataFrame, folder: str, name: str = "main"
) -> DataStreamWriter:
    return stream.writeStream.option(
        "checkpointLocation", f"{folder}/checkpoints/{name}"
    )


def run_available_now(writers: Writers) -> None:
    """Resume a job from its checkpoint, process all available data, and stop."""
    queries = []
    try:
        for writer in [writers] if isinstance(writers, DataStreamWriter) else writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def backfill(
    job: Callable[..., Writers], *tables: DataFrame, deliveries: int = 3
) -> None:
    """Run a streaming job over static tables, passing it one stream per table.

    Each table is hash-partitioned on its first column. The partitions are moved to the landing directory
    one at a time, and the job stops and resumes in between, as it does when run on a schedule.
    """
    spark = tables[0].sparkSession
    scratch_paths = [new_scratch_path(spark, "backfill") for _ in tables]
    for table, path in zip(tables, scratch_paths):
        partition_id = F.pmod(F.xxhash64(table.columns[0]), F.lit(deliveries))
        table.withColumn("delivery", partition_id).write.parquet(
            f"{path}/waiting", partitionBy="delivery"
        )
        folders.create(spark, f"{path}/landing")
        if table.isEmpty():
            table.write.parquet(f"{path}/landing/empty")

    streams = [
        read_landing_stream(spark, f"{path}/landing", table.schema)
        for table, path in zip(tables, scratch_paths)
    ]
    writers = job(*streams)
    for partition_id in range(deliveries):
        for path in scratch_paths:
            pending_path = f"{path}/waiting/delivery={partition_id}"
            if folders.exists(spark, pending_path):
                folders.move(spark, pending_path, f"{path}/landing/{partition_id}")
        run_available_now(writers)
