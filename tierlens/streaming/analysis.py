"""Streaming jobs that analyze replays and resolve analysis requests."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tierlens.distributed.staging import materialize, stage_table
from tierlens.domain import STRATUM_KEY
from tierlens.functions.times import utc_hour
from tierlens.models.scoring import Models
from tierlens.operators.analysis import (
    analyze_replays,
    explode_players,
    get_rejected_replays,
    score_replays,
)
from tierlens.operators.annotation import annotate_replays
from tierlens.operators.evaluation import prediction_pairs
from tierlens.operators.requests import build_replay_lookup, resolve_requests
from tierlens.sources.documents import DOCUMENT_FILES
from tierlens.sources.publishing import write_once
from tierlens.sources.versioned import SnapshotTable
from tierlens.streaming.runner import checkpointed_writer


def analyze_stream(
    replays: DataFrame, models: Models, population: DataFrame, folder: str
) -> list[DataStreamWriter]:
    """Write each incoming replay exactly once, to `documents` as annotated gzipped JSON or to `rejected`.

    Replays are analyzed independently, so the stream is stateless and reuses the batch plan.
    """
    documents = annotate_replays(analyze_replays(replays, models, population))
    rejected = get_rejected_replays(replays, models)
    sinks = [
        ("documents", "json", documents, DOCUMENT_FILES),
        ("rejected", "parquet", rejected, {}),
    ]
    return [
        checkpointed_writer(df, folder, name)
        .format(file_format)
        .options(path=f"{folder}/{name}", **options)
        for name, file_format, df, options in sinks
    ]


def confusion_table(spark: SparkSession, folder: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{folder}/counts")


def confusion_stream(
    replays: DataFrame, models: Models, folder: str
) -> DataStreamWriter:
    """Maintain a confusion matrix of actual vs. predicted tiers. It is small, so each batch rewrites it in full."""
    pairs = prediction_pairs(explode_players(score_replays(replays, models)))
    counts = pairs.groupBy(*STRATUM_KEY, "prediction").agg(F.count("*").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy(STRATUM_KEY))
    table = confusion_table(replays.sparkSession, folder)

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        table.write(batch.withColumn("share", share), batch_id)

    return (
        checkpointed_writer(counts, folder)
        .outputMode("complete")
        .foreachBatch(write_snapshot)
    )


def outcome_table(spark: SparkSession, folder: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{folder}/hourly")


def request_stream(
    requests: DataFrame, replays: DataFrame, playlists: Iterable[str], folder: str
) -> DataStreamWriter:
    """Write each request's status to `statuses` exactly once and maintain hourly outcome counts.

    The replays are read once into a lookup table of ids and names that every batch reuses.
    """
    replay_lookup = stage_table(build_replay_lookup(replays, playlists), "directory")
    table = outcome_table(requests.sparkSession, folder)
    group_keys = ["hour_start", "endpoint", "status"]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        resolved = resolve_requests(materialize(batch), replay_lookup)
        statuses = write_once(resolved, f"{folder}/statuses/batch={batch_id}")
        counts = statuses.withColumn("hour_start", utc_hour("requested_at")).select(
            *group_keys,
            F.lit(1).alias("requests"),
            F.col("requested_at").alias("last_requested_at"),
        )
        if batch_id > 0:
            counts = counts.unionByName(table.read(batch_id - 1))
        totals = counts.groupBy(group_keys).agg(
            F.sum("requests").alias("requests"),
            F.max("last_requested_at").alias("last_requested_at"),
        )
        table.write(totals, batch_id)

    return checkpointed_writer(
        requests.dropDuplicates(["request_id"]), folder
    ).foreachBatch(process_batch)
