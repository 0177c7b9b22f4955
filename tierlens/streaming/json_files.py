"""Streaming job that ingests and analyzes new replays from a landing directory of raw JSON files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tierlens.distributed.joins import prepare_join_side
from tierlens.distributed.ordered import first_per_group
from tierlens.distributed.positions import POSITION, rows_at, with_positions
from tierlens.distributed.staging import scratch_scope, stage_table
from tierlens.distributed.threads import run_concurrently
from tierlens.models.scoring import Models
from tierlens.operators.annotation import document_summaries
from tierlens.operators.fetches import classify_fetches, decode_bodies
from tierlens.operators.raw_analysis import ANALYZED, analyze_bodies
from tierlens.sources import folders
from tierlens.sources.documents import ANNOTATIONS, listed_json_files
from tierlens.sources.publishing import publish
from tierlens.sources.replay_store import ReplayStore
from tierlens.streaming.runner import checkpointed_writer, read_landing_stream

KNOWN = "known"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_LINE_KEY = ["link", "fetch_id"]
_SOURCE_COLUMNS = ["link AS file", "fetch_id AS line"]
_ARRIVAL_SCHEMA = "file string, line long, arrived_at timestamp, digest string, outcome string, replay_id string"
_QUARANTINE_SCHEMA = (
    "file string, line long, outcome string, replay_id string, body string"
)


def _write_batch(
    arrivals: DataFrame,
    unseen: DataFrame,
    models: Models,
    population: DataFrame,
    folder: str,
) -> None:
    results = stage_table(analyze_bodies(unseen, models, population), "results")
    is_analyzed = F.col("outcome") == ANALYZED
    arrivals = arrivals.withColumnRenamed("id", "replay_id")
    invalid_records = results.filter(~is_analyzed).union(
        arrivals.filter("replay_id IS NULL").select(results.columns)
    )
    quarantine = invalid_records.selectExpr(
        *_SOURCE_COLUMNS, "outcome", "replay_id", "body"
    )
    arrival_log = (
        arrivals.select(
            *_LINE_KEY,
            "fetched_at",
            F.sha2("body", 256).alias("digest"),
            "outcome",
            "replay_id",
        )
        .join(
            results.select(*_LINE_KEY, F.col("outcome").alias("result")),
            _LINE_KEY,
            "left",
        )
        .withColumn(
            "outcome",
            F.coalesce("result", F.when(F.isnotnull("replay_id"), KNOWN), "outcome"),
        )
        .selectExpr(
            *_SOURCE_COLUMNS,
            "fetched_at AS arrived_at",
            "digest",
            "outcome",
            "replay_id",
        )
    )
    run_concurrently(
        arrivals.sparkSession,
        [
            lambda: results.filter(is_analyzed)
            .select("body")
            .write.text(f"{folder}/documents"),
            lambda: quarantine.write.parquet(f"{folder}/quarantine"),
            lambda: arrival_log.write.parquet(f"{folder}/arrivals"),
        ],
    )


def json_file_stream(
    landing_path: str,
    store: ReplayStore,
    models: Models,
    population: DataFrame,
    folder: str,
    max_files: int | None = None,
) -> DataStreamWriter:
    """Store and analyze each new replay in the files that arrive under `landing_path`, exactly once.

    Files are read with `listed_json_files`. Replays are deduplicated by id, keeping the record from the oldest
    file and breaking ties by path and line. Each batch writes a directory with the annotated `documents`, a
    `quarantine` of records that are malformed, missing an id or rejected, and an `arrivals` log of all outcomes.

    That directory is published before the batch is merged into the store. A retried batch has therefore either
    committed nothing, or already has its output and only needs the merge.
    """
    spark = store.spark

    def process_batch(files: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            documents = listed_json_files(spark, [path for (path,) in files.collect()])
            arrivals = with_positions(
                stage_table(classify_fetches(documents), "arrivals")
            )
            candidates = arrivals.filter("id IS NOT NULL").select(
                "id", "fetched_at", *_LINE_KEY, *POSITION
            )
            unseen = rows_at(
                arrivals,
                store.unseen(
                    prepare_join_side(
                        first_per_group(candidates, ["id"], ["fetched_at", *_LINE_KEY])
                    )
                ),
            )
            if not folders.exists(spark, output_path := f"{folder}/batches/{batch_id}"):
                publish(
                    spark,
                    output_path,
                    partial(_write_batch, arrivals, unseen, models, population),
                )
            store.merge(unseen)

    # Use the stream only for file discovery. A batch read can split a large file across many tasks.
    files = read_landing_stream(
        spark, landing_path, _BINARY_FILE_SCHEMA, max_files, "binaryFile"
    ).select("path")
    return checkpointed_writer(files, folder).foreachBatch(process_batch)


def _list_output_paths(spark: SparkSession, folder: str, name: str) -> list[str]:
    batches = folders.children(spark, f"{folder}/batches")
    return [
        f"{folder}/batches/{batch}/{name}" for batch in batches if batch.isdecimal()
    ]


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the JSON `body` of every annotated document written so far."""
    return spark.read.text(_list_output_paths(spark, folder, "documents")).toDF("body")


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_QUARANTINE_SCHEMA).parquet(
        *_list_output_paths(spark, folder, "quarantine")
    )


def read_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_ARRIVAL_SCHEMA).parquet(
        *_list_output_paths(spark, folder, "arrivals")
    )


def build_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per distinct payload with its arrival count, first outcome and analysis summary."""
    first_outcome = F.min_by(
        F.struct("outcome", "replay_id"), F.col("outcome") == KNOWN
    )
    payloads = (
        read_arrivals(spark, folder)
        .groupBy("digest")
        .agg(F.count("*").alias("arrivals"), first_outcome.alias("first"))
    )
    payloads = payloads.select("digest", "arrivals", "first.*")
    annotated = decode_bodies(read_documents(spark, folder), ANNOTATIONS, keep=())
    summaries = document_summaries(annotated, F.lit(ANALYZED).alias("outcome"))
    joined = payloads.join(summaries, ["replay_id", "outcome"], "left")
    return joined.select(
        *payloads.columns, "winner", "match_tier", "best_slot", "tag_count"
    )
