"""Streaming jobs, each backfilled from a stored table in several batches with a restart between batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.distributed.staging import new_scratch_path
from tierlens.domain import STRATUM_KEY, TEAMS
from tierlens.operators.annotation import document_summaries
from tierlens.queries.corpus import create_store, list_store_replays
from tierlens.sources.documents import read_annotations
from tierlens.sources.tables import Tables
from tierlens.streaming import analysis, downloads, players
from tierlens.streaming.runner import backfill

# A backfill copies its source table, so each job's input is pruned to the fields it reads.
_NAME_FIELDS = [
    "id",
    "date",
    "playlist_id",
    *(f"{team}.players.name" for team in TEAMS),
]
_PLAYER_FIELDS = [
    *_NAME_FIELDS,
    "duration",
    "min_rank.tier",
    *(f"{team}.stats.core.goals" for team in TEAMS),
    *(
        f"{team}.players.{field}"
        for team in TEAMS
        for field in ("id", "start_time", "end_time", "mvp", "stats")
    ),
]


def ingest_replay_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream fetches into the replay store and list the stored replays."""
    tables = Tables(spark, data_dir)
    folder = new_scratch_path(spark, "ingest")
    store = create_store(tables)
    backfill(
        partial(downloads.ingest_stream, store=store, folder=folder),
        tables["replay_fetches"],
    )
    return list_store_replays(store)


def stream_fetch_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetches and failures per one-hour sliding window and compare usage with the hourly budget."""
    folder = new_scratch_path(spark, "fetch-rate")
    fetches = Tables(spark, data_dir)["replay_fetches"].drop("body")
    backfill(partial(downloads.fetch_rate_stream, folder=folder), fetches)
    return downloads.fetch_rate_table(spark, folder).read()


def stream_hit_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency from each search hit to its fetches within the following hour."""
    tables = Tables(spark, data_dir)
    folder = new_scratch_path(spark, "deliveries")
    logs = tables["search_pages"], tables["replay_fetches"].drop("body")
    backfill(partial(downloads.deliveries_stream, folder=folder), *logs)
    return downloads.read_deliveries(spark, folder)


def analyze_replay_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyze the replay stream and summarize the output for each replay."""
    tables = Tables(spark, data_dir)
    folder = new_scratch_path(spark, "analysis")
    job = partial(
        analysis.analyze_stream,
        models=tables.models(),
        population=tables["population"],
        folder=folder,
    )
    backfill(job, tables.spread("replays"))
    accepted = document_summaries(read_annotations(spark, f"{folder}/documents")).drop(
        "best_player_id"
    )
    rejected = spark.read.schema("id string, reason string").parquet(
        f"{folder}/rejected"
    )
    return rejected.select(F.col("id").alias("replay_id"), "reason").unionByName(
        accepted, allowMissingColumns=True
    )


def stream_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the replays and return the final confusion counts of actual versus predicted tiers."""
    tables = Tables(spark, data_dir)
    folder = new_scratch_path(spark, "confusion")
    job = partial(analysis.confusion_stream, models=tables.models(), folder=folder)
    backfill(job, tables.replay_fields(_PLAYER_FIELDS))
    return analysis.confusion_table(spark, folder).read()


def stream_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the request stream and count response statuses by hour and endpoint."""
    tables = Tables(spark, data_dir)
    folder = new_scratch_path(spark, "requests")
    job = partial(
        analysis.request_stream,
        replays=tables["replays"],
        playlists=tables.models(),
        folder=folder,
    )
    backfill(job, tables["analysis_requests"])
    return analysis.outcome_table(spark, folder).read()


def stream_latest_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest replay for each player name as replays arrive."""
    folder = new_scratch_path(spark, "latest")
    replays = Tables(spark, data_dir).replay_fields(_NAME_FIELDS)
    backfill(partial(players.latest_replay_stream, folder=folder), replays)
    return players.latest_replay_table(spark, folder).read()


def stream_population_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the reference population as replays arrive and return the final sample."""
    folder = new_scratch_path(spark, "population")
    replays = Tables(spark, data_dir).replay_fields(_PLAYER_FIELDS)
    backfill(partial(players.population_stream, folder=folder), replays)
    return players.read_population(spark, folder).select(
        "id", "replay_id", "player_id", *STRATUM_KEY
    )


def stream_play_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each account's consecutive matches from the replay stream and return the final sessions."""
    tables = Tables(spark, data_dir)
    folder = new_scratch_path(spark, "sessions")
    job = partial(players.sessions_stream, models=tables.models(), folder=folder)
    backfill(job, tables.replay_fields(_PLAYER_FIELDS))
    return players.read_sessions(spark, folder)
