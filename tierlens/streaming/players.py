"""Streaming jobs that incrementally update player tables from replays arriving in any order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tierlens.distributed.ordered import first_per_group
from tierlens.domain import RANKED_PLAYLISTS, SEED
from tierlens.functions.times import period_number
from tierlens.models.scoring import Models
from tierlens.operators.analysis import score_replays, explode_players_with_time
from tierlens.operators.players import deduplicate_player_rows, filter_segment
from tierlens.operators.sampling import COHORT_SIZE, stratified_sample
from tierlens.operators.search import get_latest_replays
from tierlens.sources.versioned import SnapshotTable, UpsertTable
from tierlens.streaming.runner import checkpointed_writer

# A gap longer than this between two matches starts a new session.
SESSION_GAP_SECONDS = 30 * 60


def latest_replay_table(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(spark, f"{folder}/names", ["name"])


def latest_replay_stream(replays: DataFrame, folder: str) -> DataStreamWriter:
    """Upsert the latest match for each player name. A late upload never overwrites a newer match."""
    latest = get_latest_replays(replays, "playlist_id").drop("replay_count")
    table = latest_replay_table(replays.sparkSession, folder)
    return (
        checkpointed_writer(latest, folder)
        .outputMode("update")
        .foreachBatch(table.upsert)
    )


def _sample_table(spark: SparkSession, folder: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{folder}/sample")


def population_stream(
    replays: DataFrame, folder: str, cohort_size: int = COHORT_SIZE, seed: int = SEED
) -> DataStreamWriter:
    """Maintain a stratified sample of all players seen so far, identical to sampling them in a single batch."""
    sample_table = _sample_table(replays.sparkSession, folder)
    # The next batch also needs each row's slot, which is not in the population schema.
    state_table = SnapshotTable(replays.sparkSession, f"{folder}/state")

    def update_sample(batch: DataFrame, batch_id: int) -> None:
        candidates = filter_segment(deduplicate_player_rows(batch), RANKED_PLAYLISTS)
        sample = stratified_sample(candidates, cohort_size, seed).drop("position")
        if batch_id > 0:
            combined = sample.unionByName(state_table.read(batch_id - 1))
            deduplicated = first_per_group(combined, ["id"], ["slot", "replay_id"])
            sample = stratified_sample(deduplicated, cohort_size, seed).drop("position")
        state_table.write(sample, batch_id)
        sample_table.write(state_table.read(batch_id).drop("slot"), batch_id)

    return checkpointed_writer(replays, folder).foreachBatch(update_sample)


def read_population(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest sample, which has the population schema."""
    return _sample_table(spark, folder).read()


def _partial_session_table(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(spark, f"{folder}/stints", ["player_id", "period"])


def sessions_stream(
    replays: DataFrame, models: Models, folder: str
) -> DataStreamWriter:
    """Aggregate each account's matches into partial sessions, which `read_sessions` merges.

    A partial session covers an account's matches in one tumbling window as long as the session gap,
    so it never spans two sessions. A late upload updates a single partial session, even if it bridges
    two sessions, and a very active account is spread over many keys. Spark's session windows would
    have to drop late rows or re-emit every session with each batch.
    """
    period = period_number("match_time", SESSION_GAP_SECONDS).alias("period")
    players = explode_players_with_time(score_replays(replays, models)).filter(
        "match_time IS NOT NULL"
    )
    partial_sessions = players.groupBy("player_id", period).agg(
        F.min("match_time").alias("first_match"),
        F.max("match_time").alias("last_match"),
        F.count("*").alias("appearances"),
        F.count_if("winner").alias("wins"),
        F.count("predicted_tier").alias("predictions"),
        F.sum("predicted_tier").alias("predicted_sum"),
    )
    table = _partial_session_table(replays.sparkSession, folder)
    return (
        checkpointed_writer(partial_sessions, folder)
        .outputMode("update")
        .foreachBatch(table.upsert)
    )


def read_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per account and session. An account has at most 48 partial sessions a day, which limits skew."""
    player_window = Window.partitionBy("player_id").orderBy("period")
    gap_micros = F.unix_micros("first_match") - F.unix_micros(
        F.lag("last_match").over(player_window)
    )
    return (
        _partial_session_table(spark, folder)
        .read()
        .withColumn("opens", gap_micros > SESSION_GAP_SECONDS * 1_000_000)
        .withColumn("session", F.count_if("opens").over(player_window))
        .groupBy("player_id", "session")
        .agg(
            F.min("first_match").alias("first_match"),
            F.max("last_match").alias("last_match"),
            F.sum("appearances").alias("appearances"),
            F.sum("wins").alias("wins"),
            F.try_divide(F.sum("predicted_sum"), F.sum("predictions")).alias(
                "mean_predicted_tier"
            ),
        )
        .drop("session")
    )
