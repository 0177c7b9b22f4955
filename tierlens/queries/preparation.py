"""Queries that build the player table and the dataset splits and features derived from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.distributed.staging import new_scratch_path, write_and_read
from tierlens.domain import ROW_KEY, STRATUM_KEY
from tierlens.functions.arrays import array_count, array_sum, to_double_array
from tierlens.functions.matches import is_usable
from tierlens.operators import features, leakage, players, sampling
from tierlens.operators.players import deduplicate_player_rows, checksum_columns
from tierlens.plans import player_table, prepare, train
from tierlens.queries.corpus import create_store
from tierlens.schema import statistic_columns
from tierlens.sources.player_csv import explode_csv_lines
from tierlens.sources.tables import Tables
from tierlens.sources.versioned import SnapshotTable


def player_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the player table, and return each row's keys with checksums of its statistics."""
    rows = players.player_rows(Tables(spark, data_dir).spread("replays"))
    table = write_and_read(rows, new_scratch_path(spark, "players"))
    return table.select(
        *ROW_KEY,
        "id",
        "date",
        "playlist_id",
        "team",
        "tier",
        "mvp",
        "winner",
        *checksum_columns(table),
    )


def read_player_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the CSV exports, and return each line's status with checksums of the parsed row."""
    lines = explode_csv_lines(Tables(spark, data_dir).spread("player_csv_files"))
    table, quarantine = player_table.import_player_csv(
        lines, new_scratch_path(spark, "import")
    )
    valid_rows = table.select(
        "file_id",
        "line_no",
        F.lit("ok").alias("status"),
        *("id", "date", "playlist_id", "tier", "winner", "stats_demo_taken"),
        *checksum_columns(table),
    )
    return valid_rows.unionByName(
        quarantine.select("file_id", "line_no", "status"), allowMissingColumns=True
    )


def refresh_player_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append newly fetched replays to the player table, and return before and after row counts per stratum."""
    tables = Tables(spark, data_dir)
    store = create_store(tables)
    store.merge(tables["replay_fetches"])
    table = player_table.refresh_player_table(store, new_scratch_path(spark, "players"))
    return table.groupBy(STRATUM_KEY).agg(
        F.count_if(F.col("origin") == player_table.BASE).alias("rows_before"),
        F.count_if(F.col("origin") == player_table.FETCHED).alias("rows_added"),
        F.count("*").alias("rows_after"),
        F.count_distinct("player_id").alias("accounts"),
        F.coalesce(F.sum("stats_core_goals"), F.lit(0)).alias("goals"),
    )


def stratum_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which strata are large enough for both a population sample and a test sample."""
    quotas = sampling.stratum_quotas(
        deduplicate_player_rows(Tables(spark, data_dir)["replays"], [])
    )
    return quotas.withColumnRenamed("population_quota", "quota").drop("test_quota")


def split_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of the three splits by tier and playlist."""
    quotas = sampling.stratum_quotas(
        deduplicate_player_rows(Tables(spark, data_dir)["replays"], [])
    )
    return sampling.split_distribution(quotas)


def prepare_player_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation job, and return the split assigned to each player row."""
    replays = Tables(spark, data_dir).spread("replays")
    splits = prepare.prepare_splits(replays, new_scratch_path(spark, "splits"))
    return splits.select("id", "replay_id", "player_id", *STRATUM_KEY, "split")


def exclude_sampled_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player rows eligible for training: those in neither the population sample nor the test set."""
    tables = Tables(spark, data_dir)
    rows = players.player_rows(tables["replays"], [])
    remaining = sampling.exclude_sampled(
        rows, tables["population"], tables["test_rows"]
    )
    return remaining.select(*ROW_KEY, "id", *STRATUM_KEY)


def audit_split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which test players share a match or an account with the training rows."""
    tables = Tables(spark, data_dir)
    return leakage.detect_split_leakage(
        tables["replays"], tables["test_rows"], tables["population"]
    )


def top_up_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top up undersized population cohorts from the corpus, and count the rows added to each."""
    tables = Tables(spark, data_dir)
    output_table = SnapshotTable(spark, new_scratch_path(spark, "population"))
    return prepare.top_up_population(
        tables["replays"], tables["population"], tables["test_rows"], output_table
    )


def holdout_by_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each playlist 75/25, keeping all players of a replay in the same split."""
    replays = sampling.holdout_split(
        Tables(spark, data_dir)["replays"].filter(is_usable()), ["id"]
    )
    split_label = F.when(F.col("held_out"), "holdout").otherwise("fit")
    return players.player_rows(replays, [], ["held_out"]).select(
        *ROW_KEY, *STRATUM_KEY, split_label.alias("side")
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each statistic is missing per playlist, and whether training drops it."""
    rows = players.player_rows(Tables(spark, data_dir)["replays"])
    return features.null_profile(features.null_counts(rows), statistic_columns(rows))


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training matrix, and return each row's label with the count and sum of its features."""
    rows = players.player_rows(Tables(spark, data_dir).spread("replays"))
    matrix = train.write_training_matrix(rows, new_scratch_path(spark, "matrix"))
    feature_values = to_double_array(
        [*features.MATCH_FEATURES, *statistic_columns(matrix)]
    )
    return matrix.select(
        *ROW_KEY,
        *STRATUM_KEY,
        "filled",
        array_count(feature_values).alias("feature_count"),
        array_sum(feature_values).alias("feature_sum"),
    )
