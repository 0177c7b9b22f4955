"""Jobs that write and incrementally refresh the flattened player table."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tierlens.distributed.joins import lookup
from tierlens.distributed.staging import cached, write_and_read
from tierlens.distributed.threads import run_concurrently
from tierlens.operators.players import player_rows
from tierlens.schema import TEXT
from tierlens.sources import folders
from tierlens.sources.player_csv import (
    filter_invalid_lines,
    validate_lines,
    parse_valid_lines,
)
from tierlens.sources.publishing import is_complete, publish
from tierlens.sources.replay_store import ReplayStore
from tierlens.sources.tables import spread

BASE, FETCHED = "base", "fetched"


def import_player_csv(lines: DataFrame, folder: str) -> list[DataFrame]:
    """Write valid CSV lines to `players` and invalid lines to `quarantine`, and return both tables."""
    with cached(validate_lines(lines)) as validated:
        return run_concurrently(
            lines.sparkSession,
            [
                lambda: write_and_read(
                    parse_valid_lines(validated), f"{folder}/players"
                ),
                lambda: write_and_read(
                    filter_invalid_lines(validated), f"{folder}/quarantine"
                ),
            ],
        )


def refresh_player_table(store: ReplayStore, path: str) -> DataFrame:
    """Incrementally refresh the player table at `path` from the store, and return it.

    The store's base rows are written once, to the `origin=base` partition. After that, only added replays
    that are missing from the table are flattened and appended. All rows of a replay go to the same file,
    so an interrupted refresh never leaves a replay partially written. A statistic added to the store's
    schema becomes a new column that is null in existing rows; other readers need `mergeSchema`.
    """
    spark = store.spark
    base_path = f"{path}/origin={BASE}"
    fetched_path = f"{path}/origin={FETCHED}"
    if store.base is not None and not is_complete(spark, base_path):
        publish(spark, base_path, player_rows(spread(store.base)).write.parquet)

    folders.create(spark, fetched_path)
    added = store.added()
    existing_ids = (
        spark.read.schema("replay_id string").parquet(fetched_path).toDF("id")
    )
    pending_ids = added.select("id").join(existing_ids, "id", "left_anti")
    player_rows(lookup(added, pending_ids, ["id"], "left_semi")).write.parquet(
        fetched_path, mode="append"
    )
    return spark.read.schema(
        StructType([*player_rows(added).schema]).add("origin", TEXT)
    ).parquet(path)
