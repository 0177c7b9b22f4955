"""Jobs that ingest fetched replays into the corpus."""

from pyspark.sql import DataFrame

from tierlens.distributed.staging import write_and_read
from tierlens.distributed.threads import run_concurrently
from tierlens.operators.collection import Grid, filter_grid_fetches
from tierlens.operators.fetches import (
    filter_invalid_fetches,
    decode_bodies,
    filter_valid_fetches,
)
from tierlens.sources.replay_store import ReplayStore


def collect_replays(
    searches: DataFrame, fetches: DataFrame, store: ReplayStore, grid: Grid = Grid()
) -> None:
    """Merge into the store all new replays that were listed by a search in `grid` and successfully fetched.

    Failed searches and fetches are skipped. The job is safe to rerun after an interruption.
    """
    store.merge(filter_grid_fetches(searches, fetches, grid))


def decode_documents(fetches: DataFrame, folder: str) -> list[DataFrame]:
    """Write decoded valid fetches to `documents` and invalid fetches to `quarantine`, and return both."""
    return run_concurrently(
        fetches.sparkSession,
        [
            lambda: write_and_read(
                decode_bodies(filter_valid_fetches(fetches)), f"{folder}/documents"
            ),
            lambda: write_and_read(
                filter_invalid_fetches(fetches), f"{folder}/quarantine"
            ),
        ],
    )
