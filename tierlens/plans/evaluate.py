"""Evaluation job that analyzes the replays of a test set and writes evaluation reports."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlens.distributed.joins import prepare_join_side
from tierlens.distributed.staging import materialize, write_and_read
from tierlens.distributed.threads import run_concurrently
from tierlens.models.scoring import Models
from tierlens.operators.analysis import explode_players, score_replays, tag_replays
from tierlens.operators.evaluation import (
    confusion_counts,
    outcome_counts,
    tag_frequency,
    tier_accuracy,
)
from tierlens.operators.players import filter_segment
from tierlens.operators.profiles import playlist_counts

EVALUATED_PLAYLISTS = ("ranked-doubles",)


@dataclass(frozen=True)
class Evaluation:
    """Reports written by the evaluation job. `tag_frequency` is None unless a population was given."""

    test_rows: DataFrame
    accuracy: DataFrame
    confusion: DataFrame
    playlist_confusion: DataFrame
    tag_frequency: DataFrame | None = None


def score_test_replays(
    test_rows: DataFrame,
    replays: DataFrame,
    models: Models,
    population: DataFrame | None = None,
) -> DataFrame:
    """Score all players in the replays referenced by `test_rows`, and tag them if `population` is given.

    Each replay is analyzed once. A player's `weight` is the number of test rows referencing the replay.
    Missing and rejected replays are dropped.
    """
    weights = prepare_join_side(
        test_rows.groupBy(F.col("replay_id").alias("id")).agg(
            F.count("*").alias("weight")
        )
    )
    analyzed = score_replays(weights.prefilter(replays, ["id"]), models)
    if population is not None:
        analyzed = tag_replays(analyzed, population)
    return explode_players(analyzed).join(
        weights.table.toDF("replay_id", "weight"), "replay_id"
    )


def evaluate_test_set(
    test_rows: DataFrame,
    replays: DataFrame,
    models: Models,
    folder: str,
    population: DataFrame | None = None,
    playlists: Sequence[str] | None = EVALUATED_PLAYLISTS,
    distinct: bool = False,
) -> Evaluation:
    """Evaluate the test rows in `playlists` and write the `Evaluation` reports to `folder`.

    All players in a replay are counted once per test row that references it, or only once if
    `distinct` is True.
    """
    replay_ids = filter_segment(test_rows, playlists).select("replay_id")
    players = score_test_replays(
        replay_ids.distinct() if distinct else replay_ids, replays, models, population
    )
    outcomes = materialize(outcome_counts(players))
    reports = {
        "test_rows": playlist_counts(test_rows),
        "accuracy": tier_accuracy(outcomes),
        "confusion": confusion_counts(outcomes),
        "playlist_confusion": confusion_counts(outcomes, "playlist_id"),
    }
    if population is not None:
        reports["tag_frequency"] = tag_frequency(outcomes)
    write_tasks = [
        partial(write_and_read, report, f"{folder}/{name}")
        for name, report in reports.items()
    ]
    return Evaluation(*run_concurrently(replays.sparkSession, write_tasks))
