import math
from collections import Counter
from pathlib import Path

import pytest

from tests.building import collect_sorted_rows, table
from tierlens.operators.sampling import assign_folds, holdout_split, stratified_sample
from tierlens.queries.preparation import holdout_by_match
from tierlens.schema import TEST_ROW
from tierlens.sources.publishing import resolve_path


@pytest.fixture
def players(spark):
    """Return player rows in playlists of size 1, 2, 4, ... 2048."""
    return spark.range(1, 4096).selectExpr(
        "string(id) AS id",
        "id AS number",
        "string(id div 2) AS replay_id",
        "string(length(bin(id))) AS playlist_id",
        "1 AS tier",
    )


def test_sample_has_exact_size_and_is_independent_of_partitioning(players):
    sampled = collect_sorted_rows(stratified_sample(players, 100), "playlist_id", "id")
    assert sorted(Counter(playlist for playlist, _ in sampled).values()) == [
        min(2**n, 100) for n in range(12)
    ]
    assert (
        collect_sorted_rows(
            stratified_sample(players.repartition(7), 100), "playlist_id", "id"
        )
        == sampled
    )
    assert (
        collect_sorted_rows(
            stratified_sample(players, 100, seed=1), "playlist_id", "id"
        )
        != sampled
    )


def test_sampling_is_uniform_across_row_order(players):
    largest_playlist = players.filter("playlist_id = '12'")
    for sampled in (
        stratified_sample(largest_playlist, 512),
        holdout_split(largest_playlist, ["id"]).filter("held_out"),
    ):
        quartile_counts = Counter(
            number // 512 for (number,) in collect_sorted_rows(sampled, "number")
        )
        assert all(90 < quartile_counts[quartile] < 166 for quartile in range(4, 8))


def test_holdout_is_one_quarter_rounded_up_and_independent_of_partitioning(
    players, either_size
):
    held_out = collect_sorted_rows(
        holdout_split(players, ["id"]).filter("held_out"), "playlist_id", "id"
    )
    sizes = Counter(playlist for playlist, _ in held_out)
    assert sorted(sizes.values()) == [math.ceil(2**n / 4) for n in range(12)]
    repartitioned_holdout = holdout_split(players.repartition(7), ["id"]).filter(
        "held_out"
    )
    assert collect_sorted_rows(repartitioned_holdout, "playlist_id", "id") == held_out


def test_holdout_by_match_assigns_each_replay_to_one_split(spark, odd):
    assignments = set(
        collect_sorted_rows(
            holdout_by_match(spark, odd.folder), "playlist_id", "replay_id", "side"
        )
    )
    assert len(assignments) == len({replay_id for _, replay_id, _ in assignments})
    holdout_counts = Counter(
        playlist for playlist, _, split in assignments if split == "holdout"
    )
    assert holdout_counts == {
        key: math.ceil(n / 4)
        for key, n in Counter(row[0] for row in assignments).items()
    }


def test_folds_are_balanced_and_grouped_by_replay(players):
    assignments = set(
        collect_sorted_rows(
            assign_folds(players.filter("playlist_id = '8'"), 3), "replay_id", "fold"
        )
    )
    assert Counter(fold for _, fold in assignments) == {0: 22, 1: 21, 2: 21}
