import json

import pytest

from tests.building import (
    make_peer,
    make_player,
    replay,
    collect_sorted_rows,
    make_speed_models,
    table,
)
from tierlens.operators.analysis import (
    analyze_replays,
    explode_players,
    score_replays,
    explode_tags,
)
from tierlens.operators.percentiles import cohort_percentiles
from tierlens.operators.players import player_rows
from tierlens.plans.retag import retag_with_corpus_peers
from tierlens.schema import PLAYER_TABLE, REPLAY, REQUEST
from tierlens.sources.publishing import resolve_path
from tierlens.sources.versioned import SnapshotTable

EXAMPLE_MATCH = replay(
    "worked",
    [
        make_player("a", 2.5, 3, 0, 0, 363, core_mvp=True),
        make_player("b", 6.5, 1, 0, 1, 168),
    ],
    [make_player("c", 7.0, 2, 0, 0, 266), make_player("d", 3.0, 0, 0, 1, 124)],
    score=(4, 2),
    tier=1,
)

EDGE_CASE_MATCHES = [
    replay(
        "three gaps",
        [make_player("a", 10, None, None, None)],
        [make_player("b", 22, None, None, None, None)],
    ),
    replay("smurf", [make_player("a", 15)], [make_player("b", 16)]),
    replay("cut", [make_player("a", 10, goals=1)], [make_player("b", 10, goals=2)]),
    replay("no peers", [make_player("a", 20)], [], tier=20),
    replay(
        "tie",
        [make_player("a", 9, score=None), make_player("b", 9)],
        [make_player("c", 9), make_player("d", 8, score=999)],
    ),
    replay("nobody", [make_player("a", stats=None)], [make_player("b", stats=None)]),
]


@pytest.fixture(scope="module")
def population(spark):
    peer_stats = [
        (1, *values)
        for values in zip([0, 0, 1, 1, 2], [0, 1, 1, 2, 3], [0, 0, 0, 0, 1])
    ]
    peer_stats += [(10, goals, 5, 5) for goals in [0] * 16 + [2] * 3]
    peers = (
        make_peer(
            i,
            tier,
            stats_core_goals=goals,
            stats_core_saves=saves,
            stats_core_assists=assists,
        )
        for i, (tier, goals, saves, assists) in enumerate(peer_stats)
    )
    return table(spark, peers, PLAYER_TABLE)


@pytest.fixture(scope="module")
def results(spark, population):
    """Return the analyzed player rows, keyed by replay ID and ordered by slot."""
    analyzed_df = analyze_replays(
        table(spark, [EXAMPLE_MATCH, *EDGE_CASE_MATCHES]),
        make_speed_models(),
        population,
    )
    players_by_replay = {}
    for row in explode_players(analyzed_df).orderBy("slot").collect():
        players_by_replay.setdefault(row.replay_id, []).append(row)
    return players_by_replay


def get_tag_names(players):
    return [[tag.name for tag in player.tags] for player in players]


def test_example_match_tiers_and_tags(results):
    players = results["worked"]
    assert [player.predicted_tier for player in players] == [2, 6, 7, 3]
    assert {player.match_tier for player in players} == {4}
    assert get_tag_names(players) == [
        ["MVP", "Winner", "Striker"],
        ["Winner", "Playmaker"],
        ["Smurf ?", "Striker", "Analyzer MVP"],
        ["Playmaker"],
    ]
    assert [tag.description for tag in players[2].tags] == [
        "6 tiers predicted above the real rank!",
        "This player scored 2 goals!",
        "Best player by analyzer!",
    ]


def test_example_match_percentiles(spark, population, either_size):
    players_df = player_rows(table(spark, [EXAMPLE_MATCH]))
    percentiles_df = cohort_percentiles(
        players_df, population, {"pct": "stats_core_goals"}
    )
    assert [
        pct for _, pct in collect_sorted_rows(percentiles_df, "slot", "pct")
    ] == pytest.approx([1, 2 / 3, 11 / 12, 1 / 3])


def test_player_with_four_missing_features_gets_no_tier_or_tags(results):
    scored, unscored = results["three gaps"]
    assert (
        scored.missing,
        scored.predicted_tier,
        scored.is_best,
        scored.match_tier,
    ) == (3, 10, True, 10)
    assert (unscored.missing, unscored.predicted_tier, unscored.tags) == (4, None, [])


def test_missing_feature_limit_can_be_disabled(spark):
    scored_df = score_replays(
        table(spark, EDGE_CASE_MATCHES[:1]), make_speed_models(), max_missing=None
    )
    assert collect_sorted_rows(explode_players(scored_df), "predicted_tier") == [
        (10,),
        (22,),
    ]


def test_smurf_tag_requires_prediction_more_than_five_tiers_above_rank(results):
    assert ["Smurf ?" in tags for tags in get_tag_names(results["smurf"])] == [
        False,
        True,
    ]


def test_percentile_equal_to_threshold_gets_no_role_tag(results):
    assert ["Striker" in tags for tags in get_tag_names(results["cut"])] == [
        False,
        True,
    ]


def test_empty_cohort_assigns_all_role_tags(results):
    assert get_tag_names(results["no peers"]) == [
        ["Winner", "Striker", "Goalkeaper", "Playmaker", "Analyzer MVP"]
    ]


def test_best_player_ties_are_broken_by_score_then_lowest_slot(results):
    assert [player.is_best for player in results["tie"]] == [False, True, False, False]


def test_match_without_predictions_has_no_best_player_or_match_tier(results):
    assert {(player.is_best, player.match_tier) for player in results["nobody"]} == {
        (False, None)
    }


def test_retagging_preserves_tag_order_and_is_idempotent(spark, population, tmp_path):
    mvp_player = make_player("star", 2, goals=2, saves=1, assists=1, core_mvp=True)
    opponents = [make_player(str(i), goals=5) for i in range(7)]
    replays_df = table(spark, [replay("m", [mvp_player], opponents, tier=1)])
    scored_df = score_replays(replays_df, make_speed_models())
    tags_table = SnapshotTable(spark, str(tmp_path))
    tags_table.write(
        explode_tags(analyze_replays(replays_df, make_speed_models(), population))
    )

    changes_df = retag_with_corpus_peers(tags_table, scored_df, population).filter(
        "slot = 0"
    )
    assert collect_sorted_rows(changes_df, "tag", "action") == [
        ("Goalkeaper", "insert"),
        ("Striker", "delete"),
    ]
    expected_tags = ["MVP", "Winner", "Goalkeaper", "Playmaker", "Analyzer MVP"]
    assert collect_sorted_rows(tags_table.read(), "position", "tag") == list(
        enumerate(expected_tags, start=1)
    )
    assert retag_with_corpus_peers(tags_table, scored_df, population).isEmpty()
    assert tags_table.latest() == 1
