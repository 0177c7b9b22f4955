import math

import pytest
from pyspark.sql import functions as F

from tests.building import make_player, replay, collect_sorted_rows, table
from tierlens.operators.players import (
    deduplicate_player_rows,
    filter_segment,
    player_rows,
)
from tierlens.schema import PLAYER_TABLE


def test_player_rows_match_player_table_schema_plus_slot(spark):
    players = player_rows(table(spark, [replay("m")]))
    assert players.drop("slot").schema.simpleString() == PLAYER_TABLE.simpleString()


def test_slots_are_numbered_blue_then_orange(spark):
    match = replay(
        "m",
        ["a", make_player("b", math.nan, mvp=True, rank={"tier": 3})],
        ["c"],
        (2, 2),
        tier=7,
    )
    columns = [
        "slot",
        "id",
        "team",
        "tier",
        "mvp",
        "winner",
        "stats_movement_avg_speed",
    ]
    assert collect_sorted_rows(player_rows(table(spark, [match])), *columns) == [
        (0, "m.pc.a", "blue", 7, False, False, 1.0),
        (1, "m.pc.b", "blue", 7, True, False, None),
        (2, "m.pc.c", "orange", 7, False, True, 1.0),
    ]


def test_new_statistic_is_flattened_into_column(spark):
    replays = table(spark, [replay("m")])
    for team in ("blue", "orange"):
        players = F.transform(
            f"{team}.players",
            lambda player: player.withField("stats.demo.dodged", F.lit(5)),
        )
        replays = replays.withColumn(team, F.col(team).withField("players", players))
    assert collect_sorted_rows(player_rows(replays), "stats_demo_dodged") == [
        (5,),
        (5,),
    ]


@pytest.mark.parametrize("clashing", [[], [replay("m.pc", ["z", "y", "x", "b"], [])]])
def test_deduplication_keeps_lowest_slot_per_id(spark, clashing):
    replays = table(spark, [replay("m", ["a", "a"], ["pc.b", "a"]), *clashing])
    deduplicated = deduplicate_player_rows(replays, []).filter(
        "id IN ('m.pc.a', 'm.pc.pc.b')"
    )
    assert collect_sorted_rows(deduplicated, "id", "replay_id", "slot") == [
        ("m.pc.a", "m", 0),
        ("m.pc.pc.b", "m", 2),
    ]


def test_segments_filter_by_playlist_and_tier(spark):
    replays = [
        replay("kept", tier=3),
        replay("tier", tier=4),
        replay("mode", tier=3, playlist_id="private"),
    ]
    segment = filter_segment(
        player_rows(table(spark, replays), []), ["ranked-doubles"], 3
    )
    assert set(collect_sorted_rows(segment, "replay_id")) == {("kept",)}
