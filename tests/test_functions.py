from datetime import UTC, datetime

from pyspark.sql import functions as F

from tests.building import replay, collect_sorted_rows, table
from tierlens.functions.matches import match_winner, rejection_reason, season_code
from tierlens.functions.numbers import format_percent, rank_label, round_tier
from tierlens.functions.times import parse_match_time, utc_month
from tierlens.schema import COUNT, INT, REAL, REPLAY, TEXT, prune_schema, struct


def evaluate(spark, column, data_type, values):
    df = table(spark, [{"x": value} for value in values], struct(x=data_type))
    return df.select(column).toArrow().column(0).to_pylist()


def test_tiers_round_half_to_even(spark):
    assert evaluate(spark, round_tier(F.col("x")), REAL, [2.5, 7.5, 7.4, None]) == [
        2,
        8,
        7,
        None,
    ]


def test_rank_labels_start_at_tier_one(spark):
    labels = evaluate(spark, rank_label(F.col("x")), INT, [0, 1, 22, 23, None])
    assert labels == [None, "bronze-1", "supersonic-legend", None, None]


def test_season_code_is_null_for_season_zero(spark):
    assert evaluate(spark, season_code(F.col("x")), COUNT, [14, 0, None]) == [
        "f14",
        None,
        None,
    ]


def test_percentages_round_half_up(spark):
    formatted = evaluate(spark, format_percent("x", "20000"), COUNT, [0, 1, 201, 20000])
    assert formatted == ["0.00%", "0.01%", "1.01%", "100.00%"]


def test_match_time_parses_offsets_and_defaults_to_utc(spark):
    dates = ["2024-03-05T10:00:00-06:00", "2024-03-05T16:00:00Z", "2024-03-05T16:00:00"]
    dates += ["2024-03-05T18:00:00.000+0200", "2024-03-05T17:00:00+01"]
    assert set(evaluate(spark, parse_match_time("x"), TEXT, dates)) == {
        datetime(2024, 3, 5, 16, tzinfo=UTC)
    }


def test_match_time_is_null_for_invalid_dates(spark):
    dates = [
        None,
        "",
        "now",
        "2024",
        "2024-03-05",
        "2024-02-30T10:00:00",
        "2024-03-05T10:00:00+99:00",
    ]
    assert set(evaluate(spark, parse_match_time("x"), TEXT, dates)) == {None}


def test_month_is_computed_in_utc(spark):
    dates = ["2024-03-31T23:30:00Z", "2024-03-31T20:00:00-06:00"]
    assert evaluate(spark, utc_month(parse_match_time("x")), TEXT, dates) == [
        "2024-03",
        "2024-04",
    ]


def test_match_winner_is_orange_on_draw(spark):
    replays = table(spark, [replay("won", score=(4, 2)), replay("drawn", score=(2, 2))])
    assert dict(collect_sorted_rows(replays, "id", match_winner())) == {
        "won": "blue",
        "drawn": "orange",
    }


def test_rejection_reason_returns_first_failed_check(spark):
    invalid_fields = {"blue": [None], "orange": [], "score": (None, 0), "tier": None}
    replays = table(
        spark,
        [
            replay("no_playlist", playlist_id=None, **invalid_fields),
            replay(
                "unsupported_playlist", playlist_id="ranked-doubles ", **invalid_fields
            ),
            replay("no_tier", **invalid_fields),
            replay("no_goals", [None], score=(None, 0)),
            replay("no_players", None, []),
            replay("no_player_id", None, [{"id": {"platform": "pc"}}]),
            replay(None, None, [{"id": {"platform": "", "id": ""}}]),
        ],
    )
    for expected, reason in collect_sorted_rows(
        replays, "id", rejection_reason(["ranked-doubles"])
    ):
        assert reason == expected


def test_prune_schema_handles_fields_nested_in_arrays():
    pruned = prune_schema(REPLAY, ["blue.players.id.platform", "id"]).simpleString()
    assert (
        pruned
        == "struct<id:string,blue:struct<players:array<struct<id:struct<platform:string>>>>>"
    )
