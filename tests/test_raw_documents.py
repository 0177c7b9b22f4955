"""Test jobs that process raw JSON. The malformed and mistyped documents here are synthetic."""

import json
from datetime import timedelta

import pytest

from tests.building import (
    BASE_TIME,
    make_fetch,
    make_player,
    replay,
    collect_sorted_rows,
    table,
)
from tests.odd_tables import SPECIAL_CHARS_TEXT, UNUSABLE_BODIES
from tierlens.operators.census import profile_json_fields
from tierlens.operators.raw_analysis import analyze_bodies
from tierlens.schema import FETCH

EXACT_NUMBERS = "[1e400,0.12345678901234567890123,1.0]"

DETAILED_REPLAY = replay(
    "rich",
    [
        make_player("a", 7, boots={"size": [44, None]}, predict="stale"),
        make_player("b", stats=None),
    ],
    [make_player("c", 9)],
    title=SPECIAL_CHARS_TEXT,
    server={"region": "\N{GRINNING FACE}"},
    season="mistyped",
    winner="nobody",
    players="a name that the analysis uses too",
    numbers="exact",
)
REJECTED_BODIES = [
    *(
        (outcome, body)
        for outcome, bodies in UNUSABLE_BODIES.items()
        for body in bodies
    ),
    ("no_id", '{"id": 5}'),
    ("no_tier", json.dumps(replay("unranked", tier=None))),
    ("unsupported_playlist", json.dumps(replay("private", playlist_id="private"))),
    ("malformed", json.dumps(replay("lenient", extra="x")).replace('"x"', "+INF")),
]


def test_bodies_are_not_shuffled(odd, capsys):
    analyze_bodies(odd["replay_fetches"], odd.models(), odd["population"]).explain()
    plan = capsys.readouterr().out
    assert (
        "Exchange hashpartitioning" not in plan and plan.count("ArrowEvalPython") == 2
    )


def test_results_can_be_filtered_by_outcome(odd):
    results = analyze_bodies(odd["replay_fetches"], odd.models(), odd["population"])
    assert (
        results.filter("outcome = 'analyzed'").count()
        == collect_sorted_rows(results, "outcome").count(("analyzed",))
        > 0
    )


def test_profile_reports_excessive_nesting(spark):
    nested_body = '{"a":' + "[" * 200_000 + "]" * 200_000 + "}"
    assert collect_sorted_rows(
        profile_json_fields(table(spark, [make_fetch(0, nested_body)], FETCH))
    ) == [("", "too_deep", 1, 1, BASE_TIME, "unknown")]


def test_profile_counts_values_at_every_depth(spark):
    roster_body = '{"blue": {"players": [{"name": "a"}, {"name": "b"}, {"name": 3}, null]}, "season": 1.5}'
    edge_case_body = '{"id": {"lost": 1}, "i\\u0064": true, "": {"x": [[1, 2], []]}, "\\ud800": null}'
    fetches = [
        make_fetch(0, roster_body, minute=5),
        make_fetch(1, roster_body, minute=2),
        make_fetch(2, edge_case_body),
        make_fetch(3, roster_body, status_code=500),
        *(
            make_fetch(4 + i, body)
            for i, body in enumerate(UNUSABLE_BODIES["malformed"])
        ),
    ]
    first_seen = BASE_TIME + timedelta(minutes=2)
    assert collect_sorted_rows(
        profile_json_fields(table(spark, fetches, FETCH).repartition(3))
    ) == [
        ("", "object", 1, 1, BASE_TIME, "unknown"),
        (".x", "array", 1, 1, BASE_TIME, "unknown"),
        (".x[]", "array", 2, 1, BASE_TIME, "unknown"),
        (".x[][]", "number", 2, 1, BASE_TIME, "unknown"),
        ("?", "null", 1, 1, BASE_TIME, "unknown"),
        ("blue", "object", 2, 2, first_seen, "known"),
        ("blue.players", "array", 2, 2, first_seen, "known"),
        ("blue.players[]", "null", 2, 2, first_seen, "known"),
        ("blue.players[]", "object", 6, 2, first_seen, "known"),
        ("blue.players[].name", "number", 2, 2, first_seen, "mistyped"),
        ("blue.players[].name", "string", 4, 2, first_seen, "known"),
        ("id", "boolean", 1, 1, BASE_TIME, "mistyped"),
        ("season", "number", 2, 2, first_seen, "known"),
    ]


@pytest.mark.parametrize("bodies", [[], ["{}", "[1]"]])
def test_profile_is_empty_when_there_are_no_fields(spark, bodies):
    assert (
        profile_json_fields(
            table(spark, [make_fetch(*row) for row in enumerate(bodies)], FETCH)
        ).count()
        == 0
    )
