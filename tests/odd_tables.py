"""Build a test dataset with edge-case rows. The malformed JSON and CSV samples are synthetic."""

import json
import math
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.building import (
    BASE_TIME,
    make_cell_search,
    make_fetch,
    make_peer,
    make_player,
    replay,
    make_request,
    search,
)

# Sampling every tenth peer is enough to populate the cohorts.
PEER_STRIDE = 10

SPECIAL_CHARS_TEXT = ' "quoted", back\\slash\nand a second line '

UNUSABLE_BODIES = {
    "malformed": [
        None,
        "",
        "null",
        "7",
        '"text"',
        "<html>Back soon</html>",
        '{"id": "cut", "blue": {"players": [{"name": "x"}',
        '{"id": "trailing"} and more',
        '{"id": "two"}{"id": "objects"}',
        '{"id": "two"}, {"id": "items"}',
        '{"id": "closed"}]',
        '{"id": "forged"},{"id":"tierlens:end-of-body"}] junk',
        '[{"id": "listed"}]',
        "{'id': 'single quotes'}",
        '{"id": "typo", "min_rank": {"tier": tru}}',
        '{"id": "comma",}',
    ],
    "no_id": ["{}", '{"id": null}', '{"ID": "upper"}', '{"blue": {"id": "nested"}}'],
}


def _invalid_replays():
    return [
        replay("no-playlist", playlist_id=None, tier=None),
        replay("no-rank", min_rank=None),
        replay("no-goals", score=(None, 2)),
        replay("no-team") | {"orange": None},
        replay("no-players", None, []),
        replay("null-entry", ["a", None]),
        replay(
            "no-platform",
            [make_player("a", id={"id": "x"})],
            date="2031-01-01T00:00:00Z",
        ),
        {"id": "bare"},
    ]


def _edge_case_replays():
    null_stats_player = make_player(
        "nobody", stats=None, name=None, start_time=math.nan
    )
    duplicate_player = make_player("twice", 2000.0, goals=4, core_mvp=True)
    accented_names = [
        "\N{LATIN SMALL LETTER E WITH ACUTE}",
        "e\N{COMBINING ACUTE ACCENT}",
    ]
    names = [
        *accented_names,
        "e",
        "E",
        "e ",
        "",
        "\N{GRINNING FACE}",
        "\N{FULLWIDTH TILDE}",
        SPECIAL_CHARS_TEXT,
    ]
    dates = [
        None,
        "",
        "2024-02-30T10:00:00",
        "2024-06-01",
        "2024-06-01T12:00:00Z\n",
        "0000-00-00T00:00:00",
    ]
    return [
        *(
            replay(f"mode{i}", playlist_id=playlist_id)
            for i, playlist_id in enumerate(["", "all", "Ranked-Duels", "flat"])
        ),
        *(replay(f"tier{tier}", tier=tier) for tier in (-1, 0, 23)),
        *(replay(f"date{i}", ["undated"], date=date) for i, date in enumerate(dates)),
        *(replay(f"name{name}", [name], ["tied"]) for name in names),
        replay("west", ["zones"], date="2024-03-31T20:00:00-06:00"),
        replay("utc", ["zones"], date="2024-03-31T23:00:00.250", season=0),
        replay("one-sided", None, ["a", "c"], score=(2, 2), season=None),
        replay(
            "no-stats",
            [null_stats_player],
            [null_stats_player],
            duration=None,
            pro=None,
        ),
        replay(
            "not-a-number",
            [make_player("a", math.nan, score=None), make_player("c", -0.0)],
            [make_player("d", 0.0)],
        ),
        replay(
            "twice",
            [duplicate_player, duplicate_player, "c"],
            [duplicate_player, "c"],
            max_rank=None,
        ),
        replay(
            "x.pc",
            [make_player("y")],
            match_guid="same",
            created="2024-06-01T10:00:00-06:00",
        ),
        replay(
            "x",
            ["a", make_player("pc.y")],
            match_guid="same",
            created="2024-06-01T12:00:00Z",
        ),
        replay("y", match_guid="same"),
    ]


def _frequent_player_replays(base_replays):
    """Yield tier-1 replays with a chain of teammates and a frequent player whose stats come from the top-tier base replays."""
    doubles = [
        row
        for row in base_replays
        if row["playlist_id"] == "ranked-doubles" and row["min_rank"]
    ]
    doubles.sort(key=lambda row: -(row["min_rank"]["tier"] or 0))
    rosters = ((row["blue"] or {}).get("players") or [] for row in doubles)
    player_stats = [player["stats"] for roster in rosters for player in roster]
    gap_minutes = [0, 10, 30, 30, 30.5, 0, 59, 5]
    for i in range(40):
        played_at = BASE_TIME + timedelta(minutes=sum((gap_minutes * 5)[: i + 1]))
        teammates = [f"chain{i // 2 + offset:02}" for offset in (0, 1)]
        frequent_player = make_player("busy", stats=player_stats[i % len(player_stats)])
        yield replay(
            f"regular{i}",
            teammates,
            [frequent_player],
            (i % 3, 1),
            1,
            date=played_at.isoformat(),
        )


def _fetches():
    invalid_bodies = [body for group in UNUSABLE_BODIES.values() for body in group]
    mistyped_replay = replay(
        "mistyped", duration="long", uploader=5, overtime={"a": [1]}, title="kept"
    )
    return [
        *(
            make_fetch(1000 + i, body, "broken", minute=i)
            for i, body in enumerate(invalid_bodies)
        ),
        make_fetch(1100, replay("new", title="second"), "new", minute=60),
        make_fetch(1102, replay("new", title="same instant"), "new"),
        make_fetch(
            1101,
            json.dumps(replay("new", title=SPECIAL_CHARS_TEXT, extra=[1]), indent=2),
            "unlisted",
        ),
        make_fetch(1103, replay("new", title="too late"), "new", minute=60.001),
        make_fetch(
            1104, replay("new", title="failed"), "new", minute=-5, status_code=429
        ),
        make_fetch(1105, replay("no-rank", title="repaired"), "no-rank"),
        make_fetch(1106, {"id": "incomplete"}, "incomplete", minute=-1),
        make_fetch(1107, replay("incomplete"), "incomplete", minute=15),
        make_fetch(
            1108,
            replay("", [make_player("\U0001f600", math.nan)], playlist_id=""),
            "empty",
        ),
        make_fetch(1109, mistyped_replay, "mistyped"),
        make_fetch(1110, None, "broken", minute=999, status_code=None),
    ]


def _searches():
    edge_case_hits = [
        None,
        {"id": "x"},
        {"link": "never"},
        {"id": "x", "link": "never"},
    ]
    return [
        make_cell_search(
            1000, ["new", "new", "broken", "no-rank", "empty", "never", "mistyped"]
        ),
        make_cell_search(1001, ["incomplete"], status_code=500),
        make_cell_search(1002, ["incomplete", "new"], max_rank="gold-2", minute=-30),
        search(1003, hits=edge_case_hits, minute=-90),
        search(1004, hits=None, max_hits=3),
        search(1005, max_hits=0, status_code=None),
        search(1006, min_rank="wood-1"),
        search(1007, season="f0"),
        search(1008, player_name="tied", max_hits=5),
        search(1009, player_name="twice", max_rank="supersonic-legend"),
        search(1010, player_name="twice", pro=True, season="f14"),
        search(1011, playlist_id=""),
        search(1012, pro=False, min_rank="gold-1"),
        search(
            1013, player_name="a", min_rank="bronze-1", playlist_id="ranked-doubles"
        ),
    ]


def _requests():
    replay_ids = [
        "twice",
        "no-stats",
        "no-playlist",
        "mode2",
        "no-rank",
        "TWICE",
        " twice",
        None,
    ]
    callers = ["a", "busy", "undated", "zones", "tied", "", "stranger", "twice", None]
    requests = [
        *(
            make_request(1000 + i, "replay", replay_id, minute=20 * i)
            for i, replay_id in enumerate(replay_ids)
        ),
        *(
            make_request(1100 + i, "last", "x", caller)
            for i, caller in enumerate(callers)
        ),
        make_request(1200, "replay", "twice", None),
        make_request(1201, "other", "twice"),
    ]
    return requests + requests[:3]


def _csv_files():
    lines = [
        'tier,"id",unknown,stats.demo.taken,winner,start_time,date',
        '3,"a,""b""",?,3.0,True,1.5, padded ',
        "",
        '3,back\\slash,,NaN,False,nan,""',
        "1e1,x,,-2,,.5e1,NaN",
        "3,x,,1.5,True,1,",
        "3,x,,1,true,1,",
        "3,x,,1,True,1d,",
        "3000000000,x,,1,True,1,",
        "3,x,,1",
        '3,"cut, off,,,,',
        "3,x,,1,True,1,,extra",
        ",,,,,,",
        " ",
    ]
    contents = [
        "\n".join(lines),
        "\r\n".join(lines) + "\r\n",
        lines[0],
        "",
        "only\nunknown\n",
    ]
    return [
        {"file_id": 1000 + i, "file_name": "odd.csv", "content": text}
        for i, text in enumerate(contents)
    ]


def _models(stored):
    stored[0]["features"].append("no_such_column")
    single_leaf_trees = [{"nodes": [{"value": 2.5}]}]
    return [
        {"playlist_id": playlist_id, "features": ["slot"], "trees": single_leaf_trees}
        for playlist_id in ("flat", "unplayed")
    ]


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy the tables from `source_dir` to `target_dir`, adding the edge-case rows."""
    test_row_keys = [
        ("twice", "pc.twice"),
        ("twice", "pc.twice"),
        ("no-rank", "pc.a"),
        ("no-stats", "pc.nobody"),
    ]
    test_row_keys += [("gone", "pc.a"), ("mode3", "pc.a"), ("tier23", "pc.b")]
    row_factories = {
        "replays": lambda rows: [
            *_invalid_replays(),
            *_edge_case_replays(),
            *_frequent_player_replays(rows),
        ],
        "replay_fetches": lambda _: _fetches(),
        "search_pages": lambda _: _searches(),
        "analysis_requests": lambda _: _requests(),
        "test_rows": lambda _: [
            {
                "replay_id": replay_id,
                "player_id": player_id,
                "playlist_id": "ranked-doubles",
            }
            for replay_id, player_id in test_row_keys
        ],
        "player_csv_files": lambda _: _csv_files(),
        "population": lambda _: [
            *[make_peer(0, 23, stats_core_goals=0, stats_movement_avg_speed=math.nan)]
            * 2,
            make_peer(
                1,
                0,
                replay_id="west",
                player_id="pc.zones",
                stats_movement_avg_speed=-0.0,
            ),
        ],
        "tier_models": _models,
        "rank_names": lambda _: [],
    }
    for name, make_extra_rows in row_factories.items():
        source_table = pq.read_table(source_dir / f"{name}.parquet")
        rows = source_table.to_pylist()[:: PEER_STRIDE if name == "population" else 1]
        pq.write_table(
            pa.Table.from_pylist(make_extra_rows(rows) + rows, source_table.schema),
            target_dir / f"{name}.parquet",
        )
