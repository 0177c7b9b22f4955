"""Builders for small test inputs. All names, accounts and links are synthetic."""

import json
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from tierlens import schema
from tierlens.models.forest import NODE_TYPE, Forest

BASE_TIME = datetime(2024, 6, 1, tzinfo=UTC)


def make_arrow_table(rows, spark_schema) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))


def table(spark, rows, spark_schema=schema.REPLAY):
    return spark.createDataFrame(make_arrow_table(rows, spark_schema), spark_schema)


def stored(spark, folder, replays) -> str:
    """Write replays to a Parquet table and return its path."""
    table(spark, replays).write.parquet(path := f"{folder}/base")
    return path


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in arrow_table.columns))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def make_player(
    account, speed=1.0, goals=0, saves=0, assists=0, score=100, core_mvp=False, **fields
):
    """Build a player record. Statistics without a parameter are set to 1."""
    stats = {
        group.name: dict.fromkeys(group.dataType.names, 1)
        for group in schema.PLAYER_STATS
    }
    stats["core"] |= {
        "goals": goals,
        "saves": saves,
        "assists": assists,
        "score": score,
        "mvp": core_mvp,
    }
    stats["movement"]["avg_speed"] = speed
    identity = {"platform": "pc", "id": account}
    return {
        "name": account,
        "id": identity,
        "start_time": 0.0,
        "end_time": 300.0,
        "stats": stats,
    } | fields


def replay(replay_id, blue=("a",), orange=("b",), score=(1, 0), tier=10, **fields):
    """Build a ranked doubles replay. String roster entries are passed to `make_player` as account names."""

    def make_team(roster, goals):
        players = roster and [
            make_player(entry) if isinstance(entry, str) else entry for entry in roster
        ]
        return {"players": players, "stats": {"core": {"goals": goals}}}

    return {
        "id": replay_id,
        "playlist_id": "ranked-doubles",
        "date": "2024-06-01T12:00:00Z",
        "duration": 300,
        "season": 14,
        "pro": True,
        "min_rank": {"tier": tier},
        "max_rank": {"tier": tier},
        "blue": make_team(blue, score[0]),
        "orange": make_team(orange, score[1]),
    } | fields


def make_peer(index, tier=10, playlist_id="ranked-doubles", **fields):
    keys = {
        "replay_id": f"old{index}",
        "player_id": "pc.peer",
        "id": f"old{index}.pc.peer",
    }
    match_fields = {
        "playlist_id": playlist_id,
        "tier": tier,
        "team": "blue",
        "mvp": False,
        "winner": False,
    }
    return keys | match_fields | fields


def make_fetch(fetch_id, body, link="link", minute=0, status_code=200):
    """Build a fetch record. A dict body is serialized as JSON."""
    return {
        "fetch_id": fetch_id,
        "link": link,
        "fetched_at": BASE_TIME + timedelta(minutes=minute),
        "status_code": status_code,
        "body": json.dumps(body) if isinstance(body, dict) else body,
    }


def search(search_id, links=(), minute=0, **fields):
    return {
        "search_id": search_id,
        "searched_at": BASE_TIME + timedelta(minutes=minute),
        "max_hits": 200,
        "status_code": 200,
        "hits": [{"id": link, "link": link} for link in links],
    } | fields


def make_cell_search(search_id, links, **fields):
    """Build a search record for one cell of the default collection grid."""
    cell = {
        "season": "f14",
        "playlist_id": "ranked-duels",
        "min_rank": "gold-1",
        "max_rank": "gold-1",
    }
    return search(search_id, links, **(cell | {"pro": True} | fields))


def make_request(request_id, endpoint, replay_id=None, caller_name="a", minute=0):
    return {
        "request_id": request_id,
        "requested_at": BASE_TIME + timedelta(minutes=minute),
        "endpoint": endpoint,
        "replay_id": replay_id,
        "caller_name": caller_name,
    }


def make_forest(features, *trees) -> Forest:
    return Forest(features, pa.array(trees, pa.list_(NODE_TYPE)))


def make_speed_models() -> dict[str, Forest]:
    """Build a doubles model that predicts `speed` rounded up to a multiple of 0.5 and clamped to [0.5, 22]."""
    nodes = []
    for step in range(1, 44):
        children = {"left_child": len(nodes) + 1, "right_child": len(nodes) + 2}
        nodes += [{"feature": 0, "threshold": step / 2} | children, {"value": step / 2}]
    core_features = [
        f"stats_core_{field}" for field in ("goals", "saves", "assists", "score")
    ]
    return {
        "ranked-doubles": make_forest(
            ["stats_movement_avg_speed", *core_features], [*nodes, {"value": 22.0}]
        )
    }
