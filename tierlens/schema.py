"""Schemas for replay documents, the flat player table and the other inputs."""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
FLAG = BooleanType()
INT = IntegerType()
COUNT = LongType()
REAL = DoubleType()

# Per-player statistics in a replay document, by group and in document order.
_PLAYER_STATISTICS = {
    "core": "shots shots_against goals goals_against saves assists score mvp shooting_percentage",
    "boost": """
        bpm bcpm avg_amount amount_collected amount_stolen
        amount_collected_big amount_stolen_big amount_collected_small amount_stolen_small
        count_collected_big count_stolen_big count_collected_small count_stolen_small
        amount_overfill amount_overfill_stolen amount_used_while_supersonic
        time_zero_boost percent_zero_boost time_full_boost percent_full_boost
        time_boost_0_25 time_boost_25_50 time_boost_50_75 time_boost_75_100
        percent_boost_0_25 percent_boost_25_50 percent_boost_50_75 percent_boost_75_100""",
    "movement": """
        avg_speed total_distance time_supersonic_speed time_boost_speed time_slow_speed
        time_ground time_low_air time_high_air time_powerslide count_powerslide
        avg_powerslide_duration avg_speed_percentage
        percent_slow_speed percent_boost_speed percent_supersonic_speed
        percent_ground percent_low_air percent_high_air""",
    "positioning": """
        avg_distance_to_ball avg_distance_to_ball_possession avg_distance_to_ball_no_possession
        avg_distance_to_mates time_defensive_third time_neutral_third time_offensive_third
        time_defensive_half time_offensive_half time_behind_ball time_infront_ball
        time_most_back time_most_forward goals_against_while_last_defender
        time_closest_to_ball time_farthest_from_ball
        percent_defensive_third percent_offensive_third percent_neutral_third
        percent_defensive_half percent_offensive_half percent_behind_ball percent_infront_ball
        percent_most_back percent_most_forward
        percent_closest_to_ball percent_farthest_from_ball""",
    "demo": "inflicted taken",
}

# Per-team statistics in a replay document.
_TEAM_STATISTICS = {
    "ball": "possession_time time_in_side",
    "core": "shots shots_against goals goals_against saves assists score shooting_percentage",
    "boost": """
        bpm bcpm avg_amount amount_collected amount_stolen
        amount_collected_big amount_stolen_big amount_collected_small amount_stolen_small
        count_collected_big count_stolen_big count_collected_small count_stolen_small
        amount_overfill amount_overfill_stolen amount_used_while_supersonic
        time_zero_boost time_full_boost
        time_boost_0_25 time_boost_25_50 time_boost_50_75 time_boost_75_100""",
    "movement": """
        total_distance time_supersonic_speed time_boost_speed time_slow_speed
        time_ground time_low_air time_high_air time_powerslide count_powerslide""",
    "positioning": """
        time_defensive_third time_neutral_third time_offensive_third
        time_defensive_half time_offensive_half time_behind_ball time_infront_ball""",
    "demo": "inflicted taken",
}


def struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _statistic_type(group: str, field: str) -> DataType:
    if field == "mvp":
        return FLAG
    if group in ("core", "demo"):
        return REAL if field == "shooting_percentage" else COUNT
    return COUNT if field.startswith(("count_", "goals_")) else REAL


def _statistics_schema(groups: dict[str, str]) -> StructType:
    return struct(
        **{
            group: struct(
                **{field: _statistic_type(group, field) for field in fields.split()}
            )
            for group, fields in groups.items()
        }
    )


def leaves(
    data_type: DataType, *path: str
) -> Iterator[tuple[tuple[str, ...], DataType]]:
    """Recursively yield the path and type of each non-struct field in `data_type`."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from leaves(field.dataType, *path, field.name)
    else:
        yield path, data_type


def prune_schema(data_type: DataType, paths: Iterable[str]) -> DataType:
    """Prune `data_type` to the fields on the dotted `paths`, which may traverse arrays."""
    paths = list(paths)
    if "" in paths:
        return data_type
    if isinstance(data_type, ArrayType):
        return ArrayType(prune_schema(data_type.elementType, paths))
    split_paths = [path.partition(".") for path in paths]
    subpaths = {
        name: [rest for head, _, rest in split_paths if head == name]
        for name in data_type.names
    }
    return struct(
        **{
            name: prune_schema(data_type[name].dataType, rest)
            for name, rest in subpaths.items()
            if rest
        }
    )


PLAYER_STATS = _statistics_schema(_PLAYER_STATISTICS)

RANK = struct(id=TEXT, tier=INT, division=INT, name=TEXT)

PLAYER = struct(
    start_time=REAL,
    end_time=REAL,
    name=TEXT,
    id=struct(platform=TEXT, id=TEXT),
    mvp=FLAG,
    rank=RANK,
    car_id=COUNT,
    car_name=TEXT,
    camera=struct(
        fov=REAL,
        height=REAL,
        pitch=REAL,
        distance=REAL,
        stiffness=REAL,
        swivel_speed=REAL,
        transition_speed=REAL,
    ),
    steering_sensitivity=REAL,
    stats=PLAYER_STATS,
)

TEAM = struct(
    color=TEXT, players=ArrayType(PLAYER), stats=_statistics_schema(_TEAM_STATISTICS)
)

REPLAY = struct(
    id=TEXT,
    link=TEXT,
    created=TEXT,
    uploader=struct(steam_id=TEXT, name=TEXT, profile_url=TEXT, avatar=TEXT),
    status=TEXT,
    game_id=TEXT,
    match_guid=TEXT,
    title=TEXT,
    map_code=TEXT,
    match_type=TEXT,
    team_size=COUNT,
    playlist_id=TEXT,
    duration=COUNT,
    overtime=FLAG,
    season=COUNT,
    season_type=TEXT,
    date=TEXT,
    date_has_timezone=FLAG,
    visibility=TEXT,
    min_rank=RANK,
    max_rank=RANK,
    blue=TEAM,
    orange=TEAM,
    playlist_name=TEXT,
    pro=FLAG,
)

PLAYER_TABLE = struct(
    replay_id=TEXT,
    player_id=TEXT,
    date=TEXT,
    playlist_id=TEXT,
    team=TEXT,
    tier=INT,
    duration=COUNT,
    start_time=REAL,
    end_time=REAL,
    mvp=FLAG,
    winner=FLAG,
    id=TEXT,
    **{"_".join(path): data_type for path, data_type in leaves(PLAYER_STATS, "stats")},
)

FETCH = struct(
    fetch_id=COUNT, link=TEXT, fetched_at=TimestampType(), status_code=INT, body=TEXT
)

SEARCH_PAGE = struct(
    search_id=COUNT,
    searched_at=TimestampType(),
    season=TEXT,
    playlist_id=TEXT,
    min_rank=TEXT,
    max_rank=TEXT,
    pro=FLAG,
    player_name=TEXT,
    max_hits=INT,
    status_code=INT,
    hits=ArrayType(struct(id=TEXT, link=TEXT)),
)

REQUEST = struct(
    request_id=COUNT,
    requested_at=TimestampType(),
    endpoint=TEXT,
    replay_id=TEXT,
    caller_name=TEXT,
)

TEST_ROW = struct(replay_id=TEXT, player_id=TEXT, playlist_id=TEXT)

CSV_FILE = struct(file_id=COUNT, file_name=TEXT, content=TEXT)

RANK_NAME = struct(rank_id=TEXT, tier=INT)

_NODE = struct(feature=INT, threshold=REAL, left_child=INT, right_child=INT, value=REAL)
TIER_MODEL = struct(
    playlist_id=TEXT,
    features=ArrayType(TEXT),
    trees=ArrayType(struct(nodes=ArrayType(_NODE))),
)


def statistic_paths(replays: DataFrame) -> dict[str, str]:
    """Map the flat column name of each player statistic in `replays` to its path in the player struct."""
    stats_schema = (
        replays.schema["blue"]
        .dataType["players"]
        .dataType.elementType["stats"]
        .dataType
    )
    return {"_".join(path): ".".join(path) for path, _ in leaves(stats_schema, "stats")}


def statistic_columns(players: DataFrame) -> list[str]:
    """Return the statistic column names of a flat player table, in column order."""
    return [name for name in players.columns if name.startswith("stats_")]


def numeric_columns(players: DataFrame) -> list[str]:
    """Return the names of the numeric and boolean columns, which a model can use as features."""
    numeric_types = (NumericType, BooleanType)
    return [
        field.name
        for field in players.schema
        if isinstance(field.dataType, numeric_types)
    ]
