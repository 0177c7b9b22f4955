"""Flatten nested replays into the player table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlens.distributed.joins import JoinSide, prepare_join_side
from tierlens.functions.arrays import (
    array_count,
    array_sum,
    to_double_array,
    string_array_literal,
)
from tierlens.functions.matches import blue_won, is_usable
from tierlens.functions.rosters import (
    is_first_occurrence,
    player_ids,
    player_key,
    roster,
    team_size,
    zip_fields,
)
from tierlens.schema import REAL, leaves, statistic_columns, statistic_paths


def _statistics_field(
    replays: DataFrame, statistics: Sequence[str] | None
) -> dict[str, Column]:
    if statistics is None:
        return {"stats": roster("stats")}
    paths = statistic_paths(replays)
    selected_fields = {
        name.removeprefix("stats_"): roster(paths[name]) for name in statistics
    }
    return {"stats": zip_fields(selected_fields)} if selected_fields else {}


def explode_players(
    replays: DataFrame,
    statistics: Sequence[str] | None = None,
    keep: Sequence[str] = (),
    repeats: bool = True,
) -> DataFrame:
    """Return one row per roster entry of each valid replay, with statistics nested in `stats`.

    `tier` is the replay's lowest rank, not the player's own. Passing `statistics` prunes the scan
    to those fields. `keep` lists additional replay columns to pass through. If `repeats` is False,
    accounts are deduplicated within each replay, keeping the lowest slot.
    """
    fields = {
        "player_id": F.col("accounts"),
        **{name: roster(name) for name in ("start_time", "end_time", "mvp")},
        **_statistics_field(replays, statistics),
    }
    if not repeats:
        fields["first_listing"] = is_first_occurrence(F.col("accounts"))
    entries = (
        replays.filter(is_usable())
        .withColumn("accounts", player_ids(roster("id")))
        .select(
            F.col("id").alias("replay_id"),
            "date",
            "playlist_id",
            "min_rank.tier",
            "duration",
            *keep,
            team_size("blue").alias("blue_size"),
            blue_won().alias("blue_won"),
            F.posexplode(zip_fields(fields)).alias("slot", "entry"),
        )
    )
    if not repeats:
        entries = entries.filter("entry.first_listing")
    is_blue = F.col("slot") < F.col("blue_size")
    return entries.select(
        "replay_id",
        "entry.player_id",
        "date",
        "playlist_id",
        F.when(is_blue, "blue").otherwise("orange").alias("team"),
        "tier",
        "duration",
        F.nanvl("entry.start_time", F.lit(None)).alias("start_time"),
        F.nanvl("entry.end_time", F.lit(None)).alias("end_time"),
        F.coalesce("entry.mvp", F.lit(False)).alias("mvp"),
        (is_blue == F.col("blue_won")).alias("winner"),
        player_key(F.col("replay_id"), F.col("entry.player_id")).alias("id"),
        "slot",
        *keep,
        *(["entry.stats"] if "stats" in fields else []),
    )


def flatten_stats(players: DataFrame) -> DataFrame:
    """Flatten `stats` into one `stats_<group>_<field>` column per leaf field, converting NaN to null.

    Leaf fields are read from the schema, so adding a statistic requires no change here.
    """
    if "stats" not in players.columns:
        return players
    select_exprs = [f"`{name}`" for name in players.columns if name != "stats"]
    for path, data_type in leaves(players.schema["stats"].dataType, "stats"):
        quoted_path = ".".join(f"`{part}`" for part in path)
        value_expr = f"nanvl({quoted_path}, null)" if data_type == REAL else quoted_path
        select_exprs.append(f"{value_expr} AS `{'_'.join(path)}`")
    return players.selectExpr(*select_exprs)


def player_rows(
    replays: DataFrame,
    statistics: Sequence[str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build the player table: keys, label and statistics for every roster entry of a valid replay."""
    return flatten_stats(explode_players(replays, statistics, keep))


def find_id_collisions(replays: DataFrame) -> JoinSide:
    """Return `(replay_id, slot)` of the player rows to drop because their `id` collides across replays.

    An `id` concatenates three parts with dots, so it can only collide if a part itself contains a dot.
    """
    candidates = explode_players(replays, [], repeats=False).filter(
        F.col("id").like("%.%.%.%")
    )
    row_number = F.row_number().over(
        Window.partitionBy("id").orderBy("slot", "replay_id")
    )
    return prepare_join_side(
        candidates.withColumn("place", row_number)
        .filter("place > 1")
        .select("replay_id", "slot")
    )


def deduplicate_player_rows(
    replays: DataFrame,
    statistics: Sequence[str] | None = None,
    collisions: JoinSide | None = None,
) -> DataFrame:
    """Return the player table deduplicated by `id`, keeping the row with the lowest slot.

    Duplicates within a replay are flagged before its roster is exploded. Duplicates across replays
    (see `find_id_collisions`) are found from the key columns and removed with an anti join, so the
    wide rows are not shuffled.
    """
    players = flatten_stats(explode_players(replays, statistics, repeats=False))
    duplicate_keys = (collisions or find_id_collisions(replays)).table
    return players.join(duplicate_keys, ["replay_id", "slot"], "left_anti").select(
        players.columns
    )


def filter_segment(
    players: DataFrame, playlists: Sequence[str] | None = None, tier: int | None = None
) -> DataFrame:
    """Filter player rows by playlist, by tier, or both."""
    if playlists is not None:
        players = players.filter(F.col("playlist_id").isin(list(playlists)))
    return players if tier is None else players.filter(F.col("tier") == tier)


def unpivot_statistics(
    players: DataFrame, statistics: Sequence[str], keep: list[str]
) -> DataFrame:
    """Unpivot statistics to long format: the `keep` columns, `statistic` and a nullable `value`.

    `statistic` is an index into `statistics`, which is cheaper to hash and shuffle than a name.
    Use `with_statistic_names` to map it back to the name.
    """
    packed = players.select(*keep, to_double_array(statistics).alias("values"))
    return packed.select(
        *keep, F.posexplode_outer("values").alias("statistic", "value")
    )


def with_statistic_names(df: DataFrame, statistics: Sequence[str]) -> DataFrame:
    return df.withColumn(
        "statistic", F.get(string_array_literal(statistics), "statistic")
    )


def checksum_columns(players: DataFrame) -> list[Column]:
    """Return `value_count` and `value_sum` over a row's measurements, to verify that a copy is complete."""
    values = to_double_array(
        ["duration", "start_time", "end_time", *statistic_columns(players)]
    )
    return [
        array_count(values).alias("value_count"),
        array_sum(values).alias("value_sum"),
    ]
