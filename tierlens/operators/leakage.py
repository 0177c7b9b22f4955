"""Detect data leakage between test rows and training rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlens.distributed.joins import lookup, prepare_join_side
from tierlens.distributed.staging import stage_table
from tierlens.domain import ROW_KEY
from tierlens.operators.players import player_rows
from tierlens.operators.sampling import exclude_sampled, only_sampled

_LEAKAGE_TYPES = ("replay", "match", "account", "copy")


def _leakage_keys() -> Column:
    """Explode a player row to one join key per leakage type. Related rows in the same playlist share a key."""
    match_guid = F.nullif("match_guid", F.lit(""))
    placeholder = F.lit("")
    key_parts = [
        (F.col("replay_id"), placeholder),
        (match_guid, placeholder),
        (placeholder, F.col("player_id")),
        (match_guid, F.col("player_id")),
    ]
    join_keys = []
    for leakage_type, (game_id, player_id) in zip(_LEAKAGE_TYPES, key_parts):
        join_key = F.struct(
            F.lit(leakage_type).alias("kind"),
            "playlist_id",
            game_id.alias("game"),
            player_id.alias("who"),
        )
        join_keys.append(F.when(game_id.isNotNull(), join_key))
    return F.explode(F.array_compact(F.array(*join_keys))).alias("tie")


def detect_split_leakage(
    replays: DataFrame, test_rows: DataFrame, population: DataFrame
) -> DataFrame:
    """Count, for each test player, the training rows in the same playlist that could leak their tier.

    `same_replay` counts rows from the same replay, `same_match` from other uploads of that match, and
    `same_account` from the same account. `leak` is the most severe type: `copy` if another upload has the same
    player and match, otherwise `match`, `account` or `none`. Training rows are those in neither sample.

    There is no pairwise join. Training rows are filtered to the test players' join keys and pre-aggregated before
    the shuffle, so even a skewed key, such as an account in a third of all replays, reduces to a single count.
    """
    players = player_rows(replays, [], ["match_guid"]).select(
        *ROW_KEY, "playlist_id", "player_id", "match_guid"
    )
    players = stage_table(players, "players")
    test_keys = only_sampled(players, test_rows).select(
        *ROW_KEY, "playlist_id", _leakage_keys()
    )
    distinct_test_keys = prepare_join_side(test_keys.select("tie").distinct())
    training_keys = distinct_test_keys.prefilter(
        exclude_sampled(players, population, test_rows).select(_leakage_keys()), ["tie"]
    )
    counts = (
        lookup(test_keys, training_keys.groupBy("tie").count(), ["tie"])
        .groupBy(*ROW_KEY, "playlist_id")
        .agg(
            *(
                F.coalesce(
                    F.sum(F.when(F.col("tie.kind") == leakage_type, F.col("count"))),
                    F.lit(0),
                ).alias(leakage_type)
                for leakage_type in _LEAKAGE_TYPES
            )
        )
    )
    replay_count, match_count, account_count, copy_count = map(F.col, _LEAKAGE_TYPES)
    leak = (
        F.when(copy_count > 0, "copy")
        .when(replay_count + match_count > 0, "match")
        .when(account_count > 0, "account")
        .otherwise("none")
    )
    return counts.select(
        *ROW_KEY,
        "playlist_id",
        replay_count.alias("same_replay"),
        F.greatest(match_count - replay_count, F.lit(0)).alias("same_match"),
        account_count.alias("same_account"),
        leak.alias("leak"),
    )
