"""Score nested rosters or flat player rows with tier models.

Tree traversal is the only Python UDF in the analysis. It runs on Arrow batches in the same tasks as
the scan, handles all playlists in a single pass, and keeps the query plan small for any forest size.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tierlens.functions.matches import blue_won
from tierlens.functions.numbers import round_tier
from tierlens.functions.rosters import (
    repeat_per_player,
    roster,
    roster_size,
    zip_fields,
)
from tierlens.models.forest import Forest, score_batch, score_roster_batch
from tierlens.schema import INT, REAL, numeric_columns, struct

Models = Mapping[str, Forest]

MAX_MISSING_FEATURES = 3

_SCORE_SCHEMA = struct(missing=INT, raw_prediction=REAL)


def predicted_tier(
    score: Column, max_missing: int | None = MAX_MISSING_FEATURES
) -> Column:
    """Return the rounded prediction, or null if more than `max_missing` features were missing."""
    tier = round_tier(score["raw_prediction"])
    return (
        tier if max_missing is None else F.when(score["missing"] <= max_missing, tier)
    )


def roster_features(models: Models) -> Column:
    """Return the model inputs for each player of a valid replay, in slot order."""
    size, is_blue_win = roster_size(), blue_won()
    inputs = {
        "duration": F.array_repeat("duration", size),
        "start_time": roster("start_time"),
        "end_time": roster("end_time"),
        "mvp": F.transform(roster("mvp"), lambda mvp: F.coalesce(mvp, F.lit(False))),
        "winner": repeat_per_player(is_blue_win, ~is_blue_win),
        "tier": F.array_repeat("min_rank.tier", size),
        "slot": F.sequence(F.lit(0), size - 1),
    }
    features = {name for forest in models.values() for name in forest.features}
    used_inputs = {name: values for name, values in inputs.items() if name in features}
    return zip_fields({**used_inputs, "stats": roster("stats")})


def score_roster(models: Models) -> Column:
    """Return `(missing, raw_prediction)` for each player of a valid replay, in slot order."""
    forests = dict(models)

    @F.arrow_udf(ArrayType(_SCORE_SCHEMA))
    def score_rosters(playlists: pa.Array, rosters: pa.Array) -> pa.Array:
        return score_roster_batch(forests, playlists, rosters)

    return score_rosters("playlist_id", roster_features(forests))


def score_row(
    players: DataFrame,
    models: Models,
    key: Column | str = "playlist_id",
    max_depth: int | None = None,
) -> Column:
    """Return `(missing, raw_prediction)` for each row of `players`, using the model selected by `key`."""
    forests = dict(models)

    @F.arrow_udf(_SCORE_SCHEMA)
    def score_rows(keys: pa.Array, rows: pa.Array) -> pa.Array:
        return score_batch(forests, keys, rows, max_depth)

    columns = ", ".join(f"`{name}`" for name in numeric_columns(players))
    return score_rows(key, F.expr(f"struct({columns})"))


def predict_tiers(
    players: DataFrame, models: Models, max_missing: int | None = MAX_MISSING_FEATURES
) -> DataFrame:
    """Keep the rows whose playlist has a model and add `missing`, `raw_prediction` and `predicted_tier`."""
    return (
        players.filter(F.col("playlist_id").isin(list(models)))
        .withColumn("score", score_row(players, models))
        .select(
            "*",
            "score.*",
            predicted_tier(F.col("score"), max_missing).alias("predicted_tier"),
        )
        .drop("score")
    )
