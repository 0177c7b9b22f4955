"""Resolve analysis requests for a replay by id or for the caller's last match."""

from collections.abc import Iterable
from http import HTTPStatus

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlens.distributed.joins import lookup, prepare_join_side
from tierlens.distributed.ordered import first_per_group
from tierlens.distributed.staging import materialize
from tierlens.functions.matches import (
    NO_PLAYLIST,
    UNSUPPORTED_PLAYLIST,
    rejection_reason,
)
from tierlens.functions.tags import tag_names
from tierlens.models.scoring import Models
from tierlens.operators.analysis import analyze_replays, explode_players
from tierlens.operators.search import get_latest_replays

BY_ID_ENDPOINT = "replay"
LAST_MATCH_ENDPOINT = "last"

_LOOKUP_KEY = ["endpoint", "subject"]


def build_replay_lookup(replays: DataFrame, playlists: Iterable[str]) -> DataFrame:
    """Build a lookup table mapping each replay id to itself and each player name to its latest replay.

    `reason` is set if the replay cannot be analyzed by models for the given `playlists`.
    """
    reason = rejection_reason(playlists).alias("reason")
    by_id = replays.select(F.lit(BY_ID_ENDPOINT), "id", "id", reason)
    by_name = get_latest_replays(replays, reason).select(
        F.lit(LAST_MATCH_ENDPOINT), "name", "replay_id", "reason"
    )
    return by_name.union(by_id).toDF(*_LOOKUP_KEY, "found_id", "reason")


def resolve_requests(requests: DataFrame, replay_lookup: DataFrame) -> DataFrame:
    """Add the HTTP `status` and the matching replay's `found_id` to each request.

    The first applicable status is used: 401 if there is no caller, 404 if no replay matches, 400 if
    the replay's playlist has no model, 422 if the replay is otherwise invalid, else 200.
    """
    endpoint = F.col("endpoint")
    caller = F.col("caller_name")
    subject = F.when(endpoint == BY_ID_ENDPOINT, F.col("replay_id")).when(
        endpoint == LAST_MATCH_ENDPOINT, caller
    )
    keyed_requests = requests.withColumn("subject", F.when(caller.isNotNull(), subject))
    request_keys = prepare_join_side(
        keyed_requests.select(_LOOKUP_KEY).dropna().distinct()
    )
    filtered_lookup = request_keys.prefilter(replay_lookup, _LOOKUP_KEY)
    status = (
        F.when(caller.isNull(), HTTPStatus.UNAUTHORIZED.value)
        .when(F.col("found_id").isNull(), HTTPStatus.NOT_FOUND.value)
        .when(
            F.col("reason").isin(NO_PLAYLIST, UNSUPPORTED_PLAYLIST),
            HTTPStatus.BAD_REQUEST.value,
        )
        .when(F.col("reason").isNotNull(), HTTPStatus.UNPROCESSABLE_ENTITY.value)
        .otherwise(HTTPStatus.OK.value)
    )
    return lookup(keyed_requests, filtered_lookup, _LOOKUP_KEY).select(
        *requests.columns, status.alias("status"), "found_id"
    )


def last_match_analysis(
    replays: DataFrame, models: Models, population: DataFrame
) -> DataFrame:
    """Return each player name's analysis from its latest replay, or that replay's rejection `reason`.

    The latest replays are identified from ids, dates and names, and only those are scored.
    """
    latest_replays = materialize(
        get_latest_replays(replays, rejection_reason(models).alias("reason"))
    )
    valid_ids = prepare_join_side(
        latest_replays.filter("reason IS NULL")
        .select(F.col("replay_id").alias("id"))
        .distinct()
    )
    analyzed = analyze_replays(valid_ids.prefilter(replays, ["id"]), models, population)
    join_key = ["name", "replay_id"]
    players = explode_players(analyzed).select(
        *join_key,
        "slot",
        "tier",
        "predicted_tier",
        "is_best",
        tag_names(F.col("tags")).alias("tags"),
        "match_tier"
    )
    return latest_replays.select(*join_key, "reason").join(
        first_per_group(players, join_key, ["slot"]), join_key, "left"
    )
