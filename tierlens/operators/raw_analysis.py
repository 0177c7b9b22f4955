"""Analyze raw JSON documents independently of each other, without a replay store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlens.distributed.staging import stage_table
from tierlens.functions.arrays import evaluate_once
from tierlens.functions.json_splice import splice_annotations
from tierlens.functions.matches import rejection_reason
from tierlens.models.scoring import Models
from tierlens.operators.analysis import analyze_replays
from tierlens.operators.annotation import annotate_replays
from tierlens.operators.fetches import classify_fetches, decode_bodies
from tierlens.schema import REPLAY, prune_schema

ANALYZED = "analyzed"

_TEAMS = ("blue", "orange")
_PLAYER_FIELDS = ("id", "name", "mvp", "start_time", "end_time", "stats")
_TEAM_FIELDS = ("stats.core.goals", *(f"players.{field}" for field in _PLAYER_FIELDS))
_MATCH_FIELDS = ("id", "playlist_id", "duration", "min_rank.tier")
_ANALYSIS_SCHEMA = prune_schema(
    REPLAY,
    [*_MATCH_FIELDS, *(f"{team}.{field}" for team in _TEAMS for field in _TEAM_FIELDS)],
)
_SOURCE_COLUMNS = ("fetch_id", "link")


def _annotated_body() -> Column:
    def serialize_annotation(player: Column) -> Column:
        return F.to_json(
            F.struct(*(player[name].alias(name) for name in ("key", "predict")))
        )

    player_annotations = F.struct(
        *(
            F.transform(f"{team}.players", serialize_annotation).alias(team)
            for team in _TEAMS
        )
    )
    return splice_annotations(
        F.col("body"), F.to_json(F.struct("winner", "predict")), player_annotations
    )


def analyze_bodies(
    fetches: DataFrame, models: Models, population: DataFrame
) -> DataFrame:
    """Return one `(fetch_id, link, outcome, replay_id, body)` row per fetch, including duplicates.

    The outcome comes from `classify_fetches` for an invalid response; otherwise it is the replay's
    rejection reason, or `analyzed` if there is none. An analyzed body gains the fields from
    `annotate_replays` and keeps all its original fields, including those not in the replay schema.
    Other bodies are returned unchanged. Each body is decoded once and never shuffled.
    """
    body_columns = {
        "text": F.col("body"),
        "body": F.when(F.isnotnull("id"), F.col("body")),
    }
    decoded = decode_bodies(
        classify_fetches(fetches).withColumns(body_columns),
        _ANALYSIS_SCHEMA,
        [*_SOURCE_COLUMNS, "outcome", "text"],
    )
    outcome = F.when(F.isnull("id"), F.col("outcome")).otherwise(
        F.coalesce(rejection_reason(models), F.lit(ANALYZED))
    )
    replays = stage_table(
        decoded.withColumn("outcome", outcome).withColumnRenamed("text", "body"),
        "decoded",
        "outcome",
    )

    is_accepted = F.col("outcome") == ANALYZED
    annotated = annotate_replays(
        analyze_replays(replays.filter(is_accepted), models, population)
    )
    analyzed = annotated.withColumn(
        "document", evaluate_once(_annotated_body())
    ).select(
        *_SOURCE_COLUMNS,
        F.when(F.isnull("document"), "malformed").otherwise(ANALYZED).alias("outcome"),
        F.when(F.isnotnull("document"), F.col("id")).alias("replay_id"),
        F.coalesce("document", "body").alias("body"),
    )
    return analyzed.union(
        replays.filter(~is_accepted).select(*_SOURCE_COLUMNS, "outcome", "id", "body")
    )
