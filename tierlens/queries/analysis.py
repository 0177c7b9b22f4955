"""Queries that analyze stored replays with the stored models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierlens.distributed.staging import materialize, new_scratch_path
from tierlens.domain import ROW_KEY, STRATUM_KEY
from tierlens.functions.arrays import array_count
from tierlens.functions.rosters import roster
from tierlens.functions.tags import tag_names
from tierlens.models.explanation import explain_tiers
from tierlens.operators import analysis, evaluation, requests
from tierlens.operators.analysis import explode_players
from tierlens.operators.annotation import document_players, document_summaries
from tierlens.operators.fetches import decode_bodies
from tierlens.operators.raw_analysis import ANALYZED
from tierlens.plans import analyze, retag
from tierlens.schema import REPLAY
from tierlens.sources.documents import ANNOTATIONS
from tierlens.sources.tables import Tables
from tierlens.sources.versioned import SnapshotTable


def scored_replays(tables: Tables) -> DataFrame:
    return analysis.score_replays(tables["replays"], tables.models())


def analyzed_replays(tables: Tables) -> DataFrame:
    return analysis.tag_replays(scored_replays(tables), tables["population"])


def analyze_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analysis job, and return one row per player in the output documents."""
    tables = Tables(spark, data_dir)
    documents = analyze.analyze_corpus(
        tables.spread("replays"),
        tables.models(),
        tables["population"],
        new_scratch_path(spark, "analysis"),
    )
    return document_players(documents).select(
        *ROW_KEY,
        "team",
        "player_key",
        "predicted_tier",
        "is_best",
        tag_names(F.col("tags")).alias("tags"),
        "winner",
        "match_tier",
    )


def analyze_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyze each fetched JSON body without a store, and return its outcome and a summary of the output."""
    tables = Tables(spark, data_dir)
    results = analyze.analyze_json(
        tables.spread("replay_fetches"),
        tables.models(),
        tables["population"],
        new_scratch_path(spark, "analysis"),
    )
    is_analyzed = F.col("outcome") == ANALYZED
    field_count = array_count(F.map_values(F.from_json("body", "map<string, string>")))
    passthrough_columns = ["fetch_id", "outcome", "field_count"]
    documents = decode_bodies(
        results.filter(is_analyzed).withColumn("field_count", field_count),
        StructType([*ANNOTATIONS, REPLAY["title"]]),
        passthrough_columns,
    )
    tiers = F.array_join(roster("predict.tier").cast("array<string>"), ",", "-").alias(
        "predicted_tiers"
    )
    summaries = document_summaries(documents, *passthrough_columns, "title", tiers)
    rejected = results.filter(~is_analyzed).select("fetch_id", "outcome", "replay_id")
    return summaries.unionByName(rejected, allowMissingColumns=True).select(
        *rejected.columns,
        "title",
        "winner",
        "match_tier",
        "predicted_tiers",
        "best_slot",
        "tag_count",
        "field_count",
    )


def answer_analysis_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each logged request, and return its status and, on success, a summary of the analysis."""
    tables = Tables(spark, data_dir)
    responses = analyze.answer_requests(
        tables["analysis_requests"],
        tables["replays"],
        tables.models(),
        tables["population"],
        new_scratch_path(spark, "answers"),
    )
    return responses.select(
        "request_id",
        "status",
        "found_id",
        "winner",
        "match_tier",
        "best_player_id",
        "tag_count",
    )


def analyze_last_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyze the latest match for each player name."""
    tables = Tables(spark, data_dir)
    return requests.last_match_analysis(
        tables["replays"], tables.models(), tables["population"]
    )


def match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a human-readable report of every accepted replay, with one row per player."""
    tables = Tables(spark, data_dir)
    return evaluation.build_match_report(analyzed_replays(tables), tables.ranks())


def predict_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's raw and rounded prediction and the number of missing features."""
    players = explode_players(scored_replays(Tables(spark, data_dir)))
    return players.select(
        *ROW_KEY, *STRATUM_KEY, "missing", "raw_prediction", "predicted_tier"
    )


def explain_predicted_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statistics that raise and lower each player's prediction most, relative to a typical peer."""
    tables = Tables(spark, data_dir)
    return explain_tiers(tables["replays"], tables.models(), tables["population"])


def player_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per player and tag, with the tag's position and description."""
    return analysis.explode_tags(analyzed_replays(Tables(spark, data_dir)))


def best_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best player of each replay that has at least one predicted tier."""
    best = explode_players(scored_replays(Tables(spark, data_dir))).filter("is_best")
    score = F.col("stats_core_score").alias("score")
    return best.select(*ROW_KEY, "player_id", "name", "team", "predicted_tier", score)


def match_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the estimated and actual tier of each accepted replay."""
    return scored_replays(Tables(spark, data_dir)).select(
        F.col("id").alias("replay_id"),
        *STRATUM_KEY,
        F.size("players").alias("players"),
        array_count(F.col("players.predicted_tier")).alias("predicted_players"),
        "match_tier",
        (F.col("match_tier") - F.col("tier")).alias("tier_gap"),
    )


def retag_with_corpus_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the peer-based tags, recompute the role tags against the full corpus, and return the changes."""
    tables = Tables(spark, data_dir)
    scored = materialize(scored_replays(tables).select(analysis.SCORED_COLUMNS))
    population = tables["population"]
    table = SnapshotTable(spark, new_scratch_path(spark, "tags"))
    table.write(analysis.explode_tags(analysis.tag_replays(scored, population)))
    return retag.retag_with_corpus_peers(table, scored, population)
