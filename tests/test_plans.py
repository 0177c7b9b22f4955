"""Test the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.building import replay, collect_sorted_rows, table
from tierlens.distributed.joins import lookup
from tierlens.models import scoring
from tierlens.operators.analysis import analyze_replays
from tierlens.operators.fetches import extract_new_replays
from tierlens.operators.percentiles import cohort_percentiles
from tierlens.operators.players import deduplicate_player_rows, player_rows
from tierlens.operators.requests import last_match_analysis
from tierlens.operators.sampling import stratified_sample
from tierlens.plans.evaluate import score_test_replays
from tierlens.queries import catalog

SCORING_QUERIES = [
    "analyze_last_matches",
    "best_players",
    "match_tiers",
    "model_error_by_month",
    "model_metrics",
    "player_tags",
    "prediction_vs_outcome",
]

# Queries that read only player ids or names and, at most, a few core statistics.
COLUMN_PRUNING_QUERIES = [
    "approx_distinct_players",
    "cohort_percentiles",
    "corpus_totals",
    "exclude_sampled_players",
    "holdout_by_match",
    "latest_replay_per_name",
    "stratum_quotas",
    "team_total_audit",
]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def get_read_schemas(plan):
    return " ".join(re.findall(r"ReadSchema: .*", plan))


@pytest.mark.parametrize("name", SCORING_QUERIES)
def test_scoring_runs_once_and_prunes_unused_columns(name, sample, plan_of):
    plan = plan_of(catalog()[name](sample.spark, sample.folder))
    assert (
        get_operators(plan).count("ArrowEvalPython")
        == plan.count("score_rosters(")
        == 1
    )
    assert not re.search("camera|title|possession_time", get_read_schemas(plan))


@pytest.mark.parametrize("name", COLUMN_PRUNING_QUERIES)
def test_unused_statistics_are_pruned(name, sample, plan_of):
    plan = plan_of(catalog()[name](sample.spark, sample.folder))
    assert "players" in get_read_schemas(plan)
    assert not re.search("camera|title|boost", get_read_schemas(plan))
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        get_operators(plan)
    )


def test_replays_are_filtered_before_scoring(spark, sample, monkeypatch, either_size):
    scored_count = spark.sparkContext.accumulator(0)
    original_score = scoring.score_roster_batch

    def count_and_score(forests, playlists, rosters):
        scored_count.add(len(rosters))
        return original_score(forests, playlists, rosters)

    monkeypatch.setattr(scoring, "score_roster_batch", count_and_score)
    replays = table(spark, [replay(f"m{i:03}", [f"p{i % 10}"]) for i in range(300)])
    test_rows = spark.range(20).select(
        F.format_string("m%03d", "id").alias("replay_id")
    )
    assert len(score_test_replays(test_rows, replays, sample.models()).toArrow()) == 40
    assert 20 <= scored_count.value <= 30

    scored_count.value = 0
    assert (
        len(
            last_match_analysis(
                replays, sample.models(), sample["population"]
            ).toArrow()
        )
        == 11
    )
    assert 10 <= scored_count.value <= 20


def test_deduplication_with_dotted_replay_ids_does_not_shuffle_player_rows(
    odd, plan_of
):
    players = deduplicate_player_rows(odd["replays"])
    assert "Exchange" not in get_operators(plan_of(players))
    assert collect_sorted_rows(players.filter("id = 'x.pc.pc.y'"), "replay_id") == [
        ("x.pc",)
    ]


def test_large_quota_is_pushed_down_before_each_shuffle(sample, plan_of):
    nodes = get_operators(
        plan_of(stratified_sample(player_rows(sample["replays"], []), 5000))
    )
    assert [nodes[i - 1] for i, node in enumerate(nodes) if node == "Exchange"] == [
        "WindowGroupLimit"
    ] * 2


def test_cohort_percentiles_avoid_shuffle_and_collect_list(sample, plan_of):
    players = player_rows(sample["replays"], ["stats_core_goals"])
    plan = plan_of(
        cohort_percentiles(players, sample["population"], {"rank": "stats_core_goals"})
    )
    assert "Exchange" not in get_operators(plan) and "collect_list" not in plan


def test_bodies_fetched_once_are_not_shuffled(sample, plan_of):
    assert "Exchange" not in get_operators(
        plan_of(extract_new_replays(sample["replay_fetches"], sample["replays"]))
    )


def test_lookup_uses_skew_join_for_hot_key_when_too_large_to_broadcast(
    spark, as_if_large, plan_of
):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id) AS account", "xxhash64(id) AS match"
    )
    for key, value in skew_join_conf.items():
        spark.conf.set(key, value)
    try:
        joined = lookup(skewed_df, skewed_df.groupBy("account").count(), ["account"])
        assert len(joined.collect()) == 60_000
    finally:
        for key in skew_join_conf:
            spark.conf.unset(key)
    assert "skew=true" in plan_of(joined)
