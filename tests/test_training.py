import math
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.building import (
    make_forest,
    make_player,
    replay,
    collect_sorted_rows,
    make_speed_models,
    stored,
    table,
)
from tierlens.models.scoring import predict_tiers, score_row
from tierlens.models.training import (
    ForestSettings,
    TrainingSet,
    export_forest,
    feature_vector,
    fit_regressor,
    train_models,
)
from tierlens.models.validation import compare_models, backtest_by_season
from tierlens.operators.players import player_rows
from tierlens.schema import FETCH, struct
from tierlens.sources.publishing import resolve_path

SPEED_FEATURES = ["stats_movement_avg_speed"]
FAST_SETTINGS = ForestSettings(trees=3, max_depth=3)


def make_separable_replays(count, prefix="m", **fields):
    """Build replays of tiers 1 to 4 in which player speed perfectly predicts the tier."""
    tiers = [i % 4 + 1 for i in range(count)]
    return [
        replay(
            f"{prefix}{i}",
            [make_player("a", tier)],
            [make_player("b", tier)],
            tier=tier,
            **fields,
        )
        for i, tier in enumerate(tiers)
    ]


def test_exported_forest_matches_spark_ml_at_full_and_truncated_depth(spark, sample):
    features = ["winner", "stats_core_score", "stats_boost_bpm", *SPEED_FEATURES]
    players = player_rows(sample["replays"], features[1:])
    deep_set = TrainingSet(players, 4000, features, ForestSettings(max_depth=5))
    shallow_set = replace(deep_set, settings=ForestSettings(max_depth=2))
    models_by_depth = {None: fit_regressor(deep_set), 2: fit_regressor(shallow_set)}
    exported = {"all": export_forest(spark, models_by_depth[None], features)}
    for depth, model in models_by_depth.items():
        exported_prediction = score_row(players, exported, F.lit("all"), depth)[
            "raw_prediction"
        ]
        predictions_df = model.transform(
            players.withColumn("features", feature_vector(features))
        )
        assert (
            predictions_df.select(
                F.max(F.abs(exported_prediction - F.col("prediction")))
            ).first()[0]
            < 1e-9
        )


def test_training_is_independent_of_partitioning_and_row_order(sample):
    players = player_rows(
        sample["replays"], ["stats_core_score", "stats_boost_bpm", *SPEED_FEATURES]
    )
    model_a, model_b = (
        train_models(df, ForestSettings(max_depth=6), ["ranked-doubles"]).models[
            "ranked-doubles"
        ]
        for df in (
            players.repartition(4),
            players.repartition(7, "tier").sortWithinPartitions("date"),
        )
    )
    assert model_a.trees.equals(model_b.trees)


def test_training_excludes_holdout_rows_and_skips_small_playlists(spark):
    replays = make_separable_replays(20) + make_separable_replays(
        3, "d", playlist_id="ranked-duels"
    )
    replays.append(replay("fast", [make_player("a", math.inf)], [], tier=4))
    players = player_rows(table(spark, replays), SPEED_FEATURES)
    baseline = train_models(players, FAST_SETTINGS)
    corrupted_df = baseline.mark_holdout(players).withColumn(
        "tier", F.expr("if(held_out, 1000, tier)")
    )
    retrained = train_models(corrupted_df.drop("held_out"), FAST_SETTINGS)
    assert list(retrained.models) == ["ranked-doubles"]
    assert (
        predict_tiers(players, retrained.models).agg(F.max("raw_prediction")).first()[0]
        <= 4
    )


def test_backtest_trains_only_on_earlier_seasons(spark):
    unseen_replays = [
        replay(f"s{n}", [make_player("a", None)], [], tier=20, season=n)
        for n in (14, 16, None)
    ]
    players = player_rows(
        table(spark, make_separable_replays(20, season=13) + unseen_replays),
        SPEED_FEATURES,
        ["season"],
    )
    season_14, season_16 = (
        backtest_by_season(players, FAST_SETTINGS).orderBy("season").collect()
    )
    assert season_14[1:] == (14, 40, 1, 6, 17.5, 19.0, 19.0)
    assert season_16[1:5] == (16, 41, 1, 5)


def test_models_are_compared_on_the_same_rows(spark):
    players = player_rows(table(spark, make_separable_replays(4)))
    constant_models = {"ranked-doubles": make_forest([], [{"value": 2.0}])}
    comparison = collect_sorted_rows(
        compare_models(players, constant_models, make_speed_models())
    )
    assert comparison == [("ranked-doubles", 8, 1.0, math.sqrt(1.5), 0.0, 0.0, True)]
