import math

import numpy as np

from tests.building import (
    make_forest,
    make_peer,
    make_player,
    replay,
    collect_sorted_rows,
    table,
)
from tierlens.models.explanation import explain_tiers, compute_cohort_medians
from tierlens.schema import PLAYER_TABLE

SPEED = "stats_movement_avg_speed"
GOALS = "stats_core_goals"
SAVES = "stats_core_saves"


def make_stump(feature_index, left_value, right_value):
    return [
        {"feature": feature_index, "threshold": 1.5, "left_child": 1, "right_child": 2},
        {"value": left_value},
        {"value": right_value},
    ]


FEATURES = [SPEED, SAVES, GOALS, "duration", "stats_core_score"]
MODELS = {
    "ranked-doubles": make_forest(
        FEATURES,
        make_stump(0, 4, 12),
        make_stump(1, 8, 4),
        make_stump(2, 4, 12),
        make_stump(3, 0, 4),
    )
}


def test_effects_match_prediction_change_when_each_feature_is_replaced(sample):
    model = sample.models()["ranked-doubles"]
    peers_pdf = sample["population"].select(model.features).toArrow()[:300].to_pandas()
    matrix = np.nan_to_num(peers_pdf.astype(float).to_numpy().T)
    replacements = np.random.default_rng(0).permuted(matrix, axis=1)
    predictions, effects = model.effects(matrix, replacements)
    assert effects.any() and (predictions == model.predict(matrix)).all()
    for feature_index, feature_effects in enumerate(effects):
        perturbed = matrix.copy()
        perturbed[feature_index] = replacements[feature_index]
        assert (feature_effects == predictions - model.predict(perturbed)).all()


def test_cohort_median_is_lower_median_ignoring_null_and_nan(spark, either_size):
    speeds = [6.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 6.0, math.nan, None]
    peers_df = table(
        spark,
        [make_peer(i, **{SPEED: speed}) for i, speed in enumerate(speeds)],
        PLAYER_TABLE,
    )
    assert collect_sorted_rows(compute_cohort_medians(peers_df, [GOALS, SPEED])) == [
        ("ranked-doubles", 10, [None, 4.0])
    ]


def test_explain_tiers_handles_ties_missing_features_and_missing_cohort(spark):
    peers_df = table(
        spark,
        [make_peer(0, duration=0, **{SPEED: 1.0, GOALS: 0, SAVES: 2})],
        PLAYER_TABLE,
    )
    roster = [
        make_player("tied", 2.0, goals=2, saves=2),
        make_player("gap", saves=None),
        make_player("unscored", stats=None),
    ]
    replays_df = table(
        spark,
        [
            replay("m", roster, [make_player("idle")]),
            replay("no-peers", ["a"], None, tier=3),
        ],
    )
    assert collect_sorted_rows(explain_tiers(replays_df, MODELS, peers_df)) == [
        ("m", 0, 8, 2, 0, GOALS, 2.0, None, None),
        ("m", 1, 5, 0, 0, None, None, None, None),
        ("m", 3, 5, 1, 0, SAVES, 1.0, None, None),
        ("no-peers", 0, 5, 0, 0, None, None, None, None),
    ]


def test_explain_tiers_avoids_shuffle_and_evaluates_udf_once(odd, capsys):
    explain_tiers(odd["replays"], MODELS, odd["population"]).explain()
    plan = capsys.readouterr().out
    assert (
        "Exchange hashpartitioning" not in plan and plan.count("ArrowEvalPython") == 1
    )
