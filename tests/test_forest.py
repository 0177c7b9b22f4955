"""Check vectorised forest scoring against a row-by-row reference implementation."""

import math

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import make_forest
from tierlens.models.forest import score_batch, score_roster_batch

FEATURES = ["mvp", "stats_core_goals", "stats_speed", "absent"]
PLAYER_TYPE = pa.struct(
    {
        "mvp": pa.bool_(),
        "stats": pa.struct(
            {"core": pa.struct({"goals": pa.int64()}), "speed": pa.float64()}
        ),
    }
)

half_steps = st.integers(-4, 4).map(lambda n: n / 2)
tree_shapes = st.recursive(
    half_steps,
    lambda subtrees: st.tuples(st.integers(0, 3), half_steps, subtrees, subtrees),
)
core_stats = st.none() | st.fixed_dictionaries(
    {"goals": st.none() | st.integers(-2, 2)}
)
speeds = st.sampled_from([None, math.nan]) | half_steps
stats = st.none() | st.fixed_dictionaries({"core": core_stats, "speed": speeds})
players = st.fixed_dictionaries({"mvp": st.none() | st.booleans(), "stats": stats})


def as_nodes(shape, first=0):
    if not isinstance(shape, tuple):
        return [{"value": shape}]
    left_nodes = as_nodes(shape[2], first + 1)
    children = {"left_child": first + 1, "right_child": first + 1 + len(left_nodes)}
    split_node = {"feature": shape[0], "threshold": shape[1]} | children
    return [split_node, *left_nodes, *as_nodes(shape[3], children["right_child"])]


def walk(shape, values):
    while isinstance(shape, tuple):
        shape = shape[2] if values[shape[0]] <= shape[1] else shape[3]
    return shape


def expected_score(trees, player):
    player_stats = player["stats"] or {}
    values = [
        player["mvp"],
        (player_stats.get("core") or {}).get("goals"),
        player_stats.get("speed"),
        None,
    ]
    missing_mask = [value is None or math.isnan(value) for value in values]
    imputed = [
        0 if is_missing else value for value, is_missing in zip(values, missing_mask)
    ]
    return {
        "missing": sum(missing_mask),
        "raw_prediction": sum(walk(tree, imputed) for tree in trees) / len(trees),
    }


@settings(deadline=None, database=None)
@given(
    st.fixed_dictionaries(
        {key: st.lists(tree_shapes, min_size=1, max_size=4) for key in "xy"}
    ),
    st.lists(
        st.tuples(st.sampled_from("xy"), st.lists(players, max_size=4)),
        min_size=1,
        max_size=6,
    ),
)
def test_rosters_are_scored_with_forest_for_their_key(trees, replays):
    forests = {key: make_forest(FEATURES, *map(as_nodes, trees[key])) for key in trees}
    keys, rosters = zip(*replays)
    # Arrow batches can be slices of larger buffers, so skip the first replay to test a non-zero offset.
    scores = score_roster_batch(
        forests, pa.array(keys)[1:], pa.array(rosters, pa.list_(PLAYER_TYPE))[1:]
    )
    expected = [
        [expected_score(trees[key], player) for player in roster]
        for key, roster in replays[1:]
    ]
    assert scores.to_pylist() == expected


@pytest.mark.parametrize("key", ["unknown", None])
def test_key_without_forest_returns_nulls(key):
    forests = {"x": make_forest(FEATURES, as_nodes(1.0))}
    scores = score_batch(forests, pa.array([key, "x"]), pa.array([{}, {}], PLAYER_TYPE))
    assert [tuple(score.values()) for score in scores.to_pylist()] == [
        (None, None),
        (4, 1.0),
    ]
