"""Test that documents preserve fields outside the replay schema. The unexpected fields used here are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import make_player, replay, stored, table
from tierlens.functions.extras import extract_extras, merge_extras
from tierlens.plans.player_table import refresh_player_table
from tierlens.schema import FETCH, REPLAY, struct
from tierlens.sources.publishing import resolve_path

SHAPE = {"a": str, "b": {"a": range(10), "b": float}, "0": [{"a": bool}]}
JSON_KEYS = st.sampled_from(["a", "b", "0", "", "/", "~1", "a/b"])
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False)
    | st.text(max_size=3),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(JSON_KEYS, children, max_size=4),
)


def project_to_shape(value, shape):
    """Project a JSON value onto `shape`, dropping unknown keys and replacing incompatible values with None."""
    if isinstance(shape, dict) and isinstance(value, dict):
        return {
            key: project_to_shape(item, shape[key])
            for key, item in value.items()
            if key in shape
        }
    if isinstance(shape, list) and isinstance(value, list):
        return [project_to_shape(item, shape[0]) for item in value]
    if type(value) is int and (shape is float or isinstance(shape, range)):
        return float(value) if shape is float else value if value in shape else None
    return value if type(value) is shape else None


@settings(max_examples=500, deadline=None, database=None)
@given(st.dictionaries(JSON_KEYS, JSON_VALUES), st.sampled_from([None, 2]))
def test_merging_columns_and_extras_restores_document(document, indent):
    extras = [
        (pointer.decode(), text)
        for pointer, text in extract_extras(json.dumps(document, indent=indent), SHAPE)
        or []
    ]
    assert (
        json.loads(merge_extras(json.dumps(project_to_shape(document, SHAPE)), extras))
        == document
    )


def test_extras_contain_only_values_outside_schema_as_raw_json():
    assert (
        extract_extras('{"a": "x", "b": {"a": 3, "b": 2}, "0": [{"a": null}]}', SHAPE)
        is None
    )
    assert extract_extras(
        '{"b": {"a": 3.0, "b": 1e400}, "z": 1, "z": {"y": [0.10]}}', SHAPE
    ) == [(b"/b/a", "3.0"), (b"/b/b", "1e400"), (b"/z/y", "[0.10]")]
    for body in ('{"a": +INF}', '{"\\ud800": 1}'):
        assert extract_extras(body, SHAPE) == [(b"", body)]


def with_statistics(account, **stat_groups):
    player = make_player(account)
    for group, values in stat_groups.items():
        player["stats"][group] = player["stats"].get(group, {}) | values
    return player


IRREGULAR_REPLAY = replay(
    "odd",
    [
        make_player(
            "a", boots={"size": [44, None]}, car_id="mistyped", predict={"stale": 1}
        ),
        make_player("c", camera=[1]),
    ],
    server={"region": "EU", "a/b~": {}, "none": None},
    season=14.5,
    title=7,
    Title="another key",
    winner="nobody",
)
EVOLVED_REPLAY = replay(
    "grown",
    [
        with_statistics(
            "a",
            core={"flair": 2.5, "Goals": 9, "mood": "calm"},
            air_play={"landed": True},
        )
    ],
    [with_statistics("b", core={"flair": 3}, air_play={"landed": "mistyped"})],
    playlist_id="ranked-duels",
)
