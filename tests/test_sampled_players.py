"""Test that filtering players by a sample is exact and shuffles few rows, even without a broadcast."""

from collections import Counter

import pytest

from tests.traffic import traffic
from tierlens.operators.sampling import exclude_sampled, only_sampled

KEY_SCHEMA = "replay_id string, player_id string"


@pytest.mark.parametrize(
    "choose, expected", [(exclude_sampled, 19_000), (only_sampled, 1_000)]
)
def test_rows_outside_large_sample_are_not_shuffled(
    spark, as_if_large, choose, expected
):
    stat_exprs = [f"xxhash64(id, {i}) AS stats_{i}" for i in range(40)]
    df = spark.range(0, 20_000, 1, 4)
    key_exprs = ["string(id div 4) AS replay_id", "string(id % 4) AS player_id"]
    players = df.selectExpr(*key_exprs, *stat_exprs)
    sample = df.filter("id % 20 = 0").selectExpr(*key_exprs)
    with traffic(spark) as metrics:
        assert len(choose(players, sample).toArrow()) == expected
    assert metrics["shuffled"] < 20_000 * 8 * len(stat_exprs) / 5


def test_sample_filters_handle_duplicate_and_null_keys(spark, either_size):
    keys = [(f"m{i // 4}", f"p{i % 4}") for i in range(4_000)]
    null_keys = [("m0", None), (None, "p0"), (None, None)]
    rows = [(7, *key) for key in (keys + null_keys) * 2]
    players = spark.createDataFrame(rows, f"tier int, {KEY_SCHEMA}")
    peer_sample = spark.createDataFrame(keys[::7] + null_keys, KEY_SCHEMA)
    test_sample = spark.createDataFrame(
        keys[::5] * 2 + null_keys + [("unknown", "p0")], KEY_SCHEMA
    )

    def expected_counts(expected_keys):
        return {(*key, 7): 2 for key in expected_keys}

    unsampled_keys = set(keys + null_keys) - {*keys[::7], *keys[::5]}
    assert Counter(
        map(tuple, exclude_sampled(players, peer_sample, test_sample).collect())
    ) == expected_counts(unsampled_keys)
    assert Counter(
        map(tuple, only_sampled(players, test_sample).collect())
    ) == expected_counts(keys[::5])
    assert (
        exclude_sampled(players).count()
        == exclude_sampled(players, peer_sample.limit(0)).count()
        == len(rows)
    )
    assert only_sampled(players, peer_sample.limit(0)).isEmpty()
