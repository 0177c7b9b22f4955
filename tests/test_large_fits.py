"""Test training jobs with every training set treated as too large for Spark ML."""

import pytest

from tests.building import collect_sorted_rows, stored, table
from tests.test_training import FAST_SETTINGS, SPEED_FEATURES, make_separable_replays
from tierlens.models import training, validation
from tierlens.operators.analysis import analyze_replays
from tierlens.operators.players import player_rows
from tierlens.schema import FETCH


@pytest.fixture(scope="module", autouse=True)
def no_set_is_small(spark):
    spark.conf.set(training.SMALL_FIT_ROWS_CONF_KEY, 0)
    with pytest.MonkeyPatch.context() as patch:
        patch.delattr(training, "fit_regressor")
        yield
    spark.conf.unset(training.SMALL_FIT_ROWS_CONF_KEY)


def test_backtest_trains_on_earlier_seasons(spark):
    replays = make_separable_replays(40, season=1) + make_separable_replays(
        4, "n", season=2
    )
    result = validation.backtest_by_season(
        player_rows(table(spark, replays), SPEED_FEATURES, ["season"]), FAST_SETTINGS
    )
    assert collect_sorted_rows(result) == [
        ("ranked-doubles", 2, 80, 8, 6, 1.0, 0.0, 0.0)
    ]
