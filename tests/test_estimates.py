"""Test that approximate and iterative queries stay within their stated error bounds of the exact result."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import replay, collect_sorted_rows, table
from tierlens.domain import SERIES_KEY
from tierlens.models.styles import cluster_play_styles
from tierlens.operators.percentiles import (
    approximate_percentile_profiles,
    cohort_percentiles,
)
from tierlens.operators.players import player_rows
from tierlens.operators.profiles import (
    estimate_distinct_accounts,
    quantile_thresholds,
    stat_profile,
)
from tierlens.schema import PLAYER_TABLE


@pytest.fixture(scope="module")
def players(spark):
    """Return players in strata of one to thousands of rows, with a continuous, a heavily tied and a sparse statistic."""
    return spark.range(1, 20_000, 1, 6).selectExpr(
        "string(id) AS replay_id",
        "0 AS slot",
        "string(id % 9000) AS player_id",
        "if(id % 3 = 0, 'x', 'y') AS playlist_id",
        "length(bin(id)) div 2 AS tier",
        "exp(hash(id) / 1e9) AS stats_smooth",
        "if(pmod(hash(id), 10) < 8, 0, id % 3) AS stats_tied",
        "if(id % 50 = 0, id, double('nan')) AS stats_sparse",
    )


@pytest.fixture(scope="module")
def values(players):
    wide_pdf = players.toArrow().to_pandas()
    stat_cols = [name for name in wide_pdf if name.startswith("stats_")]
    return wide_pdf.melt(["replay_id", "playlist_id", "tier"], stat_cols, "statistic")


def test_approximate_percentiles_are_within_tolerance_and_monotonic(players, values):
    estimates_pdf = (
        approximate_percentile_profiles(players).drop("value").toArrow().to_pandas()
    )
    joined_pdf = values.merge(estimates_pdf, how="outer", validate="1:1").sort_values(
        "value"
    )
    assert (joined_pdf.percentile.isna() == joined_pdf.value.isna()).all()
    exact = joined_pdf.groupby(SERIES_KEY).value.rank(pct=True)
    assert (joined_pdf.percentile - exact).abs().max() <= 0.013
    assert joined_pdf.groupby(SERIES_KEY).percentile.diff().min() >= 0
    assert joined_pdf.groupby([*SERIES_KEY, "value"]).percentile.nunique().max() == 1


def test_thresholds_are_observed_values_within_one_percent_rank_error(players, values):
    thresholds_pdf = quantile_thresholds(players).toArrow().to_pandas()
    groups = values.dropna().merge(thresholds_pdf, how="outer").groupby(SERIES_KEY)
    for _, group in groups:
        assert group.n.iloc[0] == len(group) and (group.value == group.threshold).any()
        assert (group.value < group.threshold).mean() <= 0.86
        assert (group.value <= group.threshold).mean() >= 0.84


@pytest.mark.parametrize("bracket", [(0.48, 0.52), (0.1, 0.2)], ids=["hit", "missed"])
def test_medians_are_exact_for_groups_much_larger_than_sketch(players, values, bracket):
    medians = (
        stat_profile(players, bracket)
        .toArrow()
        .to_pandas()
        .set_index(SERIES_KEY)
        .sort_index()
        .median_value
    )
    exact = values.groupby(SERIES_KEY).value.median()
    assert medians.tolist() == pytest.approx(exact.tolist(), rel=1e-12, nan_ok=True)


def test_distinct_account_estimates_are_within_five_percent_for_every_grouping_set(
    players,
):
    cube = players.cube("playlist_id", "tier")
    exact_df = cube.agg(F.count("*"), F.count_distinct("player_id"), F.grouping_id())
    scopes = ["stratum", "playlist", "tier", "all"]
    expected = {
        (scopes[grouping_id], playlist or "all", tier or 0): (
            row_count,
            pytest.approx(account_count, rel=0.05, abs=2),
        )
        for playlist, tier, row_count, account_count, grouping_id in collect_sorted_rows(
            exact_df
        )
    }
    assert {
        row[:3]: row[3:]
        for row in collect_sorted_rows(estimate_distinct_accounts(players))
    } == expected


def test_identical_players_form_single_style_cluster(spark):
    assignments_df, _ = cluster_play_styles(
        player_rows(table(spark, [replay("m")])), table(spark, [], PLAYER_TABLE)
    )
    assert collect_sorted_rows(assignments_df, "style", "distance") == [
        (0, 0.0),
        (0, 0.0),
    ]
