"""Percentile and distribution queries over player statistics. None of these requires a model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.domain import ROW_KEY
from tierlens.functions.tags import STANDOUT_PERCENTILE
from tierlens.operators import percentiles, profiles
from tierlens.operators.players import player_rows
from tierlens.sources.tables import Tables

_ROLE_PERCENTILES = {
    "goals_pct": "stats_core_goals",
    "saves_pct": "stats_core_saves",
    "assists_pct": "stats_core_assists",
}
_HEADLINE_PERCENTILES = {
    **_ROLE_PERCENTILES,
    "score_pct": "stats_core_score",
    "speed_pct": "stats_movement_avg_speed",
}


def cohort_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's cohort percentiles for goals, saves and assists, and flag standouts in any of them."""
    tables = Tables(spark, data_dir)
    population = tables["population"]
    players = player_rows(tables["replays"], list(_ROLE_PERCENTILES.values()))
    ranked = percentiles.cohort_percentiles(players, population, _ROLE_PERCENTILES)
    is_standout = (F.greatest(*_ROLE_PERCENTILES) > STANDOUT_PERCENTILE).eqNullSafe(
        True
    )
    return percentiles.with_cohort_size(ranked, population).select(
        *ROW_KEY, "cohort_size", *_ROLE_PERCENTILES, is_standout.alias("standout")
    )


def corpus_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's exact corpus-wide percentiles for the five headline statistics."""
    players = player_rows(
        Tables(spark, data_dir)["replays"], list(_HEADLINE_PERCENTILES.values())
    )
    ranked = percentiles.corpus_percentiles(players, _HEADLINE_PERCENTILES)
    return ranked.select(*ROW_KEY, *_HEADLINE_PERCENTILES)


def full_percentile_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's cohort percentile for every statistic."""
    tables = Tables(spark, data_dir)
    return percentiles.percentile_profiles(
        player_rows(tables.spread("replays")), tables["population"]
    )


def approx_corpus_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's corpus-wide percentile for every statistic, to within 0.02."""
    return percentiles.approximate_percentile_profiles(
        player_rows(Tables(spark, data_dir).spread("replays"))
    )


def population_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each statistic between the corpus and the reference population."""
    tables = Tables(spark, data_dir)
    return percentiles.population_drift(
        player_rows(tables.spread("replays")), tables["population"]
    )


def tier_stat_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize player statistics by playlist and tier."""
    return profiles.stat_profile(player_rows(Tables(spark, data_dir).spread("replays")))


def stat_tier_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each statistic and tier."""
    return profiles.tier_correlation(
        player_rows(Tables(spark, data_dir).spread("replays"))
    )


def approx_tag_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top-15% threshold of each statistic by playlist and tier."""
    return profiles.quantile_thresholds(
        player_rows(Tables(spark, data_dir).spread("replays"))
    )


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct accounts in the corpus, with subtotals."""
    return profiles.estimate_distinct_accounts(
        player_rows(Tables(spark, data_dir)["replays"], [])
    )
