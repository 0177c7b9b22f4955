"""Data profiling for the corpus: row counts, player summary statistics and consistency checks."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlens.distributed.joins import lookup
from tierlens.distributed.ordered import add_running_totals
from tierlens.distributed.staging import materialize
from tierlens.domain import SERIES_KEY, STRATUM_KEY, TEAMS
from tierlens.functions.arrays import array_count, array_sum
from tierlens.functions.matches import is_usable
from tierlens.functions.rosters import roster_size, team_roster
from tierlens.functions.tags import STANDOUT_PERCENTILE
from tierlens.operators.players import (
    with_statistic_names,
    player_rows,
    unpivot_statistics,
)
from tierlens.operators.quantiles import approximate_quantiles
from tierlens.schema import FLAG, statistic_columns

AUDITED_FIELDS = ("goals", "shots", "saves", "assists", "score")

# The margin on each side of the median is about six times the quantile sketch's rank error bound.
_MEDIAN_BRACKET = (0.48, 0.52)

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def playlist_counts(players: DataFrame) -> DataFrame:
    """Count rows per playlist and rank the playlists by descending count."""
    counts = players.groupBy("playlist_id").agg(F.count("*").alias("n"))
    rank_window = Window.orderBy(F.desc("n"), F.asc_nulls_last("playlist_id"))
    return counts.withColumn("position", F.row_number().over(rank_window))


def corpus_totals(replays: DataFrame) -> DataFrame:
    """Count replays, roster entries and accounts per playlist, ranked by size, with a grand total."""
    is_valid, entries = is_usable(), F.col("entries")
    metrics = {
        "replay_count": F.count("*"),
        "roster_entries": F.sum(entries),
        "valid_replays": F.count_if("valid"),
        "player_rows": F.sum(F.when(F.col("valid"), entries)),
    }
    is_total = (F.grouping("playlist_id") == 1).alias("is_total")
    counts = replays.withColumn("valid", is_valid).select(
        "playlist_id", "valid", roster_size().alias("entries")
    )
    counts = counts.rollup("playlist_id").agg(
        is_total, *(metric.alias(name) for name, metric in metrics.items())
    )
    player_rollup = player_rows(replays, []).rollup("playlist_id")
    account_counts = player_rollup.agg(
        is_total, F.count_distinct("player_id").alias("accounts")
    )
    default_total_row = replays.sparkSession.sql("SELECT true AS is_total")

    sums = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in (*metrics, "accounts")
    ]
    rank_window = Window.orderBy(
        F.desc("is_total"), F.desc("player_rows"), F.asc_nulls_last("playlist_id")
    )
    return (
        counts.unionByName(account_counts, allowMissingColumns=True)
        .unionByName(default_total_row, allowMissingColumns=True)
        .groupBy("is_total", "playlist_id")
        .agg(*sums)
        .select((F.row_number().over(rank_window) - 1).alias("position"), "*")
    )


def estimate_distinct_accounts(players: DataFrame) -> DataFrame:
    """Estimate distinct accounts per stratum, per playlist, per tier and overall.

    A single scan builds one HyperLogLog sketch per stratum; the subtotals merge those sketches.
    """
    stratum_sketches = players.groupBy(STRATUM_KEY).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg("player_id", _SKETCH_BITS).alias("sketch"),
    )
    aggregations = [
        F.coalesce(F.sum("rows"), F.lit(0)).alias("player_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("accounts"),
    ]
    scope = F.get(F.lit(["stratum", "playlist", "tier"]), F.grouping_id().cast("int"))
    grouped = stratum_sketches.groupingSets(
        [STRATUM_KEY, ["playlist_id"], ["tier"]], *STRATUM_KEY
    )
    return (
        grouped.agg(scope.alias("scope"), *aggregations)
        .unionByName(stratum_sketches.agg(*aggregations), allowMissingColumns=True)
        .fillna({"scope": "all", "playlist_id": "all", "tier": 0})
        .select("scope", *STRATUM_KEY, "player_rows", "accounts")
    )


def quantile_thresholds(
    players: DataFrame, probability: float = STANDOUT_PERCENTILE
) -> DataFrame:
    """Compute the approximate quantile at `probability` for each numeric statistic and stratum."""
    schema = players.schema
    statistics = [
        name for name in statistic_columns(players) if schema[name].dataType != FLAG
    ]
    quantiles = approximate_quantiles(players, statistics, [probability]).filter(
        "n > 0"
    )
    return with_statistic_names(
        quantiles.selectExpr(*SERIES_KEY, "n", "quantiles[0] AS threshold"), statistics
    )


def _profile_with_brackets(values: DataFrame, brackets: DataFrame) -> DataFrame:
    """Profile each series in `brackets`, setting `missed` if the bracket fails to resolve its median.

    Each series is binned into a histogram: one bin per distinct value from `low` to `high`, plus an
    underflow and an overflow bin. Values are shifted by a `centre` near the median before summing,
    which avoids catastrophic cancellation in the variance.
    """
    value = F.col("value")
    offset = F.col("value") - F.col("centre")
    bin_key = (
        F.when(value < F.col("low"), -math.inf)
        .when(value > F.col("high"), math.inf)
        .otherwise(value)
    )
    bins = (
        lookup(values, brackets, SERIES_KEY, "inner")
        .groupBy(*SERIES_KEY, bin_key.alias("bin"))
        .agg(
            F.count(value).alias("n"),
            F.min(value).alias("smallest"),
            F.max(value).alias("largest"),
            F.max("centre").alias("centre"),
            F.sum(offset).alias("offsets"),
            F.sum(offset * offset).alias("squares"),
        )
    )
    is_median_bin = F.expr(
        "n > 0 AND before <= total div 2 AND before + n >= (total + 1) div 2"
    )
    return (
        add_running_totals(bins, SERIES_KEY, ["bin"], "n")
        .groupBy(SERIES_KEY)
        .agg(
            F.sum("n").alias("n"),
            F.expr("max(centre) + try_divide(sum(offsets), sum(n))").alias(
                "mean_value"
            ),
            F.expr(
                "try_divide(sqrt(sum(n) * sum(squares) - pow(sum(offsets), 2)), sum(n))"
            ).alias("std_value"),
            F.min("smallest").alias("min_value"),
            F.avg(F.when(is_median_bin, F.col("smallest"))).alias("median_value"),
            F.max("largest").alias("max_value"),
            F.max("centre").alias("centre"),
            F.bool_or(is_median_bin & F.expr("smallest < largest")).alias("missed"),
        )
    )


def stat_profile(
    players: DataFrame, median_bracket: Sequence[float] = _MEDIAN_BRACKET
) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact median per statistic and stratum.

    The first pass brackets each median with a quantile sketch, so the second pass needs exact counts
    only for the few percent of values inside the bracket. A series whose bracket misses its median
    is recomputed without bounds.
    """
    statistics = statistic_columns(players)
    values = unpivot_statistics(players, statistics, STRATUM_KEY)
    brackets = approximate_quantiles(players, statistics, median_bracket).selectExpr(
        *SERIES_KEY,
        "quantiles[0] AS centre",
        "quantiles[0] AS low",
        "quantiles[1] AS high",
    )
    profile = materialize(_profile_with_brackets(values, brackets))
    missed_series = profile.filter("missed").select(*SERIES_KEY, "centre")
    if not missed_series.isEmpty():
        unbounded_brackets = missed_series.withColumns(
            {"low": F.lit(-math.inf), "high": F.lit(math.inf)}
        )
        profile = profile.filter("NOT missed").union(
            _profile_with_brackets(values, unbounded_brackets)
        )
    return with_statistic_names(profile.drop("centre", "missed"), statistics)


def tier_correlation(players: DataFrame) -> DataFrame:
    """Compute the Pearson correlation and regression slope of each statistic against tier, per playlist."""
    statistics = statistic_columns(players)
    value = F.col("value")
    tier = F.when(value.isNotNull(), F.col("tier"))
    moments = (
        unpivot_statistics(players, statistics, STRATUM_KEY)
        .groupBy("playlist_id", "statistic")
        .agg(
            F.count(value).alias("n"),
            F.covar_pop(value, tier).alias("covariance"),
            F.var_pop(value).alias("value_variance"),
            F.var_pop(tier).alias("tier_variance"),
            # Compare min and max, since floating-point error can give a constant a nonzero variance.
            (F.min(value) < F.max(value)).alias("value_varies"),
            (F.min(tier) < F.max(tier)).alias("tier_varies"),
        )
    )
    return with_statistic_names(moments, statistics).selectExpr(
        "playlist_id",
        "statistic",
        "n",
        "if(tier_varies AND value_varies,"
        " try_divide(covariance, sqrt(value_variance * tier_variance)), null) AS correlation",
        "if(tier_varies, if(value_varies, covariance / tier_variance, 0d), null) AS change_per_tier",
    )


def team_total_audit(
    replays: DataFrame, fields: Sequence[str] = AUDITED_FIELDS
) -> DataFrame:
    """Return the team totals of core statistics that do not match the sum over the team's players."""
    checks = F.array(
        *(
            F.struct(
                F.lit(team).alias("team"),
                F.lit(field).alias("field"),
                F.col(f"{team}.stats.core.{field}").alias("team_value"),
                team_roster(team, f"stats.core.{field}").alias("values"),
            )
            for team in TEAMS
            for field in fields
        )
    )
    values = F.col("values")
    return (
        replays.select(F.col("id").alias("replay_id"), F.inline(checks))
        .withColumns(
            {
                "player_sum": array_sum(values, "long"),
                "players_missing": F.size(values) - array_count(values),
            }
        )
        .filter("team_value != player_sum")
        .drop("values")
    )
