"""Evaluation reports for the models and tagging rules."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlens.domain import RANKS, STRATUM_KEY, TEAMS, Ranks
from tierlens.functions.arrays import array_mean, string_array_literal
from tierlens.functions.matches import team_goals
from tierlens.functions.numbers import format_percent, rank_label
from tierlens.functions.tags import SMURF_GAP, TAGS, tag_names
from tierlens.functions.times import parse_match_time, utc_month
from tierlens.models.scoring import MAX_MISSING_FEATURES
from tierlens.operators.analysis import explode_players
from tierlens.operators.percentiles import with_cohort_size
from tierlens.schema import numeric_columns


def has_tag(name: str) -> Column:
    return F.array_contains("tags.name", name)


def tier_error() -> Column:
    return F.col("predicted_tier") - F.col("tier")


def build_match_report(analyzed_replays: DataFrame, ranks: Ranks = RANKS) -> DataFrame:
    """Build a human-readable report of each player's team, name, predicted rank and tags."""
    return explode_players(
        analyzed_replays, F.col("min_rank.id").alias("real_rank")
    ).select(
        "replay_id",
        "slot",
        "team",
        "name",
        rank_label(F.col("predicted_tier"), ranks).alias("predicted_rank"),
        rank_label(F.col("match_tier"), ranks).alias("match_rank"),
        "real_rank",
        tag_names(F.col("tags")).alias("tags"),
    )


def prediction_pairs(players: DataFrame) -> DataFrame:
    """Keep players with a non-null `predicted_tier` and rename that column to `prediction`."""
    return players.filter("predicted_tier IS NOT NULL").withColumnRenamed(
        "predicted_tier", "prediction"
    )


def outcome_counts(players: DataFrame) -> DataFrame:
    """Aggregate analyzed players, weighted by `weight`, into the input for the three reports below.

    Returns one row per playlist, tier, prediction and, if the players are tagged, set of tag names.
    `n` counts the group's players, and `replays` counts the replays whose first player is in the group.
    """
    group_columns = [*STRATUM_KEY, F.col("predicted_tier").alias("prediction")]
    if "tags" in players.columns:
        group_columns.append(F.col("tags.name").alias("tag_names"))
    return players.groupBy(group_columns).agg(
        F.sum("weight").alias("n"),
        F.expr("sum(if(slot = 0, weight, 0))").alias("replays"),
    )


def confusion_counts(outcomes: DataFrame, *group_columns: str) -> DataFrame:
    """Count players by actual and predicted tier, overall or per `group_columns` (e.g. playlist)."""
    prediction_window = Window.partitionBy(*group_columns, "tier").orderBy("prediction")
    return (
        outcomes.filter(
            F.isnotnull("prediction") & F.col("tier").between(min(RANKS), max(RANKS))
        )
        .groupBy(*group_columns, "tier", "prediction")
        .agg(F.sum("n").alias("n"))
        .withColumns(
            {
                "is_correct": F.col("tier") == F.col("prediction"),
                "position": F.row_number().over(prediction_window),
            }
        )
    )


def tier_accuracy(outcomes: DataFrame) -> DataFrame:
    """Compute the mean absolute error and accuracy of the predicted tiers per playlist."""
    return (
        outcomes.filter("prediction IS NOT NULL")
        .groupBy("playlist_id")
        .agg(
            F.sum("n").alias("pairs"),
            F.expr("sum(n * abs(prediction - tier)) / sum(n)").alias("mae"),
            F.expr("sum(if(prediction = tier, n, 0)) / sum(n)").alias("accuracy"),
        )
    )


def tag_frequency(outcomes: DataFrame) -> DataFrame:
    """Count the players with each tag, ranking tags by descending frequency."""
    totals = outcomes.agg(
        F.sum("replays").alias("total_replays"),
        F.sum("n").alias("total_players"),
        *(
            F.sum(F.when(F.array_contains("tag_names", name), F.col("n"))).alias(name)
            for name in TAGS
        ),
    )
    counts = totals.unpivot(["total_replays", "total_players"], list(TAGS), "tag", "n")
    return counts.filter("n > 0").select(
        "tag",
        "n",
        "total_replays",
        "total_players",
        (100 * F.col("n") / F.col("total_players")).alias("pct"),
        format_percent("n", "total_players").alias("pct_text"),
        F.row_number().over(Window.orderBy(F.desc("n"), "tag")).alias("position"),
    )


def tag_rates(analyzed_replays: DataFrame, population: DataFrame) -> DataFrame:
    """Compute each tag's rate among players with a prediction, per stratum, along with the cohort size."""
    counts = (
        prediction_pairs(explode_players(analyzed_replays))
        .groupBy(STRATUM_KEY)
        .agg(
            F.count("*").alias("players"),
            *(F.count_if(has_tag(name)).alias(name) for name in TAGS),
        )
    )
    rates = counts.unpivot(
        [*STRATUM_KEY, "players"], list(TAGS), "tag", "tagged"
    ).select(
        *STRATUM_KEY,
        "tag",
        "players",
        "tagged",
        (F.col("tagged") / F.col("players")).alias("rate"),
    )
    return with_cohort_size(rates, population)


def error_by_month(scored_replays: DataFrame) -> DataFrame:
    """Compute bias, error metrics and withheld prediction counts per playlist and UTC match month."""
    month = F.coalesce(utc_month(parse_match_time()), F.lit("unknown"))
    error = tier_error()
    return (
        explode_players(scored_replays, month.alias("play_month"))
        .groupBy("playlist_id", "play_month")
        .agg(
            F.count("*").alias("player_rows"),
            F.count_if(error.isNull()).alias("withheld"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(error)).alias("mae"),
            F.avg((error == 0).cast("double")).alias("accuracy"),
            F.avg((error > SMURF_GAP).cast("double")).alias("smurf_rate"),
        )
    )


def prediction_vs_outcome(scored_replays: DataFrame) -> DataFrame:
    """Report per playlist how often the predicted favourite won and the best player was the in-game MVP.

    Only matches with a winner and at least one prediction on each team are counted.
    """

    def mean_predicted_tier(team: str) -> Column:
        team_players = F.filter("players", lambda player: player["team"] == team)
        return array_mean(team_players["predicted_tier"])

    blue_tier, orange_tier = (mean_predicted_tier(team) for team in TEAMS)
    matches = scored_replays.filter(team_goals("blue") != team_goals("orange")).select(
        "playlist_id",
        "winner",
        (blue_tier - orange_tier).alias("lead"),
        F.get("players", "best_slot").alias("best"),
    )
    tier_diff = F.col("lead")
    favourite = F.when(tier_diff > 0, "blue").when(tier_diff < 0, "orange")
    favourite_wins = F.count_if(favourite == F.col("winner"))
    return (
        matches.groupBy("playlist_id")
        .agg(
            F.count(tier_diff).alias("matches"),
            F.count(favourite).alias("with_favourite"),
            favourite_wins.alias("favourite_wins"),
            F.try_divide(favourite_wins, F.count(favourite)).alias(
                "favourite_win_rate"
            ),
            F.count(F.when(F.col("best.winner"), tier_diff)).alias("best_on_winner"),
            F.count(F.when(F.col("best.stats_core_mvp"), tier_diff)).alias(
                "best_is_mvp"
            ),
        )
        .filter("matches > 0")
    )


def feature_coverage(
    players: DataFrame, model_table: DataFrame, max_missing: int = MAX_MISSING_FEATURES
) -> DataFrame:
    """Report each model feature's split count, missing rows, and missing rows with a withheld prediction.

    Players are first aggregated by missing-value pattern, encoded as one character per column, so
    the per-feature work runs once per pattern instead of once per player.
    """
    columns = numeric_columns(players)
    null_flags_sql = ", ".join(
        f"nvl2(nanvl(cast(`{name}` as double), null), '+', '-')" for name in columns
    )
    pattern_counts = players.groupBy(
        "playlist_id", F.expr(f"concat({null_flags_sql})").alias("pattern")
    ).count()

    def is_missing(feature: Column) -> Column:
        position = F.array_position(string_array_literal(columns), feature).cast("int")
        return (position == 0) | (F.substr("pattern", position, F.lit(1)) == "-")

    missing_counts = (
        pattern_counts.join(
            model_table.select("playlist_id", "features"), "playlist_id"
        )
        .withColumn("gaps", F.transform("features", is_missing))
        .withColumn("withheld", F.size(F.array_remove("gaps", False)) > max_missing)
        .select(
            "playlist_id",
            "count",
            "withheld",
            F.posexplode("gaps").alias("position", "gap"),
        )
        .groupBy("playlist_id", "position")
        .agg(
            F.sum("count").alias("player_rows"),
            F.expr("sum(if(gap, count, 0))").alias("missing_rows"),
            F.expr("sum(if(gap AND withheld, count, 0))").alias("withheld_rows"),
        )
    )
    split_features = F.flatten("trees.nodes")["feature"]
    feature_usage = model_table.select(
        "playlist_id",
        split_features.alias("tested"),
        F.posexplode("features").alias("position", "feature"),
    )
    split_count = F.size(
        F.filter("tested", lambda feature: feature == F.col("position"))
    )
    return (
        feature_usage.select(
            "playlist_id",
            "position",
            "feature",
            split_count.cast("long").alias("split_count"),
        )
        .join(missing_counts, ["playlist_id", "position"], "left")
        .fillna(0)
    )
