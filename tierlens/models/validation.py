"""Model validation: cross-validation, backtesting and model comparison."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlens.distributed.joins import lookup
from tierlens.distributed.staging import materialize
from tierlens.domain import RANKED_PLAYLISTS
from tierlens.models.forest import Forest
from tierlens.models.metrics import mean_absolute_error, root_mean_squared_error
from tierlens.models.scoring import Models, score_row
from tierlens.models.training import (
    MIN_TRAINING_ROWS,
    ForestSettings,
    TrainingSet,
    fit_forests,
    stage_examples,
)
from tierlens.operators.features import null_counts, select_features
from tierlens.operators.players import filter_segment
from tierlens.operators.sampling import assign_folds
from tierlens.schema import statistic_columns

CANDIDATE_DEPTHS = (4, 8, 12)
MIN_REPLAYS_PER_FOLD = 4


def _variant_key(variant_column: str) -> Column:
    """Build the model key for one fold or season of a playlist."""
    return F.concat_ws("/", "playlist_id", variant_column)


def _error_metrics(prediction: Column, prefix: str = "") -> list[Column]:
    return [
        mean_absolute_error(prediction).alias(f"{prefix}mae"),
        root_mean_squared_error(prediction).alias(f"{prefix}rmse"),
    ]


def tune_depth(
    players: DataFrame,
    depths: Sequence[int] = CANDIDATE_DEPTHS,
    num_folds: int = 3,
    settings: ForestSettings = ForestSettings(),
    playlists: Sequence[str] = RANKED_PLAYLISTS,
) -> tuple[DataFrame, dict[str, Forest]]:
    """Cross-validate tree depths per playlist; return the trials and the best models, refitted.

    Folds are grouped by replay, since its players share a label. Trees grow level by level, so a
    shallow forest is a truncated deep one: each fold is fitted once and evaluated at every depth.
    """
    spark = players.sparkSession
    rows = stage_examples(players, playlists)
    replay_counts = rows.groupBy("playlist_id").agg(
        F.count_distinct("replay_id").alias("replays")
    )
    eligible_playlists = replay_counts.filter(
        F.col("replays") >= MIN_REPLAYS_PER_FOLD * num_folds
    )
    selected_features = select_features(null_counts(rows), statistic_columns(rows))
    playlist_specs = selected_features.join(
        eligible_playlists, "playlist_id", "left_semi"
    ).collect()
    rows_with_folds = assign_folds(rows, num_folds, settings.seed)

    max_depth_settings = replace(settings, max_depth=max(depths))
    fold_models = fit_forests(
        spark,
        {
            f"{playlist}/{fold}": TrainingSet(
                filter_segment(rows_with_folds, [playlist]).filter(
                    F.col("fold") != fold
                ),
                row_count - row_count // num_folds,
                features,
                max_depth_settings,
            )
            for playlist, row_count, features in playlist_specs
            for fold in range(num_folds)
        },
    )
    scores_by_depth = F.array(
        *(
            F.struct(
                F.lit(depth).alias("max_depth"),
                score_row(rows, fold_models, _variant_key("fold"), depth).alias(
                    "score"
                ),
            )
            for depth in depths
        )
    )
    rank_window = Window.partitionBy("playlist_id").orderBy("rmse", "max_depth")
    trials = materialize(
        filter_segment(rows_with_folds, [spec.playlist_id for spec in playlist_specs])
        .select("playlist_id", "tier", F.inline(scores_by_depth))
        .groupBy("playlist_id", "max_depth")
        .agg(F.count("*").alias("n"), *_error_metrics(F.col("score.raw_prediction")))
        .withColumn("chosen", F.row_number().over(rank_window) == 1)
    )

    best_depths = dict(
        trials.filter("chosen").select("playlist_id", "max_depth").collect()
    )
    return trials, fit_forests(
        spark,
        {
            playlist: TrainingSet(
                filter_segment(rows, [playlist]),
                row_count,
                features,
                replace(settings, max_depth=best_depths[playlist]),
            )
            for playlist, row_count, features in playlist_specs
        },
    )


def _summarize_prior_seasons(rows: DataFrame) -> DataFrame:
    """Per playlist and season, return the row count, mean tier and usable features of all prior seasons."""
    season_stats = null_counts(
        rows, ["playlist_id", "season"], F.sum("tier").alias("tier_sum")
    )
    prior_window = (
        Window.partitionBy("playlist_id")
        .orderBy("season")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_null_counts = F.aggregate(
        "earlier_nulls",
        F.array_repeat(F.lit(0).cast("long"), F.size("nulls")),
        lambda acc, nulls: F.zip_with(acc, nulls, lambda a, b: a + b),
    )
    prior_stats = season_stats.select(
        "playlist_id",
        "season",
        "nulls",
        F.sum("player_rows").over(prior_window).alias("player_rows"),
        (
            F.sum("tier_sum").over(prior_window)
            / F.sum("player_rows").over(prior_window)
        ).alias("mean_tier"),
        F.collect_list("nulls").over(prior_window).alias("earlier_nulls"),
    ).filter(F.col("player_rows") >= MIN_TRAINING_ROWS)
    prior_stats = prior_stats.withColumn("nulls", prior_null_counts).drop(
        "earlier_nulls"
    )
    return select_features(prior_stats, statistic_columns(rows))


def backtest_by_season(
    players: DataFrame,
    settings: ForestSettings = ForestSettings(),
    playlists: Sequence[str] = RANKED_PLAYLISTS,
) -> DataFrame:
    """Evaluate each season with a model trained on prior seasons, using their mean tier as the baseline.

    `players` must include the replay's `season`. Feature selection also uses prior seasons only.
    """
    keys = ["playlist_id", "season"]
    rows = stage_examples(players.filter("season IS NOT NULL"), playlists)
    prior_stats = materialize(_summarize_prior_seasons(rows))
    models = fit_forests(
        players.sparkSession,
        {
            f"{summary.playlist_id}/{summary.season}": TrainingSet(
                filter_segment(rows, [summary.playlist_id]).filter(
                    F.col("season") < summary.season
                ),
                summary.player_rows,
                summary.features,
                settings,
            )
            for summary in prior_stats.collect()
        },
    )
    training_stats = prior_stats.select(
        *keys,
        "mean_tier",
        F.col("player_rows").alias("train_rows"),
        F.size("features").alias("feature_count"),
    )
    return materialize(
        lookup(rows, training_stats, keys, "inner")
        .withColumn("score", score_row(rows, models, _variant_key("season")))
        .groupBy(*keys, "train_rows")
        .agg(
            F.count("*").alias("scored_rows"),
            F.max("feature_count").alias("feature_count"),
            mean_absolute_error(F.col("mean_tier")).alias("baseline_mae"),
            *_error_metrics(F.col("score.raw_prediction")),
        )
    )


def compare_models(
    players: DataFrame, stored_models: Models, fresh_models: Models
) -> DataFrame:
    """Compare the errors of two sets of models on the same rows, for each playlist that both cover."""
    scores = {
        "stored": score_row(players, stored_models),
        "fresh": score_row(players, fresh_models),
    }
    metrics = [
        metric
        for name in scores
        for metric in _error_metrics(F.col(f"{name}.raw_prediction"), f"{name}_")
    ]
    return (
        filter_segment(players, sorted(stored_models.keys() & fresh_models.keys()))
        .withColumns(scores)
        .groupBy("playlist_id")
        .agg(F.count("*").alias("n"), *metrics)
        .withColumn("fresh_is_better", F.col("fresh_rmse") < F.col("stored_rmse"))
    )
