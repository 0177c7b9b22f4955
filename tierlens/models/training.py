"""Train tier models. Each fit is a distributed job over its full training set."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.distributed.staging import materialize, new_scratch_path, stage_table
from tierlens.distributed.threads import run_concurrently
from tierlens.domain import RANKED_PLAYLISTS
from tierlens.models.forest import NODE_TYPE, Forest, ForestSettings
from tierlens.models.growing import grow_forest
from tierlens.models.metrics import METRICS, regression_metrics
from tierlens.models.scoring import predict_tiers
from tierlens.operators.features import null_counts, null_profile, select_features
from tierlens.operators.players import filter_segment
from tierlens.operators.sampling import build_holdout_splitter
from tierlens.schema import statistic_columns

MIN_TRAINING_ROWS = 8

# Spark ML shuffles gigabytes of mostly empty histograms for a deep forest, so it is only used up to this row count.
SMALL_FIT_ROWS_CONF_KEY = "spark.tierlens.smallFitRows"
_DEFAULT_SMALL_FIT_ROWS = 20_000

# Every Spark ML task sends one histogram per active node, regardless of its row count. Rows per task
# therefore scale with the square root of the total row count, between these two bounds.
_MIN_ROWS_PER_TASK = 1_000
_MAX_ROWS_PER_TASK = 500_000

_ROW_KEY_COLUMNS = ("replay_id", "player_id", "slot")


@dataclass(frozen=True)
class TrainingSet:
    """Inputs for fitting one forest. `row_count` only sizes the job, so a deterministic estimate is enough."""

    rows: DataFrame
    row_count: int
    features: Sequence[str]
    settings: ForestSettings


@dataclass(frozen=True)
class TrainingRun:
    """Fitted `models`, a function that flags their holdout rows, and metrics and dropped-statistics reports."""

    models: dict[str, Forest]
    mark_holdout: Callable[[DataFrame], DataFrame]
    metrics: DataFrame
    dropped_statistics: DataFrame


def _get_key_columns(players: DataFrame) -> list[str]:
    return [name for name in _ROW_KEY_COLUMNS if name in players.columns]


def stage_examples(players: DataFrame, playlists: Sequence[str]) -> DataFrame:
    """Stage the rows of `playlists` in a scratch table, so each fit reads only its own playlist."""
    return stage_table(
        filter_segment(players, playlists).drop("id", "date", "team"),
        "examples",
        "playlist_id",
    )


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble an ML vector, imputing null and NaN as 0 and clamping infinities, which Spark ML rejects."""
    feature_exprs = ", ".join(
        f"least(greatest(coalesce(nanvl(cast(`{name}` as double), 0d), 0d), -1e300d), 1e300d)"
        for name in features
    )
    return array_to_vector(F.expr(f"array({feature_exprs})"))


def export_forest(
    spark: SparkSession, model: RandomForestRegressionModel, features: Sequence[str]
) -> Forest:
    """Convert a Spark ML model to a `Forest`, so stored and newly fitted models share one scoring path.

    The Python API does not expose tree nodes, so they are read from the saved model's Parquet data.
    """
    model_path = new_scratch_path(spark, "forest")
    model.write().save(model_path)
    nodes = (
        spark.read.parquet(f"{model_path}/data")
        .select("treeID", "nodeData.*")
        .selectExpr(
            "treeID AS tree",
            "id",
            "nullif(split.featureIndex, -1) AS feature",
            "get(split.leftCategoriesOrThreshold, 0) AS threshold",
            "nullif(leftChild, -1) AS left_child",
            "nullif(rightChild, -1) AS right_child",
            "prediction AS value",
            "if(leftChild < 0, 0d, gain * impurityStats[0]) AS error_removed",
        )
        .toArrow()
        .sort_by([("tree", "ascending"), ("id", "ascending")])
    )
    offsets = np.append(0, np.cumsum(np.bincount(nodes["tree"]))).astype(np.int32)
    trees = pa.ListArray.from_arrays(
        offsets, nodes.select(NODE_TYPE.names).to_struct_array().combine_chunks()
    )
    feature_gains = np.bincount(
        nodes["feature"].fill_null(0), nodes["error_removed"], len(features)
    )
    return Forest(
        features, trees, (feature_gains / (feature_gains.sum() or 1.0)).tolist()
    )


def fit_regressor(training_set: TrainingSet) -> RandomForestRegressionModel:
    """Fit a forest that depends on the rows and seed, but not on the input partitioning or the cluster.

    Spark ML draws bootstrap samples by partition and row position. Examples are therefore repartitioned
    and sorted by a hash of their key, which also lets a retried task rebuild exactly the same partition.
    """
    row_count = training_set.row_count
    settings = training_set.settings
    rows = training_set.rows
    num_partitions = math.ceil(
        max(math.sqrt(row_count / _MIN_ROWS_PER_TASK), row_count / _MAX_ROWS_PER_TASK)
    )
    examples = (
        rows.withColumn("features", feature_vector(training_set.features))
        .select(
            "tier",
            "features",
            F.xxhash64(*_get_key_columns(rows), "tier", "features").alias("draw"),
        )
        .repartition(num_partitions, "draw")
        .sortWithinPartitions("draw")
    )
    regressor = RandomForestRegressor(
        labelCol="tier",
        featureSubsetStrategy=settings.feature_subset,
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        minInstancesPerNode=settings.min_leaf_rows,
        seed=settings.seed,
    )
    return regressor.fit(examples)


def fit_forests(
    spark: SparkSession, trainings: Mapping[str, TrainingSet]
) -> dict[str, Forest]:
    """Fit one forest per training set, running the fits concurrently."""
    max_spark_ml_rows = int(
        spark.conf.get(SMALL_FIT_ROWS_CONF_KEY, str(_DEFAULT_SMALL_FIT_ROWS))
    )

    def fit(training_set: TrainingSet) -> Forest:
        rows = training_set.rows
        row_count = training_set.row_count
        if row_count <= max_spark_ml_rows:
            return export_forest(
                spark, fit_regressor(training_set), training_set.features
            )
        return grow_forest(
            rows,
            row_count,
            _get_key_columns(rows),
            training_set.features,
            training_set.settings,
        )

    fit_jobs = [partial(fit, training_set) for training_set in trainings.values()]
    return dict(zip(trainings, run_concurrently(spark, fit_jobs)))


def train_models(
    players: DataFrame,
    settings: ForestSettings = ForestSettings(),
    playlists: Sequence[str] = RANKED_PLAYLISTS,
) -> TrainingRun:
    """Train one model per playlist, dropping sparse statistics and evaluating on a 25% holdout set.

    Playlists with fewer than `MIN_TRAINING_ROWS` rows are skipped.
    """
    statistics = statistic_columns(players)
    rows = stage_examples(players, playlists)
    counts = materialize(
        null_counts(rows).filter(F.col("player_rows") >= MIN_TRAINING_ROWS)
    )
    mark_holdout = build_holdout_splitter(
        rows, _get_key_columns(rows), seed=settings.seed
    )
    train_rows = mark_holdout(rows).filter("NOT held_out")
    models = fit_forests(
        players.sparkSession,
        {
            playlist: TrainingSet(
                filter_segment(train_rows, [playlist]), row_count, features, settings
            )
            for playlist, row_count, features in select_features(
                counts, statistics
            ).collect()
        },
    )
    holdout_metrics = regression_metrics(
        predict_tiers(mark_holdout(rows).filter("held_out"), models)
    )
    metrics = materialize(
        holdout_metrics.join(counts, "playlist_id").select(
            "playlist_id",
            (F.col("player_rows") - F.col("n")).alias("train_rows"),
            F.col("n").alias("holdout_rows"),
            *METRICS,
        )
    )
    dropped_statistics = null_profile(counts, statistics).filter("dropped")
    return TrainingRun(models, mark_holdout, metrics, dropped_statistics)
