"""Queries that evaluate the stored models and the tag rules."""

from pyspark.sql import DataFrame, SparkSession

from tierlens.distributed.staging import new_scratch_path
from tierlens.models.metrics import regression_metrics
from tierlens.operators import evaluation, profiles
from tierlens.operators.players import player_rows
from tierlens.operators.sampling import only_sampled
from tierlens.plans.evaluate import Evaluation, evaluate_test_set, score_test_replays
from tierlens.queries.analysis import analyzed_replays, scored_replays
from tierlens.sources.tables import Tables


def _evaluate(tables: Tables, **settings) -> Evaluation:
    output_path = new_scratch_path(tables.spark, "evaluation")
    return evaluate_test_set(
        tables["test_rows"], tables["replays"], tables.models(), output_path, **settings
    )


def evaluate_tier_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tier confusion matrix for players in the test set's doubles replays."""
    return _evaluate(Tables(spark, data_dir)).confusion


def evaluate_tag_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each tag among players in the test set's doubles replays."""
    tables = Tables(spark, data_dir)
    return _evaluate(tables, population=tables["population"]).tag_frequency


def evaluate_tier_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error of the user-facing tiers in every playlist, counting each test replay once."""
    return _evaluate(Tables(spark, data_dir), playlists=None, distinct=True).accuracy


def playlist_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test set's distribution by playlist, largest first."""
    return profiles.playlist_counts(Tables(spark, data_dir)["test_rows"])


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven regression metrics for each stored model, using only players sampled into the test set."""
    tables = Tables(spark, data_dir)
    test_rows = tables["test_rows"]
    players = score_test_replays(test_rows, tables["replays"], tables.models())
    return regression_metrics(only_sampled(players, test_rows))


def model_error_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored models' error and bias by month."""
    return evaluation.error_by_month(scored_replays(Tables(spark, data_dir)))


def model_feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each feature of the stored models is missing in the corpus."""
    tables = Tables(spark, data_dir)
    return evaluation.feature_coverage(
        player_rows(tables["replays"]), tables["tier_models"]
    )


def prediction_vs_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the predictions with the actual match outcomes."""
    return evaluation.prediction_vs_outcome(scored_replays(Tables(spark, data_dir)))


def tag_rates_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of each tag by playlist and tier."""
    tables = Tables(spark, data_dir)
    return evaluation.tag_rates(analyzed_replays(tables), tables["population"])
