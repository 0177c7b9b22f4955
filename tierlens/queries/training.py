"""Model training and evaluation queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.distributed.staging import materialize, new_scratch_path
from tierlens.domain import ROW_KEY, STRATUM_KEY
from tierlens.functions.tags import tag_names
from tierlens.models import validation
from tierlens.models.training import train_models
from tierlens.operators.analysis import analyze_replays, explode_players
from tierlens.operators.annotation import annotate_replays
from tierlens.operators.fetches import extract_new_replays
from tierlens.operators.players import player_rows
from tierlens.operators.sampling import exclude_sampled, only_sampled
from tierlens.plans import train
from tierlens.plans.rebuild import Rebuild
from tierlens.sources.documents import write_analysis
from tierlens.sources.model_store import load_models, read_manifest
from tierlens.sources.replay_store import ReplayStore
from tierlens.sources.tables import Tables


def _load_all_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_rows(Tables(spark, data_dir).spread("replays"))


def train_tier_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the full corpus and return each model's holdout metrics."""
    model_dir = new_scratch_path(spark, "models")
    run = train.train_tier_models(_load_all_players(spark, data_dir), model_dir)
    feature_counts = read_manifest(spark, model_dir).select(
        "playlist_id", F.size("features").alias("feature_count")
    )
    return feature_counts.join(run.metrics, "playlist_id")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the full corpus and rank each model's features by importance."""
    model_dir = new_scratch_path(spark, "models")
    train.train_tier_models(_load_all_players(spark, data_dir), model_dir)
    return train.feature_ranking(read_manifest(spark, model_dir))


def score_with_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save models, then reload them and score every player row."""
    model_dir = new_scratch_path(spark, "models")
    players = _load_all_players(spark, data_dir)
    run = train.train_tier_models(players, model_dir)
    scored = train.score_players(
        run.mark_holdout(players), model_dir, new_scratch_path(spark, "scoring")
    )
    return scored.select(
        *ROW_KEY,
        *STRATUM_KEY,
        "held_out",
        "missing",
        "raw_prediction",
        "predicted_tier",
    )


def analyze_new_with_fresh_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the stored corpus, then analyze the fetched replays that are not yet in it."""
    tables = Tables(spark, data_dir)
    folder = new_scratch_path(spark, "fresh")
    train.train_tier_models(_load_all_players(spark, data_dir), f"{folder}/models")
    new_replays = extract_new_replays(tables["replay_fetches"], tables["replays"])
    models = load_models(spark, f"{folder}/models")
    analyzed = materialize(
        analyze_replays(new_replays.drop("fetch_id"), models, tables["population"])
    )
    write_analysis(annotate_replays(analyzed), f"{folder}/documents")
    tags = tag_names(F.col("tags")).alias("tags")
    return explode_players(analyzed).select(
        *ROW_KEY,
        *STRATUM_KEY,
        "missing",
        "predicted_tier",
        "is_best",
        tags,
        "match_tier",
    )


def compare_fresh_and_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train without the test and population rows, then compare the new and stored models on the test set."""
    tables = Tables(spark, data_dir)
    players = _load_all_players(spark, data_dir)
    test_rows = tables["test_rows"]
    run = train_models(exclude_sampled(players, tables["population"], test_rows))
    input_counts = run.metrics.selectExpr(
        "playlist_id", "train_rows + holdout_rows AS input_rows"
    )
    error_metrics = validation.compare_models(
        only_sampled(players, test_rows), tables.models(), run.models
    )
    return input_counts.join(error_metrics, "playlist_id")


def tune_tier_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each playlist's tree depth by cross-validation and save the best models."""
    return train.tune_tier_models(
        _load_all_players(spark, data_dir), new_scratch_path(spark, "models")
    )


def season_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each season using models trained on earlier seasons."""
    players = player_rows(Tables(spark, data_dir).spread("replays"), keep=["season"])
    return validation.backtest_by_season(players)


def play_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster team players into four play styles and write each cluster's centroid and size."""
    tables = Tables(spark, data_dir)
    return train.cluster_play_styles(
        tables["replays"], tables["population"], new_scratch_path(spark, "styles")
    )


def _create_rebuild_pipeline(tables: Tables) -> Rebuild:
    folder = new_scratch_path(tables.spark, "rebuild")
    store = ReplayStore(tables.spark, f"{folder}/store", tables.path("replays"))
    return Rebuild(store, tables["replay_fetches"], folder)


def rebuild_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, split, train and evaluate in one restartable run."""
    return _create_rebuild_pipeline(Tables(spark, data_dir)).run()


def rebuild_confusion_by_playlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full rebuild and count actual versus predicted tiers for each playlist's new model."""
    pipeline = _create_rebuild_pipeline(Tables(spark, data_dir))
    pipeline.run()
    return pipeline.confusion()
