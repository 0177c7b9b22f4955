"""Resumable end-to-end pipeline: ingest fetched replays, split them, then train and evaluate new models."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlens.domain import RANKED_PLAYLISTS, RANKS, STRATUM_KEY
from tierlens.models.training import ForestSettings
from tierlens.operators.players import filter_segment
from tierlens.operators.sampling import SPLITS, SplitSizes, with_split_sizes
from tierlens.plans.evaluate import evaluate_test_set
from tierlens.plans.prepare import prepare_splits
from tierlens.plans.train import train_tier_models
from tierlens.sources import folders
from tierlens.sources.model_store import load_models, read_manifest
from tierlens.sources.publishing import publish
from tierlens.sources.replay_store import ReplayStore
from tierlens.sources.splits import read_splits
from tierlens.sources.tables import spread

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Rebuild:
    """A single rebuild that writes its output under `folder`. Use a new folder for each rebuild.

    Stages share data only through storage, and each stage's output folder is published on completion.
    Rerunning with the same folder resumes from the first stage with no output.
    """

    store: ReplayStore
    fetches: DataFrame
    folder: str
    sizes: SplitSizes = SplitSizes()
    settings: ForestSettings = ForestSettings()

    def run(self) -> DataFrame:
        """Run the remaining stages, and return the split sizes and accuracy for each ranked playlist."""
        stages = {
            "ingested": self.ingest,
            "splits": self.split,
            "models": self.train,
            "evaluation": self.evaluate,
        }
        for name, stage in stages.items():
            self._run_once(stage, f"{self.folder}/{name}")
        return self.summary()

    def ingest(self, output_path: str) -> None:
        self.store.merge(self.fetches)
        folders.touch(self.store.spark, f"{output_path}/_SUCCESS")

    def split(self, output_path: str) -> None:
        prepare_splits(
            spread(self.store.read()), output_path, self.sizes, self.settings.seed
        )

    def train(self, output_path: str) -> None:
        train_tier_models(self._set("train"), output_path, self.settings)

    def evaluate(self, output_path: str) -> None:
        models = load_models(self.store.spark, f"{self.folder}/models")
        test_rows = self._set("test")
        population = self._set("population")
        evaluate_test_set(
            test_rows,
            self.store.read(),
            models,
            output_path,
            population,
            RANKED_PLAYLISTS,
        )

    def summary(self) -> DataFrame:
        spark = self.store.spark
        sizes = (
            self._strata()
            .groupBy("playlist_id")
            .agg(*(F.sum(split).alias(f"{split}_size") for split in SPLITS))
        )
        trained_playlists = read_manifest(spark, f"{self.folder}/models").select(
            "playlist_id", F.lit(True).alias("has_model")
        )
        return (
            sizes.join(trained_playlists, "playlist_id", "left")
            .join(
                spark.read.parquet(f"{self.folder}/evaluation/accuracy"),
                "playlist_id",
                "left",
            )
            .fillna({"has_model": False, "pairs": 0})
        )

    def confusion(self) -> DataFrame:
        """Return a completed run's confusion matrix for the non-empty ranked strata, including zero counts."""
        join_keys = [*STRATUM_KEY, "prediction"]
        cells = (
            self._strata()
            .filter("players > 0")
            .filter(F.col("tier").isin(list(RANKS)))
            .select(
                *STRATUM_KEY,
                F.explode(F.lit(list(RANKS))).alias("prediction"),
                F.col("test").alias("test_size"),
                F.col("train").alias("train_size"),
            )
        )
        counts = self.store.spark.read.parquet(
            f"{self.folder}/evaluation/playlist_confusion"
        )
        matrix = cells.join(counts.select(*join_keys, "n"), join_keys, "left").fillna(
            {"n": 0}
        )
        return matrix.withColumn("is_correct", F.col("tier") == F.col("prediction"))

    def _strata(self) -> DataFrame:
        quotas = self.store.spark.read.parquet(f"{self.folder}/splits/strata")
        return with_split_sizes(filter_segment(quotas, RANKED_PLAYLISTS))

    def _run_once(self, stage: Callable[[str], None], output_path: str) -> None:
        if folders.exists(self.store.spark, output_path):
            log.info("stage %s is already finished", stage.__name__)
        else:
            publish(self.store.spark, output_path, stage)

    def _set(self, split: str) -> DataFrame:
        return read_splits(self.store.spark, f"{self.folder}/splits/sets", split).drop(
            "split"
        )
