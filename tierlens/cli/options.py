"""Shared CLI options and the loaders that convert their values into job inputs."""

import posixpath
from argparse import BooleanOptionalAction
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tierlens import queries
from tierlens.domain import RANKS
from tierlens.models.scoring import Models
from tierlens.plans.release import Release, is_release
from tierlens.sources import folders
from tierlens.sources.documents import json_files_as_fetches, read_json_replays
from tierlens.sources.model_store import load_models
from tierlens.sources.player_csv import read_player_csv
from tierlens.sources.replay_store import ReplayStore, is_store
from tierlens.sources.splits import FILE_FORMATS, holds_splits, read_splits
from tierlens.sources.tables import models_from_table
from tierlens.sources.versioned import SnapshotTable


@dataclass(frozen=True)
class Option:
    """A CLI option. If `load` is set, the value is one or more input paths. `flag` defaults to the parameter name."""

    help: str
    load: Callable[[SparkSession, Any], Any] | None = None
    parsing: dict[str, Any] = field(default_factory=dict)
    flag: str | None = None


def _has_file_with_suffix(spark: SparkSession, path: str, suffix: str) -> bool:
    return any(name.endswith(suffix) for name in (path, *folders.children(spark, path)))


def _load_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _detect_json_suffix(spark: SparkSession, path: str) -> str | None:
    return next(
        (
            suffix
            for suffix in (".json", ".jsonl")
            if _has_file_with_suffix(spark, path, suffix)
        ),
        None,
    )


def _load_replay_source(spark: SparkSession, path: str) -> DataFrame:
    if is_store(spark, path):
        return ReplayStore(spark, path).read().drop("fetch_id")
    if suffix := _detect_json_suffix(spark, path):
        return read_json_replays(spark, path, whole_files=suffix == ".json")
    return spark.read.parquet(path).drop("fetch_id")


def _load_replays(spark: SparkSession, paths: list[str]) -> DataFrame:
    source_dfs = (_load_replay_source(spark, path) for path in paths)
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), source_dfs
    )


def _load_corpus(spark: SparkSession, paths: list[str]) -> DataFrame | ReplayStore:
    """Open a single store as a `ReplayStore` so its indexes can be used; otherwise load a DataFrame."""
    return (
        ReplayStore(spark, paths[0])
        if len(paths) == 1 and is_store(spark, paths[0])
        else _load_replays(spark, paths)
    )


def _load_fetches(spark: SparkSession, path: str) -> DataFrame:
    if suffix := _detect_json_suffix(spark, path):
        return json_files_as_fetches(spark, path, whole_files=suffix == ".json")
    return spark.read.parquet(path)


def _load_players(spark: SparkSession, path: str, split: str) -> DataFrame:
    if is_release(spark, path):
        return Release(spark, path).players(split)
    parent, name = posixpath.split(path.rstrip("/"))
    if name.startswith("split=") and holds_splits(spark, parent):
        return read_splits(spark, parent, name.removeprefix("split=")).drop("split")
    if _has_file_with_suffix(spark, path, ".csv"):
        return read_player_csv(spark, path)
    # Reading a snapshot table as plain Parquet would return the rows of every version.
    snapshot_table = SnapshotTable(spark, path)
    return (
        snapshot_table.read()
        if snapshot_table.latest() >= 0
        else spark.read.parquet(path, mergeSchema=True)
    )


def _load_models(spark: SparkSession, path: str) -> Models:
    if is_release(spark, path):
        return Release(spark, path).models()
    if folders.exists(spark, f"{path}/manifest"):
        return load_models(spark, path)
    return models_from_table(spark.read.parquet(path))


_NUMBER = {"type": int}
_MANY = {"nargs": "+"}
_SWITCH = {"action": "store_true"}
_RANK_ARGUMENT_KWARGS = {"choices": list(RANKS.values()), "metavar": "RANK"}

OPTIONS = {
    "out": Option("the folder to write to"),
    "data": Option("a folder that holds each table as <name>.parquet"),
    "query": Option(
        "the query to run",
        parsing={"choices": list(queries.catalog()), "metavar": "NAME"},
    ),
    "replays": Option(
        "replay stores, Parquet tables, .json files of one replay, or .jsonl files",
        _load_replays,
        _MANY,
    ),
    "corpus": Option(
        "a replay store, whose indexes are used, or any replays to scan",
        _load_corpus,
        _MANY,
        "replays",
    ),
    "keep": Option(
        "the earlier versions of the store that stay readable", parsing=_NUMBER | _MANY
    ),
    "place": Option("a folder that a job has written to"),
    "store": Option("the folder of the replay store"),
    "base": Option("a Parquet table of replays that a new store starts as"),
    "searches": Option("a Parquet table of search pages", _load_parquet),
    "fetches": Option(
        "a Parquet table of fetches, .json files of one replay, or .jsonl files",
        _load_fetches,
    ),
    "requests": Option("a Parquet table of analysis requests", _load_parquet),
    "csv": Option("a CSV export of player rows, or a folder of them"),
    "players": Option(
        "player rows, as Parquet, CSV or a release",
        partial(_load_players, split="train"),
    ),
    "population": Option(
        "the peers, as Parquet, CSV or a release",
        partial(_load_players, split="population"),
    ),
    "test_set": Option(
        "the test rows, as Parquet, CSV or a release",
        partial(_load_players, split="test"),
    ),
    "models": Option(
        "a folder of saved models, a release, or a Parquet table of forests",
        _load_models,
    ),
    "landing": Option("the folder in which Parquet files arrive"),
    "watched": Option(
        "the folder in which .json files of one replay and .jsonl files arrive"
    ),
    "max_files": Option("the most files to a batch", parsing=_NUMBER),
    "search_landing": Option(
        "the folder in which Parquet files of search pages arrive"
    ),
    "replay_id": Option("the id of the replay"),
    "name": Option("the player's name"),
    "seasons": Option("season numbers", parsing=_NUMBER | _MANY),
    "playlists": Option("playlist ids", parsing=_MANY),
    "ranks": Option("rank names", parsing=_RANK_ARGUMENT_KWARGS | _MANY),
    "min_rank": Option(
        "the lowest rank that a match may have", parsing=_RANK_ARGUMENT_KWARGS
    ),
    "max_rank": Option(
        "the highest rank that a match may have", parsing=_RANK_ARGUMENT_KWARGS
    ),
    "pro": Option(
        "only matches with, or without, a professional",
        parsing={"action": BooleanOptionalAction},
    ),
    "count": Option("how many replays to list", parsing=_NUMBER),
    "population_size": Option("peers per playlist, over all tiers", parsing=_NUMBER),
    "test_size": Option("test rows per playlist, over all tiers", parsing=_NUMBER),
    "seed": Option("the seed of every random draw", parsing=_NUMBER),
    "trees": Option("trees per forest", parsing=_NUMBER),
    "max_depth": Option("the depth of a tree", parsing=_NUMBER),
    "max_bins": Option("the most thresholds tried per feature", parsing=_NUMBER),
    "feature_subset": Option(
        "the features that a split may use: all, onethird, sqrt, log2 or a share"
    ),
    "depths": Option("the tree depths to try", parsing=_NUMBER | _MANY),
    "file_format": Option("the format of the sets", parsing={"choices": FILE_FORMATS}),
    "strict": Option(
        "fail if a stratum is too small for both samples", parsing=_SWITCH
    ),
    "distinct": Option(
        "count a replay once, however many test rows it has", parsing=_SWITCH
    ),
}
