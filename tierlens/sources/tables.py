"""Readers for the input tables in a data directory."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierlens import schema
from tierlens.domain import Ranks
from tierlens.models.forest import Forest
from tierlens.sources import folders

# The replay and population schemas are inferred from the files so that new statistics are picked up.
_TABLE_SCHEMAS = {
    "search_pages": schema.SEARCH_PAGE,
    "replay_fetches": schema.FETCH,
    "analysis_requests": schema.REQUEST,
    "test_rows": schema.TEST_ROW,
    "player_csv_files": schema.CSV_FILE,
    "tier_models": schema.TIER_MODEL,
    "rank_names": schema.RANK_NAME,
}

_ROW_GROUP_BYTES = 128 * 2**20

# Models and rank names are config tables with one row per playlist or tier. Exceeding this limit
# means that the wrong table was passed.
_MAX_CONFIG_ROWS = 1_000


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], table_schema: StructType
) -> DataFrame:
    """Create a small DataFrame that is embedded in the query plan and needs no Python worker."""
    records = [dict(zip(table_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(table_schema)), table_schema
    )


def _collect_config_table(df: DataFrame) -> pa.Table:
    rows = df.limit(_MAX_CONFIG_ROWS + 1).toArrow()
    if len(rows) > _MAX_CONFIG_ROWS:
        raise ValueError(
            f"a table of {df.columns} cannot have over {_MAX_CONFIG_ROWS} rows"
        )
    return rows


def models_from_table(df: DataFrame) -> dict[str, Forest]:
    """Load the forest models from a `(playlist_id, features, trees)` table, keyed by playlist."""
    rows = _collect_config_table(df.select("playlist_id", "features", "trees.nodes"))
    return {
        playlist.as_py(): Forest(features.as_py(), pa.concat_arrays([trees.values]))
        for playlist, features, trees in zip(*rows.columns)
    }


def ranks_from_table(df: DataFrame) -> Ranks:
    """Load the rank names from a `(tier, rank_id)` table, keyed by tier."""
    tiers, names = (
        _collect_config_table(df.select("tier", "rank_id")).to_pydict().values()
    )
    return dict(sorted(zip(tiers, names)))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small table across all cores before expensive per-row work.

    Each Parquet row group is read by a single task, so a table with only one or two would leave the
    other cores idle. Larger tables already have enough input splits and are returned unchanged.
    """
    spark, files = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if 2 * len(files) > cores:
        return df
    if (
        sum(folders.size_in_bytes(spark, unquote(file)) for file in files)
        > _ROW_GROUP_BYTES
    ):
        return df
    return df.repartition(cores, df.columns[0])


@dataclass(frozen=True)
class Tables:
    """Reader for a directory that stores each table as `<name>.parquet`."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.load(
            self.path(name), "parquet", _TABLE_SCHEMAS.get(name)
        )

    def replay_fields(self, field_paths: Iterable[str]) -> DataFrame:
        """Read the replays with the schema pruned to `field_paths`, preserving nesting."""
        pruned_schema = schema.prune_schema(self["replays"].schema, field_paths)
        return self.spark.read.load(self.path("replays"), "parquet", pruned_schema)

    def spread(self, name: str) -> DataFrame:
        return spread(self[name])

    def models(self) -> dict[str, Forest]:
        return models_from_table(self["tier_models"])

    def ranks(self) -> Ranks:
        return ranks_from_table(self["rank_names"])
