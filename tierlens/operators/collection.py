"""Build a balanced corpus from a grid of seasons, playlists and ranks, and process search results."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.distributed.joins import lookup, prepare_join_side
from tierlens.distributed.ordered import first_per_group, top_per_group
from tierlens.distributed.positions import semi_join_in_place
from tierlens.domain import RANKED_PLAYLISTS, RANKS, Ranks
from tierlens.functions.matches import season_code
from tierlens.functions.numbers import rank_label
from tierlens.functions.times import parse_match_time, newest_first
from tierlens.operators.fetches import (
    ARRIVAL_ORDER,
    classify_fetches,
    decode_bodies,
    filter_valid_fetches,
    is_successful,
)
from tierlens.schema import COUNT, INT, TEXT, struct
from tierlens.sources.tables import literal_table

CELL_KEY = ["season", "playlist_id", "tier"]

_REPLAY_SUMMARY_SCHEMA = struct(
    id=TEXT, playlist_id=TEXT, season=COUNT, min_rank=struct(tier=INT)
)


@dataclass(frozen=True)
class Grid:
    """Collection targets: up to `per_cell` professional replays per season, playlist and rank."""

    seasons: Sequence[int] = (14, 15)
    playlists: Sequence[str] = RANKED_PLAYLISTS
    ranks: Ranks = field(default_factory=lambda: RANKS)
    per_cell: int = 200


def build_collection_grid(spark: SparkSession, grid: Grid) -> DataFrame:
    """Return one row per grid cell, with its 0-based iteration index in `cell`."""
    cell_keys = product(filter(None, grid.seasons), grid.playlists, sorted(grid.ranks))
    cells = literal_table(
        spark,
        [
            (*cell_key, grid.ranks[cell_key[-1]], index)
            for index, cell_key in enumerate(cell_keys)
        ],
        struct(season=COUNT, playlist_id=TEXT, tier=INT, rank_id=TEXT, cell=INT),
    )
    return cells.withColumn("season", season_code(F.col("season")))


def _filter_to_grid(replays: DataFrame, grid: Grid) -> DataFrame:
    tier = F.col("min_rank.tier")
    return replays.filter(
        F.col("pro")
        & F.col("season").isin([season for season in grid.seasons if season])
        & F.col("playlist_id").isin(list(grid.playlists))
        & tier.isin(list(grid.ranks))
        & (tier == F.col("max_rank.tier"))
    ).select(
        F.col("id").alias("replay_id"),
        season_code(F.col("season")).alias("season"),
        "playlist_id",
        tier,
        parse_match_time().alias("match_time"),
    )


def collect_capped(replays: DataFrame, grid: Grid) -> DataFrame:
    """Return the latest replays in each cell, limited to `grid.per_cell`."""
    latest_replays = top_per_group(
        _filter_to_grid(replays, grid), CELL_KEY, newest_first(), grid.per_cell
    )
    rank = rank_label(F.col("tier"), grid.ranks)
    return latest_replays.select(
        "replay_id", "season", "playlist_id", rank.alias("rank_id"), "position"
    )


def collection_coverage(replays: DataFrame, grid: Grid) -> DataFrame:
    """Return every cell with its stored replay count and its shortfall against `grid.per_cell`."""
    stored_counts = (
        _filter_to_grid(replays, grid)
        .groupBy(CELL_KEY)
        .agg(F.count("*").alias("stored"))
    )
    cells = build_collection_grid(replays.sparkSession, grid).join(
        stored_counts, CELL_KEY, "left"
    )
    shortfall = F.greatest(grid.per_cell - F.col("stored"), F.lit(0))
    return cells.fillna({"stored": 0}).select(
        "season",
        "playlist_id",
        "rank_id",
        "tier",
        "cell",
        "stored",
        shortfall.alias("shortfall"),
    )


def find_duplicate_uploads(replays: DataFrame) -> DataFrame:
    """Find replays whose match was already uploaded under another id, which the store cannot detect.

    `original_id` is the match's earliest upload, with ties broken by the smallest id.
    """
    uploads = replays.filter("match_guid != ''").select(
        F.col("id").alias("replay_id"),
        "match_guid",
        parse_match_time("created").alias("uploaded_at"),
    )
    upload_order = F.struct(F.isnull("uploaded_at"), "uploaded_at", "replay_id")
    matches = uploads.groupBy("match_guid").agg(
        F.min_by("replay_id", upload_order).alias("original_id"),
        F.count("*").alias("uploads"),
    )
    return (
        lookup(uploads, matches.filter("uploads > 1"), ["match_guid"], "inner")
        .filter("replay_id != original_id")
        .select("replay_id", "match_guid", "uploaded_at", "original_id", "uploads")
    )


def explode_search_hits(searches: DataFrame) -> DataFrame:
    """Explode successful searches to one row per hit with a link, with its 1-based `position` on the page."""
    hits = searches.filter(is_successful()).select(
        "search_id", "searched_at", F.posexplode("hits").alias("index", "hit")
    )
    return hits.select(
        "search_id",
        "searched_at",
        (F.col("index") + 1).alias("position"),
        "hit.id",
        "hit.link",
    ).filter("link IS NOT NULL")


def filter_grid_fetches(
    searches: DataFrame, fetches: DataFrame, grid: Grid
) -> DataFrame:
    """Keep fetches whose link was returned by a search for one of the grid's cells."""
    cell_searches = searches.filter(
        F.col("pro")
        & F.col("season").isin([season_code(F.lit(season)) for season in grid.seasons])
        & F.col("playlist_id").isin(list(grid.playlists))
        & F.col("min_rank").isin(list(grid.ranks.values()))
        & (F.col("min_rank") == F.col("max_rank"))
    )
    links = explode_search_hits(cell_searches).select("link").distinct()
    return semi_join_in_place(fetches, prepare_join_side(links), ["link"])


def enrich_search_hits(searches: DataFrame, fetches: DataFrame) -> DataFrame:
    """Join each search hit to the replay summary from its link's first valid fetch, dropping unmatched hits."""
    summaries = decode_bodies(
        filter_valid_fetches(fetches), _REPLAY_SUMMARY_SCHEMA, ["link", *ARRIVAL_ORDER]
    )
    first_summaries = first_per_group(summaries, ["link"], ARRIVAL_ORDER).select(
        "link",
        "fetch_id",
        F.col("id").alias("replay_id"),
        "playlist_id",
        "season",
        "min_rank.tier",
    )
    hits = explode_search_hits(searches).select("link", "search_id", "position")
    return lookup(hits, first_summaries, ["link"], "inner").drop("link")


def find_pending_downloads(
    searches: DataFrame, fetches: DataFrame, stored_replays: DataFrame
) -> DataFrame:
    """Find search result links with no stored replay or valid fetch, with their attempt count and last status."""
    hits = prepare_join_side(
        explode_search_hits(searches)
        .groupBy("link", "id")
        .agg(
            F.count("*").alias("listings"),
            F.min("searched_at").alias("first_listed_at"),
        )
    )
    unstored_links = (
        hits.absent_from(stored_replays, ["id"])
        .groupBy("link")
        .agg(
            F.sum("listings").alias("listings"),
            F.min("first_listed_at").alias("first_listed_at"),
        )
    )
    fetch_attempts = (
        classify_fetches(fetches)
        .groupBy("link")
        .agg(
            F.count("*").alias("attempts"),
            F.max_by("status_code", F.struct(*ARRIVAL_ORDER)).alias("last_status"),
            F.count("id").alias("documents"),
        )
    )
    links = unstored_links.join(fetch_attempts, "link", "left").fillna(
        {"attempts": 0, "documents": 0}
    )
    return links.filter("documents = 0").drop("documents")
