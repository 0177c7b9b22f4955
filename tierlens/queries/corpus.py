"""Queries that collect, store and search replays."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.distributed.staging import new_scratch_path
from tierlens.domain import RANKED_PLAYLISTS, Ranks
from tierlens.functions.matches import blue_won, match_winner, team_goals
from tierlens.functions.rosters import roster, roster_size
from tierlens.functions.times import parse_match_time
from tierlens.operators import census, collection, profiles, search
from tierlens.operators.collection import Grid
from tierlens.operators.fetches import filter_valid_fetches
from tierlens.plans import analyze, collect
from tierlens.schema import PLAYER_STATS, leaves
from tierlens.sources.replay_store import ReplayStore
from tierlens.sources.tables import Tables

# Fetch time cutoff for the first of two merges. The store's final contents do not depend on this value.
_FIRST_MERGE_CUTOFF = datetime(2025, 1, 10, tzinfo=UTC)

_SEARCHES = {
    "download": {
        "seasons": [15],
        "playlists": RANKED_PLAYLISTS,
        "min_rank": "champion-1",
        "max_rank": "champion-1",
        "pro": True,
        "count": 200,
    },
    "last": {"player_name": "Zelvorqui Relay", "count": 1},
}


def create_store(tables: Tables) -> ReplayStore:
    """Create a store with the data folder's `replays` table as its base."""
    return ReplayStore(
        tables.spark, new_scratch_path(tables.spark, "store"), tables.path("replays")
    )


def list_store_replays(store: ReplayStore) -> DataFrame:
    """List a store's replays with their origin: `stored` (base table) or `new` (merged later)."""
    origin = F.when(F.col("fetch_id").isNull(), "stored").otherwise("new")
    return store.read().select(
        "id", origin.alias("origin"), "fetch_id", "playlist_id", "title"
    )


def collect_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the download job, and list the replays that it added to the store."""
    tables = Tables(spark, data_dir)
    store = create_store(tables)
    grid = Grid(ranks=tables.ranks())
    collect.collect_replays(
        tables["search_pages"], tables["replay_fetches"], store, grid
    )
    return store.added().select(
        "id",
        "fetch_id",
        "playlist_id",
        "title",
        "min_rank.tier",
        roster_size().alias("players"),
    )


def merge_new_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all fetches into the store, and list each replay with its number of valid fetches."""
    tables = Tables(spark, data_dir)
    store = create_store(tables)
    fetches = tables["replay_fetches"]
    store.merge(fetches)
    fetch_counts = (
        filter_valid_fetches(fetches).groupBy("id").agg(F.count("*").alias("copies"))
    )
    return (
        list_store_replays(store).join(fetch_counts, "id", "left").fillna({"copies": 0})
    )


def _count_non_null_statistics() -> Column:
    values_sql = ", ".join(
        f"nanvl(cast({'.'.join(path)} as double), null)"
        for path, _ in leaves(PLAYER_STATS, "s")
    )
    return F.expr(
        f"size(array_compact(flatten(transform(stats, s -> array({values_sql})))))"
    )


def describe_replays(replays: DataFrame) -> DataFrame:
    """Summarize each replay, with counts of players and non-null statistics for completeness checks."""
    return replays.withColumn("stats", roster("stats")).select(
        "id",
        "playlist_id",
        "title",
        "min_rank.tier",
        parse_match_time().alias("match_time"),
        roster_size().alias("players"),
        _count_non_null_statistics().alias("stat_values"),
    )


def reopen_replay_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge fetches through separate store instances on one path, then reopen it and summarize every replay."""
    tables = Tables(spark, data_dir)
    path = create_store(tables).path
    fetches = tables["replay_fetches"]
    ReplayStore(spark, path).merge(
        fetches.filter(F.col("fetched_at") < _FIRST_MERGE_CUTOFF)
    )
    ReplayStore(spark, path).merge(fetches)
    return describe_replays(ReplayStore(spark, path).read())


def document_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each field of the fetched documents as decoded, unknown or mistyped."""
    return census.profile_json_fields(Tables(spark, data_dir).spread("replay_fetches"))


def read_replay_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each fetch, and return its outcome and a summary of its document."""
    fetches = Tables(spark, data_dir).spread("replay_fetches")
    documents, quarantine = collect.decode_documents(
        fetches, new_scratch_path(spark, "decode")
    )
    summaries = documents.withColumn("stats", roster("stats")).select(
        "fetch_id",
        F.lit("ok").alias("outcome"),
        "id",
        "playlist_id",
        "title",
        "min_rank.tier",
        team_goals("blue").alias("blue_goals"),
        team_goals("orange").alias("orange_goals"),
        parse_match_time().alias("match_time"),
        roster_size().alias("players"),
        _count_non_null_statistics().alias("stat_values"),
    )
    return summaries.unionByName(
        quarantine.select("fetch_id", "outcome"), allowMissingColumns=True
    )


def hydrate_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each fetched search hit with summary fields from its document."""
    tables = Tables(spark, data_dir)
    return collection.enrich_search_hits(
        tables["search_pages"], tables["replay_fetches"]
    )


def pending_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the replays in the search results that an interrupted download still has to fetch."""
    tables = Tables(spark, data_dir)
    return collection.find_pending_downloads(
        tables["search_pages"], tables["replay_fetches"], tables["replays"]
    )


def capped_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a balanced corpus from the latest 200 replays per season, playlist and rank."""
    tables = Tables(spark, data_dir)
    return collection.collect_capped(tables["replays"], Grid(ranks=tables.ranks()))


def collection_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the coverage of each cell in the collection grid."""
    tables = Tables(spark, data_dir)
    return collection.collection_coverage(tables["replays"], Grid(ranks=tables.ranks()))


def repeat_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find replays that duplicate a match stored under another id."""
    return collection.find_duplicate_uploads(Tables(spark, data_dir)["replays"])


def search_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all logged searches against the stored replays."""
    tables = Tables(spark, data_dir)
    return search.search_replays(
        tables["search_pages"], tables["replays"], tables.ranks()
    )


def run_searches(
    search_fn: Callable[..., DataFrame], replays: DataFrame | ReplayStore, ranks: Ranks
) -> DataFrame:
    """Run the predefined searches with `search_fn`, and return their hits labeled by `search_name`."""
    results = (
        search_fn(replays, ranks=ranks, **filters).withColumn(
            "search_name", F.lit(name)
        )
        for name, filters in _SEARCHES.items()
    )
    hits = reduce(DataFrame.union, results)
    return hits.select(
        "search_name", "position", "replay_id", "link", "playlist_id", "match_time"
    )


def find_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two predefined searches: a download search by season and rank, and a player name's latest match."""
    tables = Tables(spark, data_dir)
    return run_searches(search.find_replays, tables["replays"], tables.ranks())


def latest_replay_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest replay for each player name."""
    return search.get_latest_replays(Tables(spark, data_dir)["replays"])


def route_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each replay can be analyzed, with any rejection reason. Rejected replays are quarantined."""
    tables = Tables(spark, data_dir)
    return analyze.route_replays(
        tables["replays"], tables.models(), new_scratch_path(spark, "routes")
    )


def match_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score and winning team of each replay that has a score."""
    blue_goals = team_goals("blue")
    orange_goals = team_goals("orange")
    return (
        Tables(spark, data_dir)["replays"]
        .filter(blue_won().isNotNull())
        .select(
            F.col("id").alias("replay_id"),
            blue_goals.alias("blue_goals"),
            orange_goals.alias("orange_goals"),
            match_winner().alias("winner"),
            (blue_goals == orange_goals).alias("is_draw"),
        )
    )


def corpus_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus size, per playlist and in total."""
    return profiles.corpus_totals(Tables(spark, data_dir)["replays"])


def team_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find team totals that do not reconcile with the player-level statistics."""
    return profiles.team_total_audit(Tables(spark, data_dir)["replays"])
