"""Search replays by id, by player name, or by a batch of filter combinations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlens.distributed.joins import lookup, prepare_join_side
from tierlens.distributed.ordered import top_per_group
from tierlens.domain import RANKS, Ranks
from tierlens.functions.matches import season_code
from tierlens.functions.numbers import rank_tier
from tierlens.functions.rosters import player_names
from tierlens.functions.times import recency_sort_key, parse_match_time, newest_first

MAX_HITS = 200

_EXACT_FILTERS = ("player_name", "season", "playlist_id", "pro")
_FILTER_KEY = ["exact", "bounds"]


def filter_by_replay_id(replays: DataFrame, replay_id: str) -> DataFrame:
    return replays.filter(F.col("id") == replay_id)


def explode_player_names(replays: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Return one row per replay and distinct player `name` in that replay."""
    replay_names = replays.select(
        F.col("id").alias("replay_id"),
        parse_match_time().alias("match_time"),
        *extra_columns,
        player_names().alias("name")
    )
    return replay_names.withColumn("name", F.explode_outer("name")).filter(
        "name IS NOT NULL"
    )


def get_latest_replays(replays: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Return each player name's latest replay, valid or not, with `extra_columns` evaluated on it.

    `replay_count` is the number of replays containing the name. This uses an aggregate rather than a
    window, so a skewed name with millions of replays is partially aggregated before the shuffle, and
    the same code works for streaming.
    """
    player_replays = explode_player_names(replays, *extra_columns)
    details = F.struct(*(name for name in player_replays.columns if name != "name"))
    latest = player_replays.groupBy("name").agg(
        F.min_by(details, recency_sort_key()).alias("newest"),
        F.count("*").alias("replay_count"),
    )
    return latest.select("name", "newest.*", "replay_count")


def find_replays(
    replays: DataFrame,
    playlists: Sequence[str] | None = None,
    seasons: Sequence[int] | None = None,
    min_rank: str | None = None,
    max_rank: str | None = None,
    pro: bool | None = None,
    player_name: str | None = None,
    count: int = MAX_HITS,
    ranks: Ranks = RANKS,
) -> DataFrame:
    """Run a single search, returning summaries of the latest `count` replays that match all given filters.

    Results are numbered from 1 in `position`. A null replay field never matches a filter, and a rank
    name that is not in `ranks` matches nothing. Each task emits only its own latest `count` rows.
    """
    filters = [
        (playlists, lambda values: F.col("playlist_id").isin(list(values))),
        (seasons, lambda values: F.col("season").isin(list(values))),
        (
            min_rank,
            lambda name: F.col("min_rank.tier") >= rank_tier(F.lit(name), ranks),
        ),
        (
            max_rank,
            lambda name: F.col("max_rank.tier") <= rank_tier(F.lit(name), ranks),
        ),
        (pro, lambda is_pro: F.col("pro") == is_pro),
        (player_name, lambda name: F.array_contains(player_names(), name)),
    ]
    for value, build_predicate in filters:
        if value is not None:
            replays = replays.filter(build_predicate(value))
    summaries = replays.select(
        F.col("id").alias("replay_id"),
        "link",
        parse_match_time().alias("match_time"),
        "playlist_id",
        "min_rank.tier",
    )
    latest = summaries.orderBy(newest_first()).limit(count)
    return latest.select(
        F.row_number().over(Window.orderBy(*newest_first())).alias("position"), "*"
    )


def _normalize_searches(searches: DataFrame, ranks: Ranks) -> DataFrame:
    """Drop searches with unknown ranks and pack the filters into two structs for null-safe comparison."""
    min_tier, max_tier = (
        rank_tier(F.col(bound), ranks) for bound in ("min_rank", "max_rank")
    )
    has_valid_ranks = (F.col("min_rank").isNull() | min_tier.isNotNull()) & (
        F.col("max_rank").isNull() | max_tier.isNotNull()
    )
    return searches.filter(has_valid_ranks).select(
        "search_id",
        "max_hits",
        F.struct(*_EXACT_FILTERS).alias("exact"),
        F.struct(min_tier.alias("lowest"), max_tier.alias("highest")).alias("bounds"),
    )


def _select_candidates(
    replays: DataFrame, searched_names: DataFrame, count: int
) -> DataFrame:
    """Return the latest `count` replays for each combination of filter column values.

    Each replay is considered once with a null `player_name`, and once per searched name it contains.
    """
    filter_columns = [
        season_code(F.col("season")).alias("season"),
        "playlist_id",
        "pro",
        F.col("min_rank.tier").alias("min_tier"),
        F.col("max_rank.tier").alias("max_tier"),
    ]
    without_name = replays.select(
        F.col("id").alias("replay_id"),
        parse_match_time().alias("match_time"),
        *filter_columns
    )
    with_name = explode_player_names(replays, *filter_columns).join(
        searched_names, "name", "left_semi"
    )
    candidates = without_name.unionByName(
        with_name.withColumnRenamed("name", "player_name"), allowMissingColumns=True
    )
    return top_per_group(
        candidates, [*_EXACT_FILTERS, "min_tier", "max_tier"], newest_first(), count
    )


def search_replays(searches: DataFrame, replays: DataFrame, ranks: Ranks) -> DataFrame:
    """Return the latest `max_hits` matches for each search as `(search_id, position, replay_id)`.

    Searches are deduplicated by their filters and never cross joined with the replays. Replays with
    the same filter column values match the same searches, so only the latest of each group can
    appear in a result. These candidates are expanded over every combination of unset filters, which
    turns matching into an equi-join followed by a filter on the rank bounds.
    """
    normalized_searches = _normalize_searches(searches, ranks)
    distinct_searches = normalized_searches.groupBy(_FILTER_KEY).agg(
        F.max("max_hits").alias("wanted")
    )
    queries = prepare_join_side(
        distinct_searches.withColumn("question", F.monotonically_increasing_id())
    )
    max_limit = queries.stored.agg(F.max("wanted")).first()[0] or 0
    searched_names = queries.table.select(
        F.col("exact.player_name").alias("name")
    ).dropna()

    candidates = _select_candidates(replays, searched_names, max_limit)
    for column in _EXACT_FILTERS[1:]:
        candidates = candidates.withColumn(
            column, F.explode(F.array_distinct(F.array(column, F.lit(None))))
        )
    matches = (
        candidates.withColumn("exact", F.struct(*_EXACT_FILTERS))
        .join(queries.table, "exact")
        .filter("bounds.lowest IS NULL OR min_tier >= bounds.lowest")
        .filter("bounds.highest IS NULL OR max_tier <= bounds.highest")
        .select("question", "wanted", "replay_id", "match_time")
    )
    results = top_per_group(matches, ["question"], newest_first(), max_limit)
    results = results.filter("position <= wanted").select(
        "question", "position", "replay_id"
    )
    return (
        lookup(
            normalized_searches.join(queries.table, _FILTER_KEY),
            results,
            ["question"],
            "inner",
        )
        .filter("position <= max_hits")
        .select("search_id", "position", "replay_id")
    )
