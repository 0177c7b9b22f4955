"""Point lookups and searches that use a store's indexes to read only the relevant data files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.distributed.joins import lookup, prepare_join_side
from tierlens.distributed.staging import materialize
from tierlens.domain import RANKS, Ranks
from tierlens.functions.extras import document_to_json
from tierlens.functions.numbers import rank_tier
from tierlens.functions.times import recency_sort_key, newest_first
from tierlens.operators.search import MAX_HITS, find_replays, filter_by_replay_id
from tierlens.schema import TEXT, struct
from tierlens.sources.replay_store import Location, ReplayStore, open_existing
from tierlens.sources.store_index import IDS, LOCATION, NAMES, RANGES
from tierlens.sources.tables import literal_table

# Maximum factor by which the number of files scanned grows between search iterations.
_WIDENING_FACTOR = 4


def _get_index_entries(store: ReplayStore, kind: str, term: str) -> DataFrame:
    return store.entries(
        kind, literal_table(store.spark, [[term]], struct(term=TEXT))
    ).filter(F.col("term") == term)


def lookup_replay(store: ReplayStore, replay_id: str) -> DataFrame:
    """Look up a replay by id, reading only its file. An unknown id returns no rows and opens no data file."""
    locations = _get_index_entries(store, IDS, replay_id).select(LOCATION).take(1)
    return filter_by_replay_id(store.read_files(locations), replay_id).drop("fetch_id")


def lookup_last_match(store: ReplayStore, name: str) -> DataFrame:
    """Look up the latest replay for a player name, reading only its file. An unknown name returns no rows."""
    latest = (
        _get_index_entries(store, NAMES, name)
        .orderBy(newest_first())
        .select(*LOCATION, "replay_id")
        .first()
    )
    replays = store.read_files([Location(latest.batch, latest.file)] if latest else [])
    return filter_by_replay_id(replays, latest and latest.replay_id).drop("fetch_id")


def _get_document_json(replay: DataFrame) -> str | None:
    (document_json,) = replay.select(document_to_json(replay)).first() or (None,)
    return document_json


def get_replay(spark: SparkSession, store: str, replay_id: str) -> str | None:
    """Return a replay's full JSON document from the store at the given path, or None if not found."""
    return _get_document_json(lookup_replay(open_existing(spark, store), replay_id))


def get_last_match(spark: SparkSession, store: str, name: str) -> str | None:
    """Return the full JSON document of the latest match for a player name, or None if not found."""
    return _get_document_json(lookup_last_match(open_existing(spark, store), name))


def _match_index_entries(
    store: ReplayStore, kind: str, terms: DataFrame
) -> tuple[DataFrame, DataFrame]:
    requested = prepare_join_side(terms.toDF("term").dropna().distinct())
    return requested.stored, store.entries(kind, requested.stored).join(
        requested.table, "term", "left_semi"
    )


def lookup_terms(store: ReplayStore, ids: DataFrame, names: DataFrame) -> DataFrame:
    """Look up replay ids and player names in bulk, each given as a single-column DataFrame.

    Returns one row per `kind` (`id` or `name`) and distinct `term`, with the replay count (`matches`) and the
    `replay_id` and location of the latest replay. Only the indexes are read.
    """
    requested_ids, id_entries = _match_index_entries(store, IDS, ids)
    by_id = id_entries.withColumns(
        {"matches": F.lit(1).cast("long"), "replay_id": F.col("term")}
    )
    requested_names, postings = _match_index_entries(store, NAMES, names)
    by_name = postings.groupBy("term").agg(
        F.sum("matches").alias("matches"),
        F.min_by(F.struct("replay_id", *LOCATION), recency_sort_key()).alias("newest"),
    )
    results = [
        requested_ids.join(by_id, "term", "left").withColumn("kind", F.lit("id")),
        requested_names.join(by_name, "term", "left").select(
            F.lit("name").alias("kind"), "term", "matches", "newest.*"
        ),
    ]
    return materialize(results[1].unionByName(results[0]).fillna({"matches": 0}))


def read_matched_replays(store: ReplayStore, lookup_results: DataFrame) -> DataFrame:
    """Read the distinct replays matched by `lookup_terms`, scanning only the files that contain them."""
    matched = lookup_results.filter("matches > 0")
    replays = store.read_files(matched.select(LOCATION).distinct().collect())
    return lookup(
        replays,
        matched.select(F.col("replay_id").alias("id")).distinct(),
        ["id"],
        "left_semi",
    )


def search_store(
    store: ReplayStore,
    playlists: Sequence[str] | None = None,
    seasons: Sequence[int] | None = None,
    min_rank: str | None = None,
    max_rank: str | None = None,
    pro: bool | None = None,
    player_name: str | None = None,
    count: int = MAX_HITS,
    ranks: Ranks = RANKS,
) -> DataFrame:
    """Run `find_replays` over a store, using the indexes to skip files that cannot affect the result.

    A file is a candidate if its min/max ranges overlap every filter and it contains the player name, if given.
    Candidates are scanned newest first, until the last hit is newer than every replay in the remaining files.
    """
    files = store.entries(RANGES)
    for name, values in {
        "playlist": playlists,
        "season": seasons,
        "pro": None if pro is None else [pro],
    }.items():
        if values is not None:
            in_range = [
                F.lit(value).between(F.col(f"least_{name}"), F.col(f"greatest_{name}"))
                for value in values
            ]
            files = files.filter(F.lit(True).isin(in_range))
    if min_rank is not None:
        files = files.filter(
            F.col("greatest_min_tier") >= rank_tier(F.lit(min_rank), ranks)
        )
    if max_rank is not None:
        files = files.filter(
            F.col("least_max_tier") <= rank_tier(F.lit(max_rank), ranks)
        )
    if player_name is not None:
        postings = _get_index_entries(store, NAMES, player_name).withColumn(
            "location", F.struct(*LOCATION)
        )
        files = postings.join(
            files.select(F.struct(*LOCATION).alias("location")), "location", "left_semi"
        )

    match_micros = F.coalesce(F.unix_micros("match_time"), F.lit(-(2**62))).alias(
        "instant"
    )
    candidates = (
        sorted(
            files.select(*LOCATION, match_micros).collect(),
            key=lambda file: -file.instant,
        )
        if count
        else []
    )
    num_files = 1
    while True:
        replays = store.read_files(
            Location(file.batch, file.file) for file in candidates[:num_files]
        )
        hits = find_replays(
            replays,
            playlists,
            seasons,
            min_rank,
            max_rank,
            pro,
            player_name,
            count,
            ranks,
        )
        last_hit = (
            hits.filter(F.col("position") == count).select(match_micros).first()
            if num_files < len(candidates)
            else None
        )
        num_required = sum(
            last_hit is None or file.instant >= last_hit.instant for file in candidates
        )
        if num_required <= num_files:
            return hits
        num_files = min(num_required, _WIDENING_FACTOR * num_files)
