"""CLI commands. Each parameter after `spark` receives the loaded value of the option with the same name."""

from tierlens import queries, schema
from tierlens.domain import RANKED_PLAYLISTS, RANKS, SEED
from tierlens.models.explanation import explain_tiers
from tierlens.models.training import ForestSettings
from tierlens.models.validation import CANDIDATE_DEPTHS
from tierlens.operators.analysis import analyze_replays, score_replays, explode_tags
from tierlens.operators.census import profile_json_fields
from tierlens.operators.collection import Grid
from tierlens.operators.sampling import SplitSizes
from tierlens.operators.search import MAX_HITS, find_replays
from tierlens.plans.analyze import (
    NoAnalysis,
    analyze_by_id,
    analyze_corpus,
    analyze_json,
    analyze_last_match,
    answer_requests,
    route_replays,
)
from tierlens.plans.collect import collect_replays, decode_documents
from tierlens.plans.evaluate import EVALUATED_PLAYLISTS, evaluate_test_set
from tierlens.plans.lookup import get_last_match, get_replay, search_store
from tierlens.plans.player_table import import_player_csv, refresh_player_table
from tierlens.plans.prepare import prepare_splits, top_up_population
from tierlens.plans.rebuild import Rebuild
from tierlens.plans.release import publish_release
from tierlens.plans.retag import retag_with_corpus_peers
from tierlens.plans.train import (
    cluster_play_styles,
    train_tier_models,
    tune_tier_models,
)
from tierlens.plans.upkeep import maintain_store
from tierlens.sources.player_csv import read_csv_lines
from tierlens.sources.publishing import list_inactive_generations, resolve_path
from tierlens.sources.replay_store import ReplayStore
from tierlens.sources.versioned import SnapshotTable
from tierlens.streaming.analysis import analyze_stream, confusion_stream, request_stream
from tierlens.streaming.downloads import (
    deliveries_stream,
    fetch_rate_stream,
    ingest_stream,
)
from tierlens.streaming.json_files import json_file_stream
from tierlens.streaming.players import (
    latest_replay_stream,
    population_stream,
    sessions_stream,
)
from tierlens.streaming.runner import read_landing_stream, run_available_now

COMMANDS = {}


def command(function):
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def report(spark, query, data, out=None):
    """Run a predefined query on a data directory and print the first rows or write the result as Parquet."""
    result_df = queries.catalog()[query](spark, data)
    if out is None:
        result_df.show(truncate=False)
    else:
        result_df.write.parquet(out)


@command
def collect(
    spark,
    searches,
    fetches,
    store,
    base=None,
    seasons=Grid.seasons,
    playlists=RANKED_PLAYLISTS,
    ranks=None,
):
    """Ingest new replays listed in the search results for the given seasons, playlists and ranks."""
    selected_ranks = {
        tier: rank for tier, rank in RANKS.items() if ranks is None or rank in ranks
    }
    collect_replays(
        searches,
        fetches,
        ReplayStore(spark, store, base),
        Grid(seasons, playlists, selected_ranks),
    )


@command
def merge(spark, fetches, store, base=None):
    """Insert fetched replays that are not yet in the store and print the store version."""
    print(ReplayStore(spark, store, base).merge(fetches))


@command
def upkeep(spark, store, keep=()):
    """Compact a store's small files, expire old versions and list the files that can then be deleted."""
    result = maintain_store(spark, store, keep)
    print(result, *(file.path for file in result.reclaimable), sep="\n")


def _print_lookup_result(document, description):
    if document is None:
        raise NoAnalysis(f"{description}: not_found")
    print(document)


@command
def get(spark, store, replay_id):
    """Print the full stored document for a replay without analyzing it."""
    _print_lookup_result(get_replay(spark, store, replay_id), f"replay {replay_id!r}")


@command
def get_last(spark, store, name):
    """Print the stored document for a player's latest match without analyzing it."""
    _print_lookup_result(get_last_match(spark, store, name), f"player {name!r}")


@command
def decode(spark, fetches, out):
    """Parse raw JSON into typed documents and quarantine invalid records."""
    decode_documents(fetches, out)


@command
def census(spark, fetches, out):
    """Write a profile of every field in the raw documents and print the most common ones lost in decoding."""
    profile_json_fields(fetches).write.parquet(out)
    spark.read.parquet(out).filter("status != 'known'").orderBy(
        "fetches", ascending=False
    ).show(truncate=False)


@command
def import_csv(spark, csv, out):
    """Import CSV exports into a typed player table and quarantine malformed lines."""
    import_player_csv(read_csv_lines(spark, csv), out)


@command
def refresh_players(spark, store, out, base=None):
    """Build the player table from a store, or incrementally add the replays stored since the last refresh."""
    refresh_player_table(ReplayStore(spark, store, base), out)


@command
def prepare(
    spark,
    replays,
    out,
    population_size=SplitSizes.population,
    test_size=SplitSizes.test,
    seed=SEED,
    strict=False,
    file_format="csv",
):
    """Write stratified population, test and train sets."""
    prepare_splits(
        replays, out, SplitSizes(population_size, test_size), seed, strict, file_format
    )


@command
def top_up(spark, replays, population, test_set, out, seed=SEED):
    """Fill undersized cohorts with rows from the corpus and publish the updated population."""
    growth_df = top_up_population(
        replays, population, test_set, SnapshotTable(spark, out), seed=seed
    )
    growth_df.filter("rows_added > 0").show(truncate=False)


@command
def train(
    spark,
    players,
    out,
    trees=ForestSettings.trees,
    max_depth=ForestSettings.max_depth,
    max_bins=ForestSettings.max_bins,
    feature_subset=ForestSettings.feature_subset,
    seed=SEED,
):
    """Train, evaluate and save one tier model per ranked playlist."""
    settings = ForestSettings(trees, max_depth, max_bins, feature_subset, seed=seed)
    train_tier_models(players, out, settings).metrics.show()


@command
def tune(
    spark,
    players,
    out,
    depths=CANDIDATE_DEPTHS,
    trees=ForestSettings.trees,
    max_bins=ForestSettings.max_bins,
    feature_subset=ForestSettings.feature_subset,
    seed=SEED,
):
    """Tune each playlist's tree depth with cross-validation and save the best models."""
    settings = ForestSettings(
        trees, max_bins=max_bins, feature_subset=feature_subset, seed=seed
    )
    tune_tier_models(players, out, depths, settings).show()


@command
def styles(spark, replays, population, out):
    """Cluster team players by play style and write the centroids and cluster assignments."""
    cluster_play_styles(replays, population, out)


@command
def search(
    spark,
    corpus,
    playlists=None,
    seasons=None,
    min_rank=None,
    max_rank=None,
    pro=None,
    name=None,
    count=MAX_HITS,
):
    """Print the latest replays that match the given filters as JSON Lines."""
    search_fn = search_store if isinstance(corpus, ReplayStore) else find_replays
    hits_df = search_fn(
        corpus, playlists, seasons, min_rank, max_rank, pro, name, count
    )
    for (line,) in hits_df.selectExpr("to_json(struct(*))").collect():
        print(line)


@command
def route(spark, replays, models, out):
    """Separate out the replays that cannot be analyzed and print counts by reason."""
    route_replays(replays, models, out).groupBy("reason").count().show()


@command
def analyze(spark, replays, models, population, out):
    """Write each replay as an annotated JSON document, or reject it with a reason."""
    analyze_corpus(replays, models, population, out)


@command
def analyze_raw(spark, fetches, models, population, out):
    """Annotate raw JSON documents, preserving unknown fields, and quarantine invalid records."""
    analyze_json(fetches, models, population, out).groupBy("outcome").count().show()


@command
def explain(spark, replays, models, population, out):
    """Write the statistics with the largest positive and negative contributions to each player's predicted tier."""
    explain_tiers(replays, models, population).write.parquet(out)


@command
def replay(spark, replay_id, corpus, models, population):
    """Print the annotated document for one replay."""
    print(analyze_by_id(corpus, models, population, replay_id))


@command
def last(spark, name, corpus, models, population):
    """Print the annotated document for a player's latest match."""
    print(analyze_last_match(corpus, models, population, name))


@command
def answer(spark, requests, replays, models, population, out):
    """Process a table of analysis requests."""
    answer_requests(requests, replays, models, population, out)


@command
def tag(spark, replays, models, population, out):
    """Publish a table of every player's tags."""
    SnapshotTable(spark, out).write(
        explode_tags(analyze_replays(replays, models, population))
    )


@command
def retag(spark, replays, models, population, out):
    """Update a published tag table with roles recomputed against the full corpus."""
    changes_df = retag_with_corpus_peers(
        SnapshotTable(spark, out), score_replays(replays, models), population
    )
    changes_df.groupBy("tag", "action").count().show()


@command
def evaluate(
    spark,
    test_set,
    replays,
    models,
    out,
    population=None,
    playlists=EVALUATED_PLAYLISTS,
    distinct=False,
):
    """Write accuracy and a confusion matrix for a test set, plus tag frequencies if a population is given."""
    evaluate_test_set(
        test_set, replays, models, out, population, playlists, distinct
    ).accuracy.show()


@command
def rebuild(
    spark,
    fetches,
    store,
    out,
    base=None,
    population_size=SplitSizes.population,
    test_size=SplitSizes.test,
    seed=SEED,
):
    """Ingest, split, train and evaluate. Rerun with the same output directory to resume."""
    sizes = SplitSizes(population_size, test_size)
    settings = ForestSettings(seed=seed)
    Rebuild(ReplayStore(spark, store, base), fetches, out, sizes, settings).run().show()


@command
def release(
    spark,
    replays,
    out,
    population_size=SplitSizes.population,
    test_size=SplitSizes.test,
    max_depth=ForestSettings.max_depth,
    seed=SEED,
):
    """Split, train and analyze, then atomically replace the previous run's splits, models and documents."""
    sizes = SplitSizes(population_size, test_size)
    settings = ForestSettings(max_depth=max_depth, seed=seed)
    publish_release(replays, out, sizes, settings).summary().show()


@command
def generations(spark, place):
    """Print the output directories of a job's current, superseded and incomplete runs."""
    if (current_path := resolve_path(spark, place)) != place:
        print("current", current_path)
    for folder, state in list_inactive_generations(spark, place).items():
        print(state, folder)


@command
def stream_json(
    spark, watched, store, models, population, out, base=None, max_files=None
):
    """Ingest and analyze new replays from the JSON files that have arrived since the last run."""
    run_available_now(
        json_file_stream(
            watched, ReplayStore(spark, store, base), models, population, out, max_files
        )
    )


@command
def stream_ingest(spark, landing, store, out, base=None):
    """Ingest replays from the fetches that have landed since the last run."""
    fetches_df = read_landing_stream(spark, landing, schema.FETCH)
    run_available_now(ingest_stream(fetches_df, ReplayStore(spark, store, base), out))


@command
def stream_fetch_rate(spark, landing, out):
    """Update the hourly fetch rates with newly landed fetches."""
    run_available_now(
        fetch_rate_stream(read_landing_stream(spark, landing, schema.FETCH), out)
    )


@command
def stream_deliveries(spark, search_landing, landing, out):
    """Join newly landed searches and fetches with each other and with those from earlier runs."""
    searches_df = read_landing_stream(spark, search_landing, schema.SEARCH_PAGE)
    run_available_now(
        deliveries_stream(
            searches_df, read_landing_stream(spark, landing, schema.FETCH), out
        )
    )


@command
def stream_analyze(spark, landing, models, population, out):
    """Annotate newly landed replays."""
    run_available_now(
        analyze_stream(read_landing_stream(spark, landing), models, population, out)
    )


@command
def stream_confusion(spark, landing, models, out):
    """Update the confusion matrix of actual and predicted tiers with newly landed replays."""
    run_available_now(
        confusion_stream(read_landing_stream(spark, landing), models, out)
    )


@command
def stream_requests(spark, landing, replays, models, out):
    """Process newly landed analysis requests."""
    run_available_now(
        request_stream(
            read_landing_stream(spark, landing, schema.REQUEST), replays, models, out
        )
    )


@command
def stream_latest(spark, landing, out):
    """Update the latest match for each player name with newly landed replays."""
    run_available_now(latest_replay_stream(read_landing_stream(spark, landing), out))


@command
def stream_population(spark, landing, out, seed=SEED):
    """Update the sampled population with newly landed replays."""
    run_available_now(
        population_stream(read_landing_stream(spark, landing), out, seed=seed)
    )


@command
def stream_sessions(spark, landing, models, out):
    """Update each account's play sessions with newly landed replays."""
    run_available_now(sessions_stream(read_landing_stream(spark, landing), models, out))
