"""Lookup and maintenance queries for the replay store."""

import logging
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.distributed.joins import lookup
from tierlens.plans.lookup import lookup_terms, read_matched_replays, search_store
from tierlens.plans.upkeep import maintain_store
from tierlens.queries.corpus import describe_replays, create_store, run_searches
from tierlens.sources.replay_store import open_existing
from tierlens.sources.tables import Tables

log = logging.getLogger(__name__)

# The fetch log is merged up to each cutoff, then in full. Two of the resulting versions are retained.
_MERGE_CUTOFFS = [datetime(2025, 1, day, tzinfo=UTC) for day in (8, 10, 12)]
_RETAINED_VERSIONS = (2, 4)


def _build_merged_store(tables: Tables) -> str:
    store = create_store(tables)
    store.merge(tables["replay_fetches"])
    return store.path


def lookup_stored_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the latest matching replay for each requested id, search hit id and caller name."""
    tables = Tables(spark, data_dir)
    store = open_existing(spark, _build_merged_store(tables))
    requests = tables["analysis_requests"]
    ids = requests.select("replay_id").union(
        tables["search_pages"].select(F.explode("hits.id"))
    )
    lookup_results = lookup_terms(store, ids, requests.select("caller_name"))
    summaries = describe_replays(
        read_matched_replays(store, lookup_results)
    ).withColumnRenamed("id", "replay_id")
    columns = ["replay_id", "title", "match_time", "players", "stat_values"]
    return lookup(lookup_results, summaries.select(columns), ["replay_id"]).select(
        "kind", "term", "matches", *columns
    )


def search_stored_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both `find_replays` searches over stored and fetched replays, skipping files that cannot match."""
    tables = Tables(spark, data_dir)
    return run_searches(
        search_store, open_existing(spark, _build_merged_store(tables)), tables.ranks()
    )


def maintain_replay_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge four batches into a store, run maintenance, and summarize its replays as of the second and last merges."""
    tables = Tables(spark, data_dir)
    store, fetches = create_store(tables), tables["replay_fetches"]
    batches = [
        *(fetches.filter(F.col("fetched_at") < cutoff) for cutoff in _MERGE_CUTOFFS),
        fetches,
    ]
    versions = dict(enumerate(map(store.merge, batches), 1))
    log.info(
        "%s",
        maintain_store(
            spark, store.path, [versions[merge_no] for merge_no in _RETAINED_VERSIONS]
        ),
    )
    store = open_existing(spark, store.path)
    summaries = (
        describe_replays(store.read(versions[merge_no])).withColumn(
            "version", F.lit(merge_no)
        )
        for merge_no in _RETAINED_VERSIONS
    )
    return reduce(DataFrame.union, summaries).select(
        "version", "id", "title", "players", "stat_values"
    )
