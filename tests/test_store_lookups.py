"""Test that selective replay lookups read few files and return the same results as a full scan."""

import json
from contextlib import ExitStack
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.building import BASE_TIME, replay, collect_sorted_rows, table
from tierlens.operators.search import find_replays
from tierlens.plans.lookup import get_replay
from tierlens.schema import FETCH, REPLAY, struct
from tierlens.session import setting
from tierlens.sources import term_index
from tierlens.sources.term_index import TermIndex


def make_history_replay(day: int, **fields) -> dict:
    """Build one replay of a daily history with consecutive seasons, one permanent player and short-lived opponents."""
    defaults = {
        "date": (BASE_TIME + timedelta(days=day)).isoformat(),
        "season": 10 + day // 20,
        "tier": 1 + day % 22,
    }
    return replay(f"m{day:03}", [f"p{day // 7}"], ["regular"], **defaults | fields)


LATE = make_history_replay(
    200, date="2023-01-01T00:00:00Z", season=10, server="unknown"
)
UNDATED = make_history_replay(201, date=None)
TIED_REPLAY = make_history_replay(119) | {"id": "a tie", "playlist_id": "ranked-duels"}


def test_lookup_on_missing_path_does_not_create_store(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        get_replay(spark, f"{tmp_path}/nowhere", "m001")
    assert not list(tmp_path.iterdir())


def make_hashed_terms(spark, *range_args):
    return spark.range(*range_args).selectExpr("md5(string(id)) AS term")


def test_index_compacts_runs_and_finds_terms_with_both_lookup_strategies(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(term_index, "_SCAN_PROBES", 5)
    index = TermIndex(spark, str(tmp_path), bucket_entries=2000).including(
        make_hashed_terms(spark, 20_000), 20_000
    )
    for start in range(20_000, 20_040, 10):
        index = index.including(make_hashed_terms(spark, start, start + 10), 10)
    assert [run.entries for run in index.runs] == [20_000, 40]
    for step, max_candidates in ((2003, 60), (7, 20_040)):
        candidates = set(
            collect_sorted_rows(index.near(make_hashed_terms(spark, 0, 30_000, step)))
        )
        assert (
            candidates
            >= set(collect_sorted_rows(make_hashed_terms(spark, 0, 20_040, step)))
            and len(candidates) <= max_candidates
        )


# Hadoop's bytesRead metric omits vectored reads of local files, and otherwise counts 128 KB of buffers per page.
EXACT_IO_METRICS_CONF = {
    "parquet.hadoop.vectored.io.enabled": "false",
    "fs.file.impl.disable.cache": "true",
    "io.file.buffer.size": "2048",
}


def test_fixed_size_lookup_reads_small_fraction_of_100x_larger_index(spark, tmp_path):
    def measure_bytes_read(action):
        statistics = (
            spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get(
                "file"
            )
        )
        bytes_before = statistics.getLong("bytesRead")
        with ExitStack() as stack:
            for key, value in EXACT_IO_METRICS_CONF.items():
                stack.enter_context(setting(spark, key, value))
            action()
        return statistics.getLong("bytesRead") - bytes_before

    def measure_lookup(num_entries):
        index = TermIndex(spark, f"{tmp_path}/{num_entries}", bucket_entries=500_000)
        index = index.including(make_hashed_terms(spark, num_entries), num_entries)
        index_bytes = sum(
            file.stat().st_size for file in Path(index.path).rglob("*.parquet")
        )
        assert (
            measure_bytes_read(lambda: index.read().selectExpr("max(term)").first())
            > index_bytes / 2
        )
        matches = []
        bytes_read = measure_bytes_read(
            lambda: matches.extend(
                collect_sorted_rows(index.near(make_hashed_terms(spark, -15, 15)))
            )
        )
        assert matches == collect_sorted_rows(make_hashed_terms(spark, 15))
        return bytes_read, index_bytes

    (small_bytes_read, _), (large_bytes_read, index_bytes) = measure_lookup(
        20_000
    ), measure_lookup(2_000_000)
    assert (
        large_bytes_read < 0.02 * index_bytes
        and large_bytes_read < 5 * small_bytes_read
    )
