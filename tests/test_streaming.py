"""Test that streaming jobs produce the same tables regardless of arrival order and restarts."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from tests.building import (
    BASE_TIME,
    make_arrow_table,
    make_fetch,
    replay,
    make_request,
    collect_sorted_rows,
    search,
    make_speed_models,
    stored,
    table,
)
from tierlens.operators.players import deduplicate_player_rows
from tierlens.operators.sampling import stratified_sample
from tierlens.schema import FETCH, PLAYER_TABLE, REPLAY, REQUEST, SEARCH_PAGE
from tierlens.streaming import analysis, downloads, players
from tierlens.streaming.runner import read_landing_stream, run_available_now


class StreamHarness:
    """A landing directory and the streaming DataFrame that reads from it."""

    def __init__(self, spark, path, schema=REPLAY):
        path.mkdir()
        self.path, self.layout = path, schema
        self.stream = read_landing_stream(spark, str(path), schema)

    def deliver(self, rows):
        file_index = len(list(self.path.iterdir()))
        pq.write_table(
            make_arrow_table(rows, self.layout), self.path / f"{file_index}.parquet"
        )


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def run_and_crash(tmp_path):
    """Run a job, then delete its last checkpoint commit so that the next run reprocesses that batch."""

    def run(job):
        run_available_now(job)
        for commits_dir in tmp_path.glob("job/checkpoints/*/commits"):
            last_commit = max(commits_dir.glob("[0-9]*"))
            for commit_file in commits_dir.glob(f"*{last_commit.name}*"):
                commit_file.unlink()

    return run


def make_replay_at(replay_id, minute, **fields):
    return replay(
        replay_id, date=(BASE_TIME + timedelta(minutes=minute)).isoformat(), **fields
    )


def test_late_fetch_is_counted_once_in_its_event_time_windows(
    spark, tmp_path, folder, run_and_crash
):
    source = StreamHarness(spark, tmp_path / "in", FETCH)
    job = downloads.fetch_rate_stream(source.stream, folder)
    source.deliver([make_fetch(0, None), make_fetch(1, None, minute=99_990)])
    run_and_crash(job)
    source.deliver([make_fetch(2, None, minute=45, status_code=429)])
    run_available_now(job)
    windows = collect_sorted_rows(downloads.fetch_rate_table(spark, folder).read())
    assert len(windows) == 11
    assert windows[3] == (BASE_TIME, 2, 1, 1, 2 / 490)


def test_search_hits_join_fetches_regardless_of_arrival_order(
    spark, tmp_path, folder, run_and_crash
):
    searches = StreamHarness(spark, tmp_path / "searches", SEARCH_PAGE)
    fetches = StreamHarness(spark, tmp_path / "in", FETCH)
    job = downloads.deliveries_stream(searches.stream, fetches.stream, folder)
    searches.deliver([search(0, ["x", "x"], minute=30)])
    fetches.deliver(
        [make_fetch(0, None, "x", minute=30), make_fetch(1, None, "y", minute=5)]
    )
    run_and_crash(job)
    searches.deliver([search(1, ["y"])])
    fetches.deliver(
        [
            make_fetch(2 + i, None, "x", minute)
            for i, minute in enumerate([90, 90.01, 29.99])
        ]
    )
    run_available_now(job)
    deliveries = downloads.read_deliveries(spark, folder)
    assert collect_sorted_rows(deliveries) == [
        (0, 0, "x", 0),
        (0, 2, "x", 3600),
        (1, 1, "y", 300),
    ]


def test_confusion_counts_are_updated_after_each_batch(
    spark, tmp_path, folder, run_and_crash
):
    source = StreamHarness(spark, tmp_path / "in")
    counts = analysis.confusion_table(spark, folder)
    job = analysis.confusion_stream(source.stream, make_speed_models(), folder)
    source.deliver([replay("a")])
    run_and_crash(job)
    assert collect_sorted_rows(counts.read()) == [("ranked-doubles", 10, 1, 2, 1.0)]
    source.deliver([replay("b")])
    run_available_now(job)
    assert collect_sorted_rows(counts.read()) == [("ranked-doubles", 10, 1, 4, 1.0)]


def test_duplicate_request_is_processed_once(spark, tmp_path, folder, run_and_crash):
    source = StreamHarness(spark, tmp_path / "in", REQUEST)
    job = analysis.request_stream(
        source.stream, table(spark, [replay("m")]), ["ranked-doubles"], folder
    )
    source.deliver(
        [
            make_request(0, "last", minute=50),
            make_request(1, "replay", "gone", minute=6000),
        ]
    )
    run_and_crash(job)
    source.deliver(
        [make_request(0, "last", minute=50), make_request(2, "last", minute=10)]
    )
    run_available_now(job)
    statuses = spark.read.parquet(f"{folder}/statuses")
    assert collect_sorted_rows(statuses, "request_id", "status") == [
        (0, 200),
        (1, 404),
        (2, 200),
    ]
    first_window, _ = collect_sorted_rows(analysis.outcome_table(spark, folder).read())
    assert first_window == (
        BASE_TIME,
        "last",
        200,
        2,
        BASE_TIME + timedelta(minutes=50),
    )


def test_late_replay_does_not_overwrite_newer_match(
    spark, tmp_path, folder, run_and_crash
):
    source = StreamHarness(spark, tmp_path / "in")
    job = players.latest_replay_stream(source.stream, folder)
    source.deliver([make_replay_at("first", 0)])
    run_and_crash(job)
    source.deliver(
        [
            make_replay_at("older", -99_999, orange=["c"]),
            make_replay_at("newer", 1, blue=[]),
        ]
    )
    run_available_now(job)
    latest = players.latest_replay_table(spark, folder).read()
    assert collect_sorted_rows(latest, "name", "replay_id") == [
        ("a", "first"),
        ("b", "newer"),
        ("c", "older"),
    ]


def test_streaming_sample_matches_batch_sample(spark, tmp_path, folder, run_and_crash):
    replays = [replay(f"m{i}", ["a", "a"], tier=1 if i else 2) for i in range(30)]
    source = StreamHarness(spark, tmp_path / "in")
    job = players.population_stream(source.stream, folder, cohort_size=5)
    source.deliver(replays[10:])
    run_and_crash(job)
    source.deliver(replays[:20])
    run_available_now(job)
    expected = stratified_sample(deduplicate_player_rows(table(spark, replays)), 5)
    assert collect_sorted_rows(
        players.read_population(spark, folder)
    ) == collect_sorted_rows(expected, *PLAYER_TABLE.names)


def test_late_replay_merges_two_sessions(spark, tmp_path, folder, run_and_crash):
    source = StreamHarness(spark, tmp_path / "in")
    job = players.sessions_stream(source.stream, make_speed_models(), folder)

    def collect_sessions():
        sessions_df = players.read_sessions(spark, folder).filter("player_id = 'pc.a'")
        rows = collect_sorted_rows(sessions_df, "first_match", "last_match", "wins")
        return [(end - start, wins) for start, end, wins in rows]

    source.deliver([make_replay_at(f"m{minute}", minute) for minute in (0, 60, 90.01)])
    run_and_crash(job)
    assert collect_sessions() == [(timedelta(0), 1)] * 3
    source.deliver([make_replay_at("bridge", 30)])
    run_available_now(job)
    assert collect_sessions() == [(timedelta(hours=1), 3), (timedelta(0), 1)]
