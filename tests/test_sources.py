import json

import pytest

from tests.building import (
    make_fetch,
    make_player,
    replay,
    collect_sorted_rows,
    stored,
    table,
)
from tests.odd_tables import UNUSABLE_BODIES
from tierlens.operators.collection import Grid, collect_capped
from tierlens.operators.fetches import (
    classify_fetches,
    decode_bodies,
    filter_valid_fetches,
)
from tierlens.plans.collect import collect_replays
from tierlens.plans.player_table import import_player_csv, refresh_player_table
from tierlens.schema import FETCH, PLAYER_TABLE, SEARCH_PAGE
from tierlens.sources.player_csv import (
    validate_lines,
    explode_csv_lines,
    read_csv_lines,
    read_player_csv,
)
from tierlens.sources.quarantine import BadInputError
from tierlens.sources.tables import Tables
from tierlens.sources.term_index import TermIndex
from tierlens.sources.versioned import SnapshotTable, UpsertTable


def collect_as_json(replays):
    return collect_sorted_rows(replays.selectExpr("to_json(struct(*))"))


@pytest.mark.parametrize("outcome", UNUSABLE_BODIES)
def test_unusable_bodies_are_classified_by_outcome(spark, outcome):
    fetches = table(
        spark, [make_fetch(0, body) for body in UNUSABLE_BODIES[outcome]], FETCH
    )
    assert set(collect_sorted_rows(classify_fetches(fetches), "outcome", "id")) == {
        (outcome, None)
    }


def test_non_string_json_values_are_not_coerced_to_strings(spark):
    values = [{"a": 1}, ["x"], 123, 1.5, True, "123"]
    id_fetches = table(
        spark, [make_fetch(i, {"id": value}) for i, value in enumerate(values)], FETCH
    )
    assert collect_sorted_rows(classify_fetches(id_fetches), "outcome", "id") == [
        ("no_id", None)
    ] * 5 + [("ok", "123")]

    bodies = [
        replay(
            "m",
            [make_player("a", id={"platform": "pc", "id": value})],
            title=value,
            playlist_id=value,
        )
        for value in values
    ]
    decoded = decode_bodies(
        filter_valid_fetches(
            table(spark, [make_fetch(i, body) for i, body in enumerate(bodies)], FETCH)
        )
    )
    actual = collect_sorted_rows(
        decoded.selectExpr(
            "title", "playlist_id", "blue.players[0].id.id AS account", "duration"
        )
    )
    assert actual == [("123", "123", "123", 300)] + [(None, None, None, 300)] * 5


def test_id_lookup_prunes_index_buckets(spark, tmp_path):
    def make_id_terms(start, stop):
        return spark.range(start, stop).selectExpr("string(id) AS term")

    index = TermIndex(spark, str(tmp_path), bucket_entries=50).including(
        make_id_terms(0, 1100), 1100
    )
    for start in range(1100, 1140, 10):
        index = index.including(make_id_terms(start, start + 10), 10)
    candidates = index.near(make_id_terms(1099, 1101))
    assert [run.entries for run in index.runs] == [1100, 40]
    assert (
        set(collect_sorted_rows(candidates)) >= {("1099",), ("1100",)}
        and candidates.count() < 200
        and len(candidates.inputFiles()) <= 3
    )


def test_collect_capped_keeps_latest_replays_per_cell(spark):
    days = {"a": 1, "b": 3, "c": 3, "d": 2}
    replays = [
        replay(replay_id, date=f"2024-06-0{day}T00:00:00")
        for replay_id, day in days.items()
    ]
    capped = collect_capped(
        table(spark, [replay("0", date=None), *replays]), Grid(per_cell=3)
    )
    assert collect_sorted_rows(capped, "position", "replay_id") == [
        (1, "b"),
        (2, "c"),
        (3, "d"),
    ]


def test_csv_read_is_independent_of_file_splits(spark, odd, tmp_path):
    files = odd["player_csv_files"]
    for file_id, content in collect_sorted_rows(files, "file_id", "content"):
        (tmp_path / f"{file_id}.csv").write_bytes(content.encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        actual = validate_lines(read_csv_lines(spark, str(tmp_path)))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    columns = ["line_no", "text", "status", "to_json(cells)"]
    expected = validate_lines(explode_csv_lines(files))
    assert collect_sorted_rows(actual.selectExpr(columns)) == collect_sorted_rows(
        expected.selectExpr(columns)
    )


def test_csv_lines_are_parsed_with_per_file_header_or_quarantined(spark, tmp_path):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    (export_dir / "a.csv").write_text(
        "id,stats.core.goals\nx,3.0\n\ny,1.5\n", encoding="utf-8-sig"
    )
    (export_dir / "b.csv").write_text("stats.core.goals,id\n4,z")
    players, quarantine = import_player_csv(
        read_csv_lines(spark, str(export_dir)), f"{tmp_path}/out"
    )
    assert collect_sorted_rows(players, "id", "stats_core_goals") == [
        ("x", 3),
        ("z", 4),
    ]
    assert collect_sorted_rows(quarantine, "line_no", "text", "status") == [
        (4, "y,1.5", "bad_value")
    ]
    with pytest.raises(BadInputError, match="1 unusable.*a.csv.*4.*bad_value"):
        read_player_csv(spark, str(export_dir))
    assert (
        read_player_csv(spark, str(export_dir), f"{tmp_path}/bad").schema
        == PLAYER_TABLE
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/bad"), "text") == [
        ("y,1.5",)
    ]


def test_opening_tables_does_not_modify_session_conf(spark, data_root):
    session = spark.newSession()
    conf_before = session.conf.getAll
    Tables(session, str(data_root / "sf0.001")).ranks()
    assert session.conf.getAll == conf_before


def test_incomplete_snapshot_is_ignored(spark, tmp_path):
    snapshots = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        snapshots.read()
    snapshots.write(spark.range(1))
    snapshots.write(spark.range(2))
    (tmp_path / "version=1" / "_SUCCESS").unlink()
    assert collect_sorted_rows(snapshots.read()) == [(0,)]
    snapshots.write(spark.range(5, 6))
    assert (snapshots.latest(), collect_sorted_rows(snapshots.read())) == (2, [(5,)])


def test_upserts_survive_retries_and_compaction(spark, tmp_path):
    upsert_table = UpsertTable(spark, str(tmp_path), ["id"], compact_every=2)
    for batch_id in (0, 1, 1, 2):
        upsert_table.upsert(
            spark.range(batch_id, batch_id + 2).selectExpr(
                "id", f"{batch_id} AS batch"
            ),
            batch_id,
        )
    assert collect_sorted_rows(upsert_table.read()) == [(0, 0), (1, 1), (2, 2), (3, 2)]
    assert (tmp_path / "compacted" / "version=1").exists()
