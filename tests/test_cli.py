import json

import pytest

from tests.building import make_player, replay, collect_sorted_rows, stored, table
from tierlens.cli.commands import COMMANDS
from tierlens.cli.main import build_parser, main
from tierlens.cli.options import OPTIONS
from tierlens.sources.publishing import resolve_path
from tierlens.sources.versioned import SnapshotTable


@pytest.fixture
def run(spark, tmp_path):
    return lambda command_line: main(
        [arg.replace("./", f"{tmp_path}/") for arg in command_line.split()]
    )


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([command, "--help"])
    assert f"tierlens {command}" in capsys.readouterr().out


def test_population_option_loads_latest_snapshot(spark, tmp_path):
    for num_rows in (1, 2):
        SnapshotTable(spark, str(tmp_path)).write(spark.range(num_rows))
    assert OPTIONS["population"].load(spark, str(tmp_path)).count() == 2


def test_end_to_end_from_json_ingestion_to_last_match_analysis(
    spark, tmp_path, capsys, run
):
    matches = [
        replay(
            f"m{i:02}",
            [make_player("a", i % 2)],
            [make_player("b", i % 2)],
            tier=3 + i % 2,
        )
        for i in range(40)
    ]
    (tmp_path / "replays.jsonl").write_text("\n".join(map(json.dumps, matches)))

    input_args = "--replays ./store --models ./models --population ./splits/sets/split=population"
    assert run("merge --fetches ./replays.jsonl --store ./store") == 0
    assert run("prepare --replays ./store --out ./splits") == 0
    assert run("train --players ./splits/sets/split=train --out ./models") == 0
    assert (
        run(
            "prepare --replays ./store --out ./splits --population-size 10 --test-size 6"
        )
        == 0
    )
    assert (
        run("train --players ./splits/sets/split=train --out ./models --max-depth 2")
        == 0
    )
    assert (
        run(
            f"evaluate --test-set ./splits/sets/split=test {input_args} --out ./reports"
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/reports/accuracy"), "pairs"
    ) == [(12,)]

    capsys.readouterr()
    assert run(f"last --name a {input_args}") == 0
    document = json.loads(capsys.readouterr().out)
    assert (document["id"], document["winner"]) == ("m00", "blue")
    assert document["predict"]["tier"] in (3, 4)
    assert run(f"replay --replay-id nowhere {input_args}") == 1
    assert "not_found" in capsys.readouterr().err

    assert run("train --players ./splits/sets/split=train --out ./splits") == 1
    assert "holds no models" in capsys.readouterr().err
    assert run("generations --place ./models") == 0
    assert capsys.readouterr().out.split()[::2] == ["current", "replaced"]


def test_search_works_with_only_the_store_path(spark, tmp_path, capsys, run):
    stored(
        spark,
        tmp_path,
        [replay("old", tier=5), replay("duel", playlist_id="ranked-duels", pro=False)],
    )
    fetched_replays = [
        replay("old"),
        replay("new", ["z"], date="2024-07-01T00:00:00Z", season=15),
    ]
    (tmp_path / "fetched.jsonl").write_text("\n".join(map(json.dumps, fetched_replays)))
    assert run("merge --fetches ./fetched.jsonl --store ./store --base ./base") == 0
    assert run("merge --fetches ./fetched.jsonl --store ./store") == 0
    for filters, expected in {
        "": ["new", "duel", "old"],
        "--count 1": ["new"],
        "--playlists ranked-doubles --seasons 13 14": ["old"],
        "--min-rank gold-1 --no-pro": ["duel"],
        "--max-rank gold-1": ["old"],
        "--name z --pro": ["new"],
    }.items():
        capsys.readouterr()
        assert run(f"search --replays ./store {filters}") == 0
        assert [
            json.loads(line)["replay_id"]
            for line in capsys.readouterr().out.splitlines()
        ] == expected

    assert run("upkeep --store ./store --keep 7") == 1
    assert run("upkeep --store ./store --keep 0") == 0
    assert "bytes after" in capsys.readouterr().out
    for command in ("get --replay-id new", "get-last --name z"):
        assert run(f"{command} --store ./store") == 0
        assert json.loads(capsys.readouterr().out) == fetched_replays[1]


def test_existing_output_directory_is_rejected_and_not_overwritten(
    spark, tmp_path, capsys, run
):
    for name in ("first", "second"):
        (tmp_path / f"{name}.jsonl").write_text(json.dumps(replay(name)))
    assert run("decode --fetches ./first.jsonl --out ./out") == 0
    assert run("decode --fetches ./second.jsonl --out ./out") == 1
    assert "out/documents already exists" in capsys.readouterr().err
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/documents"), "id"
    ) == [("first",)]
