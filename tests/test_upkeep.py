"""Tests that store maintenance retains the requested versions and only deletes files it wrote."""

from pathlib import Path

import pytest

from tests.building import make_fetch, replay, collect_sorted_rows, stored, table
from tierlens.plans import upkeep
from tierlens.schema import FETCH
from tierlens.sources import ownership


def make_fetches_df(spark, *replay_ids):
    return table(
        spark,
        [
            make_fetch(index, replay(replay_id))
            for index, replay_id in enumerate(replay_ids)
        ],
        FETCH,
    )


def read_stored_ids(store, version=None):
    return "".join(
        replay_id for (replay_id,) in collect_sorted_rows(store.read(version), "id")
    )


def stop(*_):
    raise InterruptedError


def test_modified_or_untracked_files_are_not_deleted(spark, tmp_path):
    with ownership.own_folder(spark, str(tmp_path)) as folder:
        Path(folder).mkdir()
        for name in ("changed", "same"):
            Path(folder, name).write_text("ours")
    Path(folder, "changed").write_text("theirs now")
    for path in (str(tmp_path), folder):
        ownership.delete_written_files(spark, path)
    assert [file.name for file in Path(folder).iterdir()] == ["changed"]
