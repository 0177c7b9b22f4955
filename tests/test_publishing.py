from pathlib import Path

import pytest

from tests.building import collect_sorted_rows
from tierlens.distributed.staging import (
    materialize,
    scratch_scope,
    get_checkpoint_dir,
    stage_table,
)
from tierlens.distributed.threads import run_concurrently
from tierlens.sources.publishing import (
    CommitLog,
    new_generation,
    publish,
    resolve_path,
    write_once,
)


def test_failed_write_is_not_visible_and_does_not_block_retry(spark, tmp_path):
    def write_then_fail(staging_path):
        spark.range(9).write.parquet(staging_path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        publish(spark, f"{tmp_path}/batch=0", write_then_fail)
    assert collect_sorted_rows(write_once(spark.range(1), f"{tmp_path}/batch=0")) == [
        (0,)
    ]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == [(0, 0)]


def test_write_once_is_idempotent(spark, tmp_path):
    write_once(spark.range(2), f"{tmp_path}/table")
    files = set(tmp_path.rglob("*"))
    assert collect_sorted_rows(write_once(spark.range(2), f"{tmp_path}/table")) == [
        (0,),
        (1,),
    ]
    assert set(tmp_path.rglob("*")) == files


def test_write_once_rejects_and_preserves_directory_with_unrelated_files(
    spark, tmp_path
):
    (tmp_path / "table").mkdir()
    (tmp_path / "table" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_once(spark.range(2), f"{tmp_path}/table")
    assert [file.read_text() for file in (tmp_path / "table").iterdir()] == ["keep"]


def run_nested_job(spark, output_path, text):
    """Run a job that writes two outputs, the second from a nested job."""
    with new_generation(spark, str(output_path), "notes") as outer_dir:
        Path(outer_dir, "inner").mkdir(parents=True)
        Path(outer_dir, "first").write_text(text)
        with new_generation(spark, f"{outer_dir}/inner", "other things") as inner_dir:
            Path(inner_dir, "second").write_text(text.format())


def test_rerun_replaces_all_outputs_atomically(spark, tmp_path):
    def read_outputs(pinned=None):
        return [
            Path(resolve_path(spark, f"{tmp_path}/{name}", pinned)).read_text()
            for name in ("first", "inner/second")
        ]

    run_nested_job(spark, tmp_path, "one")
    (tmp_path / "mine.txt").write_text("keep")
    assert read_outputs(pinned := {}) == ["one", "one"]
    with pytest.raises(KeyError):
        run_nested_job(spark, tmp_path, "{fails halfway}")
    assert read_outputs() == ["one", "one"]
    run_nested_job(spark, f"{tmp_path}/", "two")
    assert (read_outputs(), read_outputs(pinned)) == (["two", "two"], ["one", "one"])
    assert Path(resolve_path(spark, f"{tmp_path}/mine.txt")).read_text() == "keep"


def test_job_rejects_unmanaged_output_directory(spark, tmp_path):
    (tmp_path / "mine.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        run_nested_job(spark, tmp_path, "one")
    assert [file.name for file in tmp_path.iterdir()] == ["mine.txt"]


@pytest.mark.parametrize(
    "path", ["/nowhere/*.json", "file:///nowhere/at/all", "relative/nowhere/", "."]
)
def test_unmanaged_paths_resolve_to_themselves(spark, path):
    assert resolve_path(spark, path) == path


def test_commit_log_rejects_conflicting_commit(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    log.write(0, {"by": "first"})
    with pytest.raises(FileExistsError):
        log.write(0, {"by": "second"})
    assert log.read(log.last()) == {"by": "first"}


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    def list_checkpoint_files():
        return {
            file
            for file in Path(get_checkpoint_dir(spark)).rglob("*")
            if file.is_file()
        }

    staged_df = stage_table(spark.range(1), "earlier")
    files_before = list_checkpoint_files()
    with scratch_scope(spark):
        run_concurrently(
            spark,
            [lambda: stage_table(staged_df, "own"), lambda: materialize(staged_df)],
        )
        assert list_checkpoint_files() - files_before
    assert list_checkpoint_files() <= files_before and collect_sorted_rows(
        staged_df
    ) == [(0,)]
