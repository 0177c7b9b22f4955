"""Test that annotated documents are written as standard gzip-compressed JSON Lines files."""

import gzip
import json
from functools import partial

from tests.building import replay, make_speed_models, table
from tierlens.schema import PLAYER_TABLE
from tierlens.streaming.analysis import analyze_stream
from tierlens.streaming.runner import backfill

IDS = [f"m{i:03}" for i in range(200)]


def assert_complete_and_compressed(files):
    compressed = [file.read_bytes() for file in files]
    decompressed = b"".join(map(gzip.decompress, compressed))
    assert sorted(json.loads(line)["id"] for line in decompressed.splitlines()) == IDS
    assert sum(map(len, compressed)) < len(decompressed) / 4


def test_analyze_stream_writes_compressed_documents(spark, tmp_path):
    job = partial(
        analyze_stream,
        models=make_speed_models(),
        population=table(spark, [], PLAYER_TABLE),
        folder=tmp_path,
    )
    backfill(job, table(spark, list(map(replay, IDS))), deliveries=1)
    assert_complete_and_compressed(tmp_path.glob("documents/part-*"))
