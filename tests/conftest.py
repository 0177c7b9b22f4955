import os
from pathlib import Path

import pytest

from tests.odd_tables import write_edge_case_tables
from tierlens.distributed.components import MAX_TASK_EDGES_CONF
from tierlens.distributed.joins import BROADCAST_BYTES_CONF
from tierlens.distributed.ordered import LARGE_GROUP_ROWS_CONF
from tierlens.session import get_spark
from tierlens.sources.tables import Tables

# The tests run many tiny plans once each, so the JVM's optimising JIT compiler is not worth its overhead.
JVM_OPTIONS = [
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-Xmn512m",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_spark(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.shuffle.partitions": "3",
            # Results must not depend on the session time zone, so test with one that is far from UTC.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(spark, data_root) -> Tables:
    """Dataset of 1,000 typical replays whose statistics correlate with their tier."""
    return Tables(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="session")
def odd(spark, data_root, tmp_path_factory) -> Tables:
    """Dataset of 100 typical replays and their logs, plus many edge-case rows."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_root / "sf0.001", data_dir)
    return Tables(spark, str(data_dir))


@pytest.fixture
def as_if_large(spark):
    """Force the large-data code paths: disable broadcast joins and treat most groups as skewed."""
    settings = {
        BROADCAST_BYTES_CONF: "-1",
        LARGE_GROUP_ROWS_CONF: "4",
        MAX_TASK_EDGES_CONF: "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")
