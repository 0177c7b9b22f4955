"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.distributed.staging import new_scratch_path, write_and_read

MAX_TASK_EDGES_CONF = "spark.tierlens.taskEdges"
_DEFAULT_MAX_TASK_EDGES = 200_000


def get_max_task_edges(spark: SparkSession) -> int:
    """Return the maximum number of graph edges that a single task may hold."""
    return int(spark.conf.get(MAX_TASK_EDGES_CONF, str(_DEFAULT_MAX_TASK_EDGES)))


def _choose_leaders(edges_df: DataFrame, level: int) -> DataFrame:
    """Assign each node a leader: the node with the lowest hash at this level among itself and its neighbours."""
    hash_a, hash_b = (F.xxhash64(F.lit(level), endpoint) for endpoint in "ab")
    candidates_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(hash_a <= hash_b, F.col("a")).otherwise(F.col("b")).alias("leader"),
        F.least(hash_a, hash_b).alias("rank"),
    )
    return candidates_df.groupBy("node").agg(F.min_by("leader", "rank").alias("leader"))


def _contract_edges(edges_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    for endpoint in "ab":
        edges_df = (
            edges_df.join(leaders_df.withColumnRenamed("node", endpoint), endpoint)
            .drop(endpoint)
            .withColumnRenamed("leader", endpoint)
        )
    return (
        edges_df.filter(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _label_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find in memory, linking each root to its lowest adjacent root until no edge spans two trees."""
    batches = list(batches)
    if not batches:
        return
    endpoints = pa.concat_arrays(
        [batch[endpoint] for endpoint in "ab" for batch in batches]
    ).dictionary_encode()
    nodes = endpoints.dictionary
    a, b = endpoints.indices.to_numpy().reshape(2, -1)
    roots = np.arange(len(nodes), dtype=a.dtype)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        roots_differ = roots[a] != roots[b]
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
    yield pa.record_batch({"node": nodes, "component": nodes.take(roots)})


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges `(a, b)` with a representative node of its `component`.

    Each level shrinks the graph by a constant factor in expectation, so even a long chain needs only a
    logarithmic number of levels. Contraction stops once the remaining edge count is within
    `get_max_task_edges`, which avoids many nearly empty final levels. Each level is written as a table
    to truncate the lineage and give Spark accurate size statistics.
    """
    spark = edges_df.sparkSession
    scratch_dir = new_scratch_path(spark, "components")
    edges_df = write_and_read(edges_df.select("a", "b"), f"{scratch_dir}/edges")
    leaders_by_level: list[DataFrame] = []
    while edges_df.count() > get_max_task_edges(spark):
        level = len(leaders_by_level)
        leaders_by_level.append(
            write_and_read(
                _choose_leaders(edges_df, level), f"{scratch_dir}/leaders-{level}"
            )
        )
        edges_df = write_and_read(
            _contract_edges(edges_df, leaders_by_level[-1]),
            f"{scratch_dir}/edges-{level}",
        )

    remainder_df = edges_df.coalesce(1).mapInArrow(
        _label_components_locally, edges_df.toDF("node", "component").schema
    )
    labels_df = write_and_read(remainder_df, f"{scratch_dir}/remainder")
    for leaders_df in reversed(leaders_by_level):
        labels_df = leaders_df.join(
            labels_df.toDF("leader", "component"), "leader", "left"
        ).select("node", F.coalesce("component", "leader").alias("component"))
    return labels_df
