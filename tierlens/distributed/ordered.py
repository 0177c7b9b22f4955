"""Skew-resistant window operations that avoid sending a large group to a single task.

Group keys must not be null, except in `first_per_group` and `top_per_group`.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tierlens.distributed.joins import lookup, prepare_join_side
from tierlens.distributed.staging import materialize
from tierlens.session import setting

LARGE_GROUP_ROWS_CONF = "spark.tierlens.largeGroupRows"
_DEFAULT_LARGE_GROUP_ROWS = 20_000
_SALT_BUCKETS = 256
_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"

SortOrder = Sequence[Column | str]


def _window_top_n(
    df: DataFrame, keys: list[str], order_by: SortOrder, n: int
) -> DataFrame:
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def first_per_group(df: DataFrame, keys: list[str], order_by: SortOrder) -> DataFrame:
    """Return the first row of each group. Each task shuffles only its local first row per group."""
    return _window_top_n(df, keys, order_by, 1).drop("position")


def top_per_group(
    df: DataFrame, keys: list[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with a 1-based `position` column.

    Each input task keeps its local top rows. These are reduced per salt bucket before the final ranking,
    so no task receives candidates from every other. Given a total order, salting does not affect the result.
    """
    salted_df = df.withColumn("heat", F.spark_partition_id() % _SALT_BUCKETS)
    candidates_df = _window_top_n(salted_df, [*keys, "heat"], order_by, n).drop(
        "heat", "position"
    )
    top_df = _window_top_n(candidates_df, keys, order_by, n)
    conf = df.sparkSession.conf
    if n <= int(conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        return top_df
    # Above the window group limit threshold Spark would shuffle every row, so raise it for this job only.
    with setting(df.sparkSession, _WINDOW_GROUP_LIMIT_CONF, n):
        return materialize(top_df)


def get_large_group_threshold(df: DataFrame) -> int:
    """Return the maximum number of rows from one group that a single task may process."""
    return int(
        df.sparkSession.conf.get(LARGE_GROUP_ROWS_CONF, str(_DEFAULT_LARGE_GROUP_ROWS))
    )


def _split_by_group_size(
    df: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into the rows of small groups and the rows of large groups (None if there are none)."""
    df = materialize(df)
    group_sizes_df = df.groupBy(keys).count()
    large_keys = prepare_join_side(
        group_sizes_df.filter(F.col("count") > get_large_group_threshold(df)).select(
            keys
        )
    )
    if large_keys.rows == 0:
        return df, None
    return df.join(large_keys.table, keys, "left_anti"), df.join(
        large_keys.table, keys, "left_semi"
    )


def _window_totals(
    df: DataFrame, keys: list[str], order_by: list[str], weight: Column
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "before": F.sum(weight).over(running_window) - weight,
            "total": F.sum(weight).over(full_window),
        }
    )


def _range_partitioned_totals(
    df: DataFrame, keys: list[str], order_by: list[str], weight: Column
) -> DataFrame:
    # Range boundaries are sampled, so materialize to keep the partitioning identical across both reads.
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "slice", F.spark_partition_id()
        )
    )
    partition_keys = [*keys, "slice"]
    weights_df = partitioned_df.groupBy(partition_keys).agg(
        F.sum(weight).alias("weight")
    )
    offsets_df = _window_totals(weights_df, keys, ["slice"], F.col("weight")).select(
        *partition_keys, F.col("before").alias("offset"), "total"
    )
    local_totals_df = _window_totals(
        partitioned_df, partition_keys, order_by, weight
    ).drop("total")
    return (
        lookup(local_totals_df, offsets_df, partition_keys)
        .withColumn("before", F.col("before") + F.col("offset"))
        .drop("slice", "offset")
    )


def add_running_totals(
    df: DataFrame,
    keys: list[str],
    order_by: list[str],
    weight_col: str,
    max_group_rows: int | None = None,
) -> DataFrame:
    """Add `before`, the total weight of the group's preceding rows, and `total`, that of the whole group.

    Large groups are range-partitioned, summed in parallel and then offset. Callers that can guarantee
    an upper bound on group size may pass `max_group_rows` to skip large-group detection.
    """
    if max_group_rows is not None and max_group_rows <= get_large_group_threshold(df):
        return _window_totals(df, keys, order_by, F.col(weight_col))
    small_groups_df, large_groups_df = _split_by_group_size(df, keys)
    totals_df = _window_totals(small_groups_df, keys, order_by, F.col(weight_col))
    if large_groups_df is None:
        return totals_df
    return totals_df.unionByName(
        _range_partitioned_totals(large_groups_df, keys, order_by, F.col(weight_col))
    )


def add_global_running_totals(
    df: DataFrame, order_by: list[str], weight_col: str | None = None
) -> DataFrame:
    """Sort globally and add each row's 0-based `position`, the cumulative weight `before` it and the `total` weight.

    Without `weight_col`, each row has weight 1. Range partitions are numbered in parallel and then
    offset, so only one summary row per partition is sent to a single task and broadcast.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned_df = materialize(
        sorted_df.withColumns(
            {
                "slice": F.spark_partition_id(),
                "position": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats_df = partitioned_df.groupBy("slice").agg(
        F.min("position").alias("first"),
        F.count("*").alias("rows"),
        F.sum(weight_col or F.lit(1)).alias("weight"),
    )
    running_window = Window.orderBy("slice")
    offsets_df = partition_stats_df.select(
        "slice",
        (F.sum("rows").over(running_window) - F.col("rows") - F.col("first")).alias(
            "row_offset"
        ),
        (F.sum("weight").over(running_window) - F.col("weight")).alias("weight_offset"),
        F.sum("weight").over(Window.partitionBy()).alias("total"),
    )
    preceding_weight = position = F.col("position") + F.col("row_offset")
    if weight_col is not None:
        partition_window = Window.partitionBy("slice").orderBy("position")
        preceding_weight = (
            F.col("weight_offset")
            + F.sum(weight_col).over(partition_window)
            - F.col(weight_col)
        )
    return (
        partitioned_df.join(F.broadcast(materialize(offsets_df)), "slice")
        .withColumns({"position": position, "before": preceding_weight})
        .drop("slice", "row_offset", "weight_offset")
    )


def apply_trailing_window(
    df: DataFrame,
    keys: list[str],
    order_by: list[str],
    lookback: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add a 1-based `row_no` within each group and the window columns returned by `build_columns`.

    The columns may reference at most `lookback` preceding rows. This allows a large group to be processed
    in overlapping blocks, each of which includes the last `lookback` rows of the previous block.
    """
    small_groups_df, large_groups_df = _split_by_group_size(df, keys)
    group_window = Window.partitionBy(*keys).orderBy(*order_by)
    result_df = small_groups_df.withColumns(
        {
            "row_no": F.row_number().over(group_window).cast("long"),
            **build_columns(group_window),
        }
    )
    if large_groups_df is None:
        return result_df

    block_size = max(get_large_group_threshold(df), lookback)
    primary_block = F.expr(f"before div {block_size}")
    last_block = F.expr(f"(before + {lookback}) div {block_size}")
    block_window = Window.partitionBy(*keys, "block").orderBy("before")
    blocks_df = (
        _range_partitioned_totals(large_groups_df, keys, order_by, F.lit(1))
        .withColumn("block", F.explode(F.sequence(primary_block, last_block)))
        .withColumns({"row_no": F.col("before") + 1, **build_columns(block_window)})
        .filter(F.col("block") == primary_block)
    )
    return result_df.unionByName(blocks_df.select(result_df.columns))
