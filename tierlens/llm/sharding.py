"""Hilbert curve sharding, using only built-in Spark functions.

Each dimension is quantised into equal-frequency cells. The curve preserves locality, so a contiguous
range of it covers a narrow range of every dimension, and a filter on any dimension can prune most
shards.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.distributed.ordered import add_global_running_totals
from tierlens.distributed.staging import stage_table

BITS_PER_DIMENSION = 8
MAX_DIMENSIONS = 6


def _build_transition_table(num_dims: int) -> list[int]:
    """Build the state transition table for one level of the curve (Hamilton, Compact Hilbert Indices, 2006).

    A state encodes the curve's axis and entry corner in a cube. The table maps a state and a corner
    to the state of the sub-cube at that corner, and that sub-cube's position in the traversal order.
    """
    num_corners = 2**num_dims

    def rotate_left(corner: int, shift: int) -> int:
        shift %= num_dims
        return (corner << shift | corner >> (num_dims - shift)) % num_corners

    def gray_code(value: int) -> int:
        return value ^ (value >> 1)

    table = [0] * (num_dims * num_corners * num_corners)
    for state in range(num_dims * num_corners):
        axis, entry = divmod(state, num_corners)
        for pos in range(num_corners):
            odd_pos = (pos - 1) | 1
            direction = (odd_pos ^ (odd_pos + 1)).bit_length() - 1 if pos else 0
            next_entry = entry ^ rotate_left(
                gray_code(odd_pos - 1) if pos else 0, axis + 1
            )
            next_state = (axis + direction + 1) % num_dims * num_corners + next_entry
            table[
                state * num_corners + (entry ^ rotate_left(gray_code(pos), axis + 1))
            ] = (next_state * num_corners + pos)
    return table


def hilbert_index(coords: Sequence[Column], bits: int = BITS_PER_DIMENSION) -> Column:
    """Return the Hilbert index of the cell at `coords`, each ranging from 0 to `2**bits - 1`."""
    num_dims = len(coords)
    if not 1 <= num_dims <= MAX_DIMENSIONS or not 0 < num_dims * bits < 64:
        raise ValueError(
            f"the curve takes 1 to {MAX_DIMENSIONS} dimensions and 63 bits in all"
        )
    num_corners = 2**num_dims
    transitions = F.from_json(
        F.lit(str(_build_transition_table(num_dims))), "array<int>"
    )

    def apply_transition(acc: Column, level: Column) -> Column:
        corner = sum(
            F.getbit(coord, level) * 2**axis for axis, coord in enumerate(coords)
        )
        transition = F.get(transitions, acc["state"] * num_corners + corner)
        index = acc["index"] * num_corners + transition % num_corners
        return F.struct(
            index.alias("index"), F.shiftright(transition, num_dims).alias("state")
        )

    initial = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("state"))
    return F.aggregate(
        F.sequence(F.lit(bits - 1), F.lit(0)), initial, apply_transition
    )["index"]


def _compute_cell_bounds(points_df: DataFrame, bits: int) -> list[Column]:
    """Compute the `2**bits - 1` cell boundaries of each column of `points_df` as exact quantiles."""
    columns, num_cells = points_df.columns, 2**bits
    counts_df = points_df.groupingSets([[name] for name in columns], *columns).agg(
        F.grouping_id().alias("dimension"), F.count("*").alias("copies")
    )
    # All dimensions share one running total, in sequence, and each counts every row once.
    num_rows = f"(total div {len(columns)})"
    first, last = (
        F.expr(f"(before % {num_rows} + {offset}) * {num_cells} div {num_rows}")
        for offset in (0, "copies")
    )
    quantiles_df = (
        add_global_running_totals(counts_df, ["dimension", *columns], "copies")
        .filter(last > first)
        .select(*columns, F.explode(F.sequence(first + 1, last)).alias("border"))
        .filter(F.col("border") < num_cells)
    )
    bounds_df = quantiles_df.agg(
        *(F.sort_array(F.collect_list(name)).alias(name) for name in columns)
    )
    bounds_df = stage_table(bounds_df, "bounds")
    return [bounds_df.select(name).scalar().alias(name) for name in columns]


def _find_cell_index(value: Column, bounds: Column, bits: int) -> Column:
    """Return the number of bounds below `value`, using binary search. Null maps to cell 0."""
    strides = F.array(*(F.lit(2**bit) for bit in reversed(range(bits))))
    return F.aggregate(
        strides,
        F.lit(0),
        lambda cell, stride: F.when(
            F.get(bounds, cell + stride - 1) < value, cell + stride
        ).otherwise(cell),
    )


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    order_by: Sequence[str] = ("doc_id",),
    weight: Column | None = None,
    bits: int = BITS_PER_DIMENSION,
) -> DataFrame:
    """Add `curve_index`, a zero-based `shard` and `slot`, the zero-based row number within the shard.

    Shards are contiguous ranges of the curve, and their row counts differ by at most one. With a positive
    `weight`, such as a size in bytes, each shard's weight is instead within the largest row weight of the mean.
    Rows within a cell are sorted by `order_by`, which also lets a skewed cell span tasks and shards.

    Nulls map to a dimension's lowest cell, and a null weight counts as 1. Duplicate rows get separate slots.
    With fewer rows than shards, some shards are empty. Existing columns with the output names are overwritten.
    """
    axes = {f"axis_{i}": name for i, name in enumerate(dimensions)}
    row_weight = F.lit(1) if weight is None else F.greatest(weight, F.lit(1))
    indexed_df = (
        df.select(
            F.struct("*").alias("row"),
            F.struct(*order_by).alias("order"),
            row_weight.alias("weight"),
        )
        .select("*", *_compute_cell_bounds(df.select(*dimensions).toDF(*axes), bits))
        .withColumns(
            {
                axis: _find_cell_index(F.col("row")[name], F.col(axis), bits)
                for axis, name in axes.items()
            }
        )
        .withColumn("curve_index", hilbert_index([F.col(axis) for axis in axes], bits))
        .drop(*axes)
    )
    ranked_df = add_global_running_totals(
        indexed_df, ["curve_index", "order"], None if weight is None else "weight"
    )
    ranked_df = ranked_df.withColumn(
        "shard", F.expr(f"int(cast(before AS decimal(20)) * {num_shards} div total)")
    )
    shard_starts_df = ranked_df.groupBy("shard").agg(F.min("position").alias("first"))
    output_row = (
        F.col("row")
        .withField("curve_index", F.col("curve_index"))
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("position") - F.col("first"))
    )
    return (
        ranked_df.join(F.broadcast(shard_starts_df), "shard")
        .select(output_row.alias("row"))
        .select("row.*")
    )


def _read_shard_data(spark: SparkSession, path: str) -> DataFrame:
    schema = spark.read.parquet(f"{path}/layout").schema
    return spark.read.schema(schema).parquet(f"{path}/data")


def write_shards(
    sharded_df: DataFrame, dimensions: Sequence[str], path: str
) -> DataFrame:
    """Write one Parquet file per shard to a new directory, and return the written manifest of min/max ranges."""
    spark = sharded_df.sparkSession
    sorted_df = sharded_df.repartition("shard").sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(f"{path}/data")
    sharded_df.limit(0).write.parquet(f"{path}/layout")
    ranges = [
        F.struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in dimensions
    ]
    manifest_df = (
        _read_shard_data(spark, path)
        .groupBy("shard")
        .agg(F.count("*").alias("rows"), F.struct(*ranges).alias("ranges"))
    )
    manifest_df.write.parquet(f"{path}/manifest")
    return spark.read.parquet(f"{path}/manifest")


def read_shards(
    spark: SparkSession, path: str, range_filters: Mapping[str, tuple[Any, Any]]
) -> DataFrame:
    """Read the rows within an inclusive `(low, high)` range per dimension, pruning shards that do not overlap."""
    manifest_df, df = spark.read.parquet(f"{path}/manifest"), _read_shard_data(
        spark, path
    )
    for name, (low, high) in range_filters.items():
        shard_range = F.col("ranges")[name]
        manifest_df = manifest_df.filter(
            (shard_range["low"] <= high) & (shard_range["high"] >= low)
        )
        df = df.filter(F.col(name).between(low, high))
    return df.filter(
        F.col("shard").isin(
            [row.shard for row in manifest_df.select("shard").collect()]
        )
    )
