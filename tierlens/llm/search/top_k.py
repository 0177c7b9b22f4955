"""Exact top-k search with one M-tree per shard of nearby vectors and per-query shard pruning.

Each query searches its home shard first. The k-th best score there becomes its minimum score (`floor`), which
is used with the triangle inequality to prune shards, pages and entries in the rest of the index.
"""

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tierlens.distributed.ordered import add_global_running_totals
from tierlens.distributed.staging import stage_table
from tierlens.llm.search.cells import (
    Cells,
    choose_pivots,
    resize_to_width,
    find_nearest_pivots,
)
from tierlens.llm.search.mtree import NO_SCORE, OVERFLOW, MTree, Page
from tierlens.llm.support.ragged import (
    RaggedArray,
    lengths_to_offsets,
    positions_within_rows,
)

ROWS_PER_SHARD = 16_384
ENTRIES_PER_PAGE = 256
QUERIES_PER_BLOCK = 16_384

# Pivots are chosen from a sample of SAMPLE_PER_CELL vectors per cell. They affect search cost, never the results.
MAX_CELLS = 1024
SAMPLE_PER_CELL = 16

_PAGE_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "page": pa.int32(),
        "vectors": pa.binary(),
        "ids": pa.list_(pa.int64()),
        "parent_distances": pa.list_(pa.float64()),
        "radii": pa.list_(pa.float64()),
        "children": pa.list_(pa.int64()),
    }
)
_QUERY_COLUMNS = ["query_id", "query_hash", "home", "floor"]
_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "shards": pa.list_(pa.int32()),
        "vectors": pa.binary(),
        **dict.fromkeys(_QUERY_COLUMNS, pa.list_(pa.int64())),
    }
)
_HIT_SCHEMA = pa.schema(
    dict.fromkeys(["query_id", "query_hash", "vec_id", "score"], pa.int64())
)


@dataclass(frozen=True)
class VectorIndex:
    """A sharded index: one row per M-tree page, plus the cells used to route queries to shards."""

    pages: DataFrame
    cells: Cells


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return `(vec_id, vector)`, with each component x of `embedding` quantised to `floor(scale * x)`.

    The integers are stored as doubles, which represent them exactly at any magnitude. Rows with a null ID, a
    null vector, or a null or non-finite component are dropped. Other columns are ignored.
    """

    def safe_floor(x: Column) -> Column:
        return F.when(F.abs(x) < 2.0**52, F.floor(x).cast("double")).otherwise(x)

    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    return embeddings.where(
        F.col("vec_id").isNotNull() & F.forall(scaled, lambda x: F.abs(x) < math.inf)
    ).select(
        F.col("vec_id").cast("long"), F.transform(scaled, safe_floor).alias("vector")
    )


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to a zero-padded matrix with one row per vector."""
    vectors = RaggedArray.of_lists(vectors.combine_chunks())
    matrix = np.zeros((len(vectors), vectors.lengths.max()), vectors.values.dtype)
    matrix[vectors.owners(), positions_within_rows(vectors.lengths)] = vectors.values
    return matrix


def _serialize_matrix(matrix: np.ndarray) -> bytes:
    """Serialize a matrix in .npy format, downcasting to the smallest integer dtype that fits, if any."""
    max_abs = int(np.abs(matrix).max(initial=0))
    np.save(
        buffer := io.BytesIO(),
        matrix.astype(np.min_scalar_type(-1 - max_abs)) if max_abs < 2**63 else matrix,
    )
    return buffer.getvalue()


def _deserialize_matrix(serialized: pa.BinaryScalar) -> np.ndarray:
    matrix = np.load(io.BytesIO(serialized.as_py()))
    return matrix.astype(np.result_type(matrix, np.int64))


def _repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    # An explicit partition count stops AQE from coalescing partitions that are small but compute-heavy.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *keys).groupBy(*keys)


def _row_hash() -> Column:
    return F.xxhash64("vec_id", "vector")


def _sample_pivots(vectors: DataFrame, shard_rows: int) -> np.ndarray:
    num_rows = vectors.count()
    num_cells = min(max(1, math.ceil(num_rows / shard_rows)), MAX_CELLS)
    sample_size = num_cells * SAMPLE_PER_CELL
    downsampled = vectors.where(
        F.pmod(_row_hash(), F.lit(max(1, num_rows // (2 * sample_size)))) == 0
    )
    sample = (
        downsampled.orderBy(_row_hash()).limit(sample_size).select("vector").toArrow()
    )
    return (
        choose_pivots(_to_padded_matrix(sample["vector"]), num_cells)
        if len(sample)
        else np.zeros((1, 0))
    )


def _assign_vector_shards(
    vectors: DataFrame, shard_rows: int
) -> tuple[DataFrame, Cells]:
    """Assign each vector a `shard` in its nearest pivot's cell. Large cells are hash-partitioned across shards."""
    pivots = _sample_pivots(vectors, shard_rows)

    @F.arrow_udf("cell long, distance double")
    def nearest_pivot_udf(vector: pa.Array) -> pa.Array:
        assignments = find_nearest_pivots(
            _to_padded_matrix(pa.chunked_array([vector])), pivots
        )
        return pa.StructArray.from_arrays(assignments, ["cell", "distance"])

    assigned = vectors.select(
        "vec_id", "vector", nearest_pivot_udf("vector").alias("nearest")
    )
    assigned = stage_table(assigned.select("vec_id", "vector", "nearest.*"), "cells")
    cell_stats = (
        assigned.groupBy("cell")
        .agg(F.count("*"), F.max("distance"))
        .toArrow()
        .sort_by("cell")
    )
    cell_ids, sizes, radii = (column.to_numpy() for column in cell_stats.columns)
    shard_counts = np.zeros(len(pivots), np.int64)
    shard_counts[cell_ids] = np.maximum(np.round(sizes / shard_rows), 1)
    first_shard, num_shards = (
        F.get(
            F.from_json(F.lit(str(lookup.tolist())), "array<int>"),
            F.col("cell").cast("int"),
        )
        for lookup in (lengths_to_offsets(shard_counts), shard_counts)
    )
    shard = (first_shard + F.pmod(_row_hash(), num_shards)).cast("int")
    return assigned.select("vec_id", "vector", shard.alias("shard")), Cells(
        pivots[cell_ids], radii, lengths_to_offsets(shard_counts[cell_ids])
    )


def build_index(
    vectors: DataFrame,
    shard_rows: int = ROWS_PER_SHARD,
    page_entries: int = ENTRIES_PER_PAGE,
) -> VectorIndex:
    """Build an index over the output of `quantise`, with about `shard_rows` vectors per M-tree."""
    if page_entries < 2:
        raise ValueError("a page needs room for two entries")

    def build_shard_tree(rows: pa.Table) -> pa.Table:
        shard = rows["shard"][0].as_py()
        rows = rows.sort_by("vec_id")
        tree = MTree.load(
            rows["vec_id"].to_numpy(), _to_padded_matrix(rows["vector"]), page_entries
        )
        pages = [
            {
                **vars(page),
                "shard": shard,
                "page": page_index,
                "vectors": _serialize_matrix(page.vectors),
            }
            for page_index, page in enumerate(tree.pages)
        ]
        return pa.Table.from_pylist(pages, _PAGE_SCHEMA)

    sharded, cells = _assign_vector_shards(vectors, shard_rows)
    pages = _repartition_and_group(sharded, "shard").applyInArrow(
        build_shard_tree, from_arrow_schema(_PAGE_SCHEMA)
    )
    return VectorIndex(stage_table(pages, "pages"), cells)


def _load_tree(pages: pa.Table) -> MTree:
    rows = zip(*pages.sort_by("page").select(_PAGE_SCHEMA.names[2:]).columns)
    return MTree(
        [
            Page(
                ids.values.to_numpy(),
                _deserialize_matrix(vectors),
                *(field.values.to_numpy() for field in rest),
            )
            for vectors, ids, *rest in rows
        ]
    )


def _assign_query_blocks(
    queries: DataFrame, cells: Cells, block_queries: int
) -> DataFrame:
    """Deduplicate queries and assign each a `home` shard and a `block` shared with nearby queries."""

    def add_home_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            home_shards = cells.home_shards(
                _to_padded_matrix(pa.chunked_array([batch["vector"]])),
                batch["draw"].to_numpy(),
            )
            yield batch.append_column("home", pa.array(home_shards))

    distinct_queries = (
        queries.select("vec_id", "vector")
        .distinct()
        .select(
            F.col("vec_id").alias("query_id"),
            F.xxhash64("vector").alias("query_hash"),
            "vector",
            _row_hash().alias("draw"),
        )
    )
    routed_queries = stage_table(
        distinct_queries.mapInArrow(
            add_home_shards, f"{distinct_queries.schema.toDDL()}, home long"
        ),
        "queries",
    )
    block = F.expr(f"int(position div {block_queries})").alias("block")
    return add_global_running_totals(routed_queries, ["home", "draw"]).select(
        "query_id", "query_hash", "vector", "home", block
    )


def _search_shards(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    exclude_self: bool,
    computed: Accumulator | None,
    at_home: bool,
) -> DataFrame:
    """Return the top `k` hits per query and shard that score at least the query's `floor`.

    Searches only the home shard if `at_home` is set, and only the other shards otherwise.
    """
    cells = index.cells

    def pack_query_block(rows: pa.Table) -> pa.Table:
        vectors = _to_padded_matrix(rows["vector"])
        metadata = {name: rows[name].to_numpy() for name in _QUERY_COLUMNS}
        shards = (
            np.unique(metadata["home"])
            if at_home
            else cells.shards_in_reach(vectors, metadata["floor"])
        )
        if computed is not None:
            computed.add(len(vectors) * len(cells.pivots))
        block = {
            "block": rows["block"][0].as_py(),
            "shards": shards.astype(np.int32),
            "vectors": _serialize_matrix(vectors),
        }
        return pa.Table.from_pylist([block | metadata], _BLOCK_SCHEMA)

    def search_shard(pages: pa.Table, block: pa.Table) -> pa.Table:
        if not len(pages) or not len(block):
            return _HIT_SCHEMA.empty_table()
        shard = pages["shard"][0].as_py()
        vectors = _deserialize_matrix(block["vectors"][0])
        query_ids, hashes, home_shards, floors = (
            block[name][0].values.to_numpy() for name in _QUERY_COLUMNS
        )
        query_mask = (
            home_shards == shard
            if at_home
            else (home_shards != shard) & cells.may_gain(vectors, floors, shard)
        )
        if not len(active := np.flatnonzero(query_mask)):
            return _HIT_SCHEMA.empty_table()
        tree = _load_tree(pages)
        vectors = resize_to_width(vectors[active], tree.pages[0].vectors.shape[1])
        ids, scores = tree.search(
            vectors, k, query_ids[active] if exclude_self else None, floors[active]
        )
        if computed is not None:
            computed.add(tree.computed)
        is_hit = (scores != NO_SCORE) & (scores >= floors[active, None])
        query_indices = active[is_hit.nonzero()[0]]
        return pa.table(
            [
                query_ids[query_indices],
                hashes[query_indices],
                ids[is_hit],
                scores[is_hit],
            ],
            schema=_HIT_SCHEMA,
        )

    blocks = stage_table(
        _repartition_and_group(queries, "block").applyInArrow(
            pack_query_block, from_arrow_schema(_BLOCK_SCHEMA)
        ),
        "blocks",
    )
    blocks_by_shard = blocks.withColumn("shard", F.explode("shards")).drop("shards")
    block_shard_pairs = blocks.select(
        F.col("block").alias("visitor"), F.explode("shards").alias("shard")
    )
    return (
        _repartition_and_group(
            index.pages.join(block_shard_pairs, "shard"), "shard", "visitor"
        )
        .cogroup(_repartition_and_group(blocks_by_shard, "shard", "block"))
        .applyInArrow(search_shard, from_arrow_schema(_HIT_SCHEMA))
    )


def search_top_k(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_queries: int = QUERIES_PER_BLOCK,
    computed: Accumulator | None = None,
) -> DataFrame:
    """Return `(query_id, rank, vec_id, score)` for the `k` highest inner products of each quantised query.

    Ties go to the smaller `vec_id`. If there are fewer than `k` candidates, all are returned; an empty
    index or query table produces no rows. With `exclude_self`, rows that have the query's ID are excluded.
    Shorter vectors are treated as zero-padded. Duplicate candidates each get their own rank, while
    duplicate queries are deduplicated. Vectors of any magnitude are supported; the job fails only if a
    returned score overflows 64 bits.

    Trees and queries are shuffled as serialized matrices, with one row per query block. The optional
    `computed` accumulator counts the pivot and tree entry scores evaluated, to measure how much work the
    index saves over a full scan.
    """
    num_shards = index.cells.first_shards[-1]
    query_key = ["query_id", "query_hash"]
    queries = _assign_query_blocks(
        queries if num_shards else queries.limit(0), index.cells, block_queries
    )
    hits = _search_shards(
        index,
        queries.withColumn("floor", F.lit(NO_SCORE)),
        k,
        exclude_self,
        computed,
        at_home=True,
    )
    if num_shards > 1:
        hits = stage_table(hits, "hits")
        floors = hits.groupBy(query_key).agg(
            F.when(F.count("*") >= k, F.min("score")).alias("floor")
        )
        bounded_queries = queries.join(floors, query_key, "left").withColumn(
            "floor", F.coalesce("floor", F.lit(NO_SCORE))
        )
        hits = hits.union(
            _search_shards(
                index, bounded_queries, k, exclude_self, computed, at_home=False
            )
        )
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        F.desc("score"), "vec_id"
    )
    overflow_error = F.raise_error(
        F.format_string(
            "the score of vectors %s and %s exceeds 64 bits", "query_id", "vec_id"
        )
    )
    score = F.when(F.abs("score") < OVERFLOW, F.col("score")).otherwise(overflow_error)
    return (
        hits.withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", score.alias("score"))
    )
