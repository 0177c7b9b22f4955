"""Best-fit packing: split only the documents that exceed the capacity, then pack the pieces by bin completion."""

import math
from collections.abc import Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tierlens.distributed.staging import stage_table
from tierlens.llm.packing.bin_completion import RemainingItems, pack_bin_completion
from tierlens.llm.support.batches import (
    find_group_bounds,
    cache_per_worker,
    release_memory,
    iter_chunk_slices,
)
from tierlens.llm.support.ragged import (
    RaggedArray,
    lengths_to_offsets,
    positions_within_rows,
)
from tierlens.llm.tokens.merging import MergingEncoder
from tierlens.llm.tokens.threads import limit_threads

CAPACITY = 2048

# Each pool wastes about half a sequence, which is about 0.02% at this pool size.
DOCUMENTS_PER_POOL = 8192

# Number of bin fillings the search may enumerate per piece in a pool.
SEARCH_BUDGET = 40

# Peak memory during tokenization is about twenty times the text size.
_CHUNK_BYTES = 2 * 2**20

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_COLUMNS = ["sequence_id", "offset", "gap"]
_POOL_SHIFT = 32

# Number of pools whose least-filled sequences are merged into one pool and repacked.
_POOLS_PER_REPACK = 32


def _build_piece_batch(
    doc_ids: pa.Array, tokens: RaggedArray, capacity: int, end_id: int
) -> pa.RecordBatch:
    doc_lengths = tokens.lengths + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(tokens)), piece_counts)
    piece_indices = positions_within_rows(piece_counts)
    first_length = (doc_lengths - (piece_counts - 1) * capacity)[doc_indices]
    piece_lengths = np.where(piece_indices == 0, first_length, capacity)
    token_ids = np.insert(
        tokens.values.astype("<u4", copy=False), tokens.offsets[1:], end_id
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": first_length + piece_indices * capacity - piece_lengths,
            "length": piece_lengths,
            "ids": RaggedArray(token_ids, lengths_to_offsets(piece_lengths))
            .to_binary()
            .cast(pa.binary()),
        }
    )


def split_into_pieces(
    documents: DataFrame,
    tokenizer_path: str | Path,
    capacity: int = CAPACITY,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize full texts, append `end_id`, and return `(doc_id, piece, start, length, ids)`.

    Only documents longer than `capacity` tokens are split. The first piece holds the remainder and all
    others are full. `ids` holds little-endian uint32 token ids. A null or empty text yields only
    `end_id`. A null or duplicate `doc_id` is passed through unchanged. Other columns are ignored.
    """
    get_encoder = cache_per_worker(
        documents.sparkSession, MergingEncoder, Path(tokenizer_path).read_bytes()
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limit_threads(1)
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
                yield _build_piece_batch(
                    batch["doc_id"][chunk],
                    get_encoder().encode(batch["text"][chunk]),
                    capacity,
                    end_id,
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize, _PIECE_SCHEMA
    )


def _compute_placements(
    lengths: np.ndarray, capacity: int, effort: int | None
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each piece's zero-based sequence index and offset, and a lower bound on the number of sequences."""
    bins = pack_bin_completion(
        lengths.tolist(),
        capacity,
        math.inf if effort is None else effort * len(lengths),
    )
    lower_bound = (
        len(bins)
        if effort is None
        else RemainingItems(lengths.tolist(), capacity).fewest_bins()
    )
    sizes = np.fromiter(chain.from_iterable(bins), np.int64)
    piece_counts = np.fromiter(map(len, bins), np.int64)
    starts = lengths_to_offsets(sizes)[:-1]
    offsets = starts - np.repeat(
        starts[lengths_to_offsets(piece_counts)[:-1]], piece_counts
    )
    slot_indices = np.empty(len(lengths), np.int64)
    slot_indices[np.argsort(lengths, kind="stable")] = np.argsort(sizes, kind="stable")
    return (
        np.repeat(np.arange(len(bins)), piece_counts)[slot_indices],
        offsets[slot_indices],
        lower_bound,
    )


def _flag_underfilled_sequences(
    sequence_indices: np.ndarray, lengths: np.ndarray, capacity: int
) -> np.ndarray:
    """Flag the pieces of the least-filled sequences, up to one pool's repacking quota."""
    token_counts = np.bincount(sequence_indices, lengths)
    piece_counts = np.bincount(sequence_indices)
    order = np.argsort(token_counts, kind="stable")
    within_quota = (
        lengths_to_offsets(piece_counts[order])[:-1]
        < DOCUMENTS_PER_POOL // _POOLS_PER_REPACK
    )
    return np.isin(
        sequence_indices, order[within_quota & (token_counts[order] < capacity)]
    )


def _iter_pool_chunks(
    batches: Iterator[pa.RecordBatch], max_pieces: float
) -> Iterator[tuple[int, int, pa.Table]]:
    """Yield `(pool, row_offset, rows)` for each pool, in chunks of at most `max_pieces` rows."""
    batch_slices = (
        (batch["pool"][start].as_py(), batch[start:stop])
        for batch in batches
        for start, stop in pairwise(find_group_bounds(batch, ["pool"]).tolist())
    )
    for pool, pool_slices in groupby(batch_slices, itemgetter(0)):
        buffered_batches, row_offset = [], 0
        for _, batch_slice in pool_slices:
            rows = pa.Table.from_batches([*buffered_batches, batch_slice])
            while len(rows) > max_pieces:
                yield pool, row_offset, rows[:max_pieces]
                rows = rows[max_pieces:]
                row_offset = row_offset + max_pieces
            buffered_batches = rows.to_batches()
        yield pool, row_offset, rows
        release_memory()


def _build_placement_batches(
    rows: pa.Table, **columns: np.ndarray | int
) -> list[pa.RecordBatch]:
    int64_columns = {
        name: np.full(len(rows), values, np.int64) for name, values in columns.items()
    }
    return pa.table(
        {"row": rows["row"], "length": rows["length"], **int64_columns}
    ).to_batches()


def _build_placement_schema(df: DataFrame, *column_names: str) -> StructType:
    return StructType(
        [
            df.schema["row"],
            *(StructField(name, LongType()) for name in ("length", *column_names)),
        ]
    )


def _pack_pools(
    pieces: DataFrame, pools: int, capacity: int, effort: int | None, max_pieces: int
) -> DataFrame:
    """Return each piece as a `row` struct with its placement and the `pool` to repack it in, or -1 for none."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool, row_offset, rows in _iter_pool_chunks(batches, max_pieces):
            lengths = rows["length"].to_numpy()
            sequence_indices, offsets, lower_bound = _compute_placements(
                lengths, capacity, effort
            )
            repack_pool = (pool // _POOLS_PER_REPACK << _POOL_SHIFT) + row_offset
            yield from _build_placement_batches(
                rows,
                sequence_id=(pool << _POOL_SHIFT) + row_offset + sequence_indices,
                offset=offsets,
                gap=sequence_indices.max() + 1 - lower_bound,
                pool=np.where(
                    _flag_underfilled_sequences(sequence_indices, lengths, capacity),
                    repack_pool,
                    -1,
                ),
            )

    # Pools are few and expensive, so assign them round-robin; hash partitioning would skew the tasks.
    num_partitions = min(
        pools, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    rows_df = pieces.select(F.struct("*").alias("row"), "length")
    row_hash = F.xxhash64("row")
    return (
        rows_df.withColumn("pool", F.pmod(row_hash, F.lit(pools)).cast("int"))
        .repartitionById(num_partitions, "pool")
        .sortWithinPartitions("pool", "length", row_hash)
        .mapInArrow(
            pack_partition,
            _build_placement_schema(rows_df, *_PLACEMENT_COLUMNS, "pool"),
        )
    )


def _repack(underfilled_df: DataFrame, capacity: int, effort: int | None) -> DataFrame:
    """Repack the whole sequences in each `pool`, reusing their ids. Placements change only if that saves a sequence."""

    def repack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, rows in _iter_pool_chunks(batches, math.inf):
            sequence_ids = rows["sequence_id"].to_numpy()
            offsets = rows["offset"].to_numpy()
            sequence_indices, new_offsets, lower_bound = _compute_placements(
                rows["length"].to_numpy(), capacity, effort
            )
            if sequence_indices.max() + 1 < len(old_ids := np.unique(sequence_ids)):
                sequence_ids = old_ids[sequence_indices]
                offsets = new_offsets
            yield from _build_placement_batches(
                rows,
                sequence_id=sequence_ids,
                offset=offsets,
                gap=len(np.unique(sequence_ids)) - lower_bound,
            )

    sorted_df = underfilled_df.repartition("pool").sortWithinPartitions(
        "pool", "sequence_id", "offset"
    )
    return sorted_df.mapInArrow(
        repack_partition, _build_placement_schema(underfilled_df, *_PLACEMENT_COLUMNS)
    )


def pack_pieces(
    pieces: DataFrame,
    pools: int,
    capacity: int = CAPACITY,
    effort: int | None = SEARCH_BUDGET,
    max_pieces: int = 2 * DOCUMENTS_PER_POOL,
) -> DataFrame:
    """Add `sequence_id`, `offset` and `gap` to pieces with a `length` from 1 to `capacity`.

    Pieces are hash-partitioned into `pools`, each a uniform sample of the corpus, which are packed in
    parallel after one shuffle. Pools larger than `max_pieces` are split. Every pool leaves some unused
    capacity, so the least-filled sequences of several pools are then repacked together.

    The search enumerates `effort` fillings per piece. `gap` is an upper bound on the sequences a longer search
    could save in the piece's final pool, so 0 proves that pool optimal. If `effort` is None, every search runs
    to completion, which can take exponential time; with a single pool the whole packing is then optimal.

    The result does not depend on the input partitioning. Existing columns with the three output names are
    replaced. All other columns are carried through, so drop `ids` first if only the packing plan is needed.
    """
    packed_df = _pack_pools(
        pieces.drop(*_PLACEMENT_COLUMNS), pools, capacity, effort, max_pieces
    )
    if pools > 1:
        packed_df = stage_table(packed_df, "pools")
        packed_df = (
            packed_df.filter("pool < 0")
            .drop("pool")
            .union(_repack(packed_df.filter("pool >= 0"), capacity, effort))
        )
    return packed_df.select("row.*", *_PLACEMENT_COLUMNS)


def compute_pool_count(documents: DataFrame) -> int:
    """Return the number of pools needed, given that each document has at most one partial piece."""
    return max(1, math.ceil(documents.count() / DOCUMENTS_PER_POOL))


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | Path,
    capacity: int = CAPACITY,
    end_id: int = 0,
    effort: int | None = SEARCH_BUDGET,
) -> DataFrame:
    """Split documents with `split_into_pieces` and pack them with `pack_pieces`. Empty input returns no rows."""
    pieces = split_into_pieces(documents, tokenizer_path, capacity, end_id)
    return pack_pieces(pieces, compute_pool_count(documents), capacity, effort)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids`, plus the `doc_ids` and `lengths` needed for its attention mask."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )
