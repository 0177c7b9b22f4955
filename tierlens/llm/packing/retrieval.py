"""Lexical retrieval packing: each window holds a seed document and its nearest unused neighbours by BM25.

Placing related documents in one window encourages long-range attention. Selection is sequential, because the
set of unused documents depends on all earlier choices, so the corpus is split into shards that are packed in
parallel, each with its own inverted index and corpus-wide IDF. Documents are sharded by key term, so the
probability that two share a shard is roughly their weighted overlap.
"""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlens.distributed.joins import lookup, prepare_join_side
from tierlens.distributed.staging import stage_table
from tierlens.llm.packing.bm25 import CorpusStatistics, InvertedIndex, extract_terms
from tierlens.llm.support.batches import (
    map_in_chunks,
    find_group_bounds,
    cache_per_worker,
    align_batches_to_groups,
)
from tierlens.llm.support.ragged import RaggedArray, lengths_to_offsets
from tierlens.llm.tokens.merging import MergingEncoder
from tierlens.llm.tokens.threads import limit_threads

CAPACITY = 4096

# Target text size per shard. Only a shard's last window can be underfilled, which wastes about 0.1%.
SHARD_BYTES = 6 * 2**20

# Added to each row's text size, so that shards of very short documents also have a bounded row count.
_ROW_OVERHEAD_BYTES = 256

_MAX_CELLS_PER_TASK = 16

_PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_WINDOW_BITS = 24


def select_key_terms(terms: RaggedArray, corpus_stats: CorpusStatistics) -> np.ndarray:
    """Select one term per document by IDF-weighted MinHash, favouring rare terms. Documents without terms get 0."""
    uniform_samples = ((terms.values & 0xFFFFFF).astype(np.float32) + 1) * np.float32(
        2.0**-24
    )
    exponential_samples = np.abs(np.log(uniform_samples)) / corpus_stats.rarity(
        terms.values
    )
    # Non-negative floats sort like their bit patterns, so the smallest sort key has the smallest sample.
    sort_keys = (
        exponential_samples.view(np.uint32).astype(np.int64) << 32 | terms.values
    )
    key_terms = np.zeros(len(terms), np.int64)
    has_terms = terms.lengths > 0
    key_terms[has_terms] = (
        np.minimum.reduceat(sort_keys, terms.offsets[:-1][has_terms]) & 0xFFFFFFFF
    )
    return key_terms


def fill_windows(
    lengths: list[int],
    score_neighbours: Callable[[int, np.ndarray], np.ndarray],
    capacity: int,
) -> np.ndarray:
    """Return the document concatenation order in which each window's seed is followed by its neighbours.

    A document that overflows a window seeds the next one; after an exact fit, the first unused document does.
    The rest follow by descending `score_neighbours(seed_doc, is_unused)`. Ties, even at zero, are broken by index.
    """
    is_unused = np.ones(len(lengths), bool)
    order = []
    window_length = 0

    def append_document(doc_index: int) -> int:
        is_unused[doc_index] = False
        order.append(doc_index)
        return lengths[doc_index]

    while len(order) < len(lengths):
        if window_length == 0:
            window_length = append_document(int(is_unused.argmax()))
        else:
            scores = score_neighbours(order[-1], is_unused)
            while window_length < capacity and len(order) < len(lengths):
                window_length += append_document(int(scores.argmax()))
                scores[order[-1]] = -np.inf
        window_length %= capacity
    return np.array(order)


def _split_into_pieces(
    doc_ids: pa.Array, tokens: RaggedArray, order: np.ndarray, shard: int, capacity: int
) -> pa.RecordBatch:
    """Concatenate the documents in `order` and split them at window boundaries."""
    doc_lengths = tokens.lengths
    doc_starts = np.empty(len(order), np.int64)
    doc_starts[order] = lengths_to_offsets(doc_lengths[order])[:-1]
    piece_counts = (
        (doc_starts + doc_lengths - 1) // capacity - doc_starts // capacity + 1
    )
    doc_indices = np.repeat(np.arange(len(order)), piece_counts)
    windows = (
        np.arange(len(doc_indices))
        + (doc_starts // capacity - lengths_to_offsets(piece_counts)[:-1])[doc_indices]
    )
    piece_starts = np.maximum(doc_starts[doc_indices], windows * capacity)
    piece_lengths = (
        np.minimum((doc_starts + doc_lengths)[doc_indices], (windows + 1) * capacity)
        - piece_starts
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": piece_starts - doc_starts[doc_indices],
            "length": piece_lengths,
            "ids": RaggedArray(tokens.values, lengths_to_offsets(piece_lengths))
            .to_binary()
            .cast(pa.binary()),
            "doc_tokens": doc_lengths[doc_indices],
            "sequence_id": (shard << _WINDOW_BITS) + windows,
            "offset": piece_starts % capacity,
        }
    )


def _key_term_column(broadcast_stats: Broadcast) -> Column:
    @F.arrow_udf("long")
    def key_term(texts: pa.Array) -> pa.Array:
        return map_in_chunks(
            lambda chunk: pa.array(
                select_key_terms(extract_terms(chunk), broadcast_stats.value)
            ),
            texts,
        )

    return key_term("text")


def _estimate_row_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_OVERHEAD_BYTES


def _compute_cell_count(corpus_stats: CorpusStatistics, shard_bytes: int) -> int:
    return max(
        1,
        math.ceil(
            (corpus_stats.text_bytes + _ROW_OVERHEAD_BYTES * corpus_stats.documents)
            / shard_bytes
        ),
    )


def _repartition_by_keys(df: DataFrame, num_cells: int, *keys: str) -> DataFrame:
    """Repartition by `keys`, exceeding the session's shuffle partition count if a task would get too many cells."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(min(num_cells, shuffle_partitions), num_cells // _MAX_CELLS_PER_TASK), *keys
    )


def _salt_duplicate_rows(df: DataFrame, num_cells: int, shard_bytes: int) -> DataFrame:
    """Add a `portion` salt column that splits the duplicates of each row into shard-sized groups.

    Hashing cannot separate identical rows, so they are counted map-side and regenerated across many tasks.
    """
    count, portion = F.col("count"), F.col("portion")
    rows_per_shard = F.greatest(F.floor(shard_bytes / _estimate_row_bytes()), F.lit(1))
    counts_df = df.groupBy(df.columns).count()
    salted_df = counts_df.withColumn(
        "portion",
        F.explode(F.sequence(F.lit(0), F.floor((count - 1) / rows_per_shard))),
    )
    copy_index = F.explode(
        F.sequence(F.lit(1), F.least(rows_per_shard, count - portion * rows_per_shard))
    )
    return (
        _repartition_by_keys(salted_df, num_cells, "draw", "portion")
        .withColumn("copy", copy_index)
        .drop("count", "copy")
    )


def assign_retrieval_shards(
    documents: DataFrame, broadcast_stats: Broadcast, shard_bytes: int
) -> DataFrame:
    """Return `(doc_id, text, shard, draw)`, where `draw` is a hash of the row.

    Key terms are hashed into cells of about one shard each. A cell skewed by a common term or many duplicates
    is split by `draw` across as many shards as it needs. Only skewed cells go in the lookup table. Exact
    duplicates (including the id) that total more than one shard are spread round-robin over their cell's shards.
    """
    num_cells = _compute_cell_count(broadcast_stats.value, shard_bytes)
    hashed_df = documents.withColumns(
        {
            "cell": F.pmod(F.hash(_key_term_column(broadcast_stats)), F.lit(num_cells)),
            "draw": F.xxhash64("*"),
        }
    )
    weights_df = hashed_df.groupBy("cell", "draw").agg(
        F.sum(_estimate_row_bytes()).alias("weight"), F.count("*").alias("copies")
    )
    weights_df = stage_table(weights_df, "weights")
    hot_keys = prepare_join_side(
        weights_df.filter(
            (F.col("copies") > 1) & (F.col("weight") > shard_bytes)
        ).select("draw")
    )
    salted_df = hashed_df.withColumn("portion", F.lit(0))
    if hot_keys.rows:
        duplicates_df = _salt_duplicate_rows(
            hashed_df.join(hot_keys.table, "draw", "left_semi"), num_cells, shard_bytes
        )
        salted_df = salted_df.join(hot_keys.table, "draw", "left_anti").unionByName(
            duplicates_df
        )

    cell_sizes_df = weights_df.groupBy("cell").agg(
        F.round(F.sum("weight") / shard_bytes).cast("long").alias("parts")
    )
    num_parts = F.coalesce("parts", F.lit(1))
    part_index = (F.pmod("draw", num_parts) + F.col("portion")) % num_parts
    joined_df = lookup(salted_df, cell_sizes_df.filter("parts > 1"), ["cell"])
    return joined_df.select(
        "doc_id",
        "text",
        (part_index * num_cells + F.col("cell")).alias("shard"),
        "draw",
    )


def pack_by_retrieval(
    documents: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    capacity: int = CAPACITY,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize full texts, append `end_id`, and return each piece with its position in a window.

    The columns are `doc_id`, `start` (the piece's token offset in its document), `length`, `ids`
    (little-endian uint32 token ids), `doc_tokens`, `sequence_id` and `offset`. Every token belongs to exactly
    one piece, and every window except the last in a shard is full. Texts are shuffled once, and the result does
    not depend on the input partitioning.

    A null or empty text yields only `end_id`, and a very long text fills entire windows. Ties are broken by
    row hash. Duplicate rows are all packed, and a null `doc_id` is passed through. Other columns are
    ignored, and empty input returns no rows.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    broadcast_stats = spark.sparkContext.broadcast(CorpusStatistics(documents))
    get_encoder = cache_per_worker(
        spark, MergingEncoder, Path(tokenizer_path).read_bytes()
    )

    def pack_shard(rows: pa.RecordBatch) -> pa.RecordBatch:
        token_ids = get_encoder().encode(rows["text"])
        little_endian_ids = token_ids.values.astype("<u4", copy=False)
        tokens = RaggedArray(
            np.insert(little_endian_ids, token_ids.offsets[1:], end_id),
            lengths_to_offsets(token_ids.lengths + 1),
        )
        index = InvertedIndex(extract_terms(rows["text"]), broadcast_stats.value)
        order = fill_windows(tokens.lengths.tolist(), index.neighbours, capacity)
        return _split_into_pieces(
            rows["doc_id"], tokens, order, rows["shard"][0].as_py(), capacity
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limit_threads(1)
        for rows in align_batches_to_groups(batches, ["shard"]):
            for start, stop in pairwise(find_group_bounds(rows, ["shard"]).tolist()):
                yield pack_shard(rows[start:stop])

    sharded_df = _repartition_by_keys(
        assign_retrieval_shards(documents, broadcast_stats, shard_bytes),
        _compute_cell_count(broadcast_stats.value, shard_bytes),
        "shard",
    )
    return sharded_df.sortWithinPartitions("shard", "draw", "doc_id").mapInArrow(
        pack_partition, _PIECE_SCHEMA
    )
