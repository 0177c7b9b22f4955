"""Corpus-wide counts of linked token ID pairs, and per-document agreement with those counts.

Links outnumber documents a thousandfold, so they are never exploded into rows. Each document stores its
links as one compressed value, and documents are grouped into blocks with pre-aggregated pair counts. Only
those counts are summed and joined, which also limits skew: even the most frequent pair has just one row
per block. Nothing is broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from tierlens.distributed.staging import stage_table
from tierlens.llm.support.batches import release_memory
from tierlens.llm.support.ragged import RaggedArray
from tierlens.llm.support.skew import salted_join

BLOCK_LINKS = 2**23

_LINK_COLUMNS = ["ids_a", "ids_b", "links_a", "links_b"]

# Per-row overhead, measured in links, so that documents without links also count toward the block size.
_LINKS_PER_ROW = 128

# A pair is encoded as `(id_b << _ID_BITS) | id_a`.
_ID_BITS = 32
_CODEC = "zstd"


def _compress_pairs(pairs: np.ndarray) -> bytes:
    """Delta-encode, byte-shuffle and compress sorted pairs."""
    deltas = np.diff(pairs, prepend=0).astype("<i8")
    return pa.compress(
        deltas.view(np.uint8).reshape(-1, 8).T.tobytes(), _CODEC, asbytes=True
    )


def _decompress_pairs(packed: bytes, count: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(packed, 8 * count, _CODEC), np.uint8
    ).reshape(8, count)
    return np.cumsum(byte_planes.T.ravel().view("<i8"))


def _extract_id_pairs(batch: pa.RecordBatch) -> RaggedArray:
    """Return the sorted, encoded ID pairs for each document's links."""
    ids_a, ids_b, links_a, links_b = (
        RaggedArray.of_lists(batch[name]) for name in _LINK_COLUMNS
    )
    a, b = (
        ids.values[links.values + np.repeat(ids.offsets[:-1], links.lengths)].astype(
            np.int64
        )
        for ids, links in ((ids_a, links_a), (ids_b, links_b))
    )
    pairs = RaggedArray(b << _ID_BITS | a, links_a.offsets)
    for doc_pairs in pairs:
        doc_pairs.sort()
    return pairs


def _merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
    totals = (
        pa.concat_tables(partial_counts)
        .group_by("pair", use_threads=False)
        .aggregate([("count", "sum")])
    )
    return totals.rename_columns({"count_sum": "count"})


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_links: int
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Yield each block of consecutive documents, with their compressed links, and the block's pair counts."""
    doc_tables, counts, block_size = [], [], 0
    for batch in batches:
        pairs = _extract_id_pairs(batch)
        doc_tables.append(
            pa.table(
                {
                    "row": batch["row"],
                    "links": pairs.lengths,
                    "packed": list(map(_compress_pairs, pairs)),
                }
            )
        )
        counts = [
            _merge_counts(
                [
                    *counts,
                    pa.table(
                        pa.array(pairs.values).value_counts().flatten(),
                        ["pair", "count"],
                    ),
                ]
            )
        ]
        block_size += len(pairs.values) + _LINKS_PER_ROW * len(batch)
        if block_size >= block_links:
            yield pa.concat_tables(doc_tables), counts[0]
            doc_tables, counts, block_size = [], [], 0
    if doc_tables:
        yield pa.concat_tables(doc_tables), counts[0]


@dataclass(frozen=True)
class LinkStats:
    """Link statistics for a corpus, as returned by `count_links`."""

    documents: DataFrame
    tallies: DataFrame
    totals: DataFrame

    def pair_counts(self) -> DataFrame:
        """Return `(id_a, id_b, count, is_best)` per linked pair. `is_best` marks the most frequent pairs for each `id_b`."""
        return self.totals.select(
            (F.col("pair") % 2**_ID_BITS).cast("int").alias("id_a"),
            F.shiftright("pair", _ID_BITS).cast("int").alias("id_b"),
            F.col("total").alias("count"),
            "is_best",
        )

    def agreement(self) -> DataFrame:
        """Return each document with its agreement scores.

        `n_best` is the number of its links whose pair has `is_best` set, and `count_sum` is the sum of
        the corpus-wide pair counts over its links.
        """
        schema = (
            StructType([self.documents.schema["row"]])
            .add("n_best", "long")
            .add("count_sum", "long")
        )

        def score_block(documents: pa.Table, pair_stats: pa.Table) -> pa.Table:
            pair_stats = pair_stats.sort_by("pair")
            pairs, is_best, totals = (
                pair_stats[name].to_numpy() for name in ("pair", "is_best", "total")
            )
            scores = np.zeros((2, len(documents)), np.int64)
            for i, doc_pairs in enumerate(
                map(
                    _decompress_pairs,
                    documents["packed"].to_pylist(),
                    documents["links"].to_pylist(),
                )
            ):
                indices = np.searchsorted(pairs, doc_pairs)
                scores[:, i] = np.count_nonzero(is_best[indices]), totals[indices].sum()
            return pa.table([documents["row"], *scores], schema.names)

        blocks_per_pair_df = self.totals.select("pair", F.col("blocks").alias("count"))
        pair_stats_df = self.totals.drop("blocks").hint("shuffle_hash")
        block_pairs_df = self.tallies.select(F.col("block").alias("asker"), "pair")
        joined_df = salted_join(
            block_pairs_df, blocks_per_pair_df, pair_stats_df, ["pair"], ["asker"]
        )
        scored_df = (
            self.documents.groupBy("block")
            .cogroup(joined_df.groupBy("asker"))
            .applyInArrow(score_block, schema)
        )
        passthrough_cols = (
            F.col("row")[name].alias(name) for name in schema["row"].dataType.names
        )
        return scored_df.select(*passthrough_cols, "n_best", "count_sum")


def count_links(aligned_df: DataFrame, block_links: int = BLOCK_LINKS) -> LinkStats:
    """Count the links in the output of `align_documents` in a single pass.

    Columns other than IDs and links are passed through to `agreement`, so drop wide ones first; existing
    `n_best` or `count_sum` columns are replaced. Duplicate rows are each counted, rows without links score
    zero, and an empty input gives empty statistics.
    """
    passthrough_cols = aligned_df.drop(*_LINK_COLUMNS, "n_best", "count_sum").columns
    input_df = aligned_df.select(
        F.struct(*(f"`{name}`" for name in passthrough_cols)).alias("row"),
        *_LINK_COLUMNS,
    )
    schema = (
        StructType([input_df.schema["row"]])
        .add("links", "long")
        .add("packed", "binary")
        .add("block", "long")
    )
    schema.add("pairs", ArrayType(LongType())).add("counts", ArrayType(LongType()))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, (documents, counts) in enumerate(
            _iter_blocks(batches, block_links), first_block_id
        ):
            # Store the block's pair counts on its first row only.
            offsets = np.minimum(np.arange(len(documents) + 1), 1) * len(counts)
            list_columns = (
                RaggedArray(counts[name].to_numpy(), offsets).to_lists(np.int64)
                for name in ("pair", "count")
            )
            block_ids = np.full(len(documents), block_id)
            yield from pa.table(
                [*documents.columns, block_ids, *list_columns], schema.names
            ).to_batches()
        release_memory()

    staged_df = stage_table(input_df.mapInArrow(count_partition, schema), "links")
    block_counts_df = staged_df.select(
        "block", F.inline(F.arrays_zip("pairs", "counts")).alias("pair", "count")
    )
    totals_df = block_counts_df.groupBy("pair").agg(
        F.sum("count").alias("total"), F.count("*").alias("blocks")
    )
    # Each window partition (one B ID) is bounded by the size of A's vocabulary.
    max_total = F.max("total").over(Window.partitionBy(F.shiftright("pair", _ID_BITS)))
    totals_df = stage_table(
        totals_df.withColumn("is_best", F.col("total") == max_total), "pairs"
    )
    return LinkStats(staged_df.drop("pairs", "counts"), block_counts_df, totals_df)
