"""Exact prefix filtering for oversized buckets of templated texts (Xiao et al., WWW 2008).

Templated texts match in many bands and in most signature positions, so neither check prunes their pairs, but their
rarest shingles do. Under a global shingle order, two similar sets must share a shingle in the short prefix of the
smaller set and the long prefix of the other. Any order is exact; sorting rare shingles first makes it selective.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlens.distributed.staging import stage_table
from tierlens.llm.dedup.minhash import bucket_key
from tierlens.llm.dedup.tiles import JaccardMatcher
from tierlens.llm.support.batches import iter_chunk_slices
from tierlens.llm.support.ragged import RaggedArray, positions_within_rows
from tierlens.llm.support.skew import join_wide_table, salted_join
from tierlens.llm.support.words import build_shingle_sets

MEMBER_COLUMNS = ["bucket", "leader", "node", "component", "weight", "passive"]

# Shingles hash to a fixed number of counters, so the frequency table takes 8 MB regardless of corpus size.
_COUNTER_BITS = 22
_MAX_COUNT = 2**16 - 1

# Shuffling a text to one more bucket costs about as much as this many pairwise comparisons.
_PARTNERS_PER_BUCKET = 32


def get_counter_index(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> (64 - _COUNTER_BITS)).astype(np.int32)


def extract_prefixes(
    shingle_sets: RaggedArray, counts: np.ndarray, threshold_percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of each long-prefix shingle, and whether it is outside the short prefix.

    `counts` has one frequency per value of `shingle_sets`. A 0 marks a shingle unique to its set, which is omitted.
    """
    row_indices = shingle_sets.owners()
    set_sizes = np.repeat(shingle_sets.lengths, shingle_sets.lengths)
    order = np.lexsort((shingle_sets.values, counts, row_indices))
    # Upper bound on the overlap with another set if this is their first common shingle.
    max_overlap = set_sizes - positions_within_rows(shingle_sets.lengths)
    in_long_prefix = (100 * max_overlap >= threshold_percent * set_sizes) & (
        counts[order] > 0
    )
    outside_short_prefix = (
        100 + threshold_percent
    ) * max_overlap < 2 * threshold_percent * set_sizes
    return (
        row_indices[in_long_prefix],
        shingle_sets.values[order[in_long_prefix]],
        outside_short_prefix[in_long_prefix],
    )


def _iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[tuple[pa.Array, RaggedArray]]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            yield batch["node"][chunk], build_shingle_sets(
                batch["text"][chunk], shingle_words
            )


def _count_shared_shingles(texts_df: DataFrame, shingle_words: int) -> np.ndarray:
    """Count the shingles that hash to each counter. Counts below 2 are reported as 0."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shingle_sets in _iter_shingle_sets(batches, shingle_words):
            yield pa.record_batch(
                list(
                    np.unique(
                        get_counter_index(shingle_sets.values), return_counts=True
                    )
                ),
                ["counter", "count"],
            )

    capped_count = F.least(F.sum("count"), F.lit(_MAX_COUNT)).cast("int").alias("count")
    shared_df = (
        texts_df.mapInArrow(count_shingles, "counter int, count long")
        .groupBy("counter")
        .agg(capped_count)
        .filter("count > 1")
    )
    counter_indices, totals = shared_df.toArrow().columns
    counts = np.zeros(2**_COUNTER_BITS, np.uint16)
    counts[counter_indices.to_numpy()] = totals.to_numpy()
    return counts


def _build_prefix_buckets(texts_df: DataFrame, matcher: JaccardMatcher) -> DataFrame:
    """Return `(bucket, leader, node, passive, partners)`, with one bucket per group of nodes sharing a prefix shingle."""
    shingle_words = matcher.minhash.shingle_words
    threshold_percent = matcher.percent
    broadcast_counts = texts_df.sparkSession.sparkContext.broadcast(
        _count_shared_shingles(texts_df, shingle_words)
    )

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, shingle_sets in _iter_shingle_sets(batches, shingle_words):
            row_indices, shingles, outside_short_prefix = extract_prefixes(
                shingle_sets,
                broadcast_counts.value[get_counter_index(shingle_sets.values)],
                threshold_percent,
            )
            yield pa.record_batch(
                {
                    "node": nodes.take(row_indices),
                    "shingle": shingles.view(np.int64),
                    "late": outside_short_prefix,
                }
            )

    postings_df = stage_table(
        texts_df.mapInArrow(build_postings, "node long, shingle long, late boolean"),
        "postings",
    )
    # Key each bucket by a hash of its members, so all shingles of a shared passage collapse into one bucket.
    shingles_df = postings_df.groupBy("shingle").agg(
        bucket_key(0, F.bit_xor(F.xxhash64("node"))).alias("bucket"),
        F.min("node").alias("leader"),
        F.count("*").alias("count"),
        F.count_if(~F.col("late")).alias("early"),
    )
    shingles_df = stage_table(shingles_df.filter("count > 1"), "shingles")
    partner_count = F.when(F.col("late"), F.col("early")).otherwise(F.col("count"))
    return (
        salted_join(
            postings_df,
            shingles_df,
            shingles_df.filter("early > 0"),
            ["shingle"],
            ["node"],
        )
        .groupBy("bucket", "leader", "node")
        .agg(
            F.bool_and("late").alias("passive"), F.max(partner_count).alias("partners")
        )
    )


def apply_prefix_filter(
    oversized_df: DataFrame,
    sets_df: DataFrame,
    texts_df: DataFrame,
    matcher: JaccardMatcher,
) -> DataFrame:
    """Return `MEMBER_COLUMNS` rows for oversized buckets and for the prefix buckets of their `passive` members.

    Two passive members of a bucket need not be compared in that bucket. Every node outside a bucket's `heaviest`
    component is a candidate, and is marked passive if its prefix buckets cost less than its oversized ones.
    """
    grouped_candidates = oversized_df.filter("component != heaviest").groupBy(
        "node", "component", "weight"
    )
    candidates_df = stage_table(
        grouped_candidates.agg(
            F.sum(F.col("components") + _PARTNERS_PER_BUCKET).alias("band_cost")
        ),
        "tried",
    )
    row_hashes_df = stage_table(
        candidates_df.join(sets_df, "node").select("node", "row_hash"), "rows"
    )
    candidate_texts_df = (
        join_wide_table(row_hashes_df, texts_df, ["row_hash"], ["node"])
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    prefix_buckets_df = stage_table(
        _build_prefix_buckets(stage_table(candidate_texts_df, "texts"), matcher),
        "prefixes",
    )

    costs_df = prefix_buckets_df.groupBy("node").agg(
        F.sum(F.col("partners") + _PARTNERS_PER_BUCKET).alias("prefix_cost")
    )
    selected_df = stage_table(
        candidates_df.join(costs_df, "node", "left").filter(
            "coalesce(prefix_cost, 0) < band_cost"
        ),
        "sifted",
    )
    passive_flags_df = selected_df.select("node", F.lit(True).alias("passive"))
    band_members_df = (
        oversized_df.drop("passive")
        .join(passive_flags_df, "node", "left")
        .fillna({"passive": False})
    )
    return stage_table(
        band_members_df.select(MEMBER_COLUMNS).union(
            prefix_buckets_df.join(selected_df, "node").select(MEMBER_COLUMNS)
        ),
        "members",
    )
