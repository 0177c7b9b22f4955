import math
import random
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.building import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_table,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    write_tables,
)
from tierlens.llm import queries
from tierlens.llm.packing.bin_completion import (
    RemainingItems,
    pack_best_fit_decreasing,
    pack_bin_completion,
)
from tierlens.llm.packing.sequences import (
    assemble_sequences,
    pack_documents,
    pack_pieces,
)
from tierlens.llm.tokens.encoder import Encoder
from tierlens.llm.tokens.files import resolve_tokenizer_path

FRAGMENTS = [
    *"ab1 \n\t,.'!é字\u00a0\u0085\u2003\x1c",
    "'s",
    "  ",
    "the",
    "<|endoftext|>",
]


@cache
def tokenizers(name=queries.PACKING_TOKENIZER):
    path = resolve_tokenizer_path(name)
    return Tokenizer.from_file(str(path)), Encoder(path.read_bytes())


def reference_token_ids(text, name=queries.PACKING_TOKENIZER):
    return tokenizers(name)[0].encode(text or "", add_special_tokens=False).ids


def reference_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = np.array([*reference_token_ids(text), 0], "<u4")
        bounds = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
        for piece_index, (start, stop) in enumerate(zip(bounds, bounds[1:])):
            yield doc_id, piece_index, start, stop - start, ids[start:stop].tobytes()


def brute_force_min_bins(sizes, capacity):
    packings = {()}
    for size in sizes:
        packings = {
            tuple(sorted([*loads[:i], load + size, *loads[i + 1 :]]))
            for loads in packings
            for i, load in enumerate([*loads, 0])
            if load + size <= capacity
        }
    return min(map(len, packings))


def count_contiguous_sequences(packed_df, capacity):
    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        *offsets, end = accumulate((length for _, length in pieces), initial=0)
        assert offsets == [offset for offset, _ in pieces] and end <= capacity
    return len(sequences)


@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
@settings(deadline=None, max_examples=300)
def test_cached_word_encoding_matches_full_text_encoding(texts):
    actual = tokenizers()[1].encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in actual] == [
        reference_token_ids(text) for text in texts
    ]


def test_normalizing_tokenizer_encodes_full_texts():
    actual = tokenizers("word_bpe_49k.json")[1].encode(pa.array(EDGE_CASE_TEXTS))
    assert [ids.tolist() for ids in actual] == [
        reference_token_ids(text, "word_bpe_49k.json") for text in EDGE_CASE_TEXTS
    ]


def test_bin_completion_is_optimal_where_best_fit_is_not():
    rng, num_improved = random.Random(0), 0
    for _ in range(400):
        capacity = rng.randint(10, 41)
        max_size = rng.choice([capacity // 2, capacity])
        sizes = [rng.randint(capacity // 6, max_size) for _ in range(rng.randint(0, 9))]
        bins = pack_bin_completion(sizes, capacity, effort=10**6)
        assert sorted(size for bin_items in bins for size in bin_items) == sorted(sizes)
        assert all(sum(bin_items) <= capacity for bin_items in bins)
        assert RemainingItems(sizes, capacity).fewest_bins() <= len(bins)
        assert len(bins) == brute_force_min_bins(sizes, capacity)
        num_improved += len(bins) < len(pack_best_fit_decreasing(sizes, capacity))
    assert num_improved > 0


def test_search_with_exhausted_budget_packs_all_items_and_beats_best_fit():
    rng = random.Random(1)
    sizes = [rng.randint(400, 1000) for _ in range(3000)]
    bins = pack_bin_completion(sizes, 2048, effort=40 * len(sizes))
    assert sorted(size for bin_items in bins for size in bin_items) == sorted(sizes)
    assert max(map(sum, bins)) <= 2048 and len(bins) < 0.98 * len(
        pack_best_fit_decreasing(sizes, 2048)
    )


def test_query_packs_each_token_once_and_is_no_worse_than_best_fit(spark, tmp_path):
    rows = [
        *((doc_id, generate_text(doc_id, 7 * doc_id)) for doc_id in range(120)),
        *make_edge_case_rows(),
    ]
    packed_df = queries.packed_pieces(
        spark, write_tables(tmp_path, documents=make_document_table(rows))
    ).cache()
    expected = [
        (*metadata, zlib.crc32(ids)) for *metadata, ids in reference_pieces(rows, 2048)
    ]
    assert collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sort_rows(expected)
    assert count_contiguous_sequences(packed_df, 2048) <= len(
        pack_best_fit_decreasing([row[3] for row in expected], 2048)
    )
    packed_df.unpersist()


def test_assembled_sequences_preserve_piece_token_ids(spark):
    rows = make_edge_case_rows(long_words=50)
    packed_df = pack_documents(
        documents(spark, rows),
        resolve_tokenizer_path(queries.PACKING_TOKENIZER),
        capacity=16,
    )
    actual = [
        (doc_id, bytes(sequence.ids[4 * (end - length) : 4 * end]))
        for sequence in assemble_sequences(packed_df).collect()
        for doc_id, length, end in zip(
            sequence.doc_ids, sequence.lengths, accumulate(sequence.lengths)
        )
    ]
    assert sort_rows(actual) == sort_rows(
        (piece[0], piece[-1]) for piece in reference_pieces(rows, 16)
    )


def test_packing_is_independent_of_partitioning_and_splits_skewed_pools(spark):
    def pack_with_partitions(num_partitions):
        pieces_df = spark.range(0, 40_000, 1, num_partitions).selectExpr(
            "least(id, 600) AS id"
        )
        return pack_pieces(
            pieces_df.selectExpr("id", "id % 97 + 1 AS length"), pools=4, capacity=100
        )

    assert collect_sorted_rows(pack_with_partitions(2)) == collect_sorted_rows(
        pack_with_partitions(7)
    )
    assert count_contiguous_sequences(pack_with_partitions(2), 100) < 8_300


def test_repacking_reclaims_unused_capacity_across_pools_and_preserves_columns(spark):
    pieces_df = spark.range(600).selectExpr(
        "id AS pool", "'extra' AS row", "1 AS `a.b`", "id * 37 % 40 + 1 AS length"
    )
    packed_df = pack_pieces(pieces_df, pools=12, capacity=200).cache()
    assert packed_df.columns == [*pieces_df.columns, "sequence_id", "offset", "gap"]
    assert collect_sorted_rows(
        packed_df, "pool", "row", "length"
    ) == collect_sorted_rows(pieces_df, "pool", "row", "length")
    assert count_contiguous_sequences(packed_df, 200) == math.ceil(
        15 * sum(range(1, 41)) / 200
    )
    packed_df.unpersist()


@pytest.mark.parametrize("effort, sequences, gap", [(0, 4, 1), (None, 3, 0)])
def test_optimality_gap_distinguishes_truncated_from_completed_search(
    spark, effort, sequences, gap
):
    pieces_df = spark.createDataFrame(pa.table({"length": [10, 5, 4, 3, 3, 3, 2]}))
    packed_df = pack_pieces(pieces_df, pools=1, capacity=10, effort=effort)
    min_bins = len(pack_bin_completion([10, 5, 4, 3, 3, 3, 2], 10, math.inf))
    assert count_contiguous_sequences(packed_df, 10) == sequences == min_bins + gap
    assert set(collect_sorted_rows(packed_df, "gap")) == {(gap,)}


def test_empty_input_produces_no_sequences(spark):
    assert (
        pack_documents(
            documents(spark, []), resolve_tokenizer_path(queries.PACKING_TOKENIZER)
        ).count()
        == 0
    )
