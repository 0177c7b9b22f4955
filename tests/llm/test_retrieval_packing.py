"""Tests for retrieval packing against a reference BM25 implementation and the tokenizer's token IDs."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.building import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_table,
    documents,
    make_edge_case_rows,
    generate_text,
    write_tables,
)
from tierlens.llm.packing.bm25 import CorpusStatistics, InvertedIndex, extract_terms
from tierlens.llm.packing.retrieval import (
    fill_windows,
    pack_by_retrieval,
    assign_retrieval_shards,
)
from tierlens.llm.queries import WORD_TOKENIZER, retrieval_packs
from tierlens.llm.tokens.files import resolve_tokenizer_path

EOS_ID = 2


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def make_topic_text(seed: int, num_topics: int) -> str:
    """Generate a text that mixes stop words with words from topic `seed % num_topics`."""
    rng = random.Random(seed)
    topic_words = [f"subject{seed % num_topics}word{i}" for i in range(8)]
    return " ".join(
        rng.choices(topic_words + "the of and a in is".split(), k=rng.randint(12, 30))
    )


def reference_scores(texts: list[str | None]) -> list[list[float]]:
    term_freqs = [
        Counter(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))
        for text in texts
    ]
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    avg_doc_length = sum(tf.total() for tf in term_freqs) / len(term_freqs)

    def term_score(term, tf):
        idf = math.log(
            1 + (len(term_freqs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        )
        return (
            idf
            * tf[term]
            * 2.2
            / (tf[term] + 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length))
        )

    return [
        [sum(term_score(term, tf) for term in query) for tf in term_freqs]
        for query in term_freqs
    ]


def group_docs_by_window(pieces: list[tuple], capacity: int) -> list[list]:
    """Group document IDs by window, asserting that the `(sequence_id, offset, length, doc_id)` rows are contiguous."""
    windows = defaultdict(list)
    next_offsets = Counter()
    for sequence_id, offset, length, doc_id in pieces:
        assert offset == next_offsets[sequence_id] and 0 < length <= capacity - offset
        next_offsets[sequence_id] += length
        windows[sequence_id].append(doc_id)
    return list(windows.values())


def test_shard_index_scores_with_global_corpus_statistics(spark, monkeypatch):
    monkeypatch.setattr("tierlens.llm.packing.bm25._FEWEST_PRUNED", 0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_topic_text(seed, 9) for seed in range(50)),
        *(generate_text(seed, 25) for seed in range(9)),
    ]
    corpus_stats = CorpusStatistics(documents(spark, enumerate(texts)))
    index = InvertedIndex(extract_terms(pa.array(texts[:40])), corpus_stats)
    expected = reference_scores(texts)
    for unused_mask in (np.arange(40) % step == 0 for step in (1, 2, 4)):
        for seed_doc in range(40):
            scores = np.where(unused_mask, expected[seed_doc][:40], -np.inf)
            assert index.neighbours(seed_doc, unused_mask) == pytest.approx(
                scores, rel=1e-4
            )


def test_fill_windows_adds_nearest_unused_neighbours_and_seeds_next_window_with_overflow():
    scores_by_seed = {0: [9, 1, 0, 5, 7, 0, 0], 3: [9, 0, 0, 9, 9, 0, 2], 1: [0] * 7}
    lengths = [4, 1, 1, 15, 3, 1, 8]
    order = fill_windows(
        lengths,
        lambda seed_doc, unused_mask: np.where(
            unused_mask, scores_by_seed.pop(seed_doc), -np.inf
        ),
        capacity=10,
    )
    assert order.tolist() == [0, 4, 3, 6, 1, 2, 5] and not scores_by_seed


def test_each_token_is_packed_once_regardless_of_partitioning(spark, path, ids_of):
    rows = [
        *((doc_id, generate_text(doc_id, doc_id)) for doc_id in range(120)),
        *make_edge_case_rows(9000),
    ]
    packed_df, multi_partition_df = (
        pack_by_retrieval(
            documents(spark, rows, num_partitions), path, EOS_ID, 128, 20_000
        )
        for num_partitions in (1, 4)
    )
    pieces = collect_sorted_rows(packed_df)
    assert pieces == collect_sorted_rows(multi_partition_df)

    token_counts = Counter()
    for doc_id, start, length, ids, total_tokens, _, _ in pieces:
        assert len(ids) == 4 * length
        token_counts.update(
            (doc_id, total_tokens, *token)
            for token in enumerate(np.frombuffer(ids, "<u4").tolist(), start)
        )
    expected_tokens = [(doc_id, [*ids_of(text), EOS_ID]) for doc_id, text in rows]
    assert token_counts == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in expected_tokens
        for token in enumerate(ids)
    )

    windows = group_docs_by_window(
        sorted((row[5], row[6], row[2], row[0]) for row in pieces), 128
    )
    num_shards = len({row[5] >> 24 for row in pieces})
    assert num_shards > 3 and len(windows) < token_counts.total() / 128 + num_shards


def test_windows_stay_on_topic_with_single_and_multiple_shards(spark, path):
    docs_df = documents(
        spark, [(doc_id, make_topic_text(doc_id, 60)) for doc_id in range(3000)]
    )

    def compute_on_topic_fraction(shard_bytes):
        packed_df = pack_by_retrieval(docs_df, path, EOS_ID, 256, shard_bytes)
        windows = group_docs_by_window(
            collect_sorted_rows(packed_df, "sequence_id", "offset", "length", "doc_id"),
            256,
        )
        return np.mean(
            [
                neighbour % 60 == seed_doc % 60
                for seed_doc, *neighbours in windows
                for neighbour in neighbours
            ]
        )

    assert compute_on_topic_fraction(2**22) > 0.85
    # A small shard holds about 110 documents. With random sharding they would span 50 topics, and since each topic's
    # first document follows a seed from another topic, at most 60 of the 110 could be on topic.
    assert compute_on_topic_fraction(40_000) > 0.7


def test_duplicate_texts_are_spread_across_shards(spark):
    rows = [
        (doc_id, make_topic_text(doc_id if doc_id % 3 else 0, 500))
        for doc_id in range(3000)
    ]
    docs_df = documents(spark, rows).select("doc_id", "text")
    sharded_df = assign_retrieval_shards(
        docs_df, spark.sparkContext.broadcast(CorpusStatistics(docs_df)), 50_000
    )
    shard_sizes = [
        size for _, size in collect_sorted_rows(sharded_df.groupBy("shard").count())
    ]
    assert sum(shard_sizes) == 3000 and max(shard_sizes) < 200


def test_duplicate_rows_are_spread_across_shards_without_data_loss(spark, either_size):
    rows = [(doc_id, make_topic_text(doc_id, 500)) for doc_id in range(1000)]
    rows += [rows[7]] * 1000 + [(None, None)] * 1000
    input_dfs = [
        documents(spark, rows, num_partitions).select("doc_id", "text")
        for num_partitions in (1, 4)
    ]
    broadcast_stats = spark.sparkContext.broadcast(CorpusStatistics(input_dfs[0]))
    sharded_rows, multi_partition_rows = (
        assign_retrieval_shards(df, broadcast_stats, 50_000).collect()
        for df in input_dfs
    )
    assert Counter(sharded_rows) == Counter(multi_partition_rows)
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    assert max(Counter(row.shard for row in sharded_rows).values()) < 300


def test_partition_count_scales_beyond_default_shuffle_partitions(spark, path):
    docs_df = documents(
        spark, [(doc_id, make_topic_text(doc_id, 60)) for doc_id in range(600)]
    )
    large_shard_partitions, small_shard_partitions = (
        pack_by_retrieval(
            docs_df, path, EOS_ID, 256, shard_bytes
        ).rdd.getNumPartitions()
        for shard_bytes in (2**22, 2_000)
    )
    assert large_shard_partitions == 1 and small_shard_partitions > 2 * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


@pytest.mark.parametrize("content", ["ordinary", "no terms", "no rows"])
def test_retrieval_packs_query_covers_all_tokens_in_minimum_windows(
    spark, data_root, tmp_path, ids_of, content
):
    texts = pq.read_table(data_root / "sf0.001" / "documents.parquet")[
        "text"
    ].to_pylist()
    texts = {
        "ordinary": texts + EDGE_CASE_TEXTS,
        "no terms": [None, "", "?"],
        "no rows": [],
    }[content]
    pieces = collect_sorted_rows(
        retrieval_packs(
            spark,
            write_tables(tmp_path, documents=make_document_table(enumerate(texts))),
        )
    )
    expected_tokens = [np.array([*ids_of(text), EOS_ID], "<u4") for text in texts]
    packed_counts = [0] * len(texts)
    for doc_id, start, length, checksum, total_tokens, _, _ in pieces:
        assert (start, total_tokens) == (
            packed_counts[doc_id],
            len(expected_tokens[doc_id]),
        )
        assert checksum == zlib.crc32(expected_tokens[doc_id][start : start + length])
        packed_counts[doc_id] += length
    assert packed_counts == list(map(len, expected_tokens))
    windows = group_docs_by_window(
        sorted((row[5], row[6], row[2], row[0]) for row in pieces), 4096
    )
    assert len(windows) == math.ceil(sum(packed_counts) / 4096)
