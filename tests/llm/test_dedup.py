import math
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import collect_sorted_rows
from tests.comparing import assert_tables_equal
from tests.llm import corpus
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    sort_rows,
    reference_component_ids,
    make_edge_case_rows,
    generate_text,
    shingles,
)
from tierlens.llm import queries, statements
from tierlens.llm.dedup.bayes import SequentialTest, posterior_above
from tierlens.llm.dedup.minhash import MinHash
from tierlens.llm.dedup.near_duplicates import (
    DedupSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from tierlens.llm.support.ragged import RaggedArray
from tierlens.llm.support.words import build_shingle_sets


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def make_adversarial_rows():
    """Build rows with a large cluster around the threshold, a similarity chain, duplicates and a long shared passage."""
    original = generate_text(1, 150)
    passage = generate_text(2, 120)
    texts = [apply_random_edits(original, seed, seed % 9) for seed in range(120)]
    texts += [
        make_numbered_words("chain", 8 * step, 8 * step + 100) for step in range(25)
    ]
    texts += [
        passage + generate_text(seed // 2, 45) + "x" * (seed % 2)
        for seed in range(20, 80)
    ]
    texts += ["Short Text", "short\ttext ", "SHORT TEXT", "Éa", "éa", "", None]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows(), (None, original)]


@given(
    st.lists(st.none() | st.text("aAbé\0 \n", max_size=40), min_size=1, max_size=6),
    st.integers(1, 5),
)
@settings(deadline=None)
def test_hashed_shingles_preserve_intersection_sizes(texts, width):
    hashed_sets = [
        set(row)
        for row in build_shingle_sets(
            pa.array(["skipped", *texts], pa.string())[1:], width
        )
    ]
    reference_sets = [shingles(text, width) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in reference_sets for b in reference_sets
    ]


def test_signatures_are_independent_of_batching():
    texts = [
        generate_text(1, 50),
        "",
        generate_text(2, 90_000),
        None,
        generate_text(3, 9),
    ]
    minhash = MinHash()
    batched = minhash.signatures(build_shingle_sets(pa.array(texts), 5))
    unbatched = [
        minhash.signatures(build_shingle_sets(pa.array([text], pa.string()), 5))[0]
        for text in texts
    ]
    assert np.array_equal(batched, unbatched)


def test_signature_matches_are_independent_with_jaccard_probability():
    elements = np.random.default_rng(0).integers(0, 2**64, (2000, 100), np.uint64)
    minhash = MinHash(bands=40, band_rows=6)
    offsets = np.arange(2001) * 90
    left, right = (
        minhash.signatures(RaggedArray(subset.ravel(), offsets))
        for subset in (elements[:, :90], elements[:, 10:])
    )
    matches = left == right
    assert matches.mean() == pytest.approx(0.8, abs=0.003)
    assert matches.mean(axis=1).std() == pytest.approx(math.sqrt(0.16 / 240), rel=0.1)
    assert matches.reshape(2000, 40, 6).all(axis=2).mean() == pytest.approx(
        0.8**6, rel=0.03
    )


def test_posterior_matches_beta_distribution_tail():
    similarities = np.linspace(0, 1, 200_001)
    density = similarities**24 * (1 - similarities) ** 8
    expected = density[similarities >= 0.8].sum() / density.sum()
    assert posterior_above(0.8, 24, 32) == pytest.approx(expected, rel=1e-3)


@pytest.mark.parametrize("similarity, least, most", [(0.8, 0.99, 1), (0.55, 0, 0.001)])
def test_pruning_respects_false_negative_bound(similarity, least, most):
    num_pairs = 20_000
    mismatches = np.random.default_rng(1).random((num_pairs, 240)) >= similarity
    signatures = np.vstack([mismatches, np.zeros((1, 240))]).astype(np.uint16)
    retained_pairs = SequentialTest(240, 0.8, 0.01)(
        signatures, np.arange(num_pairs), np.full(num_pairs, num_pairs)
    )
    assert least <= len(retained_pairs) / num_pairs <= most


def test_components_match_brute_force_when_buckets_span_many_tiles(spark, either_size):
    at_threshold = [
        (700, make_numbered_words("t", 0, 91)),
        (701, make_numbered_words("t", 10, 101)),
    ]
    below_threshold = [
        (702, make_numbered_words("u", 0, 91)),
        (703, make_numbered_words("u", 10, 102)),
    ]
    rows = [*make_adversarial_rows(), *at_threshold, *below_threshold]
    expected = [
        (doc_id, len(shingles(text, 2)), component_id, doc_id == component_id)
        for (doc_id, text), component_id in zip(rows, reference_component_ids(rows, 2))
    ]
    assert {(701, 90, 700, False), (703, 91, 703, True)} < set(expected)
    result_df = find_near_duplicates(
        documents(spark, rows), DedupSettings(shingle_words=2, block_bytes=40_000)
    )
    assert collect_sorted_rows(result_df) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_component_and_preserves_schema(spark):
    rows = make_adversarial_rows()
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df, DedupSettings(block_bytes=40_000))
    expected = {
        row
        for row, component_id in zip(rows, reference_component_ids(rows, 5))
        if row[0] == component_id
    }
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(expected)


def test_near_duplicates_query_matches_reference_sql(spark, data_root, tmp_path):
    source_table = pq.read_table(
        data_root / "sf0.001" / "documents.parquet", columns=["doc_id", "text"]
    )
    edge_case_table = corpus.make_document_table(
        enumerate(corpus.EDGE_CASE_TEXTS * 2, 10**6)
    )
    data_dir = corpus.write_tables(
        tmp_path, documents=pa.concat_tables([source_table, edge_case_table])
    )
    expected = corpus.run_sql(statements.NEAR_DUPLICATES_SQL, data_dir, "documents")
    assert_tables_equal(queries.near_duplicates(spark, data_dir).toArrow(), expected)
