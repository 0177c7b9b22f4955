"""Tests for LSH bucket skew caused by texts that share a template but are not near-duplicates. All are synthetic."""

import random
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import Accumulator

from tests.building import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    sort_rows,
    reference_component_ids,
    generate_text,
)
from tierlens.llm.dedup.bayes import SequentialTest
from tierlens.llm.dedup.linking import link_documents
from tierlens.llm.dedup.minhash import MinHash
from tierlens.llm.dedup.near_duplicates import DedupSettings, find_near_duplicates
from tierlens.llm.dedup.prefixes import extract_prefixes
from tierlens.llm.dedup.tiles import JaccardMatcher
from tierlens.llm.support.ragged import RaggedArray, lengths_to_offsets

TEMPLATE_TEXT = generate_text(0, 140)


@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=2, max_size=8),
    st.integers(1, 100),
    st.randoms(),
)
@settings(deadline=None, max_examples=300)
def test_similar_sets_share_a_prefix_shingle_that_is_early_in_at_least_one(
    sets, threshold_percent, rng
):
    rows = RaggedArray(
        np.array([value for row in sets for value in sorted(row)]),
        lengths_to_offsets(list(map(len, sets))),
    )
    random_ranks = np.array([rng.randint(1, 3) for _ in range(12)]) * (
        np.bincount(rows.values, minlength=12) > 1
    )
    is_late = {
        (row, value): flag
        for row, value, flag in zip(
            *extract_prefixes(rows, random_ranks[rows.values], threshold_percent)
        )
    }
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if 100 * len(left & right) >= threshold_percent * len(left | right):
            shared_shingles = [
                value
                for value in left
                if (i, value) in is_late and (j, value) in is_late
            ]
            assert any(
                not (is_late[i, value] and is_late[j, value])
                for value in shared_shingles
            )


def test_components_in_skewed_buckets_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        TEMPLATE_TEXT + generate_text(seed, rng.randint(24, 45))
        for seed in range(1, 300)
    ]
    # Add pairs on both sides of the threshold, texts that extend another, and short texts similar to a few others.
    texts += [
        TEMPLATE_TEXT
        + generate_text(1000 + i // 2, 22)
        + generate_text(2000 + i, rng.randint(17, 23))
        for i in range(120)
    ]
    texts += [
        text + generate_text(3000 + i, rng.randint(38, 48))
        for i, text in enumerate(texts[:40])
    ]
    texts += [TEMPLATE_TEXT + generate_text(4000 + i, 10) for i in range(3)]
    rng.shuffle(texts)
    rows = [*enumerate(texts), (7, texts[7])]
    expected = [
        (doc_id, component_id)
        for (doc_id, _), component_id in zip(rows, reference_component_ids(rows, 2))
    ]
    assert 40 < sum(doc_id != component_id for doc_id, component_id in expected) < 200
    result_df = find_near_duplicates(
        documents(spark, rows), DedupSettings(shingle_words=2, block_bytes=200_000)
    )
    assert collect_sorted_rows(result_df, "doc_id", "component_id") == sort_rows(
        expected
    )


def test_verification_count_is_linear_in_document_count(spark):
    @dataclass(frozen=True)
    class CountingMatcher(JaccardMatcher):
        verified: Accumulator

        def _similar(self, left, right):
            self.verified.add(1)
            return JaccardMatcher._similar(self, left, right)

    matcher = CountingMatcher(
        MinHash(2, 40, 6),
        80,
        SequentialTest(240, 0.8, 1e-5),
        spark.sparkContext.accumulator(0),
    )
    rows = [(seed, TEMPLATE_TEXT + generate_text(seed, 30)) for seed in range(1, 2001)]
    assert (
        link_documents(documents(spark, rows), matcher)
        .filter("doc_id != component_id")
        .count()
        == 0
    )
    assert 0 < matcher.verified.value < 10 * len(rows)
