"""Tests for periodic run detection against a brute-force reference. The repetitive texts are synthetic."""

import random
import re
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.building import collect_sorted_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tierlens.llm.repetition import minimizers
from tierlens.llm.repetition.runs import (
    collapse_periodic_runs,
    find_periodic_runs,
    get_most_repeated_run,
)
from tierlens.llm.support.ragged import RaggedArray, lengths_to_offsets


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_runs(words: list, min_length: int = 24) -> list[tuple[int, int, int]]:
    """Return `(start, length, period)` for every run by brute force over all periods."""
    word_ids = {word: word_id for word_id, word in enumerate(words)}
    symbols = np.array([word_ids[word] for word in words])
    runs = []
    for period in range(1, len(words) // 3 + 1):
        edges = np.flatnonzero(
            np.diff(symbols[period:] == symbols[:-period], prepend=False, append=False)
        )
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2] + period
        for start, length in np.column_stack([starts, lengths])[
            lengths >= max(min_length, 3 * period)
        ].tolist():
            segment = words[start : start + length]
            if all(segment[lag:] != segment[:-lag] for lag in range(1, period)):
                runs.append((start, length, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def reference_collapse(words: list[str], runs: list[tuple]) -> str:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_indices)


def find_runs_as_tuples(
    sequences: list[list[int]], min_length: int = 24
) -> list[list[tuple]]:
    flat_symbols = np.array(
        [symbol for sequence in sequences for symbol in sequence], np.int32
    )
    runs = minimizers.find_runs(
        RaggedArray(
            flat_symbols, lengths_to_offsets([len(sequence) for sequence in sequences])
        ),
        min_length,
    )
    return [list(map(tuple, sequence_runs.tolist())) for sequence_runs in runs]


def repeated(unit: list, times: float) -> list:
    return (unit * 9)[: int(len(unit) * times)]


NESTED_REPEATS = st.recursive(
    st.lists(st.integers(0, 3), max_size=30),
    lambda children: st.builds(repeated, children, st.floats(1, 4.5))
    | st.builds(list.__add__, children, children),
    max_leaves=8,
).map(lambda symbols: symbols[:3000])


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(NESTED_REPEATS, min_size=1, max_size=4), st.sampled_from([1, 24, 100]))
def test_nested_runs_match_brute_force(sequences, min_length):
    assert find_runs_as_tuples(sequences, min_length) == [
        plain_runs(symbols, min_length) for symbols in sequences
    ]


@pytest.mark.parametrize("alphabet", [2, 10**6])
def test_detects_every_period_at_three_repeats_but_not_fewer(alphabet):
    rng, sequences = random.Random(alphabet), []
    for period in range(8, 330):
        unit = [rng.randrange(alphabet) for _ in range(period - 1)] + [alphabet]
        sequences += [unit * 3, [alphabet + 1, *unit * 3, alphabet + 2], (unit * 3)[1:]]
    actual = find_runs_as_tuples(sequences)
    assert actual == list(map(plain_runs, sequences))
    assert all(
        (0, len(symbols), len(symbols) // 3) in runs
        for symbols, runs in zip(sequences[::3], actual[::3])
    )


def test_highly_repetitive_and_collision_prone_sequences_match_brute_force():
    previous, fibonacci = [0], [0, 1]
    while len(fibonacci) < 2500:
        previous, fibonacci = fibonacci, fibonacci + previous
    thue_morse = [i.bit_count() % 2 for i in range(4096)]
    too_short = [[], [0] * 23, [0] * 23]
    sequences = [
        fibonacci,
        thue_morse,
        thue_morse[:2048] * 3,
        [7] * 2000,
        ([0] * 99 + [1]) * 12,
        *too_short,
    ]
    assert find_runs_as_tuples(sequences) == list(map(plain_runs, sequences))


def test_long_run_is_extended_once_regardless_of_seed_count(monkeypatch):
    calls = []
    original_agreement = minimizers._agreement
    monkeypatch.setattr(
        minimizers,
        "_agreement",
        lambda *args: calls.append(1) or original_agreement(*args),
    )
    assert find_runs_as_tuples([list(range(50_000)) * 4, list(range(40)) * 5000]) == [
        [(0, 200_000, 50_000)],
        [(0, 200_000, 40)],
    ]
    assert len(calls) == 4


REPETITIVE_TEXTS = [
    "intro " + "again and\tagain\n" * 9 + "outro",
    "ha " * 24 + "Ha " * 24,
    ("la " * 30 + "refrain naïve 字 ") * 4,
    generate_text(1, 40) + generate_text(2, 700) * 5 + generate_text(3, 10),
    "one two three four five six seven eight " * 3,
]


def test_find_periodic_runs_adds_runs_and_collapsed_text(spark):
    rows = [*enumerate(REPETITIVE_TEXTS), *make_edge_case_rows(12_000)]
    result_df = find_periodic_runs(
        documents(spark, rows).withColumn("runs", F.lit("extra"))
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "runs",
        "collapsed",
    ]

    expected = []
    for doc_id, text in rows:
        runs = plain_runs(split_words(text))
        most_repeated_run = max(
            runs, key=lambda run: Fraction(run[1], run[2]), default=None
        )
        expected.append(
            (
                doc_id,
                reference_collapse(split_words(text), runs),
                runs,
                most_repeated_run,
            )
        )
    actual = result_df.select(
        "doc_id", "collapsed", "runs", get_most_repeated_run(F.col("runs"))
    ).collect()
    assert sort_rows(map(tuple, actual)) == sort_rows(expected)


def test_collapse_only_rewrites_texts_with_runs(spark):
    rows = make_edge_case_rows(100)
    collapsed_df = collapse_periodic_runs(
        documents(spark, [(0, REPETITIVE_TEXTS[0]), *rows])
    )
    assert collect_sorted_rows(collapsed_df, "doc_id", "text") == sort_rows(
        [(0, "intro again and again outro"), *rows]
    )


def test_empty_input_has_no_runs_and_plan_has_no_shuffle(spark, capsys):
    assert find_periodic_runs(documents(spark, [])).collect() == []
    find_periodic_runs(spark.range(3).selectExpr("string(id) AS text")).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("examine(") == 1
