"""Detect periodic runs of words and collapse each run to its first period.

Words are delimited by space and U+0009 to U+000D, compared exactly, and indexed from 0. Each text is
processed in full and independently, so no shuffle is needed.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlens.llm.repetition.minimizers import find_runs
from tierlens.llm.support.batches import map_in_chunks
from tierlens.llm.support.ragged import RaggedArray, lengths_to_offsets
from tierlens.llm.support.words import non_whitespace_mask, find_token_spans

MIN_RUN_WORDS = 24

_RUN_FIELDS = ["start", "length", "period"]
_RESULT_SCHEMA = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the words in all texts, and each text's offset into it."""
    content = RaggedArray.of_texts(texts)
    word_mask = non_whitespace_mask(content.values)
    starts, lengths = find_token_spans(content, word_mask)
    return (
        RaggedArray(content.values[word_mask], lengths_to_offsets(lengths)).to_binary(),
        starts.offsets,
    )


def _collapse_runs(words: pa.Array, offsets: np.ndarray, runs: RaggedArray) -> pa.Array:
    starts, lengths, periods = runs.values.T
    starts = starts + np.repeat(offsets[:-1], runs.lengths)
    start_counts, end_counts = (
        np.bincount(starts + shift, minlength=len(words) + 1)
        for shift in (periods, lengths)
    )
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    word_lists = pa.LargeListArray.from_arrays(
        lengths_to_offsets(keep_mask)[offsets], words.filter(keep_mask)
    )
    return (
        pc.binary_join(word_lists, pa.scalar(b" ", words.type))
        .cast(pa.binary())
        .view(pa.string())
    )


def _analyze_texts(texts: pa.Array, min_words: int) -> pa.StructArray:
    words, offsets = _words(texts)
    runs = find_runs(
        RaggedArray(words.dictionary_encode().indices.to_numpy(), offsets), min_words
    )
    run_structs = pa.StructArray.from_arrays(
        list(map(pa.array, runs.values.T)), _RUN_FIELDS
    )
    run_lists = pa.ListArray.from_arrays(runs.offsets.astype(np.int32), run_structs)
    return pa.StructArray.from_arrays(
        [run_lists, _collapse_runs(words, offsets, runs)], ["runs", "collapsed"]
    )


def analyze_periodicity(text: Column | str, min_words: int = MIN_RUN_WORDS) -> Column:
    """Return a struct column with a text's `runs` and its `collapsed` form. Null text is treated as empty.

    A run `(start, length, period)` is a maximal periodic span of words, reported with its smallest period,
    that is at least `min_words` words and three periods long. Runs may overlap or nest, and are sorted by
    start, then period. `collapsed` drops every word that falls after the first period of any run and joins
    the remaining words with single spaces.
    """

    @F.arrow_udf(_RESULT_SCHEMA)
    def periodicity_udf(texts: pa.Array) -> pa.Array:
        return map_in_chunks(partial(_analyze_texts, min_words=min_words), texts)

    return periodicity_udf(text)


def find_periodic_runs(
    documents: DataFrame, min_words: int = MIN_RUN_WORDS
) -> DataFrame:
    """Add the `runs` and `collapsed` columns from `analyze_periodicity`, overwriting them if they exist.

    Null, empty and blank texts have no runs and collapse to an empty string. All rows and other columns are
    preserved, including duplicate rows and null IDs. Empty input produces empty output.
    """
    analysis = analyze_periodicity("text", min_words)
    return documents.withColumns(
        {"runs": analysis["runs"], "collapsed": analysis["collapsed"]}
    )


def collapse_periodic_runs(
    documents: DataFrame, min_words: int = MIN_RUN_WORDS
) -> DataFrame:
    """Replace each `text` that contains a run with its collapsed form. Other values, including nulls, are unchanged."""
    analysis = analyze_periodicity("text", min_words)
    return documents.withColumn(
        "text",
        F.when(F.size(analysis["runs"]) > 0, analysis["collapsed"]).otherwise(
            F.col("text")
        ),
    )


def get_most_repeated_run(runs: Column) -> Column:
    """Return the first run with the highest exact length-to-period ratio, or null if `runs` is empty."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), pick_more_repeated)
