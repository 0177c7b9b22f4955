"""BM25 over full texts: term extraction, corpus-wide inverse document frequency (IDF) and per-shard inverted indexes.

A term is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Each term is
identified by a 32-bit hash.
"""

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tierlens.llm.support.batches import map_in_chunks, iter_chunk_slices
from tierlens.llm.support.ragged import RaggedArray, lengths_to_offsets
from tierlens.llm.support.words import mix64

# Standard BM25 parameters: term frequency saturation and document length normalization.
K1, B = 1.2, 0.75

# As in Spark ML's feature hashing, document frequencies use a fixed number of counters. The table takes
# 16 MB regardless of corpus size, and hash collisions slightly overestimate frequencies.
_COUNTER_BITS = 22
_NUM_STRIPES = 64

# A term in more than this fraction of a shard's documents gets a dense weight row instead of a posting list.
_DENSE_TERM_FRACTION = 1 / 16
_MIN_DENSE_COUNT = 8

# Prune used documents from the index once less than this fraction is unused, unless few documents remain.
_PRUNING_THRESHOLD = 0.65
_FEWEST_PRUNED = 256

# Terms are extracted in chunks that fit in the CPU cache.
_CACHE_BYTES = 2**18


def _hash_chunk_terms(texts: pa.Array) -> pa.ListArray:
    padded_texts = RaggedArray.of_texts(pc.binary_replace_slice(texts, 0, 0, b" "))
    data = np.concatenate([padded_texts.values, np.zeros(8, np.uint8)])
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_term_byte = is_letter | (data - np.uint8(ord("0")) < 10) | (data >= 0x80)
    data |= is_letter.view(np.uint8) << 5
    starts, stops = (
        (np.flatnonzero(is_term_byte[1:] != is_term_byte[:-1]) + 1).reshape(-1, 2).T
    )
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = stops - starts

    # The first and last eight bytes cover nearly every term. The rare longer terms are hashed individually.
    hashes = (
        uint64_windows[starts] << (64 - 8 * np.minimum(lengths, 8)).view(np.uint64)
    ) + lengths.view(np.uint64)
    over_8_bytes = np.flatnonzero(lengths > 8)
    hashes[over_8_bytes] += mix64(uint64_windows[stops[over_8_bytes] - 8])
    over_16_bytes = over_8_bytes[lengths[over_8_bytes] > 16]
    view = memoryview(data)
    spans = zip(starts[over_16_bytes].tolist(), stops[over_16_bytes].tolist())
    hashes[over_16_bytes] = [crc32(view[start:stop]) for start, stop in spans]
    return RaggedArray(
        mix64(hashes), np.searchsorted(starts, padded_texts.offsets)
    ).to_lists(np.uint32)


def extract_terms(texts: pa.Array) -> RaggedArray:
    """Return the term hashes of each text, in order. A null text has no terms."""
    return RaggedArray.of_lists(map_in_chunks(_hash_chunk_terms, texts, _CACHE_BYTES))


def get_counter_index(terms: np.ndarray) -> np.ndarray:
    return terms >> (32 - _COUNTER_BITS)


def _serialize_stripes(
    stripe_ids: Iterable[int], stripes: Iterable[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    for stripe_id, counts in zip(stripe_ids, stripes):
        yield pa.record_batch(
            {"stripe": [int(stripe_id)], "counts": [counts.astype("<i8").tobytes()]}
        )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's document frequencies in stripes. An extra stripe holds its document, term and byte counts."""
    doc_frequencies = np.zeros(2**_COUNTER_BITS, np.int32)
    totals = np.zeros(3, np.int64)
    for texts in (
        batch["text"][chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch["text"])
    ):
        terms = extract_terms(texts)
        np.add.at(
            doc_frequencies, get_counter_index(terms.distinct().values), np.int32(1)
        )
        totals += len(terms), len(terms.values), len(RaggedArray.of_texts(texts).values)
    if totals[0]:
        yield from _serialize_stripes(
            range(_NUM_STRIPES + 1),
            [*doc_frequencies.reshape(_NUM_STRIPES, -1), totals],
        )


def _sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for stripe_id, counts in zip(
            batch["stripe"].to_pylist(), batch["counts"].to_pylist()
        ):
            totals[stripe_id] = totals.get(stripe_id, 0) + np.frombuffer(counts, "<i8")
    yield from _serialize_stripes(totals, totals.values())


class CorpusStatistics:
    """Corpus-wide statistics: the number of `documents`, total `text_bytes`, `mean_length` in terms, and per-term IDF."""

    def __init__(self, documents: DataFrame) -> None:
        schema = "stripe long, counts binary"
        partial_counts_df = documents.select("text").mapInArrow(_count_terms, schema)
        stripes = (
            partial_counts_df.repartition("stripe")
            .mapInArrow(_sum_stripes, schema)
            .toArrow()
            .sort_by("stripe")
        )
        counts = np.frombuffer(
            b"".join(stripes["counts"].to_pylist()) or bytes(24), "<i8"
        )
        self.documents, num_terms, self.text_bytes = counts[-3:].tolist()
        self.mean_length = max(num_terms, 1) / max(self.documents, 1)
        doc_frequencies = np.minimum(counts[:-3], self.documents).astype(np.float32)
        self._rarities = np.log1p(
            (self.documents - doc_frequencies + 0.5) / (doc_frequencies + 0.5)
        )

    def rarity(self, terms: np.ndarray) -> np.ndarray:
        return self._rarities[get_counter_index(terms)]


def _find_equal_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_boundary[1:-1])
    bounds = np.flatnonzero(is_boundary)
    return bounds[:-1], np.diff(bounds)


class InvertedIndex:
    """Maps each term in a shard to its documents and their BM25 weights. Document indices are zero-based."""

    def __init__(self, terms: RaggedArray, corpus: CorpusStatistics) -> None:
        num_docs, self._terms = len(terms), terms
        occurrences = np.empty((len(terms.values), 2), "<u4")
        occurrences[:, 0], occurrences[:, 1] = (
            np.repeat(np.arange(num_docs, dtype=np.uint32), terms.lengths),
            terms.values,
        )
        occurrences = occurrences.view("<u8").ravel()
        occurrences.sort()
        run_starts, term_frequencies = _find_equal_runs(occurrences)
        posting_docs, posting_terms = (
            occurrences[run_starts].view("<u4").reshape(-1, 2).T
        )
        self._holders = posting_docs.astype(np.intp)
        self._starts, self._lengths = _find_equal_runs(posting_terms)
        self._vocabulary = posting_terms[self._starts]

        length_norms = (K1 * (1 - B + B * terms.lengths / corpus.mean_length)).astype(
            np.float32
        )
        self._weights = term_frequencies.astype(np.float32)
        self._weights /= self._weights + length_norms[self._holders]
        self._weights *= np.repeat(
            (K1 + 1) * corpus.rarity(self._vocabulary), self._lengths
        )

        is_dense = self._lengths > max(
            num_docs * _DENSE_TERM_FRACTION, _MIN_DENSE_COUNT
        )
        self._row_of = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
        self._rows = np.zeros((np.count_nonzero(is_dense), num_docs), np.float32)
        for row, start, length in zip(
            self._rows, self._starts[is_dense], self._lengths[is_dense]
        ):
            row[self._holders[start : start + length]] = self._weights[
                start : start + length
            ]
        self._keep(~np.repeat(is_dense, self._lengths))
        self._listed = np.arange(num_docs)

    def _keep(self, mask: np.ndarray) -> None:
        retained_indices = np.flatnonzero(mask)
        bounds = lengths_to_offsets(mask)[np.append(self._starts, len(mask))]
        self._starts, self._lengths = bounds[:-1], np.diff(bounds)
        self._holders, self._weights = self._holders.take(
            retained_indices
        ), self._weights.take(retained_indices)

    def neighbours(self, seed_doc: int, is_unused: np.ndarray) -> np.ndarray:
        """Return BM25 scores with the distinct terms of `seed_doc` as the query. Used documents score negative infinity.

        A used document must never be marked unused again, because used documents are periodically pruned from the index.
        """
        if (num_unused := np.count_nonzero(is_unused)) < _PRUNING_THRESHOLD * len(
            self._listed
        ) and num_unused > _FEWEST_PRUNED:
            self._keep(is_unused[self._holders])
            columns = np.flatnonzero(is_unused[self._listed])
            self._rows, self._listed = (
                self._rows.take(columns, axis=1),
                self._listed[columns],
            )
        query_terms = np.sort(
            self._terms.values[
                self._terms.offsets[seed_doc] : self._terms.offsets[seed_doc + 1]
            ]
        )
        term_indices = np.searchsorted(
            self._vocabulary, query_terms[_find_equal_runs(query_terms)[0]]
        )
        dense_rows = self._row_of[term_indices]
        lengths = self._lengths[term_indices]
        offsets = lengths_to_offsets(lengths)
        posting_indices = np.arange(offsets[-1]) + np.repeat(
            self._starts[term_indices] - offsets[:-1], lengths
        )
        scores = np.zeros(len(is_unused), np.float32)
        scores[self._listed] = (
            np.bincount(dense_rows[dense_rows >= 0], minlength=len(self._rows)).astype(
                np.float32
            )
            @ self._rows
        )
        np.add.at(
            scores,
            self._holders.take(posting_indices),
            self._weights.take(posting_indices),
        )
        return np.where(is_unused, scores, -np.inf)
