"""Find all maximal periodic runs in a batch of symbol sequences using minimizers at increasing scales.

A run with period q and length at least 3q contains two equal substrings of 2q symbols, q apart. Take
k-mers with k >= q, and windows of w k-mers that fit in such a substring. Equal windows have equal minima,
so the run has two equal minimizers exactly q apart. No k-mer between them equals them, since that would
imply a shorter period. Pairing each minimizer with the next equal one therefore finds every run. Hashes
only generate candidates: every run is verified against the actual symbols.
"""

from collections.abc import Iterator

import numpy as np

from tierlens.llm.support.ragged import RaggedArray
from tierlens.llm.support.words import mix64

# Minimum number of periods in a run. The minimizer window sizes depend on this value.
MIN_REPEATS = 3

# Up to this period a window would span only a few k-mers, so a direct scan at each lag is cheaper.
_MAX_SCANNED_PERIOD = 15

_INITIAL_STEP_SIZE = 64
_HASH_MULTIPLIER = np.uint64(2**61 - 1)


def _scan_lag(symbols: np.ndarray, period: int, min_length: int) -> np.ndarray:
    """Return `(start, stop, period)` for spans of at least `min_length` where symbols `period` apart are equal."""
    matches = np.flatnonzero(symbols[period:] == symbols[:-period])
    first_indices = np.flatnonzero(np.diff(matches, prepend=-2) > 1)
    starts = matches[first_indices]
    lengths = np.diff(first_indices, append=len(matches)) + period
    return np.column_stack([starts, starts + lengths, np.full_like(starts, period)])[
        lengths >= min_length
    ]


def _sliding_extreme(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum or maximum of each sliding window of `width` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = ufunc(values[:-step], values[step:])
        current_width = current_width + step
    return values


def find_minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the positions that hold the minimum hash of at least one window, including ties."""
    if len(hashes) < window:
        return np.empty(0, np.int64)
    minima = np.pad(_sliding_extreme(np.minimum, hashes, window), window - 1)
    return np.flatnonzero(_sliding_extreme(np.maximum, minima, window) == hashes)


def _extend_kmer_hashes(hashes: np.ndarray, k: int, target_k: int) -> np.ndarray:
    """Extend k-mer hashes to length `target_k` by repeatedly combining pairs of possibly overlapping k-mers."""
    while k < target_k:
        step = min(k, target_k - k)
        hashes = mix64(hashes * _HASH_MULTIPLIER + np.roll(hashes, -step))
        k = k + step
    return hashes


def _find_seeds(
    symbols: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each candidate period above `_MAX_SCANNED_PERIOD` with the sorted positions of its minimizer matches.

    `lengths` holds the length of each sequence in `symbols`. A sequence with no equal minimizers has no
    repeated window, so it cannot contain a run at a larger scale either and is pruned from the search.
    """
    positions = np.arange(len(symbols))
    sequence_ids = np.repeat(np.arange(len(lengths)), lengths)
    hashes = mix64(symbols.astype(np.uint64))
    k = 1
    min_period = _MAX_SCANNED_PERIOD + 1
    is_active = np.ones(len(lengths), bool)
    while (is_active := is_active & (lengths >= MIN_REPEATS * min_period)).any():
        keep_mask = is_active[sequence_ids]
        positions = positions[keep_mask]
        sequence_ids = sequence_ids[keep_mask]
        max_period = min_period * 3 // 2
        hashes = _extend_kmer_hashes(hashes[keep_mask], k, max_period)
        k = max_period

        minimizers = find_minimizers(hashes, (MIN_REPEATS - 1) * min_period - k + 1)
        minimizers = minimizers[np.argsort(hashes[minimizers], kind="stable")]
        left, right = minimizers[:-1], minimizers[1:]
        is_match = (hashes[left] == hashes[right]) & (
            sequence_ids[left] == sequence_ids[right]
        )
        left, distances = left[is_match], (right - left)[is_match]
        for period in np.unique(
            distances[(distances >= min_period) & (distances <= max_period)]
        ).tolist():
            yield period, np.sort(positions[left[distances == period]])
        is_active = np.bincount(sequence_ids[left], minlength=len(lengths)) > 0
        min_period = max_period + 1


def _agreement(one: np.ndarray, other: np.ndarray) -> int:
    """Return the length of the longest common prefix, in time proportional to that length."""
    matched, limit = 0, min(len(one), len(other))
    while matched < limit:
        stop = min(limit, 4 * matched + _INITIAL_STEP_SIZE)
        mismatches = one[matched:stop] != other[matched:stop]
        if mismatches[first_mismatch := int(mismatches.argmax())]:
            return matched + first_mismatch
        matched = stop
    return limit


def _extend_seeds(symbols: np.ndarray, period: int, seeds: np.ndarray) -> np.ndarray:
    """Extend each seed to its maximal `(start, stop, period)` span, skipping seeds that are already covered."""
    spans, seed_index = [], 0
    while seed_index < len(seeds):
        seed = int(seeds[seed_index])
        start = seed - _agreement(symbols[:seed][::-1], symbols[: seed + period][::-1])
        stop = seed + period + _agreement(symbols[seed:], symbols[seed + period :])
        spans.append((start, stop, period))
        seed_index = int(np.searchsorted(seeds, stop - period, "right"))
    return np.array(spans, np.int64)


def find_runs(sequences: RaggedArray, min_length: int) -> RaggedArray:
    """Return the runs in each sequence as `(start, length, period)` rows, sorted by start and period.

    Symbols must be non-negative. Each run is maximal, is reported with its smallest period, and spans at
    least `min_length` symbols and `MIN_REPEATS` periods.
    """
    # Append a unique sentinel to each sequence so that spans cannot cross sequence boundaries.
    num_sequences = len(sequences)
    symbols = np.insert(
        sequences.values, sequences.offsets[1:], -1 - np.arange(num_sequences)
    )
    offsets = sequences.offsets + np.arange(num_sequences + 1)
    spans = np.concatenate(
        [
            *(
                _scan_lag(symbols, period, min_length)
                for period in range(1, _MAX_SCANNED_PERIOD + 1)
            ),
            *(
                _extend_seeds(symbols, period, seeds)
                for period, seeds in _find_seeds(symbols, np.diff(offsets))
            ),
        ]
    )
    spans = spans[
        spans[:, 1] - spans[:, 0] >= np.maximum(min_length, MIN_REPEATS * spans[:, 2])
    ]
    # Deduplicate by span: a run also matches at multiples of its period, and the smallest period comes first.
    starts, stops, periods = spans[
        np.unique(spans[:, :2], axis=0, return_index=True)[1]
    ].T
    sequence_ids = np.searchsorted(offsets, starts, "right") - 1
    runs = np.column_stack([starts - offsets[sequence_ids], stops - starts, periods])
    return RaggedArray(
        runs[np.lexsort((periods, starts))], np.searchsorted(starts, offsets)
    )
