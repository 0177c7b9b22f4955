"""Vectorised 64-bit hashing of the words and word shingles in a batch of texts.

A word is a run of characters other than space and U+0009 to U+000D. Only A to Z are lower-cased.
"""

import numpy as np
import pyarrow as pa

from tierlens.llm.support.ragged import (
    RaggedArray,
    lengths_to_offsets,
    positions_within_rows,
)

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def find_token_spans(
    texts: RaggedArray, token_mask: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's token start offsets, and the token lengths. A token is a run of bytes in `token_mask`."""
    is_continuation = np.zeros(len(token_mask) + 1, bool)
    np.logical_and(token_mask[1:], token_mask[:-1], out=is_continuation[1:-1])
    is_continuation[texts.offsets] = False
    starts = np.flatnonzero(token_mask > is_continuation[:-1])
    lengths = np.flatnonzero(token_mask > is_continuation[1:]) + 1 - starts
    return RaggedArray(starts, np.searchsorted(starts, texts.offsets)), lengths


def hash_tokens(texts: RaggedArray, token_mask: np.ndarray) -> RaggedArray:
    """Hash each run of bytes selected by `token_mask`, in 8-byte blocks."""
    starts, lengths = find_token_spans(texts, token_mask)
    padded = np.concatenate([texts.values, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(texts.values), "<u8", padded, strides=(1,))
    heads = blocks[starts.values] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(heads + lengths.view(np.uint64) * _GAMMA)

    long_tokens = np.flatnonzero(lengths > 8)
    num_tail_blocks = (lengths[long_tokens] - 1) // 8
    token_idx = np.repeat(long_tokens, num_tail_blocks)
    offsets = 8 * (positions_within_rows(num_tail_blocks) + 1)
    tails = (
        blocks[starts.values[token_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[token_idx] - offsets, 8)]
    )
    np.add.at(hashes, token_idx, mix64(mix64(tails) + offsets.view(np.uint64) * _GAMMA))
    return RaggedArray(hashes, starts.offsets)


def non_whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not whitespace."""
    return (data != 0x20) & (data - np.uint8(0x09) > 4)


def hash_words(texts: RaggedArray) -> RaggedArray:
    is_upper = texts.values - np.uint8(ord("A")) < 26
    lowercased = texts.values | (is_upper.view(np.uint8) << 5)
    return hash_tokens(
        RaggedArray(lowercased, texts.offsets), non_whitespace_mask(lowercased)
    )


def hash_shingles(word_hashes: RaggedArray, shingle_size: int) -> RaggedArray:
    """Hash each window of `shingle_size` words. A shorter text yields one shingle, or none if it has no words."""
    counts = word_hashes.lengths
    padding = np.where(counts > 0, np.maximum(shingle_size - counts, 0), 0)
    values = word_hashes.values
    if padding.any():
        values = np.insert(values, np.repeat(word_hashes.offsets[1:], padding), 0)
    counts = counts + padding
    ends = np.cumsum(counts)[counts > 0]

    hashes = values.copy()
    is_full_window = np.ones(len(values), bool)
    for shift in range(1, shingle_size):
        hashes *= _GAMMA
        hashes[:-shift] += values[shift:]
        is_full_window[ends - shift] = False
    return RaggedArray(
        mix64(hashes[is_full_window]),
        lengths_to_offsets(np.maximum(counts - shingle_size + 1, 0)),
    )


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return the sorted, distinct shingle hashes of each full text. A null text yields an empty row."""
    return hash_shingles(
        hash_words(RaggedArray.of_texts(texts)), shingle_size
    ).distinct()
