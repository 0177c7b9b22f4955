"""Document-level features that distinguish prose from low-quality text in any whitespace-delimited language."""

import string

import numpy as np
import pyarrow as pa

from tierlens.llm.support.ragged import RaggedArray
from tierlens.llm.support.words import (
    non_whitespace_mask,
    hash_shingles,
    hash_tokens,
    find_token_spans,
    hash_words,
)

_BYTE_CLASSES = {
    "lower_share": string.ascii_lowercase.encode(),
    "upper_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "space_share": b" \t",
    "stop_share": b".",
    "comma_share": b",;:",
    "exclamation_share": b"!?",
    "symbol_share": b"#$%&*+=@^_~\\",
    "separator_share": b"|/-",
    "bracket_share": b"()[]{}<>",
    "control_share": bytes([*range(0x09), *range(0x0E, 0x20), 0x7F]),
    "non_ascii_share": bytes(range(0x80, 0x100)),
}
_SHINGLE_WIDTHS = (2, 5)
_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 20
_SHORT_LINE_BYTES = 30


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _duplicate_ratio(items: RaggedArray) -> np.ndarray:
    return _safe_ratio(items.lengths - items.distinct().lengths, items.lengths)


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute per-text statistics, keyed by name. All statistics are 0 for a null or empty text."""
    text_bytes = RaggedArray.of_texts(texts)
    byte_counts = np.array(
        [np.bincount(text, minlength=256) for text in text_bytes]
    ).reshape(-1, 256)
    byte_shares = _safe_ratio(byte_counts, text_bytes.lengths[:, None])
    words = hash_words(text_bytes)
    word_lengths = find_token_spans(text_bytes, non_whitespace_mask(text_bytes.values))[
        1
    ]
    non_newline_mask = text_bytes.values != ord("\n")
    line_starts, line_lengths = find_token_spans(text_bytes, non_newline_mask)
    has_terminal_punctuation = np.isin(
        text_bytes.values[line_starts.values + line_lengths - 1], list(b'.!?"')
    )
    return {
        "bytes": text_bytes.lengths,
        "words": words.lengths,
        "byte_entropy": -(byte_shares * np.log2(byte_shares + (byte_counts == 0))).sum(
            axis=1
        ),
        **{
            name: byte_shares[:, list(byte_values)].sum(axis=1)
            for name, byte_values in _BYTE_CLASSES.items()
        },
        "bytes_per_word": _safe_ratio(text_bytes.lengths, words.lengths),
        "short_word_share": _safe_ratio(
            words.count(word_lengths <= _SHORT_WORD_BYTES), words.lengths
        ),
        "long_word_share": _safe_ratio(
            words.count(word_lengths >= _LONG_WORD_BYTES), words.lengths
        ),
        "stutter_share": _safe_ratio(words.count(~words.changes()), words.lengths),
        "repeated_word_share": _duplicate_ratio(words),
        **{
            f"repeated_{n}gram_share": _duplicate_ratio(hash_shingles(words, n))
            for n in _SHINGLE_WIDTHS
        },
        "words_per_line": _safe_ratio(words.lengths, line_starts.lengths),
        "short_line_share": _safe_ratio(
            line_starts.count(line_lengths <= _SHORT_LINE_BYTES), line_starts.lengths
        ),
        "finished_line_share": _safe_ratio(
            line_starts.count(has_terminal_punctuation), line_starts.lengths
        ),
        "repeated_line_share": _duplicate_ratio(
            hash_tokens(text_bytes, non_newline_mask)
        ),
    }


def build_feature_matrix(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and one column per statistic."""
    return np.column_stack(list(compute_text_statistics(texts).values())).astype(
        np.float32
    )
