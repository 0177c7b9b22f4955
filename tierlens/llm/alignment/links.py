"""Align the tokens of two tokenizers, A and B, by overlapping byte ranges.

Two byte ranges overlap if and only if one starts inside the other, so an as-of join on token start
offsets in each direction finds exactly the overlapping pairs.
"""

from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlens.llm.alignment.spellers import (
    ByteTokenizer,
    broadcast_byte_tokenizer,
    add_prefix_space,
)
from tierlens.llm.support.batches import release_memory, iter_chunk_slices
from tierlens.llm.support.ragged import RaggedArray
from tierlens.llm.tokens.threads import limit_threads
from tierlens.llm.tokens.word_cache import CACHED_CHUNK_BYTES

_LIST_COLUMNS = ("ids_a", "ids_b", "links_a", "links_b", "group_ends_a", "group_ends_b")
_ALIGNED_SCHEMA = ", ".join(
    [
        "doc_id long",
        *(f"{name} array<int>" for name in _LIST_COLUMNS),
        "grouped_ids string",
    ]
)

# Alignment needs about 100x the text's size in memory, and is fastest when that fits in the CPU cache.
_CHUNK_BYTES = 2**18

# Delimiter after an ID in `grouped_ids`: within a side, between sides, between groups, and at the end.
_SEPARATORS = (",", "|", ";", "")


class _Tokens:
    """One tokenizer's tokens for a chunk of documents. Positions and byte offsets are relative to the chunk."""

    def __init__(self, tokenizer: ByteTokenizer, ids: RaggedArray) -> None:
        token_bytes = tokenizer.spell(ids.values)
        self.ids, self.ends = ids, token_bytes.offsets[1:]
        self.texts = RaggedArray(
            token_bytes.values, token_bytes.offsets[ids.offsets]
        ).to_binary()
        self.starts = {"document": ids.owners(), "start": token_bytes.offsets[:-1]}

    def covering(self, other: "_Tokens") -> np.ndarray:
        """For each token in `other`, return the position of this side's token that contains its first byte."""
        left_pdf = pd.DataFrame(other.starts, copy=False)
        right_pdf = pd.DataFrame(
            self.starts | {"position": np.arange(len(self.ends))}, copy=False
        )
        return pd.merge_asof(left_pdf, right_pdf, on="start", by="document")[
            "position"
        ].to_numpy()

    def by_document(self, positions: np.ndarray, shift: int = 0) -> pa.ListArray:
        """Split sorted positions into one list per document, relative to its first token, and add `shift`."""
        offsets = np.searchsorted(positions, self.ids.offsets)
        return RaggedArray(
            positions - np.repeat(self.ids.offsets[:-1] - shift, np.diff(offsets)),
            offsets,
        ).to_lists(np.int32)


def _find_token_overlaps(a: _Tokens, b: _Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions in A and in B of every overlapping token pair, in text order."""
    forward = np.arange(len(a.ends)) << 32 | b.covering(a)
    backward = a.covering(b) << 32 | np.arange(len(b.ends))
    sorted_pairs = np.sort(np.concatenate([forward, backward]), kind="stable")
    unique_pairs = sorted_pairs[np.diff(sorted_pairs, prepend=-1) > 0]
    return unique_pairs >> 32, unique_pairs & 0xFFFFFFFF


@cache
def _build_id_strings(vocabulary: int) -> pa.Array:
    return pa.array(
        [
            f"{token_id}{separator}"
            for token_id in range(vocabulary)
            for separator in _SEPARATORS
        ],
        pa.large_binary(),
    )


def _format_grouped_ids(
    a: RaggedArray,
    b: RaggedArray,
    last_pos_a: np.ndarray,
    last_pos_b: np.ndarray,
    vocabulary: int,
) -> pa.Array:
    """Format each document's IDs as `a1,a2|b1;a3|b2,b3`, given the position of each group's last token."""
    codes_a, codes_b = (ids.values * len(_SEPARATORS) for ids in (a, b))
    codes_a[last_pos_a] += 1
    codes_b[last_pos_b] += 2
    codes_b[b.offsets[1:][b.lengths > 0] - 1] += 1
    group_sizes = np.column_stack(
        [np.diff(last_pos_a, prepend=-1), np.diff(last_pos_b, prepend=-1)]
    ).ravel()
    is_from_a = np.repeat(np.tile([True, False], len(last_pos_a)), group_sizes)
    codes = np.empty(len(is_from_a), codes_a.dtype)
    codes[np.flatnonzero(is_from_a)], codes[np.flatnonzero(~is_from_a)] = (
        codes_a,
        codes_b,
    )
    id_strings = RaggedArray.of_texts(_build_id_strings(vocabulary).take(codes))
    return (
        RaggedArray(id_strings.values, id_strings.offsets[a.offsets + b.offsets])
        .to_binary()
        .cast(pa.string())
    )


def _align_texts(
    texts: pa.Array, tokenizers: list[ByteTokenizer], ids: list[RaggedArray]
) -> list[pa.Array]:
    a, b = map(_Tokens, tokenizers, ids)
    expected_bytes = add_prefix_space(texts).cast(pa.large_binary())
    is_lossless = (
        pc.and_(pc.equal(a.texts, expected_bytes), pc.equal(b.texts, expected_bytes))
        .fill_null(True)
        .to_numpy(False)
    )
    if not is_lossless.all():
        a, b = map(
            _Tokens, tokenizers, (side_ids.emptied(~is_lossless) for side_ids in ids)
        )

    links_a, links_b = _find_token_overlaps(a, b)
    group_end_indices = np.flatnonzero(a.ends[links_a] == b.ends[links_b])
    last_pos_a = links_a[group_end_indices]
    last_pos_b = links_b[group_end_indices]
    vocab_size = max(len(tokenizer.token_bytes) for tokenizer in tokenizers)
    return [
        a.ids.to_lists(np.int32),
        b.ids.to_lists(np.int32),
        a.by_document(links_a),
        b.by_document(links_b),
        a.by_document(last_pos_a, 1),
        b.by_document(last_pos_b, 1),
        _format_grouped_ids(a.ids, b.ids, last_pos_a, last_pos_b, vocab_size),
    ]


def align_documents(
    documents_df: DataFrame, tokenizer_a: str | Path, tokenizer_b: str | Path
) -> DataFrame:
    """Encode each full text, with a prefix space, using both tokenizers and align the tokens.

    Either file may be a byte-level `.json` or a SentencePiece model. Each input row produces one row with:

    - `doc_id`, and the token IDs `ids_a` and `ids_b`;
    - `links_a` and `links_b`, parallel arrays of the 0-based positions of all tokens whose bytes overlap;
    - `group_ends_a` and `group_ends_b`, the number of tokens before each token boundary shared by both sides;
    - `grouped_ids`, the IDs of those groups as a string, such as `11,12|7;13|8,9`.

    A text has no tokens if it is null or empty, or if it does not round-trip through both tokenizers.
    Null and duplicate `doc_id` values are passed through, other columns are ignored, and an empty input
    gives no rows. No shuffle is required.
    """
    tokenizer_loaders = [
        broadcast_byte_tokenizer(documents_df.sparkSession, path)
        for path in (tokenizer_a, tokenizer_b)
    ]

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limit_threads(1)
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_chunk_slices(batch["text"], CACHED_CHUNK_BYTES)
        ):
            tokenizers = [load_tokenizer() for load_tokenizer in tokenizer_loaders]
            ids = [tokenizer.encode(rows["text"]) for tokenizer in tokenizers]
            for chunk in iter_chunk_slices(rows["text"], _CHUNK_BYTES):
                columns = _align_texts(
                    rows["text"][chunk],
                    tokenizers,
                    [side_ids.rows(chunk) for side_ids in ids],
                )
                yield pa.record_batch(
                    [rows["doc_id"][chunk], *columns],
                    ["doc_id", *_LIST_COLUMNS, "grouped_ids"],
                )
        release_memory()

    texts_df = documents_df.select(
        F.col("doc_id").cast("long"), F.nullif("text", F.lit("")).alias("text")
    )
    return texts_df.mapInArrow(align_partition, _ALIGNED_SCHEMA)
