"""Word-level cache that avoids tokenizing the same word repeatedly.

Subword tokenizers spend most of their time on repeated words. Texts are therefore split at boundaries
no token can span, and only cache misses are tokenized. The ids match those from tokenizing the whole text.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierlens.llm.support.batches import map_in_chunks, release_memory
from tierlens.llm.support.ragged import RaggedArray

# The characters before which a text may be split.
WORD_START_BYTES = b" \n,."

# Large, because each input chunk requires a full scan of the cached words.
CACHED_CHUNK_BYTES = 8 * 2**20

_NEW_WORD_BYTES = 2**17
_MAX_CACHE_BYTES = 48 * 2**20

# Cached words are stored in chunks of at least this size, so an append never copies the whole cache.
_CHUNK_WORDS = 2**15


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive `offsets`."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _append_to_chunked_array(
    chunked: pa.ChunkedArray, new_items: pa.Array
) -> pa.ChunkedArray:
    *full_chunks, last_chunk = chunked.chunks
    tail_chunks = (
        [last_chunk, new_items]
        if len(last_chunk) >= _CHUNK_WORDS
        else [pa.concat_arrays([last_chunk, new_items])]
    )
    return pa.chunked_array([*full_chunks, *tail_chunks])


class WordCache:
    """Splits texts into words and caches the results of `encode`, which returns one value per word.

    `can_split[a, b]` is true if a text may be split between bytes `a` and `b`, for `b` in `WORD_START_BYTES`.
    """

    # Callers that release memory at the end of their task can disable this to avoid remapping on every lookup.
    releases_memory = True

    def __init__(
        self, encode: Callable[[list[str]], pa.Array], can_split: np.ndarray
    ) -> None:
        self._encode = encode
        self._may_cut = can_split
        self._no_values = encode([])
        self._words = pa.chunked_array([pa.array([], pa.large_binary())])
        self._values = pa.chunked_array([self._no_values])

    def _cut(self, texts: RaggedArray) -> tuple[pa.Array, np.ndarray]:
        data = texts.values
        is_word_start = np.zeros(len(data) + 1, bool)
        for byte in WORD_START_BYTES:
            is_word_start[1:-1] |= data[1:] == byte
        candidates = np.flatnonzero(is_word_start)
        is_word_start[candidates] = self._may_cut.ravel()[
            (data[candidates - 1].astype(np.uint16) << 8) | data[candidates]
        ]
        is_word_start[texts.offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        return RaggedArray(data, word_offsets).to_binary(), np.searchsorted(
            word_offsets, texts.offsets
        )

    def _encode_new(self, words: pa.Array) -> pa.Array:
        return self._encode(
            [
                word.decode(errors="replace")
                for word in words.to_numpy(zero_copy_only=False)
            ]
        )

    def _values_of(self, words: pa.Array) -> pa.Array:
        """Return the values for distinct `words`, caching new ones if they fit within the size limit."""
        match_indices = pc.index_in(self._words, words)
        hits = match_indices.drop_null().to_numpy()
        values = self._values.filter(match_indices.is_valid()).chunks
        value_indices = np.full(len(words), -1)
        value_indices[hits] = np.arange(len(hits))
        if len(misses := np.flatnonzero(value_indices < 0)):
            value_indices[misses] = len(hits) + np.arange(len(misses))
            new_words = words.take(misses)
            values.append(
                new_values := map_in_chunks(
                    self._encode_new, new_words, _NEW_WORD_BYTES
                )
            )
            total_bytes = sum(
                array.nbytes
                for array in (self._words, self._values, new_words, new_values)
            )
            if total_bytes <= _MAX_CACHE_BYTES:
                self._words, self._values = _append_to_chunked_array(
                    self._words, new_words
                ), _append_to_chunked_array(self._values, new_values)
        return pa.concat_arrays([self._no_values, *values]).take(value_indices)

    def lookup(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each word's value in order, and the offsets of each text's words. Null texts have no words."""
        words, offsets = self._cut(RaggedArray.of_texts(texts))
        dictionary_array = words.dictionary_encode()
        values = self._values_of(dictionary_array.dictionary).take(
            dictionary_array.indices
        )
        if self.releases_memory:
            release_memory()
        return values, offsets
