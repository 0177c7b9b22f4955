"""Tokenizer wrappers that expose the bytes of each token."""

from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from tierlens.llm.support.batches import cache_per_worker
from tierlens.llm.support.ragged import RaggedArray
from tierlens.llm.tokens.merging import NON_PRINTABLE_BYTES, MergingEncoder
from tierlens.llm.tokens.piece_codec import find_safe_splits
from tierlens.llm.tokens.piece_model import (
    BYTE,
    METASPACE,
    PieceModel,
    disable_dummy_prefix,
)
from tierlens.llm.tokens.word_cache import WordCache, concat_lists


@dataclass(frozen=True)
class ByteTokenizer:
    """A tokenizer whose `encode` adds a prefix space to each text and whose `token_bytes` maps each ID to its bytes."""

    encode: Callable[[pa.Array], RaggedArray]
    token_bytes: pa.LargeBinaryArray

    def spell(self, ids: np.ndarray) -> RaggedArray:
        """Return the bytes of each token. The offsets are the tokens' byte offsets in the concatenated texts."""
        return RaggedArray.of_texts(self.token_bytes.take(ids))


def add_prefix_space(texts: pa.Array) -> pa.Array:
    """Prepend a space to each text, preserving nulls."""
    return pc.binary_replace_slice(texts, 0, 0, b" ")


def byte_level_speller(definition: bytes) -> ByteTokenizer:
    """Build a `ByteTokenizer` from a byte-level `tokenizer.json`. Special token strings are encoded as plain text."""
    encoder = MergingEncoder(definition, specials_as_text=True)
    vocab_entries = map(
        encoder.tokenizer.id_to_token,
        range(max(encoder.tokenizer.get_vocab().values()) + 1),
    )
    token_bytes = [
        (entry or "").translate(NON_PRINTABLE_BYTES).encode("latin-1", "replace")
        for entry in vocab_entries
    ]
    for token_id, token in encoder.tokenizer.get_added_tokens_decoder().items():
        token_bytes[token_id] = token.content.encode()
    return ByteTokenizer(
        lambda texts: encoder.encode(add_prefix_space(texts)),
        pa.array(token_bytes, pa.large_binary()),
    )


def piece_speller(content: bytes) -> ByteTokenizer:
    """Build a `ByteTokenizer` from a SentencePiece model. The dummy prefix is disabled so the space is added only once."""
    model = PieceModel.parse(content)
    processor = SentencePieceProcessor(model_proto=disable_dummy_prefix(content))

    def encode_words(words: list[str]) -> pa.Array:
        return pa.array(
            processor.encode(words, num_threads=1) if words else [],
            pa.list_(pa.uint32()),
        )

    cache = WordCache(encode_words, find_safe_splits(model))

    def encode(texts: pa.Array) -> RaggedArray:
        return RaggedArray.of_lists(
            concat_lists(*cache.lookup(add_prefix_space(texts)))
        )

    token_bytes = [
        (
            bytes([int(piece.text.strip("<>"), 16)])
            if piece.kind == BYTE
            else piece.text.replace(METASPACE, " ").encode()
        )
        for piece in model.pieces
    ]
    return ByteTokenizer(encode, pa.array(token_bytes, pa.large_binary()))


def broadcast_byte_tokenizer(
    spark: SparkSession, path: str | Path
) -> Callable[[], ByteTokenizer]:
    """Broadcast a byte-level `.json` file or SentencePiece model and return a tokenizer loader, cached per worker."""
    path = Path(path)
    return cache_per_worker(
        spark,
        byte_level_speller if path.suffix == ".json" else piece_speller,
        path.read_bytes(),
    )
