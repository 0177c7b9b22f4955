"""Text encoding with a `tokenizer.json` file from the tokenizers library."""

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tierlens.llm.support.ragged import RaggedArray
from tierlens.llm.tokens.word_cache import WORD_START_BYTES, WordCache, concat_lists

_MAX_WHITESPACE_CODE_POINT = 0x3000


def _find_safe_splits(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask of byte pairs that the byte-level regex always splits. It is all False for other tokenizers."""
    safe_splits = np.zeros((256, 256), bool)
    pre_tokenizer = tokenizer.pre_tokenizer
    is_byte_level = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    has_boundary_sensitive_tokens = any(
        token.lstrip
        or token.rstrip
        or token.single_word
        or set(token.content.encode()) & set(WORD_START_BYTES)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    if (
        is_byte_level
        and not has_boundary_sensitive_tokens
        and tokenizer.normalizer is None
    ):
        space_end_bytes = {
            chr(code).encode()[-1]
            for code in range(_MAX_WHITESPACE_CODE_POINT + 1)
            if chr(code).isspace()
        }
        for byte in range(256):
            safe_splits[byte, list(b" \n")] = byte not in space_end_bytes
            safe_splits[byte, list(b",.")] = bytes([byte]).isalnum()
    return safe_splits


class Encoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    Special token strings in the input are encoded as special tokens, unless `specials_as_text` is set.
    """

    def __init__(self, definition: bytes, specials_as_text: bool = False) -> None:
        self.tokenizer = Tokenizer.from_buffer(definition)
        self.tokenizer.encode_special_tokens = specials_as_text
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._cache = WordCache(self.encode_words, _find_safe_splits(self.tokenizer))

    def encode_words(self, words: list[str]) -> pa.ListArray:
        encodings = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. A null text yields an empty row."""
        ids = concat_lists(*self._cache.lookup(texts))
        return RaggedArray(
            ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)
        )
