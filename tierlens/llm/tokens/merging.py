"""A fast path that reproduces the tokenizers library's ids for the two common byte-level BPE variants.

Most words that miss a worker's cache are plain words, containing only letters. Neither variant splits those
further, so only the BPE merges remain, and this module vectorises them over thousands of words. All other
words and tokenizers fall back to the library.
"""

import json

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tierlens.llm.support.ragged import RaggedArray, lengths_to_offsets
from tierlens.llm.tokens.encoder import Encoder
from tierlens.llm.tokens.word_cache import WordCache, concat_lists

# A byte-level vocabulary maps these bytes to themselves, and all others to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
NON_PRINTABLE_BYTES = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256)
)

# Preprocessing for the end-of-word suffix variant. It keeps only contractions, words, single digits and punctuation.
_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Plain words are limited to Latin, Greek and Cyrillic letters below this code point, and to this length.
_LETTER_CODE_POINT_LIMIT = 0x500
_MAX_PLAIN_WORD_LENGTH = 24


class MergeRules:
    """BPE merge rules, loaded from the `model` section of a `tokenizer.json`."""

    def __init__(self, model: dict) -> None:
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        byte_to_char = {byte: chr(code) for code, byte in NON_PRINTABLE_BYTES.items()}
        self._inner, self._last = (
            np.array(
                [vocab[byte_to_char.get(byte, chr(byte)) + end] for byte in range(256)]
            )
            for end in ("", suffix)
        )
        rules = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in rules]
        )
        self._results = np.array([vocab[left + right] for left, right in rules])

    def apply(self, words: RaggedArray) -> pa.ListArray:
        """Return each word's token ids, applying its lowest-ranked merge, leftmost first, until none applies.

        Each merge removes one symbol, so a word is added to the matrix once the matrix has shrunk to its length.
        """
        lengths = words.lengths
        ids = np.full((len(words), lengths.max(initial=0)), -1, np.int32)
        word_idx, symbols = np.empty(0, np.int64), np.empty((0, ids.shape[1]), np.int64)
        for length in range(ids.shape[1], 0, -1):
            new_word_idx = np.flatnonzero(lengths == length)
            word_bytes = words.values[
                words.offsets[new_word_idx, None] + np.arange(length)
            ]
            new_symbols = np.column_stack(
                [self._inner[word_bytes[:, :-1]], self._last[word_bytes[:, -1]]]
            )
            word_idx, symbols = np.append(word_idx, new_word_idx), np.vstack(
                [symbols, new_symbols]
            )
            if length == 1:
                ids[word_idx, :1] = symbols
                break
            ranks = self._pairs.get_indexer(
                (symbols[:, :-1] << 32 | symbols[:, 1:]).ravel()
            ).reshape(-1, length - 1)
            # Pairs with no merge rule have rank -1, which is the maximum when viewed as unsigned.
            merge_pos = ranks.view(np.uint64).argmin(axis=1)
            best_ranks = ranks[np.arange(len(word_idx)), merge_pos]
            ids[word_idx[best_ranks < 0], :length] = symbols[best_ranks < 0]
            word_idx, symbols, merge_pos, best_ranks = (
                arr[best_ranks >= 0]
                for arr in (word_idx, symbols, merge_pos, best_ranks)
            )
            merge_pos += np.arange(len(word_idx)) * length
            symbols.flat[merge_pos] = self._results[best_ranks]
            symbols = np.delete(symbols, merge_pos + 1).reshape(-1, length - 1)
        return RaggedArray(
            ids[ids >= 0], lengths_to_offsets((ids >= 0).sum(axis=1))
        ).to_lists(np.uint32)


class MergingEncoder(Encoder):
    """An `Encoder` that applies vectorised BPE merges to plain words if the tokenizer variant is supported."""

    merges: MergeRules | None = None

    def __init__(self, definition: bytes, specials_as_text: bool = False) -> None:
        super().__init__(definition, specials_as_text)
        config = json.loads(definition)
        preprocessing = (config["normalizer"], config["pre_tokenizer"])
        model = config["model"]
        self._marks_ends = preprocessing == (
            {"type": "Sequence", "normalizers": _NORMALISERS},
            {"type": "Sequence", "pretokenizers": _PRE_TOKENIZERS},
        )
        preserves_spaces = preprocessing == (
            None,
            _PRE_TOKENIZERS[1] | {"use_regex": True},
        )
        is_unsupported = any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ) or any(
            token["content"] not in ("<|startoftext|>", "<|endoftext|>")
            or token["single_word"]
            for token in config["added_tokens"]
        )
        if (
            model["type"] != "BPE"
            or is_unsupported
            or not (self._marks_ends or preserves_spaces)
        ):
            return

        letters = [
            chr(code) for code in range(_LETTER_CODE_POINT_LIMIT) if chr(code).isalpha()
        ]
        if self._marks_ends:
            case_pairs = zip(letters, pc.utf8_lower(letters).to_pylist())
            letters = [
                char
                for char, lower in case_pairs
                if self.tokenizer.normalizer.normalize_str(char) == lower
            ]
            safe_splits = np.zeros((256, 256), bool)
            safe_splits[:, list(b" \n")] = True
            safe_splits[:, list(b",.")] = [
                [bytes([byte]).isalnum()] for byte in range(256)
            ]
            self._cache = WordCache(self.encode_words, safe_splits)
            self._cache.releases_memory = False
        prefix_pattern = r"[ \n]?" if self._marks_ends else " ?"
        self._plain = rf"\A(?P<word>{prefix_pattern}[{''.join(letters)}]{{1,{_MAX_PLAIN_WORD_LENGTH}}})"
        self.merges = MergeRules(model)

    def _merge(self, plain_words: pa.Array) -> pa.ListArray:
        if self._marks_ends:
            plain_words = pc.utf8_lower(pc.ascii_ltrim(plain_words, " \n"))
        return self.merges.apply(RaggedArray.of_texts(plain_words))

    def encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words, using the fast path for plain words and plain prefixes followed by ASCII punctuation.

        The remaining text is deduplicated before it is passed to the library.
        """
        if self.merges is None:
            return super().encode_words(words)
        words = pa.array(words, pa.string())
        needs_fallback = pc.invert(pc.match_substring_regex(words, rf"{self._plain}\z"))
        fallback_words = words.filter(needs_fallback)
        prefixes, remainders = pc.extract_regex(
            fallback_words, rf"(?s){self._plain}(?P<rest>[[:punct:]].*)"
        ).flatten()
        merged_ids = self._merge(
            pc.replace_with_mask(words, needs_fallback, prefixes.fill_null(""))
        )
        remainders = pc.coalesce(remainders, fallback_words).dictionary_encode()
        segment_ids = pa.concat_arrays(
            [merged_ids, super().encode_words(remainders.dictionary.to_pylist())]
        )
        needs_fallback = needs_fallback.to_numpy(False)
        order = np.insert(
            np.arange(len(words)),
            np.flatnonzero(needs_fallback) + 1,
            len(words) + remainders.indices.to_numpy(),
        )
        return concat_lists(
            segment_ids.take(order), lengths_to_offsets(1 + needs_fallback)
        )
