"""SentencePiece encoding and decoding of a corpus, built on the tokenizers library with parity checks."""

from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tierlens.llm.support.batches import (
    CHUNK_BYTES,
    map_in_chunks,
    cache_per_worker,
    runs,
)
from tierlens.llm.support.ragged import RaggedArray, lengths_to_offsets
from tierlens.llm.tokens.piece_model import (
    BPE,
    BYTE,
    METASPACE,
    NORMAL,
    USER_DEFINED,
    Piece,
    PieceModel,
    disable_dummy_prefix,
)
from tierlens.llm.tokens.threads import limit_threads
from tierlens.llm.tokens.word_cache import (
    CACHED_CHUNK_BYTES,
    WORD_START_BYTES,
    WordCache,
    concat_lists,
)

_IDS_TYPE = pa.list_(pa.int32())


def find_safe_splits(model: PieceModel) -> np.ndarray:
    """Return a mask of word-boundary byte pairs that occur in no piece, reading metaspace as a space or literally.

    No split is safe if the model normalises its input, sums scores over a text, or fuses unknown characters.
    """
    safe_splits = np.zeros((256, 256), bool)
    if (
        model.charsmap
        or model.remove_extra_whitespace
        or model.model_type != BPE
        or not model.byte_fallback
    ):
        return safe_splits
    safe_splits[:, list(WORD_START_BYTES)] = True
    metaspace_last_byte = METASPACE.encode()[-1]
    for text in model.texts(NORMAL, USER_DEFINED):
        piece_bytes = text.replace(METASPACE, " ").encode()
        for left, right in zip(piece_bytes, piece_bytes[1:]):
            safe_splits[left, right] = False
            if left == ord(" "):
                safe_splits[metaspace_last_byte, right] = False
    return safe_splits


def _get_surface_bytes(piece: Piece) -> bytes | None:
    if piece.kind == BYTE:
        return bytes([int(piece.text.strip("<>"), 16)])
    return (
        piece.text.replace(METASPACE, " ").encode()
        if piece.kind in (NORMAL, USER_DEFINED)
        else None
    )


class PieceCodec:
    """Encodes and decodes Arrow batches with the serialised SentencePiece model in `content`.

    The converted tokenizer's output is validated against the sentencepiece library, whose ids are used
    on a mismatch. If texts can safely be split into words, both encode each distinct word only once.
    """

    def __init__(self, content: bytes) -> None:
        model = PieceModel.parse(content)
        safe_splits = find_safe_splits(model)
        self._prefix = " " if safe_splits.any() and model.add_dummy_prefix else ""
        encoder_proto = disable_dummy_prefix(content) if self._prefix else content

        self._model = model
        self._tokenizer = PieceModel.parse(encoder_proto).tokenizer()
        self._library = SentencePieceProcessor(model_proto=content)
        self._arbiter = SentencePieceProcessor(model_proto=encoder_proto)
        self._surfaces = pa.array(
            map(_get_surface_bytes, model.pieces), pa.large_binary()
        )
        self._marked = np.array(
            [piece.text.startswith(METASPACE) for piece in model.pieces]
        )
        self._cache = WordCache(self._encode_checked, safe_splits)

    def _encode_checked(self, texts: list[str]) -> pa.StructArray:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        mismatched = np.zeros(len(texts), bool)
        for i, expected in enumerate(
            self._arbiter.encode(texts, num_threads=1) if texts else []
        ):
            if ids[i] != expected:
                ids[i], mismatched[i] = expected, True
        return pa.StructArray.from_arrays(
            [pa.array(ids, _IDS_TYPE), mismatched], ["ids", "disputed"]
        )

    def encode(self, texts: pa.Array) -> pa.StructArray:
        """Return `(ids, parity, round_trip)` for each text. Nulls are treated as empty strings."""
        texts = texts.cast(pa.string()).fill_null("")
        prefixed = pc.if_else(
            pc.equal(texts, ""),
            texts,
            pc.binary_join_element_wise(self._prefix, texts, ""),
        )
        words, offsets = self._cache.lookup(prefixed)
        ids = concat_lists(words.field("ids"), offsets)
        mismatched = words.field("disputed").to_numpy(False)
        parity = RaggedArray(mismatched, offsets).count(mismatched) == 0
        round_trip = pc.equal(self.decode(ids), texts)
        return pa.StructArray.from_arrays(
            [ids, parity, round_trip], ["ids", "parity", "round_trip"]
        )

    def _decode_one(self, ids: list[int | None] | None) -> str | None:
        is_valid = ids is not None and all(
            id_ is not None and 0 <= id_ < len(self._surfaces) for id_ in ids
        )
        return self._library.decode_ids(ids) if is_valid else None

    def _decode_plain(self, ids: pa.ListArray) -> pa.Array | None:
        """Decode by table lookup, or return None if the batch needs the library fallback."""
        flat_ids = ids.flatten()
        if self._model.remove_extra_whitespace or ids.null_count or flat_ids.null_count:
            return None
        id_values = flat_ids.to_numpy()
        offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        if (
            not len(id_values)
            or id_values.min() < 0
            or id_values.max() >= len(self._surfaces)
        ):
            return None
        surfaces = self._surfaces.take(flat_ids)
        if surfaces.null_count:
            return None
        surface_bytes = RaggedArray.of_texts(surfaces)
        texts = RaggedArray(
            surface_bytes.values, surface_bytes.offsets[offsets]
        ).to_binary()
        has_prefix = (
            self._marked[id_values.take(offsets[:-1], mode="clip")]
            & self._model.add_dummy_prefix
        )
        try:
            return pc.if_else(
                has_prefix, pc.binary_replace_slice(texts, 0, 1, b""), texts
            ).cast(pa.string())
        except pa.ArrowInvalid:
            return None

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Null lists and lists with a null or out-of-vocabulary id yield null."""
        texts = []
        for chunk in runs(ids.value_lengths().fill_null(0).to_numpy(), CHUNK_BYTES):
            decoded = self._decode_plain(ids[chunk])
            texts.append(
                decoded
                or pa.array(map(self._decode_one, ids[chunk].to_pylist()), pa.string())
            )
        return pa.concat_arrays(texts)


def _broadcast_codec(df: DataFrame, model_path: str | Path) -> Callable[[], PieceCodec]:
    content = Path(model_path).read_bytes()
    PieceModel.parse(
        content
    )  # Fail fast on an invalid file, rather than in every task.
    return cache_per_worker(df.sparkSession, PieceCodec, content)


def encode_documents(
    documents_df: DataFrame, model_path: str | Path, num_threads: int = 2
) -> DataFrame:
    """Encode each full `text` and add `ids`, `parity` and `round_trip`, using `num_threads` threads per task.

    `parity` is true if the converted tokenizer matched sentencepiece, and `round_trip` if the ids decode
    to the original text. Null and empty texts yield no ids. Invalid UTF-8 is treated as U+FFFD. Rows are
    encoded independently without a shuffle, so duplicates are preserved. Existing columns with the output
    names are overwritten. Empty input produces empty output.
    """
    get_codec = _broadcast_codec(documents_df, model_path)

    @F.arrow_udf("ids array<int>, parity boolean, round_trip boolean")
    def encode_pieces(texts: pa.Array) -> pa.Array:
        limit_threads(num_threads)
        return map_in_chunks(get_codec().encode, texts, CACHED_CHUNK_BYTES)

    encoded = encode_pieces(F.make_valid_utf8("text"))
    return documents_df.withColumns(
        {name: encoded[name] for name in ("ids", "parity", "round_trip")}
    )


def decode_documents(encoded_df: DataFrame, model_path: str | Path) -> DataFrame:
    """Add or replace `text`, decoded from `ids`.

    Control tokens are dropped, and invalid UTF-8 is replaced with U+FFFD. The text is null if
    `ids` is null or contains a null or out-of-vocabulary id.
    """
    get_codec = _broadcast_codec(encoded_df, model_path)

    @F.arrow_udf("string")
    def decode_pieces(ids: pa.Array) -> pa.Array:
        return get_codec().decode(ids)

    return encoded_df.withColumn(
        "text", decode_pieces(F.col("ids").try_cast("array<int>"))
    )
