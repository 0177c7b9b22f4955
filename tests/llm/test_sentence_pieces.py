import struct
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.building import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tierlens.llm import queries
from tierlens.llm.tokens.files import resolve_tokenizer_path
from tierlens.llm.tokens.piece_codec import (
    PieceCodec,
    decode_documents,
    encode_documents,
)
from tierlens.llm.tokens.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)

FRAGMENTS = [*"ab1 \n\t,.é字😀▁", "   ", "the", "...", "<s>", "<0x41>"]


@cache
def stored_model():
    model_proto = resolve_tokenizer_path(queries.PIECE_MODEL).read_bytes()
    return (
        model_proto,
        PieceCodec(model_proto),
        SentencePieceProcessor(model_proto=model_proto),
    )


def encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def field(field_number, value):
    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return encode_varint(field_number << 3) + encode_varint(value)


def make_unigram_model(byte_fallback):
    """Build a serialised unigram model with NFKC normalisation that trims and collapses spaces."""
    pieces = [
        ("<unk>", 0.0, UNKNOWN),
        ("<s>", 0.0, CONTROL),
        ("</s>", 0.0, CONTROL),
        ("[X]", 0.0, USER_DEFINED),
    ]
    pieces += [(f"<0x{byte:02X}>", 0.0, BYTE) for byte in range(256 * byte_fallback)]
    scores = {
        "▁": -2.1,
        "a": -3.2,
        "b": -3.4,
        "c": -3.7,
        "ab": -2.5,
        "bc": -1.3,
        "▁a": -2.9,
        "f": -4.0,
        "i": -4.1,
    }
    pieces += [(text, score, NORMAL) for text, score in scores.items()]
    piece_fields = (
        field(1, field(1, text.encode()) + field(2, score) + field(3, piece_type))
        for text, score, piece_type in pieces
    )
    normaliser_proto = SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_model_proto()
    normaliser_flags = field(3, field(3, 1) + field(4, 1) + field(5, 1))
    return (
        b"".join(piece_fields)
        + field(2, field(3, 1) + field(35, byte_fallback))
        + normaliser_proto
        + normaliser_flags
    )


def test_parsed_model_matches_sentencepiece():
    model_proto, _, processor = stored_model()
    model = PieceModel.parse(model_proto)
    assert (model.model_type, model.byte_fallback, model.add_dummy_prefix) == (
        BPE,
        True,
        True,
    )
    expected = [
        (processor.id_to_piece(piece_id), processor.get_score(piece_id))
        for piece_id in range(len(processor))
    ]
    assert [piece[:2] for piece in model.pieces] == expected


def test_standalone_tokenizer_matches_sentencepiece():
    model_proto, _, processor = stored_model()
    tokenizer = PieceModel.parse(model_proto).tokenizer()
    for text in [*EDGE_CASE_TEXTS[1:], generate_text(0, 500)]:
        ids = tokenizer.encode(text).ids
        assert ids == processor.encode(text) and tokenizer.decode(
            ids
        ) == processor.decode_ids(ids)


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
@settings(deadline=None, max_examples=300)
def test_encode_matches_sentencepiece_on_full_texts(texts):
    _, codec, processor = stored_model()
    encoded = codec.encode(pa.array(texts))
    assert encoded.field("ids").to_pylist() == processor.encode(texts)
    assert encoded.field("round_trip").to_pylist() == [
        "▁" not in text for text in texts
    ]


@given(st.lists(st.lists(st.integers(0, 300) | st.integers(0, 31_999)), min_size=1))
@settings(deadline=None, max_examples=300)
def test_decode_matches_sentencepiece_on_arbitrary_ids(id_lists):
    _, codec, processor = stored_model()
    decoded = codec.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [processor.decode_ids(ids) for ids in id_lists]


@pytest.mark.parametrize("byte_fallback", [0, 1])
def test_unigram_model_with_normaliser_has_parity_with_sentencepiece(byte_fallback):
    model_proto = make_unigram_model(byte_fallback)
    texts = [
        "abc",
        "  ab   abc  ",
        "ａｂｃ ﬁ",
        "a\tb\nc",
        "a 字字 b",
        "ab[X]c",
        "<s>",
        "",
        "  ",
    ]
    encoded = PieceCodec(model_proto).encode(pa.array(texts))
    assert encoded.field("ids").to_pylist() == SentencePieceProcessor(
        model_proto=model_proto
    ).encode(texts)
    assert encoded.field("parity").to_pylist() == [True] * len(texts)


def test_parity_mismatch_is_flagged_and_falls_back_to_sentencepiece():
    model_proto = make_unigram_model(1)
    texts = ["abc", "a <0x41>"]
    encoded = PieceCodec(model_proto).encode(pa.array(texts))
    assert encoded.field("ids").to_pylist() == SentencePieceProcessor(
        model_proto=model_proto
    ).encode(texts)
    assert encoded.field("parity").to_pylist() == [True, False]


@pytest.mark.parametrize("length", [0, 5, 1003])
def test_parse_rejects_truncated_model_file(length):
    with pytest.raises(ValueError):
        PieceModel.parse(stored_model()[0][:length])


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_encode_decode_documents_round_trip(spark, rows):
    path = resolve_tokenizer_path(queries.PIECE_MODEL)
    processor = stored_model()[2]
    encoded_df = encode_documents(
        documents(spark, rows).withColumnRenamed("kept", "ids"), path
    )
    expected = [
        (doc_id, (text or "").replace("▁", " "), processor.encode(text or ""))
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(
        decode_documents(encoded_df, path), "doc_id", "text", "ids"
    ) == sort_rows(expected)


def test_invalid_ids_decode_to_null(spark):
    ids_df = spark.createDataFrame(
        [(None,), ([5, None],), ([32_000],), ([-1],), ([2**40],)], "ids array<long>"
    )
    assert (
        collect_sorted_rows(
            decode_documents(ids_df, resolve_tokenizer_path(queries.PIECE_MODEL)),
            "text",
        )
        == [(None,)] * 5
    )


def test_sentence_pieces_query_encodes_each_document_once_with_parity(
    spark, data_root, capsys
):
    encoded_df = queries.sentence_pieces(spark, str(data_root / "sf0.001"))
    encoded_df.explain()
    assert capsys.readouterr().out.count("encode_pieces(") == 1
    assert collect_sorted_rows(encoded_df.groupBy("parity", "round_trip").count()) == [
        (True, True, 200)
    ]
