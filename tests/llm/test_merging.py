"""Tests that batched BPE merging yields the same token IDs as encoding the full text with the tokenizers library."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS
from tierlens.llm.queries import PACKING_TOKENIZER, WORD_TOKENIZER
from tierlens.llm.tokens.files import resolve_tokenizer_path
from tierlens.llm.tokens.merging import MergingEncoder

FRAGMENTS = st.sampled_from(
    [
        *" \n\t,.'ax7Éİ\u0301",
        "'s",
        "'LL",
        "Word",
        "ΑΣ",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
)


def assert_same_ids(encoder, tokenizer, texts):
    expected = tokenizer.encode_batch_fast(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == [
        encoding.ids for encoding in expected
    ]


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, PACKING_TOKENIZER])
def both(request):
    tokenizer_json = resolve_tokenizer_path(request.param).read_bytes()
    encoder = MergingEncoder(tokenizer_json)
    assert encoder.merges is not None
    return encoder, Tokenizer.from_buffer(tokenizer_json)


@settings(max_examples=200, deadline=None, database=None)
@given(
    texts=st.lists(st.lists(FRAGMENTS | st.text(max_size=3)).map("".join), min_size=1)
)
def test_matches_library_on_arbitrary_text(both, texts):
    assert_same_ids(*both, texts)


def test_matches_library_on_documents_and_unicode_characters(both, data_root):
    document_texts = pq.read_table(data_root / "sf0.001" / "documents.parquet")[
        "text"
    ].to_pylist()
    unicode_texts = [
        "{0} a{0}\n{0}{0}{0}e{0}".format(chr(code_point)) for code_point in range(0x600)
    ]
    assert_same_ids(
        *both,
        [
            *document_texts,
            *unicode_texts,
            *EDGE_CASE_TEXTS,
            *("a" * count for count in range(40)),
        ],
    )


def test_unsupported_tokenizer_falls_back_to_library():
    config = json.loads(resolve_tokenizer_path(PACKING_TOKENIZER).read_bytes()) | {
        "normalizer": {"type": "NFKD"}
    }
    encoder = MergingEncoder(tokenizer_json := json.dumps(config).encode())
    assert encoder.merges is None
    assert_same_ids(encoder, Tokenizer.from_buffer(tokenizer_json), EDGE_CASE_TEXTS)
