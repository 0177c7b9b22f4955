"""Test token alignment against a byte-by-byte reference implementation."""

import hashlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tests.building import collect_sorted_rows
from tests.llm.corpus import (
    make_document_table,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    write_tables,
)
from tierlens.llm.alignment.agreement import count_links
from tierlens.llm.alignment.links import align_documents
from tierlens.llm.queries import PACKING_TOKENIZER, PIECE_MODEL, token_alignment
from tierlens.llm.tokens.files import resolve_tokenizer_path


@pytest.fixture(scope="module")
def files():
    return resolve_tokenizer_path(PACKING_TOKENIZER), resolve_tokenizer_path(
        PIECE_MODEL
    )


@pytest.fixture(scope="module")
def plain_alignment(files):
    """Return a reference aligner that maps text to both tokenizers' ids, their links and group end offsets."""
    tokenizer_a = Tokenizer.from_file(str(files[0]))
    tokenizer_b = SentencePieceProcessor(model_file=str(files[1]))
    tokenizer_a.encode_special_tokens = True
    alphabet = sorted(ByteLevel.alphabet())
    printable_bytes = [ord(char) for char in alphabet if ord(char) < 256]
    char_to_byte = dict(
        zip(
            alphabet,
            printable_bytes
            + [byte for byte in range(256) if byte not in printable_bytes],
        )
    )

    def decode_piece(token_id):
        piece = tokenizer_b.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def align(text):
        if not text:
            return [], [], [], []
        encoded = tokenizer_a.encode(" " + text, add_special_tokens=False)
        ids_b = tokenizer_b.encode(text)
        token_bytes = [
            bytes(map(char_to_byte.get, token)) for token in encoded.tokens
        ], list(map(decode_piece, ids_b))
        if any(b"".join(tokens) != f" {text}".encode() for tokens in token_bytes):
            return [], [], [], []
        byte_links = list(
            zip(
                *(
                    [i for i, token in enumerate(tokens) for _ in token]
                    for tokens in token_bytes
                )
            )
        )
        next_links = [*byte_links[1:], (len(encoded.ids), len(ids_b))]
        ends = [
            next_link
            for (a, b), next_link in zip(byte_links, next_links)
            if next_link == (a + 1, b + 1)
        ]
        return encoded.ids, ids_b, sorted(set(byte_links)), ends

    return align


def format_grouped_ids(ids_a, ids_b, ends) -> str:
    return ";".join(
        "|".join(
            ",".join(map(str, ids[start:stop]))
            for ids, start, stop in zip((ids_a, ids_b), starts, stops)
        )
        for starts, stops in zip([(0, 0), *ends], ends)
    )


def reference_link_stats(alignments):
    """Return counts per linked id pair, the most frequent pairs per `id_b`, and `(n_best, count_sum)` per document."""
    doc_pairs = [
        [(ids_a[a], ids_b[b]) for a, b in links]
        for ids_a, ids_b, links, _ in alignments
    ]
    counts = Counter(pair for pairs in doc_pairs for pair in pairs)
    max_counts = Counter()
    for (_, id_b), count in counts.items():
        max_counts[id_b] = max(max_counts[id_b], count)
    best = {pair for pair, count in counts.items() if count == max_counts[pair[1]]}
    return (
        counts,
        best,
        [
            (sum(pair in best for pair in pairs), sum(map(counts.get, pairs)))
            for pairs in doc_pairs
        ],
    )


def test_links_and_groups_match_byte_level_reference(spark, files, plain_alignment):
    rows = [
        *((i, generate_text(i, 40 * i)) for i in range(30)),
        *make_edge_case_rows(50_000),
    ]
    expected = []
    for doc_id, text in rows:
        ids_a, ids_b, links, ends = plain_alignment(text)
        index_columns = (
            [pair[side] for pair in pairs]
            for pairs in (links, ends)
            for side in range(2)
        )
        expected.append(
            (
                doc_id,
                ids_a,
                ids_b,
                *index_columns,
                format_grouped_ids(ids_a, ids_b, ends),
            )
        )
    assert collect_sorted_rows(
        align_documents(documents(spark, rows, 2), *files)
    ) == sort_rows(expected)


def test_lossy_encoding_yields_no_tokens_and_special_tokens_are_plain_text(
    spark, files
):
    rows = [(0, "a ▁ marker"), (1, "<|endoftext|> </s>"), (2, None)]
    lossy_row, special_row, null_row = collect_sorted_rows(
        align_documents(documents(spark, rows, 1), *files)
    )
    assert lossy_row[1:] == null_row[1:] == ([], [], [], [], [], [], "")
    assert (
        len(special_row[1]) > 3
        and 50256 not in special_row[1]
        and 2 not in special_row[2]
    )
    assert collect_sorted_rows(align_documents(documents(spark, rows[:1]), *files)) == [
        lossy_row
    ]


def test_link_counts_are_independent_of_block_boundaries(
    spark, files, plain_alignment, either_size
):
    rows = [
        *((i, generate_text(i % 20, 30)) for i in range(40)),
        *make_edge_case_rows(300),
    ]
    counts, best, scores = reference_link_stats(
        [plain_alignment(text) for _, text in rows]
    )
    extra_columns = {
        name: F.lit("extra") for name in ("row", "block", "packed", "a.b", "n_best")
    }
    aligned = (
        align_documents(documents(spark, rows, 1), *files)
        .withColumns(extra_columns)
        .repartition(9)
    )
    stats = count_links(aligned, block_links=1)
    assert collect_sorted_rows(stats.pair_counts()) == sorted(
        (*pair, count, pair in best) for pair, count in counts.items()
    )
    assert stats.agreement().columns == [
        "doc_id",
        *aligned.columns[5:-1],
        "n_best",
        "count_sum",
    ]
    actual = collect_sorted_rows(
        stats.agreement(), "doc_id", "`a.b`", "n_best", "count_sum"
    )
    assert actual == sort_rows(
        (doc_id, "extra", *score) for (doc_id, _), score in zip(rows, scores)
    )


@pytest.mark.parametrize("content", ["ordinary", "no tokens", "no rows"])
def test_token_alignment_query_matches_reference(
    spark, data_root, tmp_path, plain_alignment, content
):
    texts = pq.read_table(data_root / "sf0.001" / "documents.parquet")[
        "text"
    ].to_pylist()
    rows = {
        "ordinary": [*enumerate(texts), *make_edge_case_rows(300)],
        "no tokens": [(1, None)],
        "no rows": [],
    }[content]
    alignments = [plain_alignment(text) for _, text in rows]
    expected = []
    for (doc_id, _), (ids_a, ids_b, links, ends), score in zip(
        rows, alignments, reference_link_stats(alignments)[2]
    ):
        digest = (
            hashlib.sha256(format_grouped_ids(ids_a, ids_b, ends).encode()).hexdigest()
            if ids_a
            else ""
        )
        expected.append(
            (doc_id, len(ids_a), len(ids_b), len(ends), len(links), *score, digest)
        )
    data_dir = write_tables(tmp_path, documents=make_document_table(rows))
    assert collect_sorted_rows(token_alignment(spark, data_dir)) == sort_rows(expected)
