import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.building import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    write_tables,
)
from tierlens.distributed.staging import stage_table
from tierlens.llm.queries import PACKING_TOKENIZER
from tierlens.llm.tokens.files import resolve_tokenizer_path


def test_packed_output_reflects_every_stage(spark, data_root, tmp_path):
    source_table, labels = (
        pq.read_table(data_root / "sf0.01" / f"{name}.parquet")
        for name in ("documents", "labels")
    )
    high_quality_texts = (
        source_table.to_pandas()
        .merge(labels.to_pandas())
        .query("quality == 1 and n_chars > 3000")
        .text.tolist()
    )
    unique_text = "\n".join(
        " ".join(line.split()[-2::-1] + line.split()[-1:])
        for line in high_quality_texts[0].splitlines()
    )
    email = "made.up@example.com"  # Synthetic address.
    injected_docs = {
        5000: f"{unique_text} {email}",
        5001: apply_random_edits(unique_text, 0, 2),
        5002: high_quality_texts[1],
        5003: "BUY!! NOW!! " * 90,
    }
    injected_table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in injected_docs.items()],
        source_table.schema,
    )
    data_dir = write_tables(
        tmp_path,
        documents=pa.concat_tables([source_table, injected_table]),
        labels=labels,
    )

    pieces = collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir), "doc_id", "piece", "ids"
    )
    retained_ids = {doc_id for doc_id, _, _ in pieces}
    assert retained_ids & injected_docs.keys() == {5000} and 0.65 * len(
        source_table
    ) < len(retained_ids) < 0.85 * len(source_table)
    *ids, eos_id = np.frombuffer(
        b"".join(ids for doc_id, _, ids in pieces if doc_id == 5000), "<u4"
    ).tolist()
    text = Tokenizer.from_file(str(resolve_tokenizer_path(PACKING_TOKENIZER))).decode(
        ids
    )
    assert (
        eos_id == 0
        and text.startswith(unique_text)
        and "@" in text
        and email not in text
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_stages_handle_edge_case_rows_and_preserve_schema(
    spark, data_root, tmp_path, rows
):
    data_dir = write_tables(
        tmp_path, labels=pq.read_table(data_root / "sf0.001" / "labels.parquet")[:0]
    )
    docs_df = input_df = documents(spark, rows)
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = stage_table(stage(spark, docs_df, data_dir), name)
    assert set(collect_sorted_rows(docs_df, "doc_id")) == {row[:1] for row in rows}
    assert docs_df.where("piece = 0").count() == len(set(rows))
