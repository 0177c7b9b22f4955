"""Convert raw documents into packed training sequences in four stages.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER --conf spark.tierlens.surrogateSecret=KEY \\
        corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory. Its output is written to
Parquet and read back as the next stage's `docs`, so losing an executor recomputes only part of one stage.
Stages apply the library's tuning defaults unless the session overrides them, which keeps Arrow batches small.
A stage's temporary data is cleaned up as soon as its output is written.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.distributed.staging import new_scratch_path, scratch_scope, write_and_read
from tierlens.llm.dedup.near_duplicates import drop_near_duplicates
from tierlens.llm.packing.sequences import pack_documents
from tierlens.llm.privacy.replacement import replace_personal_data
from tierlens.llm.quality.classifier import filter_by_quality, train_classifier
from tierlens.llm.queries import PACKING_TOKENIZER, held_out, get_surrogate_key
from tierlens.llm.tokens.files import resolve_tokenizer_path
from tierlens.session import get_spark, configure_session
from tierlens.sources.tables import Tables


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the `labels` table in `sf_dir`.

    If there are no labels, all rows are kept. Null texts are scored as empty strings, and duplicate rows
    get the same prediction. All columns are preserved, and empty input produces empty output.
    """
    labels = Tables(configure_session(spark), sf_dir)["labels"].filter(~held_out())
    return filter_by_quality(docs, train_classifier(docs, labels))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping one row with the lowest `doc_id` per cluster.

    Documents are near-duplicates if their five-word shingles overlap by at least 80%. Null and blank texts
    are never clustered and are always kept. All columns are preserved, and empty input produces empty output.
    """
    configure_session(spark)
    return drop_near_duplicates(docs)


def replace_private_values(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personally identifiable information (PII) with surrogate values.

    All rows and columns are preserved, including null texts. Empty input produces empty output.
    """
    configure_session(spark)
    return replace_personal_data(docs, get_surrogate_key(spark))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into 2048-token sequences.

    Returns one row per piece of each input row, with its token ids and its position in the sequence.
    Null or empty text yields only the end-of-text token. Input columns other than `doc_id` and `text` are
    ignored. Empty input produces empty output.
    """
    configure_session(spark)
    packed = pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER)).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("pii", replace_private_values),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output."""
    staging_dir = new_scratch_path(spark, "pipeline")
    docs = Tables(spark, sf_dir).spread("documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = write_and_read(stage(spark, docs, sf_dir), f"{staging_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    with scratch_scope(spark := get_spark()):
        run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
