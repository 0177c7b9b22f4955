"""Queries that apply the operators to full tables in a data directory. Each takes `(spark, data_dir)`.

Tokenizer files are loaded from the directory set in the TOKENIZER_DIR environment variable.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.distributed.staging import new_scratch_path, stage_table
from tierlens.llm.alignment.agreement import count_links
from tierlens.llm.alignment.links import align_documents
from tierlens.llm.archives.reader import (
    list_packages,
    read_index,
    read_records,
    resolve_revisits,
)
from tierlens.llm.archives.writer import write_packages
from tierlens.llm.dedup.near_duplicates import DedupSettings, find_near_duplicates
from tierlens.llm.packing.retrieval import pack_by_retrieval
from tierlens.llm.packing.sequences import (
    split_into_pieces,
    pack_pieces,
    compute_pool_count,
)
from tierlens.llm.privacy.replacement import SECRET_CONF_KEY, replace_personal_data
from tierlens.llm.quality.classifier import THRESHOLD, quality_score, train_classifier
from tierlens.llm.search.top_k import build_index, quantise, search_top_k
from tierlens.llm.sharding import assign_shards
from tierlens.llm.tokens.files import resolve_tokenizer_path
from tierlens.llm.tokens.piece_codec import encode_documents
from tierlens.sources.tables import Tables

log = logging.getLogger(__name__)

PACKING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"

_NUM_SHARDS = 40
_RECORD_OVERHEAD_BYTES = 16


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and token ID checksum."""
    tables = Tables(spark, data_dir)
    pieces = split_into_pieces(
        tables.spread("documents"), resolve_tokenizer_path(PACKING_TOKENIZER)
    )
    checksummed = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(checksummed, compute_pool_count(tables["documents"]))


def retrieval_packs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack lexically related documents into 4096-token windows and return each piece's position."""
    pieces = pack_by_retrieval(
        Tables(spark, data_dir)["documents"],
        resolve_tokenizer_path(WORD_TOKENIZER),
        end_id=2,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and report the corpus frequency of its links."""
    documents = Tables(spark, data_dir).spread("documents")
    aligned = align_documents(
        documents,
        resolve_tokenizer_path(PACKING_TOKENIZER),
        resolve_tokenizer_path(PIECE_MODEL),
    )
    size_columns = {
        "n_a": "ids_a",
        "n_b": "ids_b",
        "n_groups": "group_ends_a",
        "n_links": "links_a",
    }
    with_stats = aligned.withColumns(
        {
            **{
                name: F.size(column).cast("long")
                for name, column in size_columns.items()
            },
            "groups_sha256": F.when(
                F.col("grouped_ids") != "", F.sha2("grouped_ids", 256)
            ).otherwise(""),
        }
    )
    link_counts = count_links(
        with_stats.drop("group_ends_a", "group_ends_b", "grouped_ids")
    )
    return link_counts.agreement().select(
        "doc_id", *size_columns, "n_best", "count_sum", "groups_sha256"
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by integer inner product for every 50th embedding, excluding itself."""
    vectors = quantise(Tables(spark, data_dir)["embeddings"])
    return search_top_k(build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (80% overlap of two-word shingles) and whether it is kept."""
    return find_near_duplicates(
        Tables(spark, data_dir)["documents"], DedupSettings(shingle_words=2)
    )


def held_out() -> Column:
    """Return a predicate for the 20% of documents held out from training. Null IDs are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction from a classifier trained without the held-out labels."""
    tables = Tables(spark, data_dir)
    documents = tables.spread("documents")
    score = quality_score(
        "text", train_classifier(documents, tables["labels"].filter(~held_out()))
    )
    scored = documents.select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece IDs, with cross-library parity and round-trip checks."""
    documents = Tables(spark, data_dir).spread("documents").select("doc_id", "text")
    return encode_documents(documents, resolve_tokenizer_path(PIECE_MODEL)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        "parity",
        "round_trip",
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot among 40 shards of equal row count, by language, source and size."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    metadata = Tables(spark, data_dir)["documents"].select(
        "doc_id",
        "lang",
        "source",
        (F.length(content).cast("long") + _RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    metadata = stage_table(metadata, "metadata")
    return assign_shards(
        metadata, ["lang", "source", "size"], _NUM_SHARDS, ["doc_id", "text_crc32"]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the secret from the session config, falling back to an insecure default meant only for testing."""
    if not (key := spark.conf.get(SECRET_CONF_KEY, None)):
        log.warning(
            "%s is not set, so anyone can test guesses against these surrogates",
            SECRET_CONF_KEY,
        )
    return key or "public trial key"


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates and report which PII types were replaced."""
    documents = Tables(spark, data_dir).spread("documents").select("doc_id", "text")
    replaced = replace_personal_data(
        documents, get_surrogate_key(spark), report="kinds"
    )
    return replaced.withColumn("n_replaced", F.size("kinds").cast("long"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the packages back, and return each page's record and resolved payload metadata."""
    output_dir = new_scratch_path(spark, "packages")
    write_packages(Tables(spark, data_dir)["pages"], output_dir)
    records = read_records(read_index(list_packages(spark, output_dir))).select(
        "record_id",
        "refers_to",
        "page_id",
        F.when(F.col("error").isNull(), F.col("record_type"))
        .otherwise(F.raise_error(F.col("error")))
        .alias("type"),
        "payload_digest",
        F.length("payload").cast("long").alias("payload_bytes"),
    )
    return resolve_revisits(
        stage_table(records, "records"), ["page_id", "payload_bytes"]
    ).select(
        "page_id",
        F.coalesce("payload_bytes", "original.payload_bytes").alias("payload_bytes"),
        "payload_digest",
        F.col("type").alias("record_type"),
        F.col("original.page_id").alias("refers_to"),
    )
