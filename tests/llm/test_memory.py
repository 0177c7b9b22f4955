"""Tests that a task's off-heap memory overhead stays low regardless of file size and word cache size."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tierlens.llm.packing.sequences import pack_pieces
from tierlens.llm.tokens.word_cache import WordCache
from tierlens.session import configure_session

VECTORED_READS_CONF = "parquet.hadoop.vectored.io.enabled"

# Tracks Arrow allocations. Defined at module level because the pool must outlive the buffers it allocates.
TRACKING_MEMORY_POOL = pa.proxy_memory_pool(pa.default_memory_pool())


def read_page_sizes(spark, file_path):
    apache = spark._jvm.org.apache
    reader = apache.parquet.hadoop.ParquetFileReader.open(
        spark._jsc.hadoopConfiguration(), apache.hadoop.fs.Path(str(file_path))
    )
    while (row_group := reader.readNextRowGroup()) is not None:
        for column in reader.getFileMetaData().getSchema().getColumns():
            yield from (
                page.getUncompressedSize()
                for page in iter(row_group.getPageReader(column).readPage, None)
            )
    reader.close()


def direct_buffer_bytes(spark):
    metric = getattr(
        getattr(spark._jvm.org.apache.spark.metrics, "DirectPoolMemory$"), "MODULE$"
    )
    return metric.getMetricValue(None)


@pytest.fixture
def counting_pool():
    original_pool = pa.default_memory_pool()
    pa.set_memory_pool(TRACKING_MEMORY_POOL)
    yield TRACKING_MEMORY_POOL
    pa.set_memory_pool(original_pool)


def test_mixed_length_pieces_are_written_in_small_parquet_pages(spark, tmp_path):
    lengths_df = spark.range(3000).selectExpr("id", "if(id < 500, 2L, 2048L) AS length")
    pieces_df = lengths_df.selectExpr(
        "*", "binary(repeat(lpad(id, 4, '0'), length)) AS ids"
    )
    pack_pieces(pieces_df, pools=1).write.parquet(str(tmp_path / "packed"))
    page_sizes = [
        size
        for file_path in tmp_path.glob("packed/part-*")
        for size in read_page_sizes(spark, file_path)
    ]
    assert sum(page_sizes) > 16 * 2**20 and max(page_sizes) < 2 * 2**20


def test_reading_large_column_retains_no_off_heap_copy(spark, tmp_path):
    rng = np.random.default_rng(0)
    path = str(tmp_path / "large.parquet")
    pq.write_table(
        pa.table({"ids": [rng.bytes(1024) for _ in range(2**16)]}),
        path,
        compression="none",
    )
    baseline_bytes = direct_buffer_bytes(spark)
    assert (
        spark.read.parquet(path).selectExpr("sum(length(ids))").first()[0] == 64 * 2**20
    )
    assert direct_buffer_bytes(spark) - baseline_bytes < 16 * 2**20


@pytest.mark.parametrize(
    "name", [VECTORED_READS_CONF, f"spark.hadoop.{VECTORED_READS_CONF}"]
)
def test_configure_session_respects_explicit_vectored_reads_setting(spark, name):
    session = spark.newSession()
    session.conf.set(name, "true")
    assert configure_session(session).conf.get(VECTORED_READS_CONF, "true") == "true"


def test_replace_private_values_configures_session(spark, tmp_path):
    session = spark.newSession()
    docs_df = session.sql("SELECT 1L AS doc_id, 'plain words' AS text")
    corpus_pipeline.replace_private_values(session, docs_df, str(tmp_path))
    assert session.conf.get(VECTORED_READS_CONF, None) == "false"


def test_word_cache_grows_without_doubling_peak_memory(counting_pool):
    encoded_words = []

    def encode(words):
        encoded_words.extend(words)
        return pa.array(map(int, words), pa.int64())

    cache = WordCache(encode, np.ones((256, 256), bool))
    for start in range(0, 500_000, 10_000):
        numbers = [*range(start, start + 10_000), *range(start, 0, -997)]
        values, _ = cache.lookup(
            pa.array(["".join(f" {number:020}" for number in numbers)])
        )
        assert values.to_pylist() == numbers
    assert len(encoded_words) == 500_000
    assert counting_pool.max_memory() < 1.5 * counting_pool.bytes_allocated()
