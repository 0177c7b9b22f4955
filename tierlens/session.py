"""Spark session tuning for these jobs. The settings affect speed and memory use, never results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_RUNTIME_CONFIG = {
    # Whole-stage codegen over all 96 player columns generates a method too large to JIT-compile,
    # which is several times slower than skipping it for just those operators.
    "spark.sql.codegen.maxFields": "50",
    # A replay has hundreds of columns, so use smaller batches that fit in the CPU cache.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Each Arrow batch has several off-heap copies, on both the JVM and Python sides.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Parquet estimates from earlier rows when a page will be full. When short values precede long ones, as with
    # packed chunks, pages grow to dozens of megabytes and the codecs retain off-heap buffers of that size.
    "parquet.page.size.check.estimate": "false",
    # Vectored reads of local files leave an off-heap buffer the size of the column chunk in each I/O thread.
    "parquet.hadoop.vectored.io.enabled": "false",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Apply top-N-per-group limits in each task before the shuffle, regardless of N.
    "spark.sql.optimizer.windowGroupLimitThreshold": str(2**31 - 1),
    # By default Spark launches one task per explicitly listed file just to get its size.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # The streams never evict keys, so store their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# These settings cannot be changed after the session starts.
_STARTUP_CONFIG = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Generated code for the nested replay schema is slow to compile, and much of it is reused across stages.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's tuning to a running session without overriding existing settings."""
    for key, value in _RUNTIME_CONFIG.items():
        aliases = [key] if key.startswith("spark.") else [key, f"spark.hadoop.{key}"]
        if all(spark.conf.get(alias, None) is None for alias in aliases):
            spark.conf.set(key, value)
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Override a session setting within the block and restore it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)
        if previous_value is not None:
            spark.conf.set(key, previous_value)


def get_spark(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a tuned session. Master, memory and directory settings are left to `spark-submit`."""
    builder = SparkSession.builder.appName("tierlens")
    return configure_session(
        builder.config(map={**_STARTUP_CONFIG, **(settings or {})}).getOrCreate()
    )
