"""Read WARC records from ZIP packages using range reads, without extracting the packages.

`read_index` lists the records from each package's index. Filter that DataFrame, and `read_records`
fetches only the remaining records. Corrupt packages and records produce rows with an `error` instead of
being dropped; storage errors are raised so that Spark retries the task.
"""

import json
import posixpath
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tierlens.distributed.joins import prepare_join_side
from tierlens.llm.archives.records import Record, parse_record
from tierlens.llm.archives.storage import resolve_filesystem
from tierlens.llm.archives.writer import MANIFEST_SCHEMA
from tierlens.llm.archives.zip_directory import (
    GZIP,
    STORED,
    ArchiveError,
    ZipMember,
    inflate,
    read_directory,
    read_range,
)
from tierlens.llm.support.skew import salted_lookup
from tierlens.sources import folders

# The size of the package split that one task reads, and the largest gap allowed within a coalesced read.
SPAN_BYTES = 4 * 2**20
_MAX_GAP_BYTES = 2**15

_ENTRY_BATCH_SIZE = 10_000
_CORRUPTION_ERRORS = (ValueError, KeyError, TypeError, zlib.error)
_LOCATION_FIELDS = {"path": pa.string(), "offset": pa.int64(), "length": pa.int64()}
_ENTRY_SCHEMA = pa.schema(
    _LOCATION_FIELDS | dict.fromkeys(["url", "timestamp", "mime", "error"], pa.string())
)
_RECORD_SCHEMA = pa.schema(
    _LOCATION_FIELDS
    | dict.fromkeys(Record._fields, pa.string())
    | {
        "page_id": pa.int64(),
        "status": pa.int32(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `path` of each package in the manifest written by `write_packages`."""
    manifest_df = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    return manifest_df.select(
        F.concat(F.lit(f"{folders.qualify_path(spark, folder)}/"), "name").alias("path")
    )


def find_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path` of each .wacz or .zip file in a folder written by another tool."""
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.{wacz,zip}", recursiveFileLookup=True
    )
    return files_df.select("path")


def _to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([list(column) for column in zip(*rows)], schema=schema)


def _make_error_row(
    error: Exception, num_null_fields: int = len(_ENTRY_SCHEMA) - 2
) -> tuple:
    return *[None] * num_null_fields, f"{type(error).__name__}: {error}"


def _read_index_lines(
    source: pa.NativeFile, indexes: list[ZipMember]
) -> Iterator[bytes]:
    for index in indexes:
        chunks, remainder = index.chunks(source), b""
        for chunk in inflate(chunks, GZIP) if index.name.endswith(".gz") else chunks:
            *lines, remainder = (remainder + chunk).split(b"\n")
            yield from lines
        yield remainder


def _parse_index_entry(line: bytes, warc_ranges: dict[str, range]) -> tuple:
    try:
        _, timestamp, fields_json = line.decode().split(" ", 2)
        fields = json.loads(fields_json)
        name = posixpath.basename(fields["filename"])
        offset = int(fields["offset"])
        length = int(fields["length"])
        if name not in warc_ranges:
            raise ArchiveError(f"{name} is not a stored member")
        if min(offset, length) < 0 or offset + length > len(warc_ranges[name]):
            raise ArchiveError(f"{length} bytes at {offset} lie outside {name}")
    except _CORRUPTION_ERRORS as error:
        return _make_error_row(error)
    url, mime = (str(fields[key]) if key in fields else None for key in ("url", "mime"))
    return warc_ranges[name].start + offset, length, url, timestamp, mime, None


def _filter_by_suffix(members: list[ZipMember], *suffixes: str) -> list[ZipMember]:
    return [
        member
        for member in members
        if member.name.removesuffix(".gz").endswith(suffixes)
    ]


def _read_package_entries(source: pa.NativeFile) -> Iterator[tuple]:
    try:
        members = read_directory(source)
        stored_warcs = (
            member
            for member in _filter_by_suffix(members, ".warc")
            if member.method == STORED
        )
        warc_ranges = {
            posixpath.basename(member.name): member.extent(source)
            for member in stored_warcs
        }
        indexes = _filter_by_suffix(members, ".cdx", ".cdxj")
        if not indexes:
            raise ArchiveError("the package has no index")
        for line in _read_index_lines(source, indexes):
            if line.strip() and not line.startswith(b"!"):
                yield _parse_index_entry(line, warc_ranges)
    except _CORRUPTION_ERRORS as error:
        yield _make_error_row(error)


def _read_index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch["path"].to_pylist():
            fs, fs_path = resolve_filesystem(path)
            with fs.open_input_file(fs_path) as source:
                entries = ((path, *entry) for entry in _read_package_entries(source))
                while rows := list(islice(entries, _ENTRY_BATCH_SIZE)):
                    yield _to_record_batch(rows, _ENTRY_SCHEMA)


def _num_read_partitions(df: DataFrame) -> int:
    """Return an explicit partition count to prevent AQE coalescing: rows are tiny but represent megabytes of I/O."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def read_index(packages_df: DataFrame) -> DataFrame:
    """Return `(path, offset, length, url, timestamp, mime, error)` for each record of each distinct `path`.

    `offset` is relative to the start of the package. Indexes are CDXJ members: plain, deflated or gzipped.
    """
    paths_df = (
        packages_df.select("path")
        .dropna()
        .repartition(_num_read_partitions(packages_df), "path")
        .distinct()
    )
    return paths_df.mapInArrow(_read_index_batches, from_arrow_schema(_ENTRY_SCHEMA))


def _coalesce_reads(entries: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Group nearby `(path, offset, length)` entries into single range reads. The input must be sorted by offset."""
    group: list[tuple] = []
    start = end = 0
    for path, offset, length in entries:
        if group and (offset - start > SPAN_BYTES or offset - end > _MAX_GAP_BYTES):
            yield group
            group = []
        start = start if group else offset
        end = offset + length
        group.append((path, offset, length))
    yield group


def _fetch_records(source: pa.NativeFile, entries: list[tuple]) -> Iterator[tuple]:
    _, start, _ = entries[0]
    data = read_range(
        source, start, max(offset + length for _, offset, length in entries) - start
    )
    for path, offset, length in entries:
        try:
            yield path, offset, length, *parse_record(
                data[offset - start : offset - start + length]
            ), None
        except _CORRUPTION_ERRORS as error:
            yield path, offset, length, *_make_error_row(error, len(Record._fields))


def _read_record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        error_rows = batch.filter(batch["error"].is_valid())
        if len(error_rows):
            yield pa.RecordBatch.from_pylist(error_rows.to_pylist(), _RECORD_SCHEMA)
        location_columns = (
            batch.filter(batch["error"].is_null())
            .select(list(_LOCATION_FIELDS))
            .to_pydict()
            .values()
        )
        for path, entries in groupby(zip(*location_columns), itemgetter(0)):
            fs, fs_path = resolve_filesystem(path)
            with fs.open_input_file(fs_path) as source:
                for group in _coalesce_reads(entries):
                    yield _to_record_batch(
                        list(_fetch_records(source, group)), _RECORD_SCHEMA
                    )


def read_records(entries_df: DataFrame) -> DataFrame:
    """Fetch the record for each row of `read_index`, returning its location, the `Record` fields and `error`.

    Entries are partitioned by path and offset range, so large packages are read in parallel.
    """
    return (
        entries_df.select(*_LOCATION_FIELDS, "error")
        .repartition(
            _num_read_partitions(entries_df), "path", F.expr(f"offset div {SPAN_BYTES}")
        )
        .sortWithinPartitions("path", "offset")
        .mapInArrow(_read_record_batches, from_arrow_schema(_RECORD_SCHEMA))
    )


def resolve_revisits(
    records_df: DataFrame, columns: Sequence[str] = ("page_id", "payload")
) -> DataFrame:
    """Add an `original` struct with the `columns` of the record that each revisit refers to, or null for other records.

    `records_df` is scanned several times, so pass a materialized table.
    """
    referenced_ids = prepare_join_side(
        records_df.select(F.col("refers_to").alias("record_id")).dropna().distinct()
    )
    originals_df = referenced_ids.prefilter(records_df, ["record_id"]).select(
        F.col("record_id").alias("refers_to"), F.struct(*columns).alias("original")
    )
    deduplicated_df = originals_df.dropDuplicates(["refers_to"])
    return salted_lookup(
        records_df.drop("original"), deduplicated_df, ["refers_to"], ["record_id"]
    )
