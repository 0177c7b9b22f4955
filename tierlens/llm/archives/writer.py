"""Write pages as ZIP packages in the WACZ layout: a stored WARC file and its CDXJ index."""

import hashlib
import json
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlens.llm.archives.records import Record, format_record
from tierlens.llm.archives.storage import resolve_filesystem
from tierlens.llm.archives.zip_directory import GZIP
from tierlens.llm.support.skew import salted_lookup
from tierlens.sources import folders

MIN_REVISIT_BYTES = 1000
PACKAGE_BYTES = 2**30
MANIFEST_SCHEMA = "name string, records long, bytes long"

_MAX_PACKAGE_RECORDS = 200_000
_WARC_NAME = "data.warc.gz"
_ROW_BATCH_SIZE = 256
_INVALID_URL_CHARS = re.compile(r"[\s\x00-\x1f\x7f]")
_URL_PARTS_PATTERN = re.compile(r"(?:\w+://)?(?:www\.)?([^/?#]*)([^#]*)")


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return `(page_id, url, record_id, refers_to, payload_digest, payload)`, with a null payload for revisits.

    Duplicate payloads are detected by digest, so payloads are not shuffled as long as the table of
    duplicates can be broadcast. Otherwise the join is salted to spread hot keys across tasks.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    record_hash = F.md5(
        F.concat_ws(" ", F.col("page_id").cast("string"), "content", "url")
    )
    record_id = F.regexp_replace(
        record_hash, "(.{8})(.{4})(.{4})(.{4})(.{12})", "<urn:uuid:$1-$2-$3-$4-$5>"
    )
    records = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    ).withColumn("record_id", record_id)
    canonical_records = (
        records.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "record_id"))["record_id"].alias("keeper"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
    )
    refers_to = F.nullif(F.col("keeper"), F.col("record_id"))
    return salted_lookup(records, canonical_records, ["content"], ["record_id"]).select(
        "page_id",
        "url",
        "record_id",
        refers_to.alias("refers_to"),
        F.sha1("payload").alias("payload_digest"),
        F.when(refers_to.isNull(), F.col("payload")).alias("payload"),
    )


def _iter_records(batches: Iterator[pa.RecordBatch], date: str) -> Iterator[Record]:
    common_fields = {
        "date": date,
        "status": 200,
        "content_type": "text/html; charset=utf-8",
    }
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            for row in batch[start : start + _ROW_BATCH_SIZE].to_pylist():
                row["url"] = _INVALID_URL_CHARS.sub(
                    lambda match: quote(match[0]), row["url"] or "about:blank"
                )
                yield Record(
                    record_type="revisit" if row["refers_to"] else "response",
                    **common_fields,
                    **row,
                )


def _format_index_line(record: Record, timestamp: str, offset: int, length: int) -> str:
    host, path = _URL_PARTS_PATTERN.match(record.url.lower()).groups()
    fields = {
        "url": record.url,
        "mime": "warc/revisit" if record.refers_to else "text/html",
        "status": record.status,
        "digest": f"sha1:{record.payload_digest}",
        "filename": _WARC_NAME,
        "offset": offset,
        "length": length,
    }
    return f"{','.join(reversed(host.split('.')))}){path or '/'} {timestamp} {json.dumps(fields)}\n"


def _write_package(
    sink: pa.NativeFile,
    records: Iterator[Record],
    timestamp: str,
    max_bytes: int,
    level: int,
) -> int:
    """Write records until the iterator is exhausted or the package is full, and return the record count."""
    index_lines = []
    offset = 0
    warc_hash = hashlib.sha256()
    with zipfile.ZipFile(sink, "w") as package:
        with package.open(f"archive/{_WARC_NAME}", "w", force_zip64=True) as warc:
            for record in records:
                data = zlib.compress(format_record(record), level, GZIP)
                warc.write(data)
                warc_hash.update(data)
                index_lines.append(
                    _format_index_line(record, timestamp, offset, len(data))
                )
                offset += len(data)
                if offset >= max_bytes or len(index_lines) >= _MAX_PACKAGE_RECORDS:
                    break
        index = "".join(sorted(index_lines)).encode()
        package.writestr("indexes/index.cdxj", index, zipfile.ZIP_DEFLATED, level)
        resources = [
            {
                "path": member.filename,
                "bytes": member.file_size,
                "hash": f"sha256:{digest.hexdigest()}",
            }
            for member, digest in zip(
                package.infolist(), (warc_hash, hashlib.sha256(index))
            )
        ]
        package.writestr(
            "datapackage.json",
            json.dumps({"profile": "data-package", "resources": resources}),
        )
    return len(index_lines)


def write_packages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    package_bytes: int = PACKAGE_BYTES,
    level: int = 1,
) -> None:
    """Write one record per `(page_id, url, html)` row to packages in a new `folder` on shared storage.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the largest `page_id` is written
    as the response and the others as revisits. Each task attempt writes its own files, and the manifest
    lists only those from successful attempts, so retries after executor loss do not add duplicates.

    A null `html` is written as an empty payload. A null or empty `url` becomes about:blank, and whitespace
    in URLs is percent-encoded. A null `page_id` stays null and sorts lowest. Duplicate rows are all written
    and share one record id. Empty input produces no packages. Other columns are ignored.
    """
    spark = pages.sparkSession
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    date = f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{capture_time:%Y%m%d%H%M%S}"
    folders.create(spark, folder)
    output_dir = folders.qualify_path(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = _iter_records(batches, date)
        for first_record in records:
            name = f"{uuid.uuid4().hex}.wacz"
            filesystem, path = resolve_filesystem(f"{output_dir}/{name}")
            with filesystem.open_output_stream(
                path, compression=None, buffer_size=2**20
            ) as sink:
                count = _write_package(
                    sink,
                    chain([first_record], records),
                    timestamp,
                    package_bytes,
                    level,
                )
                size = sink.tell()
            yield pa.record_batch({"name": [name], "records": [count], "bytes": [size]})

    _plan_records(pages, min_revisit_bytes).mapInArrow(
        write_partition, MANIFEST_SCHEMA
    ).write.parquet(f"{folder}/manifest")
