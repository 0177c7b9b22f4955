"""Test reading and writing web archives. All pages are synthetic, and archive corruption is intentional."""

import base64
import gzip
import hashlib
import io
import json
import shutil
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.building import collect_sorted_rows
from tests.comparing import assert_tables_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    generate_text,
    run_sql,
    write_tables,
)
from tierlens.distributed.staging import stage_table
from tierlens.llm import queries, statements
from tierlens.llm.archives.reader import (
    find_packages,
    list_packages,
    read_index,
    read_records,
    resolve_revisits,
)
from tierlens.llm.archives.writer import write_packages
from tierlens.llm.archives.zip_directory import ArchiveError, read_directory

PAGES_SCHEMA = "page_id long, url string, html string, payload string"
FAKE_ARCHIVE_MARKERS = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\nPK\x05\x06"


def pages(spark, rows):
    return spark.createDataFrame([(*row, "extra") for row in rows], PAGES_SCHEMA)


def make_third_party_record(payload):
    digest = base64.b32encode(hashlib.sha1(payload).digest())
    header = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Payload-Digest:\r\n sha1:%s\r\nContent-Length: %d"
    return header % (digest, len(payload)) + b"\r\n\r\n" + payload + b"\r\n\r\n"


def make_third_party_package(records, compression=zipfile.ZIP_STORED):
    """Build a package as a third-party tool might, with a plain WARC file and a multi-member gzip index."""
    offsets = [sum(map(len, records[:i])) for i in range(len(records))]
    entries = [
        {"filename": "a.warc", "offset": str(start), "length": len(data)}
        for start, data in zip(offsets, records)
    ]
    index = b"".join(
        gzip.compress(f"key 2024 {json.dumps(entry)}\n".encode()) for entry in entries
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.writestr("indexes/index.cdx.gz", index)
        package.writestr("archive/a.warc", b"".join(records), compression)
    return buffer.getvalue()


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_members_written_by_zipfile(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    contents = {
        "empty": b"",
        "stored/é.warc": FAKE_ARCHIVE_MARKERS.encode(),
        "deflated": bytes(3_000_000) + b"end",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = b"PK\x05\x06" * 20
        for name, data in contents.items():
            package.writestr(
                name,
                data,
                zipfile.ZIP_DEFLATED if name == "deflated" else zipfile.ZIP_STORED,
            )
    assert (b"PK\x06\x06" in buffer.getvalue()) == zip64
    source = pa.BufferReader(buffer.getvalue())
    assert {
        member.name: b"".join(member.chunks(source))
        for member in read_directory(source)
    } == contents


@pytest.mark.parametrize("kept", [slice(0), slice(10), slice(-1), slice(40, None)])
def test_rejects_truncated_zip_file(kept):
    with pytest.raises(ArchiveError):
        read_directory(
            pa.BufferReader(
                make_third_party_package([make_third_party_record(b"x")])[kept]
            )
        )


def test_pages_round_trip_across_multiple_packages(spark, tmp_path, either_size):
    duplicate_text = "é" * 500
    long_text = generate_text(0, 400_000)
    rows = [
        (i, f"http://example.org/{i}", text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, FAKE_ARCHIVE_MARKERS])
    ]
    rows += [
        (20, "u", duplicate_text),
        (22, "u", duplicate_text),
        (22, "u", duplicate_text),
        (None, "u", duplicate_text),
        (30, "u", long_text),
    ]
    output_dir = f"{tmp_path}/with space"
    write_packages(
        pages(spark, [*rows, (40, None, "x"), (41, "a b\r\nc", "x")]),
        output_dir,
        package_bytes=700,
    )
    package_paths = list(tmp_path.glob("*/*.wacz"))
    assert len(package_paths) > 4 and all(
        zipfile.ZipFile(path).testzip() is None for path in package_paths
    )
    shutil.copy(
        package_paths[0], package_paths[0].with_name("left-by-a-lost-executor.wacz")
    )

    records = stage_table(
        read_records(read_index(list_packages(spark, output_dir))), "records"
    )
    actual = resolve_revisits(records).selectExpr(
        "page_id",
        "url",
        "string(coalesce(payload, original.payload))",
        "original.page_id AS original",
        "error",
    )
    expected = [
        (page_id, url, text or "", 22 if page_id in (20, None) else None, None)
        for page_id, url, text in rows
    ]
    expected += [
        (40, "about:blank", "x", None, None),
        (41, "a%20b%0D%0Ac", "x", None, None),
    ]
    assert collect_sorted_rows(actual) == sort_rows(expected)


def test_reads_only_requested_records(spark, tmp_path):
    rows = [(i, f"http://example.org/{i}", generate_text(i, 50)) for i in range(9)]
    write_packages(pages(spark, rows).coalesce(1), f"{tmp_path}/packages")
    index = read_index(list_packages(spark, f"{tmp_path}/packages"))
    filtered_index = stage_table(index.filter("url = 'http://example.org/4'"), "wanted")
    [(offset, length)], [path] = collect_sorted_rows(
        filtered_index, "offset", "length"
    ), tmp_path.glob("*/*.wacz")
    assert (
        gzip.decompress(zipfile.ZipFile(path).read("archive/data.warc.gz")).count(
            b"WARC/1.1\r\n"
        )
        == 9
    )
    path.write_bytes(bytes(offset) + path.read_bytes()[offset : offset + length])
    assert collect_sorted_rows(
        read_records(filtered_index), "page_id", "status", "payload"
    ) == [(4, 200, rows[4][2].encode())]


def test_reads_third_party_packages_and_reports_corruption(spark, tmp_path):
    valid = make_third_party_record(b"sound")
    corrupt = make_third_party_record(b"before").replace(b"before", b"after!")
    (tmp_path / "mixed.wacz").write_bytes(
        make_third_party_package([valid, corrupt, valid[:-9], b"junk"])
    )
    (tmp_path / "cut.zip").write_bytes(make_third_party_package([valid])[:-5])
    (tmp_path / "deflated.wacz").write_bytes(
        make_third_party_package([valid], zipfile.ZIP_DEFLATED)
    )
    records = read_records(read_index(find_packages(spark, str(tmp_path))))
    assert collect_sorted_rows(records, "error", "payload") == [
        ("ArchiveError: a.warc is not a stored member", None),
        ("ArchiveError: the payload does not have the stated digest", None),
        *[("ArchiveError: this is not a whole WARC record", None)] * 2,
        ("ArchiveError: this is not a whole ZIP file", None),
        (None, b"sound"),
    ]


def test_empty_input_returns_no_records(spark, data_root, tmp_path):
    data_dir = write_tables(
        tmp_path, pages=pq.read_table(data_root / "sf0.001" / "pages.parquet")[:0]
    )
    assert queries.archived_pages(spark, data_dir).count() == 0


def test_archived_pages_query_matches_reference_sql(spark, data_root, tmp_path):
    base_pages = pq.read_table(data_root / "sf0.001" / "pages.parquet")
    texts = [None, "", "x" * 999, "é" * 500, base_pages["html"][0].as_py()] * 3
    duplicates = pa.Table.from_pylist(
        [{"page_id": 1000 + i, "html": text} for i, text in enumerate(texts)],
        base_pages.schema,
    )
    data_dir = write_tables(tmp_path, pages=pa.concat_tables([base_pages, duplicates]))
    expected = run_sql(statements.ARCHIVED_PAGES_SQL, data_dir, "pages")
    assert "revisit" in expected["record_type"].to_pylist()
    assert_tables_equal(queries.archived_pages(spark, data_dir).toArrow(), expected)
