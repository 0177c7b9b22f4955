"""Locate ZIP members from the central directory using only range reads (PKWARE APPNOTE 6.3)."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8
RAW_DEFLATE = -zlib.MAX_WBITS
GZIP = 16 + zlib.MAX_WBITS

# Signature and struct format of each ZIP record. Unused fields are skipped as padding.
_EOCD = (
    b"PK\x05\x06",
    "<4xH6xIIH",
)  # disk, directory size, directory offset, comment length
_ZIP64_EOCD_LOCATOR = b"PK\x06\x07", "<8xQ4x"  # offset of the ZIP64 EOCD record
_ZIP64_EOCD = b"PK\x06\x06", "<16xI20xQQ"  # disk, directory size, directory offset
_CENTRAL_HEADER = (
    b"PK\x01\x02",
    "<8xHH4xIIIHHH8xI",
)  # flags, method, CRC, two sizes, three lengths, header offset
_LOCAL_HEADER = b"PK\x03\x04", "<26xHH"  # name length, extra field length

_ZIP64_FIELD, _SEE_ZIP64 = 0x0001, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 1 << 0, 1 << 11
_MAX_COMMENT_BYTES = 0xFFFF
_CHUNK_BYTES = 2**20


class ArchiveError(ValueError):
    """Raised when an archive is malformed or unsupported."""


def read_range(source: pa.NativeFile, offset: int, length: int) -> bytes:
    if min(offset, length) < 0 or offset + length > source.size():
        raise ArchiveError(f"{length} bytes at {offset} lie outside the file")
    return source.read_at(length, offset)


def _size(record_spec: tuple[bytes, str]) -> int:
    return struct.calcsize(record_spec[1])


def _unpack_record(
    record_spec: tuple[bytes, str], data: bytes, offset: int = 0
) -> tuple[int, ...]:
    signature, layout = record_spec
    if not data.startswith(signature, offset) or offset + _size(record_spec) > len(
        data
    ):
        raise ArchiveError(f"a ZIP record {signature.hex()} is missing")
    return struct.unpack_from(layout, data, offset)


def inflate(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams into chunks of bounded size."""
    decompressor = zlib.decompressobj(window_bits)
    for data in chunks:
        while data:
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(data, _CHUNK_BYTES)
            data = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    yield decompressor.flush()
    if not decompressor.eof:
        raise ArchiveError("compressed data is cut off")


@dataclass(frozen=True)
class ZipMember:
    name: str
    flags: int
    method: int
    crc: int
    stored_bytes: int
    header_offset: int

    def extent(self, source: pa.NativeFile) -> range:
        """Return the byte range of the member's data, which requires reading its local header."""
        if self.flags & _ENCRYPTED or self.method not in (STORED, DEFLATED):
            raise ArchiveError(
                f"{self.name} is encrypted or compressed by an unknown method"
            )
        header = read_range(source, self.header_offset, _size(_LOCAL_HEADER))
        start = (
            self.header_offset
            + len(header)
            + sum(_unpack_record(_LOCAL_HEADER, header))
        )
        if start + self.stored_bytes > source.size():
            raise ArchiveError(f"{self.name} reaches past the end of the file")
        return range(start, start + self.stored_bytes)

    def chunks(self, source: pa.NativeFile) -> Iterator[bytes]:
        """Yield the member's uncompressed content in chunks, then verify its CRC."""
        extent, crc = self.extent(source), 0
        raw_chunks = (
            read_range(source, pos, min(_CHUNK_BYTES, extent.stop - pos))
            for pos in extent[::_CHUNK_BYTES]
        )
        for chunk in (
            raw_chunks if self.method == STORED else inflate(raw_chunks, RAW_DEFLATE)
        ):
            crc = zlib.crc32(chunk, crc)
            yield chunk
        if crc != self.crc:
            raise ArchiveError(f"{self.name} fails its checksum")


def _locate_directory(source: pa.NativeFile) -> tuple[int, int]:
    """Return the offset and size of the central directory."""
    start = max(
        0,
        source.size() - _size(_ZIP64_EOCD_LOCATOR) - _size(_EOCD) - _MAX_COMMENT_BYTES,
    )
    tail = read_range(source, start, source.size() - start)
    # The signature can also appear inside a comment. The real EOCD record is the one whose comment ends at EOF.
    pos = len(tail) - _size(_EOCD) + 1
    while pos > 0 and (pos := tail.rfind(_EOCD[0], 0, pos + len(_EOCD[0]) - 1)) >= 0:
        disk, size, offset, comment_len = _unpack_record(_EOCD, tail, pos)
        if pos + _size(_EOCD) + comment_len != len(tail):
            continue
        if (locator := pos - _size(_ZIP64_EOCD_LOCATOR)) >= 0 and tail.startswith(
            _ZIP64_EOCD_LOCATOR[0], locator
        ):
            (eocd64_pos,) = _unpack_record(_ZIP64_EOCD_LOCATOR, tail, locator)
            disk, size, offset = _unpack_record(
                _ZIP64_EOCD, read_range(source, eocd64_pos, _size(_ZIP64_EOCD))
            )
        if disk:
            raise ArchiveError("the ZIP file spans several disks")
        return offset, size
    raise ArchiveError("this is not a whole ZIP file")


def _apply_zip64_extra(values: Iterable[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with their 64-bit values from the ZIP64 extra field."""
    zip64_data, pos = b"", 0
    while pos + 4 <= len(extra):
        tag, length = struct.unpack_from("<HH", extra, pos)
        pos += 4 + length
        if tag == _ZIP64_FIELD:
            zip64_data = extra[pos - length : pos]
    resolved = []
    for value in values:
        if value == _SEE_ZIP64:
            if len(zip64_data) < 8:
                raise ArchiveError("a ZIP64 field is missing")
            value = int.from_bytes(zip64_data[:8], "little")
            zip64_data = zip64_data[8:]
        resolved.append(value)
    return resolved


def read_directory(source: pa.NativeFile) -> list[ZipMember]:
    """Return the members listed in the central directory."""
    directory = read_range(source, *_locate_directory(source))
    members, pos = [], 0
    while pos < len(directory):
        flags, method, crc, stored_bytes, size, *lengths, offset = _unpack_record(
            _CENTRAL_HEADER, directory, pos
        )
        name_len, extra_len, comment_len = lengths
        name_pos = pos + _size(_CENTRAL_HEADER)
        extra_pos = name_pos + name_len
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        _, stored_bytes, offset = _apply_zip64_extra(
            (size, stored_bytes, offset), directory[extra_pos : extra_pos + extra_len]
        )
        members.append(ZipMember(name, flags, method, crc, stored_bytes, offset))
        pos = extra_pos + extra_len + comment_len
    return members
