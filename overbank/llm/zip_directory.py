"""Executor-side helpers to list ZIP members from the central directory using only range reads."""

import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa


@dataclass(frozen=True)
class _RecordLayout:
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def unpack(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if not data.startswith(self.signature, offset) or offset + self.size > len(
            data
        ):
            raise ValueError(f"the ZIP record {self.signature!r} is damaged")
        return struct.unpack_from(self.layout, data, offset)


# Record signatures and fixed-size fields from the ZIP specification. Unused fields are skipped as padding.
_END_OF_DIRECTORY = _RecordLayout(b"PK\x05\x06", "<4x 6xHIIH")
_ZIP64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<4x 4xQ4x")
_ZIP64_END_OF_DIRECTORY = _RecordLayout(b"PK\x06\x06", "<4x 28xQQQ")
_DIRECTORY_ENTRY = _RecordLayout(b"PK\x01\x02", "<4x 4xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<4x 22xHH")
_ZIP64_EXTRA_TAG = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_UTF8_FLAG = 0x800
_MAX_COMMENT_BYTES = 0xFFFF

STORED, DEFLATED = 0, 8


@dataclass(frozen=True)
class ZipMember:
    """A ZIP member and the byte range of its raw, possibly compressed data in the archive."""

    name: str
    method: int
    offset: int
    length: int


def members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield every member. Raises ``ValueError`` if the file is not a ZIP archive or is truncated."""
    entry_count, directory_size, directory_offset = _locate_central_directory(file)
    directory = read_range(file, directory_offset, directory_size)
    pos = 0
    for _ in range(entry_count):
        (
            flags,
            method,
            compressed_size,
            uncompressed_size,
            *field_sizes,
            header_offset,
        ) = _DIRECTORY_ENTRY.unpack(directory, pos)
        name_offset = pos + _DIRECTORY_ENTRY.size
        extra_offset = name_offset + field_sizes[0]
        pos = name_offset + sum(field_sizes)
        extra = directory[extra_offset : extra_offset + field_sizes[1]]
        _, compressed_size, header_offset = _resolve_zip64_values(
            [uncompressed_size, compressed_size, header_offset], extra
        )
        # The local header has its own name and extra field, whose lengths can differ from the directory entry's.
        header = read_range(file, header_offset, _LOCAL_HEADER.size)
        data_offset = header_offset + len(header) + sum(_LOCAL_HEADER.unpack(header))
        name = directory[name_offset:extra_offset].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        yield ZipMember(name, method, data_offset, compressed_size)


def read_range(file: pa.NativeFile, offset: int, length: int) -> bytes:
    if not 0 <= offset <= offset + length <= file.size():
        raise ValueError(f"{length} bytes at {offset} lie outside the file")
    return file.read_at(length, offset)


def _locate_central_directory(file: pa.NativeFile) -> Sequence[int]:
    """Return the central directory's entry count, size and offset, using the ZIP64 record if present."""
    tail_size = min(
        file.size(), _ZIP64_LOCATOR.size + _END_OF_DIRECTORY.size + _MAX_COMMENT_BYTES
    )
    tail = read_range(file, file.size() - tail_size, tail_size)
    pos = max(0, len(tail) - _END_OF_DIRECTORY.size + 1)
    # The signature can also appear inside a comment. The real record's comment ends exactly at EOF.
    while (pos := tail.rfind(_END_OF_DIRECTORY.signature, 0, pos + 3)) >= 0:
        *directory_info, comment_size = _END_OF_DIRECTORY.unpack(tail, pos)
        if pos + _END_OF_DIRECTORY.size + comment_size != len(tail):
            continue
        if pos < _ZIP64_LOCATOR.size or not tail.startswith(
            _ZIP64_LOCATOR.signature, pos - _ZIP64_LOCATOR.size
        ):
            return directory_info
        (record_offset,) = _ZIP64_LOCATOR.unpack(tail, pos - _ZIP64_LOCATOR.size)
        return _ZIP64_END_OF_DIRECTORY.unpack(
            read_range(file, record_offset, _ZIP64_END_OF_DIRECTORY.size)
        )
    raise ValueError("no ZIP directory at the end of the file")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those in the ZIP64 extra field."""
    zip64_values, pos = [], 0
    while pos + 4 <= len(extra):
        tag, size = struct.unpack_from("<HH", extra, pos)
        field = extra[pos + 4 : pos + 4 + size]
        pos = pos + 4 + size
        if tag == _ZIP64_EXTRA_TAG:
            zip64_values = list(struct.unpack_from(f"<{len(field) // 8}Q", field))
    if values.count(_ZIP64_SENTINEL) > len(zip64_values):
        raise ValueError("a ZIP64 extra field is missing")
    return [
        zip64_values.pop(0) if value == _ZIP64_SENTINEL else value for value in values
    ]
