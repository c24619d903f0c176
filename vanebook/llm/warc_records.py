"""Encodes WARC 1.1 records as gzip members and reads them from byte ranges of an archive."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_HEADER_TERMINATOR = b"\r\n\r\n"
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_READ_BYTES = 16 << 10

# Maximum size of a deflate stored block, the longest run of input that can appear verbatim in the output.
_MAX_STORED_BLOCK_BYTES = 65_535


class CorruptArchiveError(ValueError):
    """Raised when the bytes at an offset are not a complete gzip member containing one WARC record."""


class WarcRecord(NamedTuple):
    """A WARC record spanning bytes ``offset`` to ``end`` (exclusive). Field names are lowercase."""

    offset: int
    end: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block, without its HTTP header if it has one."""
        is_http = (
            self.fields.get("content-type", "").lower().startswith("application/http")
        )
        return self.block.partition(_HEADER_TERMINATOR)[2] if is_http else self.block


def encode_record(fields: Mapping[str, object], block: bytes, level: int = 4) -> bytes:
    """Encode a record as one gzip member, omitting ``None`` fields and percent-encoding header control characters."""
    fields = {**fields, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(
        re.sub(r"[\x00-\x1f\x7f]", lambda match: f"%{ord(match[0]):02X}", line)
        for line in lines
    )
    return zlib.compress(
        b"WARC/1.1\r\n"
        + header.encode()
        + _HEADER_TERMINATOR
        + block
        + _HEADER_TERMINATOR,
        level,
        _GZIP_WBITS,
    )


def read_records_in_range(
    archive: BinaryIO, size: int, start: int, end: int
) -> Iterator[WarcRecord]:
    """Yield the records that start in the byte range; the last may extend beyond it.

    Corruption at the start of a range is indistinguishable from the middle of a record. Each range therefore also
    validates the records just after its own, so any corruption raises ``CorruptArchiveError`` in at least one range.
    """
    candidates = (
        offset
        for offset in _find_magic_offsets(archive, start, end)
        if _is_record_boundary(archive, size, offset)
    )
    offset = next(candidates, None) if start else 0
    if offset is None:
        return
    while offset < end:
        record = _read_record_at(archive, offset)
        yield record
        offset = record.end
    _validate_record_chain(archive, size, offset)


def _find_magic_offsets(archive: BinaryIO, start: int, end: int) -> Iterator[int]:
    for position in range(start, end, _READ_BYTES):
        archive.seek(position)
        chunk = archive.read(min(_READ_BYTES, end - position) + len(_GZIP_MAGIC) - 1)
        yield from (
            position + match.start() for match in re.finditer(_GZIP_MAGIC, chunk)
        )


def _is_record_boundary(archive: BinaryIO, size: int, offset: int) -> bool:
    try:
        _validate_record_chain(archive, size, offset)
    except CorruptArchiveError:
        return False
    return True


def _validate_record_chain(archive: BinaryIO, size: int, offset: int) -> None:
    """Decode records past the maximum stored block size to rule out an archive nested in a record's payload."""
    lookahead_end = min(size, offset + _MAX_STORED_BLOCK_BYTES + 1)
    while offset < lookahead_end:
        offset = _read_record_at(archive, offset).end


def _read_record_at(archive: BinaryIO, offset: int) -> WarcRecord:
    content, end = _inflate(archive, offset)
    header, _, body = content.partition(_HEADER_TERMINATOR)
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = fields.get("content-length", "")
    if (
        not _REQUIRED_FIELDS <= fields.keys()
        or not length.isdecimal()
        or body[int(length) :] != _HEADER_TERMINATOR
    ):
        raise CorruptArchiveError(
            f"the member at byte {offset} is not one whole WARC record"
        )
    return WarcRecord(offset, end, fields, body[: int(length)])


def _inflate(archive: BinaryIO, offset: int) -> tuple[bytes, int]:
    archive.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    while not decompressor.eof:
        chunk = archive.read(_READ_BYTES)
        try:
            content += decompressor.decompress(chunk)
        except zlib.error as error:
            raise CorruptArchiveError(
                f"no sound gzip member starts at byte {offset}"
            ) from error
        if not chunk or not b"WARC/".startswith(content[:5]):
            raise CorruptArchiveError(
                f"the member at byte {offset} is cut off or is no WARC record"
            )
    return bytes(content), archive.tell() - len(decompressor.unused_data)
