"""WARC record encoding and parsing (ISO 28500), with recovery from corrupt files."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from io import BytesIO
from typing import BinaryIO

MAX_RECORD_BYTES = 256 << 20

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_RECORD_START = re.compile(b"|".join(map(re.escape, (_GZIP_MAGIC, *_VERSION_LINES))))
_FIELD_LINE = re.compile(r"([!-9;-~]+):(.*)\r\n")
_LENGTH = re.compile("[0-9]{1,18}")
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_CHUNK_BYTES = 8 << 10


class CorruptRecordError(Exception):
    """Raised when a record fails validation. The message identifies the failed check."""


@dataclass(frozen=True)
class Record:
    """A WARC record's header fields, keyed by lowercase name, and its content block."""

    fields: Mapping[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block, excluding any leading HTTP header."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def sha1_base32(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_record(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialise a record, adding its content length and block digest and omitting null fields.

    If ``compress`` is set, the result is a single gzip member.
    """
    fields = {**fields, "WARC-Block-Digest": f"sha1:{sha1_base32(block)}"}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    record = b"".join([header, _BLANK_LINE, block, _BLANK_LINE])
    return zlib.compress(record, wbits=31) if compress else record


def salvage_records(
    file: BinaryIO, size: int, limit: int = MAX_RECORD_BYTES
) -> Iterator[tuple[int, int, Record | CorruptRecordError]]:
    """Scan a seekable file, yielding the byte range of each valid record and each corrupt gap.

    After a validation error, the scan tries each subsequent gzip member or version line until one
    is valid. The skipped bytes are reported as a single gap with the first error.
    """
    position, gap_start, first_error = 0, 0, None
    while position < size:
        try:
            records, stop = _read_at(file, position, size, limit)
        except CorruptRecordError as error:
            if first_error is None:
                gap_start, first_error = position, error.with_traceback(None)
            position = _find_next_record_start(file, position + 1, size)
            continue
        if first_error:
            yield gap_start, position, first_error
        yield from ((position, stop, record) for record in records)
        position, first_error = stop, None
    if first_error:
        yield gap_start, size, first_error


def _read_at(
    file: BinaryIO, position: int, size: int, limit: int
) -> tuple[list[Record], int]:
    """Read a gzip member or plain record at ``position``. Return the records and end offset."""
    file.seek(position)
    is_compressed = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    file.seek(position)
    if not is_compressed:
        return [_read_record(file, size, limit)], file.tell()
    content, stop = _inflate(file, limit)
    member, records = BytesIO(content), []
    while member.tell() < len(content) or not records:
        records.append(_read_record(member, len(content), limit))
    return records, stop


def _inflate(file: BinaryIO, limit: int) -> tuple[bytes, int]:
    decompressor = zlib.decompressobj(wbits=31)
    content = bytearray()
    while not decompressor.eof:
        if not (chunk := file.read(_CHUNK_BYTES)):
            raise CorruptRecordError("truncated")
        try:
            content += decompressor.decompress(chunk)
        except zlib.error:
            raise CorruptRecordError("bad_gzip") from None
        if len(content) > limit:
            raise CorruptRecordError("too_large")
    return bytes(content), file.tell() - len(decompressor.unused_data)


def _read_record(file: BinaryIO, size: int, limit: int) -> Record:
    fields = _read_header(file, limit)
    start = file.tell()
    length = int(fields["content-length"])
    if start + length + len(_BLANK_LINE) > size:
        raise CorruptRecordError("truncated")
    # Check the record terminator first so that a corrupt length cannot trigger a huge read.
    file.seek(start + length)
    if file.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise CorruptRecordError("bad_length")
    if length > limit:
        raise CorruptRecordError("too_large")
    file.seek(start)
    block = file.read(length + len(_BLANK_LINE))[:length]
    if not _digest_matches(block, fields.get("warc-block-digest", "")):
        raise CorruptRecordError("bad_digest")
    return Record(fields, block)


def _read_header(file: BinaryIO, limit: int) -> dict[str, str]:
    if file.read(len(_VERSION_LINES[0])) not in _VERSION_LINES:
        raise CorruptRecordError("no_version_line")
    fields, name = {}, None
    while (raw := file.readline(limit)) != b"\r\n":
        line = raw.decode(errors="replace")
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip()
        elif match := _FIELD_LINE.fullmatch(line):
            name = match[1].lower()
            # A repeated required field indicates a truncated header running into the next record.
            if name in fields and name in _REQUIRED_FIELDS:
                raise CorruptRecordError("bad_header")
            fields[name] = match[2].strip()
        else:
            raise CorruptRecordError(
                "bad_header" if raw.endswith(b"\n") else "truncated"
            )
    if _REQUIRED_FIELDS - fields.keys() or not _LENGTH.fullmatch(
        fields["content-length"]
    ):
        raise CorruptRecordError("bad_header")
    return fields


def _digest_matches(block: bytes, header_digest: str) -> bool:
    """Verify a Base32 or hex digest. Missing digests and unsupported algorithms are accepted."""
    algorithm, _, expected = header_digest.upper().partition(":")
    if algorithm not in ("SHA1", "SHA256", "MD5"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    base32_digest = base64.b32encode(digest).decode().rstrip("=")
    return expected.rstrip("=") in (base32_digest, digest.hex().upper())


def _find_next_record_start(file: BinaryIO, position: int, size: int) -> int:
    for start in range(position, size, _CHUNK_BYTES):
        file.seek(start)
        if match := _RECORD_START.search(
            file.read(_CHUNK_BYTES + len(_VERSION_LINES[0]))
        ):
            return start + match.start()
    return size
