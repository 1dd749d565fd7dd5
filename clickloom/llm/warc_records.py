"""Sequential reading and writing of WARC records (ISO 28500), with one gzip member per record."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

CHUNK_BYTES = 2**15
MAX_HEADER_BYTES = 2**24

_GZIP = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"


class CorruptRecordError(ValueError):
    """Raised when a record is truncated, has invalid framing, or fails digest verification."""


@dataclass(frozen=True)
class Record:
    """A parsed record, or a parse `error`, at a byte `offset` in an archive. Header names are lowercased."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    http_headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


def labelled_digest(content: bytes) -> str:
    """Return the digest in conventional WARC format: `sha1:` followed by uppercase base32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def head(start_line: str, headers: Mapping[str, object]) -> bytes:
    """Serialize the start line and headers of a WARC record or HTTP message, omitting headers set to None."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def gzip_member(headers: Mapping[str, object], block: bytes, level: int = 6) -> bytes:
    """Serialize a record as a gzip member, adding the Content-Length and WARC-Block-Digest headers."""
    framing = {
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    compressor = zlib.compressobj(level, wbits=_GZIP)
    return (
        compressor.compress(
            head("WARC/1.1", {**headers, **framing}) + block + _BLANK_LINE
        )
        + compressor.flush()
    )


def read_records(stream: BinaryIO, strict: bool = True) -> Iterator[Record]:
    """Yield the verified records of an archive, keeping only one in memory at a time.

    If `strict`, corrupt data raises CorruptRecordError. Otherwise each contiguous corrupt region yields
    one record with `error` set, and reading resumes at the next valid member.
    """
    reader = _GzipMemberReader(stream)
    is_recovering = False
    while (offset := reader.open_next()) is not None:
        try:
            record, is_recovering = _read_record(reader, offset), False
        except (CorruptRecordError, zlib.error) as error:
            if strict:
                raise CorruptRecordError(f"record at byte {offset}: {error}") from error
            reader.seek_member_after(offset)
            record, is_recovering = (
                None if is_recovering else Record(offset, error=str(error))
            ), True
        if record:
            yield record


class _GzipMemberReader:
    """Incremental reader for a stream of gzip members that never decompresses more bytes than requested."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream, self._pending = stream, b""
        self._inflater = zlib.decompressobj(_GZIP)

    def open_next(self) -> int | None:
        """Start the next member and return its offset, or None at the end of the stream."""
        self._inflater = zlib.decompressobj(_GZIP)
        self._pending = self._pending or self._stream.read(CHUNK_BYTES)
        return self._stream.tell() - len(self._pending) if self._pending else None

    def read(self, size: int) -> bytes:
        """Read `size` decompressed bytes, or fewer if the current member ends first."""
        parts, inflater = [], self._inflater
        while size > 0 and not inflater.eof:
            chunk = self._pending or self._stream.read(CHUNK_BYTES)
            parts.append(inflater.decompress(chunk, size))
            if not (chunk or parts[-1] or inflater.eof):
                raise CorruptRecordError("the archive ends within a gzip member")
            self._pending = (
                inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            )
            size -= len(parts[-1])
        return b"".join(parts)

    def seek_member_after(self, offset: int) -> None:
        """Seek to the first possible member start after `offset` by scanning for the gzip magic bytes."""
        self._stream.seek(offset + 1)
        window = b""
        while _GZIP_MAGIC not in window and (chunk := self._stream.read(CHUNK_BYTES)):
            window = window[-2:] + chunk
        self._pending = b"".join(window.partition(_GZIP_MAGIC)[1:])


def _read_record(reader: _GzipMemberReader, offset: int) -> Record:
    buffer = reader.read(1024)
    while (
        _BLANK_LINE not in buffer
        and len(buffer) < MAX_HEADER_BYTES
        and (chunk := reader.read(len(buffer)))
    ):
        buffer += chunk
    warc_head, separator, rest = buffer.partition(_BLANK_LINE)
    headers = _parse_headers(warc_head)
    length = parse_content_length(headers)
    if not (separator and warc_head.startswith(b"WARC/1.")) or length is None:
        raise CorruptRecordError("no WARC header with a Content-Length")

    # Request one extra byte to force zlib to read and verify the member's checksum.
    rest += reader.read(length + len(_BLANK_LINE) + 1 - len(rest))
    block = rest[:length]
    if rest[length:] != _BLANK_LINE:
        raise CorruptRecordError(
            "the gzip member does not end where Content-Length says"
        )
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    http_head, _, payload = (
        block.partition(_BLANK_LINE) if is_http else (b"", b"", block)
    )
    _verify_digest(headers, "warc-block-digest", block)
    # Revisit, truncated and segmented records don't contain the full payload that their payload digest covers.
    if headers.get("warc-type") != "revisit" and not headers.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }:
        _verify_digest(headers, "warc-payload-digest", payload)
    return Record(offset, headers, _parse_headers(http_head), payload)


def parse_content_length(headers: Mapping[str, str]) -> int | None:
    """The Content-Length among these headers, if it is a number."""
    text = headers.get("content-length", "")
    return int(text) if text.isdecimal() and len(text) < 19 else None


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def _verify_digest(headers: Mapping[str, str], name: str, content: bytes) -> None:
    """Verify `content` against the base32 or hex digest in header `name`, if present."""
    if name not in headers:
        return
    algorithm, _, expected = headers[name].lower().partition(":")
    if (algorithm := algorithm.replace("-", "")) not in (
        "md5",
        "sha1",
        "sha256",
        "sha512",
    ):
        raise CorruptRecordError(f"{name} uses an unknown algorithm")
    digest = hashlib.new(algorithm, content).digest()
    if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
        digest
    ).decode().lower().rstrip("="):
        raise CorruptRecordError(f"{name} does not match")
