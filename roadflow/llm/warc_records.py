"""Encode and parse WARC records (ISO 28500): one gzip member each, framed by Content-Length."""

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

BLANK_LINE = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = zlib.MAX_WBITS | 16
_READ_BYTES = 2**14
_VERSION_PREFIX = b"WARC/"
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class Record(NamedTuple):
    """A parsed WARC record. If it is corrupt, ``error`` gives the reason and the payload is None."""

    offset: int
    length: int
    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes | None
    error: str | None


class DamagedRecord(ValueError):
    """Raised when a gzip member does not contain exactly one valid WARC record."""


def compute_labelled_digest(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` in the WARC header format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a gzip member, adding block length and digest and omitting null headers."""
    headers = {
        **headers,
        "WARC-Block-Digest": compute_labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip.compress(
        header_bytes + BLANK_LINE + block + BLANK_LINE, compresslevel=6, mtime=0
    )


def read_records(archive: BinaryIO) -> Iterator[Record]:
    """Stream an archive's records, holding one in memory at a time.

    After a corrupt member, reading resumes at the next candidate gzip member.
    """
    reader = _GzipMemberReader(archive)
    while reader.has_more():
        offset, headers = reader.offset, {}
        try:
            chunks = reader.inflate()
            headers, remainder = _read_head(chunks)
            http_headers, payload = _extract_verified_payload(
                headers, _read_block(headers, remainder, chunks)
            )
            error = None
        except (DamagedRecord, zlib.error) as exc:
            http_headers, payload, error = {}, None, str(exc)
            reader.skip_member(offset)
        yield Record(
            offset, reader.offset - offset, headers, http_headers, payload, error
        )


class _GzipMemberReader:
    """A sequential gzip member reader. ``offset`` points to the next byte to decompress."""

    def __init__(self, archive: BinaryIO):
        self._archive = archive
        self._unread = b""
        self._inside = False
        self.offset = 0

    def has_more(self) -> bool:
        self._unread = self._unread or self._archive.read(_READ_BYTES)
        return bool(self._unread)

    def inflate(self) -> Iterator[bytes]:
        """Yield the next member's decompressed content in chunks."""
        decompressor = zlib.decompressobj(_GZIP_WINDOW)
        self._inside = True
        while self._inside:
            if not self.has_more():
                raise DamagedRecord("the gzip member is cut short")
            chunk = decompressor.decompress(self._unread)
            self.offset += len(self._unread) - len(decompressor.unused_data)
            self._unread, self._inside = decompressor.unused_data, not decompressor.eof
            yield chunk

    def skip_member(self, start: int) -> None:
        """Skip the member at ``start``, scanning for the next one if its end was not reached."""
        if not self._inside:
            return
        self._archive.seek(start + 1)
        self.offset, buffer = start + 1, b""
        while _GZIP_MAGIC not in buffer and (chunk := self._archive.read(_READ_BYTES)):
            overlap = buffer[1 - len(_GZIP_MAGIC) :]
            self.offset += len(buffer) - len(overlap)
            buffer = overlap + chunk
        skipped, magic, remainder = buffer.partition(_GZIP_MAGIC)
        self.offset += len(skipped)
        self._unread = magic + remainder


def _read_head(chunks: Iterator[bytes]) -> tuple[dict[str, str], bytes]:
    """Parse WARC headers of any length and return them with the leftover decompressed bytes."""
    buffer = bytearray()
    for chunk in chunks:
        search_start = max(len(buffer) - len(BLANK_LINE) + 1, 0)
        buffer += chunk
        if not _VERSION_PREFIX.startswith(buffer[: len(_VERSION_PREFIX)]):
            break
        if (end := buffer.find(BLANK_LINE, search_start)) >= 0:
            return _fields(buffer[:end]), buffer[end + len(BLANK_LINE) :]
    raise DamagedRecord("there is no WARC header")


def _read_block(
    headers: Mapping[str, str], prefix: bytes, chunks: Iterator[bytes]
) -> bytes:
    """Read the content block, which must be followed by a blank line and the end of the member."""
    content_length = headers.get("content-length", "")
    if not (content_length.isdecimal() and len(content_length) < 20):
        raise DamagedRecord("there is no valid Content-Length")
    expected_length = int(content_length) + len(BLANK_LINE)
    block = bytearray(prefix)
    for chunk in chunks:
        block += chunk
        if len(block) > expected_length:
            break
    if len(block) != expected_length or not block.endswith(BLANK_LINE):
        raise DamagedRecord("the block does not match its Content-Length")
    return bytes(block[: -len(BLANK_LINE)])


def _extract_verified_payload(
    headers: Mapping[str, str], block: bytes
) -> tuple[dict[str, str], bytes]:
    """Verify the digests and split the block into HTTP headers, if present, and payload."""
    _verify_digest(headers, "warc-block-digest", block)
    http_headers, payload = {}, block
    if headers.get("content-type", "").startswith("application/http"):
        header_bytes, _, payload = block.partition(BLANK_LINE)
        http_headers = _fields(header_bytes)
    # Revisit and truncated records declare the digest of a payload they do not fully contain.
    if headers.get("warc-type") != "revisit" and "warc-truncated" not in headers:
        _verify_digest(headers, "warc-payload-digest", payload)
    return http_headers, payload


def _verify_digest(headers: Mapping[str, str], field: str, content: bytes) -> None:
    """Verify a base32 or hexadecimal digest, if it is present and uses a supported algorithm."""
    algorithm, _, expected_digest = headers.get(field, "").lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        base32_digest = base64.b32encode(digest).decode().lower().rstrip("=")
        if expected_digest.rstrip("=") not in (base32_digest, digest.hex()):
            raise DamagedRecord(f"{field} does not match")


def _fields(header_bytes: bytes) -> dict[str, str]:
    """Parse the header fields after the first line, lowercasing names and joining folded lines."""
    unfolded = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}
