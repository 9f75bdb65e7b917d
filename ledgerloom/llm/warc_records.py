"""Parse and serialize WARC records (ISO 28500), and decode the HTTP responses they contain."""

import base64
import codecs
import hashlib
import re
import zlib
from dataclasses import dataclass

RECORD_END = b"\r\n\r\n"
MAX_PAYLOAD_BYTES = 2**27

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,15})[^\n]*\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
# Browsers scan this many leading bytes of a page for a charset declaration.
_CHARSET_SNIFF_BYTES = 1024


class UnreadableRecordError(ValueError):
    """Raised when a record or its payload cannot be read. The message is a short error code."""


@dataclass(frozen=True)
class Message:
    """A WARC record or HTTP message, consisting of a start line, header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> "Message":
        """Split ``data`` at the first blank line, preserving header order, case and duplicates."""
        header, *body = _BLANK_LINE.split(data, maxsplit=1)
        try:
            text = header.decode()
        except UnicodeDecodeError:
            text = header.decode("latin-1")
        first_line, *lines = _HEADER_FOLD.sub(" ", text).split("\n")
        parts = (line.partition(":") for line in lines)
        fields = [
            (name.strip(), value.strip()) for name, colon, value in parts if colon
        ]
        return cls(first_line.strip(), fields, b"".join(body))

    def get(self, name: str) -> str | None:
        """Return the first value of a header (case-insensitive), or None if it is missing."""
        return next(
            (value for key, value in self.fields if key.lower() == name.lower()), None
        )


def parse_record(data: bytes | None) -> Message:
    """Parse one WARC record, trimming its body to the declared ``Content-Length``."""
    if data is None or not data.startswith(b"WARC/"):
        raise UnreadableRecordError("not_a_record")
    record = Message.parse(data)
    length = record.get("Content-Length") or ""
    if not re.fullmatch("[0-9]{1,18}", length) or not record.get("WARC-Record-ID"):
        raise UnreadableRecordError("missing_header")
    if len(record.body) < int(length):
        raise UnreadableRecordError("truncated")
    return Message(record.first_line, record.fields, record.body[: int(length)])


def format_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields set to None and adding ``Content-Length``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), RECORD_END, block, RECORD_END])


def compute_digest(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest conventionally used in web archives."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def is_digest_mismatch(declared_digest: str | None, data: bytes) -> bool:
    """Return whether a Base32 or hex digest uses a supported algorithm but doesn't match ``data``."""
    algorithm, _, value = (declared_digest or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, data).digest()
    base32_digest = base64.b32encode(digest).decode().lower().rstrip("=")
    return value.rstrip("=") not in (digest.hex(), base32_digest)


def dechunk_body(response: Message) -> bytes:
    """Return the HTTP response body with any chunked transfer encoding removed."""
    if "chunked" not in (response.get("Transfer-Encoding") or "").lower():
        return response.body
    chunks, offset = [], 0
    while (header := _CHUNK_SIZE.match(response.body, offset)) and (
        size := int(header[1], 16)
    ):
        offset = header.end() + size
        chunks.append(response.body[header.end() : offset])
    # Some crawlers dechunk the body but keep the Transfer-Encoding header.
    return b"".join(chunks) if chunks or header else response.body


def decode_payload(response: Message) -> str:
    """Decompress an HTTP payload and decode it with its declared charset, defaulting to UTF-8."""
    payload = _decompress(
        dechunk_body(response), response.get("Content-Encoding") or ""
    )
    if payload.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return payload.decode("utf-16", "replace")
    if not payload.startswith(codecs.BOM_UTF8):
        prefix = payload[:_CHARSET_SNIFF_BYTES].decode("latin-1")
        for charset in _CHARSET.findall(f"{response.get('Content-Type')} {prefix}"):
            try:
                return payload.decode(charset, "replace")
            except (LookupError, UnicodeError):
                continue
    return payload.decode("utf-8-sig", "replace")


def _decompress(payload: bytes, content_encoding: str) -> bytes:
    if content_encoding.lower() in ("", "identity"):
        return payload
    if content_encoding.lower() not in ("gzip", "x-gzip", "deflate"):
        raise UnreadableRecordError("unknown_content_encoding")
    # Auto-detect a gzip or zlib header first, then fall back to raw deflate.
    for wbits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        try:
            decompressed = zlib.decompressobj(wbits).decompress(
                payload, MAX_PAYLOAD_BYTES + 1
            )
        except zlib.error:
            continue
        if len(decompressed) > MAX_PAYLOAD_BYTES:
            raise UnreadableRecordError("decompression_bomb")
        return decompressed
    raise UnreadableRecordError("damaged_payload")
