"""Read and write WARC records (ISO 28500), parse their HTTP responses and verify digests."""

from __future__ import annotations

import codecs
import hashlib
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from itertools import chain, product

Fields = list[tuple[str, str | None]]

_BASE32_PAIRS = [
    "".join(pair) for pair in product("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", repeat=2)
]
_HEADER_FOLDING = re.compile(r"\r?\n[ \t]+")
_RECORD_HEADER = re.compile(rb"\s*+(WARC/)?[^\n]*+\n((?:[^\r\n][^\n]*+\n)*+)\r?\n")
_HEADER_END = re.compile(rb"\n\r?\n")
_STATUS_LINE = re.compile(rb"HTTP/\d(?:\.\d)? +(\d{3})\b")
_RECORD_START = re.compile(rb"WARC/1\.[01]\r?\n")
_GZIP_MAGIC = b"\x1f\x8b\x08"
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]{1,15})[ \t]*(?:;[^\r\n]*)?\r?\n")
_CHUNK_END = re.compile(rb"\r?\n")
_TRAILER = re.compile(rb"(?:[\w-]++:[^\n]*+\n)*+\s*+")
_MARKUP_CHARSET = re.compile(
    rb"""<(?:meta\b[^<>]*?charset|\?xml\b[^<>]*?encoding)\s*=\s*["']?([\w.:-]+)""", re.I
)
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE | re.ASCII)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}


@dataclass(frozen=True)
class ParserLimits:
    """Size limits against malicious input; ``None`` disables a limit. Oversized input is reported, never truncated."""

    inflated_body_bytes: int | None = 256 << 20
    head_bytes: int | None = 16 << 20


def refuse(damage: str) -> None:
    """Fail fast on corrupt input. With a handler that does not raise, parsing resumes at the next intact record."""
    raise ValueError(damage)


def _base32(data: bytes) -> str:
    """Encode as unpadded Base32, two characters at a time. The standard library encoder is slower than SHA-1 itself."""
    num_bits = 8 * len(data)
    number = int.from_bytes(data) << 10
    return "".join(
        [_BASE32_PAIRS[number >> shift & 1023] for shift in range(num_bits, 0, -10)]
    )[: -(-num_bits // 5)]


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in the ``sha1:<base32>`` format conventional for web archives."""
    return "sha1:" + _base32(hashlib.sha1(content).digest())


def digest_matches(expected: str | None, content: bytes) -> bool | None:
    """Check the content against a labelled Base32 or hex digest. Return ``None`` if it is missing or unsupported."""
    algorithm, _, value = (expected or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = getattr(hashlib, algorithm)(content).digest()
    return value == actual.hex() or value.rstrip("=").upper() == _base32(actual)


def record_id(name: str) -> str:
    """Derive a deterministic UUID from a name, so that a retried task writes identical records."""
    hex_id = hashlib.sha1(name.encode(errors="replace")).hexdigest()
    return f"<urn:uuid:{hex_id[:8]}-{hex_id[8:12]}-8{hex_id[13:16]}-8{hex_id[17:20]}-{hex_id[20:32]}>"


def _parse_fields(header: str) -> Fields:
    if "\n " in header or "\n\t" in header:
        header = _HEADER_FOLDING.sub(" ", header)
    parts = [line.partition(":") for line in header.split("\n")]
    return [
        (name.strip(), value.strip(" \t\r")) for name, colon, value in parts if colon
    ]


class Message:
    """A WARC record or HTTP message, consisting of ordered header fields and a content block."""

    def __init__(self, fields: Fields, block: bytes):
        self.fields, self.block = fields, block
        self._by_name = {name.lower(): value for name, value in reversed(fields)}

    def __getitem__(self, name: str) -> str | None:
        """Return the first value of a header field. The lookup is case-insensitive."""
        return self._by_name.get(name.lower())


def gzip_record(fields: Fields, block: bytes, level: int = 1) -> bytes:
    """Serialize a record with its digest and length as a separate gzip member, so that readers can seek to it.

    Fields set to ``None`` are omitted, and line breaks in values are replaced with spaces.
    """
    lines = [
        f"{name}: {value}".replace("\r", " ").replace("\n", " ")
        for name, value in fields
        if value is not None
    ]
    header = "\r\n".join(
        [
            "WARC/1.1",
            *lines,
            f"WARC-Block-Digest: {digest(block)}",
            f"Content-Length: {len(block)}",
        ]
    )
    return zlib.compress(
        b"%b\r\n\r\n%b\r\n\r\n" % (header.encode(), block), level, wbits=31
    )


def gunzip(
    chunks: Iterable[bytes], on_error: Callable[[str], None] = refuse
) -> Iterator[bytes | None]:
    """Decompress a multi-member gzip stream, passing uncompressed input through. ``None`` marks skipped corrupt data."""
    chunks = iter(chunks)
    decompressor = None
    resync_tail = None
    first_chunk = next(chunks, b"")
    if not first_chunk.startswith(b"\x1f\x8b"):
        yield from chain([first_chunk], chunks)
        return
    for chunk in chain([first_chunk], chunks):
        while chunk:
            if resync_tail is not None:
                chunk = resync_tail + chunk
                if (start := chunk.find(_GZIP_MAGIC)) < 0:
                    resync_tail = chunk[-2:]
                    break
                chunk, resync_tail = chunk[start:], None
            decompressor = (
                zlib.decompressobj(31)
                if decompressor is None or decompressor.eof
                else decompressor
            )
            try:
                content, chunk = (
                    decompressor.decompress(chunk),
                    decompressor.unused_data,
                )
            except zlib.error:
                on_error("the compressed stream is damaged")
                content, chunk, decompressor, resync_tail = None, chunk[1:], None, b""
            yield content
    if decompressor and not decompressor.eof:
        on_error("the compressed stream is cut off")


def read_records(
    chunks: Iterable[bytes | None],
    on_error: Callable[[str], None] = refuse,
    limits: ParserLimits = ParserLimits(),
) -> Iterator[Message]:
    """Yield the records of an uncompressed stream, calling ``on_error`` with a message for malformed input."""
    buffer = bytearray()
    record = None
    content_length = 0
    needs_resync = False
    for chunk in chunks:
        if chunk is None:
            buffer = bytearray()
            record = None
            needs_resync = True
            continue
        buffer += chunk
        while True:
            if needs_resync:
                start_match = _RECORD_START.search(buffer)
                del buffer[: start_match.start() if start_match else -16]
                if needs_resync := not start_match:
                    break
            if record is None:
                if not (header := _RECORD_HEADER.match(buffer)) and len(buffer) <= (
                    limits.head_bytes or len(buffer)
                ):
                    break
                record = (
                    header
                    and header[1]
                    and Message(_parse_fields(header[2].decode(errors="replace")), b"")
                )
                if not (record and (record["Content-Length"] or "").isdecimal()):
                    on_error(
                        "a record lacks its version line or its length"
                        if header
                        else "a head is too long"
                    )
                    record, needs_resync = None, True
                    del buffer[: len(buffer) - len(buffer.lstrip()) + 1]
                    continue
                content_length = int(record["Content-Length"])
                del buffer[: header.end()]
            if len(buffer) < content_length:
                break
            record.block = bytes(buffer[:content_length])
            del buffer[:content_length]
            yield record
            record = None
    if record or (buffer.strip() and not needs_resync):
        on_error("a record is cut off")


class HttpResponse(Message):
    """A parsed HTTP response. ``status`` is the status code and ``block`` is the raw body.

    ``problems`` lists the reasons why the result of :meth:`text` may be truncated or incorrectly decoded.
    """

    def __init__(self, message: bytes, limits: ParserLimits = ParserLimits()):
        status_match = _STATUS_LINE.match(message)
        header_end = _HEADER_END.search(message)
        if not status_match or not header_end:
            raise ValueError("the block is not an HTTP response")
        header = message[: header_end.start()].decode("latin-1").partition("\n")[2]
        super().__init__(_parse_fields(header), message[header_end.end() :])
        self.status = int(status_match[1])
        self.problems = []
        self._limits = limits

    @property
    def media_type(self) -> str:
        return (self["Content-Type"] or "").partition(";")[0].strip().lower()

    def _join_chunks(self, is_encoded: bool) -> bytes:
        """Decode chunked transfer encoding. Some crawlers store the decoded body but keep the header.

        If the framing is truncated or malformed, everything after its last valid part is kept unchanged.
        """
        body, chunks, position = self.block, [], 0
        while size_match := _CHUNK_SIZE.match(body, position):
            start = size_match.end()
            end = size_match.end() + int(size_match[1], 16)
            if start == end and _TRAILER.fullmatch(body, end):
                return b"".join(chunks)
            if start == end or not (terminator := _CHUNK_END.match(body, end)):
                position = start if chunks or is_encoded else position
                break
            chunks.append(body[start:end])
            position = terminator.end()
        if chunks or size_match:
            self.problems.append("the chunks are cut off or malformed")
        return b"".join([*chunks, body[position:]])

    def _inflate(self, content: bytes, window_bits: int) -> bytes:
        members = []
        max_size = self._limits.inflated_body_bytes
        size = 0
        while content and (not members or content.startswith(_GZIP_MAGIC)):
            decompressor = zlib.decompressobj(window_bits)
            try:
                members.append(
                    decompressor.decompress(
                        content, 0 if max_size is None else max_size - size + 1
                    )
                )
            except zlib.error as error:
                raise ValueError("the compressed body is damaged") from error
            size = size + len(members[-1])
            content = decompressor.unused_data
            if max_size is not None and size > max_size:
                raise ValueError("the compressed body is too large to unpack")
            if not decompressor.eof:
                self.problems.append("the compressed body is cut off")
        if content.strip(b"\0\r\n"):
            self.problems.append("other bytes follow the compressed body")
        return b"".join(members)

    def _content(self) -> bytes:
        content = self.block
        encoding = (self["Content-Encoding"] or "identity").lower()
        content_length = self["Content-Length"]
        if "chunked" in (self["Transfer-Encoding"] or "").lower():
            content = self._join_chunks(encoding != "identity")
        elif (
            content_length
            and content_length.isdecimal()
            and int(content_length) > len(content)
        ):
            self.problems.append("the body is cut off")
        if encoding == "identity":
            return content
        if encoding not in ("gzip", "x-gzip", "deflate"):
            raise ValueError(f"the content coding {encoding} is not supported")
        # Window bits of -15 select raw deflate; 47 auto-detects a gzip or zlib header.
        return self._inflate(
            content, -15 if encoding == "deflate" and content[:1] != b"\x78" else 47
        )

    def _charset(self, content: bytes) -> str:
        for bom, name in _BYTE_ORDER_MARKS.items():
            if content.startswith(bom):
                return name
        if header_match := _CHARSET.search(self["Content-Type"] or ""):
            return header_match[1]
        markup_match = _MARKUP_CHARSET.search(content)
        return markup_match[1].decode() if markup_match else "utf-8"

    def text(self) -> str:
        """Dechunk, decompress and decode the body, using the charset of its BOM, header or markup, or else UTF-8."""
        self.problems = []
        content = self._content()
        for charset in (self._charset(content), "utf-8"):
            with suppress(LookupError, UnicodeError):
                text = content.decode(charset, "replace")
                break
        if "�" in text:
            self.problems.append(f"some characters are lost or are not {charset}")
        return text
