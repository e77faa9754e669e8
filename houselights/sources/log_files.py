"""Stream a single log file inside a task, detecting compression and corruption from its content."""

from __future__ import annotations

import codecs
import io
import posixpath
import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs

LOADED = "loaded"
DAMAGED = "damaged"
SKIPPED = "skipped"
TEXT = "text"
CHECKSUM = "checksum"
UNKNOWN = "unknown"

# Magic bytes of the recognized formats. Compression formats are keyed by their Arrow codec names.
FORMAT_SIGNATURES = {
    "gzip": rb"\x1f(\x8b|\Z)",
    "bz2": rb"BZh[1-9]",
    "zstd": rb"\x28\xb5\x2f\xfd",
    "lz4": rb"\x04\x22\x4d\x18",
    CHECKSUM: rb"crc\x00",
}
BLOCK_BYTES = 4 << 20
_SNIFF_BYTES = 4096


class CorruptFileError(ValueError):
    """The file cannot be fully decoded."""


class StorageReadError(RuntimeError):
    """A read from storage failed. This does not imply corruption, so the task fails and Spark retries it."""


class _StorageReader(io.RawIOBase):
    """A stream wrapper that distinguishes storage read errors from decompression errors."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        try:
            return self._stream.readinto(buffer)
        except OSError as exc:
            raise StorageReadError(str(exc)) from exc


def detect_format(header: bytes) -> str:
    """Detect a file's format from its leading bytes. It is not text if over a quarter of them are invalid UTF-8."""
    for file_format, signature in FORMAT_SIGNATURES.items():
        if re.match(signature, header):
            return file_format
    return (
        UNKNOWN
        if 4 * header.decode(errors="replace").count("�") > len(header)
        else TEXT
    )


@contextmanager
def _open_file(
    files: fs.FileSystem, path: str
) -> Iterator[tuple[str, io.BufferedReader]]:
    with files.open_input_stream(path, compression=None) as stream:
        reader = io.BufferedReader(_StorageReader(stream), BLOCK_BYTES)
        yield detect_format(reader.peek()[:_SNIFF_BYTES]), reader


def _normalize_line_endings(text: bytes) -> bytes:
    text = text.replace(b"\r\n", b"\n").replace(b"\r", b"\n") if b"\r" in text else text
    return text if text.endswith(b"\n") else text + b"\n"


def _blocks(
    file_format: str, reader: io.BufferedReader, block_bytes: int
) -> Iterator[bytes]:
    if file_format == UNKNOWN:
        raise CorruptFileError("neither text nor a known compression")
    try:
        text_stream = (
            reader
            if file_format == TEXT
            else pa.CompressedInputStream(reader, file_format)
        )
        buffer = bytearray(
            text_stream.read(len(codecs.BOM_UTF8)).removeprefix(codecs.BOM_UTF8)
        )
        while chunk := text_stream.read(block_bytes):
            # A trailing carriage return may be the first half of a CRLF that spans two chunks.
            if end := max(chunk.rfind(b"\n"), chunk.rfind(b"\r", 0, -1)) + 1:
                yield _normalize_line_endings(bytes(buffer) + chunk[:end])
                buffer.clear()
            buffer += chunk[end:]
    except (OSError, pa.ArrowInvalid) as exc:
        raise CorruptFileError(f"{file_format}: {exc}") from exc
    if buffer:
        yield _normalize_line_endings(bytes(buffer))


def iter_line_blocks(
    files: fs.FileSystem, path: str, block_bytes: int = BLOCK_BYTES
) -> Iterator[bytes]:
    """Yield a file's text in blocks of complete, LF-terminated lines. Line splitting matches Spark's text reader."""
    with _open_file(files, path) as (file_format, reader):
        yield from _blocks(file_format, reader, block_bytes)


def _verify_checksums(files: fs.FileSystem, path: str) -> None:
    """Verify a local file against its ``.crc`` sidecar, if any, since Hadoop rejects the file on a mismatch."""
    crc_path = posixpath.join(
        posixpath.dirname(path), f".{posixpath.basename(path)}.crc"
    )
    if files.type_name != "local" or not files.get_file_info(crc_path).is_file:
        return
    with _open_file(files, crc_path) as (crc_format, crc_reader), _open_file(
        files, path
    ) as (_, data_reader):
        chunk_bytes = int.from_bytes(crc_reader.read(8)[4:])
        while crc_format == CHECKSUM and any(
            chunk_and_crc := (data_reader.read(chunk_bytes), crc_reader.read(4))
        ):
            if zlib.crc32(chunk_and_crc[0]).to_bytes(4) != chunk_and_crc[1]:
                raise CorruptFileError("it differs from the checksums beside it")


def inspect_file(files: fs.FileSystem, folder: str, file_name: str) -> dict:
    """Read a file in full and return its ``format``, its ``status``, and either a ``line_count`` or a ``reason``."""
    if file_name.endswith("._COPYING_") or "_temporary" in file_name.split("/")[:-1]:
        return {"status": SKIPPED, "reason": "still being written"}
    with _open_file(files, f"{folder}/{file_name}") as (file_format, reader):
        if file_format == CHECKSUM:
            return {
                "format": file_format,
                "status": SKIPPED,
                "reason": "the checksum of another file",
            }
        try:
            line_count = sum(
                block.count(b"\n")
                for block in _blocks(file_format, reader, BLOCK_BYTES)
            )
            _verify_checksums(files, f"{folder}/{file_name}")
        except CorruptFileError as exc:
            return {"format": file_format, "status": DAMAGED, "reason": str(exc)}
    if not line_count and file_name.split("/")[-1] == "_SUCCESS":
        return {"status": SKIPPED, "reason": "the marker of a finished job"}
    return {"format": file_format, "status": LOADED, "line_count": line_count}
