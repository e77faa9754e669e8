"""Task-side file I/O through PyArrow, for formats that Spark has no writer for."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

from houselights.shipping import ship_package
from houselights.sources.files import Folder, resolve_arrow_path


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create a job's output folder and return its full URI. Raises ``FileExistsError`` if it is not empty."""
    ship_package(spark)
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.create()
    return folder.uri()


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = resolve_arrow_path(uri)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to ``uri`` once complete. A retried task overwrites it with the same bytes.

    A failed attempt leaves only a hidden file, which Spark's readers ignore.
    """
    filesystem, path = resolve_arrow_path(uri)
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.draft")
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)
