"""Read and write WARC archives with Spark."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from houselights.llm import task_files
from houselights.llm.batches import rebatch_by_bytes
from houselights.llm.warc_records import (
    HttpResponse,
    ParserLimits,
    Message,
    digest,
    digest_matches,
    gunzip,
    gzip_record,
    read_records,
    record_id,
)
from houselights.scratch import materialize
from houselights.shipping import ship_package

# Maps :func:`read_archives` output columns to the WARC header fields that populate them.
FIELD_COLUMNS = {
    "warc_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "refers_to": "WARC-Refers-To",
    "concurrent_to": "WARC-Concurrent-To",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "content_type": "Content-Type",
    "block_digest": "WARC-Block-Digest",
}
_BATCH_BYTES = 4 << 20


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path`` of each archive under a folder, in partitions balanced by file size. No files are opened."""
    ship_package(spark)
    options = {"pathGlobFilter": "*.{warc,wat,wet}{,.gz}", "recursiveFileLookup": True}
    return (
        spark.read.format("binaryFile").options(**options).load(folder).select("path")
    )


def iter_archive_records(
    path: str, on_error: Callable[[str], None], limits: ParserLimits = ParserLimits()
) -> Iterator[Message]:
    """Stream the complete records of a plain or gzipped archive, reporting corrupt data to ``on_error``."""
    with io.BufferedReader(task_files.open_file(path), 1 << 20) as file:
        yield from read_records(
            gunzip(iter(partial(file.read, 1 << 14), b""), on_error), on_error, limits
        )


def _record_rows(path: str) -> Iterator[dict]:
    errors: set[str] = set()
    for record in iter_archive_records(path, errors.add):
        header_values = {
            column: record[field] for column, field in FIELD_COLUMNS.items()
        }
        digest_ok = digest_matches(record["WARC-Block-Digest"], record.block)
        yield {
            "path": path,
            **header_values,
            "digest_ok": digest_ok,
            "fields": record.fields,
            "block": record.block,
        }
    if errors:
        yield {"path": path, "block": b"", "error": "; ".join(sorted(errors))}


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records under a folder as ``path``, the :data:`FIELD_COLUMNS`, ``digest_ok``, ``fields`` and ``block``.

    A corrupt file yields its complete records from before and after the corruption, then one row with an ``error``.
    """
    header_ddl = ", ".join(f"{column} string" for column in FIELD_COLUMNS)
    schema = StructType.fromDDL(
        f"path string, {header_ddl}, digest_ok boolean, fields array<struct<name: string, value: string>>, "
        "block binary, error string"
    )
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in (
            row
            for batch in batches
            for path in batch["path"].to_pylist()
            for row in _record_rows(path)
        ):
            buffer.append(row)
            buffered_bytes += len(row["block"]) + 1024
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return list_archives(spark, folder).mapInArrow(read_partition, schema)


def _response_record(
    record_key: str, url: str | None, date: str | None, message: bytes | None
) -> bytes:
    try:
        payload_digest = digest(HttpResponse(message or b"").block)
    except ValueError:
        payload_digest = None
    fields = [
        ("WARC-Type", "response"),
        ("WARC-Record-ID", record_id(f"{record_key} {url} {date} {payload_digest}")),
        ("WARC-Date", date),
        ("WARC-Target-URI", url),
        ("WARC-Payload-Digest", payload_digest),
        ("Content-Type", "application/http; msgtype=response"),
    ]
    return gzip_record(fields, message or b"")


def write_responses(captures: DataFrame, folder: str) -> DataFrame:
    """Write rows of ``url``, ISO 8601 ``date`` and binary HTTP ``message`` as WARC files in a new or empty folder.

    Like Spark's built-in writers, this writes one file per partition without a shuffle. Returns each file's ``name``
    and ``n_records``. A null ``url`` or ``date`` omits that header, and a null ``message`` gives an empty block.
    Duplicate rows become separate records with distinct ids.
    """
    folder = task_files.create_output_folder(captures.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"responses-{TaskContext.get().partitionId():06d}.warc.gz"
        n_records = 0
        with task_files.create_file(f"{folder}/{name}") as file:
            for batch in rebatch_by_bytes(batches, "message", _BATCH_BYTES):
                for capture in zip(*batch.to_pydict().values()):
                    file.write(_response_record(f"{name} {n_records}", *capture))
                    n_records += 1
        yield pa.record_batch({"name": [name], "n_records": [n_records]})

    written = captures.select("url", "date", "message").mapInArrow(
        write_partition, "name string, n_records long"
    )
    return materialize(written, "archives").where("n_records > 0")
