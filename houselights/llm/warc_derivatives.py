"""Derive metadata (WAT) and plain-text (WET) files from the response records in WARC archives.

Each task streams one archive at a time and writes both derivatives in a single pass, with no shuffle and only one
record in memory. Record ids and file names are derived deterministically from the source, so retries are idempotent.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
from collections import Counter
from collections.abc import Collection, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from houselights.llm import task_files
from houselights.llm.html_pages import ParsedPage, parse_page
from houselights.llm.warc_files import (
    FIELD_COLUMNS,
    list_archives,
    read_archives,
    iter_archive_records,
)
from houselights.llm.warc_records import (
    HttpResponse,
    ParserLimits,
    Message,
    digest,
    digest_matches,
    gzip_record,
    record_id,
)
from houselights.scratch import materialize
from houselights.sources.files import Folder

# DDL schema of a metadata record's JSON block, for use with ``from_json``.
METADATA_SCHEMA = """
    source_file string, source_record long, warc_headers array<array<string>>, source_digest_ok boolean,
    http_status int, http_headers array<array<string>>, payload_digest string, payload_bytes long,
    title string, metas array<map<string, string>>, links array<struct<tag: string, url: string, text: string>>,
    problem string
"""
_JSON = json.JSONEncoder(
    ensure_ascii=False, check_circular=False, separators=(",", ":")
)
_HTML_TYPES = ("text/html", "application/xhtml+xml")
_REPORT_SCHEMA = pa.schema(
    {
        "source": "string",
        "stem": "string",
        "n_responses": "int64",
        "n_conversions": "int64",
        "error": "string",
    }
)


class _JobConfig(NamedTuple):
    """The arguments of :func:`build_derivatives`, as passed to its tasks."""

    source_folder: str
    folder: str
    date: str
    carried_headers: Collection[str]
    limits: ParserLimits


def _parse_page(response: HttpResponse) -> ParsedPage:
    if response.media_type in _HTML_TYPES:
        return parse_page(response.text())
    if response.media_type == "text/plain":
        return ParsedPage(response.text(), None, [], [])
    raise ValueError("the content is neither HTML nor plain text")


def _extract_metadata_and_text(
    source: Message, limits: ParserLimits
) -> tuple[dict, str | None]:
    """Return a response record's metadata and text. The text is None for non-2xx or unparseable responses."""
    digest_ok = digest_matches(source["WARC-Block-Digest"], source.block)
    metadata = {"warc_headers": source.fields, "source_digest_ok": digest_ok}
    try:
        response = HttpResponse(source.block, limits)
        metadata |= {
            "http_status": response.status,
            "http_headers": response.fields,
            "payload_digest": source["WARC-Payload-Digest"] or digest(response.block),
            "payload_bytes": len(response.block),
        }
        page = _parse_page(response)
    except ValueError as error:
        return metadata | {"problem": str(error)}, None
    metadata |= {"title": page.title, "metas": page.metas, "links": page.links}
    if problems := response.problems + (
        ["the crawler has cut the response off"] if source["WARC-Truncated"] else []
    ):
        metadata["problem"] = "; ".join(problems)
    return metadata, page.text if 200 <= response.status < 300 else None


def _derive_records(
    source: Message, file_name: str, record_index: int, config: _JobConfig
) -> tuple[bytes, bytes | None]:
    """Build the gzipped metadata record for a response, and its conversion record if text was extracted."""
    metadata, text = _extract_metadata_and_text(source, config.limits)
    source_headers = [
        ": ".join(field)
        for field in metadata.get("http_headers", ())
        if field[0].lower() in config.carried_headers
    ]
    source_key = f"{file_name} {record_index} {source['WARC-Record-ID']}"
    metadata_id = record_id(f"metadata {source_key}")
    conversion_id = record_id(f"conversion {source_key}")

    def build_record(
        warc_type: str,
        warc_id: str,
        concurrent_id: str | None,
        content_type: str,
        content: str,
    ) -> bytes:
        fields = [
            ("WARC-Type", warc_type),
            ("WARC-Record-ID", warc_id),
            ("WARC-Date", config.date),
            ("WARC-Target-URI", source["WARC-Target-URI"]),
            ("WARC-Refers-To", source["WARC-Record-ID"]),
            ("WARC-Concurrent-To", concurrent_id),
            ("WARC-Source-Date", source["WARC-Date"]),
            ("WARC-Source-Payload-Digest", metadata.get("payload_digest")),
            *(("WARC-Source-Header", header) for header in source_headers),
            ("WARC-Source-Problem", metadata.get("problem")),
            ("Content-Type", content_type),
        ]
        return gzip_record(fields, content.encode(errors="replace"))

    metadata_json = _JSON.encode(
        {"source_file": file_name, "source_record": record_index, **metadata}
    )
    if text is None:
        return (
            build_record(
                "metadata", metadata_id, None, "application/json", metadata_json
            ),
            None,
        )
    conversion = build_record(
        "conversion", conversion_id, None, "text/plain; charset=utf-8", text
    )
    return (
        build_record(
            "metadata", metadata_id, conversion_id, "application/json", metadata_json
        ),
        conversion,
    )


def _warcinfo_record(name: str, source_name: str, date: str) -> bytes:
    fields = [
        ("WARC-Type", "warcinfo"),
        ("WARC-Record-ID", record_id(f"warcinfo {name} {date}")),
        ("WARC-Date", date),
        ("WARC-Filename", name),
        ("Content-Type", "application/warc-fields"),
    ]
    return gzip_record(
        fields,
        f"software: houselights\r\ndescription: derived from {source_name}\r\n".encode(),
    )


def _derive_file(path: str, config: _JobConfig) -> dict:
    source_name = path.removeprefix(f"{config.source_folder}/")
    # Append a hash of the relative path, since archives in different subfolders may share a name.
    stem = f"{posixpath.basename(path).partition('.warc')[0]}-{hashlib.sha1(source_name.encode()).hexdigest()[:12]}"
    counts = Counter(n_responses=0, n_conversions=0)
    errors = set()
    with (
        task_files.create_file(f"{config.folder}/{stem}.wat.gz") as metadata_file,
        task_files.create_file(f"{config.folder}/{stem}.wet.gz") as text_file,
    ):
        for file, extension in ((metadata_file, "wat"), (text_file, "wet")):
            file.write(
                _warcinfo_record(f"{stem}.{extension}.gz", source_name, config.date)
            )
        for record_index, source in enumerate(
            iter_archive_records(path, errors.add, config.limits)
        ):
            if (source["WARC-Type"] or "").lower() == "response":
                derived = _derive_records(source, source_name, record_index, config)
                for file, record, count_key in zip(
                    (metadata_file, text_file), derived, counts
                ):
                    if record:
                        file.write(record)
                        counts[count_key] += 1
    return {
        "source": source_name,
        "stem": stem,
        **counts,
        "error": "; ".join(sorted(errors)) or None,
    }


def build_derivatives(
    spark: SparkSession,
    source_folder: str,
    folder: str,
    date: str,
    carried_headers: Collection[str] = (),
    limits: ParserLimits = ParserLimits(),
) -> DataFrame:
    """Write ``<stem>.wat.gz`` and ``<stem>.wet.gz`` to a new or empty folder for each archive under ``source_folder``.

    Every response gets a metadata record with all its WARC and HTTP headers, its digests, and the page's title, meta
    tags and links. A successful HTML or plain-text response also gets a conversion record with its text, even if empty.
    Both records reference the response by id, and the metadata record also references the conversion. Both include
    ``date``, the job's ISO 8601 timestamp, and the HTTP headers listed in ``carried_headers``. Responses are not
    deduplicated, and other record types are skipped.

    A response that is partly or fully unparseable has ``problem`` set; any recovered text is kept. Returns one row per
    ``source`` file with its ``stem``, record counts, and an ``error`` if the file is corrupt. Complete records before
    and after a corrupt section are still converted. Each record must fit in a task's memory.
    """
    folders = Folder(spark, source_folder).uri(), task_files.create_output_folder(
        spark, folder
    )
    config = _JobConfig(
        *folders, date, {name.lower() for name in carried_headers}, limits
    )

    def derive_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reports = [_derive_file(path, config) for path in batch["path"].to_pylist()]
            yield pa.RecordBatch.from_pylist(reports, _REPORT_SCHEMA)

    reports = list_archives(spark, source_folder).mapInArrow(
        derive_files, from_arrow_schema(_REPORT_SCHEMA)
    )
    return materialize(reports, "derivatives")


def read_derivatives(spark: SparkSession, folder: str) -> DataFrame:
    """Read WAT and WET files, with ``text`` set for conversion records and ``metadata`` for metadata records.

    Both record types have ``source_payload_digest``, the copied ``source_headers`` and any ``problem``, and can be
    joined on ``refers_to``. A corrupt file adds an ``error`` row.
    """
    records = read_archives(spark, folder).where(
        "warc_type IS DISTINCT FROM 'warcinfo'"
    )
    warc_type = F.col("warc_type")
    content = F.col("block").cast("string")

    def get_source_values(name: str) -> Column:
        return F.filter(
            "fields", lambda field: field["name"] == f"WARC-Source-{name}"
        ).value

    return records.select(
        *FIELD_COLUMNS,
        "digest_ok",
        F.get(get_source_values("Payload-Digest"), 0).alias("source_payload_digest"),
        get_source_values("Header").alias("source_headers"),
        F.get(get_source_values("Problem"), 0).alias("problem"),
        F.when(warc_type == "conversion", content).alias("text"),
        F.when(warc_type == "metadata", F.from_json(content, METADATA_SCHEMA)).alias(
            "metadata"
        ),
        "error",
    )
