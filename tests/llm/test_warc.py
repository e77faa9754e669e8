"""Derivative WARC records match and reference their source responses. All pages and ids here are synthetic."""

import base64
import gzip
import hashlib
import time
import zlib
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest

from houselights.llm.html_pages import parse_page
from houselights.llm.warc_derivatives import build_derivatives, read_derivatives
from houselights.llm.warc_files import read_archives, write_responses
from houselights.llm.warc_records import (
    HttpResponse,
    ParserLimits,
    digest,
    digest_matches,
    gunzip,
    read_records,
)
from tests.llm import corpora
from tests.llm.corpora import documents, sort_rows

CAPTURES = "url string, date string, message binary"
CRAWLED = "2020-01-01T00:00:00Z"
DERIVED = "2020-02-02T00:00:00Z"
HTML_PAGE = """<!DOCTYPE html><html><head><meta charset="utf-8"><TITLE>Caf&eacute;
 menu</TITLE><style>p{margin:0}</style><script>var t="</p><a href=no>";</script></head><body><!-- <p>hidden -->
<h1 title="a > b">Tea &amp; <b>ca</b>ke</h1><p>1 < 2,
  &lt;really&gt;<br><A HREF='/next?a=1&amp;b=2'>Next</A> <img src=pic.png><p>Open"""
EXPECTED_TEXT = "Tea & cake\n1 < 2, <really>\nNext\nOpen"


def make_http_response(body, status="200 OK", **headers):
    fields = {"Content_Type": "text/html"} | headers
    header_text = "".join(
        f"{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    return f"HTTP/1.1 {status}\r\n{header_text}\r\n".encode() + body


def record(record_id, block, kind="response", block_digest=None):
    header_text = (
        f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-Record-ID: <urn:test:{record_id}>\r\nWARC-Date: {CRAWLED}\r\n"
        f"WARC-Target-URI: http://example.org/{record_id}\r\nX-Note: folded\r\n\tline\r\n"
        f"WARC-Block-Digest: {block_digest or digest(block)}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return header_text.encode() + block + b"\r\n\r\n"


def test_parse_page_extracts_text_title_metadata_and_links():
    links = [
        {"tag": "a", "url": "/next?a=1&b=2", "text": "Next"},
        {"tag": "img", "url": "pic.png", "text": ""},
    ]
    assert parse_page(HTML_PAGE) == (
        EXPECTED_TEXT,
        "Café menu",
        [{"charset": "utf-8"}],
        links,
    )


@pytest.mark.parametrize(
    "opening",
    ["<!--", "<script>", "<a ", '<p a="', "<", "<title", "<a href=x ", "&#", "1"],
)
def test_parses_unclosed_markup_in_linear_time(opening):
    start = time.process_time()
    parse_page("&#" + opening * 100_000)
    assert time.process_time() - start < 2


def test_digests_use_standard_formats():
    assert digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    declared_digests = (
        digest(b""),
        "MD5:d41d8cd98f00b204e9800998ecf8427e",
        digest(b"x"),
        "crc:1",
        None,
    )
    assert [digest_matches(declared, b"") for declared in declared_digests] == [
        True,
        True,
        False,
        None,
        None,
    ]
    for algorithm in ("md5", "sha256", "sha512"):
        assert digest_matches(
            f"{algorithm}:{base64.b32encode(hashlib.new(algorithm, b'x').digest()).decode()}",
            b"x",
        )


def test_reads_records_across_chunk_boundaries_and_rejects_corrupt_streams():
    members = [gzip.compress(record(n, b"\r\n\r\n" * n)) for n in range(3)]
    stream = b"".join(members)
    for size in (2, 7, 1000):
        chunks = [stream[start : start + size] for start in range(0, len(stream), size)]
        assert [
            len(warc_record.block) for warc_record in read_records(gunzip(chunks))
        ] == [0, 4, 8]
    for corrupt_stream in (
        members[0] + members[1][:5],
        members[0] + members[1][:-3],
        members[0] + b"junk",
        b"no\narchive\n\n",
    ):
        with pytest.raises(ValueError):
            list(read_records(gunzip([corrupt_stream])))


@pytest.mark.parametrize(
    "message",
    [
        make_http_response(
            "café".encode("latin-1"), Content_Type="text/html; charset=ISO-8859-1"
        ),
        make_http_response("café".encode("utf-16")),
        make_http_response("café".encode(), Content_Type="text/html; charset=hex"),
        make_http_response(gzip.compress("café".encode()), Content_Encoding="gzip"),
        make_http_response(
            zlib.compress("café".encode(), wbits=-15), Content_Encoding="deflate"
        ),
        make_http_response(
            b"4;x=y\r\ncaf\xc3\r\n1\r\n\xa9\r\n0\r\n\r\n", Transfer_Encoding="chunked"
        ),
        make_http_response("café".encode(), Transfer_Encoding="chunked"),
    ],
)
def test_decodes_http_encodings_and_charsets(message):
    assert HttpResponse(message).text() == "café"


ARTICLE_TEXT = f"A day in the country.\n{corpora.generate_prose(1, 3000)}"
GZIPPED = {"Content_Encoding": "gzip"}
CHUNKED = {"Transfer_Encoding": "chunked"}
LATE_CHARSET_PAGE = f"<head><!--{' ' * 5000}--><meta charset=latin-1></head>café"
# Each case is (body, headers, expected text prefix, whether a problem must be reported).
BODY_CASES = {
    "chunks joined before": (ARTICLE_TEXT.encode(), CHUNKED, ARTICLE_TEXT, False),
    "a first line like a chunk size": (
        f"20\n{ARTICLE_TEXT}".encode(),
        CHUNKED,
        f"20\n{ARTICLE_TEXT}",
        True,
    ),
    "a first line like the last chunk": (
        f"0\n{ARTICLE_TEXT}".encode(),
        CHUNKED,
        f"0\n{ARTICLE_TEXT}",
        True,
    ),
    "chunks cut off": (b"3\r\nabc\r\n9\r\ndef", CHUNKED, "abcdef", True),
    "two members": (
        gzip.compress(b"one ") + gzip.compress(b"two"),
        GZIPPED,
        "one two",
        False,
    ),
    "member cut off": (
        gzip.compress(ARTICLE_TEXT.encode())[:2000],
        GZIPPED,
        ARTICLE_TEXT[:2000],
        True,
    ),
    "body cut off": (b"abc", {"Content_Length": 9}, "abc", True),
    "late charset": (LATE_CHARSET_PAGE.encode("latin-1"), {}, LATE_CHARSET_PAGE, False),
    "unknown charset": ("café".encode("latin-1"), {}, "caf", True),
}


@pytest.mark.parametrize("case", BODY_CASES)
def test_body_decodes_fully_or_reports_problem(case):
    body, headers, expected_prefix, has_problem = BODY_CASES[case]
    response = HttpResponse(make_http_response(body, **headers))
    assert (
        response.text().startswith(expected_prefix)
        and bool(response.problems) == has_problem
    )


def test_parser_limits_are_enforced_and_can_be_disabled():
    gzip_bomb = make_http_response(gzip.compress(b"a" * 600) * 2, **GZIPPED)
    strict_limits = ParserLimits(1000, 1000)
    no_limits = ParserLimits(None, None)
    with pytest.raises(ValueError, match="too large"):
        HttpResponse(gzip_bomb, strict_limits).text()
    assert len(HttpResponse(gzip_bomb, no_limits).text()) == 1200

    stream = record("9" * 2000, b"long head") + record(1, b"next")
    chunks = [stream[start : start + 100] for start in range(0, len(stream), 100)]
    errors = []
    assert [
        warc_record.block
        for warc_record in read_records(chunks, errors.append, strict_limits)
    ] == [b"next"] and len(errors) == 1
    assert [
        warc_record.block for warc_record in read_records(chunks, limits=no_limits)
    ] == [b"long head", b"next"]


@pytest.mark.parametrize("size", [2, 7, 1000])
def test_reader_recovers_after_corrupt_record(size):
    first, middle, last = (record(n, b"block %d" % n) for n in range(3))
    # Deliberately corrupted archives.
    streams = [
        first + corrupt + last
        for corrupt in (b"junk\r\n", middle.replace(b"Content-Length", b"Content-Lost"))
    ]
    streams.append(
        gzip.compress(first)
        + gzip.compress(middle)[:10]
        + b"\xff" * 40
        + gzip.compress(last)
    )
    for stream in streams:
        chunks, errors = [
            stream[start : start + size] for start in range(0, len(stream), size)
        ], []
        blocks = [
            warc_record.block
            for warc_record in read_records(
                gunzip(chunks, errors.append), errors.append
            )
        ]
        assert blocks == [b"block 0", b"block 2"] and len(errors) == 1


def test_sample_page_text_matches_stdlib_parser(sample_dir):
    class VisibleTextParser(HTMLParser):
        def __init__(self, html):
            super().__init__()
            self.hidden_by, self.parts = None, []
            self.feed(html)
            self.close()

        def handle_starttag(self, tag, attrs):
            self.hidden_by = self.hidden_by or (
                tag if tag in ("script", "style", "template", "title") else None
            )

        def handle_endtag(self, tag):
            self.hidden_by = None if tag == self.hidden_by else self.hidden_by

        def handle_data(self, data):
            self.parts += [] if self.hidden_by else data.split()

    pages = pq.read_table(f"{sample_dir}/pages.parquet")["html"].drop_null().to_pylist()
    assert pages and all(
        "".join(parse_page(html).text.split()) == "".join(VisibleTextParser(html).parts)
        for html in pages
    )


def test_builds_expected_derivatives_from_known_archives(spark, tmp_path):
    records = [
        record(0, b"software: test\r\n", "warcinfo"),
        record(1, b"GET / HTTP/1.1\r\n\r\n", "request"),
        record(2, make_http_response(HTML_PAGE.encode(), Server="test")),
        record(3, make_http_response(b"<p>Gone", "404 Not Found")),
        record(
            4,
            make_http_response(
                b"\x89PNG\r\n\r\nWARC/1.0\r\n", Content_Type="image/png"
            ),
            block_digest=digest(b"other"),
        ),
        record(5, b"no response at all"),
    ]
    (tmp_path / "in/a b").mkdir(parents=True)
    (tmp_path / "in/crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    # A deliberately truncated archive.
    (tmp_path / "in/a b/crawl.warc").write_bytes(
        record(6, make_http_response(b"a\n b", Content_Type="text/plain"))
        + records[2][:-30]
    )

    report_df = build_derivatives(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), DERIVED
    )
    assert sort_rows(report_df.drop("stem").collect()) == [
        ("a b/crawl.warc", 1, 1, "a record is cut off"),
        ("crawl.warc.gz", 4, 1, None),
    ]
    derivatives = {
        (row.warc_type, row.refers_to): row
        for row in read_derivatives(spark, str(tmp_path / "out")).collect()
    }
    assert len(derivatives) == 7 and all(
        row.digest_ok and row.date == DERIVED for row in derivatives.values()
    )

    conversion_row = derivatives["conversion", "<urn:test:2>"]
    metadata_row = derivatives["metadata", "<urn:test:2>"]
    assert (conversion_row.text, conversion_row.target_uri) == (
        EXPECTED_TEXT,
        "http://example.org/2",
    )
    assert metadata_row.concurrent_to == conversion_row.record_id
    assert (
        conversion_row.source_payload_digest
        == metadata_row.metadata.payload_digest
        == digest(HTML_PAGE.encode())
    )
    assert metadata_row.metadata.http_headers == [
        ["Content-Type", "text/html"],
        ["Server", "test"],
    ]
    assert ["X-Note", "folded line"] in metadata_row.metadata.warc_headers
    assert (metadata_row.metadata.title, metadata_row.metadata.source_record) == (
        "Café menu",
        2,
    )
    assert derivatives["conversion", "<urn:test:6>"].text == "a\n b"
    unconverted_metadata = [
        derivatives["metadata", f"<urn:test:{n}>"].metadata for n in (3, 4, 5)
    ]
    assert [
        (meta.http_status, meta.source_digest_ok, bool(meta.problem))
        for meta in unconverted_metadata
    ] == [
        (404, True, False),
        (200, False, True),
        (None, True, True),
    ]

    build_derivatives(spark, str(tmp_path / "in"), str(tmp_path / "again"), DERIVED)
    run_outputs = [
        {path.name: path.read_bytes() for path in (tmp_path / name).iterdir()}
        for name in ("out", "again")
    ]
    assert run_outputs[0] == run_outputs[1]
    for content in run_outputs[0].values():
        while content:
            decompressor = zlib.decompressobj(31)
            assert len(list(read_records([decompressor.decompress(content)]))) == 1
            content = decompressor.unused_data


def test_truncated_text_is_kept_and_flagged_on_both_records(spark, tmp_path):
    capture = (
        "http://example.org/",
        CRAWLED,
        make_http_response(b"<p>Half a", Content_Length=99, Content_Language="en"),
    )
    write_responses(documents(spark, [capture], CAPTURES), str(tmp_path / "in"))
    build_derivatives(
        spark,
        str(tmp_path / "in"),
        str(tmp_path / "out"),
        DERIVED,
        ["content-language"],
    )
    derivatives_df = read_derivatives(spark, str(tmp_path / "out")).select(
        "text", "problem", "source_headers"
    )
    shared_fields = ("the body is cut off", ["Content-Language: en"])
    assert sort_rows(derivatives_df.collect()) == [
        ("Half a", *shared_fields),
        (None, *shared_fields),
    ]


def test_edge_case_captures_round_trip(spark, tmp_path):
    duplicate = ("http://example.org/é", CRAWLED, make_http_response(b""))
    rows = [
        duplicate,
        duplicate,
        (None, None, None),
        ("http://example.org/long", CRAWLED, make_http_response(b"<p>word " * 300_000)),
    ]
    header_injection = ("http://example.org/\r\nWARC-Type: forged", CRAWLED, b"")
    write_responses(
        corpora.with_clashing_columns(
            documents(spark, [*rows, header_injection], CAPTURES)
        ),
        str(tmp_path / "in"),
    )
    responses_df = read_archives(spark, str(tmp_path / "in")).filter(
        "digest_ok AND warc_type = 'response'"
    )
    assert sort_rows(
        responses_df.select("target_uri", "date", "block").collect()
    ) == sort_rows(
        [(url, date, message or b"") for url, date, message in rows]
        + [(header_injection[0].replace("\r\n", "  "), *header_injection[1:])]
    )
    build_derivatives(spark, str(tmp_path / "in"), str(tmp_path / "out"), DERIVED)
    derivatives = read_derivatives(spark, str(tmp_path / "out")).collect()
    assert {row.refers_to for row in derivatives} == {
        row.record_id for row in responses_df.collect()
    }
    assert len({row.record_id for row in derivatives}) == 5 + 3
    assert sorted(len(row.text) for row in derivatives if row.text is not None) == [
        0,
        0,
        5 * 300_000 - 1,
    ]


def test_empty_input_produces_no_archives_or_derivatives(spark, tmp_path):
    assert write_responses(
        documents(spark, [], CAPTURES), str(tmp_path / "in")
    ).isEmpty()
    assert build_derivatives(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), DERIVED
    ).isEmpty()
    assert read_derivatives(spark, str(tmp_path / "out")).isEmpty()
