"""Tests that every log file is loaded or recorded as damaged or skipped. Corrupt test files are intentional."""

import bz2
import gzip
import random
from dataclasses import replace
from unittest.mock import MagicMock

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyarrow import fs

from houselights.cli import main
from houselights.days import Days
from houselights.operators.feeds import PLAY_FEED
from houselights.plans.loads import load_feed, reload_changed_logs
from houselights.sources.files import Folder
from houselights.sources.log_files import (
    StorageReadError,
    inspect_file,
    iter_line_blocks,
)
from houselights.sources.logs import LogFiles
from tests.support import list_data_files, get_physical_plan, make_play, rows

D1, D2 = 20160801, 20160802


def write_day_files(root, day, files):
    for name, content in files.items():
        path = root / f"2016/08/0{day % 10}" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)


def make_play_log_bytes(*uuids, **fields):
    return "".join(
        make_play("2016-08-01 10:00", uuid, **fields)["line"] + "\n" for uuid in uuids
    ).encode()


def holding(content):
    """Return a mock file system that serves `content` for every path."""
    return MagicMock(
        open_input_stream=lambda path, compression: pa.BufferReader(content)
    )


@given(
    st.lists(st.sampled_from([b"a", b"bc", b"\n", b"\r", b"\r\n"])).map(b"".join),
    st.integers(1, 9),
)
def test_line_splitting_is_independent_of_block_boundaries(text, block_bytes):
    expected = b"".join(line + b"\n" for line in text.splitlines())
    for content in (text, gzip.compress(text)):
        assert b"".join(iter_line_blocks(holding(content), "", block_bytes)) == expected


@pytest.mark.parametrize("codec", ["gzip", "bz2", "zstd", "lz4"])
def test_truncated_compressed_file_is_marked_damaged(codec):
    text = make_play_log_bytes(*map(str, range(30)))
    compressed = (
        bz2.compress(text) if codec == "bz2" else pa.compress(text, codec, asbytes=True)
    )
    assert inspect_file(holding(compressed + compressed), "", "a.log") == {
        "format": codec,
        "status": "loaded",
        "line_count": 60,
    }
    for size in range(4, len(compressed)):
        for content in (compressed[:size], compressed + compressed[:size]):
            assert inspect_file(holding(content), "", "a.log")["status"] == "damaged"


def test_bad_checksum_trailing_bytes_and_random_bytes_are_marked_damaged():
    compressed = gzip.compress(make_play_log_bytes("a"))
    for content in (
        compressed[:-8] + bytes(4) + compressed[-4:],
        compressed + b"more",
        compressed[:1],
        random.Random(0).randbytes(500),
    ):
        assert inspect_file(holding(content), "", "a.log.gz")["status"] == "damaged"


def test_text_file_with_checksum_mismatch_is_marked_damaged(spark, tmp_path):
    text = make_play_log_bytes(*map(str, range(30)))
    Folder(spark, str(tmp_path)).write("a.log", text)
    for content in (text, text[:1024], text + b"more", text.upper()):
        (tmp_path / "a.log").write_bytes(content)
        status = inspect_file(fs.LocalFileSystem(), str(tmp_path), "a.log")["status"]
        assert status == ("loaded" if content == text else "damaged")


def test_storage_failure_raises_instead_of_marking_file_damaged(tmp_path):
    mock_fs = MagicMock()
    mock_fs.open_input_stream().__enter__().readinto.side_effect = OSError("timed out")
    with pytest.raises(StorageReadError):
        inspect_file(mock_fs, "", "a.log.gz")
    with pytest.raises(FileNotFoundError):
        inspect_file(fs.LocalFileSystem(), str(tmp_path), "gone.log")


def test_reads_same_lines_regardless_of_file_name(spark, tmp_path):
    text = b"\xef\xbb\xbffirst\r\n\ncaf\xc3\xa9\rnot UTF-8: \xff\nlast"
    plain_names = [
        "a.log",
        "_b.log",
        "_late/c.log",
        ".d",
        "x=1/e.log",
        "f [1]{,}*%41:日志",
        "g.gz",
        "i\nj",
        "k.crc",
    ]
    gzip_files = dict.fromkeys(["l.gz", "_m.gz", "n.log"], gzip.compress(text))
    write_day_files(tmp_path, D1, {**dict.fromkeys(plain_names, text), **gzip_files})
    lines_df = (
        LogFiles.inspect(spark, str(tmp_path))
        .lines()
        .selectExpr("load_date", "file_name", "binary(line)")
    )
    assert rows(lines_df) == sorted(
        (D1, name, line)
        for name in (*plain_names, *gzip_files)
        for line in text[3:].splitlines()
    )


def test_regular_files_use_native_reader_and_files_added_after_inspection_are_deferred(
    spark, tmp_path
):
    write_day_files(
        tmp_path, D1, {"a.log": b"a\n", "c1/b.log.gz": gzip.compress(b"b\n")}
    )
    files = LogFiles.inspect(spark, str(tmp_path))
    write_day_files(tmp_path, D1, {"late.log": b"c\n"})
    assert rows(files.lines(), "line") == [
        ("a",),
        ("b",),
    ] and "Arrow" not in get_physical_plan(files.lines())


def test_damaged_file_is_isolated_and_loaded_once_after_redelivery(
    make_sources, warehouse, tmp_path, caplog
):
    root = tmp_path / "logs"
    large_gzip = gzip.compress(make_play_log_bytes(*map(str, range(2000))))
    mixed_log = (
        make_play_log_bytes("a", "a")
        + make_play_log_bytes("bad", idx="n/a")
        + b"\nno play\n"
    )
    skipped_files = {
        "_SUCCESS": b"",
        ".empty.crc": b"crc\0\0\0\2\0",
        "b.log._COPYING_": make_play_log_bytes("early"),
    }
    write_day_files(
        root,
        D1,
        {
            "a.log": mixed_log,
            "_b.log": make_play_log_bytes("b"),
            "cut.gz": large_gzip[:-900],
            "empty": b"",
            **skipped_files,
        },
    )
    write_day_files(root, D2, {"a.log": make_play_log_bytes("next day")})
    sources = replace(make_sources(), log_root=str(root))
    load_feed(PLAY_FEED, sources, warehouse)

    def read_manifest():
        manifest_df = warehouse.sql(
            "SELECT *, reason IS NOT NULL FROM log_manifest"
        ).drop("bytes", "format", "reason")
        return {tuple(row[:2]): row[2:] for row in rows(manifest_df)}

    expected = {
        (D1, "a.log"): ("loaded", 5, 3, 2, False),
        (D1, "_b.log"): ("loaded", 1, 1, 1, False),
        (D1, "cut.gz"): ("damaged", None, None, None, True),
        (D1, "empty"): ("loaded", 0, 0, 0, False),
        (D2, "a.log"): ("loaded", 1, 1, 1, False),
        **{(D1, name): ("skipped", None, None, None, True) for name in skipped_files},
    }
    table = warehouse.facts(PLAY_FEED)
    audit = warehouse.audit(PLAY_FEED)
    assert read_manifest() == expected and any(
        "cut.gz is set aside" in message for message in caplog.messages
    )
    assert rows(table.read(), "uuid") == [("a",), ("a",), ("b",), ("next day",)]
    assert [
        '"file_name":"a.log"' in record for (record,) in rows(table.rejects(), "record")
    ] == [True]
    assert rows(audit.read(), "load_date", "candidate_rows", "loaded_rows") == [
        (D1, 4, 3),
        (D2, 1, 1),
    ]

    write_day_files(root, D1, {"cut.gz": large_gzip})
    path_args = [
        "--sources",
        sources.folder,
        "--logs",
        str(root),
        "--warehouse",
        warehouse.root,
    ]
    next_day_files = list_data_files(f"{table.path}/load_date={D2}")
    main(["reload-logs", f"--first={D1}", f"--last={D2}", *path_args])
    assert list_data_files(f"{table.path}/load_date={D2}") == next_day_files
    assert not reload_changed_logs(sources, warehouse, Days.between(D1, D2))
    assert read_manifest() == expected | {
        (D1, "cut.gz"): ("loaded", 2000, 2000, 2000, False)
    }
    assert table.read().count() == 2004 and rows(audit.read(), "loaded_rows") == [
        (1,),
        (2003,),
    ]
