"""Tests that the stream tolerates corrupt files and loads each line exactly once. Files are corrupted deliberately."""

import gzip
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from houselights.cli import main
from houselights.sources.raw import Sources
from houselights.streaming.inbox import Inbox
from houselights.streaming.log_files import InspectedPlayIngest
from tests.support import list_data_files, rows
from tests.test_log_files import D1, D2, write_day_files, make_play_log_bytes

VALID_GZIP = gzip.compress(make_play_log_bytes("b1", "b2"))
TRUNCATED_GZIP = VALID_GZIP[:-10]


@pytest.fixture
def run(spark, odd_dir, tmp_path):
    """Provide a function that writes files to the inbox and runs a new job instance to completion."""

    def ingest_files(files, day=D1):
        write_day_files(tmp_path / "inbox/play_log", day, files)
        job = InspectedPlayIngest(spark, str(tmp_path / "job"))
        job.start(
            Inbox(Sources(spark, odd_dir), str(tmp_path / "inbox"))
        ).awaitTermination()
        return job

    return ingest_files


def accounts(job):
    return [uuid for (uuid,) in rows(job.result(), "uuid")]


def test_corrupt_file_is_quarantined_and_loaded_after_redelivery(run):
    valid_files = {
        "a.log": make_play_log_bytes("a", "x" * 999),
        "odd folder/100% zipped": gzip.compress(make_play_log_bytes("c")),
    }
    job = run({**valid_files, "b.gz": TRUNCATED_GZIP})
    assert accounts(job) == ["a", "c"]
    assert rows(job.set_aside(), "file_name", "reason") == [
        ("b.gz", "gzip: Truncated compressed stream")
    ]

    job = run({"b.gz": VALID_GZIP, "d.log": make_play_log_bytes("d")})
    assert job.set_aside().isEmpty()
    main(["compact", str(D1), "--out", job.root])
    assert len(list_data_files(job.findings.path)) == 2 and accounts(run({})) == [
        "a",
        "b1",
        "b2",
        "c",
        "d",
    ]
    assert rows(
        job.manifest(), "file_name", "status", "batch", "candidate_rows", "loaded_rows"
    ) == [
        ("a.log", "loaded", 0, 2, 1),
        ("b.gz", "loaded", 1, 2, 2),
        ("d.log", "loaded", 1, 1, 1),
        ("odd folder/100% zipped", "loaded", 0, 1, 1),
    ]


@pytest.mark.parametrize("rows_are_stored", [False, True])
def test_file_repaired_between_failure_and_restart_is_loaded_once(run, rows_are_stored):
    original_absorb = InspectedPlayIngest.absorb

    def fail_batch(*args):
        if rows_are_stored:
            original_absorb(*args)
        raise RuntimeError("stopped")

    with patch.object(InspectedPlayIngest, "absorb", fail_batch), pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        run({"a.log": make_play_log_bytes("a"), "b.gz": TRUNCATED_GZIP})
    assert accounts(run({"b.gz": VALID_GZIP, "c.log": make_play_log_bytes("c")})) == [
        "a",
        "b1",
        "b2",
        "c",
    ]


def test_batch_with_only_corrupt_files_is_recorded_once(run):
    run({"b.gz": TRUNCATED_GZIP, "../stray.log": make_play_log_bytes("outside")})
    job = run({"b.gz": TRUNCATED_GZIP}, D2)
    assert accounts(job) == [] and rows(job.findings.read(), "load_date", "batch") == [
        (D1, 0),
        (D2, 1),
    ]
