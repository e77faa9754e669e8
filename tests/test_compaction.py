"""Tests that compaction preserves all rows despite interruptions and concurrent streaming writes."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from houselights.cli import main
from houselights.days import Days
from houselights.operators.plays import play_candidates
from houselights.scratch import materialize
from houselights.sources.literals import literal_table
from houselights.sources.publishing import Publisher
from houselights.streaming.plays import PlayIngest
from tests.support import SimulatedInterrupt, list_data_files, make_play, rows

D1, D2, D3 = 20160801, 20160802, 20160803


@pytest.fixture(scope="module")
def delivery(spark):
    """Return a batch with an on-time play, a late play, an undated reject and a play for a still-open day."""
    plays = [
        make_play("2016-08-02 10:00"),
        make_play("2016-08-01 10:00", "late", D2),
        make_play("2016-08-03 10:00", "open"),
    ]
    undated_row = (D2, "x" + plays[0]["line"])
    raw_df = literal_table(
        spark,
        [undated_row, *((play["load_date"], play["line"]) for play in plays)],
        "load_date int, line string",
    )
    return materialize(play_candidates(raw_df).coalesce(1))


@pytest.fixture
def job(spark, tmp_path):
    return PlayIngest(spark, str(tmp_path))


def counts(job):
    return (
        rows(job.result().groupBy("uuid").count(), "count"),
        job.plays.rejects().count(),
    )


def test_compacts_micro_batches_to_one_file_per_partition_and_replay_is_idempotent(
    job, delivery, capsys
):
    for batch_id in range(50):
        job.absorb(delivery, batch_id)
    rows_before = rows(job.plays.candidates())
    open_day_files = list_data_files(f"{job.plays.path}/load_date={D3}")
    main(["compact", str(D2), "--out", job.root])
    assert f"merged on: {D2}" in capsys.readouterr().out
    compacted_files = list_data_files(job.root)
    assert (
        len(compacted_files) == 3 + 50
        and list_data_files(f"{job.plays.path}/load_date={D3}") == open_day_files
    )

    job.absorb(delivery, 49)
    assert not job.compact(D2)
    assert (
        list_data_files(job.root) == compacted_files
        and rows(job.plays.candidates()) == rows_before
    )
    with pytest.raises(ValueError, match="checkpoint"):
        job.absorb(delivery, 0)


@pytest.mark.parametrize("stopped_write", ["static", "dynamic"])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    job, delivery, stopped_write
):
    for batch_id in range(2):
        job.absorb(delivery, batch_id)
    original_write = Publisher._write

    def partial_write(publisher, df, path, folders, mode, notes):
        original_write(
            publisher,
            df.filter(F.col("date") == D1) if mode == stopped_write else df,
            path,
            folders,
            mode,
            notes,
        )
        if mode == stopped_write:
            raise SimulatedInterrupt

    with patch.object(Publisher, "_write", partial_write), pytest.raises(
        SimulatedInterrupt
    ):
        job.compact(D2)
    assert counts(job) == ([(2,)] * 3, 2)
    job.absorb(delivery, 2)
    assert job.compact(D2) == Days.of([D2]) and counts(job) == ([(3,)] * 3, 3)
    assert len(list_data_files(f"{job.plays.path}/load_date={D2}")) == 2


def test_keeps_late_batch_written_during_compaction(job, delivery):
    for batch_id in range(2):
        job.absorb(delivery, batch_id)
    original_commit = Publisher._commit
    late_batch_ids = [2]

    def commit_after_concurrent_write(*args):
        if late_batch_ids:
            PlayIngest(job.spark, job.root).absorb(delivery, late_batch_ids.pop())
        return original_commit(*args)

    with patch.object(Publisher, "_commit", commit_after_concurrent_write):
        job.compact(D2)
    assert (
        counts(job) == ([(3,)] * 3, 3)
        and len(list_data_files(f"{job.plays.path}/load_date={D2}")) == 2
    )
