"""Test that an incremental load produces the same rows as a full load. The corrupt input files are intentional."""

import gzip
from dataclasses import replace
from unittest.mock import patch

import pytest

from houselights.cli import main
from houselights.operators.feeds import PLAY_FEED
from houselights.plans.loads import load_feed
from houselights.plans.top_up import compare_files, load_logs_incrementally
from houselights.plans.warehouse import Warehouse
from houselights.sources.literals import literal_table
from tests.support import list_data_files, rows
from tests.test_log_files import D1, D2, write_day_files, make_play_log_bytes


@pytest.fixture
def root(tmp_path):
    return tmp_path / "logs"


@pytest.fixture
def sources(make_sources, root):
    return replace(make_sources(), log_root=str(root))


def snapshot_tables(warehouse):
    plays_df = warehouse.facts(PLAY_FEED).with_columns(file_name="string").candidates()
    return [
        rows(df)
        for df in (
            plays_df,
            warehouse.audit(PLAY_FEED).read(),
            warehouse.log_manifest.read(),
        )
    ]


def test_incremental_load_matches_full_load_for_late_repaired_resent_and_deleted_files(
    spark, sources, warehouse, root, tmp_path
):
    valid_gzip = gzip.compress(make_play_log_bytes("b1", "b2"))
    log_with_reject = make_play_log_bytes("a", "a") + make_play_log_bytes(
        "bad", idx="n/a"
    )
    write_day_files(root, D1, {"a.log": log_with_reject, "b.gz": valid_gzip[:-9]})
    write_day_files(
        root,
        D2,
        {
            "a.log": log_with_reject,
            "grown.log": make_play_log_bytes("g"),
            "gone.log": log_with_reject,
        },
    )
    load_feed(PLAY_FEED, sources, warehouse)
    partition_path = f"{warehouse.facts(PLAY_FEED).path}/load_date={D1}"
    files_before = set(list_data_files(partition_path))

    write_day_files(
        root,
        D1,
        {"b.gz": valid_gzip, "_late/c.log": log_with_reject, "cut.gz": valid_gzip[:-9]},
    )
    write_day_files(root, D2, {"grown.log": make_play_log_bytes("g", "h")})
    (root / "2016/08/02/gone.log").unlink()
    assert rows(
        load_logs_incrementally(sources, warehouse),
        "load_date",
        "file_name",
        "change",
        "old_rows",
    ) == [
        (D1, "_late/c.log", "new", 0),
        (D1, "b.gz", "resent", 0),
        (D1, "cut.gz", "new", 0),
        (D2, "gone.log", "withdrawn", 3),
        (D2, "grown.log", "resent", 1),
    ]
    assert files_before < set(list_data_files(partition_path))
    load_feed(
        PLAY_FEED,
        sources,
        full_load_warehouse := Warehouse(spark, str(tmp_path / "anew")),
    )
    assert snapshot_tables(warehouse) == snapshot_tables(full_load_warehouse)
    assert load_logs_incrementally(sources, warehouse).isEmpty()


def test_retry_after_interruption_avoids_duplicates_and_skips_loaded_files_and_expired_days(
    sources, warehouse, root
):
    write_day_files(root, D1, {"a.log": make_play_log_bytes("a")})
    write_day_files(root, D2, {"a.log": make_play_log_bytes("expired")})
    load_feed(PLAY_FEED, sources, warehouse)
    # Change the loaded file's content but not its size, so an unintended re-read shows up in the results.
    write_day_files(
        root, D1, {"a.log": make_play_log_bytes("z"), "b.log": make_play_log_bytes("b")}
    )
    (root / "2016/08/02/a.log").unlink()
    with patch(
        "houselights.plans.top_up.record_audit", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        load_logs_incrementally(sources, warehouse)

    path_args = [
        "--sources",
        sources.folder,
        "--logs",
        str(root),
        "--warehouse",
        warehouse.root,
    ]
    main(["top-up-logs", f"--first={D1}", f"--last={D2}", *path_args])
    assert rows(warehouse.facts(PLAY_FEED).read(), "uuid") == [
        ("a",),
        ("b",),
        ("expired",),
    ]
    assert rows(warehouse.audit(PLAY_FEED).read(), "load_date", "loaded_rows") == [
        (D1, 2),
        (D2, 1),
    ]
    assert rows(warehouse.log_manifest.read(), "loaded_rows") == [(1,)] * 3


def test_file_is_flagged_for_reload_when_stored_rows_lack_its_name(spark):
    file_schema = "load_date int, file_name string"
    source_files_df = literal_table(
        spark, [(D1, "a", 5), (D1, "empty", 0)], f"{file_schema}, bytes long"
    )
    manifest_df = source_files_df.selectExpr(
        "*", "if(bytes > 0, 2, 0) AS candidate_rows"
    )
    comparison_df = compare_files(
        source_files_df,
        manifest_df,
        literal_table(spark, [(D1, None)] * 2, file_schema),
    )
    changes = {
        name: change
        for name, change in comparison_df.select("file_name", "change").collect()
    }
    assert changes == {"a": "out_of_step", "empty": None, None: "withdrawn"}
