"""Tests that days failing the quality gate never overwrite stored data. Invalid lines and corrupt files are deliberate."""

import gzip
from dataclasses import replace

import pytest

from houselights.cli import main
from houselights.days import Days
from houselights.operators.feeds import PLAY_FEED
from houselights.plans.load_gate import LoadQualityGate
from houselights.plans.loads import load_feed
from houselights.plans.warehouse import Warehouse
from houselights.sources.literals import literal_table
from tests.support import make_play, rows
from tests.test_log_files import D1, D2, write_day_files, make_play_log_bytes


def test_verdicts_at_threshold_boundaries(spark):
    schema = "load_date int, candidate_rows long, loaded_rows long"
    stored_df = literal_table(
        spark, [(1, 100, 100), (2, 100, 100), (3, 100, 100), (6, 4, 0)], schema
    )
    staged_df = literal_table(
        spark, [(1, 90, 90), (2, 89, 89), (4, 10, 5), (5, 11, 5)], schema
    )
    verdicts = [
        verdict
        for _, verdict in rows(
            LoadQualityGate().judge(staged_df, stored_df), "load_date", "verdict"
        )
    ]
    assert verdicts == [
        "published",
        "shrunk",
        "vanished",
        "published",
        "many_rejects",
        "published",
    ]
    assert set(rows(LoadQualityGate(0, 0).judge(staged_df, stored_df), "verdict")) == {
        ("published",)
    }


def test_blocked_day_keeps_existing_rows_rejects_audit_and_manifest(
    spark, make_sources, warehouse, tmp_path
):
    root = tmp_path / "logs"
    valid_gzip = gzip.compress(
        make_play_log_bytes("b", "c") + make_play_log_bytes("bad", idx="n/a")
    )
    sources = replace(make_sources(), log_root=str(root))
    write_day_files(root, D1, {"a.log": make_play_log_bytes("a"), "b.gz": valid_gzip})
    write_day_files(root, D2, {"a.log": make_play_log_bytes("old")})
    load_feed(PLAY_FEED, sources, warehouse)

    write_day_files(
        root,
        D1,
        {
            "a.log": make_play_log_bytes("x") + make_play_log_bytes("worse", idx="n/a"),
            "b.gz": valid_gzip[:-9],
        },
    )
    write_day_files(root, D2, {"a.log": make_play_log_bytes("new", "new")})
    rerun_warehouse = Warehouse(spark, warehouse.root, run="again")
    table = warehouse.facts(PLAY_FEED)
    assert LoadQualityGate().load(
        PLAY_FEED, sources, rerun_warehouse, Days.between(20160731, D2)
    ) == Days.of([D1])
    assert rows(table.read(), "uuid") == [("a",), ("b",), ("c",), ("new",), ("new",)]
    assert (
        rows(table.rejects(), "uuid") == [("bad",)] and not table.publisher.leftovers()
    )
    assert rows(
        warehouse.sql("SELECT load_date, loaded_rows, run FROM plays_audit")
    ) == [(D1, 3, ""), (D2, 2, "again")]
    assert rows(warehouse.log_manifest.read(), "status") == [("loaded",)] * 3
    assert rows(warehouse.sql("SELECT * FROM plays_verdicts")) == [
        (D1, 3, 2, 1, "shrunk", "again"),
        (D2, 1, 2, 2, "published", "again"),
    ]


def test_empty_source_fails_command_and_preserves_existing_rows(
    make_sources, warehouse
):
    load_feed(
        PLAY_FEED,
        make_sources(play_log=[make_play("2016-08-01 10:00", "a")]),
        warehouse,
    )
    path_args = ["--sources", make_sources().folder, "--warehouse", warehouse.root]
    with pytest.raises(SystemExit, match=f"held back: {D1}"):
        main(["gated-load", "plays", f"--first={D1}", f"--last={D1}", *path_args])
    assert rows(warehouse.facts(PLAY_FEED).read(), "uuid") == [("a",)]
