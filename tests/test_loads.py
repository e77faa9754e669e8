import gzip
from dataclasses import replace
from pathlib import Path

import pytest

from houselights.days import Days
from houselights.operators.comments import comment_events
from houselights.operators.feeds import (
    GIFT_FEED,
    LIVE_VIEW_FEED,
    PAYMENT_FEED,
    PLAY_FEED,
)
from houselights.operators.gifts import gift_events
from houselights.operators.live_views import live_view_events
from houselights.operators.payments import payment_events
from houselights.operators.plays import play_events
from houselights.plans import queries
from houselights.plans.jobs import backfill
from houselights.plans.loads import load_feed
from houselights.plans.warehouse import Warehouse
from houselights.sources.literals import literal_table
from houselights.sources.logs import scan_logs
from houselights.sql_specs import get_spec_sql, build_standalone_sql
from tests.support import (
    assert_matches_sql,
    list_data_files,
    make_gift,
    make_order,
    make_play,
    rows,
    view,
    write_log,
)


def test_scan_logs_reads_subfolders_and_compressed_files(spark, tmp_path):
    root = tmp_path / "2001" / "02" / "03" / "日志 files"
    write_log(
        root,
        "top.log",
        [
            {"load_date": 20160717, "line": "a"},
            {"load_date": 20160719, "line": "skipped"},
        ],
    )
    write_log(root, "2020/01/01/deep.log", [{"load_date": 20160717, "line": ""}])
    (root / "2016/07/17/packed.log.gz").write_bytes(gzip.compress(b"b\n"))
    assert rows(scan_logs(spark, str(root), Days.between(20160717, 20160718))) == [
        (20160717, ""),
        (20160717, "a"),
        (20160717, "b"),
    ]
    assert scan_logs(spark, str(root), Days.of([20160718])).isEmpty()


def test_scan_logs_raises_on_missing_root(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        scan_logs(spark, str(tmp_path / "mistyped"))


def test_late_arriving_plays_do_not_overwrite_earlier_load(
    make_sources, warehouse, tmp_path
):
    lines = [
        make_play("2016-07-17 10:00", "first"),
        make_play("2016-07-17 11:00", "late", 20160718),
    ]
    write_log(tmp_path / "logs", "a.log", lines)
    sources = replace(make_sources(), log_root=str(tmp_path / "logs"))
    for day in (20160717, 20160718, 20160718):
        load_feed(PLAY_FEED, sources, warehouse, Days.of([day]))
    assert rows(warehouse.facts(PLAY_FEED).read(), "load_date", "date", "uuid") == [
        (20160717, 20160717, "first"),
        (20160718, 20160717, "late"),
    ]


def test_backfill_overwrites_facts_rejects_and_audits_only_in_date_range(
    make_sources, warehouse, caplog
):
    days = (20160801, 20160802, 20160803)
    initial_rows = [view(day, vid) for day in days for vid in ("1", "1", "1" * 12)]
    load_feed(LIVE_VIEW_FEED, make_sources(live_hour_fact=initial_rows), warehouse)

    corrected_sources = make_sources(
        live_hour_fact=[view(20160801, "ignored"), view(20160802, "2")]
    )
    backfill(
        "live_view_load",
        20160802,
        20160803,
        corrected_sources,
        Warehouse(warehouse.spark, warehouse.root, run="second"),
    )

    table = warehouse.facts(LIVE_VIEW_FEED)
    assert rows(table.read(), "date", "vid") == [
        (days[0], "1"),
        (days[0], "1"),
        (days[1], "2"),
    ]
    assert rows(table.rejects(), "load_date", "reason") == [(days[0], "too_long")]
    assert rows(warehouse.audit(LIVE_VIEW_FEED).read().drop("percentage")) == [
        (days[0], 3, 2, "66.66667%", ""),
        (days[1], 1, 1, "100.00000%", "second"),
    ]
    assert "live_views: no source rows on 20160803" in caplog.messages


def test_backfill_raises_when_start_is_after_end(make_sources, warehouse):
    with pytest.raises(ValueError, match="after its end"):
        backfill("live_view_load", 20160803, 20160802, make_sources(), warehouse)


def test_failed_read_leaves_warehouse_unchanged(make_sources, warehouse):
    load_feed(
        GIFT_FEED,
        make_sources(gift_eventlist=[make_gift("2016-07-17 10:00")]),
        warehouse,
    )
    files_before = list_data_files(warehouse.root)
    corrupt_sources = make_sources()
    Path(corrupt_sources.folder, "gift_eventlist.parquet").write_text(
        "deliberately not Parquet"
    )
    with pytest.raises(Exception, match="gift_eventlist"):
        load_feed(GIFT_FEED, corrupt_sources, warehouse)
    assert list_data_files(warehouse.root) == files_before


def test_source_table_can_be_overridden_with_dataframe(spark, make_sources):
    record = make_order("2016-07-17 10:00", cents=250, platform_id=110, order_status=3)
    schema = (
        "create_time int, pay_account string, paid_amount int, platform_id int, product_id int, title string, "
        "order_status int"
    )
    sources = replace(
        make_sources(),
        overrides={"pay_order": literal_table(spark, [record.values()], schema)},
    )
    assert rows(PAYMENT_FEED.rows(sources)) == [
        (20160717, "1", 10, 0, "1", "month", "a", 3)
    ]


@pytest.mark.parametrize(
    "transform, inputs",
    [
        (play_events, ["play_log"]),
        (comment_events, ["barrage_audit", "live_channel"]),
        (gift_events, ["gift_eventlist"]),
        (payment_events, ["pay_order"]),
        (live_view_events, ["live_hour_fact"]),
    ],
)
def test_each_transformation_works_on_plain_dataframes(
    spark, odd_dir, transform, inputs
):
    facts_df = transform(
        *(spark.read.parquet(f"{odd_dir}/{name}.parquet") for name in inputs)
    )
    assert_matches_sql(facts_df, odd_dir, get_spec_sql(transform.__name__))


def test_quarantine_contains_exactly_the_rejected_candidates(spark, odd_dir):
    rejects_df = queries.load_rejects(spark, odd_dir)
    expected_sql = build_standalone_sql(
        "SELECT * FROM load_candidates WHERE reason IS NOT NULL"
    )
    assert_matches_sql(rejects_df.drop("record"), odd_dir, expected_sql)
    assert any("x" * 256 in record for (record,) in rows(rejects_df, "record"))
