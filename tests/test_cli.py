from houselights.cli import main
from houselights.operators.feeds import PAYMENT_FEED
from houselights.plans.loads import load_feed
from houselights.query_index import get_builtin_queries
from tests.support import make_order, make_play, rows


def test_list_shows_every_builtin_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions.keys() == get_builtin_queries().keys()
        and "None" not in descriptions.values()
    )


def test_query_writes_result_to_output_directory(spark, make_sources, tmp_path):
    sources = make_sources(pay_order=[make_order("2016-08-01 10:00", cents=250)])
    main(
        [
            "query",
            "user_payment_totals",
            "--sources",
            sources.folder,
            "--out",
            str(tmp_path / "result"),
        ]
    )
    assert rows(spark.read.parquet(str(tmp_path / "result"))) == [(20160801, "a", 3)]


def test_backfill_respects_time_zone_option(make_sources, warehouse):
    sources = make_sources(
        pay_order=[make_order("2016-08-01 15:59"), make_order("2016-08-01 16:00")]
    )
    path_args = ["--sources", sources.folder, "--warehouse", warehouse.root]
    main(
        [
            "backfill",
            "payment_load",
            "--first=20160802",
            "--last=20160802",
            "--time-zone=Asia/Shanghai",
            *path_args,
        ]
    )
    assert rows(warehouse.facts(PAYMENT_FEED).read(), "date", "hour", "minute") == [
        (20160802, 0, 0)
    ]


def test_sql_can_query_fact_reject_and_audit_tables(
    spark, make_sources, warehouse, tmp_path
):
    orders = [
        make_order("2016-08-01 10:00", account, 300) for account in ("a", "x" * 51)
    ]
    load_feed(PAYMENT_FEED, make_sources(pay_order=orders), warehouse)
    statement = """
        SELECT money, reason, candidate_rows
        FROM payments_audit JOIN payments_rejects USING (load_date) JOIN payments ON date = load_date
    """
    main(
        [
            "sql",
            statement,
            "--warehouse",
            warehouse.root,
            "--out",
            str(tmp_path / "result"),
        ]
    )
    assert rows(spark.read.parquet(str(tmp_path / "result"))) == [(3, "too_long", 2)]


def test_query_accepts_date_range_cutoff_and_campaign_options(
    spark, make_sources, tmp_path
):
    channels = [{"activity_id": "gala", "channel_id": "1"}]
    sources = make_sources(
        play_log=[make_play("2017-01-02 10:00", lid="1")], live_channel=channels
    )

    def run_query(name, *options):
        main(
            [
                "query",
                name,
                "--sources",
                sources.folder,
                "--out",
                str(tmp_path / name),
                *options,
            ]
        )
        return spark.read.parquet(str(tmp_path / name))

    active_users_df = run_query(
        "rolling_active_users", "--first=20170102", "--last=20170103"
    )
    assert rows(active_users_df) == [(20170102, 1, 1, 1, 1), (20170103, 0, 1, 1, 0)]
    assert rows(run_query("campaign_acquisition", "--campaign=gala")) == [
        (20170102, "new", 1, 0, 0)
    ]
    assert rows(run_query("hourly_play_forecast", "--cutoff=20170102"), "date")[0] == (
        20170103,
    )
