"""CLI command handlers. Each handler's docstring is used as its help text."""

from __future__ import annotations

import inspect
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from houselights.days import ALL_DAYS, Days
from houselights.operators.feeds import FEEDS_BY_NAME
from houselights.operators.page_flow import KEY_PAGES, REPORT_PLATFORMS, ReportScope
from houselights.operators.summary import campaign_summaries, directory_casts
from houselights.plans import jobs
from houselights.plans.campaigns import CampaignSummaries
from houselights.plans.databases import publish_snapshot, publish_table
from houselights.plans.erasure import erase_accounts
from houselights.plans.load_gate import LoadQualityGate
from houselights.plans.loads import reconcile_loads, reload_changed_logs, replay_rejects
from houselights.plans.nightly import run_nightly
from houselights.plans.page_report import export_page_report
from houselights.plans.summaries import (
    find_late_user_days,
    repair_summary,
    compute_summary_drift,
)
from houselights.plans.top_up import load_logs_incrementally
from houselights.plans.warehouse import Warehouse
from houselights.query_index import get_builtin_queries
from houselights.session import build_session
from houselights.settings import Settings
from houselights.sources.raw import Sources
from houselights.sources.tables import DayTable, collect_distinct_days
from houselights.streaming.comments import CommentRate
from houselights.streaming.gifts import GiftLeaderboard, PaymentGiftMatch
from houselights.streaming.inbox import Inbox
from houselights.streaming.log_files import InspectedPlayIngest, detect_play_ingest
from houselights.streaming.plays import (
    DeviceSessions,
    HourlyPlayCounts,
    NewViewers,
    PlayIngest,
)
from houselights.streaming.summary import LiveUserSummary
from houselights.views import StoredViews, Views

STREAMS = {
    "play_ingest": PlayIngest,
    "inspected_play_ingest": InspectedPlayIngest,
    "hourly_plays": HourlyPlayCounts,
    "new_viewers": NewViewers,
    "device_sessions": DeviceSessions,
    "comment_rate": CommentRate,
    "gift_leaderboard": GiftLeaderboard,
    "payment_gift_match": PaymentGiftMatch,
    "user_summary": LiveUserSummary,
}


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _load_settings(args: Namespace) -> Settings:
    return Settings.read(args.settings) if args.settings else Settings()


def _build_sources(args: Namespace) -> Sources:
    return _load_settings(args).apply_to(
        Sources(_get_spark_session(), args.sources, args.logs, time_zone=args.time_zone)
    )


def _build_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(
        _get_spark_session(),
        args.warehouse,
        args.campaign,
        args.run_name or args.command,
    )


def _get_date_range(args: Namespace) -> Days | None:
    if (args.first is None) != (args.last is None):
        raise SystemExit("give both --first and --last, or neither")
    return Days.between(args.first, args.last) if args.first else None


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(truncate=False)


def nightly(args: Namespace) -> None:
    """Update all tables through the day before the run day."""
    processed_days_by_job = run_nightly(
        args.run_day,
        _build_sources(args),
        _build_warehouse(args),
        args.stop_after,
        args.first,
    )
    for job, days in processed_days_by_job.items():
        print(f"{job}: {days or 'up to date'}")


def backfill(args: Namespace) -> None:
    """Rerun one job for a date range."""
    jobs.backfill(
        args.job, args.first, args.last, _build_sources(args), _build_warehouse(args)
    )


def reload_logs(args: Namespace) -> None:
    """Reload the days whose log files have changed since the manifest was written."""
    if not args.logs:
        raise SystemExit("give the root of the log folders with --logs")
    print(
        f"loaded again: {reload_changed_logs(_build_sources(args), _build_warehouse(args), _get_date_range(args)) or 'no day'}"
    )


def top_up(args: Namespace) -> None:
    """Incrementally load and list the late-arriving or redelivered log files in a date range."""
    if not args.logs:
        raise SystemExit("give the root of the log folders with --logs")
    _write_or_show(
        load_logs_incrementally(
            _build_sources(args), _build_warehouse(args), _get_date_range(args)
        ),
        args,
    )


def gated_load(args: Namespace) -> None:
    """Load a feed for a date range, skipping days with too many lost or rejected rows. Fail if any day is skipped."""
    quality_gate = LoadQualityGate(args.least_good, args.least_kept)
    if blocked_days := quality_gate.load(
        FEEDS_BY_NAME[args.feed],
        _build_sources(args),
        _build_warehouse(args),
        _get_date_range(args),
    ):
        raise SystemExit(
            f"held back: {blocked_days}; the table {args.feed}_verdicts says why"
        )


def _compute_campaign_summaries(
    args: Namespace, campaigns: CampaignSummaries, days: Days
) -> DataFrame:
    sources = _build_sources(args)
    channels = campaigns.followed_channels(sources.table("live_channel"))
    casts = directory_casts(sources.table("live_directory"))
    return campaign_summaries(campaigns.warehouse.engagement(days), channels, casts)


def check(args: Namespace) -> None:
    """Fail if the user summary differs from the stored facts. With --sources, also check each campaign summary."""
    warehouse = _build_warehouse(args)
    days = _get_date_range(args)
    drift = compute_summary_drift(
        warehouse.engagement(days), warehouse.user_summary, days
    )
    drift_days_by_summary = {
        "the user summary": collect_distinct_days(
            drift.filter("missing_rows + extra_rows + stale_rows > 0")
        )
    }
    if args.sources:
        campaigns = CampaignSummaries(warehouse)
        campaign_drift = campaigns.check(
            _compute_campaign_summaries(args, campaigns, days), days
        )
        drift_days_by_campaign = dict(
            campaign_drift.groupBy("activity_id").agg(F.collect_set("date")).collect()
        )
        drift_days_by_summary |= {
            f"campaign {name}": Days.found(drift_days_by_campaign.get(name, []))
            for name in warehouse.campaigns()
        }
    if errors := [
        f"{name} differs from the facts on {drift_days}"
        for name, drift_days in drift_days_by_summary.items()
        if drift_days
    ]:
        raise SystemExit("\n".join(errors))
    for name in drift_days_by_summary:
        print(f"{name} agrees with the facts")


def repair(args: Namespace) -> None:
    """Merge late-arriving facts from the given load days into the user summary and, with --sources, campaign summaries."""
    warehouse = _build_warehouse(args)
    load_days = _get_date_range(args)
    facts = warehouse.engagement()
    print(
        f"{repair_summary(facts, warehouse.user_summary, load_days).count()} summary rows changed"
    )
    if args.sources:
        campaigns = CampaignSummaries(warehouse)
        affected_days = collect_distinct_days(find_late_user_days(facts, load_days))
        print(
            f"{campaigns.repair(_compute_campaign_summaries(args, campaigns, affected_days), affected_days).count()} campaign rows changed"
        )


def erase(args: Namespace) -> None:
    """Erase the given accounts from the fact, summary, new user, quarantine and profile tables."""
    _write_or_show(
        erase_accounts(
            _build_warehouse(args), _get_spark_session().read.parquet(args.accounts)
        ),
        args,
    )


def replay(args: Namespace) -> None:
    """Replay quarantined rows that fit the increased column widths."""
    feed = FEEDS_BY_NAME[args.feed].widened(
        **{column: int(width) for column, width in args.width}
    )
    print(
        f"rows were added on: {replay_rejects(feed, _build_warehouse(args), _get_date_range(args)) or 'no day'}"
    )


def publish(args: Namespace) -> None:
    """Publish a table to a SQL database, overwriting the whole target table or a date range of it."""
    tables = _build_warehouse(args).tables()
    database = _load_settings(args).database(_get_spark_session(), args.database)
    if args.table not in tables:
        raise SystemExit(
            f"{args.table} is no table of the warehouse; choose from {', '.join(tables)}"
        )
    if isinstance(tables[args.table], DayTable):
        publish_table(
            tables[args.table], database, args.table, _get_date_range(args) or ALL_DAYS
        )
    else:
        publish_snapshot(tables[args.table], database, args.table)


def page_report(args: Namespace) -> None:
    """Export the page-flow report."""
    scope = ReportScope(
        targets=args.target or KEY_PAGES,
        days=_get_date_range(args),
        platforms=dict(args.platform) or REPORT_PLATFORMS,
        top_n=args.top,
        page_types=_load_settings(args).all_page_types(),
    )
    export_page_report(_build_sources(args), args.out, scope)


def stream(args: Namespace) -> None:
    """Run a streaming job."""
    options = {"maxBytesPerTrigger": str(args.batch_bytes)} if args.batch_bytes else {}
    job = STREAMS[args.job](_get_spark_session(), args.out, args.interval)
    job.start(Inbox(_build_sources(args), args.inbox, options)).awaitTermination()


def compact(args: Namespace) -> None:
    """Compact small files in the closed load-day partitions of the streaming play table."""
    compacted_days = detect_play_ingest(_get_spark_session(), args.out).compact(
        args.last_closed_day, args.first
    )
    print(f"files were merged on: {compacted_days or 'no day'}")


def reconcile(args: Namespace) -> None:
    """Compare each load day's audit record with the stored and quarantined row counts."""
    _write_or_show(
        reconcile_loads(_build_warehouse(args), _get_date_range(args) or ALL_DAYS), args
    )


def query(args: Namespace) -> None:
    """Run a built-in query."""
    sources = _build_sources(args)
    view_options = {
        "period": _get_date_range(args),
        "cutoff": args.cutoff,
        "campaign_activity": args.campaign,
    }
    views = (
        StoredViews(sources, _build_warehouse(args), **view_options)
        if args.warehouse
        else Views(sources, **view_options)
    )
    _write_or_show(get_builtin_queries()[args.name](sources.spark, views), args)


def sql(args: Namespace) -> None:
    """Run a Spark SQL statement against the warehouse tables."""
    _write_or_show(_build_warehouse(args).sql(args.statement), args)


def list_queries(_: Namespace) -> None:
    """List the built-in queries with their descriptions."""
    for name, query_fn in get_builtin_queries().items():
        print(f"{name}: {inspect.getdoc(query_fn)}")
