"""Built-in job queries. Each populates a scratch warehouse from the raw inputs and reads the result back."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from houselights.days import ALL_DAYS, Days, add_days
from houselights.defaults import HISTORY, SEASON
from houselights.functions.times import day_number
from houselights.operators import feeds, quality
from houselights.operators.feeds import ENGAGEMENT_FEEDS, FEEDS, Feed
from houselights.operators.new_users import first_seen
from houselights.operators.profile_requests import sign_requests
from houselights.operators.sets import union_by_name, union_with_label
from houselights.operators.summary import MEASURES, Campaign
from houselights.plans import jobs, loads
from houselights.plans.checked_table import ValidatedTable
from houselights.plans.new_users import write_new_users
from houselights.plans.nightly import run_nightly, compute_stored_totals
from houselights.plans.page_report import export_page_report, read_exported_summaries
from houselights.plans.profiles import merge_profiles
from houselights.plans.warehouse import Warehouse
from houselights.scratch import materialize, new_scratch_folder
from houselights.session import cached, run_concurrently
from houselights.sources.profile_service import ClientCredentials
from houselights.sources.raw import Sources
from houselights.sources.tables import collect_distinct_days
from houselights.views import DataSource, Views

# Dummy secret and an IP address reserved for documentation. Real callers pass their own credentials.
EXAMPLE_CREDENTIALS = ClientCredentials(secret="test-key", address="192.0.2.1")

# Jobs that write analyst-facing tables.
TABLE_JOBS = [name for name in jobs.JOBS if name != jobs.PROFILE_JOB.name]


def _load_feed_table(feed: Feed, spark: SparkSession, data: DataSource) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    loads.load_feed(feed, Views.of(spark, data).sources, warehouse)
    return warehouse.facts(feed).read()


def _union_feed_results(
    chosen: Sequence[Feed], spark: SparkSession, run: Callable[[Feed], DataFrame]
) -> DataFrame:
    """Call ``run`` for each feed concurrently and union the results, with the feed name in ``source``."""
    results = run_concurrently(spark, (partial(run, feed) for feed in chosen))
    return union_with_label(
        "source", {feed.name: result for feed, result in zip(chosen, results)}
    )


def _build_engagement_warehouse(sources: Sources) -> Warehouse:
    """Build a scratch warehouse with the four fact tables that the summaries are computed from."""
    warehouse = Warehouse.scratch(sources.spark)

    def write_facts(feed: Feed) -> None:
        warehouse.facts(feed).append(feed.rows(sources))

    run_concurrently(
        sources.spark, (partial(write_facts, feed) for feed in ENGAGEMENT_FEEDS)
    )
    return warehouse


def _build_new_users_table(spark: SparkSession, data: DataSource) -> ValidatedTable:
    views = Views.of(spark, data)
    table = Warehouse.scratch(spark).new_users
    write_new_users(views.user_summary, views.profiles, table)
    return table


def comment_load(spark: SparkSession, data: DataSource) -> DataFrame:
    """Load the comment table: on-screen comments tagged with their activity and platform."""
    return _load_feed_table(feeds.COMMENT_FEED, spark, data)


def gift_load(spark: SparkSession, data: DataSource) -> DataFrame:
    """Load the gift table: gifts aggregated by minute."""
    return _load_feed_table(feeds.GIFT_FEED, spark, data)


def payment_load(spark: SparkSession, data: DataSource) -> DataFrame:
    """Load the payment table: completed orders in whole currency units."""
    return _load_feed_table(feeds.PAYMENT_FEED, spark, data)


def live_view_load(spark: SparkSession, data: DataSource) -> DataFrame:
    """Load the live-view table: the live app's hourly view records."""
    return _load_feed_table(feeds.LIVE_VIEW_FEED, spark, data)


def load_audit(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the candidate row count and the fraction loaded, per feed and load date."""
    sources = Views.of(spark, data).sources
    warehouse = Warehouse.scratch(spark)

    def audit_feed(feed: Feed) -> DataFrame:
        audit_df = quality.load_audit(feed.candidates(sources)).withColumn(
            "run", F.lit(warehouse.run)
        )
        warehouse.audit(feed).replace(audit_df, ALL_DAYS)
        return warehouse.audit(feed).read().drop("run")

    return _union_feed_results(FEEDS, spark, audit_feed)


def backfill_beside_daily(
    spark: SparkSession,
    data: DataSource,
    loaded_until: int = 20160805,
    redo_from: int = 20160801,
) -> DataFrame:
    """Run a backfill and the last day's load concurrently, then reconcile audit and stored row counts per load date."""
    views = Views.of(spark, data)
    root = new_scratch_folder(spark, "warehouse")

    def run_load(run_name: str, first: int, last: int) -> None:
        loads.load_feeds(
            views.sources,
            Warehouse(spark, root, run=run_name),
            Days.between(first, last),
        )

    today = views.season.last
    run_load("first", views.season.first, loaded_until)
    run_concurrently(
        spark,
        [
            partial(run_load, "backfill", redo_from, add_days(today, -1)),
            partial(run_load, "daily", today, today),
        ],
    )
    return loads.reconcile_loads(Warehouse(spark, root), views.season)


def load_rejects(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the quarantined rows of every feed, with their rejection reason and values."""
    sources = Views.of(spark, data).sources
    warehouse = Warehouse.scratch(spark)

    def quarantine_rejects(feed: Feed) -> DataFrame:
        warehouse.facts(feed).load(
            feed.candidates(sources).filter(F.isnotnull("reason")), ALL_DAYS
        )
        return warehouse.facts(feed).rejects()

    return _union_feed_results(FEEDS, spark, quarantine_rejects)


def reject_replay(
    spark: SparkSession, data: DataSource, ip_width: int = 45
) -> DataFrame:
    """Return the comment table after widening its IP column for IPv6 and replaying the quarantined rows."""
    warehouse = Warehouse.scratch(spark)
    loads.load_feed(feeds.COMMENT_FEED, Views.of(spark, data).sources, warehouse)
    loads.replay_rejects(feeds.COMMENT_FEED.widened(ip=ip_width), warehouse)
    return warehouse.facts(feeds.COMMENT_FEED).read()


def play_history_scan(
    spark: SparkSession, data: DataSource, first: int = 20160801, last: int = 20160807
) -> DataFrame:
    """Count the stored plays in an event date range by event date, load date and platform."""
    days = Days.between(first, last)
    table = Warehouse.scratch(spark).facts(feeds.PLAY_FEED)
    table.append(Views.of(spark, data).plays)
    return (
        table.history_scan(days)
        .groupBy("date", "load_date", "bid")
        .agg(
            F.count("*").alias("plays"),
            F.count_if(F.col("uuid") != "").alias("identified_plays"),
        )
    )


def user_daily_summary(spark: SparkSession, data: DataSource) -> DataFrame:
    """Aggregate the stored play, comment, gift and payment facts per user and day."""
    sources = Views.of(spark, data).sources
    warehouse = _build_engagement_warehouse(sources)
    jobs.summarise_users(sources, warehouse, HISTORY)
    return warehouse.user_summary.read()


def campaign_daily_summary(
    spark: SparkSession, data: DataSource, campaign: Campaign | None = None
) -> DataFrame:
    """Aggregate engagement with the campaign's channels and cast per user and day."""
    views = Views.of(spark, data)
    warehouse = _build_engagement_warehouse(views.sources)
    jobs.summarise_campaign(
        views.sources, warehouse, HISTORY, campaign or views.campaign
    )
    return warehouse.campaign_summary.read()


def new_user_profiles(spark: SparkSession, data: DataSource) -> DataFrame:
    """Build the new-user table: each user's first-seen date and profile."""
    return _build_new_users_table(spark, data).read()


def first_day_register(
    spark: SparkSession, data: DataSource, night: int = SEASON.last
) -> DataFrame:
    """Compute first-seen dates incrementally, looking up later users in a bucketed table of previously seen users."""
    views = Views.of(spark, data)
    warehouse = Warehouse.scratch(spark)
    summary_df = materialize(views.user_summary, "summary")
    for days in (
        HISTORY.clip(last=add_days(night, -1)),
        collect_distinct_days(summary_df.filter(F.col("date") >= night)),
    ):
        warehouse.user_summary.replace(summary_df, days)
        jobs.JOBS["new_user_profiles"].advance(views.sources, warehouse, days)
    return warehouse.first_days.read().select("uuid", "date")


def profile_changes(
    spark: SparkSession, data: DataSource, since: int = 20160801
) -> DataFrame:
    """Return the inserts and updates from merging responses fetched on or after ``since`` into the earlier profiles."""
    responses_df = Views.of(spark, data).raw("profile_response")
    table = Warehouse.scratch(spark).profiles
    is_recent = day_number("fetched_at") >= since
    merge_profiles(responses_df.filter(~is_recent), table)
    before_df = materialize(
        table.read().selectExpr("uuid", "response_id AS replaced_response_id"),
        "profiles-before",
    )
    merge_profiles(responses_df.filter(is_recent), table)
    changed_df = (
        table.read()
        .join(before_df, "uuid", "left")
        .filter("response_id IS DISTINCT FROM replaced_response_id")
    )
    action = (
        F.when(F.isnull("replaced_response_id"), "insert")
        .otherwise("update")
        .alias("action")
    )
    return changed_df.select(
        "uuid", action, "replaced_response_id", "response_id", "nickname", "is_vip"
    )


def new_user_rejects(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the new users whose profile fails validation, omitting their mobile number and birthday."""
    return _build_new_users_table(spark, data).rejects()


def campaign_new_user_profiles(
    spark: SparkSession, data: DataSource, days: Days = HISTORY
) -> DataFrame:
    """Build the campaign's new-user table: each user's profile and first-seen date in the campaign."""
    views = Views.of(spark, data)
    table = Warehouse.scratch(spark).campaign_new_users
    write_new_users(views.campaign_summary, views.profiles, table, days)
    return table.read()


def campaign_new_user_backfill(
    spark: SparkSession, data: DataSource, first: int = 20160816, last: int = 20160825
) -> DataFrame:
    """Backfill a date range of the campaign's new-user table when no earlier partitions exist."""
    return campaign_new_user_profiles(spark, data, Days.between(first, last))


def name_load_status(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the load status (loaded, no ids or no names) per name table and day of the live app's history."""
    views = Views.of(spark, data)
    warehouse = Warehouse.scratch(spark)
    days = feeds.LIVE_VIEW_FEED.days_of(views.days_reached_by(views.live_views))
    run_concurrently(
        spark,
        (partial(job.run, views.sources, warehouse, days) for job in jobs.NAME_JOBS),
    )
    return union_with_label(
        "job",
        {job.name: warehouse.name_status(job.name).read() for job in jobs.NAME_JOBS},
    )


def page_flow_report(spark: SparkSession, data: DataSource) -> DataFrame:
    """Export the weekly report on the key pages to files and return its totals, categories and page types."""
    views = Views.of(spark, data)
    folder = export_page_report(
        views.sources, new_scratch_folder(spark, "page-report"), views.report_scope
    )
    return read_exported_summaries(folder)


def nightly_run(
    spark: SparkSession, data: DataSource, run_day: int = add_days(SEASON.last, 1)
) -> DataFrame:
    """Build the whole warehouse, stopping after the loads and then resuming, and return its row counts."""
    sources = Views.of(spark, data).sources
    warehouse = Warehouse.scratch(spark)
    run_nightly(run_day, sources, warehouse, stop_after="loads")
    run_nightly(run_day, sources, warehouse)
    return compute_stored_totals(warehouse, TABLE_JOBS).drop(*MEASURES)


def nightly_catch_up(
    spark: SparkSession, data: DataSource, run_day: int = add_days(SEASON.last, 1)
) -> DataFrame:
    """Compare the warehouse before and after an incremental nightly run that includes late-arriving plays and gifts."""
    sources = Views.of(spark, data).sources
    warehouse = Warehouse.scratch(spark)
    run_nightly(add_days(run_day, -1), sources, warehouse)
    before_df = materialize(
        compute_stored_totals(warehouse, TABLE_JOBS).selectExpr(
            "job", "day", "row_count AS rows_before"
        )
    )
    run_nightly(run_day, sources, warehouse)
    after_df = compute_stored_totals(warehouse, TABLE_JOBS).withColumnRenamed(
        "row_count", "rows_after"
    )
    row_counts = (
        F.zeroifnull(F.sum(name)).alias(name) for name in ("rows_before", "rows_after")
    )
    return (
        union_by_name(before_df, after_df)
        .groupBy("job", "day")
        .agg(*row_counts, *(F.sum(name).alias(name) for name in MEASURES))
    )


def profile_requests(
    spark: SparkSession,
    data: DataSource,
    caller: ClientCredentials = EXAMPLE_CREDENTIALS,
) -> DataFrame:
    """Return each new user with the signed profile service request for their batch."""
    table = Warehouse.scratch(spark).profile_requests
    table.replace(
        sign_requests(first_seen(Views.of(spark, data).user_summary), caller), HISTORY
    )
    return table.read().select(
        F.explode("uuids").alias("uuid"), "date", "batch_id", "sign"
    )
