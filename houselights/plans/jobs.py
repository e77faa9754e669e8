"""Registry of daily jobs. Each job updates one warehouse table for a given set of days."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from operator import attrgetter

from houselights.days import Days
from houselights.operators import feeds
from houselights.operators.summary import Campaign, campaign_engagement
from houselights.plans.loads import load_feed
from houselights.plans.names import (
    write_host_names,
    write_host_session_names,
    write_room_names,
)
from houselights.plans.new_users import NewUserTables
from houselights.plans.profiles import refresh_profiles
from houselights.plans.summaries import write_summary
from houselights.plans.warehouse import Warehouse
from houselights.sources.keyed_tables import KeyedTable
from houselights.sources.publishing import Publisher, retry_on_concurrent_write
from houselights.sources.raw import Sources
from houselights.sources.tables import DayTable


@dataclass(frozen=True)
class Job:
    """A job definition: its entry point, output table and upstream dependencies.

    ``advance`` is a cheaper, incremental alternative to ``run`` for days whose inputs have only had rows appended.
    """

    name: str
    run: Callable[[Sources, Warehouse, Days], None]
    table: Callable[[Warehouse], DayTable | KeyedTable]
    needs: tuple[str, ...] = ()
    per_campaign: bool = False
    advance: Callable[[Sources, Warehouse, Days], None] | None = None


def summarise_users(sources: Sources, warehouse: Warehouse, days: Days) -> None:
    """Write the user summary for the given days from the fact tables."""
    write_summary(warehouse.engagement(days), warehouse.user_summary, days)


def summarise_campaign(
    sources: Sources, warehouse: Warehouse, days: Days, campaign: Campaign | None = None
) -> None:
    """Write the campaign summary for the given days from the fact tables."""
    campaign = campaign or Campaign.from_sources(sources, warehouse.campaign_activity)
    write_summary(
        campaign_engagement(warehouse.engagement(days), campaign),
        warehouse.campaign_summary,
        days,
    )


def _make_new_users_job(
    name: str, summary_job: Job, first_days_attr: str, table_attr: str
) -> Job:
    def get_tables(warehouse: Warehouse) -> NewUserTables:
        return NewUserTables(
            summary_job.table(warehouse),
            *attrgetter("profiles", first_days_attr, table_attr)(warehouse),
        )

    return Job(
        name,
        run=lambda _, warehouse, days: get_tables(warehouse).rebuild(days),
        table=attrgetter(table_attr),
        needs=(summary_job.name, PROFILE_JOB.name),
        per_campaign=summary_job.per_campaign,
        advance=lambda _, warehouse, days: get_tables(warehouse).advance(days),
    )


def _make_load_job(name: str, feed: feeds.Feed) -> Job:
    return Job(name, partial(load_feed, feed), lambda warehouse: warehouse.facts(feed))


_ENGAGEMENT_LOADS = ("play_log_load", "comment_load", "gift_load", "payment_load")

LOAD_JOBS = (
    _make_load_job("play_log_load", feeds.PLAY_FEED),
    _make_load_job("comment_load", feeds.COMMENT_FEED),
    _make_load_job("gift_load", feeds.GIFT_FEED),
    _make_load_job("payment_load", feeds.PAYMENT_FEED),
    _make_load_job("live_view_load", feeds.LIVE_VIEW_FEED),
)
SUMMARY_JOBS = (
    Job(
        "user_daily_summary",
        summarise_users,
        attrgetter("user_summary"),
        _ENGAGEMENT_LOADS,
    ),
    Job(
        "campaign_daily_summary",
        summarise_campaign,
        attrgetter("campaign_summary"),
        _ENGAGEMENT_LOADS,
        per_campaign=True,
    ),
)
NAME_JOBS = (
    Job("host_names", write_host_names, attrgetter("host_names")),
    Job(
        "host_session_names", write_host_session_names, attrgetter("host_session_names")
    ),
    Job("room_names", write_room_names, attrgetter("room_names")),
)
PROFILE_JOB = Job(
    "profile_refresh", refresh_profiles, attrgetter("profiles"), ("user_daily_summary",)
)
NEW_USER_JOBS = (
    _make_new_users_job(
        "new_user_profiles", SUMMARY_JOBS[0], "first_days", "new_users"
    ),
    _make_new_users_job(
        "campaign_new_user_profiles",
        SUMMARY_JOBS[1],
        "campaign_first_days",
        "campaign_new_users",
    ),
)

JOBS = {
    job.name: job
    for job in (*LOAD_JOBS, *SUMMARY_JOBS, *NAME_JOBS, PROFILE_JOB, *NEW_USER_JOBS)
}


def get_input_publishers(job: Job, warehouse: Warehouse) -> list[Publisher]:
    """Return the publishers of a job's input tables, which a concurrent run may rewrite."""
    return [JOBS[name].table(warehouse).publisher for name in job.needs]


def backfill(
    job_name: str, first_day: int, last_day: int, sources: Sources, warehouse: Warehouse
) -> None:
    """Rerun one job for an inclusive date range as a single plan, leaving all other days unchanged."""
    run_job = partial(
        JOBS[job_name].run, sources, warehouse, Days.between(first_day, last_day)
    )
    retry_on_concurrent_write(get_input_publishers(JOBS[job_name], warehouse), run_job)
