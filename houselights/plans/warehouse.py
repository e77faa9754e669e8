"""Warehouse table definitions and storage paths."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from houselights.days import ALL_DAYS, Days
from houselights.defaults import CAMPAIGN_ACTIVITY
from houselights.operators.feeds import ENGAGEMENT_FEEDS, FEEDS, Feed
from houselights.operators.names import NAME_STATE_SCHEMA
from houselights.operators.new_users import NEW_USER_RULES
from houselights.operators.profile_requests import REQUEST_SCHEMA
from houselights.operators.profiles import CURRENT_PROFILE_SCHEMA
from houselights.operators.quality import AUDIT_SCHEMA, TableRules
from houselights.operators.summary import SUMMARY_SCHEMA, EngagementFacts
from houselights.plans.checked_table import ValidatedTable
from houselights.scratch import new_scratch_folder
from houselights.session import run_concurrently
from houselights.sources.files import (
    Folder,
    format_partition_name,
    parse_partition_value,
)
from houselights.sources.keyed_tables import BucketedDayTable, KeyedTable
from houselights.sources.logs import FILE_SCHEMA
from houselights.sources.profile_service import RESPONSE_SCHEMA
from houselights.sources.publishing import Publisher
from houselights.sources.tables import DayLog, DayTable


class HostNames(KeyedTable):
    """Analyst-facing view of the host name tally that excludes ids with more than one name."""

    def read(self) -> DataFrame:
        return super().read().filter("NOT ambiguous").drop("ambiguous")


class Warehouse:
    """All tables under one root folder, with the campaign tables scoped to ``campaign_activity``.

    Tables are created on first write. Each campaign has its own tables and progress log.
    Multiple runs may use a warehouse concurrently. Each tags its audit records with its ``run`` name.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        campaign_activity: str = CAMPAIGN_ACTIVITY,
        run: str = "",
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.campaign_activity = campaign_activity
        self.run = run
        manifest_schema = f"{FILE_SCHEMA}, candidate_rows bigint, loaded_rows bigint"
        self.log_manifest = DayTable(
            spark, f"{self.root}/log_manifest", manifest_schema, ("load_date",)
        )
        self.user_summary = self._by_date("user_summary", SUMMARY_SCHEMA)
        self._campaign = format_partition_name("activity_id", campaign_activity)
        self.campaign_summaries_root = f"{self.root}/campaign_summary"
        campaign_schema = f"activity_id string, {SUMMARY_SCHEMA}"
        publisher = Publisher(
            spark,
            self.campaign_summaries_root,
            campaign_schema,
            ("activity_id", "date"),
            "date",
        )
        self.campaign_summary = DayTable(
            spark,
            f"{publisher.root}/{self._campaign}",
            SUMMARY_SCHEMA,
            shared=publisher,
        )
        self.first_days = self._register("first_days")
        self.campaign_first_days = self._register(
            f"campaign_first_days/{self._campaign}"
        )
        self.new_users = self._checked("new_users", NEW_USER_RULES)
        self.campaign_new_users = self._checked(
            f"campaign_new_users/{self._campaign}", NEW_USER_RULES
        )
        self.host_sightings = self._by_date(
            "host_sightings", "date int, id bigint, name string"
        )
        self.host_tally = KeyedTable(
            spark, f"{self.root}/host_tally", NAME_STATE_SCHEMA, "id"
        )
        self.host_names = HostNames(
            spark, self.host_tally.path, NAME_STATE_SCHEMA, "id"
        )
        self.host_session_names = self._by_date(
            "host_session_names", "date int, id bigint, uid string, name string"
        )
        self.unnamed_host_sessions = self._by_date(
            "unnamed_host_sessions",
            "date int, vid string, liveid string, view_count bigint",
        )
        self.room_names = self._by_date(
            "room_names", "date int, id bigint, name string"
        )
        self.profile_requests = self._by_date("profile_requests", REQUEST_SCHEMA)
        self.profile_responses = self._by_date("profile_responses", RESPONSE_SCHEMA)
        self.profiles = KeyedTable(
            spark, f"{self.root}/profiles", CURRENT_PROFILE_SCHEMA, "uuid"
        )
        self.merged_replies = self._by_date(
            "merged_replies", "date int, response_id bigint"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared checkpoint folder for a single run."""
        return cls(spark, new_scratch_folder(spark, "warehouse"))

    def following(self, campaign_activity: str) -> Warehouse:
        """Return the same warehouse with its campaign tables scoped to another activity."""
        return Warehouse(self.spark, self.root, campaign_activity, self.run)

    def campaigns(self) -> list[str]:
        """List the activity ids that have a stored summary."""
        return [
            parse_partition_value(name)
            for name in Folder(self.spark, self.campaign_summaries_root).matching("*=*")
        ]

    def _by_date(self, name: str, schema: str) -> DayTable:
        return DayTable(self.spark, f"{self.root}/{name}", schema)

    def _register(self, name: str) -> BucketedDayTable:
        return BucketedDayTable(
            self.spark, f"{self.root}/{name}", "date int, uuid string", key="uuid"
        )

    def _checked(self, name: str, rules: TableRules) -> ValidatedTable:
        partition_by = tuple(
            column for column in ("load_date", "date") if column in rules.columns
        )
        return ValidatedTable.below(
            self.spark, f"{self.root}/{name}", rules, partition_by
        )

    def facts(self, feed: Feed) -> ValidatedTable:
        """Return a feed's fact table, partitioned by load date and then event date if rows can arrive late.

        With this layout, a load never touches rows from an earlier load, and a summary reads only the days it needs.
        """
        return self._checked(feed.name, feed.rules)

    def tables(self) -> dict[str, DayTable | KeyedTable]:
        """Return the analyst-facing tables, keyed by name."""
        return {feed.name: self.facts(feed) for feed in FEEDS} | {
            "user_summary": self.user_summary,
            "campaign_summary": self.campaign_summary,
            "new_users": self.new_users,
            "campaign_new_users": self.campaign_new_users,
            "host_names": self.host_names,
            "host_session_names": self.host_session_names,
            "room_names": self.room_names,
            "log_manifest": self.log_manifest,
        }

    def sql(self, statement: str) -> DataFrame:
        """Run Spark SQL over the :meth:`tables` and ``<feed>_rejects``, ``<feed>_audit`` and ``<feed>_verdicts``."""
        readers = {name: table.read for name, table in self.tables().items()}
        for feed in FEEDS:
            readers[f"{feed.name}_rejects"] = self.facts(feed).rejects
            readers[f"{feed.name}_audit"] = self.audit(feed).read
            readers[f"{feed.name}_verdicts"] = self.load_verdicts(feed).read
        # Reading a table triggers a file listing, so only register the tables that the statement mentions.
        for name, read in readers.items():
            if name in statement.lower():
                read().createOrReplaceTempView(name)
        return self.spark.sql(statement)

    def engagement(self, days: Days = ALL_DAYS) -> EngagementFacts:
        """Read the stored plays, comments, gifts and payments whose event date is in ``days``."""
        scans = (
            partial(self.facts(feed).history_scan, days) for feed in ENGAGEMENT_FEEDS
        )
        return EngagementFacts(*run_concurrently(self.spark, scans))

    def audit(self, feed: Feed) -> DayLog:
        """Return a feed's audit log of candidate and loaded row counts per load date."""
        return DayLog(
            self.spark,
            f"{self.root}/audit/{feed.name}",
            f"{AUDIT_SCHEMA}, run string",
            "load_date",
        )

    def load_verdicts(self, feed: Feed) -> DayLog:
        """Return a feed's quality gate log: the latest row counts and publish decision per load date."""
        counts_schema = "rows_before bigint, candidate_rows bigint, loaded_rows bigint"
        schema = f"load_date int, {counts_schema}, verdict string, run string"
        return DayLog(
            self.spark, f"{self.root}/load_verdicts/{feed.name}", schema, "load_date"
        )

    def name_status(self, table_name: str) -> DayLog:
        """Return the log of a name table's daily load status: loaded, no ids or no names."""
        schema = "date int, status string, ids bigint, names bigint"
        return DayLog(self.spark, f"{self.root}/name_status/{table_name}", schema)

    def progress(self, job_name: str, per_campaign: bool = False) -> DayLog:
        """Return the log of days that a nightly job has completed."""
        log_name = f"{job_name}/{self._campaign}" if per_campaign else job_name
        return DayLog(self.spark, f"{self.root}/progress/{log_name}", "date int")
