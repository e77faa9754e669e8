"""Reconcile the summaries of multiple campaigns against the fact tables and repair them between nightly runs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from houselights.days import Days
from houselights.defaults import HISTORY
from houselights.operators.sets import union_by_name
from houselights.plans.summaries import compare_summaries, find_summary_changes
from houselights.plans.warehouse import Warehouse
from houselights.scratch import materialize
from houselights.sources.literals import literal_table
from houselights.sources.publishing import TableEdit

CAMPAIGN_DAY_KEYS = ["activity_id", "date"]


@dataclass(frozen=True)
class CampaignSummaries:
    """A warehouse's campaign summaries as one table partitioned by ``activity_id`` and ``date``.

    ``expected_df`` is the result of :func:`~houselights.operators.summary.campaign_summaries` over the current facts.
    """

    warehouse: Warehouse

    def read(self, days: Days = HISTORY) -> DataFrame:
        """Read the stored rows for the given days."""
        publisher = self.warehouse.campaign_summary.publisher
        columns = self.warehouse.campaign_summary.columns
        scans = publisher.scans(days, ["activity_id", *columns]) or [
            literal_table(publisher.spark, [], publisher.schema)
        ]
        # Spark writes an empty-string partition value as null, so convert it back.
        return union_by_name(*scans).fillna({"activity_id": ""})

    def write(self, df: DataFrame) -> None:
        """Overwrite only the campaign-day partitions present in ``df``."""
        self.warehouse.campaign_summary.publisher.publish(TableEdit(df))

    def check(self, expected_df: DataFrame, days: Days = HISTORY) -> DataFrame:
        """Return missing, extra and stale row counts for each campaign-day that differs. Nothing is written."""
        drift_df = compare_summaries(
            expected_df.filter(days.covers("date")), self.read(days), CAMPAIGN_DAY_KEYS
        )
        return drift_df.filter("missing_rows + extra_rows + stale_rows > 0")

    def repair(self, expected_df: DataFrame, days: Days = HISTORY) -> DataFrame:
        """Upsert the rows that differ and return them. Only the affected campaign-day partitions are rewritten."""
        keys = [*CAMPAIGN_DAY_KEYS, "uuid"]
        stored_df = self.read(days)
        changes = materialize(
            find_summary_changes(
                stored_df, expected_df.filter(days.covers("date")), keys
            ),
            "campaign-changes",
        )
        affected_df = stored_df.join(
            materialize(changes.select(CAMPAIGN_DAY_KEYS).distinct()),
            CAMPAIGN_DAY_KEYS,
            "left_semi",
        )
        self.write(
            affected_df.join(changes, keys, "left_anti").unionByName(
                changes.drop("action")
            )
        )
        return changes

    def followed_channels(self, channels: DataFrame) -> DataFrame:
        """Filter ``channels`` to the campaigns that have a stored summary."""
        return channels.join(
            self.read().select(F.col("activity_id")).distinct(),
            "activity_id",
            "left_semi",
        )
