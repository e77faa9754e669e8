"""Write-audit-publish quality gate for loads.

An ungated load overwrites its days with whatever the source contains, even if the data has expired, an extract was
truncated or a format changed. A gated load counts its staged rows first and skips publishing such days. The source is
still read only once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from houselights.days import ALL_DAYS, Days
from houselights.operators.feeds import Feed
from houselights.operators.quality import load_audit
from houselights.plans.loads import load_feed
from houselights.plans.warehouse import Warehouse
from houselights.sources.literals import literal_table
from houselights.sources.raw import Sources

PUBLISHED = "published"
VANISHED = "vanished"
MANY_REJECTS = "many_rejects"
SHRUNK = "shrunk"


@dataclass(frozen=True)
class LoadQualityGate:
    """Passes a day if its valid row count meets minimum percentages of both its candidate and existing row counts."""

    least_good_percent: int = 50
    least_kept_percent: int = 90

    def judge(self, staged_audit: DataFrame, stored_audit: DataFrame) -> DataFrame:
        """Compare the audit of the staged rows with that of the table, and return a ``verdict`` for each day."""
        count_columns = ("candidate_rows", "loaded_rows")
        baseline_df = stored_audit.selectExpr("load_date", "loaded_rows AS rows_before")
        counts_df = baseline_df.join(
            staged_audit.select("load_date", *count_columns), "load_date", "full"
        ).fillna(0)
        scaled_valid_rows = 100 * F.col("loaded_rows")
        has_shrunk = scaled_valid_rows < self.least_kept_percent * F.col("rows_before")
        verdict = (
            F.when(has_shrunk & (F.col("candidate_rows") == 0), VANISHED)
            .when(
                scaled_valid_rows < self.least_good_percent * F.col("candidate_rows"),
                MANY_REJECTS,
            )
            .when(has_shrunk, SHRUNK)
            .otherwise(PUBLISHED)
        )
        return counts_df.withColumn("verdict", verdict)

    def load(
        self, feed: Feed, sources: Sources, warehouse: Warehouse, days: Days = ALL_DAYS
    ) -> Days:
        """Load the days that pass the gate, record every day's verdict, and return the skipped days.

        A skipped day keeps its existing rows, quarantine, audit record and log manifest. If a concurrent run writes one
        of the days, the load is re-evaluated against that run's rows.
        """
        verdicts = []

        def get_skipped_days() -> Days:
            return Days.found(
                [row.load_date for row in verdicts if row.verdict != PUBLISHED]
            )

        def find_days_to_skip(staged_df: DataFrame) -> Days:
            table = warehouse.facts(feed)
            staged_audit = load_audit(
                staged_df.withColumn("load_date", F.col(table.day_column))
            )
            verdicts[:] = self.judge(staged_audit, table.audit(days)).collect()
            return get_skipped_days()

        load_feed(feed, sources, warehouse, days, find_days_to_skip)
        log = warehouse.load_verdicts(feed)
        log.replace(
            literal_table(
                warehouse.spark, [(*row, warehouse.run) for row in verdicts], log.schema
            ),
            days,
        )
        return get_skipped_days()
