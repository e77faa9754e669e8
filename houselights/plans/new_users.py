"""Write the new-user tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from houselights.days import Days
from houselights.defaults import HISTORY
from houselights.operators.new_users import first_seen, new_user_candidates
from houselights.operators.sets import union_by_name
from houselights.plans.checked_table import ValidatedTable
from houselights.scratch import materialize
from houselights.sources.keyed_tables import BucketedDayTable, KeyedTable
from houselights.sources.tables import DayTable, collect_distinct_days


def write_new_users(
    summary: DataFrame, profiles: DataFrame, table: ValidatedTable, days: Days = HISTORY
) -> None:
    """Overwrite the given days of a new-user table and its quarantine.

    First-seen dates come from the summary's full history, so earlier partitions of the table need not exist. A user
    already stored under a day outside ``days`` keeps that row and is not duplicated; to move users whose first-seen
    date has changed, run the old and new days together.
    """
    users = first_seen(summary.filter(F.col("date") <= days.last), days)
    new_users = users.join(table.read(days.others()), "uuid", "left_anti")
    table.load(new_user_candidates(new_users, profiles), days)


class NewUserTables(NamedTuple):
    """A new-user table and its inputs. ``first_days`` holds every user's first-seen date, with or without a profile."""

    summary: DayTable
    profiles: KeyedTable
    first_days: BucketedDayTable
    table: ValidatedTable

    def rebuild(self, days: Days) -> None:
        """Rebuild ``first_days`` from the summary's full history, and overwrite the given days of the table."""
        users = materialize(first_seen(self.summary.read()), "first-days")
        write_new_users(users, self.profiles.read(), self.table, days)
        self.first_days.refill(users)

    def advance(self, days: Days) -> None:
        """Incrementally process the days on which the summary has new rows, without reading its other partitions.

        Those days' users are shuffled to match the bucketing of ``first_days``, which is never shuffled itself. A user
        with an earlier first-seen date than the stored one is removed from their old partition. ``first_days`` is
        written last, so an interrupted run finds the same days to reprocess when restarted.
        """
        if not self.first_days.is_filled:
            return self.rebuild(Days.since(days.first))
        active_df = materialize(first_seen(self.summary.read(days)), "active-users")
        self.first_days.make_room()
        with self.first_days.joined_with(
            active_df.withColumnRenamed("date", "seen_on")
        ) as joined_df:
            existing_df = materialize(joined_df, "known-users")
        affected_days = Days.found(
            [*days, *collect_distinct_days(existing_df.filter("seen_on < date"))]
        )
        users = materialize(
            first_seen(
                union_by_name(
                    active_df, existing_df, self.first_days.read(affected_days)
                ),
                affected_days,
            ),
            "first-days",
        )
        self.table.load(
            new_user_candidates(users, self.profiles.look_up(users)), affected_days
        )
        self.first_days.replace(users, affected_days)
