"""Validated tables that quarantine rejected rows."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from houselights.days import ALL_DAYS, Days
from houselights.operators.planning import broadcast_if_few
from houselights.operators.quality import BAD_VALUE, TableRules, load_audit
from houselights.operators.sets import union_by_name
from houselights.sources.publishing import TableEdit, DaysToSkipFn, Publisher
from houselights.sources.tables import DayTable, collect_distinct_days

LOADED, REJECTED = "loaded", "rejected"
# Metadata key under which the table's pointer stores the ID of the last committed micro-batch.
LAST_BATCH_KEY = "batch"


@dataclass(frozen=True)
class ValidatedTable(DayTable):
    """A table in ``<root>/outcome=loaded`` with its quarantine beside it in ``<root>/outcome=rejected``.

    To Spark the two are partitions of one output. A load therefore reads and parses its source once, caches nothing,
    and publishes the good and the bad rows together.
    """

    rules: TableRules = field(kw_only=True)

    @classmethod
    def below(
        cls,
        spark: SparkSession,
        root: str,
        rules: TableRules,
        partition_by: tuple[str, ...],
    ) -> ValidatedTable:
        """Return the table under ``root`` with the given validation rules."""
        schema = f"outcome string, {rules.schema}, reason string, record string"
        publisher = Publisher(
            spark, root, schema, ("outcome", *partition_by), partition_by[0]
        )
        return cls(
            spark,
            f"{root}/outcome={LOADED}",
            rules.schema,
            partition_by,
            shared=publisher,
            rules=rules,
        )

    @property
    def root(self) -> str:
        return self.publisher.root

    @cached_property
    def quarantine(self) -> DayTable:
        """The table of rejected rows, each with its ``reason`` and a JSON ``record`` of its values."""
        schema = f"{self.schema}, reason string, record string"
        return DayTable(
            self.spark,
            f"{self.root}/outcome={REJECTED}",
            schema,
            self.partition_by,
            shared=self.shared,
        )

    def with_columns(self, **column_types: str) -> ValidatedTable:
        """Return the same table with additional columns that are not visible to its other readers."""
        rules = replace(self.rules, columns={**self.rules.columns, **column_types})
        return self.below(self.spark, self.root, rules, self.partition_by)

    def _sorted_out(self, validated_df: DataFrame) -> DataFrame:
        outcome = (
            F.when(F.isnull("reason"), LOADED).otherwise(REJECTED).alias("outcome")
        )
        return validated_df.select(outcome, *self.quarantine.columns)

    def _share(self, candidates: DataFrame, days: Days) -> DataFrame:
        return self._sorted_out(
            self.rules.with_record(candidates.filter(days.covers(self.day_column)))
        )

    def load(
        self,
        candidates: DataFrame,
        days: Days,
        rebalance: bool = True,
        hold_back: DaysToSkipFn | None = None,
    ) -> Days:
        """Overwrite the given day partitions of the table and its quarantine with the candidates for those days.

        Returns the overwritten days. ``hold_back`` is called with the staged rows, and any days it returns are skipped.
        """
        edit = TableEdit(
            self._share(candidates, days),
            days,
            rebalance=rebalance,
            hold_back=hold_back,
        )
        if hold_back:
            return self.publisher.update(days, lambda _: edit)
        self.publisher.publish(edit)
        return days

    def top_up(
        self, candidates: DataFrame, retained_keys: DataFrame, days: Days
    ) -> None:
        """Append candidates to the given days and atomically delete existing rows with keys not in ``retained_keys``.

        No files are rewritten if there is nothing to delete.
        """

        def build_edit(_) -> TableEdit:
            existing_df = self.candidates(days)
            new_df = self._share(candidates, days)
            if (
                existing_df.select(retained_keys.columns)
                .distinct()
                .subtract(retained_keys)
                .isEmpty()
            ):
                return TableEdit(new_df, adds=True)
            retained_df = existing_df.join(
                broadcast_if_few(retained_keys), retained_keys.columns, "left_semi"
            )
            return TableEdit(union_by_name(self._sorted_out(retained_df), new_df), days)

        self.publisher.update(days, build_edit)

    def add_batch(self, candidates: DataFrame, batch_id: int) -> None:
        """Idempotently append the candidates of a streaming micro-batch.

        The batch ID is committed together with its rows, so a replayed batch is detected even if those rows have since
        been rewritten to other files.
        """
        last_id = self.publisher.log.latest().notes.get(LAST_BATCH_KEY, -1)
        if batch_id < last_id:
            raise ValueError(
                f"{self.root} holds micro-batch {last_id} but got {batch_id}; was the checkpoint lost?"
            )
        if batch_id == last_id:
            self.publisher.settled(ALL_DAYS)
        else:
            rows = self._sorted_out(self.rules.with_record(candidates))
            self.publisher.publish(
                TableEdit(rows, adds=True, notes={LAST_BATCH_KEY: batch_id})
            )

    def candidates(self, days: Days = ALL_DAYS) -> DataFrame:
        """Return loaded and rejected rows from a single snapshot. ``reason`` is null for loaded rows."""
        return union_by_name(
            *(
                self.publisher.scans(days, self.quarantine.columns)
                or [self.quarantine.no_rows()]
            )
        )

    def rejects(self, days: Days = ALL_DAYS) -> DataFrame:
        """Return the ``load_date``, ``reason``, account (``uuid``) and JSON ``record`` of each rejected row."""
        columns = (
            f"{self.day_column} AS load_date",
            "reason",
            f"{self.rules.account_column} AS uuid",
            "record",
        )
        return self.quarantine.read(days).selectExpr(*columns)

    def audit(self, days: Days = ALL_DAYS) -> DataFrame:
        """Count candidate and loaded rows per stored day. Scans only the ``reason`` column, which is mostly null."""
        return load_audit(
            self.candidates(days).withColumn("load_date", F.col(self.day_column))
        )

    def replay(self, days: Days = ALL_DAYS) -> Days:
        """Move quarantined rows that pass the current rules into the table, and return the affected days.

        Use this after widening a column when the source no longer retains those days. Other days are not rewritten.
        """
        if self.rules.confidential:
            raise ValueError(
                "this quarantine lacks the confidential values; run the table's job again instead"
            )

        def build_edit(_) -> TableEdit | None:
            revalidated_df = self.rules.check(
                self.quarantine.read(days), bad_value=F.col("reason") == BAD_VALUE
            )
            if not (
                affected_days := collect_distinct_days(
                    self.rules.accepted(revalidated_df), self.day_column
                )
            ):
                return None
            replayed_df = revalidated_df.withColumn(
                "record", F.when(F.isnotnull("reason"), F.col("record"))
            )
            rows = union_by_name(
                self.read(affected_days),
                replayed_df.filter(affected_days.covers(self.day_column)),
            )
            return TableEdit(self._sorted_out(rows), affected_days)

        return self.publisher.update(days, build_edit)
