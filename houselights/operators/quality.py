"""Data quality checks applied to rows before they are written.

A load first builds *candidates*: rows with the target table's schema plus ``load_date`` and a rejection ``reason``,
which is null for valid rows. The target, quarantine and audit tables all derive from the same candidates, so their
counts always reconcile.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from houselights.functions.numbers import format_percent

MISSING_FIELD = "missing_field"
BAD_VALUE = "bad_value"
TOO_LONG = "too_long"

AUDIT_SCHEMA = "load_date int, candidate_rows bigint, loaded_rows bigint, percentage double, percentage_text string"


@dataclass(frozen=True)
class TableRules:
    """A table's schema and row-level validation rules."""

    columns: Mapping[str, str]
    widths: Mapping[str, int]
    required: Sequence[str] = ()
    account_column: str = "uuid"
    confidential: Sequence[str] = ()

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def check(self, df: DataFrame, bad_value: Column | None = None) -> DataFrame:
        """Add a ``reason`` column with the first failed check: null required field, bad value or string too long."""
        reason = (
            F.when(_any_of(f"{name} IS NULL" for name in self.required), MISSING_FIELD)
            .when(F.lit(False) if bad_value is None else bad_value, BAD_VALUE)
            .when(
                _any_of(
                    _exceeds_width_sql(name, width)
                    for name, width in self.widths.items()
                ),
                TOO_LONG,
            )
        )
        return df.withColumn("reason", reason)

    def accepted(self, candidates: DataFrame, *extra_cols: str) -> DataFrame:
        """Return the valid candidates, selecting the table's columns plus ``extra_cols``."""
        return candidates.filter(F.isnull("reason")).select(*self.columns, *extra_cols)

    def with_record(self, candidates: DataFrame) -> DataFrame:
        """Add a JSON ``record`` to each rejected row, redacting confidential columns from both the row and the JSON."""
        is_valid = F.isnull("reason")
        record_cols = [
            name
            for name in candidates.columns
            if name not in ("reason", *self.confidential)
        ]
        record = F.when(
            ~is_valid, F.to_json(F.struct(*record_cols), {"ignoreNullFields": "false"})
        )
        redacted_cols = {
            name: F.when(is_valid, F.col(name)) for name in self.confidential
        }
        return candidates.withColumns({"record": record, **redacted_cols})


def _any_of(conditions: Iterable[str]) -> Column:
    return F.expr(" OR ".join(conditions) or "false")


def _exceeds_width_sql(column: str, width: int) -> str:
    # Check the byte length first: it is O(1) and short-circuits the character count for nearly every value.
    return f"(octet_length({column}) > {width} AND length({column}) > {width})"


def load_audit(candidates: DataFrame) -> DataFrame:
    """Return the candidate count, valid row count and valid percentage for each load date."""
    total = F.col("candidate_rows")
    loaded = F.col("loaded_rows")
    return (
        candidates.groupBy("load_date")
        .agg(
            F.count("*").alias("candidate_rows"),
            F.count_if(F.isnull("reason")).alias("loaded_rows"),
        )
        .withColumns(
            {
                "percentage": 100 * loaded / total,
                "percentage_text": format_percent(loaded, total),
            }
        )
    )
