"""Null handling and normalization for string columns."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def fill_missing(column: str | Column, placeholder: str) -> Column:
    """Replace nulls with a placeholder."""
    return F.coalesce(column, F.lit(placeholder))


def null_to_empty(column: str | Column) -> Column:
    """Replace nulls with an empty string."""
    return fill_missing(column, "")


def ascii_lower(column: str | Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(column, string.ascii_uppercase, string.ascii_lowercase)


def parse_numeric_id(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint, dropping leading zeros. Return null for any other input."""
    return F.when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))
