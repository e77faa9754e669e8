"""Reuse an expensive subexpression without recomputing it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_value(value: Column, expression: Callable[[Column], Column]) -> Column:
    """Return ``expression(value)``, evaluating ``value`` once. Spark would recompute it in each ``when`` branch."""
    return F.transform(F.array(value), expression)[0]
