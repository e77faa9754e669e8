"""Small DataFrames built from job parameters."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from houselights.days import Days


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small, possibly empty DataFrame that has a known size and can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def date_spine(spark: SparkSession, days: Days) -> DataFrame:
    """Return one row with ``date`` for each selected day."""
    return literal_table(spark, [(day,) for day in days], "date int")


def hour_spine(spark: SparkSession, days: Days) -> DataFrame:
    """Return one row with ``date`` and ``hour`` for each hour of the selected days."""
    return literal_table(
        spark, [(day, hour) for day in days for hour in range(24)], "date int, hour int"
    )
