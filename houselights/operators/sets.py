"""DataFrame union helpers."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(
    label_col: str, dfs_by_label: Mapping[str | int, DataFrame]
) -> DataFrame:
    """Apply :func:`union_by_name`, adding a leading ``label_col`` that identifies each row's source DataFrame."""
    return union_by_name(
        *(
            df.select(F.lit(label).alias(label_col), "*")
            for label, df in dfs_by_label.items()
        )
    )
