"""Tests for prefix sums over groups of any size."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from houselights.llm.frames import with_exclusive_prefix_sum
from houselights.scratch import ScratchWorkspace
from tests.support import rows, measure_shuffle_sizes


@pytest.mark.parametrize("size", [1, 60_000])
def test_prefix_sum_matches_window_sum_and_avoids_partition_skew(spark, size):
    df = spark.range(size).selectExpr(
        "if(id % 3 > 0, 0, id % 100) AS key", "xxhash64(id) AS place", "id % 7 AS n"
    )
    running_total = F.sum("n").over(Window.partitionBy("key").orderBy("place"))
    with ScratchWorkspace(spark, "test") as workspace:
        result = with_exclusive_prefix_sum(
            df, "before", F.col("n"), ["key"], ["place"], workspace
        )
        assert rows(result) == rows(df.withColumn("before", running_total - F.col("n")))
        assert all(
            max(sizes) < 0.4 * sum(sizes)
            for sizes in measure_shuffle_sizes(result)
            if sum(sizes) > 100_000
        )
