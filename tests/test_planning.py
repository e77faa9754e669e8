"""Tests that a lookup table is broadcast only if it is within both the row and byte limits."""

import pytest

from houselights.operators import planning
from tests.support import get_physical_plan


@pytest.mark.parametrize(
    ("n_rows", "width", "is_broadcast"),
    [(1, 1, True), (100, 1, True), (101, 1, False), (3, 5000, False)],
)
def test_broadcasts_only_within_row_and_byte_limits(
    spark, large_table_plans, monkeypatch, n_rows, width, is_broadcast
):
    monkeypatch.setattr(planning, "MAX_BROADCAST_ROWS", 100)
    monkeypatch.setattr(planning, "MAX_BROADCAST_BYTES", 10_000)
    lookup_df = spark.range(n_rows).selectExpr(
        "id", f"array(repeat('x', {width})) AS `odd.name`", "string(NULL) AS none"
    )
    joined_df = spark.range(1000).join(planning.broadcast_if_few(lookup_df), "id")
    assert (
        "BroadcastHashJoin" in get_physical_plan(joined_df)
    ) == is_broadcast and joined_df.count() == n_rows
