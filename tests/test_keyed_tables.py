"""Tests that bucketed tables rewrite only affected buckets and are not shuffled in joins."""

import re

import pytest

from houselights.days import Days
from houselights.operators.sets import union_by_name
from houselights.plans.profiles import merge_profiles
from houselights.sources import keyed_tables
from houselights.sources.files import Folder
from houselights.sources.keyed_tables import BucketedDayTable, KeyedTable
from houselights.sources.literals import literal_table
from houselights.sources.publishing import Publisher
from houselights.sources.raw import RAW_SCHEMAS
from tests.support import (
    list_data_files,
    get_physical_plan,
    make_reply,
    rows,
    corrupt_files,
    stopping_at,
)

D1, D2, D3 = 20160801, 20160802, 20160803


@pytest.fixture
def deliver(spark, warehouse):
    def merge(*responses):
        responses_df = literal_table(
            spark,
            [response.values() for response in responses],
            RAW_SCHEMAS["profile_response"],
        )
        merge_profiles(responses_df, warehouse.profiles)

    merge(make_reply(5, *({"uuid": f"u{n}", "city": "old"} for n in range(40))))
    return merge


def test_single_upsert_reads_and_rewrites_one_bucket_without_leaving_stale_files(
    deliver, warehouse
):
    table = warehouse.profiles
    files_before, ((bucket,),) = list_data_files(table.path), rows(
        table.buckets.read().filter("uuid = 'u7'"), "bucket"
    )
    other_files = {
        name for name in files_before if not name.startswith(f"bucket={bucket}/")
    }
    corrupt_files(table.path, other_files)
    deliver(make_reply(6, {"uuid": "u7", "city": "new"}))
    files_after = list_data_files(table.path)
    assert (
        len(other_files) == len(files_before) - 1 > 1
        and files_after & files_before == other_files
        and len(files_after) == len(files_before)
    )
    assert rows(table.look_up(table.spark.sql("SELECT 'u7' AS uuid")), "city") == [
        ("new",)
    ]

    deliver(
        make_reply(6, {"uuid": "u7", "city": "new"}),
        make_reply(4, {"uuid": "u7", "city": "older"}),
    )
    assert list_data_files(table.path) == files_after


def test_interrupted_merge_is_atomic(deliver, warehouse):
    city_update = make_reply(6, *({"uuid": f"u{n}", "city": "new"} for n in range(40)))
    for target_class, method, expected_city in (
        (Publisher, "_write", "old"),
        (Folder, "move_into", "new"),
    ):
        with stopping_at(target_class, method):
            deliver(city_update)
        assert rows(warehouse.profiles.read(), "city") == [(expected_city,)] * 40


def increment_key_counts(table, keys_df, meanwhile=lambda: None):
    def increment(existing_df):
        meanwhile()
        return (
            union_by_name(existing_df, keys_df.selectExpr("id", "1L AS n"))
            .groupBy("id")
            .sum("n")
            .toDF("id", "n")
        )

    return table.merge(keys_df, increment)


def test_bucket_count_grows_with_table_and_concurrent_merge_loses_no_updates(
    spark, tmp_path
):
    table, concurrent_table = (
        KeyedTable(spark, str(tmp_path), "id bigint, n bigint", "id", bucket_rows=10)
        for _ in "12"
    )
    increment_key_counts(table, spark.range(20))
    increment_key_counts(table, spark.range(10, 150))
    assert table.notes["buckets"] == len(list_data_files(tmp_path)) == 16

    pending = [spark.range(2)]
    increment_key_counts(
        table,
        spark.range(1),
        meanwhile=lambda: pending
        and increment_key_counts(concurrent_table, pending.pop()),
    )
    expected = {n: 1 + (10 <= n < 20) for n in range(150)} | {0: 3, 1: 2}
    assert rows(table.read()) == list(expected.items())
    assert rows(table.look_up(spark.sql("SELECT explode(array(15, 999)) AS id"))) == [
        (15, 2)
    ]


def test_new_keys_are_appended_until_bucket_file_limit_triggers_compaction(
    spark, tmp_path
):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, n bigint", "id", bucket_files=2
    )
    file_snapshots = []
    for start in (0, 50, 100):
        increment_key_counts(table, spark.range(start, start + 50))
        file_snapshots.append(list_data_files(tmp_path))
    assert (
        list(map(len, file_snapshots)) == [4, 8, 4]
        and file_snapshots[0] < file_snapshots[1]
    )
    assert rows(table.read()) == [(n, 1) for n in range(150)]


@pytest.mark.parametrize(
    ("hashed_rows", "join"), [(1000, "ShuffledHashJoin"), (0, "SortMergeJoin")]
)
def test_join_does_not_shuffle_bucketed_table(
    spark, tmp_path, large_table_plans, monkeypatch, hashed_rows, join
):
    monkeypatch.setattr(keyed_tables, "HASHED_ROWS", hashed_rows)
    table = BucketedDayTable(
        spark,
        str(tmp_path / "it's 1%"),
        "date int, uuid string",
        key="uuid",
        bucket_rows=10,
    )

    def make_users_df(day, *range_args):
        return spark.range(*range_args).selectExpr(
            f"{day} AS date", "string(id) AS uuid"
        )

    table.refill(union_by_name(make_users_df(D1, 30), make_users_df(D3, 500, 505)))
    first_day_files = list_data_files(f"{table.path}/date={D1}")
    table.replace(make_users_df(D2, 30, 100), Days.between(D2, D3))
    assert (
        len(first_day_files) == table.n_buckets == 4
        and list_data_files(f"{table.path}/date={D1}") == first_day_files
    )
    table.make_room()
    assert table.n_buckets == 16

    with table.joined_with(make_users_df(D3, 0, 600, 20).drop("date")) as matched_df:
        assert rows(matched_df) == [
            ("0", D1),
            ("20", D1),
            ("40", D2),
            ("60", D2),
            ("80", D2),
        ]
        plan = get_physical_plan(matched_df.select("*"))
    assert (
        "Bucketed: true" in plan
        and join in plan
        and len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    )
    assert (
        not spark.catalog.listTables(pattern="houselights_*")
        and table.read().count() == 100
    )
