import pytest
from pyspark.sql import functions as F

from houselights.days import Days
from houselights.scratch import materialize, get_checkpoint_folder
from houselights.sources.literals import literal_table
from houselights.sources.tables import DayLog, DayTable, SnapshotTable
from tests.support import list_data_files, get_physical_plan, rows

SCHEMA = "load_date int, date int, value string"
D1, D2, D3 = 20160801, 20160802, 20160803


@pytest.fixture
def records(spark):
    return lambda *values: literal_table(spark, values, SCHEMA)


@pytest.fixture
def table(spark, tmp_path, records):
    table = DayTable(spark, str(tmp_path / "table"), SCHEMA, ("load_date", "date"))
    table.append(
        records(
            (D1, D1, "a"),
            (D2, D1, "late"),
            (D2, D2, "b"),
            (D2, None, "undated"),
            (D3, D3, "c"),
        )
    )
    return table


def with_injected_failure(df):
    return df.repartition(2).withColumn(
        "value", F.raise_error("the source is gone").cast("string")
    )


def test_reading_missing_table_returns_empty_dataframe(spark, tmp_path):
    for table_cls in (DayTable, SnapshotTable):
        df = table_cls(spark, str(tmp_path / "missing"), SCHEMA).read()
        assert df.isEmpty() and df.columns == ["load_date", "date", "value"]


def test_replace_overwrites_all_partitions_of_target_day_only(table, records):
    table.replace(records((D2, D2, "new"), (D1, D1, "outside")), Days.of([D2]))
    assert rows(table.read()) == [(D1, D1, "a"), (D2, D2, "new"), (D3, D3, "c")]


def test_partition_can_be_cleared_and_reloaded(spark, table, records):
    table.replace(records(), Days.between(D2, D3))
    assert rows(spark.read.parquet(table.path), "value") == [("a",)]
    table.replace(records((D3, D3, "back")), Days.of([D3]))
    assert rows(table.read(), "value") == [("a",), ("back",)]


def test_failed_write_leaves_partitions_unchanged(table, records):
    files_before = list_data_files(table.path)
    with pytest.raises(Exception, match="the source is gone"):
        table.replace(
            with_injected_failure(records((D1, D1, "x"))), Days.between(D1, D3)
        )
    assert list_data_files(table.path) == files_before


def test_history_scan_includes_late_rows_and_prunes_partitions(table):
    scan_df = table.history_scan(Days.of([D1]))
    assert rows(scan_df, "value") == [("a",), ("late",)]
    assert all(f"/date={D1}/" in path for path in scan_df.inputFiles())
    assert table.history_scan(Days.of([])).isEmpty()
    assert rows(table.history_scan(Days.since(D2)), "value") == [("b",), ("c",)]
    assert (
        str(D1)
        in get_physical_plan(scan_df).split("PartitionFilters")[1].splitlines()[0]
    )


def test_upsert_rewrites_only_target_partitions(spark, tmp_path, records):
    table = DayTable(spark, str(tmp_path / "keyed"), SCHEMA)
    table.append(records((1, D1, "old"), (2, D1, "kept"), (1, D2, "other day")))
    unaffected_files = list_data_files(f"{table.path}/date={D2}")
    table.upsert(
        records((1, D1, "updated"), (3, D1, "inserted")),
        ["load_date", "date"],
        Days.of([D1]),
    )
    assert rows(table.read(), "value") == [
        ("inserted",),
        ("kept",),
        ("other day",),
        ("updated",),
    ]
    assert list_data_files(f"{table.path}/date={D2}") == unaffected_files


def test_failed_publish_preserves_previous_snapshot(spark, tmp_path, records):
    table = SnapshotTable(spark, str(tmp_path / "snapshot"), SCHEMA)
    table.publish(records((D1, D1, "first")))
    with pytest.raises(Exception, match="the source is gone"):
        table.publish(with_injected_failure(table.read()))
    assert rows(table.read(), "value") == [("first",)]
    table.publish(table.read().union(records((D2, D2, "second"))))
    assert rows(table.read(), "value") == [("first",), ("second",)]


def test_day_log_keeps_one_current_record_per_day(spark, tmp_path, records):
    log = DayLog(spark, str(tmp_path / "log"), SCHEMA)
    log.replace(
        records((0, D1, "kept"), (0, D2, "old"), (0, D3, "gone")), Days.between(D1, D3)
    )
    log.replace(records((0, D2, "new")), Days.between(D2, D3))
    assert rows(log.read(), "date", "value") == [(D1, "kept"), (D2, "new")]


def test_materialize_writes_to_checkpoint_folder(spark):
    materialized_df = materialize(spark.range(3))
    assert rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        get_checkpoint_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
