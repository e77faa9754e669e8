"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame

from houselights.sources.literals import literal_table
from houselights.sources.raw import RAW_SCHEMAS

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_table(path: Path, table_name: str, records: list[dict]) -> None:
    """Write records to a Parquet file using a raw table's schema. Missing columns are written as null."""
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type])
        for column, data_type in map(str.split, RAW_SCHEMAS[table_name].split(","))
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    for name in RAW_SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_log(root: Path, file_name: str, records: list[dict]) -> None:
    """Append each ``play_log`` record's line to ``root/YYYY/MM/DD/file_name``, based on its load date."""
    for record in records:
        day = str(record["load_date"])
        path = root / day[:4] / day[4:6] / day[6:] / file_name
        path.parent.mkdir(parents=True, exist_ok=True)
        with path.open("a", encoding="utf-8") as file:
            file.write(record["line"] + "\n")


def parse_datetime(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def to_epoch_seconds(text: str) -> int:
    return int(parse_datetime(text).replace(tzinfo=dt.UTC).timestamp())


def log_line(payload: str, stamp: str = "20160717093015", ip: str = "192.0.2.7") -> str:
    return "\t".join([stamp, ip, "POST", "/collect", "200", "-", "player", payload])


def make_play(
    time: str, uuid: str = "a", load_date: int | None = None, **fields
) -> dict:
    """Build a ``play_log`` record for a playback start event."""
    timestamp = parse_datetime(time).strftime("%Y%m%d%H%M%S")
    payload = json.dumps(
        {"act": "aplay", "aver": "app-iphone-4.5", "uuid": uuid, **fields}
    )
    return {
        "load_date": load_date or int(timestamp[:8]),
        "file_name": "a.log",
        "line": log_line(payload, timestamp),
    }


def make_comment(time: str, uuid: str | None = "a", **fields) -> dict:
    defaults = {
        "device": "phone",
        "video_id": "7",
        "barrage_content": "hi",
        "ip": "192.0.2.7",
    }
    return {"create_time": to_epoch_seconds(time), "uuid": uuid, **defaults, **fields}


def make_gift(
    time: str,
    sender: str | None = "a",
    recipient: str | None = "host",
    price: int | None = 1,
    **fields,
) -> dict:
    defaults = {
        "invoker_source": "phone",
        "gift_type": "1",
        "popularity_inc": 1,
        "gid": 3,
        "ip": "192.0.2.7",
    }
    time_fields = {
        "load_date": int(parse_datetime(time).strftime("%Y%m%d")),
        "ctime": parse_datetime(time),
    }
    return {
        **time_fields,
        "from_uid": sender,
        "to_uid": recipient,
        "total_price": price,
        **defaults,
        **fields,
    }


def make_order(
    time: str, account: str | None = "a", cents: int | None = 100, **fields
) -> dict:
    defaults = {
        "platform_id": "1030",
        "product_id": 1,
        "title": "month",
        "order_status": "3",
    }
    return {
        "create_time": to_epoch_seconds(time),
        "pay_account": account,
        "paid_amount": cents,
        **defaults,
        **fields,
    }


def view(
    day: int,
    vid: str | None,
    stream_type: int | None = 1,
    uid: str | None = "a",
    **fields,
) -> dict:
    date_fields = {
        "view_year": day // 10000,
        "view_month": day // 100 % 100,
        "view_day": day % 100,
    }
    return {
        **date_fields,
        "view_hour": 20,
        "uid": uid,
        "vid": vid,
        "stream_type": stream_type,
        **fields,
    }


def make_listing(
    kind: str, listing_id: int, display_name: str | None, uid: str | None = None
) -> dict:
    return {"kind": kind, "id": listing_id, "display_name": display_name, "uid": uid}


def make_reply(response_id: int, *profiles: dict, time: str = "2016-07-20") -> dict:
    body = json.dumps(
        {"msg": {f"k{index}": profile for index, profile in enumerate(profiles)}}
    )
    return {
        "response_id": response_id,
        "fetched_at": parse_datetime(time),
        "body": body,
    }


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        return [
            (value is None, round(value, 7) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls last, optionally selecting only the given columns."""
    return _to_sorted_rows((df.select(*columns) if columns else df).toArrow())


def evaluate_expression(
    spark, expression: Column, data_type: str, values: list
) -> list:
    """Evaluate an expression with each value as column ``x`` and return the results in input order."""
    df = literal_table(spark, enumerate(values), f"place int, x {data_type}")
    return [result for _, result in sorted(df.select("place", expression).collect())]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each raw table in ``data_dir`` registered as a view of the same name."""
    connection = duckdb.connect()
    for name in RAW_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return _to_sorted_rows(connect_duckdb(data_dir).sql(sql).to_arrow_table())


def assert_matches_sql(
    df: DataFrame, data_dir: str, sql: str, may_be_empty: bool = False
) -> None:
    """Assert that the DataFrame's columns, types and rows match a DuckDB query over the raw tables in ``data_dir``."""
    actual = df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    assert actual.num_rows or may_be_empty, "two empty results prove nothing"
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert actual_row == tuple(
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        ), (actual_row, expected_row)


def list_data_files(data_dir: str | Path) -> set[str]:
    """Return the relative paths of all data files under ``data_dir``. Every write generates new file names."""
    return {str(path.relative_to(data_dir)) for path in Path(data_dir).rglob("part-*")}


def get_physical_plan(df: DataFrame) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def _iter_executed_plan_nodes(df: DataFrame) -> Iterator:
    """Execute the DataFrame and yield every node of the final plan after adaptive query execution (AQE)."""
    plan = df._jdf.queryExecution().executedPlan()
    plan.execute().count()
    stack = [plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan]
    while stack:
        yield (node := stack.pop())
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack.extend(node.children().apply(n) for n in range(node.children().size()))


def _get_shuffle_write_sizes(stage) -> list[int]:
    return (
        list(stage.mapStats().get().bytesByPartitionId())
        if stage.mapStats().isDefined()
        else [0]
    )


def measure_shuffle_sizes(df: DataFrame) -> list[list[int]]:
    """Execute the DataFrame and return the partition sizes of each shuffle, in bytes."""
    return [
        _get_shuffle_write_sizes(node)
        for node in _iter_executed_plan_nodes(df)
        if node.nodeName() == "ShuffleQueryStage"
    ]


def measure_task_read_sizes(df: DataFrame) -> list[list[int]]:
    """Like :func:`measure_shuffle_sizes`, but return the bytes read per task after AQE splits skewed partitions."""
    sizes_by_stage = {}
    for node in _iter_executed_plan_nodes(df):
        if node.nodeName() == "AQEShuffleRead" and node.hasSkewedPartition():
            partition_specs = node.partitionSpecs()
            splits = (partition_specs.apply(n) for n in range(partition_specs.size()))
            sizes_by_stage[node.child().id()] = [
                size if isinstance(size := split.dataSize(), int) else size.get()
                for split in splits
            ]
        elif node.nodeName() == "ShuffleQueryStage":
            sizes_by_stage.setdefault(node.id(), _get_shuffle_write_sizes(node))
    return list(sizes_by_stage.values())


def corrupt_files(data_dir: str | Path, file_names: Iterable[str]) -> None:
    """Overwrite the given data files with invalid Parquet so that any read of them fails."""
    for file_name in file_names:
        Path(data_dir, file_name).write_text("deliberately not Parquet")


class SimulatedInterrupt(BaseException):
    """Simulates a signal aborting a run. It is not caught by ``except Exception`` handlers."""


@contextmanager
def stopping_at(owner: type, method: str) -> Iterator[None]:
    """Patch a method to raise :class:`SimulatedInterrupt` and assert that it interrupts the ``with`` block."""
    with patch.object(owner, method, side_effect=SimulatedInterrupt), pytest.raises(
        SimulatedInterrupt
    ):
        yield
