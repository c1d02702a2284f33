"""Helpers for building small inputs and comparing results."""

import json
import math
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wordtrail import schemas
from wordtrail.functions.times import EPOCH, MILLISECOND
from wordtrail.plans.catalog import load_sql_definitions


def parse_utc(text: str) -> datetime:
    """Parse an ISO date or timestamp as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def to_epoch_millis(timestamp: datetime | str) -> int:
    return (
        (parse_utc(timestamp) if isinstance(timestamp, str) else timestamp) - EPOCH
    ) // MILLISECOND


def make_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from dicts, filling missing fields with null."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def encode_payload(record: Mapping | str | None) -> str | None:
    """Serialize a record to JSON. Strings and None pass through to simulate malformed payloads."""
    return json.dumps(record) if isinstance(record, Mapping) else record


def make_message(
    offset: int,
    record,
    key: str | None = None,
    timestamp: datetime = parse_utc("2024-03-01"),
) -> dict:
    payload = encode_payload(record)
    return {
        "log_offset": offset,
        "msg_key": None if key is None else key.encode(),
        "msg_value": None if payload is None else payload.encode(),
        "logged_at": timestamp,
    }


def make_event(
    feed_seq: int, record, timestamp: datetime = parse_utc("2024-03-01")
) -> dict:
    return {
        "feed_seq": feed_seq,
        "payload": encode_payload(record),
        "received_at": timestamp,
    }


def write_data_dir(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write each table to `folder` as Parquet and return the directory path. Omitted tables are empty."""
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in schemas.TABLES:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def run_sql(data_dir: str, sql: str) -> pa.Table:
    return connect_duckdb(data_dir).sql(sql).to_arrow_table()


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run the named query's reference SQL in DuckDB and return the result."""
    return run_sql(data_dir, load_sql_definitions()[query_name])


def collect_dicts(data: DataFrame | pa.Table) -> list[dict]:
    return _to_arrow_table(data).to_pylist()


def collect_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, optionally selecting only `columns`."""
    selected = data.select(list(columns)) if columns else data
    return sorted(
        (tuple(row.values()) for row in collect_dicts(selected)), key=_sort_key
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def tasks_run(spark: SparkSession, folder: Path) -> Iterator[pd.DataFrame]:
    """Capture per-task input and shuffle metrics for jobs run inside the context.

    The yielded DataFrame is populated on exit from an event log written to `folder`.
    """
    sc = spark._jsc.sc()
    jvm = spark._jvm
    log_name = uuid.uuid4().hex
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    task_metrics = pd.DataFrame()
    try:
        yield task_metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / log_name).read_bytes().splitlines())
    raw_metrics = [event["Task Metrics"] for event in events if "Task Metrics" in event]
    task_metrics["rows_read"] = [
        m["Input Metrics"]["Records Read"] for m in raw_metrics
    ]
    task_metrics["rows_fetched"] = [
        m["Shuffle Read Metrics"]["Total Records Read"] for m in raw_metrics
    ]
    task_metrics["bytes_shuffled"] = [
        m["Shuffle Write Metrics"]["Shuffle Bytes Written"] for m in raw_metrics
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point summation error."""
    actual = _to_arrow_table(actual)
    expected = _to_arrow_table(expected)
    assert (
        actual.column_names == expected.column_names
    ), f"got columns {actual.column_names}"
    for actual_row, expected_row in zip(
        collect_sorted_tuples(actual), collect_sorted_tuples(expected)
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _to_arrow_table(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def _sort_key(row: tuple) -> list[tuple]:
    comparable = (repr(v) if isinstance(v, list | dict) else v for v in row)
    return [(value is not None, value) for value in comparable]


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return type(one) is type(other) and one == other
