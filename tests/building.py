"""Helpers for building small test inputs."""

import json
from collections.abc import Iterable, Sequence
from datetime import datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetpulse.config import DEFAULT_DAY
from fleetpulse.layouts import DATASET_COLUMNS, MESSAGE_SCHEMA, Layout

_KEY_FIELDS = {"ts": pa.string(), "server_id": pa.string()}
SCHEMAS = {
    "server_metrics": dict.fromkeys(DATASET_COLUMNS, pa.string()),
    "topic_messages": {
        "topic": pa.string(),
        "partition_id": pa.int64(),
        "msg_offset": pa.int64(),
        "broker_ts": pa.timestamp("us"),
        "payload": pa.string(),
    },
    "cpu_data": {**_KEY_FIELDS, "cpu_pct": pa.float32()},
    "mem_data": {**_KEY_FIELDS, "mem_pct": pa.float32()},
    "net_data": {**_KEY_FIELDS, "net_in": pa.float64(), "net_out": pa.float64()},
    "disk_data": {**_KEY_FIELDS, "disk_io": pa.float64()},
    "csv_lines": {
        "file_path": pa.string(),
        "line_no": pa.int64(),
        "line_text": pa.string(),
    },
    "threshold_sets": {
        "set_id": pa.int64(),
        **{f"{name}_threshold": pa.float64() for name in ("cpu", "mem", "net", "disk")},
    },
}


def timestamp_at(time_of_day: str, offset_seconds: float = 0) -> datetime:
    """Return a naive UTC timestamp for a time on the default day, plus an optional offset."""
    timestamp = datetime.combine(DEFAULT_DAY, time.fromisoformat(time_of_day))
    return timestamp + timedelta(seconds=offset_seconds)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows, treating naive timestamps as UTC."""
    return spark.createDataFrame(
        _table(to_arrow_schema(StructType.fromDDL(schema)), rows)
    )


def make_readings(
    spark: SparkSession, metric: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create readings from (server, seconds after 21:00:00, value) rows."""
    readings = [
        (server, timestamp_at("21:00:00", seconds), value)
        for server, seconds, value in rows
    ]
    return make_df(
        spark, f"server_id string, sample_time timestamp, {metric} double", readings
    )


def make_payload(layout: Layout, *values) -> str:
    """Build a JSON message payload from values for the layout's columns."""
    return json.dumps(
        dict(zip(layout.columns, values, strict=True)), ensure_ascii=False
    )


def make_messages(
    spark: SparkSession, messages: Iterable[tuple[str, datetime, str | None]]
) -> DataFrame:
    """Create messages in a single partition from (topic, arrival time, payload) rows."""
    rows = [(topic, 0, offset, *rest) for offset, (topic, *rest) in enumerate(messages)]
    return make_df(spark, MESSAGE_SCHEMA, rows)


def write_rows(path: Path, table: str, rows: Iterable[Sequence]) -> None:
    """Write one Parquet file with the schema of the named table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_table(pa.schema(SCHEMAS[table]), rows), path)


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write every table to a folder. Tables that are not provided are written empty."""
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, ()))
    return str(folder)


def _table(schema: pa.Schema, rows: Iterable[Sequence]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, schema)
