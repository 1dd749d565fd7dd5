"""Builders for small input tables. All visitors, accounts, companies and URLs in the tests are fictional."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickloom.functions.dates import DAY, HOUR
from clickloom.schemas import EVENT_FACTS, INPUT_TABLES, RAW_EVENTS

EPOCH = datetime(1970, 1, 1)
# 2024-03-01 12:00 UTC. Test row timestamps are given as microsecond offsets from this value.
START = (date(2024, 3, 1) - EPOCH.date()).days * DAY + 12 * HOUR

_VALUE_FIELDS = {str: "string_value", int: "int_value", float: "double_value"}


def to_utc_datetime(offset_micros: int) -> datetime:
    """Convert a microsecond offset from START to a naive UTC datetime."""
    return EPOCH + timedelta(microseconds=START + offset_micros)


def entry(key: str | None, value: str | int | float | None) -> dict:
    """Build an event parameter, storing the value in the field that matches its type."""
    return {
        "key": key,
        "value": None if value is None else {_VALUE_FIELDS[type(value)]: value},
    }


def raw_row(
    visitor: str | None,
    offset_micros: int,
    params: Mapping | Sequence | None = (),
    **columns,
) -> dict:
    """Build a raw page view row in the shard for its event date. `columns` override the defaults."""
    day = f"{to_utc_datetime(offset_micros):%Y%m%d}"
    entries = (
        [entry(*pair) for pair in params.items()]
        if isinstance(params, Mapping)
        else params
    )
    return {
        "shard_day": day,
        "event_date": day,
        "event_timestamp": START + offset_micros,
        "event_name": "page_view",
        "user_pseudo_id": visitor,
        "event_params": entries,
        **columns,
    }


def fact_row(
    visitor: str | None, offset_micros: int, name: str | None = "page_view", **columns
) -> dict:
    """Build a fact row with all surrogate keys except `date_sk` set to 1. `columns` override the defaults."""
    return {
        **dict.fromkeys(
            ("traffic_sk", "sk_geo", "device_sk", "event_sk", "page_sk"), 1
        ),
        "date_sk": f"{to_utc_datetime(offset_micros):%Y%m%d}",
        "event_date_parsed": to_utc_datetime(offset_micros).date(),
        "event_timestamp": START + offset_micros,
        "event_ts_utc": to_utc_datetime(offset_micros),
        "user_pseudo_id": visitor,
        "event_name": name,
        **columns,
    }


def raw_events(spark: SparkSession, *rows: dict) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, RAW_EVENTS), RAW_EVENTS)


def event_facts(spark: SparkSession, *rows: dict) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, EVENT_FACTS), EVENT_FACTS)


def table_of(spark: SparkSession, columns: str, *rows: Sequence) -> DataFrame:
    """Create a DataFrame from tuples, using `columns` as the DDL schema string."""
    schema = StructType.fromDDL(columns)
    return spark.createDataFrame(
        _to_arrow_table(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        schema,
    )


def write_rows(path: Path, rows: Sequence[dict], schema: StructType) -> str:
    """Write rows to a single Parquet file without using Spark."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)
    return str(path)


def write_inputs(folder: Path, files: int = 1, **tables: Sequence[dict]) -> str:
    """Write each input table round-robin across `files` Parquet files. Omitted tables are written empty."""
    for name, schema in INPUT_TABLES.items():
        for index in range(files):
            write_rows(
                folder / f"{name}.parquet" / f"{index}.parquet",
                tables.get(name, [])[index::files],
                schema,
            )
    return str(folder)


def get_file_mtimes(folder: Path | str) -> dict[Path, int]:
    """Return the modification time of every file under `folder`, so tests can detect writes."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def _to_arrow_table(rows: Sequence[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
