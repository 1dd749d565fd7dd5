"""Helpers for resolving run dates and reading daily export shards."""

import re
from collections.abc import Collection
from datetime import datetime, timedelta, timezone
from typing import Any
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    lit,
    nullif,
    regexp_extract,
    replace,
    url_decode,
)
from pyspark.sql.types import StructType

from clickloom.config import SITE_TIME_ZONE
from clickloom.functions.dates import format_date, local_time
from clickloom.schemas import RAW_EVENTS, SHARD
from clickloom.sources.files import Folder
from clickloom.sources.readers import read_validated

DAY_PLACEHOLDER = "{day}"

_SINGLE_SHARD_SCHEMA = StructType(
    [field for field in RAW_EVENTS if field.name != SHARD]
)


def resolve_run_day(
    run_date: str | None = None, now: datetime | None = None, zone: str = SITE_TIME_ZONE
) -> str:
    """Return the shard day to load: `run_date` if given, otherwise yesterday in the site's time zone as YYYYMMDD.

    A naive `now` is treated as UTC.
    """
    if run_date:
        return run_date
    now = now or datetime.now(timezone.utc)
    today = (
        now.replace(tzinfo=now.tzinfo or timezone.utc).astimezone(ZoneInfo(zone)).date()
    )
    return f"{today - timedelta(days=1):%Y%m%d}"


def requested_day(
    run_date_col: str = "run_date",
    start_col: str = "started_at",
    zone: str = SITE_TIME_ZONE,
) -> Column:
    """Return the column expression equivalent of `resolve_run_day` for a table of run requests."""
    yesterday = date_sub(local_time(start_col, zone).cast("date"), 1)
    return coalesce(nullif(col(run_date_col), lit("")), format_date(yesterday))


def read_shard(spark: SparkSession, export_path: str, day: str) -> DataFrame | None:
    """Read one day's shard and validate its schema. Return None if it has not been delivered.

    `export_path` is a table with a shard_day column or partition, or a path template such as
    `/exports/events_{day}`. If the shard has its own directory, no other directory is listed.
    """
    shard_dir = Folder(spark, export_path.replace(DAY_PLACEHOLDER, day))
    if DAY_PLACEHOLDER not in export_path:
        shard_dir = shard_dir / f"{SHARD}={day}"
    if shard_dir.exists():
        shard_df = read_validated(spark, shard_dir.path, _SINGLE_SHARD_SCHEMA).select(
            lit(day).alias(SHARD), "*"
        )
    elif Folder(spark, export_path).exists():
        shard_df = read_validated(spark, export_path, RAW_EVENTS).filter(
            col(SHARD) == day
        )
    else:
        return None
    return None if shard_df.isEmpty() else shard_df


def read_export(
    spark: SparkSession, export_path: str, skip: Collection[str] = ()
) -> DataFrame:
    """Read all shards except those in `skip` in a single scan. See `read_shard` for the supported layouts."""
    if DAY_PLACEHOLDER not in export_path:
        return read_validated(spark, export_path, RAW_EVENTS).filter(
            ~col(SHARD).isin(list(skip))
        )
    parent, _, prefix = export_path.partition(DAY_PLACEHOLDER)[0].rpartition("/")
    matches = (
        re.match(re.escape(prefix) + "([0-9]{8})", name)
        for name in Folder(spark, parent or ".").names()
    )
    days = sorted({match[1] for match in matches if match}.difference(skip))
    paths = [
        path
        for day in days
        if Folder(spark, path := export_path.replace(DAY_PLACEHOLDER, day)).exists()
    ]
    if not paths:
        return spark.read.schema(RAW_EVENTS).parquet()
    read_validated(spark, paths[-1], _SINGLE_SHARD_SCHEMA)
    path_prefix = (
        re.sub("^[^/]*(//[^/]*)?", "", Folder(spark, parent or ".").qualified()).rstrip(
            "/"
        )
        + f"/{prefix}"
    )
    file_path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    day = regexp_extract(file_path, rf"\Q{path_prefix}\E([0-9]{{8}})", 1)
    return (
        spark.read.schema(_SINGLE_SHARD_SCHEMA)
        .parquet(*paths)
        .select(day.alias(SHARD), *_SINGLE_SHARD_SCHEMA.names)
    )


def distinct_days(df: DataFrame, day_col: Column | str) -> list[Any]:
    """Collect the sorted, distinct non-null values of `day_col`. There is at most one per day of history."""
    return sorted(
        value
        for (value,) in df.select(day_col).distinct().collect()
        if value is not None
    )


def shard_days(df: DataFrame) -> list[str]:
    """Return the sorted, distinct shard days in `df`."""
    return distinct_days(df, SHARD)


def get_latest_shard(df: DataFrame) -> str | None:
    """Return the latest shard day in `df`, or None if it is empty."""
    return max(shard_days(df), default=None)


def filter_shards(df: DataFrame, days: list[str]) -> DataFrame:
    """Filter `df` to the given shard days."""
    return df.filter(col(SHARD).isin(days))


def apply_reissues(
    export_df: DataFrame, reissued_df: DataFrame, reissued_days: list[str]
) -> DataFrame:
    """Replace the export's original shards with their reissued versions."""
    return export_df.filter(~col(SHARD).isin(reissued_days)).unionByName(reissued_df)
