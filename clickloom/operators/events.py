"""Deduplicate delivered rows into events.

The export has no event id and delivers some events more than once, sometimes with different
parameters. Rows with the same visitor, timestamp and twenty detail columns are treated as one event.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from clickloom.config import DEFAULT_ACCOUNT_KEYS, AccountKeys
from clickloom.functions.dates import parse_day
from clickloom.operators.flatten import struct_fields
from clickloom.operators.params import (
    PAGE_LOCATION,
    SESSION_ID,
    TRAFFIC,
    Param,
    param_columns,
)
from clickloom.schemas import DEVICE_COLUMNS, GEO_COLUMNS, TIMESTAMP, VISITOR

_TEXT_DETAILS = ("event_name", "event_date", "platform", "stream_id")
_VALUE = "event_value_in_usd"

NESTED_IDENTITY = (VISITOR, TIMESTAMP, *_TEXT_DETAILS, _VALUE, "geo", "device")
PACKED_IDENTITY = (VISITOR, TIMESTAMP, "details")


def event_params(keys: AccountKeys = DEFAULT_ACCOUNT_KEYS) -> tuple[Param, ...]:
    """Return the event parameters used to build the fact table."""
    return (
        SESSION_ID,
        *TRAFFIC,
        Param(keys.user_id, "user_id_param"),
        Param(keys.company, "user_company"),
        Param(keys.plan, "user_plan"),
        Param(keys.is_pro, "is_pro_user_flag"),
        PAGE_LOCATION,
    )


def has_valid_date() -> Column:
    """Return whether event_date is a valid calendar date. Rows that fail this check are quarantined."""
    return parse_day("event_date").isNotNull()


def packed_identity(df: DataFrame) -> list[Column]:
    """Return the deduplication key of nested or flat rows: visitor, timestamp and a struct of the other key columns.

    Sorts, aggregates and windows copy a struct as a single value, which takes a third less time than
    copying twenty columns. The event value is cast losslessly to a string, because a floating-point
    grouping key would make Spark sort the rows a second time. Adding zero normalises -0.0 to 0.0.
    """
    geo_device_cols = (
        struct_fields("geo", "device")
        if "geo" in df.columns
        else GEO_COLUMNS + DEVICE_COLUMNS
    )
    value = (col(_VALUE) + 0.0).cast("string").alias(_VALUE)
    return [
        col(VISITOR),
        col(TIMESTAMP),
        struct(*_TEXT_DETAILS, value, *geo_device_cols).alias("details"),
    ]


def unpack_identity(events: DataFrame) -> DataFrame:
    """Expand the packed deduplication key back into top-level columns."""
    other_cols = [name for name in events.columns if name not in PACKED_IDENTITY]
    return events.select(VISITOR, TIMESTAMP, "details.*", *other_cols).withColumn(
        _VALUE, col(_VALUE).cast("double")
    )


def deliveries(df: DataFrame, params: Sequence[Param] = ()) -> DataFrame:
    """Select the packed deduplication key and one column per parameter from nested or flat rows."""
    return df.select(*packed_identity(df), *param_columns(df, params))


def merge_deliveries(delivered: DataFrame) -> DataFrame:
    """Deduplicate to one row per event, taking the maximum of each non-key column."""
    max_exprs = [
        F.max(name).alias(name)
        for name in delivered.columns
        if name not in PACKED_IDENTITY
    ]
    return (
        delivered.groupBy(*PACKED_IDENTITY).agg(*max_exprs)
        if max_exprs
        else delivered.distinct()
    )


def pivot_events(df: DataFrame, params: Sequence[Param] = ()) -> DataFrame:
    """Pivot nested or flat rows to one row per event, with the given parameters as columns."""
    return unpack_identity(merge_deliveries(deliveries(df, params)))
