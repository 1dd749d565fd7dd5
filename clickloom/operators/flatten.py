"""Flatten the nested export to one row per event parameter."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode_outer

from clickloom.schemas import (
    DEVICE_COLUMNS,
    GEO_COLUMNS,
    PARAM_VALUE,
    SCALAR_COLUMNS,
    STRUCT_COLUMNS,
)

# The only device and geo columns in the narrow schema used by older loads.
NARROW_DEVICE = ("device_category", "device_operating_system", "device_browser")
NARROW_GEO = ("geo_country", "geo_region", "geo_city")


def struct_fields(*structs: str) -> list[Column]:
    """Return each field of the given structs as a column named `{struct}_{field}`. A null struct yields nulls."""
    paths = [(name, field) for name in structs for field in STRUCT_COLUMNS[name].names]
    return [col(f"{name}.{field}").alias(f"{name}_{field}") for name, field in paths]


def flatten_structs(raw: DataFrame) -> DataFrame:
    """Flatten the export's structs into top-level columns, keeping one row per delivered event."""
    return raw.select(*SCALAR_COLUMNS, *struct_fields(*STRUCT_COLUMNS), "event_params")


def flatten_events(raw: DataFrame) -> DataFrame:
    """Explode events to one row per parameter. An event with no parameters yields one row with null parameter columns.

    Does not clean, filter or shuffle the data.
    """
    exploded = flatten_structs(raw).select(
        "*", explode_outer("event_params").alias("entry")
    )
    value_cols = {
        f"event_params_value_{field}": col(f"entry.value.{field}")
        for field in PARAM_VALUE.names
    }
    return exploded.withColumns(
        {"event_params_key": col("entry.key"), **value_cols}
    ).drop("event_params", "entry")


def flatten_narrow(raw: DataFrame) -> DataFrame:
    """Flatten events to the narrow schema."""
    return flatten_events(raw).drop(
        *set(DEVICE_COLUMNS + GEO_COLUMNS).difference(NARROW_DEVICE, NARROW_GEO)
    )
