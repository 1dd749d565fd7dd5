"""Lookup tables that map the marts' surrogate keys to their descriptive attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_distinct

from clickloom.functions.keys import (
    DEVICE_KEY,
    EVENT_KEY,
    GEO_KEY,
    PAGE_KEY,
    TRAFFIC_KEY,
    SurrogateKey,
)
from clickloom.functions.measures import count_visitors, first_last_seen
from clickloom.functions.urls import url_parts
from clickloom.operators.fact import with_traffic
from clickloom.operators.flatten import struct_fields
from clickloom.operators.params import PAGE_LOCATION
from clickloom.schemas import FACT_DAY


def traffic_lookup(facts: DataFrame) -> DataFrame:
    """Return source, medium and campaign per traffic key, with first seen, last seen and event count."""
    return (
        with_traffic(facts)
        .groupBy(TRAFFIC_KEY.name, *TRAFFIC_KEY.defaults)
        .agg(*first_last_seen(), _event_count())
    )


def geo_lookup(facts: DataFrame) -> DataFrame:
    """Return the six geo attributes per geo key, with event and visitor counts."""
    return facts.groupBy(GEO_KEY.name, *GEO_KEY.parts()).agg(
        _event_count(), count_visitors().alias("visitors")
    )


def event_lookup(facts: DataFrame) -> DataFrame:
    """Return the event name per event key, with first seen, last seen, active days and event count."""
    active_days = count_distinct(FACT_DAY).alias("active_days")
    return facts.groupBy(EVENT_KEY.name, *EVENT_KEY.parts()).agg(
        *first_last_seen(), active_days, _event_count()
    )


def device_lookup(raw: DataFrame) -> DataFrame:
    """Return the nine device fields per device key. Uses the raw export because the fact table drops them."""
    return _count_by_key(raw.select(*struct_fields("device")), DEVICE_KEY)


def page_lookup(raw: DataFrame) -> DataFrame:
    """Return the host, cleaned URL and path per page key."""
    urls = raw.select(PAGE_LOCATION.of_nested_row())
    return _count_by_key(urls.withColumns(url_parts(PAGE_LOCATION.name)), PAGE_KEY)


def stored_page_lookup(facts: DataFrame) -> DataFrame:
    """Return the host and cleaned URL per page key from the fact table, which does not store the path."""
    return facts.groupBy(PAGE_KEY.name, *PAGE_KEY.parts()[:2]).agg(_event_count())


def _event_count() -> Column:
    return count("*").alias("event_count")


def _count_by_key(df: DataFrame, key: SurrogateKey) -> DataFrame:
    return (
        df.groupBy(*key.parts())
        .agg(count("*").alias("row_count"))
        .select(key.column(), "*")
    )
