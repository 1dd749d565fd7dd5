"""Intermediate stages of the fact table and content mart, exposed separately to trace the lineage of published values."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.config import DEFAULT_ACCOUNT_KEYS, AccountKeys
from clickloom.operators.events import deliveries, event_params, pivot_events
from clickloom.operators.fact import (
    OWN_TRAFFIC_COLUMNS,
    SESSION,
    TRAFFIC_COLUMNS,
    backfill_user_id,
    deduplicate_events,
    fill_traffic,
)
from clickloom.operators.marts import (
    LABEL_DEFAULTS,
    labelled_page_views,
    labels_per_visitor_day,
)
from clickloom.operators.params import SESSION_ID, TRAFFIC, Param
from clickloom.operators.skew import transform_per_visitor
from clickloom.schemas import PAGE, TIMESTAMP, VISITOR
from clickloom.sources.readers import read_input


def event_param_pivot(
    spark: SparkSession, data_dir: str, keys: AccountKeys = DEFAULT_ACCOUNT_KEYS
) -> DataFrame:
    """Pivot the flat table to one row per event, with a typed column for each parameter the fact table needs."""
    return pivot_events(read_input(spark, data_dir, "flat_events"), event_params(keys))


def traffic_fill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's source, medium and campaign, both as logged and forward-filled within its session."""
    raw = read_input(spark, data_dir, "raw_events")

    def deduplicate_and_fill(df: DataFrame, *, heavy: bool) -> DataFrame:
        events = deduplicate_events(df, heavy=heavy)
        return fill_traffic(
            events.select(*SESSION, TIMESTAMP, "details.event_name", *TRAFFIC_COLUMNS),
            heavy=heavy,
        )

    filled = transform_per_visitor(
        deliveries(raw, [SESSION_ID, *TRAFFIC]), deduplicate_and_fill, merges=True
    )
    return filled.select(
        *SESSION,
        TIMESTAMP,
        "event_name",
        *OWN_TRAFFIC_COLUMNS.values(),
        *TRAFFIC_COLUMNS
    )


def user_id_backfill(
    spark: SparkSession, data_dir: str, keys: AccountKeys = DEFAULT_ACCOUNT_KEYS
) -> DataFrame:
    """Return each row's user id as logged, as backfilled in the fact table, and backfilled with anonymous events kept separate."""
    user_id_param = Param(keys.user_id, "user_id_param")
    events = read_input(spark, data_dir, "raw_events").select(
        VISITOR, TIMESTAMP, "event_name", user_id_param.of_nested_row()
    )
    return transform_per_visitor(events, backfill_user_id).withColumnRenamed(
        user_id_param.name, "own_user_id"
    )


def user_day_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company and subscriber flag for each visitor and day."""
    return labels_per_visitor_day(read_input(spark, data_dir, "event_facts"))


def pageview_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page views enriched with the labels that the content mart groups by."""
    page_views = labelled_page_views(read_input(spark, data_dir, "event_facts")).fillna(
        LABEL_DEFAULTS
    )
    return page_views.select(
        "fact_id", "event_day", VISITOR, TIMESTAMP, PAGE, "own_company", *LABEL_DEFAULTS
    )
