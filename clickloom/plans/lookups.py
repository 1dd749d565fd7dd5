"""Jobs that publish the dimension tables referenced by the marts."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators.companies import (
    company_dimension,
    enrich_from_sheet,
    plan_periods,
)
from clickloom.operators.dimensions import (
    device_lookup,
    event_lookup,
    geo_lookup,
    page_lookup,
    traffic_lookup,
)
from clickloom.sources.readers import read_input
from clickloom.sources.tables import Output


def traffic_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish source, medium and campaign for each traffic key."""
    facts = read_input(spark, data_dir, "event_facts")
    return Output(spark, output_dir).publish("traffic_dimension", traffic_lookup(facts))


def geo_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the location attributes, from continent to metro area, for each geo key."""
    facts = read_input(spark, data_dir, "event_facts")
    return Output(spark, output_dir).publish("geo_dimension", geo_lookup(facts))


def event_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the name for each event key, with the days on which it was seen."""
    facts = read_input(spark, data_dir, "event_facts")
    return Output(spark, output_dir).publish("event_dimension", event_lookup(facts))


def device_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the device attributes for each device key."""
    raw = read_input(spark, data_dir, "raw_events")
    return Output(spark, output_dir).publish("device_dimension", device_lookup(raw))


def page_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish host, normalized URL and path for each page key."""
    raw = read_input(spark, data_dir, "raw_events")
    return Output(spark, output_dir).publish("page_dimension", page_lookup(raw))


def company_sheet_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the company dimension enriched with tier, segment and manager from the manually maintained sheet."""
    companies = company_dimension(read_input(spark, data_dir, "event_facts")).drop(
        "current_plan", "first_seen"
    )
    enriched = enrich_from_sheet(
        companies, read_input(spark, data_dir, "company_sheet")
    )
    return Output(spark, output_dir).publish("company_accounts", enriched)


def company_plan_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each company's plan history as validity periods (SCD Type 2). The dimension holds only the latest plan."""
    facts = read_input(spark, data_dir, "event_facts")
    return Output(spark, output_dir).publish(
        "company_plan_history", plan_periods(facts)
    )
