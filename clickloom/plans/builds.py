"""Full builds of individual published tables, from either the upstream layer or the raw export."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickloom.config import DEFAULT_ACCOUNT_KEYS, AccountKeys
from clickloom.operators.companies import company_dimension, company_events
from clickloom.operators.fact import build_fact, fact_of_deliveries, select_valid_events
from clickloom.operators.marts import (
    content_mart,
    aggregate_content_mart,
    events_per_visitor,
    filter_views_and_label_rows,
    main_mart,
    main_totals,
    views_per_reader,
)
from clickloom.operators.skew import transform_per_visitor
from clickloom.plans.quarantine import with_quarantine
from clickloom.schemas import EVENT_FACTS, FACT_DAY, in_order
from clickloom.sources.readers import read_input
from clickloom.sources.tables import Output


def event_fact_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keys: AccountKeys = DEFAULT_ACCOUNT_KEYS,
) -> DataFrame:
    """Publish the fact table from flat events: pivot parameters, fill traffic, backfill accounts, add surrogate keys."""
    flat = read_input(spark, data_dir, "flat_events")
    return _build_and_publish(
        flat, keys, Output(spark, output_dir), _build_output_fact, "fact", FACT_DAY
    )


def raw_to_event_fact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keys: AccountKeys = DEFAULT_ACCOUNT_KEYS,
) -> DataFrame:
    """Publish the fact table directly from the nested export, without exploding the parameters."""
    raw = read_input(spark, data_dir, "raw_events")
    return _build_and_publish(
        raw, keys, Output(spark, output_dir), _build_output_fact, "fact", FACT_DAY
    )


def main_mart_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the daily mart of events, visitors and sessions from the stored fact table."""
    facts = read_input(spark, data_dir, "event_facts")
    return Output(spark, output_dir).publish("main_mart", main_mart(facts), "event_day")


def raw_to_main_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keys: AccountKeys = DEFAULT_ACCOUNT_KEYS,
) -> DataFrame:
    """Publish the daily mart of events, visitors and sessions from the export, without storing the fact table."""
    raw = read_input(spark, data_dir, "raw_events")
    return _build_and_publish(
        raw,
        keys,
        Output(spark, output_dir),
        main_mart_of_export,
        "main_mart",
        "event_day",
    )


def content_mart_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the daily mart of page views and readers from the stored fact table."""
    facts = read_input(spark, data_dir, "event_facts")
    return Output(spark, output_dir).publish(
        "content_mart", content_mart(facts), "event_day"
    )


def raw_to_content_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keys: AccountKeys = DEFAULT_ACCOUNT_KEYS,
) -> DataFrame:
    """Publish the daily mart of page views and readers from the export, without storing the fact table."""
    raw = read_input(spark, data_dir, "raw_events")
    return _build_and_publish(
        raw,
        keys,
        Output(spark, output_dir),
        content_mart_of_export,
        "content_mart",
        "event_day",
    )


def company_dimension_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each company's latest plan, first and last day and event volume from the stored fact table."""
    facts = read_input(spark, data_dir, "event_facts")
    return Output(spark, output_dir).publish(
        "company_dimension", company_dimension(facts)
    )


def raw_to_company_dimension(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keys: AccountKeys = DEFAULT_ACCOUNT_KEYS,
) -> DataFrame:
    """Publish the company dimension from the export, deduplicating redelivered events."""
    raw = read_input(spark, data_dir, "raw_events")
    return _build_and_publish(
        raw,
        keys,
        Output(spark, output_dir),
        company_dimension_of_export,
        "company_dimension",
    )


def main_mart_of_export(
    rows: DataFrame, keys: AccountKeys = DEFAULT_ACCOUNT_KEYS
) -> DataFrame:
    """Build the main mart from nested or flat rows. The per-visitor aggregation reuses the fact build's shuffle."""

    def aggregate(events: DataFrame, *, heavy: bool) -> DataFrame:
        return events_per_visitor(fact_of_deliveries(events, heavy=heavy))

    return main_totals(
        transform_per_visitor(
            select_valid_events(rows, keys), aggregate, counted=rows, merges=True
        )
    )


def content_mart_of_export(
    rows: DataFrame, keys: AccountKeys = DEFAULT_ACCOUNT_KEYS
) -> DataFrame:
    """Build the content mart from nested or flat rows. Labelling and aggregation reuse the fact build's shuffle."""

    def aggregate(events: DataFrame, *, heavy: bool) -> DataFrame:
        return views_per_reader(
            filter_views_and_label_rows(fact_of_deliveries(events, heavy=heavy)),
            heavy=heavy,
        )

    return aggregate_content_mart(
        transform_per_visitor(
            select_valid_events(rows, keys), aggregate, counted=rows, merges=True
        )
    )


def company_dimension_of_export(
    rows: DataFrame, keys: AccountKeys = DEFAULT_ACCOUNT_KEYS
) -> DataFrame:
    """Build the company dimension from nested or flat rows."""
    return company_dimension(company_events(rows, keys))


def _build_output_fact(rows: DataFrame, keys: AccountKeys) -> DataFrame:
    return in_order(build_fact(rows, keys), EVENT_FACTS.names)


def _build_and_publish(
    rows: DataFrame,
    keys: AccountKeys,
    output: Output,
    build_fn: Callable[[DataFrame, AccountKeys], DataFrame],
    table_name: str,
    partition_by: str | None = None,
) -> DataFrame:
    return with_quarantine(
        rows,
        output,
        lambda: output.publish(table_name, build_fn(rows, keys), partition_by),
    )
