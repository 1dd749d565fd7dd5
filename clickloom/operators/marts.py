"""Daily marts built from the event fact table. Each day depends only on that day's fact rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from clickloom.functions.keys import NOT_AVAILABLE, NOT_PRO
from clickloom.functions.measures import (
    PAGE_VIEW,
    SESSION_START,
    count_events,
    has_visitor,
    is_event,
)
from clickloom.operators.fact import with_event_day
from clickloom.operators.skew import transform_per_visitor, with_group_aggregates
from clickloom.schemas import COMPANY, VISITOR

MAIN_GRAIN = (
    "event_day",
    "event_sk",
    "sk_geo",
    "device_sk",
    "traffic_sk",
    COMPANY,
    "user_plan",
    "is_pro_user_flag",
)

# Page view label columns, and their defaults when the reader has no value for that day.
LABEL_DEFAULTS = {COMPANY: NOT_AVAILABLE, "is_pro_user_flag": NOT_PRO}
CONTENT_KEYS = ("page_sk", "traffic_sk", "sk_geo")
CONTENT_GRAIN = ("event_day", *CONTENT_KEYS, *LABEL_DEFAULTS)


def main_mart(facts: DataFrame) -> DataFrame:
    """Count events, visitors and sessions by day, event type, geo, device, traffic and event-level account data."""
    return main_totals(events_per_visitor(facts))


def events_per_visitor(facts: DataFrame) -> DataFrame:
    """Count events and sessions per visitor at the main mart grain."""
    counts = count("*").alias("event_count"), count_events(SESSION_START).alias(
        "session_starts"
    )
    return with_event_day(facts).groupBy(*MAIN_GRAIN, VISITOR).agg(*counts)


def main_totals(per_visitor_rows: DataFrame) -> DataFrame:
    """Roll up per-visitor counts into the main mart. The input must be unique per group and visitor."""
    return per_visitor_rows.groupBy(*MAIN_GRAIN).agg(
        F.sum("event_count").alias("event_count"),
        count(VISITOR).alias("unique_users"),
        F.sum("session_starts").alias("session_starts"),
    )


def content_mart(facts: DataFrame) -> DataFrame:
    """Count page views and readers by day, page, traffic, geo and the reader's daily labels."""
    return aggregate_content_mart(
        transform_per_visitor(filter_views_and_label_rows(facts), views_per_reader)
    )


def views_per_reader(facts: DataFrame, *, heavy: bool) -> DataFrame:
    """Count page views per reader at the content mart grain."""
    views = label_page_views(facts, heavy=heavy).fillna(LABEL_DEFAULTS)
    return views.groupBy(*CONTENT_GRAIN, VISITOR).agg(count("*").alias("pageviews"))


def aggregate_content_mart(per_reader_rows: DataFrame) -> DataFrame:
    """Roll up per-reader counts into the content mart. The input must be unique per group and reader."""
    totals = F.sum("pageviews").alias("pageviews"), count(VISITOR).alias(
        "unique_readers"
    )
    return per_reader_rows.groupBy(*CONTENT_GRAIN).agg(*totals)


def filter_views_and_label_rows(facts: DataFrame) -> DataFrame:
    """Keep the fact rows needed to label page views: the views themselves and any row with a non-null label."""
    return facts.filter(is_event(PAGE_VIEW) | _has_label())


def with_day_labels(df: DataFrame, *, heavy: bool) -> DataFrame:
    """Replace each label with its maximum per visitor and event_day.

    Rows without a visitor keep their original labels.
    """
    max_cols = {label: f"_shown_{label}" for label in LABEL_DEFAULTS}
    max_exprs = {name: F.max(label) for label, name in max_cols.items()}
    labels = {
        label: when(has_visitor(), col(name)).otherwise(col(label))
        for label, name in max_cols.items()
    }
    return (
        with_group_aggregates(df, [VISITOR, "event_day"], max_exprs, heavy=heavy)
        .withColumns(labels)
        .drop(*max_exprs)
    )


def label_page_views(facts: DataFrame, *, heavy: bool) -> DataFrame:
    """Return page views with daily labels for a subset of visitors. The original company is kept as own_company."""
    df = with_event_day(facts).withColumn("own_company", col(COMPANY))
    return with_day_labels(df, heavy=heavy).filter(is_event(PAGE_VIEW))


def labelled_page_views(facts: DataFrame) -> DataFrame:
    """Return all page views with the reader's daily labels, or null where the reader has no value for that day."""
    return transform_per_visitor(filter_views_and_label_rows(facts), label_page_views)


def labels_per_visitor_day(facts: DataFrame) -> DataFrame:
    """Return the maximum company and maximum subscriber flag per visitor and day."""
    labelled_df = with_event_day(facts).filter(_has_label())
    return labelled_df.groupBy("event_day", VISITOR).agg(
        *(F.max(label).alias(label) for label in LABEL_DEFAULTS)
    )


def _has_label() -> Column:
    return col(COMPANY).isNotNull() | col("is_pro_user_flag").isNotNull()
