"""Acquisition reports: sessions, traffic channels, attribution, funnel conversion and lifetime value."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    lead,
    least,
    lit,
    stack,
    struct,
    try_divide,
    when,
)

from clickloom.functions.dates import DAY, SECOND, slice_start, utc_time
from clickloom.functions.keys import DIRECT
from clickloom.functions.measures import (
    BEGIN_CHECKOUT,
    PAGE_VIEW,
    PAYWALL_VIEW,
    PURCHASE,
    SESSION_START,
    count_events,
    count_visitors,
    has_visitor,
    is_event,
    total,
)
from clickloom.functions.picks import earliest, latest, with_timestamp
from clickloom.functions.urls import url_clean
from clickloom.operators.fact import (
    SESSION,
    TRAFFIC_COLUMNS,
    deduplicate_facts,
    with_event_day,
    with_traffic,
)
from clickloom.operators.params import PAGE_LOCATION, SESSION_ID, SOURCE
from clickloom.operators.running import with_running_aggregates
from clickloom.operators.skew import (
    Lookup,
    transform_per_visitor,
    with_group_aggregates,
)
from clickloom.schemas import FACT_DAY, TIMESTAMP, VISITOR
from clickloom.sources.readers import read_input
from clickloom.sources.scratch import materialize

LOOKBACK = 30 * DAY

# Funnel steps in order, mapping each event name to its count column.
FUNNEL = {
    PAGE_VIEW: "viewed",
    PAYWALL_VIEW: "saw_paywall",
    BEGIN_CHECKOUT: "began_checkout",
    PURCHASE: "purchased",
}


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each logged session: time range, event counts, landing and exit pages, and first source."""
    return summarize_sessions(read_input(spark, data_dir, "raw_events"))


def landing_page_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report session engagement and bounce rate per landing page."""
    return aggregate_by_landing_page(
        summarize_sessions(read_input(spark, data_dir, "raw_events"))
    )


def channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sessions, visitors, purchases and revenue per day and traffic channel."""
    return aggregate_by_channel(read_input(spark, data_dir, "event_facts"))


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to its visitor's first and last non-direct sources in a 30-day lookback window."""
    return attribute_purchases(read_input(spark, data_dir, "event_facts"))


def subscription_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visitors at each step of the ordered funnel: page view, paywall, checkout and purchase."""
    return funnel_by_entry_day(read_input(spark, data_dir, "event_facts"))


def lifetime_value_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum visitors' latest lifetime values by month of first visit and currency."""
    return value_by_cohort(read_input(spark, data_dir, "raw_events"))


def summarize_sessions(raw: DataFrame) -> DataFrame:
    """Aggregate sessions across all shards, deduplicating each session's events by timestamp and event name."""
    page = when(is_event(PAGE_VIEW), url_clean(PAGE_LOCATION.of_nested_row())).alias(
        "page"
    )
    rows = raw.filter(has_visitor()).select(
        VISITOR,
        SESSION_ID.of_nested_row(),
        TIMESTAMP,
        "event_name",
        page,
        SOURCE.of_nested_row(),
    )
    events = rows.groupBy(TIMESTAMP, *SESSION, "event_name").agg(
        F.max("page").alias("page"), F.max("source").alias("source")
    )
    sessions = events.groupBy(*SESSION).agg(
        F.min(TIMESTAMP).alias("first_timestamp"),
        F.max(TIMESTAMP).alias("last_timestamp"),
        count("*").alias("events"),
        count_events(PAGE_VIEW).alias("pageviews"),
        earliest("page").alias("landing_page"),
        latest("page").alias("exit_page"),
        earliest("source").alias("source"),
    )
    return sessions.filter(col("session_id").isNotNull())


def aggregate_by_landing_page(sessions: DataFrame) -> DataFrame:
    """Aggregate the depth and duration of summarized sessions by landing page. A bounce has a single page view."""
    pages = sessions.groupBy("landing_page").agg(
        count("*").alias("sessions"),
        count_visitors().alias("visitors"),
        count_if(col("pageviews") == 1).alias("bounces"),
        avg("pageviews").alias("mean_pageviews"),
        avg((col("last_timestamp") - col("first_timestamp")) / SECOND).alias(
            "mean_seconds"
        ),
    )
    return pages.dropna(subset="landing_page").withColumn(
        "bounce_rate", col("bounces") / col("sessions")
    )


def aggregate_by_channel(facts: DataFrame) -> DataFrame:
    """Aggregate daily metrics by source, medium and campaign, deduplicating rerun rows and ignoring refunds."""
    events = with_traffic(with_event_day(deduplicate_facts(facts)))
    channels = events.groupBy("event_day", *TRAFFIC_COLUMNS).agg(
        count_events(SESSION_START).alias("session_starts"),
        count_events(PAGE_VIEW).alias("pageviews"),
        count_events(PURCHASE).alias("purchases"),
        count_visitors().alias("visitors"),
        total(when(is_event(PURCHASE), col("event_value_in_usd"))).alias("revenue_usd"),
    )
    return channels.withColumn(
        "conversion_rate", try_divide("purchases", "session_starts")
    )


def attribute_purchases(facts: DataFrame) -> DataFrame:
    """Return the first-touch source, last-touch source and distinct source count within each purchase's LOOKBACK.

    Joining purchases to touchpoints would be quadratic for a high-volume visitor. Instead, both are
    unioned into one timeline, which is scanned once forward and once backward.
    """
    facts = facts.filter(has_visitor()).withColumnRenamed(
        TRAFFIC_COLUMNS["source"], "source"
    )
    purchase_events = facts.filter(is_event(PURCHASE))
    purchases = purchase_events.groupBy(VISITOR, TIMESTAMP).agg(
        F.max("event_value_in_usd").alias("value_usd"), lit(True).alias("is_purchase")
    )
    buyers = Lookup(purchase_events.select(VISITOR).distinct(), [VISITOR])
    non_direct_events = facts.filter(col("source") != DIRECT).select(
        VISITOR, TIMESTAMP, "source"
    )
    touchpoints = buyers.join(non_direct_events, "left_semi").distinct()
    timeline = purchases.unionByName(touchpoints, True).unionByName(
        _source_count_deltas(touchpoints), True
    )
    return transform_per_visitor(
        materialize(timeline, "timeline"), _attribute_from_timeline
    )


def _source_count_deltas(touchpoints: DataFrame) -> DataFrame:
    """Emit +1 when a source enters the lookback window and -1 when it expires; the running sum counts sources."""
    # Touchpoints in the same time bucket are less than LOOKBACK apart, so they cover one contiguous interval.
    intervals = touchpoints.groupBy(
        VISITOR, "source", slice_start(col(TIMESTAMP), LOOKBACK)
    ).agg(
        F.min(TIMESTAMP).alias("start"), (F.max(TIMESTAMP) + LOOKBACK + 1).alias("end")
    )
    next_start = lead("start").over(
        Window.partitionBy(VISITOR, "source").orderBy("start")
    )
    disjoint = intervals.withColumn("end", least("end", next_start))
    return disjoint.select(
        VISITOR,
        stack(lit(2), "start", lit(1), "end", lit(-1)).alias(TIMESTAMP, "sources"),
    )


def _attribute_from_timeline(timeline: DataFrame, *, heavy: bool) -> DataFrame:
    rows = timeline.withColumn("last", with_timestamp("source"))
    rows = with_running_aggregates(
        rows, [VISITOR], [TIMESTAMP], {"last": F.max, "sources": F.sum}, heavy=heavy
    )

    # Shift each purchase to the start of its lookback window. In reverse time order, its first touch
    # is then the nearest preceding touchpoint.
    reverse_sort_key = when(col("is_purchase"), LOOKBACK).otherwise(0) - col(TIMESTAMP)
    rows = rows.withColumn("backward", reverse_sort_key).withColumn(
        "first", with_timestamp("source", "backward")
    )
    rows = with_running_aggregates(
        rows, [VISITOR], ["backward"], {"first": F.max}, heavy=heavy
    )

    has_touchpoint = col("sources") > 0
    return rows.filter("is_purchase").select(
        VISITOR,
        TIMESTAMP,
        "value_usd",
        when(has_touchpoint, col("first.value"))
        .otherwise(DIRECT)
        .alias("first_source"),
        when(has_touchpoint, col("last.value")).otherwise(DIRECT).alias("last_source"),
        coalesce("sources", lit(0)).alias("sources"),
    )


def funnel_by_entry_day(facts: DataFrame) -> DataFrame:
    """Count the visitors that reached each step of FUNNEL, by the day of their first page view."""
    events = facts.filter(has_visitor() & is_event(*FUNNEL))
    # Only a visitor's first page view matters, so partial aggregation collapses them before the shuffle.
    steps = events.groupBy(
        VISITOR,
        "event_name",
        when(~is_event(PAGE_VIEW), col(TIMESTAMP)).alias("moment"),
    ).agg(
        F.min(TIMESTAMP).alias(TIMESTAMP),
        F.min(when(is_event(PAGE_VIEW), col(FACT_DAY))).alias("entry_day"),
    )
    entries = transform_per_visitor(
        materialize(steps, "steps"), _with_funnel_step_times
    ).filter(is_event(PAGE_VIEW))
    return entries.groupBy("entry_day").agg(
        *(count(step).alias(step) for step in FUNNEL.values())
    )


def _with_funnel_step_times(steps: DataFrame, *, heavy: bool) -> DataFrame:
    """Add the timestamp at which the row's visitor reached each step; null from the first missed step onward."""
    in_order = lit(True)
    for event, step in FUNNEL.items():
        reached_at = F.min(when(is_event(event) & in_order, col(TIMESTAMP)))
        steps = with_group_aggregates(steps, [VISITOR], {step: reached_at}, heavy=heavy)
        in_order = col(TIMESTAMP) >= col(step)
    return steps


def value_by_cohort(raw: DataFrame) -> DataFrame:
    """Sum and average visitors' latest lifetime values by cohort and currency. Currencies are not converted."""
    ltv_events = raw.filter(has_visitor() & col("user_ltv.revenue").isNotNull())
    visitors = ltv_events.groupBy(VISITOR).agg(
        F.max(struct(TIMESTAMP, "user_ltv.revenue", "user_ltv.currency")).alias("last"),
        utc_time(F.min("user_first_touch_timestamp")).cast("date").alias("first_day"),
    )
    return visitors.groupBy(
        date_format("first_day", "yyyy-MM").alias("cohort_month"), "last.currency"
    ).agg(
        count("*").alias("visitors"),
        F.sum("last.revenue").alias("total_revenue"),
        avg("last.revenue").alias("mean_revenue"),
    )
