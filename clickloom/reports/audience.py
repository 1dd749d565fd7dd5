"""Audience reports: active visitors, geography, hourly traffic, devices and retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    hour,
    lead,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from clickloom.functions.dates import iso_day_of_week, local_time, utc_time, week_start
from clickloom.functions.keys import NOT_AVAILABLE
from clickloom.functions.measures import (
    PAGE_VIEW,
    count_visitors,
    has_visitor,
    is_event,
    total,
)
from clickloom.operators.fact import with_event_day
from clickloom.operators.params import ENGAGED_TIME, SCROLL_DEPTH, param_columns
from clickloom.operators.skew import distinct_rows
from clickloom.schemas import FACT_DAY, SHARD, TIMESTAMP, VISITOR
from clickloom.sources.readers import read_input

ROLLING_SPANS = (1, 7, 28)
PLACE_LEVELS = ("continent", "country", "region", "city")
DEEP_SCROLL_PERCENT = 90


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention rates for each weekly cohort of new visitors."""
    return retention_by_cohort(read_input(spark, data_dir, "event_facts"))


def rolling_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact daily, 7-day and 28-day distinct visitor counts, which cannot be summed from the marts."""
    return active_visitors(read_input(spark, data_dir, "event_facts"))


def geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report page views and exact reader counts at every geographic level, from site total down to city."""
    return readers_by_place(read_input(spark, data_dir, "event_facts"))


def hourly_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each platform's traffic by local weekday and hour."""
    return views_by_hour(read_input(spark, data_dir, "event_facts"))


def device_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report engaged time and deep scrolls by device category, operating system and browser."""
    return engagement_by_device(read_input(spark, data_dir, "raw_events"))


def retention_by_cohort(facts: DataFrame) -> DataFrame:
    """Compute retention by cohort week and week offset. Each window partition has only one row per week."""
    visitor_weeks = (
        facts.filter(has_visitor())
        .select(VISITOR, week_start(FACT_DAY).alias("week"))
        .distinct()
    )
    return (
        visitor_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy(VISITOR))
        )
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        )
        .agg(count("*").alias("visitors"))
        .withColumn(
            "cohort_size", F.max("visitors").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", col("visitors") / col("cohort_size"))
    )


def active_visitors(facts: DataFrame) -> DataFrame:
    """Count distinct visitors in the rolling windows ending on each day with data, along with new visitors.

    On any given day only a visitor's latest visit is counted, which makes the counts additive. Visits
    are pre-aggregated by day and gap to the next visit, and only those aggregates are exploded over
    the following days.
    """
    max_span = max(ROLLING_SPANS)
    window = Window.partitionBy(VISITOR).orderBy("event_day")
    gap_days = datediff(lead("event_day").over(window), "event_day")
    visit_counts = (
        with_event_day(facts)
        .select(VISITOR, "event_day")
        .distinct()
        .withColumns(
            {
                "latest_for": least(gap_days, lit(max_span)),
                "is_first": row_number().over(window) == 1,
            }
        )
        .groupBy("event_day", "latest_for", "is_first")
        .agg(count(VISITOR).alias("visitors"))
    )
    age, visitors = col("age"), col("visitors")
    return (
        visit_counts.withColumn("age", explode(sequence(lit(0), col("latest_for") - 1)))
        .groupBy(date_add("event_day", age).alias("event_day"))
        .agg(
            *(
                total(when(age < span, visitors)).alias(f"visitors_{span}d")
                for span in ROLLING_SPANS
            ),
            total(when((age == 0) & col("is_first"), visitors)).alias("new_visitors"),
            bool_or(age == 0).alias("has_data"),
        )
        .filter("has_data")
        .drop("has_data")
    )


def readers_by_place(facts: DataFrame) -> DataFrame:
    """Roll up page views by geographic level, pre-aggregating per reader and city to limit fan-out."""
    geo_cols = [
        coalesce(f"geo_{level}", lit(NOT_AVAILABLE)).alias(level)
        for level in PLACE_LEVELS
    ]
    per_reader = facts.filter(is_event(PAGE_VIEW)).groupBy(*geo_cols, VISITOR).count()
    rolled_up = per_reader.rollup(*PLACE_LEVELS).agg(
        F.sum("count").alias("pageviews"), count_visitors().alias("readers")
    )
    level = array_size(array_compact(array(*PLACE_LEVELS)))
    return rolled_up.filter(col("pageviews") > 0).select(level.alias("level"), "*")


def views_by_hour(facts: DataFrame) -> DataFrame:
    """Count page views and readers by platform and site-local weekday and hour, with the share of platform views."""
    local_ts = local_time(utc_time(col(TIMESTAMP)))
    hourly = (
        facts.filter(is_event(PAGE_VIEW))
        .groupBy(
            "platform",
            iso_day_of_week(local_ts).alias("weekday"),
            hour(local_ts).alias("local_hour"),
        )
        .agg(count("*").alias("pageviews"), count_visitors().alias("readers"))
    )
    return hourly.withColumn(
        "share",
        col("pageviews") / F.sum("pageviews").over(Window.partitionBy("platform")),
    )


def engagement_by_device(raw: DataFrame) -> DataFrame:
    """Aggregate engagement by device type, deduplicating redelivered rows within and across shards."""
    fields = {
        "category": "category",
        "operating_system": "operating_system",
        "browser": "web_info_browser",
    }
    device_cols = [
        coalesce(f"device.{field}", lit(NOT_AVAILABLE)).alias(name)
        for name, field in fields.items()
    ]
    events = distinct_rows(raw.drop(SHARD)).select(
        *device_cols, VISITOR, *param_columns(raw, [ENGAGED_TIME, SCROLL_DEPTH])
    )
    return events.groupBy(*fields).agg(
        count("*").alias("events"),
        count_visitors().alias("visitors"),
        total(ENGAGED_TIME.name).alias("engaged_msec"),
        avg(ENGAGED_TIME.name).alias("mean_engaged_msec"),
        count_if(col(SCROLL_DEPTH.name) >= DEEP_SCROLL_PERCENT).alias("deep_scrolls"),
    )
