"""Detection of traffic that distorts the marts: automated visitors and volume anomalies."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lit,
    map_from_entries,
    percentile,
    sequence,
    struct,
    when,
)

from clickloom.functions.dates import DAY, HOUR, day_number
from clickloom.functions.measures import PAGE_VIEW, has_visitor, is_event, slot_mask
from clickloom.operators.fact import get_date_bounds, with_event_day
from clickloom.operators.running import with_running_aggregates
from clickloom.operators.skew import Lookup, transform_per_visitor
from clickloom.schemas import TIMESTAMP, VISITOR
from clickloom.sources.readers import read_input

# An hourly event rate this high is implausible for a human.
AUTOMATED_HOURLY_THRESHOLD = 100
BASELINE_DAYS = 28
SPIKE_FACTOR = 2


def automated_visitor_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each visitor's event rate and flag likely bots."""
    return compute_visitor_event_rates(read_input(spark, data_dir, "event_facts"))


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which a host's page views are far above or below their rolling baseline."""
    return compute_host_baselines(read_input(spark, data_dir, "event_facts"))


def compute_visitor_event_rates(events: DataFrame) -> DataFrame:
    """Count each visitor's distinct timestamps, their peak in a sliding one-hour window, and active hours of day.

    A visitor is flagged if it reaches AUTOMATED_HOURLY_THRESHOLD or has events in all 24 hours of the day,
    on any combination of dates.
    """
    return (
        _compute_daily_event_rates(events)
        .withColumn("flagged", _is_automated("clock_hours"))
        .drop("hours_in_one_day")
    )


def find_automated_visitors(events: DataFrame) -> Lookup:
    """Return visitors that reach AUTOMATED_HOURLY_THRESHOLD or are active in all 24 hours of a single UTC day.

    The hours must fall on the same day because, over a long history, a human may also cover all 24.
    """
    return Lookup(
        _compute_daily_event_rates(events)
        .filter(_is_automated("hours_in_one_day"))
        .select(VISITOR),
        [VISITOR],
    )


def _is_automated(active_hours_col: str) -> Column:
    return (col("peak_hour") >= AUTOMATED_HOURLY_THRESHOLD) | (
        col(active_hours_col) == 24
    )


def _compute_daily_event_rates(events: DataFrame) -> DataFrame:
    return transform_per_visitor(
        events.filter(has_visitor()).select(VISITOR, TIMESTAMP), _aggregate_event_rates
    )


def _aggregate_event_rates(events: DataFrame, *, heavy: bool) -> DataFrame:
    # Emit +1 at each distinct timestamp and -1 an hour later. A running sum of these deltas is
    # linear in the number of timestamps, whereas Spark would recompute a sliding frame for every row.
    timestamp = col(TIMESTAMP)
    deltas = events.distinct().withColumn("enters", explode(lit([True, False])))
    deltas = deltas.select(
        VISITOR,
        TIMESTAMP,
        "enters",
        when(col("enters"), timestamp).otherwise(timestamp + HOUR).alias("time"),
        when(col("enters"), 1).otherwise(-1).alias("in_hour"),
    )
    return (
        with_running_aggregates(
            deltas, [VISITOR], ["time"], {"in_hour": F.sum}, heavy=heavy
        )
        .groupBy(VISITOR, day_number(TIMESTAMP))
        .agg(
            count_if("enters").alias("moments"),
            F.max("in_hour").alias("peak_hour"),
            slot_mask(timestamp, HOUR, DAY).alias("hours"),
        )
        .groupBy(VISITOR)
        .agg(
            F.sum("moments").alias("moments"),
            F.max("peak_hour").alias("peak_hour"),
            bit_count(bit_or("hours")).alias("clock_hours"),
            F.max(bit_count("hours")).alias("hours_in_one_day"),
        )
    )


def compute_host_baselines(facts: DataFrame) -> DataFrame:
    """Compare each host's daily page views with the median of the previous 28 days. Days without views count as 0."""
    start_date, end_date = get_date_bounds(facts)
    views = with_event_day(facts).filter(
        is_event(PAGE_VIEW) & col("hostname").isNotNull()
    )
    daily_views = views.groupBy("hostname", "event_day").agg(
        count("*").alias("pageviews")
    )
    # A host has one entry per day, so its whole time series fits in a single row.
    series = daily_views.groupBy("hostname").agg(
        map_from_entries(collect_list(struct("event_day", "pageviews"))).alias("views")
    )
    host_days = series.withColumn(
        "offset", explode(sequence(lit(0), datediff(end_date, start_date)))
    )
    day = date_add(start_date, "offset")
    calendar = host_days.select(
        "hostname",
        "offset",
        day.alias("event_day"),
        coalesce(col("views")[day], lit(0)).alias("pageviews"),
    )
    baseline_window = (
        Window.partitionBy("hostname").orderBy("offset").rowsBetween(-BASELINE_DAYS, -1)
    )
    pageviews = col("pageviews")
    baseline = col("baseline")
    state = when(pageviews > baseline * SPIKE_FACTOR, "spike").when(
        pageviews < baseline / SPIKE_FACTOR, "drop"
    )
    return (
        calendar.withColumn(
            "baseline", percentile("pageviews", 0.5).over(baseline_window)
        )
        .filter(col("offset") >= BASELINE_DAYS)
        .select(
            "hostname",
            "event_day",
            "pageviews",
            "baseline",
            state.otherwise("normal").alias("state"),
        )
    )
