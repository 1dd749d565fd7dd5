"""Completeness and timeliness checks for export shards."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    least,
    lit,
    sequence,
)

from clickloom.functions.dates import (
    format_date,
    iso_day_of_week,
    parse_day,
    utc_time,
    week_start,
)
from clickloom.functions.measures import total
from clickloom.schemas import SHARD, TIMESTAMP
from clickloom.sources.readers import read_input
from clickloom.sources.shards import filter_shards, shard_days


def shard_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the calendar for the date key, showing which days have no shard or no events."""
    return delivery_calendar(read_input(spark, data_dir, "raw_events"))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival lag in days, which determines the lookback window a refresh needs."""
    return arrival_lags(read_input(spark, data_dir, "raw_events"))


def reissued_shard_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each reissued shard would remove and add, for review before it replaces the original."""
    return compare_shards(
        read_input(spark, data_dir, "raw_events"),
        read_input(spark, data_dir, "reissued_events"),
    )


def delivery_calendar(raw: DataFrame) -> DataFrame:
    """Count rows by event date and by shard date for every day from the first valid event date to the last."""
    event_counts = raw.groupBy(col("event_date").alias("date_sk")).agg(
        count("*").alias("event_rows")
    )
    shard_counts = raw.groupBy(col(SHARD).alias("date_sk")).agg(
        count("*").alias("shard_rows")
    )
    bounds = event_counts.agg(
        F.min(parse_day("date_sk")).alias("first"),
        F.max(parse_day("date_sk")).alias("last"),
    )
    offsets = bounds.select(
        "first", explode(sequence(lit(0), datediff("last", "first"))).alias("offset")
    )
    day = date_add("first", "offset")
    calendar = offsets.select(
        day.alias("calendar_day"),
        format_date(day).alias("date_sk"),
        week_start(day).alias("week_start"),
        iso_day_of_week(day).alias("weekday"),
    )
    daily_counts = (
        calendar.join(event_counts, "date_sk", "left")
        .join(shard_counts, "date_sk", "left")
        .fillna(0)
    )
    is_missing = (col("shard_rows") == 0).alias("shard_missing")
    return daily_counts.select(
        *calendar.columns, "event_rows", "shard_rows", is_missing
    )


def arrival_lags(raw: DataFrame) -> DataFrame:
    """Count rows per shard and lag in days from event date to shard date. The lag is null if either is invalid."""
    by_date = raw.groupBy(SHARD, "event_date").agg(
        count("*").alias("row_count"),
        F.min(TIMESTAMP).alias("earliest"),
        F.max(TIMESTAMP).alias("latest"),
    )
    by_lag = by_date.groupBy(
        SHARD, datediff(parse_day(SHARD), parse_day("event_date")).alias("lag_days")
    ).agg(
        F.sum("row_count").alias("row_count"),
        utc_time(F.min("earliest")).alias("earliest_utc"),
        utc_time(F.max("latest")).alias("latest_utc"),
    )
    share = col("row_count") / F.sum("row_count").over(Window.partitionBy(SHARD))
    return by_lag.select(
        SHARD,
        "lag_days",
        "row_count",
        share.alias("share"),
        "earliest_utc",
        "latest_utc",
    )


def compare_shards(export: DataFrame, reissues: DataFrame) -> DataFrame:
    """Diff each reissued shard against its original as multisets of whole rows.

    An updated row counts as both a removal and an addition.
    """
    originals = filter_shards(export, shard_days(reissues)).withColumn(
        "is_new", lit(False)
    )
    combined = originals.unionByName(reissues.withColumn("is_new", lit(True)))
    per_row = combined.groupBy(*export.columns).agg(
        count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new")
    )
    per_shard = per_row.groupBy(SHARD).agg(
        total("old").alias("old_rows"),
        total("new").alias("new_rows"),
        total(least("old", "new")).alias("unchanged"),
    )
    unchanged = col("unchanged")
    return per_shard.withColumns(
        {"removed": col("old_rows") - unchanged, "added": col("new_rows") - unchanged}
    )
