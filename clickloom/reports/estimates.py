"""Approximate aggregations using sketches, which need bounded memory per group and merge where exact counts cannot."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    trunc,
)

from clickloom.functions.dates import week_start
from clickloom.functions.keys import NOT_AVAILABLE
from clickloom.functions.measures import (
    PAGE_VIEW,
    SESSION_START,
    count_events,
    has_visitor,
    is_event,
)
from clickloom.functions.sketches import estimate_visitors, visitor_hash, visitor_sketch
from clickloom.operators.fact import with_event_day, with_traffic
from clickloom.operators.pairs import tiled_pairs
from clickloom.operators.params import ENGAGED_TIME, PAGE_LOCATION
from clickloom.operators.skew import Lookup
from clickloom.schemas import SHARD, VISITOR
from clickloom.sources.readers import read_input
from clickloom.sources.scratch import materialize
from clickloom.sources.tables import Output

HEAVY_HITTER_SHARE = 0.002
# Number of sketch counters per potential heavy hitter.
COUNTERS_PER_URL = 10
# Limits each reducer to merging a thousand sketches, even with a million tasks.
MERGE_GROUPS = 1_000
SKETCH_VISITORS = 2**14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
PERCENTILES = (50, 90, 99)


def approx_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate visitors per day, event type and traffic channel in one shuffle (exact counts need two)."""
    return estimated_daily_users(read_input(spark, data_dir, "event_facts"))


def approx_reach_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a visitor sketch per host and day, then roll the sketches up into weekly, monthly and total reach."""
    sketches_df = daily_reach_sketches(read_input(spark, data_dir, "event_facts"))
    return reach_by_period(
        Output(spark, output_dir).publish("reach_sketches", sketches_df)
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of visitors shared by each pair of traffic sources."""
    return source_overlap(read_input(spark, data_dir, "event_facts"))


def approx_heavy_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters by page views in a long-tailed distribution of full URLs."""
    return find_heavy_hitter_urls(read_input(spark, data_dir, "raw_events"))


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of engagement time per shard and platform."""
    return engagement_quantiles(read_input(spark, data_dir, "raw_events"))


def estimated_daily_users(facts_df: DataFrame) -> DataFrame:
    """Compute exact event and session counts and approximate visitor counts per day, event type and channel."""
    return (
        with_event_day(facts_df)
        .groupBy("event_day", "event_sk", "traffic_sk")
        .agg(
            count("*").alias("event_count"),
            count_events(SESSION_START).alias("session_starts"),
            estimate_visitors().alias("approx_users"),
        )
    )


def daily_reach_sketches(facts_df: DataFrame) -> DataFrame:
    """Aggregate page views and an HLL visitor sketch (at most a few kilobytes) per host and day."""
    views_df = (
        with_event_day(facts_df)
        .filter(is_event(PAGE_VIEW))
        .fillna({"hostname": NOT_AVAILABLE})
    )
    agg_exprs = count("*").alias("pageviews"), visitor_sketch().alias("readers")
    return views_df.groupBy("hostname", "event_day").agg(*agg_exprs)


def reach_by_period(sketches_df: DataFrame) -> DataFrame:
    """Merge daily sketches into daily, weekly, monthly and all-time reach per host."""
    period_starts = {
        "day": col("event_day"),
        "week": week_start("event_day"),
        "month": trunc("event_day", "month"),
        "all": F.min("event_day").over(Window.partitionBy("hostname")),
    }
    return (
        sketches_df.withColumns(period_starts)
        .unpivot(
            ["hostname", "pageviews", "readers"],
            list(period_starts),
            "period",
            "period_start",
        )
        .groupBy("hostname", "period", "period_start")
        .agg(
            F.sum("pageviews").alias("pageviews"),
            hll_sketch_estimate(hll_union_agg("readers")).alias("approx_readers"),
        )
    )


def source_overlap(facts_df: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of traffic sources.

    Each source's sketch samples the visitors whose hash is below a `rate` chosen to retain about
    SKETCH_VISITORS. Two sketches sample consistently below the lower of their rates, so intersections come
    from a join on the hash, and only source names and sizes are cross joined.
    """
    visits_df = with_traffic(facts_df.filter(has_visitor())).select("source", VISITOR)
    sample_rate = least(SKETCH_VISITORS / estimate_visitors(), lit(1.0)).alias("rate")
    hashed_df = (
        Lookup(visits_df.groupBy("source").agg(sample_rate), ["source"])
        .join(visits_df)
        .withColumn("hash", visitor_hash())
    )
    sketches_df = materialize(
        hashed_df.filter(col("hash") / 2.0**63 <= col("rate")).drop(VISITOR).distinct(),
        "sketches",
    )

    source_cols = [col(f"{side}.source").alias(f"source_{side}") for side in "ab"]
    overlap_df = (
        tiled_pairs(sketches_df.drop("rate"), ["hash"], "source")
        .groupBy(*source_cols)
        .count()
    )
    sizes_df = sketches_df.groupBy("source", "rate").agg(
        (count("*") / col("rate")).alias("size")
    )
    pairs_df = tiled_pairs(
        sizes_df.withColumn("site", lit(0)), ["site"], "source"
    ).select(*source_cols, "a", "b")
    intersection = least(
        coalesce("count", lit(0)) / least("a.rate", "b.rate"), "a.size", "b.size"
    )
    union = col("a.size") + col("b.size") - intersection
    estimates = {
        "approx_union": F.round(union).cast("long"),
        "approx_shared": F.round(intersection).cast("long"),
    }
    return (
        pairs_df.join(overlap_df, ["source_a", "source_b"], "left")
        .withColumns(estimates)
        .drop("a", "b", "count")
    )


def find_heavy_hitter_urls(
    raw_df: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the URLs with at least `min_share` of all page views, without shuffling the long tail.

    Each task builds a fixed-size frequent-items sketch, and only the sketches are merged: first within
    MERGE_GROUPS groups, then across them. Counts are never underestimated, and a URL's share is
    overestimated by less than a third of `min_share`.
    """
    urls_df = (
        raw_df.filter(is_event(PAGE_VIEW))
        .select(PAGE_LOCATION.of_nested_row().alias("url"))
        .dropna()
    )
    num_counters = lit(round(COUNTERS_PER_URL / min_share))
    sketches_df = (
        urls_df.withColumn("group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("group")
        .agg(
            call_function("approx_top_k_accumulate", "url", num_counters).alias(
                "sketch"
            ),
            count("*").alias("views"),
        )
    )
    merged_sketch = call_function("approx_top_k_combine", "sketch", num_counters)
    top_k = call_function(
        "approx_top_k_estimate", merged_sketch, lit(round(2 / min_share))
    )
    totals_df = sketches_df.groupBy(col("views") > 0).agg(
        top_k.alias("urls"), F.sum("views").alias("total_views")
    )
    candidates_df = totals_df.select(
        inline("urls").alias("url", "approx_views"), "total_views"
    )
    return candidates_df.filter(col("approx_views") / col("total_views") >= min_share)


def engagement_quantiles(raw_df: DataFrame) -> DataFrame:
    """Compute approximate, non-interpolated PERCENTILES of engagement time, plus the exact count and maximum."""
    engagement_df = raw_df.select(
        SHARD, "platform", ENGAGED_TIME.of_nested_row().alias("time")
    )
    stats_df = engagement_df.groupBy(SHARD, "platform").agg(
        count("time").alias("row_count"),
        percentile_approx(
            "time", [percent / 100 for percent in PERCENTILES], QUANTILE_ACCURACY
        ).alias("quantiles"),
        F.max("time").alias("max_msec"),
    )
    quantile_cols = [
        col("quantiles")[index].alias(f"p{percent}_msec")
        for index, percent in enumerate(PERCENTILES)
    ]
    return stats_df.filter(col("row_count") > 0).select(
        SHARD, "platform", "row_count", *quantile_cols, "max_msec"
    )
