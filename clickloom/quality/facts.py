"""Fact table quality checks: duplicates from reruns, key collisions and traffic forward-fill coverage."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from clickloom.functions.keys import EVENT_KEY, GEO_KEY, TRAFFIC_KEY
from clickloom.functions.measures import total
from clickloom.operators.fact import (
    OWN_TRAFFIC_COLUMNS,
    TRAFFIC_COLUMNS,
    build_fact,
    deduplicate_facts,
    with_event_day,
)
from clickloom.schemas import GEO_COLUMNS
from clickloom.sources.readers import read_input

# Surrogate key -> source columns, for keys whose source columns are stored in the fact table.
KEY_SOURCE_COLUMNS = {
    TRAFFIC_KEY.name: tuple(TRAFFIC_COLUMNS.values()),
    GEO_KEY.name: GEO_COLUMNS,
    EVENT_KEY.name: ("event_name",),
}


def rerun_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much repeated appends inflate daily row counts, to identify partitions to deduplicate."""
    return count_duplicates_by_day(read_input(spark, data_dir, "event_facts"))


def key_ambiguity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count traffic, geo and event key collisions, which cause the marts to aggregate distinct values together."""
    return ambiguous_keys(read_input(spark, data_dir, "event_facts"))


def traffic_fill_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of logged, forward-filled and missing values for source, medium and campaign."""
    return traffic_origins(build_fact(read_input(spark, data_dir, "raw_events")))


def count_duplicates_by_day(facts: DataFrame) -> DataFrame:
    """Compare stored row counts with distinct event counts per day. A day without duplicates has an inflation of 1."""
    daily_counts = (
        with_event_day(deduplicate_facts(facts))
        .groupBy("event_day")
        .agg(
            F.sum("copies").alias("stored_rows"),
            count("*").alias("events"),
            count_if(col("copies") > 1).alias("repeated_events"),
            F.max("copies").alias("most_copies"),
        )
    )
    return daily_counts.withColumn("inflation", col("stored_rows") / col("events"))


def ambiguous_keys(facts: DataFrame) -> DataFrame:
    """Return one row of collision statistics for each key in KEY_SOURCE_COLUMNS.

    Distinct values collide when one is null and another equals the default used for nulls, or when a
    value contains the separator.
    """
    return reduce(
        DataFrame.unionByName,
        (
            _audit_key_ambiguity(facts, key_col, source_cols)
            for key_col, source_cols in KEY_SOURCE_COLUMNS.items()
        ),
    )


def _audit_key_ambiguity(
    facts: DataFrame, key_col: str, source_cols: Sequence[str]
) -> DataFrame:
    value_counts = facts.groupBy(key_col, *source_cols).count()
    key_stats = value_counts.groupBy(key_col).agg(
        (count("*") > 1).alias("ambiguous"), F.sum("count").alias("rows")
    )
    return key_stats.agg(
        lit(key_col).alias("key_name"),
        count("*").alias("key_count"),
        count_if("ambiguous").alias("ambiguous_keys"),
        total("rows").alias("row_count"),
        total(when(col("ambiguous"), col("rows"))).alias("ambiguous_rows"),
    )


def traffic_origins(facts: DataFrame) -> DataFrame:
    """Count logged, forward-filled and missing values by day, platform and traffic field. Requires the own_* columns."""
    event_count = count("*")
    field_stats = [
        struct(
            lit(name).alias("field"),
            event_count.alias("events"),
            count(logged_col).alias("logged"),
            (count(TRAFFIC_COLUMNS[name]) - count(logged_col)).alias("inherited"),
            (event_count - count(TRAFFIC_COLUMNS[name])).alias("missing"),
        )
        for name, logged_col in OWN_TRAFFIC_COLUMNS.items()
    ]
    daily_stats = (
        with_event_day(facts)
        .groupBy("event_day", "platform")
        .agg(array(*field_stats).alias("fields"))
    )
    return daily_stats.select("event_day", "platform", inline("fields"))
