"""Maintenance jobs for published tables: incremental merges, deduplication, restatements and upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from clickloom.config import DEFAULT_ACCOUNT_KEYS, AccountKeys
from clickloom.functions.dates import parse_day
from clickloom.functions.measures import count_visitors
from clickloom.operators.companies import (
    company_events,
    company_totals,
    merge_totals,
    with_current_plan,
)
from clickloom.operators.events import has_valid_date, pivot_events
from clickloom.operators.fact import (
    TRAFFIC_COLUMNS,
    build_fact,
    deduplicate_facts,
    with_event_day,
)
from clickloom.operators.params import Param
from clickloom.plans.fact_merge import merge_rows, merge_sign_ins
from clickloom.plans.quarantine import with_quarantine
from clickloom.schemas import COMPANY, FACT_DAY, SHARD, TIMESTAMP, VISITOR
from clickloom.sources.readers import read_input
from clickloom.sources.shards import (
    distinct_days,
    filter_shards,
    get_latest_shard,
    shard_days,
    apply_reissues,
)
from clickloom.sources.tables import Output, VersionedTable


def fact_daily_increment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keys: AccountKeys = DEFAULT_ACCOUNT_KEYS,
) -> DataFrame:
    """Publish the fact table without the latest shard, then merge that shard incrementally."""
    raw = read_input(spark, data_dir, "raw_events")
    output = Output(spark, output_dir)
    fact_table = output.table("fact", FACT_DAY)

    def build_and_merge() -> DataFrame:
        latest_shard = get_latest_shard(raw)
        fact_table.overwrite(build_fact(raw.filter(col(SHARD) < latest_shard), keys))
        merge_rows(fact_table, raw.filter(col(SHARD) == latest_shard), keys)
        return with_event_day(fact_table.read())

    traffic_cols = [
        col(fact_col).alias(name) for name, fact_col in TRAFFIC_COLUMNS.items()
    ]
    merged = with_quarantine(raw, output, build_and_merge)
    return merged.select(
        VISITOR,
        TIMESTAMP,
        "event_name",
        "event_day",
        "session_id",
        *traffic_cols,
        "user_id"
    )


def fact_identity_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keys: AccountKeys = DEFAULT_ACCOUNT_KEYS,
) -> DataFrame:
    """Backfill user_id in the fact table from the export's sign-ins, keeping the original value for auditing."""
    fact_table = Output(spark, output_dir).table("fact", FACT_DAY)
    fact_table.overwrite(
        read_input(spark, data_dir, "event_facts").withColumn(
            "old_user_id", col("user_id")
        )
    )
    user_id_col = Param(keys.user_id, "user_id").of_nested_row()
    merge_sign_ins(
        fact_table,
        read_input(spark, data_dir, "raw_events").select(VISITOR, user_id_col),
    )
    is_changed = ~col("user_id").eqNullSafe(col("old_user_id"))
    return fact_table.read().select(
        "fact_id",
        VISITOR,
        TIMESTAMP,
        "old_user_id",
        "user_id",
        is_changed.alias("changed"),
    )


def fact_history_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a copy of the fact table without the duplicates from repeated appends. The source is not modified."""
    facts = read_input(spark, data_dir, "event_facts")
    return Output(spark, output_dir).publish("fact", deduplicate_facts(facts), FACT_DAY)


def mart_restatement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keys: AccountKeys = DEFAULT_ACCOUNT_KEYS,
) -> DataFrame:
    """Publish a daily mart, then rewrite only the partitions affected by reissued shards."""
    raw = read_input(spark, data_dir, "raw_events")
    reissues = read_input(spark, data_dir, "reissued_events")
    output = Output(spark, output_dir)
    mart = output.table("company_mart", "event_day")

    def build_and_restate() -> DataFrame:
        mart.overwrite(company_mart(raw, keys))
        restate_mart(mart, raw, reissues, keys)
        return mart.read()

    return with_quarantine(
        apply_reissues(raw, reissues, shard_days(reissues)), output, build_and_restate
    )


def company_dimension_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keys: AccountKeys = DEFAULT_ACCOUNT_KEYS,
) -> DataFrame:
    """Publish the company dimension from the fact table, then upsert totals from the flat table's events."""
    flat_events = read_input(spark, data_dir, "flat_events")
    output = Output(spark, output_dir)
    dimension = output.table("company_totals")

    def build_and_upsert() -> DataFrame:
        dimension.overwrite(company_totals(read_input(spark, data_dir, "event_facts")))
        upsert_companies(dimension, flat_events, "flat_events", keys)
        return with_current_plan(dimension.read())

    return with_quarantine(flat_events, output, build_and_upsert)


def company_mart(df: DataFrame, keys: AccountKeys = DEFAULT_ACCOUNT_KEYS) -> DataFrame:
    """Count events and visitors by day, event name and company. Each day depends only on rows with that date."""
    events = pivot_events(df.filter(has_valid_date()), [Param(keys.company, COMPANY)])
    return events.groupBy(
        parse_day("event_date").alias("event_day"), "event_name", COMPANY
    ).agg(count("*").alias("event_count"), count_visitors().alias("unique_users"))


def restate_mart(
    mart: VersionedTable,
    export: DataFrame,
    reissues: DataFrame,
    keys: AccountKeys = DEFAULT_ACCOUNT_KEYS,
) -> None:
    """Rebuild the `company_mart` partitions that have rows in the original or new version of a reissued shard."""
    reissued_shards = shard_days(reissues)
    affected_days = distinct_days(
        filter_shards(export, reissued_shards).unionByName(reissues),
        parse_day("event_date"),
    )
    is_affected = col("event_date").isin(
        [day.isoformat().replace("-", "") for day in affected_days]
    )
    mart.replace_partitions(
        company_mart(
            apply_reissues(export, reissues, reissued_shards).filter(is_affected), keys
        ),
        affected_days,
    )


def upsert_companies(
    dimension: VersionedTable,
    df: DataFrame,
    batch_id: str,
    keys: AccountKeys = DEFAULT_ACCOUNT_KEYS,
) -> bool:
    """Merge nested or flat events into the stored `company_totals`. Skip and return False if the batch was already applied."""
    applied_batches = dimension.note("batches", [])
    if batch_id in applied_batches:
        return False
    merged = merge_totals(dimension.read(), company_totals(company_events(df, keys)))
    dimension.overwrite(merged, {"batches": [*applied_batches, batch_id]})
    return True
