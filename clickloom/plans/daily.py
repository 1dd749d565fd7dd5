"""The end-to-end daily job."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from clickloom.config import DEFAULT_ACCOUNT_KEYS, AccountKeys
from clickloom.functions.measures import total
from clickloom.operators.fact import with_event_day
from clickloom.plans.loads import load_missing_shards
from clickloom.plans.warehouse import Warehouse
from clickloom.schemas import SHARD
from clickloom.sources.readers import input_path, read_input
from clickloom.sources.shards import get_latest_shard


def daily_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keys: AccountKeys = DEFAULT_ACCOUNT_KEYS,
) -> DataFrame:
    """Backfill older shards into the flat table, run the daily job for the latest shard, and return control totals."""
    raw = read_input(spark, data_dir, "raw_events")
    latest_shard = get_latest_shard(raw)
    warehouse = Warehouse(spark, output_dir, keys)
    load_missing_shards(warehouse.flat, raw.filter(col(SHARD) < latest_shard))
    if latest_shard:
        warehouse.run_day(input_path(data_dir, "raw_events"), latest_shard)
    else:
        warehouse.catch_up(raw)
    return control_totals(warehouse)


def daily_run_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keys: AccountKeys = DEFAULT_ACCOUNT_KEYS,
) -> DataFrame:
    """Interrupt the job between the fact and mart builds, restart it, and return daily totals for reconciliation."""
    raw = read_input(spark, data_dir, "raw_events")
    interrupted = Warehouse(spark, output_dir, keys)
    load_missing_shards(interrupted.flat, raw)
    interrupted.publish_fact()

    restarted = Warehouse(spark, interrupted.root, keys)
    restarted.catch_up(raw)
    return daily_totals(restarted)


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return one control total per table over its full history, for comparison between runs."""
    totals = {
        "flat": warehouse.flat.read().agg(count("*")),
        "fact": warehouse.fact.read().agg(count("*")),
        "main_mart": warehouse.main_mart.read().agg(total("session_starts")),
        "content_mart": warehouse.content_mart.read().agg(total("pageviews")),
        "company_dimension": warehouse.company_dimension.read().agg(count("*")),
    }
    total_dfs = (
        df.select(lit(name), "*").toDF("table_name", "total")
        for name, df in totals.items()
    )
    return reduce(DataFrame.unionByName, total_dfs)


def daily_totals(warehouse: Warehouse) -> DataFrame:
    """Return daily totals for the fact table and each mart. If they are consistent, mart_events equals fact_events."""
    counts = [
        with_event_day(warehouse.fact.read()).select(
            "event_day", lit(1).alias("fact_events")
        ),
        warehouse.main_mart.read().select(
            "event_day", col("event_count").alias("mart_events"), "session_starts"
        ),
        warehouse.content_mart.read().select("event_day", "pageviews"),
    ]
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), counts
    )
    return combined_df.groupBy("event_day").agg(
        *(total(name).alias(name) for name in combined_df.columns[1:])
    )
