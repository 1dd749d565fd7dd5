"""Ingestion of export shards into the flat table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count_if, lit, when

from clickloom.functions.measures import count_visitors, has_visitor
from clickloom.operators.events import has_valid_date
from clickloom.operators.flatten import flatten_events, flatten_narrow
from clickloom.plans.quarantine import with_quarantine
from clickloom.schemas import SHARD
from clickloom.sources.readers import read_input
from clickloom.sources.shards import (
    filter_shards,
    requested_day,
    shard_days,
    apply_reissues,
)
from clickloom.sources.tables import Output, ShardPartitionedTable


def flatten_shard_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten each shard to one row per event parameter, write it to its day partition and return the table."""
    flat_table = Output(spark, output_dir).shards("flat")
    load_shards(flat_table, read_input(spark, data_dir, "raw_events"))
    return flat_table.read()


def run_day_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the shard requested by each daily run and report whether it exists in the export."""
    row_counts = _rows_per_shard(
        read_input(spark, data_dir, "raw_events"), "shard_rows"
    )
    requests = read_input(spark, data_dir, "run_requests").select(
        "run_id", requested_day().alias(SHARD)
    )
    return requests.join(row_counts, SHARD, "left").select(
        "run_id",
        col(SHARD).alias("run_day"),
        coalesce("shard_rows", lit(0)).alias("shard_rows"),
        when(col("shard_rows") > 0, "ready").otherwise("missing").alias("status"),
    )


def scheduled_append_loads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the requested shards in append mode to show how retries create duplicate rows."""
    output = Output(spark, output_dir)
    staging_table = output.shards("day_folders")
    flat_table = output.shards("flat")
    requests = read_input(spark, data_dir, "run_requests")
    raw = read_input(spark, data_dir, "raw_events")
    load_counts = append_requested_shards(requests, raw, staging_table, flat_table)
    return load_counts.join(
        _rows_per_shard(staging_table.read(), "folder_rows"), SHARD
    ).join(_rows_per_shard(flat_table.read(), "table_rows"), SHARD)


def shard_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each shard and publish those that pass. One invalid event date rejects the entire shard."""
    raw = read_input(spark, data_dir, "raw_events")
    output = Output(spark, output_dir)

    def validate_and_publish() -> DataFrame:
        findings = output.publish("shard_findings", shard_findings(raw))
        accepted = output.publish(
            "accepted",
            filter_shards(raw, shard_days(findings.filter("accepted"))),
            SHARD,
        )
        published_counts = _rows_per_shard(accepted, "published_rows")
        return findings.join(published_counts, SHARD, "left").fillna(
            {"published_rows": 0}
        )

    return with_quarantine(raw, output, validate_and_publish)


def reissued_shard_replace(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite shards with their reissued versions, then count rows and visitors by shard and event name."""
    reissues = read_input(spark, data_dir, "reissued_events")
    flat_table = Output(spark, output_dir).shards("flat")
    load_shards(flat_table, read_input(spark, data_dir, "raw_events"))
    load_shards(flat_table, reissues)
    return _count_rows_and_visitors(flat_table, "event_name").withColumn(
        "reissued", col(SHARD).isin(shard_days(reissues))
    )


def shard_catch_up(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill shards missing from the flat table, simulating a run that stops after seven shards and resumes."""
    raw = read_input(spark, data_dir, "raw_events")
    reissues = read_input(spark, data_dir, "reissued_events")
    existing = read_input(spark, data_dir, "flat_events")
    flat_table = Output(spark, output_dir).shards("flat")
    flat_table.replace_days(_repartition_by_shard(existing))
    existing_days = shard_days(existing)
    reissued_days = shard_days(reissues)

    export = apply_reissues(raw, reissues, reissued_days)
    load_missing_shards(flat_table, export, at_most=7)
    load_missing_shards(flat_table, export)
    origin = when(col(SHARD).isin(existing_days), "present").when(
        col(SHARD).isin(reissued_days), "reissue"
    )
    return _count_rows_and_visitors(flat_table).select(
        SHARD, origin.otherwise("export").alias("origin"), "flat_rows", "visitors"
    )


def flat_schema_widening(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append narrow-schema rows to the wide flat table and count non-null geo and device values per shard."""
    flat_table = Output(spark, output_dir).shards("flat")
    flat_table.append(_repartition_by_shard(read_input(spark, data_dir, "flat_events")))
    flat_table.append(
        flatten_narrow(_repartition_by_shard(read_input(spark, data_dir, "raw_events")))
    )
    return (
        flat_table.read()
        .groupBy(SHARD)
        .agg(
            F.count("*").alias("flat_rows"),
            F.count("geo_city").alias("with_city"),
            F.count("device_category").alias("with_category"),
            F.count("geo_continent").alias("with_continent"),
            F.count("device_language").alias("with_language"),
        )
    )


def load_shards(flat_table: ShardPartitionedTable, raw: DataFrame) -> None:
    """Flatten nested rows into the table, overwriting the partition of each shard in the input."""
    flat_table.replace_days(flatten_events(_repartition_by_shard(raw)))


def load_missing_shards(
    flat_table: ShardPartitionedTable, export: DataFrame, at_most: int | None = None
) -> list[str]:
    """Load export shards missing from the table, oldest first, and return their days.

    The table's partitions act as the checkpoint, so a later call resumes where this one stopped.
    """
    missing_days = sorted(set(shard_days(export)).difference(flat_table.days()))[
        :at_most
    ]
    if missing_days:
        load_shards(flat_table, filter_shards(export, missing_days))
    return missing_days


def append_requested_shards(
    requests: DataFrame,
    raw: DataFrame,
    staging_table: ShardPartitionedTable,
    flat_table: ShardPartitionedTable,
) -> DataFrame:
    """Overwrite each requested shard's staging partition and append it to `flat_table` once per request.

    Shards are independent, so appends are batched: one for every shard's first request, another for
    the second requests, and so on. Returns the request count per shard in the `loads` column.
    """
    load_counts = requests.groupBy(requested_day().alias(SHARD)).agg(
        F.count("*").alias("loads")
    )
    loads_by_day = dict(filter_shards(load_counts, shard_days(raw)).collect())
    load_shards(staging_table, filter_shards(raw, list(loads_by_day)))
    for attempt in range(max(loads_by_day.values(), default=0)):
        flat_table.append(
            staging_table.read(
                [day for day, count in loads_by_day.items() if count > attempt]
            )
        )
    return load_counts


def shard_findings(raw: DataFrame) -> DataFrame:
    """Count data quality issues per shard. Invalid dates reject the shard; the other issues are warnings."""
    findings = raw.groupBy(SHARD).agg(
        F.count("*").alias("row_count"),
        count_if(~has_valid_date()).alias("bad_dates"),
        count_if(col("event_name").isNull()).alias("no_name"),
        count_if(~has_visitor()).alias("no_visitor"),
        count_if(coalesce(array_size("event_params.key"), lit(0)) == 0).alias(
            "no_params"
        ),
    )
    return findings.withColumn("accepted", col("bad_dates") == 0)


def _repartition_by_shard(df: DataFrame) -> DataFrame:
    """Rebalance by shard for even file sizes before flattening multiplies the rows. Large shards are split across tasks."""
    return df.hint("rebalance", SHARD)


def _rows_per_shard(df: DataFrame, count_col: str) -> DataFrame:
    return df.groupBy(SHARD).agg(F.count("*").alias(count_col))


def _count_rows_and_visitors(
    flat_table: ShardPartitionedTable, *group_cols: str
) -> DataFrame:
    return (
        flat_table.read()
        .groupBy(SHARD, *group_cols)
        .agg(F.count("*").alias("flat_rows"), count_visitors().alias("visitors"))
    )
