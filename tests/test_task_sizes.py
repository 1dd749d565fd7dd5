"""Test that rows per task stay bounded regardless of input size or compression ratio."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from clickloom.config import SKEWED_KEY_ROWS
from clickloom.functions.dates import DAY
from clickloom.operators import fact as fact_operators
from clickloom.operators.events import merge_deliveries
from clickloom.operators.fact import build_fact
from clickloom.plans.builds import main_mart_of_export
from clickloom.reports.audience import engagement_by_device
from clickloom.streaming.events import keep_flat_table
from clickloom.streaming.feeds import replay
from tests.comparing import assert_rows
from tests.rows import raw_events, raw_row

NUM_ROWS = 3_000
ROWS_PER_TASK = 200


@pytest.fixture
def export(spark) -> DataFrame:
    """Return skewed events in a single partition, with every third row belonging to the same visitor."""
    spark.conf.set(SKEWED_KEY_ROWS.name, "100")
    spark.conf.set("spark.clickloom.taskRows", ROWS_PER_TASK)
    rows = (
        raw_row(str(time % 900) if time % 3 else "heavy", time)
        for time in range(NUM_ROWS)
    )
    return raw_events(spark, *rows).coalesce(1)


def test_partitioned_writes_avoid_sort(spark, export, monkeypatch):
    writer_limits = []
    original_parquet = DataFrameWriter.parquet

    def record_writer_limit(writer: DataFrameWriter, *args, **kwargs) -> None:
        if writer._spark is spark and kwargs.get("partitionBy"):
            writer_limits.append(
                int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
            )
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_writer_limit)
    assert build_fact(export).count() == NUM_ROWS
    # Spark falls back to sorting a task's remaining rows as soon as it reaches the concurrent writer limit.
    assert min(writer_limits) > 2


@pytest.mark.parametrize("heavy_key_rows", [100, NUM_ROWS])
def test_task_size_stays_bounded_with_many_visitors(spark, export, heavy_key_rows):
    spark.conf.set(SKEWED_KEY_ROWS.name, heavy_key_rows)
    fact_rows = build_fact(export).withColumn("task", spark_partition_id()).collect()
    task_sizes = Counter(row.task for row in fact_rows if row.user_pseudo_id != "heavy")
    assert task_sizes.total() == 2 * NUM_ROWS / 3
    assert max(task_sizes.values()) < 1.5 * ROWS_PER_TASK


def test_skewed_visitor_deliveries_are_merged_in_bounded_tasks(
    spark, export, monkeypatch
):
    task_sizes = []

    def record_task_sizes(df: DataFrame) -> DataFrame:
        if df.sparkSession is spark:
            task_sizes.extend(
                Counter(df.select(spark_partition_id()).collect()).values()
            )
        return merge_deliveries(df)

    monkeypatch.setattr(fact_operators, "merge_deliveries", record_task_sizes)
    assert (
        main_mart_of_export(export).agg(F.sum("event_count")).first()[0]
        == sum(task_sizes)
        == NUM_ROWS
    )
    assert max(task_sizes) < 1.5 * ROWS_PER_TASK


def test_rows_are_deduplicated_in_bounded_tasks(spark, export, monkeypatch):
    task_sizes = []
    original_distinct = type(export).distinct

    def record_task_sizes(df: DataFrame) -> DataFrame:
        if df.sparkSession is spark:
            task_sizes.extend(
                Counter(df.select(spark_partition_id()).collect()).values()
            )
        return original_distinct(df)

    monkeypatch.setattr(type(export), "distinct", record_task_sizes)
    duplicate_df = export.withColumn("shard_day", lit("20240302"))
    other_page_df = export.withColumn("batch_page_id", lit(1))
    assert_rows(
        engagement_by_device(export.union(duplicate_df).union(other_page_df)).select(
            "events", "visitors"
        ),
        (2 * NUM_ROWS, 601),
    )
    assert sum(task_sizes) == 3 * NUM_ROWS
    assert max(task_sizes) < 2 * ROWS_PER_TASK


@pytest.mark.parametrize(("days", "files"), [(20, 1), (1, 3)])
def test_stream_distributes_large_file_or_shard_across_tasks(spark, days, files):
    spark.conf.set("spark.sql.shuffle.partitions", "20")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    raw_df = raw_events(
        spark,
        *(
            raw_row("u", time % days * DAY + time, platform="WEB")
            for time in range(NUM_ROWS)
        ),
    )
    task_sizes = Counter()
    for file in Path(
        replay(raw_df.repartition(files), keep_flat_table, "platform").root
    ).glob("flat/*/*.parquet"):
        task_sizes[file.name.split("-")[1]] += pq.read_metadata(file).num_rows
    assert task_sizes.total() == NUM_ROWS
    assert max(task_sizes.values()) < NUM_ROWS / 2
