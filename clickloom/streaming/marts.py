"""Streaming jobs that incrementally update the marts, the company dimension and the newsroom's page view counts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, when
from pyspark.sql.streaming import DataStreamWriter

from clickloom.functions.dates import HOUR, MINUTE, day_number, slice_start, utc_time
from clickloom.functions.measures import PAGE_VIEW, SESSION_START, is_event, indicator
from clickloom.functions.urls import url_clean
from clickloom.operators.companies import company_totals, with_current_plan
from clickloom.operators.fact import with_event_day
from clickloom.operators.marts import (
    CONTENT_GRAIN,
    CONTENT_KEYS,
    LABEL_DEFAULTS,
    MAIN_GRAIN,
    aggregate_content_mart,
    filter_views_and_label_rows,
    main_totals,
    with_day_labels,
)
from clickloom.operators.params import PAGE_LOCATION
from clickloom.operators.skew import transform_per_visitor
from clickloom.schemas import COMPANY, FACT_DAY, PAGE, TIMESTAMP, VISITOR
from clickloom.session import tuned
from clickloom.sources.scratch import materialize, scratch_scope
from clickloom.sources.tables import CommitMetadata, Output, refresh
from clickloom.streaming.feeds import replay_input
from clickloom.streaming.sinks import (
    IncrementalAggregateTable,
    get_checkpoint_path,
    foreach_batch_idempotent,
)

WINDOW_LENGTH = HOUR
WINDOW_STEP = 15 * MINUTE
COMPANY_STATE_PARTITIONS = 8

_EVENT_COLUMNS = (FACT_DAY, TIMESTAMP, VISITOR, "event_name")


def stream_main_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily mart of events, visitors and sessions as fact rows are appended."""
    output = replay_input(
        spark,
        data_dir,
        "event_facts",
        [*_EVENT_COLUMNS, *MAIN_GRAIN[1:]],
        keep_main_mart,
    )
    return output.table("main_mart").read()


def stream_content_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the content mart, relabelling already counted views when a visitor's labels arrive later that day."""
    output = replay_input(
        spark,
        data_dir,
        "event_facts",
        [*_EVENT_COLUMNS, *CONTENT_GRAIN[1:]],
        keep_content_mart,
    )
    return output.table("content_mart").read()


def stream_company_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the company dimension as fact rows are appended."""
    columns = [FACT_DAY, TIMESTAMP, COMPANY, "user_plan"]
    with tuned(spark, {"spark.sql.shuffle.partitions": str(COMPANY_STATE_PARTITIONS)}):
        output = replay_input(
            spark, data_dir, "event_facts", columns, keep_company_dimension
        )
    return output.table("company_dimension").read()


def stream_page_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per page in one-hour windows that slide every 15 minutes."""
    output = replay_input(
        spark,
        data_dir,
        "raw_events",
        [TIMESTAMP, "event_name", "event_params"],
        keep_page_windows,
    )
    return output.table("page_windows").read().drop("day")


def keep_main_mart(facts: DataFrame, output: Output) -> DataStreamWriter:
    """Merge each batch into `visitor_counts` and re-aggregate the changed days into `main_mart`.

    `visitor_counts` has one row per group and visitor, so a visitor seen in several batches is counted once.
    """
    counts_table = output.table("visitor_counts", "event_day")
    mart_table = output.table("main_mart", "event_day")
    updates_df = with_event_day(facts).select(
        *MAIN_GRAIN,
        VISITOR,
        lit(1).alias("event_count"),
        indicator(is_event(SESSION_START)).alias("session_starts")
    )
    totals = IncrementalAggregateTable(
        counts_table, {"event_count": F.sum, "session_starts": F.sum}
    )
    return foreach_batch_idempotent(
        updates_df,
        counts_table,
        totals.add,
        then=partial(refresh, mart_table, counts_table, main_totals),
    )


def keep_content_mart(facts: DataFrame, output: Output) -> DataStreamWriter:
    """Merge views into `reader_counts` with their original labels, then relabel the changed days into `content_mart`.

    Recomputing those days retracts counts recorded under stale labels.
    """
    counts_table = output.table("reader_counts", "event_day")
    mart_table = output.table("content_mart", "event_day")
    is_view = is_event(PAGE_VIEW)
    key_cols = [when(is_view, col(key)).alias(key) for key in CONTENT_KEYS]
    updates_df = with_event_day(filter_views_and_label_rows(facts)).select(
        "event_day",
        VISITOR,
        *key_cols,
        *LABEL_DEFAULTS,
        indicator(is_view).alias("pageviews")
    )
    totals = IncrementalAggregateTable(counts_table, {"pageviews": F.sum})
    return foreach_batch_idempotent(
        updates_df,
        counts_table,
        totals.add,
        then=partial(refresh, mart_table, counts_table, _relabelled_mart),
    )


def _relabelled_mart(counts: DataFrame) -> DataFrame:
    def relabel(df: DataFrame, *, heavy: bool) -> DataFrame:
        views_df = (
            with_day_labels(df, heavy=heavy)
            .filter(col("pageviews") > 0)
            .fillna(LABEL_DEFAULTS)
        )
        return views_df.groupBy(*CONTENT_GRAIN, VISITOR).agg(
            F.sum("pageviews").alias("pageviews")
        )

    return aggregate_content_mart(transform_per_visitor(counts, relabel))


def keep_company_dimension(facts: DataFrame, output: Output) -> DataStreamWriter:
    """Upsert the companies changed by each batch into `company_dimension`.

    The aggregate has only one row per company, so it is kept in Spark's state store. It emits complete
    rows, which makes the upsert idempotent. Every shuffle partition saves its state after each batch,
    so start the stream with a low shuffle partition count.
    """
    dimension_table = output.table("company_dimension")

    def upsert(batch_df: DataFrame, _batch_id: int) -> None:
        companies_df = with_current_plan(batch_df)
        with scratch_scope(output.spark):
            if dimension_table.exists():
                companies_df = materialize(companies_df, "changed")
                companies_df = (
                    dimension_table.read()
                    .join(companies_df, COMPANY, "left_anti")
                    .unionByName(companies_df)
                )
            dimension_table.overwrite(companies_df)

    writer = company_totals(facts).writeStream.outputMode("update").foreachBatch(upsert)
    return writer.option(
        "checkpointLocation", get_checkpoint_path(dimension_table.folder.path)
    )


def keep_page_windows(raw: DataFrame, output: Output) -> DataStreamWriter:
    """Merge sliding-window page view counts into `page_windows`, partitioned by window start day."""
    windows_table = output.table("page_windows", "day")
    views_df = raw.filter(is_event(PAGE_VIEW)).select(
        slice_start(col(TIMESTAMP), WINDOW_STEP).alias("step"),
        url_clean(PAGE_LOCATION.of_nested_row()).alias(PAGE),
    )

    def merge_window_counts(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        # Pre-aggregate by step so that only the counts are exploded across overlapping windows.
        step_counts_df = (
            batch_df.dropna().groupBy("step", PAGE).agg(count("*").alias("pageviews"))
        )
        window_starts = sequence(
            col("step") - (WINDOW_LENGTH - WINDOW_STEP), "step", lit(WINDOW_STEP)
        )
        updates_df = step_counts_df.withColumn("start", explode(window_starts)).select(
            utc_time(col("start")).alias("window_start"),
            PAGE,
            day_number("start").alias("day"),
            "pageviews",
        )
        IncrementalAggregateTable(windows_table, {"pageviews": F.sum}).add(
            updates_df, metadata
        )

    return foreach_batch_idempotent(views_df, windows_table, merge_window_counts)
