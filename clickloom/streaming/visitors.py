"""Streaming jobs that maintain per-visitor state: account mappings, session traffic attribution and visits."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from clickloom.config import DEFAULT_ACCOUNT_KEYS, AccountKeys
from clickloom.functions.dates import DAY, SECOND, day_number, slice_start
from clickloom.functions.measures import PAGE_VIEW, count_events, has_visitor
from clickloom.functions.picks import with_timestamp
from clickloom.operators.fact import SESSION, TRAFFIC_COLUMNS
from clickloom.operators.journeys import VISIT_GAP
from clickloom.operators.params import (
    SESSION_ID,
    TRAFFIC,
    Param,
    has_any_param,
    param_columns,
)
from clickloom.schemas import TIMESTAMP, VISITOR
from clickloom.sources.scratch import materialize
from clickloom.sources.shards import distinct_days
from clickloom.sources.tables import CommitMetadata, Output, refresh
from clickloom.streaming.feeds import replay_input
from clickloom.streaming.sinks import (
    IncrementalAggregateTable,
    foreach_batch_idempotent,
)

# The bucket count is part of a table's layout and cannot change once the table exists.
SESSION_BUCKETS = 366
VISITOR_BUCKETS = 16

_INPUT_COLUMNS = (VISITOR, TIMESTAMP, "event_params")


def stream_session_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest source, medium and campaign of each session as events arrive."""
    sessions_table = replay_input(
        spark, data_dir, "raw_events", _INPUT_COLUMNS, keep_session_traffic
    ).table("sessions")
    traffic_cols = [col(name)["value"].alias(name) for name in TRAFFIC_COLUMNS]
    return sessions_table.read().select(
        *SESSION, *traffic_cols, "last_timestamp", "row_count"
    )


def stream_identity_map(
    spark: SparkSession, data_dir: str, keys: AccountKeys = DEFAULT_ACCOUNT_KEYS
) -> DataFrame:
    """Update the visitor-to-account mapping as sign-ins arrive."""
    output = replay_input(
        spark,
        data_dir,
        "raw_events",
        _INPUT_COLUMNS,
        partial(keep_identity_map, keys=keys),
    )
    return output.table("identities").read().drop("bucket")


def stream_gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize incoming events into visits using a 30-minute inactivity gap instead of the logged session id."""
    output = replay_input(
        spark, data_dir, "raw_events", [VISITOR, TIMESTAMP, "event_name"], keep_visits
    )
    return output.table("visits").read().drop("day")


def keep_session_traffic(raw: DataFrame, output: Output) -> DataStreamWriter:
    """Upsert into `sessions`. Traffic values are stored with timestamps so late data never overwrites newer values."""
    sessions_table = output.table("sessions", "bucket")
    events_df = raw.select(
        VISITOR, TIMESTAMP, *param_columns(raw, [SESSION_ID, *TRAFFIC])
    )
    # A session id is usually the session's start time in epoch seconds, so each batch touches few buckets.
    bucket = pmod(floor(col("session_id") / (DAY // SECOND)), lit(SESSION_BUCKETS))
    updates_df = events_df.select(
        *SESSION,
        coalesce(bucket, -1 - _visitor_bucket()).alias("bucket"),
        *(with_timestamp(name).alias(name) for name in TRAFFIC_COLUMNS),
        col(TIMESTAMP).alias("last_timestamp"),
        lit(1).alias("row_count"),
    )
    agg_funcs = {
        **dict.fromkeys([*TRAFFIC_COLUMNS, "last_timestamp"], F.max),
        "row_count": F.sum,
    }
    return foreach_batch_idempotent(
        updates_df,
        sessions_table,
        IncrementalAggregateTable(sessions_table, agg_funcs).add,
    )


def keep_identity_map(
    raw: DataFrame, output: Output, keys: AccountKeys = DEFAULT_ACCOUNT_KEYS
) -> DataStreamWriter:
    """Append new visitor-account pairs to `sign_ins` and rebuild the affected buckets of `identities`.

    An existing pair is appended again only if its sign-in time is earlier than the stored one.
    Most sign-ins repeat an existing pair at a later time, so they add no rows.
    """
    sign_ins_table = output.table("sign_ins", "bucket")
    identities_table = output.table("identities", "bucket")
    account_param = Param(keys.user_id, "user_id")
    sign_ins_df = raw.filter(
        has_visitor() & has_any_param(raw, [account_param])
    ).select(
        VISITOR,
        _visitor_bucket().alias("bucket"),
        explode(account_param.texts()).alias("user_id"),
        col(TIMESTAMP).alias("first_signed_in"),
    )

    def append_new_pairs(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        pairs_df = batch_df.groupBy(VISITOR, "user_id", "bucket").agg(
            F.min("first_signed_in").alias("first_signed_in")
        )
        if sign_ins_table.exists():
            existing_df = sign_ins_table.read()
            key_conditions = [
                pairs_df[name] == existing_df[name] for name in (VISITOR, "user_id")
            ]
            pairs_df = pairs_df.join(
                existing_df,
                [
                    *key_conditions,
                    existing_df["first_signed_in"] <= pairs_df["first_signed_in"],
                ],
                "left_anti",
            )
        sign_ins_table.append(pairs_df, metadata)

    return foreach_batch_idempotent(
        sign_ins_df,
        sign_ins_table,
        append_new_pairs,
        then=partial(refresh, identities_table, sign_ins_table, _build_identity_map),
    )


def _visitor_bucket() -> Column:
    return pmod(xxhash64(VISITOR), lit(VISITOR_BUCKETS))


def _build_identity_map(sign_ins: DataFrame) -> DataFrame:
    return sign_ins.groupBy(VISITOR, "bucket").agg(
        F.max("user_id").alias("user_id"),
        count_distinct("user_id").alias("accounts"),
        F.min("first_signed_in").alias("first_signed_in"),
    )


def keep_visits(raw: DataFrame, output: Output) -> DataStreamWriter:
    """Extend, merge and insert visits in the `visits` table, partitioned by visit end day.

    Only partitions containing a visit within VISIT_GAP of that visitor's new events are rewritten.
    """
    visits_table = output.table("visits", "day")

    def upsert_visits(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        if not visits_table.exists():
            visits_table.overwrite(
                _merge_intervals(_build_activity_intervals(batch_df)), metadata
            )
            return
        intervals_df = materialize(_build_activity_intervals(batch_df), "stretches")
        (min_ts,) = intervals_df.agg(F.min("first_timestamp")).first()
        candidate_days = [
            day
            for day in visits_table.partitions()
            if min_ts is not None and int(day) >= (min_ts - VISIT_GAP) // DAY
        ]
        affected_days = distinct_days(
            _find_affected_visits(visits_table.read(candidate_days), intervals_df),
            "day",
        )
        visits_table.replace_partitions(
            _merge_intervals(
                visits_table.read(affected_days).drop("day").unionByName(intervals_df)
            ),
            affected_days,
            metadata,
        )

    return foreach_batch_idempotent(
        raw.filter(has_visitor()).select(VISITOR, TIMESTAMP, "event_name"),
        visits_table,
        upsert_visits,
    )


def _find_affected_visits(visits_df: DataFrame, intervals_df: DataFrame) -> DataFrame:
    """Return the visits within VISIT_GAP of the time range of their visitor's new events on any one day."""
    daily_ranges_df = intervals_df.groupBy(VISITOR, day_number("first_timestamp")).agg(
        (F.min("first_timestamp") - VISIT_GAP).alias("from"),
        (F.max("last_timestamp") + VISIT_GAP).alias("to"),
    )
    overlaps_range = (col("last_timestamp") >= col("from")) & (
        col("first_timestamp") <= col("to")
    )
    return visits_df.join(daily_ranges_df, VISITOR).filter(overlaps_range)


def _build_activity_intervals(events_df: DataFrame) -> DataFrame:
    """Pre-aggregate each visitor's events in tumbling windows of length VISIT_GAP.

    Events in the same window always belong to one visit. The result has at most 48 rows per visitor per day.
    """
    return (
        events_df.groupBy(
            VISITOR, slice_start(col(TIMESTAMP), VISIT_GAP).alias("slice")
        )
        .agg(
            F.min(TIMESTAMP).alias("first_timestamp"),
            F.max(TIMESTAMP).alias("last_timestamp"),
            count("*").alias("row_count"),
            count_events(PAGE_VIEW).alias("pageviews"),
        )
        .drop("slice")
    )


def _merge_intervals(intervals_df: DataFrame) -> DataFrame:
    """Merge each visitor's intervals that overlap or are at most VISIT_GAP apart."""
    visitor_window = Window.partitionBy(VISITOR).orderBy("first_timestamp")
    max_previous_end = F.max("last_timestamp").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "opens", col("first_timestamp") - max_previous_end > VISIT_GAP
        )
        .withColumn("visit", count_if("opens").over(visitor_window))
        .groupBy(VISITOR, "visit")
        .agg(
            F.min("first_timestamp").alias("first_timestamp"),
            F.max("last_timestamp").alias("last_timestamp"),
            F.sum("row_count").alias("row_count"),
            F.sum("pageviews").alias("pageviews"),
        )
        .drop("visit")
        .withColumn("day", day_number("last_timestamp"))
    )
