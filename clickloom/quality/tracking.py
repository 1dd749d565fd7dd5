"""Tracking quality checks: event parameters, session ids, consent and id collisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    when,
)

from clickloom.config import DEFAULT_ACCOUNT_KEYS, AccountKeys
from clickloom.functions.keys import fact_id_text
from clickloom.functions.measures import count_visitors, has_visitor
from clickloom.operators.events import (
    PACKED_IDENTITY,
    deliveries,
    packed_identity,
    unpack_identity,
)
from clickloom.operators.params import SESSION_ID, Param, has_any_param
from clickloom.schemas import PARAM_VALUE, SHARD, VISITOR
from clickloom.sources.readers import read_input


def param_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each event type's parameters with their value types and shard range, to surface tracking changes."""
    return catalog_params(read_input(spark, data_dir, "raw_events"))


def param_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events with conflicting values for a parameter, which the pivot resolves by taking the maximum."""
    return count_param_conflicts(read_input(spark, data_dir, "flat_events"))


def session_id_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how session ids were logged per shard and platform, including missing and unparseable ids."""
    return session_id_origins(read_input(spark, data_dir, "raw_events"))


def consent_coverage(
    spark: SparkSession, data_dir: str, keys: AccountKeys = DEFAULT_ACCOUNT_KEYS
) -> DataFrame:
    """Report traffic by consent state, including the number of rows with an account id but no visitor id."""
    return consent_states(read_input(spark, data_dir, "raw_events"), keys)


def fact_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fact_id input strings shared by multiple events, which make fact_id unusable as a merge key."""
    return find_fact_id_collisions(read_input(spark, data_dir, "raw_events"))


def catalog_params(raw: DataFrame) -> DataFrame:
    """Count parameter entries by event name and parameter key."""
    entries = raw.select(SHARD, "event_name", inline("event_params")).filter(
        col("key").isNotNull()
    )
    is_empty = coalesce(
        *(col(f"value.{field}").cast("string") for field in PARAM_VALUE.names)
    ).isNull()
    count_exprs = {
        "entries": count("*"),
        "string_entries": count("value.string_value"),
        "int_entries": count("value.int_value"),
        "double_entries": count("value.double_value"),
        "empty_entries": count_if(is_empty),
    }
    # Hash-aggregate the counts first to shrink the input to the string min and max, which need a sort aggregate.
    by_value = entries.groupBy(
        "event_name", "key", col("value.string_value").alias("text"), SHARD
    ).agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    return by_value.groupBy("event_name", col("key").alias("param_key")).agg(
        *(F.sum(name).alias(name) for name in count_exprs),
        count_distinct("text").alias("distinct_strings"),
        F.min(SHARD).alias("first_shard"),
        F.max(SHARD).alias("last_shard"),
    )


def count_param_conflicts(flat_events: DataFrame) -> DataFrame:
    """Count events per parameter key, including those with more than one distinct string value for the key."""
    entries = flat_events.filter(col("event_params_key").isNotNull()).select(
        *packed_identity(flat_events),
        col("event_params_key").alias("param_key"),
        "event_params_value_string_value",
    )
    per_event = entries.groupBy(*PACKED_IDENTITY, "param_key").agg(
        count_distinct("event_params_value_string_value").alias("texts")
    )
    return per_event.groupBy("param_key").agg(
        count("*").alias("events"),
        count_if(col("texts") > 0).alias("with_text"),
        count_if(col("texts") > 1).alias("conflicting"),
        F.max("texts").alias("most_values"),
    )


def session_id_origins(raw: DataFrame) -> DataFrame:
    """Count rows and sessions by whether the session id is an integer, a string, unparseable or missing."""
    int_param = Param(SESSION_ID.key, "number", "integer")
    is_logged = has_any_param(raw, [SESSION_ID]).alias("logged")
    rows = raw.select(
        SHARD,
        "platform",
        VISITOR,
        SESSION_ID.of_nested_row(),
        int_param.of_nested_row(),
        is_logged,
    )
    origin = (
        when(col("number").isNotNull(), "int")
        .when(col("session_id").isNotNull(), "text")
        .when(col("logged"), "unreadable")
        .otherwise("absent")
    )
    return rows.groupBy(SHARD, "platform", origin.alias("origin")).agg(
        count("*").alias("row_count"),
        count_distinct(VISITOR, "session_id").alias("sessions"),
    )


def consent_states(
    raw: DataFrame, keys: AccountKeys = DEFAULT_ACCOUNT_KEYS
) -> DataFrame:
    """Count rows, visitors and anonymous rows by shard, platform, analytics consent and ads consent."""
    account_id = coalesce("user_id", Param(keys.user_id, "account").of_nested_row())
    rows = raw.withColumn("named_anonymous", ~has_visitor() & account_id.isNotNull())
    return rows.groupBy(
        SHARD, "platform", "privacy_info.analytics_storage", "privacy_info.ads_storage"
    ).agg(
        count("*").alias("row_count"),
        count_visitors().alias("visitors"),
        count_if(~has_visitor()).alias("anonymous_rows"),
        count_if("named_anonymous").alias("named_anonymous_rows"),
    )


def find_fact_id_collisions(raw: DataFrame) -> DataFrame:
    """Return each fact_id input string shared by two or more events, with its event and delivery counts."""
    events = unpack_identity(
        deliveries(raw.dropna(subset=[VISITOR, "event_name"]))
        .groupBy(*PACKED_IDENTITY)
        .count()
    )
    id_counts = events.groupBy(fact_id_text().alias("id_text")).agg(
        count("*").alias("events"), F.sum("count").alias("deliveries")
    )
    return id_counts.filter(col("events") > 1)
