"""Reports on signed-in readers and their companies."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    lit,
    try_divide,
    unix_date,
    when,
)

from clickloom.functions.dates import week_start
from clickloom.functions.keys import NOT_PRO, PRO
from clickloom.functions.measures import (
    PAGE_VIEW,
    has_visitor,
    is_event,
    first_last_seen,
)
from clickloom.functions.picks import latest
from clickloom.functions.text import name_key
from clickloom.operators.companies import get_latest_sheet_entries
from clickloom.operators.fact import get_date_bounds
from clickloom.operators.marts import labelled_page_views
from clickloom.operators.skew import Lookup
from clickloom.schemas import COMPANY, FACT_DAY, PAGE, TIMESTAMP, VISITOR
from clickloom.sources.readers import read_input

DORMANT_AFTER_DAYS = 14


def reader_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per account across all its browsers and apps."""
    return account_profiles(read_input(spark, data_dir, "event_facts"))


def pro_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report visitors who converted from free readers to subscribers, with their pre-conversion page views."""
    return conversions(read_input(spark, data_dir, "event_facts"))


def company_weekly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly page views and active accounts per company, with week-over-week growth."""
    return weekly_usage(read_input(spark, data_dir, "event_facts"))


def dormant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report companies in the account sheet that have been inactive for two weeks or were never active."""
    return find_dormant_companies(
        read_input(spark, data_dir, "company_sheet"),
        read_input(spark, data_dir, "event_facts"),
    )


def account_profiles(facts: DataFrame) -> DataFrame:
    """Return activity metrics, latest company and latest plan per account.

    Rows without a visitor id are excluded because the fact table assigns them all to the same account.
    """
    account_events = facts.filter(has_visitor() & col("user_id").isNotNull())
    # Aggregate company and plan separately, so only the few rows that have them go through a sort aggregate.
    attribute_events = account_events.filter(
        col(COMPANY).isNotNull() | col("user_plan").isNotNull()
    )
    attributes = attribute_events.groupBy("user_id").agg(
        latest(COMPANY).alias(COMPANY), latest("user_plan").alias("user_plan")
    )
    activity = account_events.groupBy("user_id").agg(
        count_distinct(VISITOR).alias("visitors"),
        *first_last_seen(),
        count_distinct(FACT_DAY).alias("active_days"),
        count_distinct(VISITOR, when(is_event(PAGE_VIEW), col(TIMESTAMP))).alias(
            "pageviews"
        ),
    )
    return activity.join(attributes, "user_id", "left")


def conversions(facts: DataFrame) -> DataFrame:
    """Return visitors first flagged as free and later as subscribers, with their page views in between."""
    pro_flag = col("is_pro_user_flag")
    timestamp = col(TIMESTAMP)
    first_free_at = col("first_free_at")
    converted_at = col("converted_at")
    first_seen = (
        facts.filter(has_visitor() & pro_flag.isin(NOT_PRO, PRO))
        .groupBy(VISITOR)
        .agg(
            F.min(when(pro_flag == NOT_PRO, timestamp)).alias("first_free_at"),
            F.min(when(pro_flag == PRO, timestamp)).alias("converted_at"),
        )
    )
    converted_visitors = Lookup(
        first_seen.filter(first_free_at < converted_at), [VISITOR]
    )
    views = converted_visitors.join(facts.filter(has_visitor() & is_event(PAGE_VIEW)))
    pre_conversion = (
        views.filter((timestamp >= first_free_at) & (timestamp < converted_at))
        .groupBy(VISITOR)
        .agg(
            count_distinct(TIMESTAMP).alias("pageviews_before"),
            latest(PAGE).alias("last_page"),
        )
    )
    return converted_visitors.rows.join(pre_conversion, VISITOR, "left").fillna(
        {"pageviews_before": 0}
    )


def weekly_usage(facts: DataFrame) -> DataFrame:
    """Count page views per company and week, attributing each view to its visitor's company on that day."""
    views = labelled_page_views(facts.filter(has_visitor())).filter(
        col(COMPANY).isNotNull()
    )
    usage = views.groupBy(COMPANY, week_start("event_day").alias("week_start")).agg(
        count("*").alias("pageviews"), count_distinct("user_id").alias("accounts")
    )
    prev_week_window = (
        Window.partitionBy(COMPANY)
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    usage = usage.withColumn(
        "previous_pageviews",
        coalesce(F.sum("pageviews").over(prev_week_window), lit(0)),
    )
    return usage.withColumn("growth", try_divide("pageviews", "previous_pageviews"))


def find_dormant_companies(
    sheet: DataFrame, facts: DataFrame, idle_days: int = DORMANT_AFTER_DAYS
) -> DataFrame:
    """Return the sheet's companies with no events in the fact table's last `idle_days`, matched by normalized name."""
    _, as_of_date = get_date_bounds(facts)
    company_events = facts.filter(col(COMPANY).isNotNull())
    last_seen = company_events.groupBy(name_key(COMPANY).alias("company_key")).agg(
        F.max(FACT_DAY).alias("last_seen")
    )
    return (
        get_latest_sheet_entries(sheet)
        .join(last_seen, "company_key", "left")
        .select("company_key", "account_tier", "account_manager", "last_seen")
        .withColumn("idle_days", datediff(as_of_date, "last_seen"))
        .filter(col("last_seen").isNull() | (col("idle_days") >= idle_days))
    )
