"""Build the company dimension and its plan history, and enrich it from the manually maintained account sheet."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    struct,
    when,
)

from clickloom.config import DEFAULT_ACCOUNT_KEYS, AccountKeys
from clickloom.functions.dates import parse_day
from clickloom.functions.measures import first_last_seen
from clickloom.functions.picks import latest
from clickloom.functions.text import clean_cell_text, name_key
from clickloom.operators.events import has_valid_date, pivot_events
from clickloom.operators.params import Param, has_any_param
from clickloom.schemas import COMPANY, FACT_DAY, TIMESTAMP

SHEET_CELLS = ("account_tier", "market_segment", "account_manager")


def company_events(
    df: DataFrame, keys: AccountKeys = DEFAULT_ACCOUNT_KEYS
) -> DataFrame:
    """Extract the events needed for the company dimension from nested or flat rows.

    Sessions and accounts are not needed, and a row with neither a company nor a plan
    cannot affect either value, so most rows are filtered out before the shuffle.
    """
    params = [Param(keys.company, COMPANY), Param(keys.plan, "user_plan")]
    events = pivot_events(
        df.filter(has_any_param(df, params) & has_valid_date()), params
    )
    return events.withColumn(FACT_DAY, parse_day("event_date"))


def company_totals(facts: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate facts per company into totals that `merge_totals` can update incrementally.

    `newest` holds the company's latest event. Its plan is used even if it is null.
    """
    event_struct = struct(FACT_DAY, TIMESTAMP, "user_plan")
    return (
        facts.filter(col(COMPANY).isNotNull())
        .groupBy(COMPANY, *group_cols)
        .agg(
            F.max(event_struct).alias("newest"),
            *first_last_seen(),
            count("*").alias("lifetime_events")
        )
    )


def merge_totals(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch into the existing totals; `change` marks each company as inserted, updated or kept."""
    combined = existing.select(*batch.columns, lit(False).alias("new")).unionByName(
        batch.withColumn("new", lit(True))
    )
    change_type = (
        when(bool_and("new"), "inserted")
        .when(bool_or("new"), "updated")
        .otherwise("kept")
    )
    return combined.groupBy(COMPANY).agg(
        *_combined_totals(), change_type.alias("change")
    )


def _combined_totals() -> list[Column]:
    agg_funcs = {
        "newest": F.max,
        "first_seen": F.min,
        "last_seen": F.max,
        "lifetime_events": F.sum,
    }
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]


def with_current_plan(totals: DataFrame) -> DataFrame:
    """Replace the `newest` struct with `current_plan`, the plan of the latest event."""
    other_cols = [name for name in totals.columns if name not in (COMPANY, "newest")]
    return totals.select(
        COMPANY, col("newest.user_plan").alias("current_plan"), *other_cols
    )


def company_dimension(facts: DataFrame) -> DataFrame:
    """Return one row per company, with null placeholders for the account sheet columns."""
    return _to_dimension(company_totals(facts))


def company_days(facts: DataFrame) -> DataFrame:
    """Aggregate totals per company and day. Each day's totals depend only on that day's fact rows."""
    return company_totals(facts, FACT_DAY)


def dimension_of_days(days: DataFrame) -> DataFrame:
    """Roll up the output of `company_days` into the company dimension."""
    return _to_dimension(days.groupBy(COMPANY).agg(*_combined_totals()))


def _to_dimension(totals: DataFrame) -> DataFrame:
    return with_current_plan(totals).withColumns(
        dict.fromkeys(SHEET_CELLS, lit(None).cast("string"))
    )


def get_latest_sheet_entries(sheet: DataFrame) -> DataFrame:
    """Return the most recently edited sheet row per company_key, breaking ties by highest row number."""
    entry = struct(
        "edited_at",
        "sheet_row",
        *(clean_cell_text(cell).alias(cell) for cell in SHEET_CELLS)
    )
    latest_entries = sheet.groupBy(name_key("company").alias("company_key")).agg(
        F.max(entry).alias("entry")
    )
    return (
        latest_entries.filter(col("company_key").isNotNull())
        .select("company_key", "entry.*")
        .drop("edited_at")
    )


def enrich_from_sheet(dimension: DataFrame, sheet: DataFrame) -> DataFrame:
    """Enrich the dimension with tier, segment and manager from the sheet, plus their source row number."""
    companies = dimension.drop("sheet_row", *SHEET_CELLS).withColumn(
        "company_key", name_key(COMPANY)
    )
    return companies.join(get_latest_sheet_entries(sheet), "company_key", "left").drop(
        "company_key"
    )


def plan_periods(facts: DataFrame) -> DataFrame:
    """Build each company's plan history (SCD Type 2). The windows process at most one row per company and day."""
    by_day = Window.partitionBy(COMPANY).orderBy(FACT_DAY)
    by_version = Window.partitionBy(COMPANY).orderBy("version")
    return (
        facts.filter(col(COMPANY).isNotNull() & col("user_plan").isNotNull())
        .groupBy(COMPANY, FACT_DAY)
        .agg(latest("user_plan").alias("user_plan"))
        .withColumn(
            "changed", ~col("user_plan").eqNullSafe(lag("user_plan").over(by_day))
        )
        .withColumn("version", count_if("changed").over(by_day).cast("int"))
        .groupBy(COMPANY, "version", "user_plan")
        .agg(F.min(FACT_DAY).alias("valid_from"), count("*").alias("observed_days"))
        .withColumn("valid_to", lead("valid_from").over(by_version))
        .withColumn("is_current", col("valid_to").isNull())
        .select(
            COMPANY,
            "version",
            "user_plan",
            "valid_from",
            "valid_to",
            "is_current",
            "observed_days",
        )
    )
