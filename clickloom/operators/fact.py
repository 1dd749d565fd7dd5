"""Build the event fact table: one row per event, with session traffic source, user id and surrogate keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from clickloom.config import DEFAULT_ACCOUNT_KEYS, AccountKeys
from clickloom.functions.dates import parse_day, utc_time
from clickloom.functions.keys import (
    DIMENSION_KEYS,
    TRAFFIC_KEY,
    fact_id_text,
    surrogate_key,
)
from clickloom.functions.measures import has_visitor
from clickloom.functions.urls import url_parts
from clickloom.operators.events import (
    deliveries,
    event_params,
    has_valid_date,
    merge_deliveries,
    packed_identity,
    unpack_identity,
)
from clickloom.operators.running import forward_fill
from clickloom.operators.skew import transform_per_visitor, with_group_aggregates
from clickloom.schemas import (
    DEVICE_COLUMNS,
    EVENT_FACTS,
    FACT_DAY,
    TIMESTAMP,
    VISITOR,
    in_order,
)
from clickloom.sources.scratch import materialize

SESSION = (VISITOR, "session_id")

# Map each traffic parameter to the fact columns holding its forward-filled and originally logged values.
TRAFFIC_COLUMNS = {
    "source": "traffic_source_source",
    "medium": "traffic_source_medium",
    "campaign": "traffic_source_name",
}
OWN_TRAFFIC_COLUMNS = {name: f"own_{name}" for name in TRAFFIC_COLUMNS}

# Columns needed, beyond the published schema, to merge late-arriving data into a fact row.
MERGE_COLUMNS = (
    "session_id",
    *OWN_TRAFFIC_COLUMNS.values(),
    "page_location",
    *DEVICE_COLUMNS,
)


def build_fact(rows: DataFrame, keys: AccountKeys = DEFAULT_ACCOUNT_KEYS) -> DataFrame:
    """Build the fact table, including MERGE_COLUMNS, from the nested or flat rows that have a valid date.

    Non-skewed visitors need only a single shuffle.
    """
    return transform_per_visitor(
        select_valid_events(rows, keys), fact_of_deliveries, counted=rows, merges=True
    )


def build_fact_partitioned_by_day(
    rows: DataFrame, keys: AccountKeys = DEFAULT_ACCOUNT_KEYS
) -> DataFrame:
    """Build the same rows as `build_fact`, rebalanced so each day is written as a few evenly sized files.

    Keys and URL parts are added after the rebalance, since hashes do not compress and would double the shuffle size.
    """

    def deduplicate_and_attribute(delivered: DataFrame, *, heavy: bool) -> DataFrame:
        return _attribute_events(
            deduplicate_events(delivered, heavy=heavy), heavy=heavy
        )

    events = transform_per_visitor(
        select_valid_events(rows, keys),
        deduplicate_and_attribute,
        counted=rows,
        merges=True,
    )
    by_day = (
        events.withColumn(FACT_DAY, col("details.event_date"))
        .hint("rebalance", FACT_DAY)
        .drop(FACT_DAY)
    )
    return add_surrogate_keys(unpack_identity(by_day))


def select_valid_events(
    rows: DataFrame, keys: AccountKeys = DEFAULT_ACCOUNT_KEYS
) -> DataFrame:
    """Filter to rows with a valid date and select the columns needed for the fact table."""
    return deliveries(rows.filter(has_valid_date()), event_params(keys))


def fact_of_deliveries(delivered: DataFrame, *, heavy: bool) -> DataFrame:
    """Build fact rows for a subset of visitors. The input must contain all of their delivered rows."""
    return fact_of_events(deduplicate_events(delivered, heavy=heavy), heavy=heavy)


def deduplicate_events(delivered: DataFrame, *, heavy: bool) -> DataFrame:
    """Deduplicate events, materializing the result for heavy visitors because the skew path reads it several times."""
    events = merge_deliveries(delivered)
    return materialize(events, "heavy-events") if heavy else events


def fact_of_events(events: DataFrame, *, heavy: bool) -> DataFrame:
    """Build fact rows for a subset of visitors. The input must contain all of their deduplicated events."""
    return add_surrogate_keys(unpack_identity(_attribute_events(events, heavy=heavy)))


def _attribute_events(events: DataFrame, *, heavy: bool) -> DataFrame:
    return fill_traffic(backfill_user_id(events, heavy=heavy), heavy=heavy)


def fill_traffic(events: DataFrame, *, heavy: bool) -> DataFrame:
    """Forward-fill source, medium and campaign within each session, keeping the logged values as own_*.

    These are usually logged only on a session's first event. Null visitors and null session ids are
    grouped like any other value.
    """
    events = events.withColumns(
        {own_col: col(name) for name, own_col in OWN_TRAFFIC_COLUMNS.items()}
    )
    return forward_fill(events, list(TRAFFIC_COLUMNS), SESSION, heavy=heavy)


def backfill_user_id(events: DataFrame, *, heavy: bool) -> DataFrame:
    """Fill each event with the maximum user id across all of its visitor's events, earlier or later.

    For `user_id`, all events with a null visitor form one group and therefore share one id. For
    `safe_user_id`, each of those events keeps the id it was logged with.
    """
    events = with_group_aggregates(
        events, [VISITOR], {"user_id": F.max("user_id_param")}, heavy=heavy
    )
    return events.withColumn(
        "safe_user_id",
        when(has_visitor(), col("user_id")).otherwise(col("user_id_param")),
    )


def add_surrogate_keys(events: DataFrame) -> DataFrame:
    """Add surrogate keys and derived columns to attributed events, then select the fact schema and MERGE_COLUMNS."""
    events = events.withColumns(url_parts("page_location"))
    derived_cols = {
        "fact_id": surrogate_key(fact_id_text()),
        **{key.name: key.column() for key in DIMENSION_KEYS},
        "date_sk": col("event_date"),
        FACT_DAY: parse_day("event_date"),
        "event_ts_utc": utc_time(col(TIMESTAMP)),
    }
    facts = events.withColumns(derived_cols).withColumnsRenamed(TRAFFIC_COLUMNS)
    return in_order(facts, [*EVENT_FACTS.names, *MERGE_COLUMNS])


def facts_to_source_events(facts: DataFrame) -> DataFrame:
    """Convert fact rows with their MERGE_COLUMNS back into source events that would reproduce them."""
    traffic_renames = {own_col: name for name, own_col in OWN_TRAFFIC_COLUMNS.items()}
    rows = facts.withColumnsRenamed(
        {"date_sk": "event_date", "user_id": "user_id_param", **traffic_renames}
    )
    return rows.select(
        *packed_identity(rows), *(param.name for param in event_params())
    )


def deduplicate_facts(facts: DataFrame) -> DataFrame:
    """Remove duplicates caused by repeated appends, recording each event's row count in `copies`.

    Duplicates can differ only in user_id, of which the maximum is kept. fact_id cannot be used as the
    deduplication key, because different events may share it.
    """
    fact_cols = [name for name in facts.columns if name != "copies"]
    details = struct(
        *(name for name in fact_cols if name not in (TIMESTAMP, "user_id"))
    ).alias("details")
    copies = F.sum("copies") if "copies" in facts.columns else count("*")
    merged = facts.groupBy(TIMESTAMP, details).agg(
        F.max("user_id").alias("user_id"), copies.alias("copies")
    )
    return merged.select("*", "details.*").select(*fact_cols, "copies")


def with_traffic(facts: DataFrame) -> DataFrame:
    """Add source, medium and campaign to fact rows, replacing nulls with the traffic key's defaults."""
    defaults = TRAFFIC_KEY.defaults
    return facts.withColumns(
        {
            name: coalesce(fact_col, lit(defaults[name]))
            for name, fact_col in TRAFFIC_COLUMNS.items()
        }
    )


def with_event_day(facts: DataFrame) -> DataFrame:
    """Rename the fact date column to `event_day`, the name used in marts and reports."""
    return facts.withColumnRenamed(FACT_DAY, "event_day")


def get_date_bounds(facts: DataFrame) -> tuple[Column, Column]:
    """Return the first and last fact dates as literals to allow predicate pushdown. Both are null for empty input."""
    first_day, last_day = facts.agg(F.min(FACT_DAY), F.max(FACT_DAY)).first()
    return lit(first_day).cast("date"), lit(last_day).cast("date")
