"""Well-known event names and the aggregate measures shared by most tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    pmod,
    when,
)

from clickloom.schemas import FACT_DAY, VISITOR

PAGE_VIEW = "page_view"
SESSION_START = "session_start"
PAYWALL_VIEW = "paywall_view"
BEGIN_CHECKOUT = "begin_checkout"
PURCHASE = "purchase"


def is_event(*event_names: str) -> Column:
    """Check whether the event name exactly matches one of `event_names`."""
    return col("event_name").isin(*event_names)


def has_visitor() -> Column:
    """Check whether the event has a visitor id. The id is null when consent was denied."""
    return col(VISITOR).isNotNull()


def count_events(event_name: str) -> Column:
    """Aggregate: count the rows that exactly match `event_name`."""
    return count_if(is_event(event_name))


def count_visitors() -> Column:
    """Aggregate: return the exact number of distinct visitors."""
    return count_distinct(VISITOR)


def slot_mask(micros: Column, slot_micros: int, cycle_micros: int) -> Column:
    """Aggregate: build a bitmask of a cycle's active time slots, such as hours of the day. Limited to 64 slots."""
    slot_index = (pmod(micros, lit(cycle_micros)) / slot_micros).cast("int")
    return bit_or(call_function("shiftleft", lit(1).cast("long"), slot_index))


def count_slots(micros: Column, slot_micros: int, cycle_micros: int) -> Column:
    """Aggregate: count the time slots in a cycle that contain at least one timestamp."""
    return bit_count(slot_mask(micros, slot_micros, cycle_micros))


def first_last_seen() -> tuple[Column, Column]:
    """Aggregates: return the earliest and latest dates in a group of fact rows."""
    return F.min(FACT_DAY).alias("first_seen"), F.max(FACT_DAY).alias("last_seen")


def total(value: Column | str) -> Column:
    """Aggregate: sum the values, returning 0 for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)
