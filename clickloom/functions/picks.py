"""Select the earliest or latest value by timestamp, with deterministic tie-breaking.

Both take the maximum of a (time, value) struct. A plain max supports map-side partial
aggregation, works over a window, and can be merged with a previous result.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, struct, when

from clickloom.schemas import TIMESTAMP


def with_timestamp(value: Column | str, timestamp: Column | str = TIMESTAMP) -> Column:
    """Return a (time, value) struct, or null if the value is null."""
    value = _to_column(value)
    timestamp = _to_column(timestamp)
    return when(
        value.isNotNull(), struct(timestamp.alias("time"), value.alias("value"))
    )


def latest(value: Column | str, timestamp: Column | str = TIMESTAMP) -> Column:
    """Aggregate: return the latest non-null value, breaking ties by the greatest value."""
    return F.max(with_timestamp(value, timestamp))["value"]


def earliest(value: Column | str, timestamp: Column | str = TIMESTAMP) -> Column:
    """Aggregate: return the earliest non-null value, breaking ties by the greatest value."""
    return latest(value, bitwise_not(timestamp))


def _to_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column
