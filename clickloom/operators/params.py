"""Pivot key/value event parameters into typed columns.

If a key repeats within an event, its maximum value is used. The pivot is therefore a max aggregation,
which can be computed within each nested row first and across rows later.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    get,
    lit,
    reverse,
    size,
    transform,
    when,
)

from clickloom.functions.text import parse_integer


@dataclass(frozen=True)
class Param:
    """An event parameter's key, output column name and value type."""

    key: str
    name: str
    kind: Literal["text", "integer", "integer_or_text"] = "text"

    def entries(self) -> Column:
        """Return the entries of a nested row that match this key."""
        return F.filter("event_params", lambda entry: entry["key"] == self.key)

    def texts(self) -> Column:
        """Return an array of the non-null string values for this key in a nested row."""
        return array_compact(self.entries()["value"]["string_value"])

    def of_nested_row(self) -> Column:
        """Return the maximum value for this key in a nested row."""
        # Spark interprets lambdas, which is slow, so use them only for the few rows with a duplicate key.
        keys = col("event_params.key")
        first_pos = array_position(keys, self.key).cast("int")
        last_pos = size(keys) + 1 - array_position(reverse(keys), self.key)
        single_value = self._of_entry(get("event_params", first_pos - 1))
        max_value = array_max(transform(self.entries(), self._of_entry))
        return (
            when(first_pos == last_pos, single_value)
            .when(first_pos > 0, max_value)
            .alias(self.name)
        )

    def of_flat_row(self) -> Column:
        """Return the value of a flat row, or null if the row has a different key."""
        value = self._value(
            col("event_params_value_string_value"), col("event_params_value_int_value")
        )
        return when(col("event_params_key") == self.key, value).alias(self.name)

    def _of_entry(self, entry: Column) -> Column:
        return self._value(entry["value"]["string_value"], entry["value"]["int_value"])

    def _value(self, string_value: Column, int_value: Column) -> Column:
        if self.kind == "integer_or_text":
            return coalesce(int_value, parse_integer(string_value))
        return string_value if self.kind == "text" else int_value


SESSION_ID = Param("ga_session_id", "session_id", "integer_or_text")
SOURCE = Param("source", "source")
TRAFFIC = (SOURCE, Param("medium", "medium"), Param("campaign", "campaign"))
PAGE_LOCATION = Param("page_location", "page_location")
ENGAGED_TIME = Param("engagement_time_msec", "engaged_msec", "integer")
SCROLL_DEPTH = Param("percent_scrolled", "scroll_depth", "integer")


def param_columns(df: DataFrame, params: Sequence[Param]) -> list[Column]:
    """Return one column per parameter for nested or flat input, without an explode or a shuffle."""
    is_nested = "event_params" in df.columns
    return [
        param.of_nested_row() if is_nested else param.of_flat_row() for param in params
    ]


def has_any_param(df: DataFrame, params: Sequence[Param]) -> Column:
    """Return whether a nested or flat row contains any of the given parameter keys."""
    keys = [param.key for param in params]
    if "event_params" in df.columns:
        return arrays_overlap("event_params.key", lit(keys))
    return col("event_params_key").isin(keys)
