"""Hash-based surrogate keys for the traffic, geo, device, event and page dimensions.

Each key depends only on its natural key, so the fact and dimension tables compute it independently,
without a lookup or a shared sequence.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    isnull,
    lit,
    when,
    xxhash64,
)

from clickloom.schemas import DEVICE_COLUMNS, GEO_COLUMNS, TIMESTAMP, VISITOR

# Placeholders for missing values in keys and dimensions.
NOT_AVAILABLE = "N/A"
DIRECT = "(direct)"
NO_MEDIUM = "(none)"
NO_CAMPAIGN = "(not set)"
UNKNOWN_EVENT = "Unknown"
NOT_PRO = "false"

PRO = "true"

SEPARATOR = "|"
_LOW_63_BITS = 2**63 - 1


def surrogate_key(text: Column) -> Column:
    """Hash a string to a non-negative 64-bit integer. Null input returns null."""
    return when(text.isNotNull(), xxhash64(text).bitwiseAND(_LOW_63_BITS))


@dataclass(frozen=True)
class SurrogateKey:
    """A surrogate key definition: its column name, and its source columns with their defaults for nulls."""

    name: str
    defaults: Mapping[str, str]

    def parts(self) -> list[Column]:
        """Return the source columns under their original names, with nulls replaced by defaults."""
        return [
            coalesce(column, lit(default)).alias(column)
            for column, default in self.defaults.items()
        ]

    def column(self) -> Column:
        """Return the surrogate key column, which is never null."""
        return surrogate_key(concat_ws(SEPARATOR, *self.parts())).alias(self.name)


TRAFFIC_KEY = SurrogateKey(
    "traffic_sk", {"source": DIRECT, "medium": NO_MEDIUM, "campaign": NO_CAMPAIGN}
)
GEO_KEY = SurrogateKey("sk_geo", dict.fromkeys(GEO_COLUMNS, NOT_AVAILABLE))
DEVICE_KEY = SurrogateKey("device_sk", dict.fromkeys(DEVICE_COLUMNS, NOT_AVAILABLE))
EVENT_KEY = SurrogateKey("event_sk", {"event_name": UNKNOWN_EVENT})
PAGE_KEY = SurrogateKey(
    "page_sk", dict.fromkeys(("hostname", "page_url_clean", "page_path"), NOT_AVAILABLE)
)
DIMENSION_KEYS = (TRAFFIC_KEY, GEO_KEY, DEVICE_KEY, EVENT_KEY, PAGE_KEY)


def fact_id_text() -> Column:
    """Build the hash input for fact_id. It is null if any part is null, and not unique as it has no delimiter."""
    return concat(VISITOR, col(TIMESTAMP).cast("string"), "event_name")


def row_hash(columns: Sequence[str]) -> Column:
    """Hash a row to a decimal wide enough to sum over any table without overflow."""
    # xxhash64 skips nulls, so include null flags to capture their positions.
    return xxhash64(*columns, *map(isnull, columns)).cast("decimal(28, 0)")
