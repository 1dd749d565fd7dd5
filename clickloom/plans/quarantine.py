"""Quarantine for rows with an invalid event date. These rows produce no events but are always retained."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from clickloom.operators.events import has_valid_date
from clickloom.schemas import SHARD
from clickloom.session import run_concurrently
from clickloom.sources.scratch import scratch_scope
from clickloom.sources.shards import filter_shards, shard_days
from clickloom.sources.tables import Output

INVALID_DATE = "event_date is not a YYYYMMDD calendar day"


class InvalidShardError(ValueError):
    """Raised in strict mode when a shard contains rows with an invalid event date."""


def require_valid_dates(df: DataFrame) -> None:
    """Raise InvalidShardError with a sample value if any nested or flat row has an invalid date."""
    if invalid_row := df.filter(~has_valid_date()).select(SHARD, "event_date").first():
        raise InvalidShardError(
            f"shard {invalid_row[SHARD]}: {INVALID_DATE}: {invalid_row['event_date']!r}"
        )


def quarantined(df: DataFrame) -> DataFrame:
    """Return the nested or flat rows with an invalid date, keeping all columns and adding `reason`.

    Few shards have invalid rows, so a two-column scan finds them first and only those are read in full.
    """
    invalid_df = df.filter(~has_valid_date())
    return filter_shards(invalid_df, shard_days(invalid_df)).withColumn(
        "reason", lit(INVALID_DATE)
    )


def with_quarantine(
    df: DataFrame, output: Output, job: Callable[[], DataFrame]
) -> DataFrame:
    """Run a job that excludes rows with an invalid date while concurrently writing those rows to `quarantine`.

    The job's result must read from the tables it wrote, because its intermediate data is deleted on exit.
    """
    quarantine_table = output.table("quarantine")
    with scratch_scope(output.spark):
        result, _ = run_concurrently(
            output.spark, job, lambda: quarantine_table.overwrite(quarantined(df))
        )
    return result
