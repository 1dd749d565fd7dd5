"""Deleting visitors from the published fact table and its downstream marts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators.marts import main_mart
from clickloom.operators.skew import Lookup
from clickloom.quality.traffic import find_automated_visitors
from clickloom.schemas import FACT_DAY
from clickloom.sources.readers import read_input
from clickloom.sources.scratch import materialize
from clickloom.sources.shards import distinct_days
from clickloom.sources.tables import Output, VersionedTable, refresh


def automated_visitor_purge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Purge automated visitors (bots) from the fact table and main mart, and return daily volumes before and after."""
    output = Output(spark, output_dir)
    fact_table = output.table("fact", FACT_DAY)
    mart = output.table("main_mart", "event_day")
    fact_table.overwrite(read_input(spark, data_dir, "event_facts"))
    refresh(mart, fact_table, main_mart)
    volume_before = materialize(_daily_volume(mart.read(), "before"), "before")

    remove_visitors(fact_table, find_automated_visitors(fact_table.read()))
    refresh(mart, fact_table, main_mart)
    return volume_before.join(
        _daily_volume(mart.read(), "after"), "event_day", "left"
    ).fillna(0)


def remove_visitors(fact_table: VersionedTable, visitors: Lookup) -> list[date]:
    """Delete the given visitors from the fact table and return the day partitions that were rewritten.

    Other rows are unaffected because each fact row depends only on its own visitor's events.
    """
    affected_days = distinct_days(
        visitors.join(fact_table.read(), "left_semi"), FACT_DAY
    )
    if affected_days:
        fact_table.replace_partitions(
            visitors.join(fact_table.read(affected_days), "left_anti"),
            affected_days,
            arranged=visitors.is_small,
        )
    return affected_days


def _daily_volume(mart: DataFrame, suffix: str) -> DataFrame:
    return mart.groupBy("event_day").agg(
        F.sum("event_count").alias(f"events_{suffix}"),
        F.sum("session_starts").alias(f"sessions_{suffix}"),
    )
