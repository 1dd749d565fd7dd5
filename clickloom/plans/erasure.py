"""Process erasure (right to be forgotten) requests for visitors and accounts.

All of a visitor's rows are deleted if the visitor is in a request or was ever linked to a requested account.
Rows without a visitor cannot be attributed to one person: the flat table deletes them at the timestamps where
they reference a requested account, while the fact table, where they all share one account, only nulls the user_id.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    when,
)

from clickloom.config import DEFAULT_ACCOUNT_KEYS, AccountKeys
from clickloom.functions.dates import format_date
from clickloom.functions.measures import count_visitors, has_visitor
from clickloom.operators.companies import company_dimension
from clickloom.operators.marts import content_mart, main_mart
from clickloom.operators.params import Param
from clickloom.operators.skew import Lookup
from clickloom.schemas import FACT_DAY, SHARD, TIMESTAMP, VISITOR
from clickloom.session import run_concurrently
from clickloom.sources.readers import read_input
from clickloom.sources.scratch import materialize, scratch_scope
from clickloom.sources.shards import distinct_days
from clickloom.sources.tables import Output, VersionedTable, refresh


def visitor_erasure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keys: AccountKeys = DEFAULT_ACCOUNT_KEYS,
) -> DataFrame:
    """Publish the flat, fact and mart tables, apply the erasure requests, and return daily counts before and after."""
    tables = PersonalDataTables(spark, output_dir)
    tables.store(
        read_input(spark, data_dir, "flat_events"),
        read_input(spark, data_dir, "event_facts"),
    )
    counts_before = materialize(
        tables.daily_counts().select(
            "table_name", "day", col("total").alias("total_before")
        )
    )
    tables.erase(read_input(spark, data_dir, "erasure_requests"), keys)

    default_count = when(col("table_name").isin("flat", "fact"), 0)
    return counts_before.join(
        tables.daily_counts(), ["table_name", "day"], "left"
    ).select(
        *counts_before.columns,
        coalesce("total", lit(0)).alias("total_after"),
        *(
            coalesce(name, default_count).alias(f"{name}_after")
            for name in ("visitors", "accounts")
        ),
    )


class PersonalDataTables(Output):
    """The flat and fact tables, which contain personal identifiers, and the tables derived from the fact table."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        super().__init__(spark, root)
        self.flat, self.fact = self.table("flat", SHARD), self.table("fact", FACT_DAY)
        self.main_mart = self.table("main_mart", "event_day")
        self.content_mart = self.table("content_mart", "event_day")
        self._derived = {
            self.main_mart: main_mart,
            self.content_mart: content_mart,
            self.table("company_dimension"): company_dimension,
        }

    def store(self, flat: DataFrame, facts: DataFrame) -> None:
        """Overwrite the flat and fact tables and refresh the derived tables."""
        run_concurrently(
            self.spark,
            partial(self.flat.overwrite, flat),
            partial(self.fact.overwrite, facts),
        )
        self._refresh()

    def erase(
        self, requests: DataFrame, keys: AccountKeys = DEFAULT_ACCOUNT_KEYS
    ) -> list[str]:
        """Apply the erasure requests, rewriting only the affected daily partitions. This is idempotent.

        Superseded files written by this run are deleted. Files from earlier runs are never deleted: their
        directories are returned, and the erasure is complete only once a retention job has removed them.
        """
        with scratch_scope(self.spark):
            targets = _ErasureTargets(
                requests, self.flat.read(), self.fact.read(), keys
            )
            # Either table may hold the only link to a visitor in the other, so stage both before committing either.
            stages = partial(_stage_erasure, self.flat, targets.mark_flat), partial(
                _stage_erasure, self.fact, targets.mark_facts
            )
            for commit in filter(None, run_concurrently(self.spark, *stages)):
                commit()
        self._refresh()
        tables = self.flat, self.fact, *self._derived
        for table in tables:
            table.remove_own_superseded()
        return [path for table in tables for path in table.superseded()]

    def daily_counts(self) -> DataFrame:
        """Return each table's daily `total` (rows, or page views for the content mart) and visitor/account counts."""
        row_count = count("*").alias("total")
        metrics = (
            row_count,
            count_visitors().alias("visitors"),
            count_distinct("user_id").alias("accounts"),
        )
        mart_day = format_date("event_day").alias("day")
        counts = {
            "flat": self.flat.read().groupBy(col(SHARD).alias("day")).agg(*metrics),
            "fact": self.fact.read()
            .groupBy(format_date(FACT_DAY).alias("day"))
            .agg(*metrics),
            "main_mart": self.main_mart.read().groupBy(mart_day).agg(row_count),
            "content_mart": self.content_mart.read()
            .groupBy(mart_day)
            .agg(F.sum("pageviews").alias("total")),
        }
        count_dfs = (
            df.withColumn("table_name", lit(name)) for name, df in counts.items()
        )
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs
        )

    def _refresh(self) -> None:
        refreshes = (
            partial(refresh, table, self.fact, build_fn)
            for table, build_fn in self._derived.items()
        )
        with scratch_scope(self.spark):
            run_concurrently(self.spark, *refreshes)


class _ErasureTargets:
    """The accounts, visitors and timestamps of rows without a visitor that the erasure requests resolve to."""

    def __init__(
        self, requests: DataFrame, flat: DataFrame, facts: DataFrame, keys: AccountKeys
    ) -> None:
        def build_flag_lookup(df: DataFrame, key: str, flag_col: str) -> Lookup:
            return Lookup(
                df.select(key, lit(True).alias(flag_col)).distinct(),
                [key],
                nulls_match=False,
            )

        self._accounts = build_flag_lookup(
            requests.filter(col("user_id") != ""), "user_id", "account_goes"
        )
        user_ids = explode(
            array("user_id", Param(keys.user_id, "logged").of_flat_row())
        ).alias("user_id")
        account_refs = flat.select(VISITOR, TIMESTAMP, user_ids).unionByName(
            facts.select(VISITOR, "user_id"), True
        )
        matched_refs = materialize(
            self._accounts.join(account_refs.dropna(subset="user_id")), "links"
        )
        visitors = (
            requests.filter(col(VISITOR) != "")
            .select(VISITOR)
            .union(matched_refs.select(VISITOR))
        )
        self._visitors = build_flag_lookup(visitors, VISITOR, "visitor_goes")
        self._moments = build_flag_lookup(
            matched_refs.filter(~has_visitor()), TIMESTAMP, "moment_goes"
        )

    def mark_flat(self, df: DataFrame) -> DataFrame:
        """Add a `deleted` flag for rows to delete and a `changed` flag for rows affected in any way."""
        is_deleted = _is_set("visitor_goes") | (~has_visitor() & _is_set("moment_goes"))
        flagged_df = self._moments.join(self._visitors.join(df, "left"), "left")
        return flagged_df.withColumns({"deleted": is_deleted, "changed": is_deleted})

    def mark_facts(self, df: DataFrame) -> DataFrame:
        """Add the same flags as `mark_flat`, and null the user_id of requested accounts in the remaining rows."""
        is_deleted = _is_set("visitor_goes")
        is_cleared = _is_set("account_goes")
        updates = {
            "deleted": is_deleted,
            "changed": is_deleted | is_cleared,
            "user_id": when(~is_cleared, col("user_id")),
        }
        return self._accounts.join(self._visitors.join(df, "left"), "left").withColumns(
            updates
        )


def _is_set(flag_col: str) -> Column:
    return col(flag_col).isNotNull()


def _stage_erasure(
    table: VersionedTable, mark: Callable[[DataFrame], DataFrame]
) -> Callable[[], None] | None:
    affected_days = distinct_days(
        mark(table.read()).filter("changed"), table.partition_by
    )
    if not affected_days:
        return None
    df = table.read(affected_days)
    return table.stage(
        table.arrange(mark(df).filter(~col("deleted")).select(*df.columns)),
        affected_days,
    )
