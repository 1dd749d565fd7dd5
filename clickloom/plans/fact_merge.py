"""Incremental updates to the published fact table.

Incoming rows affect existing rows in two ways. They may duplicate, complete or precede stored events,
which changes the traffic attribution of later events in the same session; these *affected* day
partitions are recomputed. A new sign-in also changes user_id on all of the visitor's rows, however old;
partitions where only user_id is *stale* are patched. All other partitions are left untouched.

No mart reads user_id, so a patched partition keeps its fingerprint and does not trigger a mart refresh.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from clickloom.config import DEFAULT_ACCOUNT_KEYS, AccountKeys
from clickloom.functions.dates import parse_day
from clickloom.functions.keys import row_hash
from clickloom.operators.events import merge_deliveries
from clickloom.operators.fact import (
    OWN_TRAFFIC_COLUMNS,
    SESSION,
    facts_to_source_events,
    build_fact,
    fact_of_events,
    select_valid_events,
)
from clickloom.operators.skew import Lookup, null_safe_join, transform_per_visitor
from clickloom.schemas import FACT_DAY, TIMESTAMP, VISITOR
from clickloom.session import run_concurrently
from clickloom.sources.scratch import materialize
from clickloom.sources.shards import distinct_days
from clickloom.sources.tables import CommitMetadata, VersionedTable


def merge_rows(
    fact_table: VersionedTable,
    df: DataFrame,
    keys: AccountKeys = DEFAULT_ACCOUNT_KEYS,
    metadata: CommitMetadata | None = None,
) -> None:
    """Merge nested or flat rows into a fact table built by `build_fact`. The result matches a full rebuild.

    The merge is idempotent because all values are combined with max.
    """
    incoming = materialize(select_valid_events(df, keys), "delivered")
    existing = fact_table.read()
    sign_ins = incoming.select(VISITOR, col("user_id_param").alias("user_id"))

    def find_account_changes() -> DataFrame:
        visitors = Lookup(incoming.select(VISITOR).distinct(), [VISITOR])
        return _account_changes(
            visitors.join(existing.select(VISITOR, FACT_DAY, "user_id"), "left_semi"),
            sign_ins,
        )

    affected_days, accounts = run_concurrently(
        df.sparkSession,
        lambda: _find_affected_days(fact_table, incoming),
        find_account_changes,
    )
    is_unaffected = col(FACT_DAY).isNotNull() & ~col(FACT_DAY).isin(affected_days)

    def recompute_affected_days() -> DataFrame:
        events = materialize(
            merge_deliveries(
                facts_to_source_events(fact_table.read(affected_days)).unionByName(
                    incoming
                )
            ),
            "events",
        )
        context = _build_context_rows(
            events,
            existing.filter(is_unaffected),
            accounts.filter(col(FACT_DAY).isNull()),
        )
        facts = transform_per_visitor(
            events.unionByName(context, allowMissingColumns=True), fact_of_events
        )
        return fact_table.arrange(facts.filter(col("date_sk").isNotNull()))

    recomputed, (patched, stale_days) = run_concurrently(
        df.sparkSession,
        recompute_affected_days,
        lambda: _apply_account_changes(fact_table, accounts.filter(is_unaffected)),
    )
    merged = recomputed.unionByName(patched)
    fact_table.replace_partitions(
        merged, affected_days + stale_days, metadata, arranged=True, quiet=stale_days
    )


def merge_sign_ins(fact_table: VersionedTable, sign_ins: DataFrame) -> list[date]:
    """Set each row's user_id to its visitor's maximum across the fact table and `sign_ins`.

    Returns the day partitions that were rewritten.
    """
    accounts = _account_changes(
        fact_table.read(), sign_ins.filter(col("user_id").isNotNull())
    )
    patched, days = _apply_account_changes(
        fact_table, accounts.filter(col(FACT_DAY).isNotNull())
    )
    if days:
        fact_table.replace_partitions(patched, days, arranged=True, quiet=days)
    return days


def recompute_visitor_facts(
    fact_table: VersionedTable,
    visitors: Lookup,
    df: DataFrame,
    keys: AccountKeys,
    metadata: CommitMetadata | None = None,
) -> None:
    """Recompute the given visitors' facts from the full nested or flat source and rewrite changed partitions.

    Unlike a merge, this also propagates deletions from the source.
    """
    recomputed = materialize(
        build_fact(visitors.join(df, "left_semi"), keys), "derived"
    )
    existing = visitors.join(fact_table.read(), "left_semi")
    signed_rows = recomputed.withColumn("sign", lit(1)).unionByName(
        existing.withColumn("sign", lit(-1))
    )
    checksum_diffs = signed_rows.groupBy(FACT_DAY).agg(
        F.sum(row_hash(recomputed.columns) * col("sign")).alias("balance")
    )
    changed_days = distinct_days(checksum_diffs.filter(col("balance") != 0), FACT_DAY)
    unaffected = visitors.join(fact_table.read(changed_days), "left_anti")
    fact_table.replace_partitions(
        unaffected.unionByName(recomputed.filter(col(FACT_DAY).isin(changed_days))),
        changed_days,
        metadata,
    )


def _find_affected_days(fact_table: VersionedTable, incoming: DataFrame) -> list[date]:
    """Return the days that contain incoming rows or later events in the same sessions.

    An incoming row may change a stored event's session id, so that event's original session is included too.
    """
    min_ts_by_day = dict(
        incoming.groupBy(parse_day("details.event_date"))
        .agg(F.min(TIMESTAMP))
        .collect()
    )
    if not min_ts_by_day:
        return []
    join_keys = [VISITOR, TIMESTAMP]
    columns = [*SESSION, TIMESTAMP]
    matched = null_safe_join(
        fact_table.read(min_ts_by_day).select(*columns),
        incoming.select(*join_keys),
        join_keys,
        "left_semi",
    )
    earliest_changes = (
        incoming.select(*columns)
        .union(matched)
        .groupBy(*SESSION)
        .agg(F.min(TIMESTAMP).alias("start"))
    )
    candidates = (
        fact_table.read()
        .filter(col(TIMESTAMP) >= min(min_ts_by_day.values()))
        .select(*columns, FACT_DAY)
    )
    affected_events = (
        Lookup(earliest_changes, SESSION)
        .join(candidates)
        .filter(col(TIMESTAMP) >= col("start"))
    )
    return sorted({*min_ts_by_day, *distinct_days(affected_events, FACT_DAY)})


def _account_changes(existing: DataFrame, sign_ins: DataFrame) -> DataFrame:
    """Return the resolved account for each visitor and day with a stale user_id.

    Visitors in `sign_ins` with a known account also get a row with a null day. The window input is
    pre-aggregated to one row per visitor and day.
    """
    user_ids = (
        existing.select(VISITOR, FACT_DAY, "user_id")
        .unionByName(sign_ins, allowMissingColumns=True)
        .distinct()
    )
    visitor_days = user_ids.groupBy(VISITOR, FACT_DAY).agg(
        F.max("user_id").alias("user_id"), count("*").alias("user_ids")
    )
    visitor_days = visitor_days.withColumn(
        "account", F.max("user_id").over(Window.partitionBy(VISITOR))
    )
    is_stale = (col("user_ids") > 1) | ~col("user_id").eqNullSafe(col("account"))
    changes = visitor_days.filter(
        col("account").isNotNull() & (is_stale | col(FACT_DAY).isNull())
    )
    return materialize(changes.select(VISITOR, FACT_DAY, "account"), "accounts")


def _apply_account_changes(
    fact_table: VersionedTable, changes: DataFrame
) -> tuple[DataFrame, list[date]]:
    """Patch user_id in the partitions listed in `changes`. Return the rows, laid out for writing, and their days."""
    days = distinct_days(changes, FACT_DAY)
    accounts = Lookup(changes.select(VISITOR, "account").distinct(), [VISITOR])
    patched = accounts.join(fact_table.read(days), "left")
    patched = patched.withColumn("user_id", coalesce("account", "user_id")).drop(
        "account"
    )
    return patched if accounts.is_small else fact_table.arrange(patched), days


def _build_context_rows(
    events: DataFrame, unaffected_facts: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Build synthetic rows, without `details`, that supply traffic and accounts from unaffected days to `events`."""
    logged_traffic = unaffected_facts.filter(
        coalesce(*OWN_TRAFFIC_COLUMNS.values()).isNotNull()
    ).select(
        *SESSION,
        TIMESTAMP,
        *(
            col(logged_col).alias(name)
            for name, logged_col in OWN_TRAFFIC_COLUMNS.items()
        )
    )
    session_traffic = Lookup(events.select(*SESSION).distinct(), SESSION).join(
        logged_traffic, "left_semi"
    )
    sign_ins = accounts.select(
        VISITOR,
        lit(0).cast("long").alias(TIMESTAMP),
        col("account").alias("user_id_param"),
    )
    return materialize(
        session_traffic.unionByName(sign_ins, allowMissingColumns=True), "context"
    )
