"""Check that incremental updates to published tables match a full rebuild and rewrite only affected partitions."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from clickloom.functions.dates import DAY, HOUR
from clickloom.operators.companies import company_totals, with_current_plan
from clickloom.operators.fact import build_fact
from clickloom.operators.skew import Lookup
from clickloom.plans.fact_merge import merge_rows, merge_sign_ins
from clickloom.plans.maintenance import company_mart, restate_mart, upsert_companies
from clickloom.plans.purge import remove_visitors
from clickloom.quality.traffic import find_automated_visitors
from clickloom.schemas import FACT_DAY
from clickloom.sources.files import partition_value
from clickloom.sources.tables import Output, Version, VersionedTable
from tests.awkward import make_edge_case_tables
from tests.comparing import assert_rows
from tests.rows import event_facts, fact_row, raw_events, raw_row, table_of


def stored(df, partition_by: str | None = FACT_DAY) -> VersionedTable:
    table = Output(df.sparkSession).table("table", partition_by)
    table.overwrite(df)
    return table


def get_unchanged_partitions(
    table: VersionedTable, previous_version: Version
) -> list[str]:
    """Return the sorted values of partitions that have not been rewritten since `previous_version`."""
    return sorted(
        map(
            partition_value,
            set(previous_version.folders).intersection(table.current().folders),
        )
    )


def test_merge_rewrites_old_partitions_only_for_session_or_account_changes(spark):
    existing_rows = [
        raw_row("signs in", 0),
        raw_row(
            "stays", DAY, {"ga_session_id": 1, "source": "mail", "user_id": "kept"}
        ),
        raw_row("late", 2 * DAY + 5, {"ga_session_id": 1}),
    ]
    new_rows = [
        raw_row("signs in", 3 * DAY, {"user_id": "new"}),
        raw_row("stays", 3 * DAY, {"ga_session_id": 1}),
        raw_row("late", 2 * DAY, {"ga_session_id": 1, "source": "search"}),
    ]
    fact_table = stored(build_fact(raw_events(spark, *existing_rows)))
    previous_version = fact_table.current()
    for _ in range(2):
        merge_rows(fact_table, raw_events(spark, *new_rows))
        expected = [
            ("signs in", "new", None),
            ("stays", "kept", "mail"),
            ("late", None, "search"),
        ] * 2
        assert_rows(
            fact_table.read().select(
                "user_pseudo_id", "user_id", "traffic_source_source"
            ),
            *expected
        )
    assert get_unchanged_partitions(fact_table, previous_version) == ["2024-03-02"]


@pytest.mark.parametrize("visitor", ["unknown", "reader", None])
def test_merging_row_with_clock_skew_rewrites_only_its_partition(spark, visitor):
    existing_rows = [
        raw_row(name, day * DAY, {"ga_session_id": day})
        for day in range(3)
        for name in ("reader", None)
    ]
    fact_table = stored(build_fact(raw_events(spark, *existing_rows)))
    previous_version = fact_table.current()
    merge_rows(
        fact_table,
        raw_events(
            spark, raw_row(visitor, 2 * DAY, {"ga_session_id": 2}, event_timestamp=1)
        ),
    )
    assert get_unchanged_partitions(fact_table, previous_version) == [
        "2024-03-01",
        "2024-03-02",
    ]


def test_merge_recomputes_traffic_source_when_event_changes_session(spark):
    existing_rows = [
        raw_row("u", 0, {"ga_session_id": 1, "source": "mail"}),
        raw_row("u", DAY, {"ga_session_id": 1}),
    ]
    fact_table = stored(build_fact(raw_events(spark, *existing_rows)))
    merge_rows(fact_table, raw_events(spark, raw_row("u", 0, {"ga_session_id": 2})))
    assert_rows(
        fact_table.read().select("session_id", "traffic_source_source"),
        (2, "mail"),
        (1, None),
    )


def test_backfilling_missing_shard_matches_full_rebuild(spark):
    raw_df = raw_events(spark, *make_edge_case_tables(seed=2)["raw_events"])
    is_missing_shard = col("shard_day") == "20240304"
    fact_table = stored(build_fact(raw_df.filter(~is_missing_shard)))
    merge_rows(fact_table, raw_df.filter(is_missing_shard))
    assert_rows(fact_table.read(), *build_fact(raw_df).collect())


def test_merge_sign_ins_rewrites_only_partitions_with_stale_user_id(either_route):
    rows = [
        fact_row("u", 0),
        fact_row("u", DAY, user_id="b"),
        fact_row("v", 2 * DAY, user_id="z"),
    ]
    fact_table = stored(event_facts(either_route, *rows))
    sign_ins_df = table_of(
        either_route,
        "user_pseudo_id string, user_id string",
        ("u", "a"),
        ("v", "y"),
        ("w", "x"),
    )
    assert merge_sign_ins(fact_table, sign_ins_df) == [date(2024, 3, 1)]
    assert merge_sign_ins(fact_table, sign_ins_df) == []
    assert_rows(
        fact_table.read(),
        *event_facts(either_route, {**rows[0], "user_id": "b"}, *rows[1:]).collect()
    )


def test_restatement_rewrites_partitions_for_old_and_new_shard_versions(spark):
    raw_df = raw_events(
        spark,
        raw_row("u", 0),
        raw_row("u", DAY, shard_day="20240303"),
        raw_row("u", 3 * DAY),
    )
    mart = stored(company_mart(raw_df), "event_day")
    previous_version = mart.current()
    restate_mart(
        mart, raw_df, raw_events(spark, raw_row("v", 3 * DAY, shard_day="20240303"))
    )
    assert_rows(
        mart.read().select("event_day", "unique_users"),
        (date(2024, 3, 1), 1),
        (date(2024, 3, 4), 2),
    )
    assert get_unchanged_partitions(mart, previous_version) == ["2024-03-01"]


def test_batch_upsert_is_idempotent(spark):
    existing_rows = [
        fact_row("u", DAY, user_company=name, user_plan="gold")
        for name in ("Kept", "Updated")
    ]
    dimension = stored(company_totals(event_facts(spark, *existing_rows)), None)
    batch_df = raw_events(
        spark,
        *(
            raw_row(name, 0, {"company": name, "plan": "basic"})
            for name in ("Updated", "New")
        )
    )
    assert [upsert_companies(dimension, batch_df, "monday") for _ in range(2)] == [
        True,
        False,
    ]
    assert_rows(
        with_current_plan(dimension.read()).drop("first_seen", "last_seen"),
        ("Kept", "gold", 1, "kept"),
        ("Updated", "gold", 2, "updated"),
        ("New", "basic", 1, "inserted"),
    )


def test_infrequent_visitor_spanning_all_hours_of_day_is_not_flagged_as_automated(
    either_route,
):
    intervals = {"reader": 15 * DAY + HOUR, "crawler": HOUR}
    rows = [
        fact_row(visitor, 12 * HOUR + i * interval)
        for visitor, interval in intervals.items()
        for i in range(24)
    ]
    assert_rows(
        find_automated_visitors(event_facts(either_route, *rows)).rows, ["crawler"]
    )


def test_remove_visitors_rewrites_only_affected_partitions(either_route):
    rows = [
        fact_row("crawler", 0),
        fact_row(None, 0),
        fact_row("crawler", DAY),
        fact_row("reader", 2 * DAY),
    ]
    fact_table = stored(event_facts(either_route, *rows))
    previous_version = fact_table.current()
    remove_visitors(
        fact_table,
        Lookup(
            table_of(either_route, "user_pseudo_id string", ["crawler"]),
            ["user_pseudo_id"],
        ),
    )
    assert_rows(fact_table.read().select("user_pseudo_id"), [None], ["reader"])
    assert get_unchanged_partitions(fact_table, previous_version) == ["2024-03-03"]
