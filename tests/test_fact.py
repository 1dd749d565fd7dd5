"""Check the transformations from raw events to the fact table and marts against hand-computed results."""

from datetime import date

from clickloom.config import AccountKeys
from clickloom.functions.dates import DAY, HOUR
from clickloom.operators.companies import company_dimension, plan_periods
from clickloom.operators.events import event_params, pivot_events
from clickloom.operators.fact import build_fact, deduplicate_facts
from clickloom.operators.flatten import flatten_events
from clickloom.operators.marts import content_mart, main_mart
from clickloom.schemas import FLAT_EVENTS
from tests.comparing import assert_rows
from tests.rows import START, entry, event_facts, fact_row, raw_events, raw_row


def test_flatten_keeps_events_without_parameters(spark):
    rows = [
        raw_row("two", 0, {"a": "x", "b": 2}),
        raw_row("empty", 0, []),
        raw_row("null", 0, None),
    ]
    flat_df = flatten_events(
        raw_events(spark, *rows, raw_row("hole", 0, [None], geo={"city": "Springs"}))
    )
    assert flat_df.columns == FLAT_EVENTS.names
    assert_rows(
        flat_df.select(
            "user_pseudo_id",
            "geo_city",
            "event_params_key",
            "event_params_value_int_value",
        ),
        ("two", None, "a", None),
        ("two", None, "b", 2),
        ("empty", None, None, None),
        ("null", None, None, None),
        ("hole", "Springs", None, None),
    )


def test_pivot_selects_max_value_for_nested_and_flat_input(spark):
    raw_df = raw_events(
        spark,
        raw_row(
            "repeated key",
            0,
            [entry("source", "a"), entry("source", "c"), None, entry("source", "b")],
        ),
        raw_row("wrong type", 0, {"source": 7, "ga_session_id": "n/a"}),
        raw_row(
            "number and text",
            0,
            [entry("ga_session_id", 5), entry("ga_session_id", "10")],
        ),
        raw_row("delivered twice", 0, {"source": "mail"}, geo=None),
        raw_row(
            "delivered twice", 0, {"ga_session_id": 1}, geo={}, shard_day="20240305"
        ),
        raw_row("other value", 0, {"source": "a"}, event_value_in_usd=0.0),
        raw_row("other value", 0, {"source": "b"}),
    )
    for input_df in (raw_df, flatten_events(raw_df)):
        assert_rows(
            pivot_events(input_df, event_params()).select(
                "user_pseudo_id", "source", "session_id"
            ),
            ("repeated key", "c", None),
            ("wrong type", None, None),
            ("number and text", None, 10),
            ("delivered twice", "mail", 1),
            ("other value", "a", None),
            ("other value", "b", None),
        )


def test_pivot_preserves_event_values(spark):
    values = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, float("inf"), None]
    events_df = pivot_events(
        raw_events(
            spark, *(raw_row("u", 0, event_value_in_usd=value) for value in values * 2)
        )
    )
    assert sorted(
        repr(row.event_value_in_usd) for row in events_df.collect()
    ) == sorted(map(repr, values))


def test_traffic_fields_are_forward_filled_independently_within_session(either_route):
    # (visitor, session, hour, input source, input medium, expected source, expected medium)
    timeline = [
        ("u", 1, 0, None, None, None, None),
        ("u", 1, 1, "a", "x", "a", "x"),
        ("u", 1, 2, "", None, "", "x"),
        ("u", 1, 30, None, None, "", "x"),
        ("u", 2, 31, None, None, None, None),
        ("u", None, 32, "b", None, "b", None),
        ("u", None, 33, None, None, "b", None),
        (None, 1, 5, "c", None, "c", None),
        (None, 1, 5, None, None, "d", None),
        (None, 1, 5, "d", None, "d", None),
    ]
    rows = [
        raw_row(
            visitor,
            hour * HOUR,
            {"ga_session_id": session, "source": source, "medium": medium},
            event_name=str(i),
        )
        for i, (visitor, session, hour, source, medium, _, _) in enumerate(timeline)
    ]
    facts_df = build_fact(raw_events(either_route, *reversed(rows)))
    filled_df = facts_df.select(
        "event_name", "traffic_source_source", "traffic_source_medium"
    )
    assert_rows(filled_df, *((str(i), *event[-2:]) for i, event in enumerate(timeline)))


def test_max_user_id_is_propagated_to_all_visitor_events(either_route):
    sign_ins = [
        ("u", None),
        ("u", "y"),
        ("u", "x"),
        ("never", None),
        (None, "z"),
        (None, None),
    ]
    rows = [
        raw_row(visitor, day * DAY, {"member": account})
        for day, (visitor, account) in enumerate(sign_ins)
    ]
    invalid_date_row = raw_row(
        "never", 0, {"member": "quarantined"}, event_date="20240230"
    )
    facts_df = build_fact(
        raw_events(either_route, *rows, invalid_date_row), AccountKeys(user_id="member")
    )
    assert_rows(
        facts_df.select("user_pseudo_id", "user_id"),
        *[("u", "y")] * 3,
        ("never", None),
        *[(None, "z")] * 2
    )


def test_main_mart_counts_duplicate_events_but_not_null_visitors(spark):
    facts_df = event_facts(
        spark,
        *[fact_row("u", 0)] * 2,
        fact_row(None, 1, "session_start"),
        fact_row(None, DAY)
    )
    assert_rows(
        main_mart(facts_df).select("event_count", "unique_users", "session_starts"),
        (3, 1, 1),
        (1, 0, 0),
    )


def test_content_mart_applies_same_day_visitor_attributes_to_page_views(either_route):
    facts_df = event_facts(
        either_route,
        fact_row("u", 0),
        fact_row("u", 1, user_company="Aaa", is_pro_user_flag="true"),
        fact_row("u", 2, "click", user_company="Acme", is_pro_user_flag="false"),
        fact_row("u", DAY),
        fact_row(None, 0, user_company="Zed"),
        fact_row(None, 0),
    )
    first_day = date(2024, 3, 1)
    second_day = date(2024, 3, 2)
    assert_rows(
        content_mart(facts_df).drop("page_sk", "traffic_sk", "sk_geo"),
        (first_day, "Acme", "true", 2, 1),
        (first_day, "Zed", "false", 1, 0),
        (first_day, "N/A", "false", 1, 0),
        (second_day, "N/A", "false", 1, 1),
    )


def test_current_plan_comes_from_latest_event_even_if_null(spark):
    plans = [("Lapsed", 0, "gold"), ("Lapsed", 1, None), (None, 0, "a")]
    plans += [("Tied", 0, "z"), ("Tied", 1, None), ("Tied", 1, "b")]
    df = event_facts(
        spark,
        *(
            fact_row("u", offset, user_company=name, user_plan=plan)
            for name, offset, plan in plans
        )
    )
    companies_df = company_dimension(df).select(
        "user_company", "current_plan", "lifetime_events", "account_tier"
    )
    assert_rows(companies_df, ("Lapsed", None, 2, None), ("Tied", "b", 3, None))


def test_reverting_to_previous_plan_starts_new_period(spark):
    plans = {0: "basic", 4: "basic", 5: "gold", 6: None, 7: "basic"}
    rows = [
        fact_row("u", day * DAY, user_company="Acme", user_plan=plan)
        for day, plan in plans.items()
    ]
    assert_rows(
        plan_periods(event_facts(spark, *rows)).drop("user_company"),
        (1, "basic", date(2024, 3, 1), date(2024, 3, 6), False, 2),
        (2, "gold", date(2024, 3, 6), date(2024, 3, 8), False, 1),
        (3, "basic", date(2024, 3, 8), None, True, 1),
    )


def test_deduplication_is_idempotent(spark):
    duplicates = [fact_row("u", 0, user_id=account) for account in (None, "b", "a")]
    deduplicated_df = deduplicate_facts(
        event_facts(spark, *duplicates, fact_row("u", 0, geo_city="Springs"))
    )
    for facts_df in (deduplicated_df, deduplicate_facts(deduplicated_df)):
        assert_rows(
            facts_df.select("event_timestamp", "user_id", "copies"),
            (START, "b", 3),
            (START, None, 1),
        )
