"""Check report rows and schemas against hand-computed results for each rule's boundary cases."""

from datetime import date

import pytest

from clickloom.catalog import discover_jobs
from clickloom.functions.dates import DAY, HOUR, MINUTE
from tests.comparing import assert_rows
from tests.rows import START, to_utc_datetime, fact_row, raw_row, write_inputs

FRIDAY = date(2024, 3, 1)
SATURDAY = date(2024, 3, 2)
MONDAY_BEFORE = date(2024, 2, 26)
MONDAY_AFTER = date(2024, 3, 4)


def view(
    visitor: str | None, offset_micros: int, page_url: str | None, **columns
) -> dict:
    return fact_row(visitor, offset_micros, page_url_clean=page_url, **columns)


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a job on the given tables and asserts its output column names and types."""

    def run_job(job_name: str, expected_schema: str, **tables):
        result_df = discover_jobs()[job_name](spark, write_inputs(tmp_path, **tables))
        assert ", ".join(map(" ".join, result_df.dtypes)) == expected_schema
        return result_df

    return run_job


def test_attribution_lookback_includes_720_hour_boundary(run):
    touches = {
        -720 * HOUR - 1: "too old",
        -720 * HOUR: "oldest",
        -1: "(direct)",
        -2: "",
        1: "too late",
    }
    facts = [
        fact_row("u", offset, traffic_source_source=source)
        for offset, source in touches.items()
    ]
    facts += [
        fact_row(visitor, 0, "purchase", event_value_in_usd=value)
        for visitor, value in zip("uuv", [5.0, 9.0, None])
    ]
    schema = "user_pseudo_id string, event_timestamp bigint, value_usd double, first_source string, last_source string"
    result_df = run(
        "purchase_attribution", f"{schema}, sources bigint", event_facts=facts
    )
    assert_rows(
        result_df,
        ("u", START, 9.0, "oldest", "", 2),
        ("v", START, None, "(direct)", "(direct)", 0),
    )


def test_funnel_steps_may_share_a_timestamp_but_not_be_skipped(run):
    steps = "page_view", "paywall_view", "begin_checkout", "purchase"
    offsets = {
        "at once": (0, 0, 0, 0),
        "checkout too early": (0, 2, 1, 3),
        "paywall too early": (1, 0, 2, 3),
    }
    facts = [
        fact_row(visitor, offset, step)
        for visitor in offsets
        for offset, step in zip(offsets[visitor], steps)
    ]
    schema = "entry_day date, viewed bigint, saw_paywall bigint, began_checkout bigint, purchased bigint"
    assert_rows(
        run("subscription_funnel", schema, event_facts=facts), (FRIDAY, 3, 2, 1, 1)
    )


def test_peak_hour_window_excludes_one_hour_boundary(run):
    last_offsets = {"within": HOUR - 1, "beyond": HOUR}
    facts = [
        fact_row(visitor, offset)
        for visitor in last_offsets
        for offset in [0, *range(99), last_offsets[visitor]]
    ]
    schema = "user_pseudo_id string, moments bigint, peak_hour bigint, clock_hours int, flagged boolean"
    result_df = run("automated_visitor_scan", schema, event_facts=facts)
    assert_rows(result_df, ("within", 100, 100, 1, True), ("beyond", 100, 99, 2, False))


def test_session_summary_breaks_timestamp_ties_by_max_url(run):
    visits = [(0, "/a?x"), (0, "/b"), (5, "/c?y")]
    raw = [
        raw_row("u", offset, {"ga_session_id": " +1 ", "page_location": url})
        for offset, url in visits
    ]
    raw += [
        raw_row("u", 9, {"ga_session_id": 1, "source": "mail"}, event_name=None),
        raw_row("u", 10),
    ]
    schema = (
        "user_pseudo_id string, session_id bigint, first_timestamp bigint, last_timestamp bigint, events bigint,"
        " pageviews bigint, landing_page string, exit_page string, source string"
    )
    assert_rows(
        run("session_summary", schema, raw_events=raw),
        ("u", 1, START, START + 9, 3, 2, "/b", "/c", "mail"),
    )


def test_channel_performance_deduplicates_purchases_and_excludes_refunds(run):
    facts = [
        fact_row("u", 0, "purchase", event_value_in_usd=9.0, user_id=account)
        for account in ("a", None)
    ]
    facts += [fact_row(None, 1, "refund", event_value_in_usd=-9.0)]
    schema = (
        "event_day date, source string, medium string, campaign string, session_starts bigint, pageviews bigint,"
        " purchases bigint, visitors bigint, revenue_usd double, conversion_rate double"
    )
    result_df = run("channel_performance", schema, event_facts=facts)
    assert_rows(
        result_df, (FRIDAY, "(direct)", "(none)", "(not set)", 0, 0, 1, 1, 9.0, None)
    )


def test_retention_weeks_start_on_monday(run):
    facts = [
        fact_row("u", 2 * DAY),
        fact_row("u", 3 * DAY),
        fact_row("v", 0),
        fact_row(None, 3 * DAY),
    ]
    schema = "cohort_week date, weeks_later int, visitors bigint, cohort_size bigint, retention double"
    result_df = run("weekly_retention", schema, event_facts=facts)
    assert_rows(result_df, (MONDAY_BEFORE, 0, 2, 2, 1.0), (MONDAY_BEFORE, 1, 1, 2, 0.5))


def test_rolling_7_day_window_excludes_visitor_on_day_8(run):
    facts = [fact_row("u", 0), *(fact_row(None, day * DAY) for day in (6, 7, 28))]
    schema = "event_day date, visitors_1d bigint, visitors_7d bigint, visitors_28d bigint, new_visitors bigint"
    expected_counts = {
        1: (1, 1, 1, 1),
        7: (0, 1, 1, 0),
        8: (0, 0, 1, 0),
        29: (0, 0, 0, 0),
    }
    result_df = run("rolling_active_visitors", schema, event_facts=facts)
    assert_rows(
        result_df,
        *((date(2024, 3, day), *expected_counts[day]) for day in expected_counts),
    )


def test_hourly_traffic_uses_site_timezone(run):
    facts = [fact_row("u", 15 * HOUR - 1), fact_row(None, 15 * HOUR)]
    schema = "platform string, weekday int, local_hour int, pageviews bigint, readers bigint, share double"
    result_df = run("hourly_traffic_profile", schema, event_facts=facts)
    assert_rows(result_df, (None, 5, 23, 1, 1, 0.5), (None, 6, 0, 1, 0, 0.5))


def test_geo_rollup_counts_distinct_readers_at_each_level(run):
    facts = [
        fact_row("u", 0, geo_continent="c", geo_region="r", geo_city=city)
        for city in "xy"
    ]
    schema = "level int, continent string, country string, region string, city string, pageviews bigint, readers bigint"
    subtotals = [
        (level, *["c", "N/A", "r"][:level], *[None] * (4 - level), 2, 1)
        for level in range(4)
    ]
    assert_rows(
        run("geo_rollup", schema, event_facts=facts),
        *subtotals,
        *((4, "c", "N/A", "r", city, 1, 1) for city in "xy"),
    )


def test_reader_profile_ignores_rows_with_null_visitor(run):
    facts = [
        fact_row(visitor, 0, user_id="a", user_company=name, user_plan="gold")
        for visitor, name in zip("uv", "AB")
    ]
    facts += [
        fact_row("u", DAY, "login", user_id="a", user_plan="basic"),
        fact_row(None, 2 * DAY, user_id="a"),
    ]
    schema = (
        "user_id string, visitors bigint, first_seen date, last_seen date, active_days bigint, pageviews bigint,"
        " user_company string, user_plan string"
    )
    assert_rows(
        run("reader_profile", schema, event_facts=facts),
        ("a", 2, FRIDAY, SATURDAY, 2, 2, "B", "basic"),
    )


def test_conversion_requires_strictly_earlier_free_tier_event(run):
    flags = [
        ("u", 0, "false"),
        ("u", 1, "True"),
        ("u", 2, "true"),
        ("tie", 0, "false"),
        ("tie", 0, "true"),
    ]
    facts = [
        view(visitor, offset, f"/{offset}", is_pro_user_flag=flag)
        for visitor, offset, flag in flags
    ]
    schema = "user_pseudo_id string, first_free_at bigint, converted_at bigint, pageviews_before bigint, last_page string"
    assert_rows(
        run("pro_conversions", schema, event_facts=facts),
        ("u", START, START + 2, 2, "/1"),
    )


def test_growth_compares_with_previous_calendar_week(run):
    facts = [fact_row("u", day * DAY, user_company="A") for day in (0, 3, 17)] + [
        fact_row("u", 3 * DAY, user_id="a")
    ]
    schema = (
        "user_company string, week_start date, pageviews bigint, accounts bigint,"
        " previous_pageviews bigint, growth double"
    )
    weeks = [
        (MONDAY_BEFORE, 1, 0, 0, None),
        (MONDAY_AFTER, 2, 1, 1, 2.0),
        (date(2024, 3, 18), 1, 0, 0, None),
    ]
    assert_rows(
        run("company_weekly_usage", schema, event_facts=facts),
        *(("A", *week) for week in weeks),
    )


def test_account_becomes_dormant_at_14_idle_days(run):
    facts = [
        fact_row("u", day * DAY, user_company=name)
        for day, name in ((0, " IDLE"), (1, "Busy"), (14, None))
    ]
    sheet = [
        {"sheet_row": row, "company": name, "account_tier": " a "}
        for row, name in enumerate(["Idle", "Busy", "New"])
    ]
    schema = "company_key string, account_tier string, account_manager string, last_seen date, idle_days int"
    result_df = run("dormant_accounts", schema, event_facts=facts, company_sheet=sheet)
    assert_rows(
        result_df, ("idle", "a", None, FRIDAY, 14), ("new", "a", None, None, None)
    )


def test_top_pages_limits_to_ten_and_breaks_ties_by_url(run):
    facts = [view("u", 0, page) for page in ["", *"abcdefghij", None]] + [
        view(None, 0, "j", page_sk=2)
    ]
    schema = "event_day date, position int, page_url_clean string, pageviews bigint, readers bigint, page_keys bigint"
    tied_rows = [
        (FRIDAY, position, page, 1, 1, 1)
        for position, page in enumerate(["", *"abcdefgh"], 2)
    ]
    assert_rows(
        run("top_pages_daily", schema, event_facts=facts),
        (FRIDAY, 1, "j", 2, 1, 2),
        *tied_rows,
    )


def test_page_transition_gap_includes_30_minute_boundary(run):
    facts = [
        view("u", offset, page)
        for offset, page in zip([0, 30 * MINUTE, 30 * MINUTE, HOUR + 1], "abac")
    ]
    schema = "from_page string, to_page string, transitions bigint, visitors bigint, share double"
    assert_rows(
        run("page_transitions", schema, event_facts=facts),
        ("a", "a", 1, 1, 0.5),
        ("a", "b", 1, 1, 0.5),
    )


def test_traffic_dimension_defaults_null_source_but_preserves_empty_string(run):
    facts = [
        fact_row("u", day * DAY, traffic_source_source=name)
        for day, name in ((0, None), (1, "(direct)"), (0, ""))
    ]
    schema = "traffic_sk bigint, source string, medium string, campaign string, first_seen date, last_seen date"
    assert_rows(
        run("traffic_dimension", f"{schema}, event_count bigint", event_facts=facts),
        (1, "(direct)", "(none)", "(not set)", FRIDAY, SATURDAY, 2),
        (1, "", "(none)", "(not set)", FRIDAY, FRIDAY, 1),
    )


def test_null_event_name_is_grouped_with_unknown(run):
    facts = [
        fact_row("u", 0, None),
        fact_row("u", DAY, "Unknown"),
        fact_row("u", DAY, "Unknown"),
    ]
    schema = "event_sk bigint, event_name string, first_seen date, last_seen date, active_days bigint, event_count bigint"
    assert_rows(
        run("event_dimension", schema, event_facts=facts),
        (1, "Unknown", FRIDAY, SATURDAY, 2, 3),
    )


def test_arrival_lag_may_be_negative_or_null(run):
    raw = [
        raw_row("u", i, event_date=day)
        for i, day in enumerate(["20240228", "20240228", "20240302", "20240230"])
    ]
    schema = "shard_day string, lag_days int, row_count bigint, share double"
    result_df = run(
        "late_arrival_profile",
        f"{schema}, earliest_utc timestamp_ntz, latest_utc timestamp_ntz",
        raw_events=raw,
    )
    lags = [
        (2, 2, 0.5, to_utc_datetime(0), to_utc_datetime(1)),
        (-1, 1, 0.25, to_utc_datetime(2), to_utc_datetime(2)),
        (None, 1, 0.25, to_utc_datetime(3), to_utc_datetime(3)),
    ]
    assert_rows(result_df, *(("20240301", *lag) for lag in lags))
