"""Check approximate aggregations against exact results."""

from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, date_add, lit

from clickloom.reports.estimates import (
    HEAVY_HITTER_SHARE,
    daily_reach_sketches,
    find_heavy_hitter_urls,
    reach_by_period,
    source_overlap,
)

on_both_tables = pytest.mark.parametrize("tables", ["sf0.1", "awkward"])


def max_param_sql(key: str, field: str) -> str:
    return f"list_max([p.value.{field} FOR p IN event_params IF p.key = '{key}'])"


def assert_close(errors_and_sizes: list[tuple[int, int]]) -> None:
    """Assert that all errors are within max(15% of size, 5) and at least 95% are within max(5% of size, 2)."""
    assert all(abs(error) <= max(0.15 * size, 5) for error, size in errors_and_sizes)
    assert sum(
        abs(error) <= max(0.05 * size, 2) for error, size in errors_and_sizes
    ) >= 0.95 * len(errors_and_sizes)


@on_both_tables
@pytest.mark.parametrize("job", ["approx_daily_users"])
def test_daily_users(result, db):
    exact = db.sql("""
        SELECT (event_date_parsed, event_sk, traffic_sk), count(*), count(*) FILTER (event_name = 'session_start'),
            count(DISTINCT user_pseudo_id)
        FROM event_facts GROUP BY ALL""").fetchall()
    actual = result.by("event_day", "event_sk", "traffic_sk")
    assert {
        key: (row.event_count, row.session_starts) for key, row in actual.items()
    } == {key: (events, starts) for key, events, starts, _ in exact}
    assert_close(
        [(actual[key].approx_users - users, users) for key, *_, users in exact]
    )
    assert all(actual[key].approx_users == 0 for key, *_, users in exact if users == 0)


@on_both_tables
@pytest.mark.parametrize("job", ["approx_reach_rollup"])
def test_reach(result, db):
    exact = db.sql("""
        SELECT (host, period, start::DATE), count(*), count(DISTINCT user_pseudo_id)
        FROM (
            SELECT *, unnest(['day', 'week', 'month', 'all']) AS period,
                unnest([day, date_trunc('week', day), date_trunc('month', day), first_day]) AS start
            FROM (
                SELECT user_pseudo_id, ifnull(hostname, 'N/A') AS host, event_date_parsed AS day,
                    min(day) OVER (PARTITION BY host) AS first_day
                FROM event_facts WHERE event_name = 'page_view'))
        GROUP BY ALL""").fetchall()
    actual = result.by("hostname", "period", "period_start")
    assert {key: row.pageviews for key, row in actual.items()} == {
        key: views for key, views, _ in exact
    }
    assert_close(
        [(actual[key].approx_readers - readers, readers) for key, _, readers in exact]
    )


@on_both_tables
@pytest.mark.parametrize("job", ["approx_audience_overlap"])
def test_audience_overlap(result, db):
    audiences = defaultdict(set)
    query = "SELECT ifnull(traffic_source_source, '(direct)'), user_pseudo_id v FROM event_facts WHERE v IS NOT NULL"
    for source, visitor in db.sql(query).fetchall():
        audiences[source].add(visitor)
    actual = result.by("source_a", "source_b")
    assert actual.keys() == set(combinations(sorted(audiences), 2))
    exact = [
        (row, len(audiences[a] | audiences[b]), len(audiences[a] & audiences[b]))
        for (a, b), row in actual.items()
    ]
    assert_close([(row.approx_union - union, union) for row, union, _ in exact])
    assert_close(
        [
            (row.approx_shared - intersection, union)
            for row, union, intersection in exact
        ]
    )
    assert all(0 <= row.approx_shared <= row.approx_union for row in result.rows)


@on_both_tables
@pytest.mark.parametrize("job", ["approx_heavy_urls"])
def test_heavy_hitter_urls(result, db):
    url = max_param_sql("page_location", "string_value")
    query = f"SELECT {url} url, count(*) FROM raw_events WHERE event_name = 'page_view' AND url NOTNULL GROUP BY ALL"
    exact = dict(db.sql(query).fetchall())
    total = sum(exact.values())
    actual = result.by("url")
    assert {
        url for url, views in exact.items() if views >= HEAVY_HITTER_SHARE * total
    } <= actual.keys()
    for url, row in actual.items():
        assert row.total_views == total
        assert (
            exact[url]
            >= HEAVY_HITTER_SHARE / 2 * total
            >= abs(row.approx_views - exact[url])
        )


@on_both_tables
@pytest.mark.parametrize("job", ["approx_engagement_quantiles"])
def test_engagement_quantiles(result, db):
    query = f"SELECT *, {max_param_sql('engagement_time_msec', 'int_value')} AS msec FROM raw_events WHERE msec NOTNULL"
    exact = dict(
        db.sql(
            f"SELECT (shard_day, platform), list(msec) FROM ({query}) GROUP BY ALL"
        ).fetchall()
    )
    actual = result.by("shard_day", "platform")
    assert actual.keys() == exact.keys()
    for key, durations in exact.items():
        row = actual[key]
        assert (row.row_count, row.max_msec) == (len(durations), max(durations))
        for quantile, value in (
            (0.5, row.p50_msec),
            (0.9, row.p90_msec),
            (0.99, row.p99_msec),
        ):
            assert value in durations
            assert sum(duration <= value for duration in durations) >= (
                quantile - 0.005
            ) * len(durations)
            assert sum(duration < value for duration in durations) <= (
                quantile + 0.005
            ) * len(durations)


def test_reach_and_overlap_when_cardinality_exceeds_sketch_size(spark):
    """Check estimates for two day/source groups of 200,000 visitors each, with 50% overlap."""
    group_index = (col("id") >= 200_000).cast("int")
    facts_df = spark.range(400_000).select(
        (col("id") - group_index * 100_000).cast("string").alias("user_pseudo_id"),
        date_add(lit("2024-03-04").cast("date"), group_index).alias(
            "event_date_parsed"
        ),
        *(
            group_index.cast("string").alias(f"traffic_source_{field}")
            for field in ("source", "medium", "name")
        ),
        lit("page_view").alias("event_name"),
        lit("news.example").alias("hostname"),
    )
    for row in reach_by_period(daily_reach_sketches(facts_df)).collect():
        assert row.approx_readers == pytest.approx(
            200_000 if row.period == "day" else 300_000, rel=0.05
        )
    (overlap,) = source_overlap(facts_df).collect()
    assert (overlap.approx_union, overlap.approx_shared) == pytest.approx(
        (300_000, 100_000), abs=15_000
    )


def test_heavy_hitter_urls_when_cardinality_exceeds_sketch_size(spark, monkeypatch):
    """Check that a URL with 0.2% of page views is detected when every other URL appears only once."""
    monkeypatch.setattr("clickloom.reports.estimates.MERGE_GROUPS", 6)
    url_expr = "if(id % 1000 < 2, 'notable', string(id))"
    value = f"named_struct('string_value', {url_expr}, 'int_value', 0L)"
    raw_df = spark.range(200_000, numPartitions=40).selectExpr(
        "'page_view' AS event_name",
        f"array(named_struct('key', 'page_location', 'value', {value})) AS event_params",
    )
    (row,) = find_heavy_hitter_urls(raw_df).collect()
    assert (row.url, row.total_views) == ("notable", 200_000)
    assert 400 <= row.approx_views <= 600
