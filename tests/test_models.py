"""Test graph algorithms against brute-force references and ML models on held-out data."""

from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, crc32, date_sub, lit, when

from clickloom.config import CHAIN_GROUP_STATES
from clickloom.models.anonymous import estimate_anonymous
from clickloom.models.visitors import (
    BEHAVIOUR_COLUMNS,
    is_held_out,
    return_scores,
    subscriber_scores,
)
from clickloom.operators.chains import linked_visits, solve_chain
from clickloom.operators.events import has_valid_date
from clickloom.operators.fact import get_date_bounds
from clickloom.operators.graphs import connected_components
from clickloom.quality.traffic import find_automated_visitors
from clickloom.sources.readers import read_input
from tests.comparing import assert_rows
from tests.rows import event_facts, fact_row

parametrize_datasets = pytest.mark.parametrize("tables", ["sf0.1", "awkward"])

IDENTIFIED_PAGE_VIEWS = "event_facts WHERE event_name = 'page_view' AND user_pseudo_id NOTNULL AND page_url_clean NOTNULL"


def area_under_curve(rows: list, label: str) -> float:
    """Return the held-out ROC AUC: the probability that a positive outscores a negative, with ties counting half."""
    positives, negatives = (
        np.array([row.score for row in rows if row.held_out and row[label] is value])
        for value in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


@parametrize_datasets
@pytest.mark.parametrize("job", ["identity_graph"])
def test_identity_graph_matches_breadth_first_search(result, db):
    neighbours = defaultdict(set)
    accounts_sql = "list_append([p.value.string_value FOR p IN event_params IF p.key = 'user_id'], user_id)"
    rows = db.sql(
        f"SELECT DISTINCT user_pseudo_id, {accounts_sql} FROM raw_events WHERE user_pseudo_id NOTNULL"
    ).fetchall()
    for visitor, accounts in rows:
        for account in filter(None, accounts):
            neighbours["visitor", visitor].add(("account", account))
            neighbours["account", account].add(("visitor", visitor))

    actual = result.by("user_pseudo_id")
    assert actual.keys() == {visitor for visitor, _ in rows}
    for visitor, row in actual.items():
        component, frontier = set(), {("visitor", visitor)}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - component
        visitors = [name for kind, name in component if kind == "visitor"]
        assert row[1:] == (min(visitors), len(visitors), len(component) - len(visitors))


def test_connected_components_handles_long_paths_and_high_degree_hub(spark):
    edges = spark.range(-1_000, 400).selectExpr(
        "string(id) AS a", "string(if(id < 0, -1, id + 2)) AS b"
    )
    members = (
        connected_components(edges)
        .groupBy("component")
        .agg(collect_set(col("node").cast("int")))
        .collect()
    )
    expected = [range(-1_000, 0), range(0, 402, 2), range(1, 402, 2)]
    assert sorted(sorted(nodes) for _, nodes in members) == list(map(list, expected))


@parametrize_datasets
@pytest.mark.parametrize("job", ["page_importance"])
def test_page_importance_matches_exact_pagerank(result, db):
    views = db.sql(
        f"SELECT DISTINCT user_pseudo_id, event_timestamp, page_url_clean FROM {IDENTIFIED_PAGE_VIEWS}"
    ).fetchall()
    index = {page: i for i, page in enumerate({page for *_, page in views})}
    weights = np.zeros((len(index), len(index)))
    for (visitor, ts, page), (next_visitor, next_ts, next_page) in pairwise(
        sorted(views)
    ):
        weights[index[page], index[next_page]] += (
            visitor == next_visitor and page != next_page and next_ts - ts <= 1800e6
        )
    out_weights = weights.sum(axis=1, keepdims=True)
    transitions = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / len(index)
    )
    scores = np.linalg.solve(
        np.eye(len(index)) - 0.85 * transitions.T,
        np.full(len(index), 0.15 / len(index)),
    )

    actual = result.by("page_url_clean")
    assert actual.keys() == index.keys()
    assert [actual[page].score for page in index] == pytest.approx(
        scores.tolist(), rel=2e-7
    )
    assert [actual[page].in_weight for page in index] == weights.sum(axis=0).tolist()


@parametrize_datasets
@pytest.mark.parametrize("job", ["markov_attribution"])
def test_removal_effects_match_solving_one_chain_per_source(result, db):
    paths = db.sql("""
        SELECT list(source ORDER BY event_timestamp, source), bool_or(bought_at NOTNULL)
        FROM (
            SELECT DISTINCT user_pseudo_id, event_timestamp, ifnull(traffic_source_source, '(direct)') AS source,
                min(event_timestamp) FILTER (event_name = 'purchase') OVER (PARTITION BY user_pseudo_id) AS bought_at
            FROM event_facts WHERE user_pseudo_id NOTNULL
            QUALIFY event_name = 'session_start' AND (bought_at ISNULL OR event_timestamp <= bought_at))
        GROUP BY user_pseudo_id""").fetchall()
    touches = Counter(source for sources, _ in paths for source in sources)
    start, conversion, no_conversion = range(3)
    index = {source: i for i, source in enumerate(touches, 3)}
    transition_counts = np.zeros((len(index) + 3, len(index) + 3))
    for sources, converted in paths:
        for transition in pairwise(
            [
                start,
                *map(index.get, sources),
                conversion if converted else no_conversion,
            ]
        ):
            transition_counts[transition] += 1

    def conversion_prob_without(state: int) -> float:
        transitions = transition_counts / np.maximum(
            transition_counts.sum(axis=1, keepdims=True), 1
        )
        transitions[state] = 0
        return np.linalg.inv(np.eye(len(transitions)) - transitions)[start, conversion]

    base_prob = conversion_prob_without(no_conversion)
    actual = result.by("source")
    assert actual.keys() == touches.keys()
    for source, row in actual.items():
        prob_without = conversion_prob_without(index[source])
        assert row[1:] == pytest.approx(
            (touches[source], base_prob, prob_without, 1 - prob_without / base_prob),
            abs=1e-9,
        )


def test_solves_chain_too_large_for_dense_matrix(spark):
    """The hub transitions uniformly to the spokes; each returns with probability 1/2 and converts with 1/4."""
    num_spokes = 50_000
    states = spark.range(num_spokes).selectExpr("string(id) AS state")
    stack_expr = f"stack(3, '-1', state, 1 / {num_spokes}, state, '-1', 1 / 2, state, NULL, 1 / 4)"
    transitions = states.selectExpr(f"{stack_expr} AS (origin, target, chance)")
    solution = (
        solve_chain(transitions)
        .groupBy(F.round("visits", 10), F.round("wins", 10))
        .count()
    )
    assert_rows(solution, (2.0, 0.5, 1), (1 + 1 / num_spokes, 0.5, num_spokes))


def build_markov_chain(spark, probs: np.ndarray):
    """Return a transitions DataFrame and a function giving the expected visits for (origin, target) state names.

    The last state of the transition matrix is the conversion state, named None.
    """
    names = [*map(str, range(len(probs) - 1)), None]
    transitions = [
        (names[origin], names[target], float(probs[origin, target]))
        for origin, target in np.argwhere(probs)
    ]
    visits = np.linalg.inv(np.eye(len(probs)) - probs)
    transitions_df = spark.createDataFrame(
        transitions, "origin string, target string, chance double"
    )
    return transitions_df, lambda origin, target: visits[int(origin), int(target or -1)]


def test_linked_visits_stays_sparse_for_large_ring(spark):
    """Ring states all reach each other without a hub, so powers of the transition matrix would be dense."""
    ring = np.arange(2, 2_002)
    rng = np.random.default_rng(0)
    probs = np.zeros((len(ring) + 3, len(ring) + 3))
    probs[ring, np.roll(ring, 1)], probs[ring, np.roll(ring, -1)] = 0.5, 0.4
    probs[ring, ring % 2], probs[ring, -1] = rng.uniform(0, 0.05, (2, len(ring)))
    probs[:2, ring] = 0.9 / len(ring)
    transitions, expected = build_markov_chain(spark, probs)

    actual = {
        (origin, target): visits
        for origin, target, visits in linked_visits(transitions).collect()
    }
    pairs = [
        (str(state), end)
        for state in range(len(ring) + 2)
        for end in (str(state), None)
    ]
    assert [actual[pair] for pair in pairs] == pytest.approx(
        [expected(*pair) for pair in pairs], rel=1e-10
    )
    assert len(actual) < 25 * len(ring)


def test_solves_random_chain_with_small_group_size(spark):
    rng = np.random.default_rng(1)
    weights = rng.random((25, 25)) * (rng.random((25, 25)) < 0.15)
    weights[[0, -1]] = 0
    weights[1, 0] = 1
    transitions, expected = build_markov_chain(
        spark, weights / (weights.sum(axis=1, keepdims=True) + 0.05)
    )
    spark.conf.set(CHAIN_GROUP_STATES.name, "6")

    solution = solve_chain(transitions).collect()
    assert len(solution) == 24
    for state, visits, conversion_prob in solution:
        assert (visits, conversion_prob) == pytest.approx(
            (expected(state, state), expected(state, None)), abs=1e-12
        )


@parametrize_datasets
@pytest.mark.parametrize("job", ["pro_propensity"])
def test_subscribers_score_higher(result, db, tables):
    label_sql = "bool_or(is_pro_user_flag = 'true') FILTER (is_pro_user_flag IN ('true', 'false'))"
    labels = db.sql(
        f"SELECT user_pseudo_id, {label_sql} FROM event_facts WHERE user_pseudo_id NOTNULL GROUP BY ALL"
    )
    assert {
        visitor: row.label for visitor, row in result.by("user_pseudo_id").items()
    } == dict(labels.fetchall())
    assert all(
        0 <= row.score <= 1
        and row.held_out == row.user_pseudo_id.endswith(tuple("012"))
        for row in result.rows
    )
    assert tables == "awkward" or area_under_curve(result.rows, "label") >= 0.65


@pytest.mark.parametrize("tables", ["awkward"])
@pytest.mark.parametrize("job", ["pro_propensity"])
def test_held_out_labels_accounts_and_plans_do_not_leak_into_scores(
    result, spark, folder_of, tables
):
    flag = when(is_held_out(), "false").otherwise(col("is_pro_user_flag"))
    overrides = {
        "is_pro_user_flag": flag,
        "user_plan": lit("other"),
        "user_id": lit("other"),
    }
    scores = subscriber_scores(
        read_input(spark, folder_of(tables), "event_facts").withColumns(overrides)
    )
    expected = {row.user_pseudo_id: row.score for row in result.rows}
    assert dict(scores.select("user_pseudo_id", "score").collect()) == pytest.approx(
        expected
    )


@parametrize_datasets
@pytest.mark.parametrize("job", ["reader_return_model"])
def test_returning_readers_score_higher(result, db, tables):
    outcomes = db.sql(
        """
        SELECT user_pseudo_id, max(event_date_parsed) > any_value(cutoff)
        FROM (SELECT *, max(event_date_parsed) OVER () - 14 AS cutoff FROM event_facts)
        WHERE user_pseudo_id NOTNULL GROUP BY ALL HAVING min(event_date_parsed) <= any_value(cutoff)"""
    )
    assert {
        visitor: row.returned for visitor, row in result.by("user_pseudo_id").items()
    } == dict(outcomes.fetchall())
    assert all(0 <= row.score <= 1 for row in result.rows)
    assert tables == "awkward" or area_under_curve(result.rows, "returned") >= 0.7


@pytest.mark.parametrize("tables", ["sf0.01"])
@pytest.mark.parametrize("job", ["reader_return_model"])
def test_post_cutoff_data_affects_scores_only_through_training_labels(
    result, spark, folder_of, tables
):
    facts = read_input(spark, folder_of(tables), "event_facts")
    after_cutoff = col("event_date_parsed") > date_sub(get_date_bounds(facts)[1], 14)
    overrides = {
        name: when(after_cutoff, "other").otherwise(col(name))
        for name in BEHAVIOUR_COLUMNS
    }
    scores = return_scores(
        facts.filter(~(after_cutoff & is_held_out())).withColumns(
            {**overrides, "user_id": lit("other")}
        )
    )
    expected = {row.user_pseudo_id: row.score for row in result.rows}
    assert dict(scores.select("user_pseudo_id", "score").collect()) == pytest.approx(
        expected, abs=1e-3
    )


def test_rare_category_affects_score(spark):
    """Only subscribers make purchases, and purchase is the rarest of the 13 event types."""
    rows = [
        fact_row(f"u{i}", 0, f"common-{event_type}")
        for i in range(100)
        for event_type in range(12)
    ]
    rows += [
        fact_row(f"u{i}", 0, "purchase", is_pro_user_flag="true") for i in range(30)
    ]
    rows += [
        fact_row(f"u{i}", 0, f"common-{i % 12}", is_pro_user_flag="false")
        for i in range(30, 100)
    ]
    assert (
        area_under_curve(
            subscriber_scores(event_facts(spark, *rows)).collect(), "label"
        )
        == 1
    )


def squared_distances_to_centroids(
    points: np.ndarray, segments: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each point to each non-empty segment's centroid, in segment order."""
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in np.unique(segments)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def min_cost_over_restarts(points: np.ndarray) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(30):
        centroids = rng.choice(np.unique(points, axis=0), 6, replace=False)
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        for _ in range(30):
            distances = squared_distances_to_centroids(points, distances.argmin(axis=1))
        costs.append(distances.min(axis=1).sum())
    return min(costs)


@parametrize_datasets
@pytest.mark.parametrize("job", ["reader_segments"])
def test_segment_cost_is_close_to_reference_kmeans(result, db):
    features = db.sql("""
        SELECT user_pseudo_id, count(DISTINCT event_timestamp) FILTER (event_name = 'page_view'),
            count(DISTINCT page_url_clean) FILTER (event_name = 'page_view'), count(DISTINCT event_date_parsed)
        FROM event_facts WHERE user_pseudo_id NOTNULL GROUP BY ALL""")
    assert sorted(row[:4] for row in result.rows) == sorted(features.fetchall())
    assert len({row[1:] for row in result.rows}) == len(
        {row[1:4] for row in result.rows}
    )

    points = np.log1p([row[1:4] for row in result.rows])
    segments = np.array([row.segment for row in result.rows])
    assert set(segments) <= set(range(6))
    distances = squared_distances_to_centroids(points, segments)
    assigned_distances = distances[
        range(len(points)), np.unique(segments, return_inverse=True)[1]
    ]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    assert assigned_distances.sum() <= 1.5 * min_cost_over_restarts(points)


@parametrize_datasets
@pytest.mark.parametrize("job", ["anonymous_audience_model"])
def test_anonymous_estimates_are_within_bounds(result):
    for row in result.by("event_day", "platform").values():
        assert (
            min(row.anonymous_events, 1)
            <= row.estimated_visitors
            <= row.estimated_sessions
            <= row.anonymous_events
        )


def test_anonymous_estimate_approximates_masked_visitor_count(spark, folder_of):
    identified_events = read_input(spark, folder_of("sf0.1"), "raw_events").dropna(
        subset="user_pseudo_id"
    )
    human_events = find_automated_visitors(identified_events).join(
        identified_events, "left_anti"
    )
    is_masked = crc32("user_pseudo_id") % 20 == 0
    daily_visitors = (
        human_events.filter(has_valid_date())
        .select("event_date", "platform", "user_pseudo_id")
        .distinct()
    )
    unmasked_count, masked_count = daily_visitors.agg(
        count_if(~is_masked), count_if(is_masked)
    ).first()
    estimates = estimate_anonymous(
        human_events.withColumn(
            "user_pseudo_id", when(~is_masked, col("user_pseudo_id"))
        )
    )
    known_count, estimated_count = estimates.agg(
        F.sum("known_visitors"), F.sum("estimated_visitors")
    ).first()
    assert known_count == unmasked_count
    assert estimated_count == pytest.approx(masked_count, rel=0.1)
