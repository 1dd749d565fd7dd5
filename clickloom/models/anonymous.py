"""Estimate visitor and session counts for events logged without a visitor id.

Each day's events are grouped into *cells* by platform, device and location. A regression predicts each
cell's visitors and sessions from features that need no ids, and is trained on identified visitors.
Identified traffic is much larger and would produce denser cells, so those visitors are hash-bucketed
into panels that each match the anonymous traffic volume. The job outputs only aggregates: no anonymous
event is linked to a person.
"""

from functools import partial

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from clickloom.functions.dates import parse_day, slice_start
from clickloom.functions.measures import SESSION_START, count_events, has_visitor, total
from clickloom.models.learning import as_vector, linear_term
from clickloom.operators.journeys import VISIT_GAP
from clickloom.operators.params import SESSION_ID
from clickloom.quality.traffic import find_automated_visitors
from clickloom.schemas import TIMESTAMP, VISITOR
from clickloom.session import run_concurrently
from clickloom.sources.readers import read_input
from clickloom.sources.scratch import materialize

_GRAIN = ("event_day", "platform")


def anonymous_audience_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, per day and platform, the visitors and sessions missing from the marts' distinct counts."""
    return estimate_anonymous(read_input(spark, data_dir, "raw_events"))


def estimate_anonymous(raw_events: DataFrame) -> DataFrame:
    """Return identified visitor and session counts, excluding bots, alongside estimates for anonymous events."""
    cells = materialize(
        _cells(materialize(_aggregate_activity(raw_events), "activity")), "cells"
    )
    is_anonymous = col("panel").isNull()
    fit_tasks = (
        partial(_fit, cells.filter(~is_anonymous), target)
        for target in ("visitors", "sessions")
    )
    anonymous_events = total(when(is_anonymous, col("events")))
    visitors, sessions = (
        least(
            greatest(F.sum(when(is_anonymous, prediction)), lit(1.0)), anonymous_events
        )
        for prediction in run_concurrently(raw_events.sparkSession, *fit_tasks)
    )
    return cells.groupBy(*_GRAIN).agg(
        F.sum("visitors").alias("known_visitors"),
        F.sum("sessions").alias("known_sessions"),
        anonymous_events.alias("anonymous_events"),
        visitors.alias("estimated_visitors"),
        greatest(sessions, visitors).alias("estimated_sessions"),
    )


def _aggregate_activity(raw_events: DataFrame) -> DataFrame:
    """Count deduplicated events, including anonymous ones, by cell, half-hour slice, visitor and session."""
    events = raw_events.select(
        VISITOR,
        TIMESTAMP,
        "event_name",
        parse_day("event_date").alias("event_day"),
        "platform",
        xxhash64("device", "geo").alias("cell"),
        SESSION_ID.of_nested_row(),
    )
    human_events = find_automated_visitors(raw_events).join(
        events.filter(col("event_day").isNotNull()), "left_anti"
    )
    deduplicated = human_events.groupBy(*human_events.columns[:-1]).agg(
        F.max("session_id").alias("session_id")
    )
    half_hour = slice_start(col(TIMESTAMP), VISIT_GAP).alias("slice")
    return deduplicated.groupBy(*_GRAIN, "cell", half_hour, VISITOR, "session_id").agg(
        count("*").alias("events"), count_events(SESSION_START).alias("session_starts")
    )


def _cells(activity: DataFrame) -> DataFrame:
    """Aggregate features and visitor and session counts per cell and panel. Anonymous traffic has a null panel.

    A visitor or session spanning multiple cells is counted only in the cell where its activity peaked.
    """
    known_count, total_count = activity.agg(
        total(when(has_visitor(), col("events"))), total("events")
    ).first()
    panel_count = max(known_count // max(total_count - known_count, 1), 1)
    activity = activity.withColumn(
        "panel", when(has_visitor(), pmod(xxhash64(VISITOR), lit(panel_count)))
    )

    def assign_cell(metric: str, *id_cols: str) -> DataFrame:
        peak_cell = F.max(struct("events", "cell"))["cell"].alias("cell")
        return (
            activity.dropna(subset=id_cols)
            .groupBy(*_GRAIN, "panel", *id_cols)
            .agg(peak_cell, lit(1).alias(metric))
        )

    assignments = assign_cell("visitors", VISITOR).unionByName(
        assign_cell("sessions", VISITOR, "session_id"), True
    )
    sums = (
        total(metric).alias(metric)
        for metric in ("events", "session_starts", "visitors", "sessions")
    )
    active_slices = count_distinct("slice").alias("active_slices")
    return (
        activity.unionByName(assignments, True)
        .groupBy(*_GRAIN, "cell", "panel")
        .agg(*sums, active_slices)
    )


def _fit(cells: DataFrame, target: str) -> Column:
    """Fit a linear regression for `target` and return its per-cell prediction, or 1 if there is no training data."""
    min_label, max_label = cells.agg(F.min(target), F.max(target)).first()
    if min_label == max_label:
        return lit(max_label or 1)
    features = [
        col("events"),
        col("session_starts"),
        col("active_slices"),
        1 / col("events"),
    ]
    training_data = cells.select(as_vector(features), target)
    model = LinearRegression(labelCol=target, solver="normal", regParam=1e-6).fit(
        training_data
    )
    return linear_term(features, model.coefficients.toArray(), model.intercept)
