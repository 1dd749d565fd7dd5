"""Markov chain attribution of purchases to traffic sources, based on visitors' conversion paths.

Removing a source loses exactly the purchases that follow a first visit to it. So instead of
solving one chain per source, all removal effects are derived from the chain's fundamental matrix, the
expected visits to each source from each source (Kemeny and Snell, Finite Markov Chains).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, try_divide, when

from clickloom.functions.measures import (
    PURCHASE,
    SESSION_START,
    has_visitor,
    is_event,
    total,
)
from clickloom.operators.chains import solve_chain
from clickloom.operators.fact import with_traffic
from clickloom.operators.running import with_previous
from clickloom.operators.skew import (
    Lookup,
    transform_per_visitor,
    with_group_aggregates,
)
from clickloom.schemas import TIMESTAMP, VISITOR
from clickloom.sources.readers import read_input
from clickloom.sources.scratch import materialize

# Probability differences below this are treated as floating-point error.
EPSILON = 1e-13


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each traffic source by its removal effect: the relative drop in conversion probability without it."""
    return removal_effects(read_input(spark, data_dir, "event_facts"))


def removal_effects(facts: DataFrame) -> DataFrame:
    """Return each source's touch count, the conversion probability with and without it, and its removal effect."""
    counts = materialize(_count_transitions(facts), "steps")
    starts = counts.filter(col("origin").isNull())
    edges = counts.filter(col("origin").isNotNull())
    path_count, conversion_count = starts.agg(total("steps"), total("buying")).first()

    # Conversions at a source equal its inbound minus its outbound transitions on converting paths.
    flows = counts.select("source", "steps", "buying").union(
        edges.select("origin", lit(0), -col("buying"))
    )
    totals = flows.groupBy("source").agg(
        F.sum("steps").alias("touches"), F.sum("buying").alias("purchases")
    )
    sources = Lookup(totals, ["source"])
    outbound = edges.drop("buying").union(
        sources.rows.select("source", lit(None), "purchases")
    )
    transition_probs = sources.join(
        outbound.toDF("origin", "target", "steps"), on=["origin"]
    ).select("origin", "target", (col("steps") / col("touches")).alias("chance"))
    solution = solve_chain(transition_probs)

    base_prob = lit(conversion_count / max(path_count, 1))
    remaining_prob = base_prob - col("touches") / path_count / col("visits") * col(
        "wins"
    )
    prob_without = when(
        remaining_prob > EPSILON, least(remaining_prob, base_prob)
    ).otherwise(0.0)
    return sources.rows.join(
        solution.withColumnRenamed("state", "source"), "source"
    ).select(
        "source",
        "touches",
        base_prob.alias("base_probability"),
        prob_without.alias("probability_without"),
        (1 - try_divide(prob_without, base_prob)).alias("removal_effect"),
    )


def _count_transitions(facts: DataFrame) -> DataFrame:
    """Count transitions from `origin` (null at path start) to `source`, for all paths and for converting paths."""
    traffic = with_traffic(
        facts.filter(has_visitor() & is_event(SESSION_START, PURCHASE))
    )
    events = traffic.select(
        VISITOR, TIMESTAMP, when(is_event(SESSION_START), col("source")).alias("source")
    )
    return (
        transform_per_visitor(events, _build_paths)
        .groupBy(col("previous.source").alias("origin"), "source")
        .agg(count("*").alias("steps"), count("bought_at").alias("buying"))
    )


def _build_paths(moments: DataFrame, *, heavy: bool) -> DataFrame:
    is_purchase = col("source").isNull()
    ts = col(TIMESTAMP)
    bought_at = col("bought_at")
    moments = with_group_aggregates(
        moments, [VISITOR], {"bought_at": F.min(when(is_purchase, ts))}, heavy=heavy
    )
    touches = moments.filter(
        ~is_purchase & (bought_at.isNull() | (ts <= bought_at))
    ).distinct()
    return with_previous(touches, [VISITOR], [TIMESTAMP, "source"], heavy=heavy)
