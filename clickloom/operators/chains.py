"""Absorbing Markov chains, given as sparse matrices with the columns (origin, target, chance).

A null target is the goal. Whatever chance a state does not pass on is lost.

A chain is solved exactly, by taking states out of it in rounds: a walk through them becomes a direct move
between their neighbours. States with few links go first and hubs last, which keeps the chain sparse. Going
back through the rounds then gives the expected visits between linked states alone, never between all pairs.
This is selected inversion (Erisman and Tinney, 1975).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    posexplode,
    row_number,
    sequence,
    size,
    stack,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from clickloom.config import CHAIN_GROUP_STATES
from clickloom.functions.measures import total
from clickloom.operators.skew import Lookup
from clickloom.sources.scratch import materialize

_ENTRY_COLUMNS = ("origin", "target", "chance")


@dataclass(frozen=True)
class _EliminationRound:
    """Expected visits `inside` each eliminated group, with its `arrivals` from and `exits` to the remaining states."""

    inside: DataFrame
    arrivals: DataFrame
    exits: DataFrame


def solve_chain(transitions: DataFrame) -> DataFrame:
    """Return each starting `state`'s expected `visits` to itself and probability of reaching the goal (`wins`)."""
    origin, target, probability = map(col, _ENTRY_COLUMNS)
    return (
        linked_visits(transitions)
        .dropna(subset="origin")
        .groupBy(origin.alias("state"))
        .agg(
            F.sum(when(origin == target, probability)).alias("visits"),
            total(when(target.isNull(), probability)).alias("wins"),
        )
    )


def linked_visits(transitions: DataFrame) -> DataFrame:
    """Compute the expected visits from each state to itself, to the goal, and to each direct predecessor.

    The result also includes intermediate entries. Their number grows with the fill-in from elimination,
    which is small unless the non-hub states are densely interconnected.
    """
    # Add zero-probability self-loops and transitions from the goal, so visits in the reverse direction are computed.
    states = transitions.select(
        explode(array("origin", "target")).alias("target")
    ).dropna()
    placeholders = states.select(
        explode(array("target", lit(None))), "target", lit(0.0)
    )
    transitions = materialize(
        _sum_entries(transitions.select(*_ENTRY_COLUMNS).union(placeholders)), "moves"
    )
    rounds: list[_EliminationRound] = []
    while not transitions.dropna(subset="origin").isEmpty():
        elimination, transitions = _eliminate_groups(
            transitions,
            Lookup(
                _select_independent_groups(transitions, seed=len(rounds)), ["state"]
            ),
        )
        rounds.append(elimination)

    goal = lit(None).cast("string")
    visits = (
        transitions.sparkSession.range(1)
        .select(goal, goal, lit(1.0))
        .toDF(*_ENTRY_COLUMNS)
    )
    for elimination in reversed(rounds):
        visits = _back_substitute(elimination, Lookup(visits, ["origin", "target"]))
    return visits


def _select_independent_groups(transitions: DataFrame, seed: int) -> DataFrame:
    """Assign a `group` to each `state` to eliminate next. Groups have bounded size and no transitions between them.

    Each state picks its lowest-degree neighbour (including itself) as leader, and is skipped if its own degree is
    more than twice the leader's. If neighbours pick different leaders, the one whose leader has the higher degree
    is deferred to a later round.
    """
    both_directions = stack(lit(2), "origin", "target", "target", "origin").alias(
        "state", "neighbour"
    )
    edges = transitions.dropna().select(both_directions)
    is_self_loop = col("state") == col("neighbour")
    own_degree = F.max(when(is_self_loop, col("degree"))).alias("degree")
    degrees = Lookup(
        edges.groupBy("neighbour").agg(count("*").alias("degree")), ["neighbour"]
    )

    rank = struct(
        "degree",
        xxhash64(lit(seed), "neighbour").alias("draw"),
        col("neighbour").alias("name"),
    )
    leaders = (
        degrees.join(edges)
        .groupBy("state")
        .agg(F.min(rank).alias("leader"), own_degree)
    )
    candidates = Lookup(
        leaders.filter(col("degree") <= 2 * col("leader.degree")), ["state"]
    )
    neighbour_leaders = (
        candidates.join(edges, on=["neighbour"])
        .groupBy("state")
        .agg(
            F.min("leader").alias("winner"),
            F.max(when(is_self_loop, col("leader"))).alias("leader"),
            own_degree,
        )
    )
    selected = neighbour_leaders.filter(col("leader") == col("winner")).withColumn(
        "group", col("leader.name")
    )
    ranked = selected.withColumn(
        "place",
        row_number().over(Window.partitionBy("group").orderBy("degree", "state")),
    )
    return ranked.filter(
        col("place") <= max(CHAIN_GROUP_STATES.of(transitions.sparkSession), 1)
    ).select("state", "group")


def _eliminate_groups(
    transitions: DataFrame, groups: Lookup
) -> tuple[_EliminationRound, DataFrame]:
    """Eliminate the groups, returning the matrices needed for back substitution and the reduced chain."""
    tagged = groups.join(transitions, "left", on=["target"]).withColumnRenamed(
        "group", "target_group"
    )
    tagged = groups.join(tagged, "left", on=["origin"])
    from_group = col("group").isNotNull()
    to_group = col("target_group").isNotNull()
    inside = materialize(
        _visits_within_groups(tagged.filter(from_group & to_group)), "walks"
    )
    incoming = tagged.filter(~from_group & to_group).select(*_ENTRY_COLUMNS)
    exits = _matrix_product(
        inside, tagged.filter(from_group & ~to_group).select(*_ENTRY_COLUMNS)
    )
    reduced = (
        tagged.filter(~from_group & ~to_group)
        .select(*_ENTRY_COLUMNS)
        .union(_join_walks(incoming, exits).select(*_ENTRY_COLUMNS))
    )
    return _EliminationRound(
        inside, _matrix_product(incoming, inside), exits
    ), materialize(_sum_entries(reduced), "moves")


def _visits_within_groups(transitions: DataFrame) -> DataFrame:
    """Compute the expected visits between the states of each group before a walk first leaves the group."""
    outgoing = map_from_entries(collect_list(struct("target", "chance"))).alias(
        "onward"
    )
    states = transitions.repartition("group").groupBy("group", "origin").agg(outgoing)
    groups = states.groupBy("group").agg(
        collect_list(struct("origin", "onward")).alias("members")
    )

    def to_dense_row(state: Column) -> Column:
        return transform(
            "members",
            lambda other: coalesce(state["onward"][other["origin"]], lit(0.0)),
        )

    closure = aggregate(
        sequence(lit(0), size("members") - 1),
        transform("members", to_dense_row),
        _kleene_step,
    )
    rows = groups.select(
        "group",
        col("members.origin").alias("names"),
        posexplode(closure).alias("row", "cells"),
    )
    cells = rows.select(
        "group", "names", "row", posexplode("cells").alias("column", "chance")
    )
    names, row, column = map(col, ("names", "row", "column"))
    visits = cells.select(
        "group",
        names[row],
        names[column],
        col("chance") + (row == column).cast("double"),
    )
    return visits.toDF("group", *_ENTRY_COLUMNS).filter(col("chance") > 0)


def _kleene_step(matrix: Column, state: Column) -> Column:
    """Apply one step of Kleene's algorithm: add to each entry the walks that pass through `state` one or more times."""

    def update_row(row: Column) -> Column:
        pivot_visits = row[state] / (1 - matrix[state][state])
        return zip_with(
            row,
            matrix[state],
            lambda direct, outgoing: direct + pivot_visits * outgoing,
        )

    return transform(matrix, update_row)


def _back_substitute(elimination: _EliminationRound, known_visits: Lookup) -> DataFrame:
    """Extend the expected visits among a round's remaining states to the states it eliminated."""
    arrivals = elimination.arrivals.toDF("group", "before", "state", "arriving")
    exits = elimination.exits.toDF("group", "state", "after", "leaving")
    cycles = known_visits.join(
        arrivals.join(exits, ["group", "state"]), on=["after", "before"]
    )
    outgoing = cycles.select(
        "group", "state", "before", col("leaving") * col("chance")
    ).toDF("group", *_ENTRY_COLUMNS)
    incoming = cycles.select("group", "after", "state", col("chance") * col("arriving"))
    outgoing = _sum_entries(outgoing, "group")
    new_entries = (
        outgoing.union(incoming)
        .union(elimination.inside)
        .union(_join_walks(outgoing, elimination.arrivals))
    )
    return known_visits.rows.union(_sum_entries(new_entries))


def _join_walks(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join `left` targets to `right` origins and multiply the entries. `group` is also a join key if both have it."""
    join_keys = ["via", *({"group"} & set(left.columns) & set(right.columns))]
    left = left.withColumnsRenamed({"target": "via", "chance": "earlier"})
    joined = left.join(right.withColumnRenamed("origin", "via"), join_keys)
    return joined.select(
        "group", "origin", "target", (col("earlier") * col("chance")).alias("chance")
    )


def _matrix_product(left: DataFrame, right: DataFrame) -> DataFrame:
    return _sum_entries(_join_walks(left, right), "group")


def _sum_entries(entries: DataFrame, *group_cols: str) -> DataFrame:
    return entries.groupBy(*group_cols, "origin", "target").agg(
        F.sum("chance").alias("chance")
    )
