"""Graph algorithms implemented as iterative joins. Each pass is written to shared storage to truncate the lineage."""

from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    greatest,
    least,
    lit,
    stack,
    struct,
    when,
    xxhash64,
)

from clickloom.operators.skew import HeavyKeys, Lookup, salted_join
from clickloom.sources.scratch import materialize

STEPS_PER_PASS = 10
MAX_PASSES = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges (a, b) with its `component`, identified by a member node. Ignores self-loops.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): in each pass every node merges into
    the neighbour with the smallest hash. The graph never grows, and the number of passes is
    logarithmic in the size of the largest component, regardless of its diameter. In every second
    pass, degree-one nodes merge into their only neighbour, which contracts all of a hub's leaves at once.
    """
    contractions: list[Lookup] = []
    for seed in count():
        edges = materialize(_normalize_edges(edges), "edges")
        if contractions and edges.isEmpty():
            break
        contractions.append(
            Lookup(_contraction_targets(edges, seed), ["node"], nulls_match=False)
        )
        for endpoint in "ab":
            edges = (
                contractions[-1]
                .join(edges, on=[endpoint])
                .drop(endpoint)
                .withColumnRenamed("component", endpoint)
            )

    # Compose the mappings in reverse order so the smallest ones are joined first.
    components = contractions.pop().rows
    for contraction in reversed(contractions):
        final_labels = components.toDF("component", "final")
        components = contraction.rows.join(final_labels, "component", "left")
        components = components.select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def _contraction_targets(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint = least(
        *(
            struct(
                xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("id")
            )
            for endpoint in "ab"
        )
    )
    adjacency = edges.select(
        min_endpoint.alias("lower"),
        stack(lit(2), "a", "b", "b", "a").alias("node", "neighbour"),
    )
    target = F.min("lower")["id"]
    if seed % 2:
        target = when(F.count("*") == 1, first("neighbour")).otherwise(target)
    return adjacency.groupBy("node").agg(target.alias("component"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the PageRank `score` of each `node` from the edges (node, target, weight). Scores sum to 1.

    Solves rank = 1 + damping * inflow and normalises at the end, which is equivalent to teleporting
    from dangling nodes and avoids a global sum in each iteration. Stops when the relative change
    of every rank in the next iteration would be at most `tolerance`.
    """
    out_weights = Lookup(
        edges.groupBy("node").agg(F.sum("weight").alias("total")), ["node"]
    )
    shares = out_weights.join(edges).select(
        "node", "target", (damping * col("weight") / col("total")).alias("share")
    )
    # Self-loops with a null share keep every node and its previous ranks in the join result.
    self_loops = nodes.select("node", col("node").alias("target"))
    transitions = materialize(
        shares.unionByName(self_loops, allowMissingColumns=True), "flows"
    )
    heavy_keys = HeavyKeys(transitions, ["node"])

    ranks = nodes.select("node", lit(1.0).alias("rank_0"))
    for _ in range(MAX_PASSES):
        for _ in range(STEPS_PER_PASS):
            ranks = _power_iteration_step(ranks, transitions, heavy_keys)
        rank_history = materialize(ranks, "ranks")
        rank, residual = _extrapolate(rank_history)
        max_residual, total_rank = rank_history.agg(
            F.max(F.abs(residual) / rank), F.sum(rank)
        ).first()
        if max_residual is None or max_residual <= tolerance:
            return rank_history.select(
                "node", (rank / lit(total_rank).cast("double")).alias("score")
            )
        ranks = rank_history.select("node", rank.alias("rank_0"))
    raise ArithmeticError(
        f"PageRank has not converged after {MAX_PASSES * STEPS_PER_PASS} steps"
    )


def _power_iteration_step(
    ranks: DataFrame, transitions: DataFrame, heavy_keys: HeavyKeys
) -> DataFrame:
    """Run one power iteration, appending a new rank column to those already computed in this pass."""
    rank_cols = ranks.columns[1:]
    share = col("share")
    inflow = F.sum(coalesce(share, lit(0.0)) * col(rank_cols[-1]))
    previous_ranks = [
        F.max(when(share.isNull(), col(name))).alias(name) for name in rank_cols
    ]
    joined = salted_join(transitions, ranks.hint("shuffle_hash"), heavy_keys)
    return joined.groupBy(col("target").alias("node")).agg(
        *previous_ranks, (1 + inflow).alias(f"rank_{len(rank_cols)}")
    )


def _extrapolate(rank_history: DataFrame) -> tuple[Column, Column]:
    """Return the linear combination of a pass's ranks that is closest to a fixed point, and its residual.

    This is reduced rank extrapolation (Sidi, 2008), which roughly halves the number of iterations.
    """
    ranks = [col(name) for name in rank_history.columns[1:]]
    deltas = [after - before for before, after in zip(ranks, ranks[1:])]
    rows, columns = np.triu_indices(len(deltas))
    products = rank_history.agg(
        *(F.sum(deltas[i] * deltas[j] / ranks[-1]) for i, j in zip(rows, columns))
    ).first()
    gram = np.zeros((len(deltas), len(deltas)))
    gram[rows, columns] = gram[columns, rows] = [product or 0.0 for product in products]
    if not gram.diagonal().all():
        return ranks[-1], deltas[-1]
    scale = gram.diagonal() ** -0.5
    weights = scale * np.linalg.solve(
        gram * np.outer(scale, scale) + 1e-13 * np.eye(len(scale)), scale
    )
    weights = (weights / weights.sum()).tolist()
    extrapolated = sum(weight * rank for weight, rank in zip(weights, ranks[1:]))
    return greatest(extrapolated, lit(1.0)), sum(
        weight * delta for weight, delta in zip(weights, deltas)
    )
