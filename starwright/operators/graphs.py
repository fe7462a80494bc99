"""Shortest paths and centrality for directed graphs, given as edge lists of ``source`` and ``target``."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.joins import Lookup, look_up, get_shuffle_partitions
from starwright.operators.reshaping import union_all, with_null_row
from starwright.sources.scratch import checkpoint, staging_area

# Number of power iteration steps run as a single query between extrapolations.
_POWER_ITERATION_STEPS = 12


def shortest_path_lengths(edges: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the shortest path length, in ``hops``, for every reachable pair of distinct nodes.

    The ``within`` columns identify separate graphs. Each iteration extends only the longest known paths,
    by one hop at first and later by up to half their length, so a shallow graph costs no more than a
    breadth-first search and a deep one takes a logarithmic number of iterations.
    """
    pair_keys = [*within, "source", "target"]
    is_not_loop = F.col("source") != F.col("target")
    with staging_area(edges.sparkSession) as stage:
        distances = frontier = stage(
            edges.filter(is_not_loop)
            .select(*pair_keys)
            .distinct()
            .withColumn("hops", F.lit(1))
        )
        depth = 1
        while not frontier.isEmpty():
            stride = max(1, depth // 2)
            extensions = distances.filter(F.col("hops") <= stride).withColumnRenamed(
                "source", "via"
            )
            # Paths that end at a hub fan out heavily in the join, so repartition by source to avoid skew.
            paths = frontier.repartition(
                get_shuffle_partitions(edges), *within, "source"
            ).drop("hops")
            extension_lookup = Lookup(extensions, [*within, "via"], "inner")
            extended_paths = look_up(
                paths.withColumnRenamed("target", "via"), [extension_lookup], ["source"]
            )
            shortest = (
                extended_paths.filter(is_not_loop)
                .groupBy(*pair_keys)
                .agg((F.min("hops") + depth).alias("hops"))
            )
            new_paths = stage(shortest.join(distances, pair_keys, "left_anti"))
            depth += stride
            distances, frontier = distances.unionByName(new_paths), new_paths.filter(
                F.col("hops") == depth
            )
        return checkpoint(distances)


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``. Expects one row per edge, with a positive ``weight``.

    A node distributes its score in proportion to its outgoing weights; a dangling node distributes it uniformly
    over all nodes. Scores sum to 1, and the L1 error is approximately bounded by ``tolerance``.
    """
    with staging_area(edges.sparkSession) as stage:
        edges = stage(edges)
        nodes = stage(
            edges.select(
                F.explode(F.array("source", "target")).alias("node")
            ).distinct()
        )
        num_nodes = nodes.count()
        if num_nodes == 0:
            return checkpoint(nodes.withColumn("score", F.lit(0.0)))
        transitions = stage(_build_transitions(edges, nodes, num_nodes, damping))
        initial_score = F.when(F.isnull("node"), 1 - damping).otherwise(
            damping / num_nodes
        )
        scores = with_null_row(nodes).withColumn("score", initial_score)

        residual = 2.0
        while residual > tolerance * (1 - damping):
            scores, measured_residual = _extrapolate(
                stage(_run_power_iteration(scores, transitions))
            )
            residual = min(
                measured_residual, residual * damping**_POWER_ITERATION_STEPS
            )

        scores = scores.filter(F.isnotnull("node"))
        return checkpoint(
            scores.withColumn(
                "score", F.col("score") / scores.agg(F.sum("score")).scalar()
            )
        )


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, num_nodes: int, damping: float
) -> DataFrame:
    """Return the probability (``chance``) of each transition from ``source`` to ``target``.

    Teleportation is routed through a virtual node with a null ID. This needs two transitions per node instead
    of one per pair of nodes, and preserves the relative scores of the real nodes.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    edge_transitions = edges.join(out_weights, "source").select(
        "source",
        "target",
        (damping * F.col("weight") / F.col("outflow")).alias("chance"),
    )
    is_dangling = F.isnotnull("source") & F.isnull("outflow")
    to_virtual = with_null_row(nodes.toDF("source")).join(out_weights, "source", "left")
    to_virtual = to_virtual.select(
        "source", F.when(is_dangling, 1.0).otherwise(1 - damping).alias("chance")
    )
    from_virtual = nodes.toDF("target").withColumn("chance", F.lit(damping / num_nodes))
    # Zero-probability self-loops transfer no score, but carry each node's score history to the next step.
    self_loops = nodes.selectExpr("node AS source", "node AS target", "0D AS chance")
    return union_all([edge_transitions, to_virtual, from_virtual, self_loops]).hint(
        "rebalance"
    )


def _run_power_iteration(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    """Return each node's score history as the array ``x``: the initial score, then the score after each step."""
    join_condition = F.equal_null("node", "source")
    updated_history = F.expr(
        "array_append(first(IF(source <=> target, x, NULL), true), sum(element_at(x, -1) * chance))"
    )
    history = scores.selectExpr("node", "array(score) AS x")
    for _ in range(_POWER_ITERATION_STEPS):
        history = (
            history.join(transitions, join_condition)
            .groupBy("target")
            .agg(updated_history)
            .toDF("node", "x")
        )
    return history


def _extrapolate(history: DataFrame) -> tuple[DataFrame, float]:
    """Return the linear combination of the iterates that minimizes the residual, and that residual's L1 norm.

    Two nodes that link only to each other make plain power iteration take well over a hundred steps.
    Reduced rank extrapolation cancels these slowly decaying oscillations, using only the deltas' Gram matrix.
    """
    deltas = [f"(x[{i + 1}] - x[{i}])" for i in range(_POWER_ITERATION_STEPS)]
    inner_products = [
        f"array({', '.join(f'sum({left} * {right})' for right in deltas)})"
        for left in deltas
    ]
    gram = np.array(history.selectExpr(*inner_products).first())
    norms = np.sqrt(gram.diagonal()).clip(min=1e-30)
    weights = (
        np.linalg.solve(
            gram / np.outer(norms, norms) + 1e-13 * np.eye(_POWER_ITERATION_STEPS),
            1 / norms,
        )
        / norms
    )

    def weighted_sum(terms: Sequence[str]) -> str:
        return " + ".join(
            f"{weight:.17e}D * {term}"
            for weight, term in zip(weights / weights.sum(), terms)
        )

    rre_residual, last_residual = history.selectExpr(
        f"sum(abs({weighted_sum(deltas)}))", f"sum(abs{deltas[-1]})"
    ).first()
    score = (
        weighted_sum([f"x[{i + 1}]" for i in range(_POWER_ITERATION_STEPS)])
        if rre_residual < last_residual
        else f"x[{_POWER_ITERATION_STEPS}]"
    )
    return history.selectExpr("node", f"{score} AS score"), min(
        rre_residual, last_residual
    )
