"""Weighted PageRank with a guaranteed error bound."""

import math
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, greatest, lit

from scorepath.graph.propagation import (
    STEPS_PER_CHECKPOINT,
    previous_value,
    partitioned,
    add_state_self_loops,
)
from scorepath.operators.joins import lookup_join
from scorepath.plans.lineage import IterationCheckpointer

_ITERATES = ["x", *(f"x_{lag}_ago" for lag in range(1, STEPS_PER_CHECKPOINT + 1))]


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Compute the ``rank`` of each ``id``. Ranks sum to 1 and each has a relative error below ``tolerance``.

    Edges must have a positive ``weight``. The rank of dangling vertices is redistributed uniformly. This only scales
    the solution, so the iteration solves ``x = 1 + damping * inflow`` without a global sum and normalises once.
    """
    if not 0 < damping < 1:
        raise ValueError("The damping must lie between 0 and 1.")
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    transitions = lookup_join(edges, out_weights, "src").select(
        "src", "dst", (col("weight") / col("total")).alias("share")
    )
    inflow = coalesce(F.sum(col("share") * col("x")), lit(0.0))
    agg_exprs = [
        (1 + damping * inflow).alias("x"),
        *(previous_value(newer).alias(older) for newer, older in pairwise(_ITERATES)),
    ]

    residuals = [col(newer) - col(older) for newer, older in pairwise(_ITERATES)]
    metric_exprs = {
        "total": F.sum("x"),
        "change": F.max(F.abs(residuals[0]) / col("x")),
        "products": array(
            *(
                F.sum(left * right / col("x"))
                for left in residuals
                for right in residuals
            )
        ),
    }

    state, initial_rank, squared_norms, checkpointer = (
        vertices,
        lit(1 / (1 - damping)),
        [],
        IterationCheckpointer(),
    )
    with partitioned(add_state_self_loops(transitions, vertices)) as graph:
        while True:
            state = state.select(
                "id", *(initial_rank.alias(name) for name in _ITERATES)
            )
            for _ in range(STEPS_PER_CHECKPOINT):
                state = (
                    graph.leaving(state).groupBy(col("dst").alias("id")).agg(*agg_exprs)
                )
            state, metrics = checkpointer.checkpoint(state, **metric_exprs)
            if (
                not metrics["rows"]
                or metrics["change"] * _error_bound_factor(metrics["rows"], damping)
                < tolerance
            ):
                return state.select(
                    "id", (col("x") / (metrics["total"] or 1)).alias("rank")
                )
            # Plain iteration always converges, so fall back to it permanently if mixing reduces the residual too slowly.
            squared_norms.append(metrics["products"][0])
            use_mixing = all(
                current < damping * previous
                for previous, current in pairwise(squared_norms)
            )
            initial_rank = (
                _anderson_mix(metrics["products"]) if use_mixing else col("x")
            )


def _anderson_mix(inner_products: list[float]) -> Column:
    """Return the weighted mean of recent iterates that minimises the residual (Anderson mixing), halving the step count."""
    gram_matrix = np.reshape(
        inner_products, (STEPS_PER_CHECKPOINT, STEPS_PER_CHECKPOINT)
    )
    weights = np.linalg.solve(
        gram_matrix / gram_matrix.trace() + 1e-12 * np.eye(len(gram_matrix)),
        np.ones(len(gram_matrix)),
    )
    weighted_mean = sum(
        col(name) * weight
        for name, weight in zip(_ITERATES, (weights / weights.sum()).tolist())
    )
    return greatest(weighted_mean, lit(1.0))


def _error_bound_factor(num_vertices: int, damping: float) -> float:
    """Return a bound on any rank's relative error, as a multiple of the last step's largest relative change.

    The error is at most that change times the mean length of the walks contributing to the rank. Walks longer than
    ``max_walk_length`` contribute less in total than the smallest rank.
    """
    max_walk_length = math.log(num_vertices / (1 - damping)) / -math.log(damping)
    return max_walk_length + 2 / (1 - damping)
