"""Solver for ``x = base + M x``, where ``M`` is sparse with one row per player or team.

Both the matrix and the vector stay in DataFrames. Plain fixed-point iteration would need hundreds
of steps, each with a shuffle. Instead, each cycle applies ``M`` to the residual a few times and
updates the solution with the combination of those steps that minimizes the residual (restarted
GMRES; Saad and Schultz, 1986). Only their small Gram matrix is collected to the driver.
"""

from itertools import combinations_with_replacement, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hardwood.operators.skew import lookup_join, measure_group_sizes
from hardwood.session import materialize

_STEPS_PER_CYCLE = 8
_MAX_CYCLES = 200

# A cycle has stalled if more than this fraction of the squared residual remains.
_STALL_THRESHOLD = 0.99

# The residual starts in the last column. Each step shifts the columns left and appends M times the
# last one, so all steps have the same query plan and reuse the generated code.
_STEP_COLUMNS = [f"step{i}" for i in range(_STEPS_PER_CYCLE + 1)]

# Reduction in the residual per unit of each step added to the solution.
_STEP_DELTAS = [
    f"({step} - {next_step})" for step, next_step in pairwise(_STEP_COLUMNS)
]


def solve_fixed_point(unknowns: DataFrame, edges: DataFrame) -> DataFrame:
    """Solve for each ``id``'s ``value``: its ``base`` plus the weighted sum over incoming edges.

    ``unknowns`` has ``id``, ``base`` and ``tolerance``, the residual allowed in that id's equation.
    ``edges`` has ``source``, ``target`` and ``weight``. Plain fixed-point iteration must converge.
    """
    state = _restart(materialize(unknowns), value="0D", residual="base")
    # A zero-weight self-loop on each id carries its other columns through the steps.
    edges = materialize(
        edges.selectExpr("source AS id", "target", "weight", "false AS carrier").union(
            state.selectExpr("id", "id", "0D", "true")
        )
    )
    is_skewed = measure_group_sizes(edges, ["id"]).outsized
    carried_cols = {
        "tolerance": "tolerance",
        "value": "value",
        **dict(pairwise(_STEP_COLUMNS)),
    }
    step_aggs = [
        expr(f"max(if(carrier, {input_col}, NULL)) AS {output_col}")
        for output_col, input_col in carried_cols.items()
    ]
    step_aggs.append(expr(f"sum(weight * {_STEP_COLUMNS[-1]}) AS {_STEP_COLUMNS[-1]}"))

    stalled = False
    for _ in range(_MAX_CYCLES):
        if state.filter(f"abs({_STEP_COLUMNS[-1]}) > tolerance").isEmpty():
            return state.select("id", "value")
        for _ in range(_STEPS_PER_CYCLE):
            state = (
                _propagate_step(state, edges, is_skewed)
                .groupBy(expr("target AS id"))
                .agg(*step_aggs)
            )
        state = materialize(state)
        weights = None if stalled else _solve_step_weights(state)
        if weights is None:
            stalled, weights = True, [1.0] * _STEPS_PER_CYCLE
        state = _restart(
            state,
            value=f"value + {_weighted_sum(weights, _STEP_COLUMNS)}",
            residual=f"{_STEP_COLUMNS[0]} - {_weighted_sum(weights, _STEP_DELTAS)}",
        )
    raise ArithmeticError(f"No solution within {_MAX_CYCLES * _STEPS_PER_CYCLE} steps")


def _restart(state: DataFrame, value: str, residual: str) -> DataFrame:
    step_exprs = [
        *(f"0D AS {step}" for step in _STEP_COLUMNS[:-1]),
        f"{residual} AS {_STEP_COLUMNS[-1]}",
    ]
    return state.selectExpr("id", "tolerance", f"{value} AS value", *step_exprs)


def _propagate_step(state: DataFrame, edges: DataFrame, is_skewed: bool) -> DataFrame:
    if is_skewed:
        return lookup_join(edges, state, ["id"])
    # With no skewed key to split, the join can reuse the state's partitioning: one shuffle per step.
    return edges.join(state.hint("shuffle_hash"), "id")


def _weighted_sum(weights: list[float], terms: list[str]) -> str:
    return (
        "("
        + " + ".join(f"{weight!r}D * {term}" for weight, term in zip(weights, terms))
        + ")"
    )


def _solve_step_weights(state: DataFrame) -> list[float] | None:
    """Return the step weights that minimize the residual, or None if the cycle has stalled."""
    vectors = [_STEP_COLUMNS[0], *_STEP_DELTAS]
    pairs = list(combinations_with_replacement(range(len(vectors)), 2))
    scaled = state.selectExpr(
        *(f"{sql} / tolerance AS v{n}" for n, sql in enumerate(vectors))
    )
    inner_products = scaled.selectExpr(*(f"sum(v{i} * v{j})" for i, j in pairs)).first()
    gram = np.zeros((len(vectors), len(vectors)))
    for (i, j), product in zip(pairs, inner_products):
        gram[i, j] = gram[j, i] = product

    norms = np.sqrt(np.diag(gram)[1:])
    norms[norms == 0] = 1
    normalized = gram[1:, 1:] / np.outer(norms, norms)
    weights = np.linalg.lstsq(normalized, gram[1:, 0] / norms, rcond=1e-14)[0] / norms
    squared_residual = gram[0, 0] - weights @ gram[1:, 0]
    return (
        weights.tolist() if squared_residual < _STALL_THRESHOLD * gram[0, 0] else None
    )
