"""Ridge regression on a sparse matrix in cell form, using preconditioned conjugate gradients.

The normal equations (A'A + ridge * I) w = A'y are never materialized. Each iteration multiplies by
A and by its transpose. Vectors stay partitioned by column strip, and only dot products are
collected to the driver.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit

from gridloom.arguments import ConvergenceError, require_positive
from gridloom.operators.matrix.strips import Strip, StripMatrix, combined, send_kept
from gridloom.plans.joins import lookup_join
from gridloom.plans.models import register_module_by_value
from gridloom.plans.scratch import discard, store

register_module_by_value(__name__)

# Collected during each iteration's write. The next residual's dot products can be derived from
# these, which avoids a second pass.
_DOT_PRODUCTS = {
    name: f"sum(figures[{index}])"
    for index, name in enumerate(
        ["weight", "residual", "curvature", "scaled", "mixed", "image"]
    )
}


def find_densest_column(cells: DataFrame) -> int | None:
    """Return the column with the most cells (smallest index on ties), or None if there are none."""
    densest = cells.groupBy("j").count().orderBy(desc("count"), "j").first()
    return densest and densest.j


def fit_ridge_regression(
    cells: DataFrame,
    target: int | None,
    ridge: float = 1.0,
    tolerance: float = 5e-4,
    max_rounds: int = 2000,
) -> DataFrame:
    """Regress column `target` on all other columns and return `(j, equations, weight)`.

    Each row with a target cell is an equation. The loss is the sum of squared errors plus `ridge`
    times the sum of squared weights. Its optimality gap is at most |residual| ** 2 / ridge, and
    the solver iterates until that bound is within the relative `tolerance`.
    """
    require_positive(ridge=ridge, tolerance=tolerance)
    matrix = store(cells)
    is_target = col("j") == lit(target)
    targets = store(
        matrix.frame.filter(is_target).selectExpr("i", "v AS y"), loss="sum(y * y)"
    )
    features = matrix.frame.filter(~is_target)
    joined = store(lookup_join(features, targets.frame, "i", "left", rows=targets.rows))
    agg_exprs = expr("count(y) AS equations"), expr(
        "coalesce(sum(v * y), 0) AS residual"
    )
    column_stats = store(joined.frame.groupBy("j").agg(*agg_exprs))

    loss = targets.metrics["loss"] or 0.0
    alpha = 0.0
    beta = 0.0
    with StripMatrix(
        joined.frame.filter("y IS NOT NULL"), joined.rows
    ) as design_matrix:
        state = store(
            design_matrix.start(
                column_stats.frame.drop("equations"), partial(_init_solver_state, ridge)
            )
        )
        for _ in range(max_rounds):
            update_matrix = _build_update_matrix(alpha, beta)
            forward = design_matrix.advance(
                "j", combined(state.frame, update_matrix[2:]), send_kept
            )
            backward = design_matrix.advance(
                "i", forward, lambda strip: strip.send(strip.product())
            )
            column_inputs = backward.union(combined(state.frame, update_matrix))
            next_state = design_matrix.advance(
                "j", column_inputs, partial(_apply_normal_operator, ridge)
            )
            state = state.replace(next_state, **_DOT_PRODUCTS)
            dots = {name: value or 0.0 for name, value in state.metrics.items()}
            # Floor the running loss at the penalty, as floating-point cancellation could undershoot it.
            gap_bound, loss = dots["residual"] / ridge, max(
                loss, ridge * dots["weight"]
            )
            if gap_bound <= tolerance * (loss - gap_bound):
                break
            alpha = dots["scaled"] / dots["curvature"]
            beta = (
                1
                + (alpha * alpha * dots["image"] - 2 * alpha * dots["mixed"])
                / dots["scaled"]
            )
            loss -= alpha * dots["scaled"]
        else:
            raise ConvergenceError(
                f"the weights have not settled after {max_rounds} rounds"
            )
        solution = design_matrix.finish(
            "j", state.frame, lambda strip: strip.kept[:1], ["weight"]
        )
        with_weights = column_stats.frame.join(solution, "j", "left")
        weights = store(
            with_weights.selectExpr("j", "equations", "coalesce(weight, 0) AS weight")
        )
    discard(matrix, targets, joined, column_stats, state)
    return weights.frame


def _init_solver_state(ridge: float, strip: Strip) -> None:
    """Initialize the state vectors: weights, residual, search direction p and (A'A + ridge * I) p.

    The second and fourth are stored divided by the diagonal (Jacobi preconditioning).
    """
    state = np.zeros((4, len(strip.ids)))
    state[1] = strip.kept[0] / (strip.squares + ridge)
    strip.keep(state)


def _build_update_matrix(alpha: float, beta: float) -> np.ndarray:
    """Return the matrix that maps the state vectors to the next weights, residual and direction."""
    return np.array(
        [[1, 0, alpha, 0], [0, 1, 0, -alpha], [0, 1, max(beta, 0.0), -alpha]]
    )


def _apply_normal_operator(ridge: float, strip: Strip) -> None:
    """Apply A'A + ridge * I to the search direction and update the state and dot products."""
    (weights, preconditioned, direction), diagonal = strip.kept, strip.squares + ridge
    residual = preconditioned * diagonal
    matvec = strip.product()[0] + ridge * direction
    dots = [weights @ weights, residual @ residual, direction @ matvec]
    dots += [
        preconditioned @ residual,
        preconditioned @ matvec,
        matvec @ (matvec / diagonal),
    ]
    strip.keep(np.vstack([strip.kept, matvec / diagonal]), dots)
