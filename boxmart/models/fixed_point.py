"""Fixed-point solver for mutually dependent ratings.

The ratings stay in a DataFrame throughout, since there is one per team or player. Each iteration is one Spark
job that joins them to the games and writes them to the shared checkpoint directory. Only about a dozen
aggregates return to the driver. These are used for Anderson acceleration, which combines recent iterates to
minimise their combined step (Anderson, "Iterative procedures for nonlinear integral equations", 1965) and needs
about a quarter as many iterations as the plain method. An accelerated update that increases the loss is rejected
in favour of a damped plain step, so the iteration cannot cycle.
"""

import logging
import math
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, count, expr, lit

from boxmart.sources.scratch import (
    delete_materialised,
    materialise,
    materialise_with_metrics,
)

_HISTORY_SIZE = 12
_RIDGE = 1e-10
_ROUNDING_TOLERANCE = 1e-12
_SMALL_SYSTEM_THRESHOLD = 30_000

log = logging.getLogger(__name__)


def solve_fixed_point(
    unknowns: DataFrame,
    key: Sequence[str],
    gather: Callable[[DataFrame], DataFrame],
    step: Column,
    error_bound: Column,
    tolerance: float,
    loss: Column | None = None,
) -> DataFrame:
    """Solve for the ``value`` at which ``step`` is zero for each row of ``unknowns``.

    ``unknowns`` has one row per ``key``, with a positive ``weight`` for that row's step.
    ``gather`` takes the keys with their current values (initially zero) and returns one row of aggregates per key.
    ``step`` is the increment to a value, computed from all these columns. ``error_bound`` is an aggregate over them
    that bounds every value's error. Unless the step is linear in the values, ``loss`` must be a positive aggregate
    that decreases for sufficiently small steps. The result includes the aggregates at the final values.
    """
    state = unknowns.selectExpr(
        "*", "0D AS value", "array() AS steps", "array() AS targets"
    )
    history_columns = {
        "steps": F.slice(concat(array(step), "steps"), 1, _HISTORY_SIZE),
        "targets": F.slice(
            concat(array(col("value") + step), "targets"), 1, _HISTORY_SIZE
        ),
    }
    inner_products = array(
        *(
            expr(f"sum(weight * steps[0] * get(steps, {lag}))")
            for lag in range(_HISTORY_SIZE)
        )
    )
    metric_exprs = {
        "error": error_bound,
        "overlaps": inner_products,
        "unknowns": count("*"),
    }
    metric_exprs["loss"] = F.sum(lit(0)) if loss is None else loss
    values, gram, temp_tables = state.select(*key, "value"), np.empty((0, 0)), []
    best_state = None
    best_loss = math.inf
    damping = 1.0

    while True:
        next_state = gather(values).join(state, list(key)).withColumns(history_columns)
        checkpoint, metrics = materialise_with_metrics(
            next_state, "ratings", **metric_exprs
        )
        log.debug("error at most %s, loss %s", metrics["error"], metrics["loss"])
        if metrics["error"] is None or metrics["error"] <= tolerance:
            delete_materialised(*temp_tables, *filter(None, [best_state]))
            return checkpoint.drop(*history_columns)

        if metrics["loss"] <= best_loss * (1 + _ROUNDING_TOLERANCE):
            delete_materialised(*temp_tables, *filter(None, [best_state]))
            best_state = checkpoint
            best_loss = metrics["loss"]
            damping = 1.0
            gram = np.pad(gram, (1, 0))[:_HISTORY_SIZE, :_HISTORY_SIZE]
            gram[0, :] = gram[:, 0] = metrics["overlaps"][: len(gram)]
            update_expr = " + ".join(
                f"{weight!r}D * targets[{lag}]"
                for lag, weight in enumerate(_solve_mixing_weights(gram).tolist())
            )
        else:
            delete_materialised(*temp_tables, checkpoint)
            gram, damping = np.empty((0, 0)), damping / 2
            update_expr = f"value + {damping!r}D * steps[0]"
        state = best_state.selectExpr(
            *unknowns.columns, f"{update_expr} AS value", *history_columns
        )
        values = state.select(*key, "value")
        temp_tables = []
        if metrics["unknowns"] > _SMALL_SYSTEM_THRESHOLD:
            # Spark estimates table size from file size. Materialise the values separately so that it can
            # broadcast them instead of shuffling the games.
            values = materialise(values, "rating-values")
            temp_tables.append(values)


def _solve_mixing_weights(gram: np.ndarray) -> np.ndarray:
    """Return weights summing to one that minimise the norm of the combined steps, given their Gram matrix."""
    scale = 1 / np.sqrt(np.diag(gram))
    weights = scale * np.linalg.solve(
        gram * np.outer(scale, scale) + _RIDGE * np.eye(len(gram)), scale
    )
    return weights / weights.sum()
