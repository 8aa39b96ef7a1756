"""Ridge regression on categorical factors: an intercept plus one effect per level.

The fit minimises the weighted squared errors plus ``penalty`` times the squared effects; the
intercept is not penalised. A model is a table of ``factor, level, weight, effect``, in which the
intercept has the factor 'intercept' and an empty level. Null is treated as a regular level.
"""

from collections.abc import Callable, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.operators.joins import join_dimension
from claimspark.session import create_small_df
from claimspark.sources.scratch import materialize

INTERCEPT = "intercept"
_MODEL_SCHEMA = "factor string, level string, weight double, effect double"

# Relative residual at which conjugate gradients stop: the limit of double precision.
_TOLERANCE = 1e-16
_MAX_STEPS_PER_LEVEL = 100


def fit_additive(
    df: DataFrame,
    factors: Sequence[str],
    target: str,
    weight: str = "1",
    penalty: float = 1.0,
) -> DataFrame:
    """Fit ``target`` on the factor columns. Return an empty model if ``df`` is empty.

    One pass aggregates the rows to sufficient statistics: a weight and a weighted target per
    combination of levels. The normal equations have one entry per pair of co-occurring levels,
    regardless of the row count, and are solved in that sparse form.
    """
    cell_stats = materialize(
        df.groupBy(
            *(F.expr(f"CAST({factor} AS STRING) AS {factor}") for factor in factors)
        ).agg(
            F.expr(f"CAST(sum({weight}) AS DOUBLE) AS weight"),
            F.expr(f"sum(({weight}) * ({target})) AS total"),
        )
    )
    stack_args = ", ".join(f"'{factor}', {factor}" for factor in factors)
    level_stats = (
        cell_stats.selectExpr(
            "*", f"stack({len(factors)}, {stack_args}) AS (factor, level)"
        )
        .groupBy("factor", "level")
        .sum("weight", "total")
        .collect()
    )
    if not level_stats:
        return create_small_df(df.sparkSession, [], _MODEL_SCHEMA)
    return _solve_normal_equations(
        cell_stats, factors, sorted(level_stats, key=repr), penalty
    )


def add_effects(
    df: DataFrame,
    model: DataFrame,
    factors: Sequence[str],
    column: str,
    row_key: str = "claim_id",
) -> DataFrame:
    """Add the effects of each row's levels to ``column``. Unseen levels contribute zero."""
    for factor in factors:
        effects = model.filter(f"factor = '{factor}'").selectExpr("level", "effect")
        keyed_df = df.selectExpr("*", f"CAST({factor} AS STRING) AS level")
        df = join_dimension(
            keyed_df, effects, ["level"], "left", spread_by=row_key, match_nulls=True
        ).selectExpr(
            f"* EXCEPT (level, effect, {column})",
            f"{column} + coalesce(effect, 0) AS {column}",
        )
    return df


def get_intercept(model: DataFrame, default: float) -> float:
    """Return the model's intercept, or ``default`` if the model is empty."""
    rows = model.filter(f"factor = '{INTERCEPT}'").collect()
    return rows[0].effect if rows else default


def _solve_normal_equations(
    cell_stats: DataFrame, factors: Sequence[str], level_stats: list, penalty: float
) -> DataFrame:
    """Solve the normal equations, whose entries are the co-occurrence weights of level pairs."""
    grand_totals = np.sum(
        [row[2:] for row in level_stats if row.factor == factors[0]], axis=0
    )
    terms = [(INTERCEPT, "", *grand_totals), *level_stats]
    weights, totals = np.array([term[2:] for term in terms]).T
    left_idx, right_idx, pair_weights = _compute_cooccurrence_weights(
        cell_stats, factors, terms
    )
    diagonal = weights + np.r_[0, np.full(len(level_stats), penalty)]

    def matvec(vector: np.ndarray) -> np.ndarray:
        product = (
            diagonal * vector + np.r_[weights[1:] @ vector[1:], weights[1:] * vector[0]]
        )
        product += np.bincount(left_idx, pair_weights * vector[right_idx], len(terms))
        return product + np.bincount(
            right_idx, pair_weights * vector[left_idx], len(terms)
        )

    mean = totals[0] / weights[0]
    effects = _conjugate_gradients(matvec, totals - mean * weights, diagonal)
    effects[0] += mean
    # Each factor's effects sum to zero at the optimum. Only the penalty enforces this, and with
    # very large weights it is lost to rounding, so any remainder is moved to the intercept.
    for factor in factors:
        factor_mask = np.array([term[0] == factor for term in terms])
        effects[0] += effects[factor_mask].mean()
        effects[factor_mask] -= effects[factor_mask].mean()
    rows = [(*term[:3], effect) for term, effect in zip(terms, effects)]
    return create_small_df(cell_stats.sparkSession, rows, _MODEL_SCHEMA)


def _compute_cooccurrence_weights(
    cell_stats: DataFrame, factors: Sequence[str], terms: list
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both indices into ``terms`` and the weight for each pair of co-occurring levels."""
    if len(factors) < 2:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    key_exprs = [f"concat_ws('=', '{factor}', {factor})" for factor in factors]
    pairs = [
        f"{left_idx}, {right_idx}" for left_idx, right_idx in combinations(key_exprs, 2)
    ]
    stacked = cell_stats.selectExpr(
        "weight", f"stack({len(pairs)}, {', '.join(pairs)}) AS (one, other)"
    )
    *key_columns, pair_weights = (
        stacked.groupBy("one", "other").sum("weight").toArrow().columns
    )
    term_keys = pa.array(
        ["=".join(part for part in term[:2] if part is not None) for term in terms]
    )
    left_idx, right_idx = (
        pc.index_in(keys, term_keys).to_numpy() for keys in key_columns
    )
    return left_idx, right_idx, pair_weights.to_numpy()


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system by conjugate gradients with a Jacobi preconditioner."""
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = rhs / diagonal
    sq_norm = initial_sq_norm = residual @ direction
    for _ in range(_MAX_STEPS_PER_LEVEL * len(rhs)):
        if sq_norm <= _TOLERANCE**2 * initial_sq_norm:
            return solution
        product = matvec(direction)
        step = sq_norm / (direction @ product)
        solution += step * direction
        residual -= step * product
        prev_sq_norm = sq_norm
        sq_norm = residual @ (residual / diagonal)
        direction = residual / diagonal + sq_norm / prev_sq_norm * direction
    raise ArithmeticError(
        "The penalty is too small beside the weights to tell the effects apart."
    )
