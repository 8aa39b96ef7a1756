"""Maximum likelihood estimation of a beta prior on rates, in one pass over (events, trials) rows.

The likelihood depends on the rows only through three histograms: of events, of non-events and of
trials. Spark builds them from the exact counts, and the two parameters are then fitted on the
driver. The histograms stay small, since n total trials allow at most sqrt(2n) distinct counts.
"""

import math
from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

# A prior strength of this many times the largest trial count shrinks every rate to within 1e-9 of
# the prior mean, and so is treated as infinite.
_MAX_PRIOR_STRENGTH = 1e9
_MAX_ROOT_ITERATIONS = 1000
# Arguments are shifted up by this much before applying the log-gamma and digamma asymptotic series.
_SERIES_SHIFT = 10


class _Histogram(NamedTuple):
    counts: np.ndarray
    rows: np.ndarray

    def log_rising(self, base: float) -> float:
        """Sum the log rising factorial, log(base * (base + 1) * ... * (base + count - 1)), by row.

        Stirling's series is evaluated as a difference, so it stays accurate for large ``base``.
        """
        shift_correction = sum(
            np.log1p(self.counts / (base + j)) for j in range(_SERIES_SHIFT)
        )
        low = base + _SERIES_SHIFT
        high = base + _SERIES_SHIFT + self.counts
        series = (low - 0.5) * np.log1p(self.counts / low) + self.counts * (
            np.log(high) - 1
        )
        for divisor, power in ((12, 1), (-360, 3), (1260, 5), (-1680, 7)):
            series += (high**-power - low**-power) / divisor
        return self.rows @ (series - shift_correction)

    def slope(self, base: float) -> float:
        """Differentiate ``log_rising`` with respect to log(base), using the digamma series."""
        shift = _SERIES_SHIFT
        shift_correction = sum(
            self.counts / ((base + j) * (base + j + self.counts)) for j in range(shift)
        )
        low = base + shift
        high = base + shift + self.counts
        series = np.log1p(self.counts / low) + self.counts / (2 * low * high)
        for divisor, power in ((12, 2), (-120, 4), (252, 6), (-240, 8)):
            series += (low**-power - high**-power) / divisor
        return base * (self.rows @ (shift_correction + series))


class BetaPrior(NamedTuple):
    """A prior equivalent to ``strength`` trials at rate ``mean``.

    ``strength`` is infinite if there is no maximum likelihood estimate.
    """

    mean: float
    strength: float


def fit_beta_prior(df: DataFrame, events: str, trials: str) -> BetaPrior:
    """Fit a beta prior by maximising the beta-binomial likelihood.

    No estimate exists if the rates show no overdispersion, or if every row has all or none of its
    trials as events. The pooled rate is then returned, with infinite strength.
    """
    successes, failures, totals = _compute_histograms(
        df, [events, f"{trials} - {events}", trials]
    )
    num_successes = successes.rows @ successes.counts
    num_failures = failures.rows @ failures.counts
    best_prior = BetaPrior(
        float(num_successes / max(num_successes + num_failures, 1)), math.inf
    )
    has_mixed_rows = successes.rows.sum() + failures.rows.sum() > totals.rows.sum()
    if not has_mixed_rows:
        return best_prior
    best_loglik = num_successes * math.log(best_prior.mean) + num_failures * math.log1p(
        -best_prior.mean
    )

    def fit_shapes(log_strength: float) -> tuple[float, float]:
        """Return the maximum likelihood (a, b) subject to a + b = exp(log_strength)."""

        def to_shapes(log_odds: float) -> tuple[float, float]:
            b = math.exp(log_strength) / (1 + math.exp(log_odds))
            return b * math.exp(log_odds), b

        def log_odds_residual(log_odds: float) -> float:
            a, b = to_shapes(log_odds)
            return math.log(successes.slope(a) / failures.slope(b)) - log_odds

        return to_shapes(_find_root(log_odds_residual, -45.0, 45.0))

    def profile_gradient(log_strength: float) -> float:
        a, b = fit_shapes(log_strength)
        return successes.slope(a) + failures.slope(b) - totals.slope(a + b)

    # The gradient is positive at the minimum strength: a row with both outcomes adds about 1, and
    # no row subtracts more than 45 times the strength.
    min_strength = 1 / (100 * totals.rows.sum())
    max_strength = _MAX_PRIOR_STRENGTH * totals.counts.max()
    log_strengths = np.arange(math.log(min_strength), math.log(max_strength) + 1)
    gradients = [
        (log_strength, profile_gradient(log_strength)) for log_strength in log_strengths
    ]
    for (left, left_gradient), (right, right_gradient) in pairwise(gradients):
        if left_gradient > 0 >= right_gradient:
            a, b = fit_shapes(_find_root(profile_gradient, left, right))
            loglik = (
                successes.log_rising(a)
                + failures.log_rising(b)
                - totals.log_rising(a + b)
            )
            if loglik > best_loglik:
                best_prior = BetaPrior(a / (a + b), a + b)
                best_loglik = loglik
    return best_prior


def _compute_histograms(df: DataFrame, count_exprs: list[str]) -> list[_Histogram]:
    """Build a histogram of the positive values of each expression."""
    value_counts = (
        df.selectExpr(f"posexplode(array({', '.join(count_exprs)})) AS (kind, value)")
        .filter("value > 0")
        .groupBy("kind", "value")
        .count()
    )
    kinds, values, frequencies = (
        c.to_numpy().astype(float) for c in value_counts.toArrow().sort_by("value")
    )
    return [
        _Histogram(values[kinds == kind], frequencies[kinds == kind])
        for kind in range(len(count_exprs))
    ]


def _find_root(function: Callable[[float], float], low: float, high: float) -> float:
    """Find a root by the Illinois method. ``function`` must change sign between the endpoints."""
    f_low, f_high = function(low), function(high)
    for _ in range(_MAX_ROOT_ITERATIONS):
        if f_high == 0 or abs(high - low) < 1e-12:
            return high
        guess = high - f_high * (high - low) / (f_high - f_low)
        f_guess = function(guess)
        low, f_low = (high, f_high) if f_guess * f_high < 0 else (low, f_low / 2)
        high, f_high = guess, f_guess
    raise ArithmeticError(f"No zero was found between {low} and {high}.")
