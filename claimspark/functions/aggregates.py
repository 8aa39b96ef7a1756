"""Aggregate expressions for report measures, for use in ``groupBy(...).agg(...)``.

Operands are column names or SQL expressions. Every measure ignores nulls and returns null for
empty input or a zero divisor. Two-decimal results are computed exactly and rounded once, half
away from zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimspark.functions import exact


def group_total(count: str) -> Column:
    """Sum a count, such as discharges or readmissions."""
    return F.expr(f"sum({count})")


def distinct_count(value: str) -> Column:
    """Return the exact number of distinct values."""
    return F.expr(f"count(DISTINCT {value})")


def total_cents(amount: str, weight: str = "1") -> Column:
    """Return the sum of ``amount * weight`` in whole cents, as a decimal."""
    return F.expr(_weighted_cents_sum(amount, weight).joined())


def weighted_total(amount: str, weight: str) -> Column:
    """Return the sum of ``amount * weight`` in dollars."""
    return F.expr(exact.dollars(_weighted_cents_sum(amount, weight).joined()))


def weighted_total_millions(amount: str, weight: str) -> Column:
    """Return the sum of ``amount * weight`` in millions of dollars, rounded to two decimals."""
    return F.expr(exact.millions(_weighted_cents_sum(amount, weight)))


def group_mean(amount: str) -> Column:
    """Return the unweighted mean of an amount, rounded to the cent."""
    return F.expr(exact.mean(*_cents_sum_and_count(amount)))


def weighted_mean(amount: str, weight: str) -> Column:
    """Return the mean of an amount weighted by a count, excluding rows with a null amount."""
    total_weight = f"sum(IF(({amount}) IS NULL, NULL, {weight}))"
    return F.expr(exact.mean(_weighted_cents_sum(amount, weight), total_weight))


def mean_difference(amount: str, other: str) -> Column:
    """Return the mean of ``amount`` minus the mean of ``other``.

    Each mean ignores its own nulls, so this is not the mean of the per-row differences.
    """
    return F.expr(
        exact.mean_difference(_cents_sum_and_count(amount), _cents_sum_and_count(other))
    )


def pooled_rate(events: str, exposure: str) -> Column:
    """Return events per 100 units of exposure as a ratio of sums, not a mean of per-row rates."""
    return F.expr(exact.percent(f"sum({events})", f"sum({exposure})"))


def sample_stddev(value: str) -> Column:
    """Return the sample standard deviation: null for one value, exactly zero for equal values."""
    all_equal = f"count({value}) > 1 AND min({value}) = max({value})"
    return F.expr(f"IF({all_equal}, 0D, stddev_samp({value}))")


def _weighted_cents_sum(amount: str, weight: str) -> exact.Split:
    return exact.Split.cents_of(amount).times(weight).summed()


def _cents_sum_and_count(amount: str) -> tuple[exact.Split, str]:
    return exact.Split.cents_of(amount).summed(), f"count({amount})"
