"""Row-level arithmetic. String operands are column names or SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimspark.functions import exact

# 100 plus a few ULPs (units in the last place).
_CENTS_SCALE_WITH_EPSILON = 100 * (1 + 2**-50)


def to_cents(dollars: str) -> Column:
    """Convert a dollar amount with at most two decimals to integer cents."""
    return F.expr(exact.cents(dollars))


def to_dollars(cents: str) -> Column:
    """Convert cents to dollars."""
    return F.expr(exact.dollars(cents))


def round_cents(dollars: Column) -> Column:
    """Round a computed amount to two decimals, half away from zero.

    A product such as 100.02 * 0.75 ends in exactly half a cent, but its floating-point value may
    be slightly lower. Scaling by slightly more than 100 compensates for this. Adding zero
    normalizes negative zero.
    """
    return F.rint(dollars * _CENTS_SCALE_WITH_EPSILON) / 100 + 0.0


def percent(part: str, whole: str, places: int = 2) -> Column:
    """Return ``100 * part / whole`` for two integers, or null if ``whole`` is 0.

    Rounds half away from zero.
    """
    return F.expr(exact.percent(part, whole, places))


def rounded_ratio(numerator: str, denominator: str) -> Column:
    """Divide two integers and round to two decimals, half away from zero; null for a 0 divisor."""
    return F.expr(
        f"{exact.rounded_quotient(f'({numerator}) * 100', denominator)} / 100"
    )
