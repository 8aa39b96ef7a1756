"""Spark SQL fragments for exact monetary arithmetic that is independent of partitioning.

Floating-point sums depend on summation order, so a mean near half a cent could round differently
between runs. Amounts are therefore converted to whole cents, summed as integers and divided once
at the end. Arguments and results are SQL strings; ``scalars`` and ``aggregates`` expose the same
arithmetic as Columns.
"""

from typing import NamedTuple

_LOW_BITS = 16


def cents(dollars: str) -> str:
    """Convert a dollar amount with at most two decimals to integer cents."""
    return f"CAST({cents_as_double(dollars)} AS BIGINT)"


def cents_as_double(dollars: str) -> str:
    """Convert dollars to whole cents as a double, which can exceed the BIGINT range."""
    return f"rint(({dollars}) * 100)"


def dollars(whole_cents: str) -> str:
    """Convert cents to dollars, as the nearest double."""
    return f"(CAST({whole_cents} AS DOUBLE) / 100)"


def to_wide_decimal(integer: str) -> str:
    """Cast a 64-bit integer to a decimal to avoid overflow in multiplication."""
    return f"CAST({integer} AS DECIMAL(19, 0))"


class Split(NamedTuple):
    """An integer split into high and low bits, which are summed separately.

    A 64-bit sum of cents overflows after a few billion claims, and a decimal sum is about three
    times slower. Two 64-bit sums are nearly as fast as one and support 10^13 rows.
    """

    high: str
    low: str

    @classmethod
    def of(cls, integer: str) -> "Split":
        return cls(
            f"shiftright({integer}, {_LOW_BITS})", f"(({integer}) & {2**_LOW_BITS - 1})"
        )

    @classmethod
    def cents_of(cls, dollars: str) -> "Split":
        """Convert an amount of up to 6e21 dollars to split cents. The low part may be negative."""
        whole_cents = cents_as_double(dollars)
        high = f"rint({whole_cents} * {2**-_LOW_BITS}D)"
        return cls(
            f"CAST({high} AS BIGINT)",
            f"CAST({whole_cents} - {high} * {2**_LOW_BITS} AS BIGINT)",
        )

    def times(self, factor: str) -> "Split":
        """Multiply by an integer. The product may exceed 64 bits."""
        carry, low = Split.of(f"{self.low} * ({factor})")
        return Split(f"({self.high} * ({factor}) + {carry})", low)

    def summed(self) -> "Split":
        """Sum the high and low parts separately over a group."""
        return Split(f"sum({self.high})", f"sum({self.low})")

    def joined(self) -> str:
        """Recombine the high and low parts into a decimal."""
        return f"({to_wide_decimal(self.high)} * {2**_LOW_BITS} + {self.low})"

    def over(self, divisor: str) -> str:
        """Return the ``rounded_quotient`` as a double.

        Only very large values fall back to the slower decimal arithmetic.
        """
        bigint_expr = rounded_quotient(
            f"{self.high} * {2**_LOW_BITS} + {self.low}", divisor
        )
        decimal_expr = _rounded_quotient_as_double(self.joined(), divisor)
        return f"IF(abs({self.high}) < {2 ** (60 - _LOW_BITS)}, {bigint_expr}, {decimal_expr})"


def rounded_quotient(numerator: str, denominator: str) -> str:
    """Divide and round to an integer, half away from zero. Return null for a zero divisor."""
    dividend, divisor = _add_rounding_offset(numerator, denominator)
    return f"IF(({denominator}) = 0, NULL, {dividend} div {divisor})"


def _rounded_quotient_as_double(numerator: str, denominator: str) -> str:
    """Return the ``rounded_quotient`` of a decimal as a double, since it may overflow BIGINT."""
    dividend, divisor = _add_rounding_offset(numerator, denominator)
    return f"IF(({denominator}) = 0, NULL, double(({dividend} - {dividend} % {divisor}) / {divisor}))"


def _add_rounding_offset(numerator: str, denominator: str) -> tuple[str, str]:
    """Offset a ratio by 0.5 away from zero, so that truncating division rounds it."""
    dividend = f"({numerator})"
    divisor = f"({denominator})"
    return (
        f"(2 * {dividend} + IF({dividend} < 0, -abs({divisor}), abs({divisor})))",
        f"(2 * {divisor})",
    )


def percent(part: str, whole: str, places: int = 2) -> str:
    """Return ``100 * part / whole`` for two integers, rounded once to ``places`` decimals."""
    scale = 10**places
    bigint_expr = rounded_quotient(f"({part}) * {100 * scale}L", whole)
    decimal_expr = rounded_quotient(
        f"CAST({part} AS DECIMAL(30, 0)) * {100 * scale}", whole
    )
    return f"(IF(abs({part}) < {2**60 // (100 * scale)}, {bigint_expr}, {decimal_expr}) / {scale})"


def mean(total_cents: Split, count: str) -> str:
    """Return the mean in dollars, rounded once to the cent."""
    return dollars(total_cents.over(count))


def mean_difference(first: tuple[Split, str], second: tuple[Split, str]) -> str:
    """Return the difference of two unrounded means in dollars, each given as (cents, count)."""
    (first_total, first_count), (second_total, second_count) = first, second
    numerator = f"{first_total.joined()} * {second_count} - {second_total.joined()} * {first_count}"
    return dollars(
        _rounded_quotient_as_double(
            numerator, f"{to_wide_decimal(first_count)} * {second_count}"
        )
    )


def millions(total_cents: Split) -> str:
    """Convert cents to millions of dollars, rounded once to two decimals."""
    return f"({total_cents.over('1000000')} / 100)"


# Total payment across all discharges of a claim, in cents.
CLAIM_PAYMENT_CENTS = f"CAST({to_wide_decimal(cents('avg_total_payments'))} * total_discharges AS DECIMAL(26, 0))"
