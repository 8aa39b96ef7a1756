"""Deterministic pseudorandom values derived from a seed, a tag and a row key.

``rand(seed)`` depends on partitioning, so its values change across clusters and task retries.
Hashing the row key avoids this. Samples with different tags are independent.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimspark.functions.literals import array_literal

DEFAULT_SEED = 42


def hash_uniform(key: Column | str, seed: int, tag: str) -> Column:
    """Return a uniform value in [0, 1) from the top 53 bits of a hash."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(f"{seed}:{tag}"), key), 11) * 2.0**-53


@dataclass(frozen=True)
class UniformReal:
    """Continuous uniform distribution from ``low`` to ``high``."""

    low: float
    high: float

    def at(self, quantile: Column) -> Column:
        return quantile * (self.high - self.low) + self.low


@dataclass(frozen=True)
class UniformInteger:
    """Discrete uniform distribution from ``low`` to ``high``, inclusive."""

    low: int
    high: int

    def at(self, quantile: Column) -> Column:
        return F.floor(quantile * (self.high - self.low + 1)) + self.low


@dataclass(frozen=True)
class UniformChoice:
    """Uniform distribution over ``options``."""

    options: Sequence[str]

    def at(self, quantile: Column) -> Column:
        return array_literal(self.options, "string")[
            (quantile * len(self.options)).cast("int")
        ]


Distribution = UniformReal | UniformInteger | UniformChoice
