"""Sorting and top-k selection by a measure. Nulls sort last and are never the min or max."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TieBreakers = Sequence[Column | str]


def sort_rows(
    df: DataFrame, by: str, ties: TieBreakers, descending: bool = True
) -> DataFrame:
    """Sort by a measure, then by ``ties``. Column names in ``ties`` sort ascending, nulls first."""
    return df.orderBy(
        F.desc_nulls_last(by) if descending else F.asc_nulls_last(by), *ties
    )


def top_k(df: DataFrame, by: str, k: int, ties: TieBreakers) -> DataFrame:
    """Return the ``k`` rows with the largest measure. Each task keeps only its local top ``k``."""
    return sort_rows(df, by, ties).limit(k)


def row_with_max(df: DataFrame, by: str, ties: TieBreakers) -> DataFrame:
    """Return the row with the largest measure, or an empty DataFrame if all values are null."""
    return top_k(df.filter(f"{by} IS NOT NULL"), by, 1, ties)


def row_with_min(df: DataFrame, by: str, ties: TieBreakers) -> DataFrame:
    """Return the row with the smallest measure, or an empty DataFrame if all values are null."""
    return sort_rows(df.filter(f"{by} IS NOT NULL"), by, ties, descending=False).limit(
        1
    )
