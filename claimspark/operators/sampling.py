"""Reproducible random columns and samples."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.functions.draws import Distribution, hash_uniform
from claimspark.operators.joins import join_dimension
from claimspark.sources.scratch import materialize

_BUCKETS_PER_SAMPLE = 1024


def seeded_draws(
    df: DataFrame, key: str, seed: int, distributions: Mapping[str, Distribution]
) -> DataFrame:
    """Add an independent random column per distribution, determined by ``seed`` and ``key``."""
    return df.withColumns(
        {
            name: dist.at(hash_uniform(key, seed, name))
            for name, dist in distributions.items()
        }
    )


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, one_in: int, seed: int
) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` rows from each stratum of n and add ``sample_weight``.

    Selects the rows with the lowest random draws without sorting the whole stratum. A histogram of
    the draws identifies the cutoff bucket in which each stratum reaches its quota. All rows in
    lower buckets are selected, so only the ranking within the cutoff bucket matters.
    """
    # Only a tiny stratum's quota reaches twice the sampling rate, so higher draws share one bucket.
    bucket = F.expr(f"floor({_BUCKETS_PER_SAMPLE} * least(_draw * {one_in}, 2))")
    bucketed_df = df.withColumn("_draw", hash_uniform(key, seed, "sample")).withColumn(
        "_band", bucket
    )
    by_stratum = f"PARTITION BY {', '.join(strata)}"
    cutoffs_df = materialize(
        bucketed_df.groupBy(*strata, "_band")
        .count()
        .selectExpr(
            "*",
            f"sum(count) OVER ({by_stratum} ORDER BY _band) - count AS _before",
            f"sum(count) OVER ({by_stratum}) AS _size",
        )
        .selectExpr("*", f"(_size + {one_in - 1}) div {one_in} AS _quota")
        .filter("_before < _quota AND _quota <= _before + count")
        .selectExpr(
            *strata,
            "_band AS _last_band",
            "_quota - _before AS _places_left",
            "_size / _quota AS sample_weight",
        )
    )
    row_number_expr = f"row_number() OVER ({by_stratum}, _band ORDER BY _draw, {key})"
    return (
        join_dimension(bucketed_df, cutoffs_df, strata, spread_by=key, match_nulls=True)
        .filter("_band <= _last_band")
        .selectExpr("*", f"{row_number_expr} AS _place")
        .filter("_band < _last_band OR _place <= _places_left")
        .selectExpr(*df.columns, "sample_weight")
    )
