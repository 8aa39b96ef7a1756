"""Exact quantiles per group. Unlike ``percentile``, this never loads a whole group into memory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.operators.joins import fits_broadcast, null_safe_join
from claimspark.sources.scratch import materialize

_BUCKET_BITS = 16


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with a double column for each of ``quantiles``.

    ``value_col`` must be an integer column. Quantile p lies at position p * (n - 1) of the n sorted
    non-null values, interpolated linearly.

    The first pass counts rows per bucket of 65,536 consecutive integers and finds the buckets that
    contain the target positions. The second pass counts each distinct value in those buckets. Both
    passes pre-aggregate before the shuffle, so the windows run over counts rather than input rows.
    """
    bucket_keys = [*keys, "_band"]
    bucketed_df = df.filter(f"{value_col} IS NOT NULL").selectExpr(
        *keys,
        f"{value_col} AS _value",
        f"shiftright({value_col}, {_BUCKET_BITS}) AS _band",
    )
    positions = {name: f"({p} * (_size - 1))" for name, p in quantiles.items()}

    def contains_index(index: str) -> str:
        return f"({index} >= _before AND {index} < _before + count)"

    by_group = f"PARTITION BY {', '.join(keys)}"
    by_bucket = f"PARTITION BY {', '.join(bucket_keys)}"
    conditions = [
        contains_index(f"{fn}{pos}")
        for pos in positions.values()
        for fn in ("floor", "ceil")
    ]
    target_buckets_df = materialize(
        bucketed_df.groupBy(*bucket_keys)
        .count()
        .selectExpr(
            "*",
            f"sum(count) OVER ({by_group} ORDER BY _band) - count AS _before",
            f"sum(count) OVER ({by_group}) AS _size",
        )
        .filter(" OR ".join(conditions))
        .drop("count")
    )
    if fits_broadcast(target_buckets_df):
        bucketed_df = null_safe_join(
            bucketed_df, target_buckets_df, bucket_keys, "left_semi"
        )
    counts_df = null_safe_join(
        bucketed_df.groupBy(*bucket_keys, "_value").count(),
        target_buckets_df,
        bucket_keys,
    )
    offsets_df = counts_df.withColumn(
        "_before",
        F.expr(f"_before + sum(count) OVER ({by_bucket} ORDER BY _value) - count"),
    )

    def interpolate(pos: str) -> str:
        low, high = (
            f"max(IF({contains_index(fn + pos)}, _value, NULL))"
            for fn in ("floor", "ceil")
        )
        return f"{low} + CAST(max({pos}) % 1 AS DOUBLE) * ({high} - {low})"

    return offsets_df.groupBy(*keys).agg(
        *(F.expr(f"{interpolate(pos)} AS {name}") for name, pos in positions.items())
    )
