"""Grouped aggregations: joined to a dimension, joined back to rows, or limited to frequent keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimspark.operators.joins import join_dimension
from claimspark.sources.scratch import materialize

_BUCKETS_PER_FREQUENT_KEY = 64


def group_with_attributes(
    facts: DataFrame, dimension: DataFrame, key: str, measures: Sequence[Column]
) -> DataFrame:
    """Aggregate ``measures`` per key and inner join the result to the dimension table.

    Facts are aggregated first, so the attributes are neither shuffled nor compared per fact row.
    """
    return dimension.join(facts.groupBy(key).agg(*measures), key)


def with_group_measures(
    df: DataFrame, keys: Sequence[str], measures: Sequence[Column], row_key: str
) -> DataFrame:
    """Add each group's aggregated ``measures`` to its rows.

    Equivalent to a window partitioned by ``keys``, but no task has to process an entire group.
    """
    materialized_df = materialize(df)
    aggregates_df = materialize(materialized_df.groupBy(*keys).agg(*measures))
    return join_dimension(
        materialized_df, aggregates_df, keys, spread_by=row_key, match_nulls=True
    )


def find_frequent_keys(
    df: DataFrame, keys: Sequence[str], min_share: float
) -> DataFrame:
    """Return keys found in at least ``min_share`` of the rows, with exact ``count`` and ``total``.

    Counting every key would shuffle nearly every row, so the first pass counts a fixed number of
    hash buckets instead. A frequent key implies a frequent bucket, and at most ``1 / min_share``
    buckets can be frequent, so the second pass counts only the keys in those buckets (the PCY
    algorithm; Park, Chen and Yu, 1995).
    """
    if not 0 < min_share <= 1:
        raise ValueError(f"min_share must lie in (0, 1], not {min_share}")
    num_buckets = round(_BUCKETS_PER_FREQUENT_KEY / min_share)
    is_frequent = f"count >= {min_share}BD * total"
    bucketed_df = df.selectExpr(
        *keys, f"pmod(xxhash64({', '.join(keys)}), {num_buckets}) AS _bucket"
    )
    frequent_buckets = (
        bucketed_df.groupBy("_bucket")
        .count()
        .selectExpr("*", "sum(count) OVER () AS total")
        .filter(is_frequent)
        .drop("count")
    )
    candidates = bucketed_df.join(F.broadcast(frequent_buckets), "_bucket")
    return candidates.groupBy(*keys, "total").count().filter(is_frequent)
