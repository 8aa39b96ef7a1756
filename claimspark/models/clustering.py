"""k-means clustering whose result, unlike MLlib's, is independent of partitioning."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.functions.draws import hash_uniform


def k_means(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    key: str,
    seed: int,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add each row's zero-based ``cluster`` and its Euclidean ``distance`` to that cluster's mean.

    Initial centres are sampled from all rows by k-means++, so there are ``k`` clusters unless there
    are fewer distinct rows. Lloyd's iterations then run, each a single pass that collects ``k``
    means, until the fraction of rows that would change cluster is at most ``tolerance``. Null
    features are treated as zero.
    """
    # Without null checks, the code that Spark generates stays small enough for the JVM to compile.
    df = df.fillna(0.0, subset=list(features))
    centres = _init_centres(df, features, k, key, seed)
    if not len(centres):
        return df.selectExpr("*", "0L AS cluster", "0D AS distance")

    aggregates = [
        F.expr(
            f"array({', '.join(f'avg({feature})' for feature in features)}) AS mean"
        ),
        F.expr("count(*) AS size"),
        F.expr("count_if(cluster != earlier) AS moved"),
    ]
    assigned_expr = "-1"
    while True:
        nearest_expr = _nearest_centre_index(features, centres)
        reassigned = df.selectExpr(
            *features, f"{nearest_expr} AS cluster", f"{assigned_expr} AS earlier"
        )
        cluster_stats = reassigned.groupBy("cluster").agg(*aggregates).collect()
        if sum(row.moved for row in cluster_stats) <= tolerance * sum(
            row.size for row in cluster_stats
        ):
            break
        assigned_expr = nearest_expr
        for row in cluster_stats:
            centres[row.cluster] = row.mean

    # At this point the centres are the exact means of the clusters given by ``assigned_expr``.
    squared_diffs = [
        f"pow({feature} - array({', '.join(f'{mean}D' for mean in means)})[int(cluster)], 2)"
        for feature, means in zip(features, centres.T)
    ]
    clustered = df.selectExpr("*", f"{assigned_expr} AS cluster")
    return clustered.selectExpr("*", f"sqrt({' + '.join(squared_diffs)}) AS distance")


def _nearest_centre_index(features: Sequence[str], centres: np.ndarray) -> str:
    """Return SQL for the index of the nearest centre: the one that maximises x.c - |c|^2 / 2."""

    def build_score_expr(centre: np.ndarray) -> str:
        products = [f"{value}D * {feature}" for feature, value in zip(features, centre)]
        return f"{' + '.join(products)} - {centre @ centre / 2}D"

    scores = ", ".join(
        f"struct({build_score_expr(centre)} AS score, {index}L AS index)"
        for index, centre in enumerate(centres)
    )
    return f"array_max(array({scores})).index"


def _init_centres(
    df: DataFrame, features: Sequence[str], k: int, key: str, seed: int
) -> np.ndarray:
    """Choose initial centres by k-means++, weighting rows by squared distance to the nearest one.

    Weighted sampling uses an exponential variate derived from each row's key: the row with the
    smallest ratio of variate to weight is selected.
    """
    centres, squared_distances = [], []
    while len(centres) < k:
        weight_expr = (
            f"array_min(array({', '.join(squared_distances)}))" if centres else "1D"
        )
        exponential_draw = -F.log1p(-hash_uniform(key, seed, f"centre {len(centres)}"))
        sampled_point = F.min_by(
            F.array(*features), F.try_divide(exponential_draw, F.expr(weight_expr))
        )
        if (centre := df.agg(sampled_point).first()[0]) is None:
            break
        centres.append(centre)
        squared_diffs = [
            f"pow({feature} - {value}D, 2)" for feature, value in zip(features, centre)
        ]
        squared_distances.append(" + ".join(squared_diffs))
    return np.array(centres)
