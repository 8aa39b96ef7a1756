"""Provider similarity search and peer grouping based on case mix."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimspark.functions.draws import DEFAULT_SEED
from claimspark.functions.literals import array_literal
from claimspark.models.clustering import k_means
from claimspark.operators.joins import attach_drg
from claimspark.operators.running import row_number, with_window_columns
from claimspark.session import get_shuffle_partitions
from claimspark.sources.catalog import get_catalog_values, index_drg_codes
from claimspark.sources.scratch import materialize

_CANDIDATE_SCHEMA = "provider_id string, peer_id string, similarity double"


def similar_providers(
    claims: DataFrame,
    providers: DataFrame,
    catalog: DataFrame,
    num_peers: int = 5,
    coverage: float = 0.8,
    block_size: int = 512,
) -> DataFrame:
    """Return up to ``num_peers`` nearest neighbors per provider, by discharges per DRG.

    Cosine similarities are exact, but the neighbor search is approximate. The highest-volume codes
    dominate the cosine, so each provider is indexed under enough of its top codes to reach the
    ``coverage`` fraction of its squared norm: one for a specialist, many for a uniform case mix.
    Index entries are sorted by that anchor code and the provider's other top codes, then split into
    equal-sized blocks with 50% overlap, so common codes cause no skew. A matrix product finds the
    top peers in each block. Cost is linear in the number of providers; increasing ``coverage`` or
    ``block_size`` improves recall.
    """
    spark = claims.sparkSession
    drg_codes = get_catalog_values(catalog, "drg_code")
    case_mixes = materialize(
        attach_drg(
            claims.filter("total_discharges > 0"), index_drg_codes(spark, drg_codes)
        )
        .groupBy("provider_id", "code_no")
        .agg(F.sum("total_discharges").alias("stays"))
        .groupBy("provider_id")
        .agg(F.expr("sort_array(collect_list(struct(stays, code_no)), false) AS mix"))
        .join(providers, "provider_id", "left_semi")
        .selectExpr("provider_id", "mix.code_no AS codes", "mix.stays AS stays")
    )
    index_entries = (
        case_mixes.selectExpr(
            "*",
            f"explode(slice(codes, 1, {_count_codes_for_coverage(coverage)})) AS anchor",
        )
        .selectExpr("*", "array_remove(codes, anchor) AS others")
        .selectExpr(
            "provider_id",
            "codes",
            "stays",
            f"{_encode_sort_key(len(drg_codes))} AS position",
        )
    )
    candidates = (
        with_window_columns(
            index_entries, [], ["position", "provider_id"], entry=row_number()
        )
        .withColumn("half", F.expr(f"(entry - 1) div {(block_size + 1) // 2}"))
        .selectExpr(
            "provider_id", "codes", "stays", "explode(array(half, half + 1)) AS block"
        )
        .repartition(get_shuffle_partitions(spark), "block")
        .groupBy("block")
        .applyInArrow(_make_block_search(len(drg_codes), num_peers), _CANDIDATE_SCHEMA)
    )
    similarity_window = Window.partitionBy("provider_id").orderBy(
        F.desc("similarity"), "peer_id"
    )
    return (
        candidates.repartition("provider_id")
        .groupBy("provider_id", "peer_id")
        .agg(F.max("similarity").alias("similarity"))
        .withColumn("place", F.row_number().over(similarity_window))
        .filter(F.col("place") <= num_peers)
        .selectExpr(
            "provider_id", "peer_id", "CAST(place AS BIGINT) AS place", "similarity"
        )
    )


def _count_codes_for_coverage(coverage: float) -> str:
    """Build SQL counting the top ``stays`` needed to reach ``coverage`` of their sum of squares."""
    target_expr = f"{coverage}D * aggregate(stays, 0D, (total, n) -> total + pow(n, 2))"
    merge_expr = "(so_far, n) -> struct(so_far.rest - pow(n, 2), so_far.codes + int(so_far.rest > 0))"
    return f"aggregate(stays, struct({target_expr} AS rest, 0 AS codes), {merge_expr}).codes"


def _encode_sort_key(num_codes: int) -> str:
    """Build SQL packing the anchor and as many other codes as fit into a bigint for fast sorts."""
    bits_per_code = max(num_codes.bit_length(), 7)
    sort_key = "bigint(anchor)"
    for index in range(63 // bits_per_code - 1):
        sort_key = f"shiftleft({sort_key}, {bits_per_code}) + coalesce(get(others, {index}) + 1, 0)"
    return sort_key


def _make_block_search(num_codes: int, num_peers: int):
    """Build the per-block neighbor search as a closure, so executors need only NumPy and Arrow."""

    def search_block(block: pa.Table) -> pa.Table:
        _, unique_indices = np.unique(
            block["provider_id"].to_numpy(), return_index=True
        )
        provider_ids, codes, stays = (
            block[name].take(unique_indices).combine_chunks()
            for name in ("provider_id", "codes", "stays")
        )
        vectors = np.zeros((len(provider_ids), num_codes))
        vectors[codes.value_parent_indices(), codes.flatten()] = stays.flatten()
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        similarity_matrix = np.minimum(vectors @ vectors.T, 1.0)
        np.fill_diagonal(similarity_matrix, 0.0)

        k = min(num_peers, len(provider_ids))
        row_indices = np.repeat(np.arange(len(provider_ids)), k)
        peer_indices = np.argpartition(similarity_matrix, -k, axis=1)[:, -k:].ravel()
        similarity = similarity_matrix[row_indices, peer_indices]
        pairs = {
            "provider_id": provider_ids.take(row_indices),
            "peer_id": provider_ids.take(peer_indices),
        }
        return pa.table({**pairs, "similarity": similarity}).filter(similarity > 0)

    return search_block


def provider_peer_groups(
    claims: DataFrame,
    providers: DataFrame,
    catalog: DataFrame,
    num_groups: int = 8,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster providers with k-means on their share of discharges per diagnosis category.

    ``distance`` is the distance from a provider's share vector to its cluster centroid.
    """
    profiles = build_category_profiles(claims, providers, catalog)
    share_cols = [column for column in profiles.columns if column.startswith("share_")]
    return k_means(profiles, share_cols, num_groups, "provider_id", seed).selectExpr(
        "provider_id", "total_patients", "cluster AS peer_group", "distance"
    )


def build_category_profiles(
    claims: DataFrame, providers: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return each provider's total discharges and their share per diagnosis category.

    ``share_<n>`` corresponds to the n-th catalog category, sorted by name.
    """
    categories = get_catalog_values(catalog, "diagnosis_category")
    category_index = F.array_position(
        array_literal(categories, "string"), catalog.diagnosis_category
    )
    indexed_catalog = catalog.select("drg_code", category_index.alias("category_no"))
    share_template = "sum(IF(category_no = {0}, total_discharges, 0)) / sum(total_discharges) AS share_{0}"
    share_exprs = [
        F.expr(share_template.format(n)) for n in range(1, len(categories) + 1)
    ]
    return materialize(
        attach_drg(claims.filter("total_discharges > 0"), indexed_catalog)
        .groupBy("provider_id")
        .agg(F.sum("total_discharges").alias("total_patients"), *share_exprs)
        .join(providers, "provider_id", "left_semi")
    )
