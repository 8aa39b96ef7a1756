"""Aggregations backed by sketches whose size is independent of the number of claims."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.operators.grouping import find_frequent_keys
from claimspark.operators.joins import join_providers

# 2^13 registers: at most 8 kB per sketch, with a standard error of about 1.2%.
_HLL_BITS = 13
_QUANTILE_ACCURACY = 1000


def provider_sketches(claims: DataFrame) -> DataFrame:
    """Return the claim count and a HyperLogLog sketch of provider IDs per DRG and year."""
    # Hash the IDs first because the sketch ignores empty strings.
    return (
        claims.dropna(subset=["provider_id", "drg_code", "discharge_year"])
        .groupBy("drg_code", "discharge_year")
        .agg(
            F.count("*").alias("claim_count"),
            F.hll_sketch_agg(F.xxhash64("provider_id"), _HLL_BITS).alias("sketch"),
        )
    )


def approx_distinct_providers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct providers per DRG and year, plus a per-DRG rollup with a null year."""
    # An unmerged sketch's estimate depends on input order. Merging each sketch with itself makes
    # the estimate depend only on the set of providers.
    return (
        sketches.groupingSets(
            [["drg_code", "discharge_year"], ["drg_code"]], "drg_code", "discharge_year"
        )
        .agg(
            F.sum("claim_count").alias("claim_count"),
            F.hll_union_agg("sketch").alias("merged"),
        )
        .withColumn(
            "approx_providers", F.hll_sketch_estimate(F.hll_union("merged", "merged"))
        )
        .drop("merged")
    )


def approx_charge_quantiles(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 charges per state and category, within 0.1% rank error."""
    billed_claims = claims.filter("avg_covered_charges IS NOT NULL")
    quantiles = F.percentile_approx(
        "avg_covered_charges", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
    )
    return (
        join_providers(billed_claims, providers.select("provider_id", "state"))
        .groupBy("state", "diagnosis_category")
        .agg(F.count("*").alias("claim_count"), quantiles.alias("bills"))
        .selectExpr(
            "* EXCEPT (bills)", "bills[0] AS p50", "bills[1] AS p90", "bills[2] AS p99"
        )
    )


def frequent_provider_drgs(claims: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the provider-DRG pairs that each account for at least ``min_share`` of claims.

    Hash bucket counts identify the candidate pairs, which are then counted exactly.
    """
    key_cols = ["provider_id", "drg_code"]
    return find_frequent_keys(
        claims.dropna(subset=key_cols), key_cols, min_share
    ).selectExpr(*key_cols, "count AS approx_claims", "total AS total_claims")
