"""Provider benchmarks against peers and against DRG catalog prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimspark.functions.aggregates import (
    group_mean,
    group_total,
    sample_stddev,
    total_cents,
)
from claimspark.functions.scalars import rounded_ratio
from claimspark.operators.grouping import group_with_attributes, with_group_measures
from claimspark.operators.joins import attach_drg, join_providers
from claimspark.operators.pricing import TEACHING_HOSPITAL, uplift
from claimspark.operators.ranks import RankSpec, with_ranks
from claimspark.operators.totals import (
    measure_column,
    provider_totals,
    build_total_aggregates,
    aggregate_totals,
)

# Minimum bed count for each hospital size band, in descending order.
BED_BAND_LOWER_BOUNDS = {"500+": 500, "300-499": 300, "100-299": 100, "1-99": 1}
BED_BAND_EXPR = "CASE {} ELSE 'unknown' END".format(
    " ".join(
        f"WHEN bed_count >= {min_beds} THEN '{band}'"
        for band, min_beds in BED_BAND_LOWER_BOUNDS.items()
    )
)


def provider_scorecard(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Return measures and ranks for every provider, including providers without claims.

    Cost is ranked by descending mean charges, both overall and within each state. Readmission rate
    is ranked ascending within each provider type. Ties share a rank, and null measures get a null
    rank.
    """
    scorecard_df = providers.join(
        aggregate_totals(claims, "provider_id"), "provider_id", "left"
    ).select(
        "provider_id",
        "state",
        "provider_type",
        measure_column("total_claims"),
        measure_column("total_patients"),
        measure_column("avg_billed"),
        measure_column("readmit_rate_pct"),
    )
    return with_ranks(
        scorecard_df,
        row_key="provider_id",
        cost_rank=RankSpec("avg_billed", descending=True),
        state_cost_rank=RankSpec("avg_billed", descending=True, within="state"),
        type_readmit_rank=RankSpec("readmit_rate_pct", within="provider_type"),
    )


def top_providers_per_drg(
    claims: DataFrame, providers: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` providers with the highest mean charges for each DRG.

    Spark pushes the limit on ``place`` below the shuffle by DRG code, so even a hot code sends only
    ``k`` rows per task to the window.
    """
    valid_df = claims.filter("drg_code IS NOT NULL AND avg_covered_charges IS NOT NULL")
    avg_charges_df = (
        valid_df.groupBy("drg_code", "provider_id")
        .agg(
            F.count("*").alias("claim_count"),
            group_mean("avg_covered_charges").alias("avg_billed"),
        )
        .join(providers, "provider_id")
    )
    rank_window = Window.partitionBy("drg_code").orderBy(
        F.desc("avg_billed"), "provider_id"
    )
    return (
        avg_charges_df.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= k)
        .selectExpr(
            "drg_code",
            "CAST(place AS BIGINT) AS place",
            "provider_id",
            "provider_name",
            "state",
            "claim_count",
            "avg_billed",
        )
    )


def provider_cost_outliers(
    claims: DataFrame, providers: DataFrame, z_threshold: float = 3
) -> DataFrame:
    """Compare each provider's mean charges with those of its provider type and flag outliers.

    An outlier is more than ``z_threshold`` standard deviations above the peer mean.
    """
    avg_charges_df = group_with_attributes(
        claims.filter("avg_covered_charges IS NOT NULL"),
        providers.select("provider_id", "provider_type"),
        "provider_id",
        [group_mean("avg_covered_charges").alias("avg_billed")],
    )
    peer_stats = [
        F.count("*").alias("peer_count"),
        F.avg("avg_billed").alias("peer_mean"),
        sample_stddev("avg_billed").alias("peer_stddev"),
    ]
    is_outlier = (
        f"peer_stddev > 0 AND avg_billed > peer_mean + {z_threshold} * peer_stddev"
    )
    return with_group_measures(
        avg_charges_df, ["provider_type"], peer_stats, "provider_id"
    ).selectExpr("*", f"({is_outlier}) IS TRUE AS is_outlier")


def provider_catalog_benchmark(
    claims: DataFrame, providers: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compare each provider's charges and payments with catalog prices for the same discharges.

    ``mean_base_pay`` measures the cost of the provider's case mix. An index of 1 matches catalog
    prices, after adjusting for the teaching hospital uplift.
    """
    enriched_df = attach_drg(
        claims.filter("total_discharges > 0").dropna(
            subset=["avg_covered_charges", "avg_total_payments"]
        ),
        catalog.select("drg_code", "base_charge", "base_pay"),
    )
    amount_cols = (
        "avg_covered_charges",
        "avg_total_payments",
        "base_charge",
        "base_pay",
    )
    weighted_sums = [
        F.expr(f"sum(CAST({c} AS DOUBLE) * total_discharges) AS {c}")
        for c in amount_cols
    ]
    total_patients = group_total("total_discharges").alias("total_patients")
    return (
        group_with_attributes(
            enriched_df, providers, "provider_id", [total_patients, *weighted_sums]
        )
        .withColumn("uplift", uplift())
        .selectExpr(
            "provider_id",
            "total_patients",
            "base_pay / total_patients AS mean_base_pay",
            "try_divide(avg_covered_charges, uplift * base_charge) AS billed_index",
            "try_divide(avg_total_payments, uplift * base_pay) AS paid_index",
        )
    )


def teaching_uplift_by_drg(
    claims: DataFrame, providers: DataFrame, catalog: DataFrame
) -> DataFrame:
    """For every catalog code, the mean bill of teaching hospitals against that of all others."""
    teaching_flags_df = providers.selectExpr(
        "provider_id", f"provider_type <=> '{TEACHING_HOSPITAL}' AS teaches"
    )
    charges_df = join_providers(claims, teaching_flags_df).selectExpr(
        "drg_code",
        "IF(teaches, avg_covered_charges, NULL) AS teaching",
        "IF(teaches, NULL, avg_covered_charges) AS other",
    )
    drg_stats_df = charges_df.groupBy("drg_code").agg(
        F.count("teaching").alias("teaching_n"),
        F.count("other").alias("other_n"),
        total_cents("teaching").alias("teaching_cents"),
        total_cents("other").alias("other_cents"),
        group_mean("teaching").alias("teaching_avg_billed"),
        group_mean("other").alias("other_avg_billed"),
    )
    return catalog.join(drg_stats_df, "drg_code", "left").select(
        "drg_code",
        "diagnosis_category",
        F.zeroifnull("teaching_n").alias("teaching_claims"),
        F.zeroifnull("other_n").alias("other_claims"),
        "teaching_avg_billed",
        "other_avg_billed",
        rounded_ratio("teaching_cents * other_n", "other_cents * teaching_n").alias(
            "uplift"
        ),
    )


def bed_size_performance(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Return patients per bed, mean charges and readmission rate by provider type and size band."""
    totals_df = provider_totals(claims, providers).withColumn(
        "bed_band", F.expr(BED_BAND_EXPR)
    )
    return (
        totals_df.groupBy("provider_type", "bed_band")
        .agg(
            F.count("*").alias("num_providers"),
            group_total("IF(bed_count >= 1, bed_count, NULL)").alias("total_beds"),
            *build_total_aggregates(totals_df),
        )
        .select("*", measure_column("total_patients"))
        .select(
            "provider_type",
            "bed_band",
            "num_providers",
            "total_beds",
            "total_patients",
            rounded_ratio("total_patients", "total_beds").alias("patients_per_bed"),
            measure_column("avg_billed", "avg_charges"),
            measure_column("readmit_rate_pct"),
        )
    )
